"""Analytics on container position fixes: routes, idle periods and overheating locations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.functions.fields import has_container
from harborspark.functions.geo import (
    distance_m,
    is_within_bounds,
    distance_m_numpy,
    point,
)
from harborspark.functions.time import (
    HOUR,
    timestamp_literal,
    micros_between,
    seconds_between,
    to_micros,
)
from harborspark.operators.rules import high_temperature
from harborspark.scaling.frames import union_by_name
from harborspark.scaling.ordered import (
    Ordered,
    last_non_null,
    row_number,
    lag,
    running_sum,
)
from harborspark.scaling.spacing import mark_kept_by_distance
from harborspark.settings import Limits
from harborspark.sources.scratch import materialize
from harborspark.vocabulary import EVENT_ORDER


def container_fixes(readings: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return the container readings inside the port bounds, with a ``position`` column added."""
    return readings.where(has_container() & is_within_bounds(limits.bounds)).withColumn(
        "position", point()
    )


def inactive_containers(
    readings: DataFrame,
    as_of: datetime,
    min_idle: timedelta = timedelta(hours=4),
    limits: Limits = Limits(),
) -> DataFrame:
    """Return the containers idle for at least ``min_idle`` at their last fix up to ``as_of``."""
    fixes = container_fixes(readings, limits).where(
        F.col("event_timestamp") <= timestamp_literal(as_of)
    )
    with_movement = Ordered.by(fixes, ["container_id"], EVENT_ORDER).with_columns(
        before=lag("position"),
        moved=distance_m(F.col("before"), F.col("position")) > limits.max_movement_m,
    )
    last_movement = F.max(F.when(F.col("moved"), F.col("event_timestamp")))
    idle_periods = with_movement.rows.groupBy("container_id").agg(
        F.max_by("zone", F.struct(*EVENT_ORDER)).alias("zone"),
        last_movement.alias("last_movement"),
        F.coalesce(last_movement, F.min("event_timestamp")).alias("idle_since"),
        F.max("event_timestamp").alias("last_fix_at"),
    )
    idle_micros = micros_between("idle_since", "last_fix_at")
    inactive = idle_periods.where(idle_micros >= to_micros(min_idle))
    return inactive.withColumn("idle_hours", idle_micros / to_micros(HOUR))


def thin_tracks(
    readings: DataFrame, jitter_m: float = 25.0, limits: Limits = Limits()
) -> DataFrame:
    """Downsample each container's route and add leg and cumulative distances.

    A fix is kept if it is more than ``jitter_m`` from the last kept fix.
    """
    fixes = container_fixes(readings, limits).select(
        "container_id", *EVENT_ORDER, "position"
    )
    marked_fixes = mark_kept_by_distance(
        fixes,
        ["container_id"],
        EVENT_ORDER,
        point=F.array("position.lat", "position.lon"),
        far_enough=lambda last_kept, candidate: distance_m_numpy(last_kept, candidate)
        > jitter_m,
    )
    route = (
        Ordered.by(
            materialize(marked_fixes.where("is_kept")), ["container_id"], EVENT_ORDER
        )
        .with_columns(
            point_no=row_number(),
            before=lag("position"),
            leg_m=distance_m(F.col("before"), F.col("position")),
        )
        .with_columns(travelled_m=running_sum(F.zeroifnull("leg_m")))
    )
    return route.rows.select(
        "seq",
        "container_id",
        F.col("point_no").cast("int"),
        "event_timestamp",
        "leg_m",
        "travelled_m",
    )


def locate_overheating(readings: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Join each overheating reading to its container's latest fix at or before that time.

    This as-of join unions the alarms with the fixes and forward-fills the latest fix. Alarms sort
    after fixes with the same timestamp.
    """
    alarms = readings.where(has_container() & high_temperature(limits).fires).select(
        "container_id", *EVENT_ORDER, "temperature", F.lit(True).alias("is_alarm")
    )
    fixes = container_fixes(readings, limits).select(
        "container_id",
        *EVENT_ORDER,
        "latitude",
        "longitude",
        F.lit(False).alias("is_alarm")
    )
    fix = F.when(~F.col("is_alarm"), F.struct(*EVENT_ORDER, "latitude", "longitude"))
    merged = Ordered.by(
        union_by_name([alarms, fixes]),
        ["container_id"],
        ["event_timestamp", "is_alarm", "seq"],
    ).with_columns(fix=last_non_null(fix))
    return merged.rows.where("is_alarm").select(
        "seq",
        "container_id",
        "event_timestamp",
        "temperature",
        F.col("fix.seq").alias("fix_seq"),
        "fix.latitude",
        "fix.longitude",
        seconds_between("fix.event_timestamp", "event_timestamp").alias(
            "fix_age_seconds"
        ),
    )
