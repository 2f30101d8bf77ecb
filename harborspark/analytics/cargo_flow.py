"""Container dwell times, zone transitions and zone occupancy, ordered by event time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborspark.functions.fields import has_container
from harborspark.functions.time import (
    ceil_timestamp,
    floor_timestamp,
    timestamp_literal,
    seconds_between,
    add_duration,
    timestamp_sequence,
)
from harborspark.scaling.frames import union_by_name
from harborspark.scaling.ordered import Ordered, lead, with_run_numbers, lag
from harborspark.vocabulary import EVENT_ORDER, REEFER


def zone_visits(readings: DataFrame) -> DataFrame:
    """Return one row per container visit to a zone. A visit ends when the next one begins."""
    runs = with_run_numbers(
        _order_zoned_readings(readings), "zone", next_at=lead("event_timestamp")
    )
    visits = runs.rows.groupBy("container_id", "run_no", "zone").agg(
        F.min("event_timestamp").alias("entered_at"),
        F.max("event_timestamp").alias("last_seen_at"),
        F.when(F.every(F.isnotnull("next_at")), F.max("next_at")).alias("left_at"),
        F.count("*").alias("readings"),
    )
    return visits.select(
        "container_id",
        F.col("run_no").cast("int").alias("visit_no"),
        "zone",
        "entered_at",
        "last_seen_at",
        "left_at",
        seconds_between("entered_at", F.coalesce("left_at", "last_seen_at")).alias(
            "dwell_seconds"
        ),
        "readings",
    )


def zone_flows(readings: DataFrame) -> DataFrame:
    """Count container moves per zone pair, with their share of all moves out of the origin zone."""
    transitions = (
        _order_zoned_readings(readings).with_columns(from_zone=lag("zone")).rows
    )
    flows = (
        transitions.where("from_zone <> zone")
        .groupBy("from_zone", F.col("zone").alias("to_zone"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("container_id").alias("container_count"),
        )
    )
    outbound_moves = F.sum("moves").over(Window.partitionBy("from_zone"))
    return flows.withColumn("move_share", F.col("moves") / outbound_moves)


def zone_occupancy(
    readings: DataFrame,
    containers: DataFrame,
    start: datetime,
    end: datetime,
    interval: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Count the containers and reefers in each zone at each snapshot time in the period.

    Readings are first reduced to each container's latest zone before each snapshot, which bounds
    window partition size by the number of snapshots. Entries and exits are then summed per zone.
    """
    first_at = ceil_timestamp(timestamp_literal(start), interval)
    last_at = floor_timestamp(timestamp_literal(end), interval)
    initial_zones = containers.where(has_container()).select(
        "container_id",
        F.col("current_zone").alias("zone"),
        first_at.alias("count_from"),
        (F.col("container_type") == REEFER).alias("is_reefer"),
    )
    observed_zones = _select_zoned_readings(readings).where(
        F.col("event_timestamp") <= last_at
    )
    observed_zones = observed_zones.withColumn(
        "count_from", F.greatest(ceil_timestamp("event_timestamp", interval), first_at)
    )
    latest_zones = (
        union_by_name([initial_zones, observed_zones])
        .groupBy("container_id", "count_from")
        .agg(
            F.max(F.struct(*EVENT_ORDER, "zone"))["zone"].alias("zone"),
            F.count_if("is_reefer").alias("reefer"),
        )
    )

    container_window = Window.partitionBy("container_id").orderBy("count_from")
    moves = latest_zones.select(
        "count_from",
        F.max("reefer").over(container_window).alias("reefer"),
        F.array(F.lag("zone").over(container_window), "zone").alias("from_and_to"),
    ).select("*", F.posexplode("from_and_to").alias("enters", "zone"))
    delta = 2 * F.col("enters") - 1
    zone_deltas = (
        moves.where(F.isnotnull("zone"))
        .groupBy("zone", "count_from")
        .agg(
            F.sum(delta).alias("change"),
            F.sum(delta * F.col("reefer")).alias("reefer_change"),
        )
    )

    zone_window = Window.partitionBy("zone").orderBy("count_from")
    occupancy = zone_deltas.select(
        "count_from",
        F.coalesce(
            add_duration(F.lead("count_from").over(zone_window), -interval), last_at
        ).alias("count_until"),
        "zone",
        F.sum("change").over(zone_window).alias("container_count"),
        F.sum("reefer_change").over(zone_window).alias("reefers"),
    )
    return occupancy.where("container_count > 0").select(
        F.explode(timestamp_sequence("count_from", "count_until", interval)).alias(
            "counted_at"
        ),
        "zone",
        "container_count",
        "reefers",
    )


def _select_zoned_readings(readings: DataFrame) -> DataFrame:
    zoned_readings = readings.where(has_container() & F.isnotnull("zone"))
    return zoned_readings.select("container_id", "zone", *EVENT_ORDER)


def _order_zoned_readings(readings: DataFrame) -> Ordered:
    return Ordered.by(_select_zoned_readings(readings), ["container_id"], EVENT_ORDER)
