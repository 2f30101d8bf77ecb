"""Merge readings into the current state of each sensor and container.

Updates apply in arrival order, so a late-arriving reading overwrites one with a newer event time.
Readings are first aggregated to one update per key, so hot keys are reduced before the shuffle and
the join is one-to-one. Merging consecutive batches gives the same result as a single merge.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.functions.fields import (
    has_container,
    infer_sensor_type,
    round_to_stored_precision,
)

DEFAULT_CONTAINER_TYPE = "20ft"


def build_sensor_updates(readings: DataFrame) -> DataFrame:
    """Build one update per sensor with its latest zone and event time, marking it active."""
    state_struct = F.struct("zone", F.col("event_timestamp").alias("last_seen"))
    return (
        readings.groupBy("sensor_id")
        .agg(F.max_by(state_struct, "seq").alias("last"), *_audit_timestamps())
        .select(
            "sensor_id",
            "last.*",
            F.lit(True).alias("is_active"),
            "created_at",
            "updated_at",
        )
    )


def merge_sensors(
    sensors: DataFrame, updates: DataFrame, changed_only: bool = False
) -> DataFrame:
    """Merge :func:`build_sensor_updates` output, inferring each new sensor's type from its ID."""
    on_insert = {"sensor_type": infer_sensor_type(F.col("sensor_id"))}
    return _merge(sensors, updates, "sensor_id", {}, on_insert, changed_only)


def upsert_sensors(
    sensors: DataFrame, readings: DataFrame, changed_only: bool = False
) -> DataFrame:
    """Upsert ``readings`` into the sensor table, returning all rows or only the changed ones."""
    return merge_sensors(sensors, build_sensor_updates(readings), changed_only)


def upsert_containers(
    containers: DataFrame, assessed_readings: DataFrame, changed_only: bool = False
) -> DataFrame:
    """Upsert readings into the container table, returning all rows or only the changed ones.

    The last reading to arrive overwrites zone, position and temperature, even with nulls. The
    vessel is the latest non-null one, and a container stays flagged once it has had an anomaly.
    """
    state_struct = F.struct(
        "zone",
        "latitude",
        "longitude",
        "prev_lat",
        "prev_lon",
        "equipment_status",
        "temperature",
        "event_timestamp",
    )
    latest = (
        assessed_readings.where(has_container())
        .groupBy("container_id")
        .agg(
            F.max_by(state_struct, "seq").alias("last"),
            F.max_by("vessel_id", F.when(F.isnotnull("vessel_id"), F.col("seq"))).alias(
                "vessel"
            ),
            F.bool_or("is_anomaly").alias("had_anomaly"),
            *_audit_timestamps(),
        )
    )
    updates = latest.select("*", "last.*").withColumns(
        {
            "current_zone": F.col("zone"),
            "current_lat": round_to_stored_precision("latitude"),
            "current_lon": round_to_stored_precision("longitude"),
            "equipment_status": F.coalesce("equipment_status", F.lit("ACTIVE")),
            "temperature_celsius": round_to_stored_precision("temperature"),
            "last_seen": F.col("event_timestamp"),
        }
    )
    on_update = {
        "vessel_id": F.coalesce("new.vessel", "vessel_id"),
        "is_flagged": F.col("new.had_anomaly") | F.coalesce("is_flagged", F.lit(False)),
    }
    on_insert = {"container_type": F.lit(DEFAULT_CONTAINER_TYPE)}
    return _merge(
        containers, updates, "container_id", on_update, on_insert, changed_only
    )


def _audit_timestamps() -> list[Column]:
    return [
        F.min_by("received_at", "seq").alias("created_at"),
        F.max_by("received_at", "seq").alias("updated_at"),
    ]


def _merge(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    on_update: Mapping[str, Column],
    on_insert: Mapping[str, Column],
    changed_only: bool,
) -> DataFrame:
    """Merge one update per key into ``target``.

    An update overwrites the columns it shares with the target, except ``created_at``, which is set
    only on insert. ``on_update`` and ``on_insert`` supply additional column expressions, which can
    reference the update row as ``new``.
    """
    on_update = {name: F.col(f"new.{name}") for name in updates.columns} | dict(
        on_update
    )
    on_insert = {"created_at": F.col("new.created_at")} | dict(on_insert)
    is_new = F.isnull("created_at")
    has_update = F.isnotnull("new.updated_at")

    def merge_column(name: str) -> Column:
        if name in on_insert:
            return F.when(is_new, on_insert[name]).otherwise(F.col(name))
        if name in on_update and name != key:
            return F.when(has_update, on_update[name]).otherwise(F.col(name))
        return F.col(name)

    nested_updates = updates.select(key, F.struct("*").alias("new"))
    joined = target.join(nested_updates, key, "right" if changed_only else "full")
    return joined.select(*(merge_column(name).alias(name) for name in target.columns))
