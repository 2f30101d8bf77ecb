"""Detect sensors that have stopped reporting.

A periodic sweep deactivates every active sensor whose ``last_seen`` is past the offline timeout and
raises one anomaly for it. The next reading reactivates the sensor, so each outage is reported once.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborspark.functions.fields import deterministic_uuid
from harborspark.functions.text import render_template
from harborspark.functions.time import (
    ceil_timestamp,
    floor_timestamp,
    timestamp_literal,
    floor_datetime,
    add_duration,
)
from harborspark.operators.rules import to_anomaly_schema
from harborspark.scaling.frames import union_by_name
from harborspark.settings import Limits
from harborspark.vocabulary import SENSOR_OFFLINE

EPISODE_COLUMNS = (
    "sensor_id",
    "detected_at",
    "last_seen",
    "zone",
    "anomaly_type",
    "severity",
)


def is_silent(as_of: datetime, limits: Limits = Limits()) -> Column:
    """Check whether an active sensor has timed out at ``as_of``. A null ``last_seen`` is false."""
    timed_out = F.col("last_seen") < timestamp_literal(as_of - limits.offline_after)
    return F.col("is_active") & F.isnotnull("last_seen") & timed_out


def find_silent_sensors(
    sensors: DataFrame, as_of: datetime, limits: Limits = Limits()
) -> DataFrame:
    """Return the sensors that are silent at ``as_of``, with a ``detected_at`` column."""
    return sensors.where(is_silent(as_of, limits)).withColumn(
        "detected_at", timestamp_literal(as_of)
    )


def deactivate_sensors(
    sensors: DataFrame, as_of: datetime, limits: Limits = Limits()
) -> DataFrame:
    """Mark the sensors that are silent at ``as_of`` as inactive. This is idempotent."""
    silent = is_silent(as_of, limits)
    return sensors.withColumns(
        {
            "is_active": F.col("is_active") & ~silent,
            "updated_at": F.when(silent, timestamp_literal(as_of)).otherwise(
                F.col("updated_at")
            ),
        }
    )


def offline_anomalies(sensor_states: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Build an unresolved offline anomaly for each row with a non-null ``detected_at``."""
    description = render_template(
        "Sensor {sensor_id} in zone {zone} has not reported for over {minutes} minutes.",
        zone=F.coalesce("zone", F.lit("None")),
        minutes=limits.offline_minutes,
    )
    timestamps = F.unix_micros("last_seen"), F.unix_micros("detected_at")
    anomalies = sensor_states.where(F.isnotnull("detected_at")).select(
        deterministic_uuid(F.lit(SENSOR_OFFLINE), *timestamps, "sensor_id").alias("id"),
        "sensor_id",
        F.lit(SENSOR_OFFLINE).alias("anomaly_type"),
        F.lit("HIGH").alias("severity"),
        description.alias("description"),
        "zone",
        F.lit(False).alias("is_resolved"),
        "last_seen",
        "detected_at",
        F.col("detected_at").alias("created_at"),
    )
    return to_anomaly_schema(anomalies)


def replay_sweeps(
    sensors: DataFrame,
    readings: DataFrame,
    after: datetime,
    until: datetime,
    limits: Limits = Limits(),
) -> DataFrame:
    """Replay all sweeps in ``(after, until]`` in one pass, using ``received_at`` as the clock.

    Returns one row per sensor state that a sweep can observe, with its ``zone``, ``last_seen`` and
    ``detected_at``: the time of the sweep that finds it silent before its next reading, or null.
    Pass the result to :func:`offline_anomalies` and :func:`sensor_updates_from_sweeps`.

    Readings after the last sweep are collapsed into the final state, so exclude any that a later
    sweep needs to evaluate separately.

    Only a sensor's last reading before each sweep matters, so readings are pre-aggregated and even
    a hot sensor contributes at most one row per sweep to the window.
    """
    period = limits.sweep_period
    first_sweep = timestamp_literal(floor_datetime(after, period) + period)
    end_exclusive = timestamp_literal(
        floor_datetime(max(after, until), period) + period
    )

    stored_states = sensors.where(is_silent(until, limits)).select(
        "sensor_id", "zone", "last_seen", first_sweep.alias("sweep")
    )
    next_sweep = F.least(
        F.greatest(ceil_timestamp("received_at", period), first_sweep), end_exclusive
    )
    incoming_states = readings.select(
        "sensor_id",
        "zone",
        F.col("event_timestamp").alias("last_seen"),
        next_sweep.alias("sweep"),
        "received_at",
        "seq",
    )
    sensor_states = (
        union_by_name([stored_states, incoming_states])
        .groupBy("sensor_id", "sweep")
        .agg(
            F.max(F.struct("received_at", "seq", "zone", "last_seen")).alias("last"),
            F.min("received_at").alias("first_received_at"),
        )
    )

    window = Window.partitionBy("sensor_id").orderBy("sweep")
    superseded_at = F.lead("sweep").over(window)
    timeout_sweep = floor_timestamp(
        add_duration("last.last_seen", limits.offline_after + period), period
    )
    due_at = F.greatest("sweep", timeout_sweep)
    return sensor_states.select(
        "sensor_id",
        "last.zone",
        "last.last_seen",
        "last.received_at",
        F.min("first_received_at").over(window).alias("first_received_at"),
        F.when(due_at < F.coalesce(superseded_at, end_exclusive), due_at).alias(
            "detected_at"
        ),
        superseded_at.isNull().alias("is_final"),
    )


def select_sweep_boundary_readings(
    readings: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Keep each sensor's first and last reading per sweep interval; sweeps need no others."""
    reading = F.struct("received_at", "seq", "zone", "event_timestamp")
    return (
        readings.groupBy(
            "sensor_id", ceil_timestamp("received_at", limits.sweep_period)
        )
        .agg(F.array_distinct(F.array(F.min(reading), F.max(reading))).alias("ends"))
        .select("sensor_id", F.inline("ends"))
    )


def sensor_updates_from_sweeps(sensor_states: DataFrame) -> DataFrame:
    """Derive sensor table updates from the final states returned by :func:`replay_sweeps`."""
    final_states = sensor_states.where("is_final").select(
        "sensor_id",
        "zone",
        "last_seen",
        F.isnull("detected_at").alias("is_active"),
        F.col("first_received_at").alias("created_at"),
        F.coalesce("detected_at", "received_at").alias("updated_at"),
    )
    return final_states.where(F.isnotnull("updated_at"))
