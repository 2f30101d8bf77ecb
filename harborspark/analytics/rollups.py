"""Rollups of assessed readings by hour, zone and vessel, and point-in-time gold totals."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborspark.functions.fields import has_container, null_if_empty
from harborspark.functions.logic import any_of
from harborspark.functions.time import (
    HOUR,
    MICROSECOND,
    ceil_timestamp,
    floor_timestamp,
    timestamp_literal,
    floor_datetime,
    add_duration,
    to_micros,
)
from harborspark.operators.resolutions import filter_valid_requests
from harborspark.scaling.frames import union_by_name
from harborspark.scaling.hot_keys import join_small_table

GRAINS = ("hour_zone", "hour", "zone", "all")

GOLD_TOTALS = (
    "total_events_1h",
    "total_containers",
    "flagged_containers",
    "total_anomalies",
    "critical_anomalies",
    "resolved_anomalies",
)


def zone_hours(assessed_readings: DataFrame) -> DataFrame:
    """Aggregate readings by event hour and reported zone, with subtotals labelled by ``grain``.

    Cubes and distinct counts multiply their input rows, so the readings are pre-aggregated to one
    row per hour, zone, sensor and container.
    """
    hour = floor_timestamp("event_timestamp", HOUR)
    container = null_if_empty("container_id")
    pre_aggregated = assessed_readings.groupBy(
        hour.alias("hour_start"), "zone", "sensor_id", container.alias("container")
    ).agg(
        F.count("*").alias("readings"),
        F.sum("temperature").alias("temperature_sum"),
        F.count("temperature").alias("temperatures"),
        F.max("temperature").alias("hottest"),
        F.sum("battery_level").alias("battery_sum"),
        F.count("battery_level").alias("batteries"),
        F.count_if("is_anomaly").alias("anomalous"),
    )
    cube = pre_aggregated.cube("hour_start", "zone").agg(
        F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain"),
        F.sum("readings").alias("readings"),
        F.count_distinct("sensor_id").alias("sensor_count"),
        F.count_distinct("container").alias("container_count"),
        F.try_divide(F.sum("temperature_sum"), F.sum("temperatures")).alias(
            "avg_temperature"
        ),
        F.max("hottest").alias("max_temperature"),
        F.try_divide(F.sum("battery_sum"), F.sum("batteries")).alias(
            "avg_battery_level"
        ),
        F.sum("anomalous").alias("anomalous_readings"),
    )
    return cube.selectExpr("grain", "* EXCEPT (grain)")


def vessel_calls(vessels: DataFrame, assessed_readings: DataFrame) -> DataFrame:
    """Summarise each vessel's cargo readings and anomalies between its arrival and departure."""
    port_calls = vessels.select("vessel_id", "arrival_time", "departure_time")
    before_arrival = F.col("event_timestamp") < F.col("arrival_time")
    after_departure = F.col("event_timestamp") >= F.col("departure_time")
    during_call = ~any_of([before_arrival, after_departure])
    per_container = (
        join_small_table(
            assessed_readings.where(F.isnotnull("vessel_id")),
            port_calls,
            "vessel_id",
            "seq",
        )
        .groupBy("vessel_id", "container_id")
        .agg(
            F.count_if(during_call).alias("inside"),
            F.count_if(~during_call).alias("outside"),
            F.count_if(during_call & F.col("is_anomaly")).alias("anomalous"),
            F.max(F.when(during_call, F.col("temperature"))).alias("hottest"),
        )
    )
    totals = per_container.groupBy("vessel_id").agg(
        F.sum("inside").alias("readings"),
        F.count_if(has_container() & (F.col("inside") > 0)).alias("container_count"),
        F.sum("anomalous").alias("anomalous_readings"),
        F.count_if(has_container() & (F.col("anomalous") > 0)).alias(
            "affected_containers"
        ),
        F.max("hottest").alias("max_temperature"),
        F.sum("outside").alias("readings_outside"),
    )
    count_columns = [name for name, dtype in totals.dtypes if dtype == "bigint"]
    vessel_names = vessels.select("vessel_id", "vessel_name")
    return vessel_names.join(totals, "vessel_id", "left").fillna(0, count_columns)


def gold_history(
    readings: DataFrame,
    new_anomalies: DataFrame,
    containers: DataFrame,
    stored_anomalies: DataFrame,
    requests: DataFrame,
    start_time: datetime,
    end_time: datetime,
    interval: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """Reconstruct the gold totals at each refresh in ``(start_time, end_time]``.

    ``containers`` and ``stored_anomalies`` are the tables as of ``start_time``; ``new_anomalies``
    are those raised by the readings. To avoid joining each row to many refreshes, rows become +1 or
    -1 deltas at the first refresh that includes them, and the totals are running sums over one row
    per refresh.
    """
    start = timestamp_literal(start_time)
    first_refresh = floor_datetime(start_time, interval) + interval
    deltas = union_by_name(
        [
            *_event_deltas(readings),
            *_container_deltas(readings, new_anomalies, containers, start),
            *_anomaly_deltas(new_anomalies, stored_anomalies, requests, start),
        ]
    )
    snapshot_at = F.greatest(
        ceil_timestamp("at", interval), timestamp_literal(first_refresh)
    )
    bucketed_deltas = deltas.where(F.isnotnull("at")).withColumn(
        "snapshot_at", snapshot_at
    )
    refreshes = deltas.sparkSession.range(
        to_micros(first_refresh), to_micros(end_time) + 1, to_micros(interval)
    )
    per_refresh = (
        union_by_name(
            [
                bucketed_deltas,
                refreshes.select(F.timestamp_micros("id").alias("snapshot_at")),
            ]
        )
        .where(F.col("snapshot_at") <= timestamp_literal(end_time))
        .groupBy("snapshot_at")
        .agg(*(F.zeroifnull(F.sum(total)).alias(total) for total in GOLD_TOTALS))
    )
    running_window = Window.orderBy("snapshot_at")
    return per_refresh.withColumns(
        {total: F.sum(total).over(running_window) for total in GOLD_TOTALS}
    )


def _select_deltas(
    df: DataFrame, timestamp: Column | str, **deltas: Column | int
) -> DataFrame:
    delta_columns = (F.lit(delta).cast("int") for delta in deltas.values())
    return df.select(timestamp, *delta_columns).toDF("at", *deltas)


def _event_deltas(readings: DataFrame) -> list[DataFrame]:
    expires_at = F.greatest(
        "received_at", add_duration("event_timestamp", HOUR + MICROSECOND)
    )
    return [
        _select_deltas(readings, "received_at", total_events_1h=1),
        _select_deltas(readings, expires_at, total_events_1h=-1),
    ]


def _container_deltas(
    readings: DataFrame, new_anomalies: DataFrame, containers: DataFrame, start: Column
) -> list[DataFrame]:
    observations = (
        containers.select("container_id", start.alias("at"), "is_flagged")
        .union(
            readings.where(has_container()).select(
                "container_id", "received_at", F.lit(False)
            )
        )
        .union(
            new_anomalies.where(has_container()).select(
                "container_id", "created_at", F.lit(True)
            )
        )
    )
    first_seen = observations.groupBy("container_id").agg(
        F.min("at").alias("known_at"),
        F.min(F.when(F.col("is_flagged"), F.col("at"))).alias("flagged_at"),
    )
    changes = first_seen.select(
        F.posexplode(F.array("known_at", "flagged_at")).alias("flags", "at")
    )
    flagged_delta = F.col("flags")
    return [
        _select_deltas(
            changes,
            "at",
            total_containers=1 - flagged_delta,
            flagged_containers=flagged_delta,
        )
    ]


def _anomaly_deltas(
    new_anomalies: DataFrame,
    stored_anomalies: DataFrame,
    requests: DataFrame,
    start: Column,
) -> list[DataFrame]:
    is_critical = F.col("severity") == "CRITICAL"
    first_requests = (
        filter_valid_requests(requests)
        .groupBy("id")
        .agg(F.min("requested_at").alias("asked_at"))
    )
    resolved_at = F.when(F.col("is_resolved"), start).otherwise(F.col("asked_at"))
    return [
        _select_deltas(
            stored_anomalies, start, total_anomalies=1, critical_anomalies=is_critical
        ),
        _select_deltas(
            new_anomalies,
            "created_at",
            total_anomalies=1,
            critical_anomalies=is_critical,
        ),
        _select_deltas(
            stored_anomalies.join(first_requests, "id", "left"),
            resolved_at,
            resolved_anomalies=1,
        ),
    ]
