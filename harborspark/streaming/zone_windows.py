"""Sliding-window aggregates per zone, updated when late data arrives for an earlier window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harborspark.operators.rules import high_temperature, low_battery
from harborspark.settings import Limits
from harborspark.sources.store import Store
from harborspark.streaming.runner import start_upsert_query
from harborspark.tables import Table

ZONE_WINDOWS = Table(
    "zone_windows",
    """window_start timestamp, zone string, readings bigint, overheated bigint, low_battery bigint,
    avg_temperature double, max_temperature double, avg_battery_level double""",
    key=("window_start", "zone"),
)


def aggregate_zone_windows(
    readings_df: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    limits: Limits = Limits(),
) -> DataFrame:
    """Aggregate batch or streaming readings by event-time window and the reading's own zone."""
    aggregated_df = readings_df.groupBy(
        F.window("event_timestamp", window_duration, slide_duration), "zone"
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(high_temperature(limits).fires).alias("overheated"),
        F.count_if(low_battery(limits).fires).alias("low_battery"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("battery_level").alias("avg_battery_level"),
    )
    return ZONE_WINDOWS.conform(
        aggregated_df.withColumn("window_start", F.col("window.start"))
    )


def start_zone_windows(
    readings_df: DataFrame,
    store: Store,
    limits: Limits = Limits(),
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a streaming query that upserts the windowed aggregates into ``ZONE_WINDOWS``.

    There is no watermark, so late readings are never dropped. State still stays small: one row per
    zone and window, about a thousand per day, regardless of input volume.
    """
    return start_upsert_query(
        aggregate_zone_windows(readings_df, limits=limits),
        store,
        ZONE_WINDOWS,
        interval,
    )
