"""Project readings onto the event table schema and deduplicate resent records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.functions.time import utc_month
from harborspark.tables import SENSOR_EVENTS


def with_event_month(readings: DataFrame) -> DataFrame:
    """Add the ``event_month`` partition column, based on event time rather than arrival time."""
    return readings.withColumn("event_month", utc_month("event_timestamp"))


def project_events(assessed_readings: DataFrame) -> DataFrame:
    """Conform assessed readings to the event table's column names and stored precision."""
    renames = {"temperature": "temperature_celsius", "received_at": "processed_at"}
    return SENSOR_EVENTS.conform(
        with_event_month(assessed_readings).withColumnsRenamed(renames)
    )


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order`` value.

    Partial aggregation drops duplicates before the shuffle, so each task shuffles one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), order).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)
