"""Read input tables from a directory with one Parquet file or subdirectory per table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from harborspark import tables
from harborspark.scaling.frames import repartition_if_small
from harborspark.session import DUPLICATE_KEYS_SETTING
from harborspark.tables import Table


def _cached_table_property(table: Table) -> cached_property:
    return cached_property(lambda self: self.read(table))


@dataclass(frozen=True)
class Dataset:
    """An export of the monitoring tables, with the feeds that arrived after it."""

    spark: SparkSession
    folder: str

    readings = _cached_table_property(tables.SENSOR_READINGS)
    resolution_requests = _cached_table_property(tables.RESOLUTION_REQUESTS)
    sensor_registrations = _cached_table_property(tables.SENSOR_REGISTRATIONS)
    vessel_registrations = _cached_table_property(tables.VESSEL_REGISTRATIONS)
    sensors = _cached_table_property(tables.SENSORS)
    containers = _cached_table_property(tables.CONTAINERS)
    vessels = _cached_table_property(tables.VESSELS)
    anomalies = _cached_table_property(tables.ANOMALY_EXPORT)
    stored_events = _cached_table_property(tables.EVENT_EXPORT)

    @cached_property
    def messages(self) -> DataFrame:
        """The raw messages. First access enables duplicate keys on the session, as parsing requires."""
        self.spark.conf.set(DUPLICATE_KEYS_SETTING, "true")
        return self.read(tables.RAW_MESSAGES)

    @cached_property
    def messages_to_parse(self) -> DataFrame:
        """The raw messages, repartitioned if needed to parallelize parsing across cores."""
        return repartition_if_small(self.messages)

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` with its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def path(self, table: Table) -> str:
        """Return the Parquet path of ``table``."""
        return f"{self.folder.rstrip('/')}/{table.name}.parquet"
