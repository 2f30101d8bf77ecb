"""Shared plan helpers: a dataset's time range, and stores and port state built from its tables."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from harborspark.jobs.setup import create_tables
from harborspark.operators.port import PortState
from harborspark.operators.rules import to_anomaly_schema
from harborspark.sources.dataset import Dataset
from harborspark.sources.scratch import new_scratch_path
from harborspark.sources.store import Store
from harborspark.tables import SENSOR_EVENTS


@dataclass(frozen=True)
class Period:
    """A dataset's table export time and the end times of its message and reading feeds."""

    start: datetime = datetime(2026, 5, 31, 22, tzinfo=UTC)
    messages_end: datetime = datetime(2026, 6, 1, 1, tzinfo=UTC)
    end: datetime = datetime(2026, 6, 1, 6, tzinfo=UTC)


def create_store(spark: SparkSession, **initial_tables: DataFrame) -> Store:
    """Create an isolated store for one run, seeding its monitoring tables from ``initial_tables``."""
    store = Store(spark, new_scratch_path(spark, "store"))
    if initial_tables:
        create_tables(store, **initial_tables)
    return store


def generate_view_prefix() -> str:
    """Generate a unique prefix for publishing a store, to avoid name collisions between runs."""
    return f"run_{uuid.uuid4().hex[:12]}_"


def get_exported_tables(dataset: Dataset) -> dict[str, DataFrame]:
    """Return the four tables exported from the dataset's source store, keyed by name."""
    return {
        name: getattr(dataset, name)
        for name in ("sensors", "containers", "vessels", "anomalies")
    }


def get_exported_port_state(dataset: Dataset) -> PortState:
    """Return the port state at export time, with an empty events table."""
    return PortState(
        sensors=dataset.sensors,
        containers=dataset.containers,
        vessels=dataset.vessels,
        sensor_events=SENSOR_EVENTS.empty(dataset.spark),
        anomalies=to_anomaly_schema(dataset.anomalies),
    )
