"""Initialize a store and load its registries."""

from datetime import datetime

from pyspark.sql import DataFrame

from harborspark.jobs import steps
from harborspark.jobs.compaction import compact_tables
from harborspark.operators.kpis import container_summary
from harborspark.operators.registry import (
    SENSOR_REGISTRY,
    VESSEL_REGISTRY,
    RegistrySpec,
)
from harborspark.operators.rules import to_anomaly_schema
from harborspark.sources.catalog import publish
from harborspark.sources.store import Store
from harborspark.tables import ANOMALIES, CONTAINERS, MONITORING_TABLES, TOTALS


def create_tables(store: Store, **seed_data: DataFrame) -> None:
    """Create any of the five monitoring tables that do not exist yet.

    Each new table is seeded from the ``seed_data`` entry with its name, or left empty.
    """
    with store.transaction("create") as txn:
        for table in MONITORING_TABLES:
            if table.name in txn.before.tables:
                continue
            txn.clear(table)
            if (df := seed_data.get(table.name)) is None:
                continue
            if table is ANOMALIES:
                steps.store_anomalies(txn, to_anomaly_schema(df))
            else:
                txn.append(table, df)
            if table is CONTAINERS:
                txn.append(TOTALS, container_summary(df))


def load_registry(
    store: Store, registry: RegistrySpec, lines: DataFrame, loaded_at: datetime
) -> None:
    """Insert the valid lines whose ID is not yet in the registry table."""
    with store.transaction("register") as txn:
        new_rows = txn.scratch.keep(
            registry.new_rows(txn.before.read(registry.table), lines, loaded_at)
        )
        if not new_rows.isEmpty():
            txn.upsert(registry.table, new_rows)
    compact_tables(store, txn.tables)


def init_store(
    store: Store,
    sensor_lines: DataFrame,
    vessel_lines: DataFrame,
    loaded_at: datetime,
    prefix: str = "",
) -> None:
    """Create the tables, load both registries and :func:`publish` the tables and views."""
    create_tables(store)
    load_registry(store, SENSOR_REGISTRY, sensor_lines, loaded_at)
    load_registry(store, VESSEL_REGISTRY, vessel_lines, loaded_at)
    publish(store, prefix=prefix)
