"""Serve the final port state to the gold layer, SQL clients, a database and the dashboard."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from harborspark.jobs import anomalies, lake, loading, steps
from harborspark.operators.dashboard import Dashboard
from harborspark.operators.kpis import flatten_gold_documents
from harborspark.operators.port import PortState
from harborspark.operators.rules import assess_readings
from harborspark.plans.workspace import (
    Period,
    get_exported_port_state,
    get_exported_tables,
    generate_view_prefix,
    create_store,
)
from harborspark.scaling.frames import union_by_name
from harborspark.settings import Limits
from harborspark.sources.catalog import publish, set_as_of
from harborspark.sources.dataset import Dataset
from harborspark.sources.relational import Database
from harborspark.sources.scratch import (
    ScratchSpace,
    new_scratch_path,
    is_local_mode,
    materialize,
)
from harborspark.tables import GOLD, MONITORING_TABLES, SENSOR_READINGS

JDBC_URL_SETTING = "spark.harborspark.jdbcUrl"

# Reading columns that neither the gold layer nor the dashboard depends on.
UNUSED_REPORT_COLUMNS = (
    "vessel_id",
    "heading_degrees",
    "humidity",
    "load_percentage",
    "operating_hours",
)

# SQL expressions that summarise each view's rows: (item key, total count, marked count, timestamp).
VIEW_DIGESTS = {
    "v_live_sensor_stats": ("zone", "total_events_1h", "anomaly_count", "NULL"),
    "v_sensor_health": ("sensor_id", "events_last_hour", "is_active", "last_heartbeat"),
    "v_container_positions": ("container_id", "1", "is_flagged", "last_seen"),
    "v_vessel_status": ("vessel_id", "container_count", "flagged_containers", "NULL"),
    "v_anomaly_summary": (
        "concat_ws('/', anomaly_type, severity, coalesce(zone, ''))",
        "total_count",
        "open_count",
        "latest_occurrence",
    ),
}


def gold_snapshot(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Append the end-of-period KPI document to the gold table and return its flattened metrics."""
    dataset = Dataset(spark, folder)
    store = create_store(spark)
    state = _build_state_after_readings(
        dataset, limits, unused=(*UNUSED_REPORT_COLUMNS, "event_id", "signal_strength")
    )
    lake.append_gold(store, state, period.end)
    return flatten_gold_documents(store.read(GOLD))


def dashboard_refresh(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Return all dashboard tiles after the readings, resolution requests and an offline sweep."""
    dataset = Dataset(spark, folder)
    state = _build_state_after_readings(dataset, limits, unused=UNUSED_REPORT_COLUMNS)
    state = replace(state, sensors=materialize(state.sensors))
    state = state.after_resolutions(dataset.resolution_requests).after_sweep(
        period.end, limits
    )
    return Dashboard.of(state, period.end, limits).tiles()


def publish_serving_views(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Write the five tables, publish them with the five SQL views, and return their row counts."""
    store = create_store(
        spark, **vars(_build_state_after_readings(Dataset(spark, folder), limits))
    )
    return union_by_name(
        spark.sql(
            f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS row_count FROM {name}"
        )
        for name, kind in publish(
            store, period.end, prefix=generate_view_prefix()
        ).KINDS.items()
    )


def serve_live_views(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Publish the views once and query them from a second session before and after three commits.

    The commits apply all readings, all resolution requests and an end-of-period offline sweep.
    """
    dataset = Dataset(spark, folder)
    events_df = loading.prepare_exported_events(dataset.stored_events, dataset.readings)
    store = create_store(spark, sensor_events=events_df, **get_exported_tables(dataset))
    client_session = spark.newSession()
    publish(store, prefix=generate_view_prefix()).attach(client_session)

    def query_views(stage: str, as_of: datetime) -> DataFrame:
        set_as_of(client_session, as_of)
        return union_by_name(
            client_session.sql(f"""
                SELECT '{stage}' AS stage, '{view}' AS view_name, coalesce({item}, '') AS item,
                       bigint({total}) AS total, bigint({marked}) AS marked,
                       timestamp({latest_at}) AS latest_at
                FROM {view}""")
            for view, (item, total, marked, latest_at) in VIEW_DIGESTS.items()
        )

    before_df = query_views("before", period.start)
    with store.transaction("load") as txn:
        steps.apply_readings(txn, dataset.readings, limits)
    anomalies.resolve(store, dataset.resolution_requests)
    anomalies.sweep_offline_sensors(store, period.end, limits)
    return ScratchSpace(spark).keep(before_df.union(query_views("after", period.end)))


def export_to_relational_store(
    spark: SparkSession,
    folder: str,
    database: Database | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Export the store to a database before and after loading the readings, then reconcile them.

    Returns each table's source, target and mismatched row counts, reading the target back from the
    database. If ``database`` is not given, uses the URL in the ``JDBC_URL_SETTING`` session config,
    then falls back to an embedded Derby database, which only works in local mode.
    """
    dataset = Dataset(spark, folder)
    database = database or _get_session_database(spark)
    store = create_store(spark, **get_exported_tables(dataset))
    database.export(store.snapshot())
    with store.transaction("load") as txn:
        steps.apply_readings(txn, dataset.readings, limits)
    final_snapshot = store.snapshot()
    database.export(final_snapshot)
    return union_by_name(
        database.reconcile(final_snapshot, table) for table in MONITORING_TABLES
    )


def _build_state_after_readings(
    dataset: Dataset, limits: Limits, unused: Sequence[str] = ()
) -> PortState:
    """Assess the readings once for all tables, pruning ``unused`` columns before the shuffle."""
    pruned_df = SENSOR_READINGS.conform(dataset.readings.drop(*unused))
    assessed_df = materialize(assess_readings(pruned_df, dataset.containers, limits))
    return get_exported_port_state(dataset).after_readings(assessed_df, limits)


def _get_session_database(spark: SparkSession) -> Database:
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        return Database(url)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {JDBC_URL_SETTING} to a database that all executors can reach"
        )
    db_path = urlparse(new_scratch_path(spark, "database")).path
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{db_path}.log")
    return Database(f"jdbc:derby:{db_path};create=true")
