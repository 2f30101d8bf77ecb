"""Operational reports: live views, KPIs and listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborspark.functions.time import timestamp_literal
from harborspark.jobs.loading import prepare_exported_events
from harborspark.operators import kpis, listings, views
from harborspark.operators.events import project_events
from harborspark.operators.movement import filter_with_predecessors
from harborspark.operators.rules import to_anomaly_schema, assess_readings
from harborspark.operators.state import upsert_sensors
from harborspark.plans.workspace import Period, get_exported_port_state, create_store
from harborspark.scaling.frames import union_by_name
from harborspark.settings import Limits, LookbackWindows
from harborspark.sources.dataset import Dataset
from harborspark.sources.scratch import materialize
from harborspark.tables import SENSOR_EVENTS

ZONE_STATS_UNUSED_COLUMNS = (
    "event_id",
    "vessel_id",
    "heading_degrees",
    "humidity",
    "operating_hours",
)
# The placeholder ID that devices send for an unreadable container, and a nonexistent ID.
DEFAULT_LOOKUP_IDS = ("XXXU0000000", "NONE0000000")


def zone_live_stats(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Return last-hour stats per zone: sensors, events, temperature, battery, anomalies, health."""
    dataset = Dataset(spark, folder)
    is_recent = F.col("event_timestamp") >= timestamp_literal(
        period.end - LookbackWindows.zone_stats
    )
    recent_df = materialize(
        filter_with_predecessors(
            dataset.readings.drop(*ZONE_STATS_UNUSED_COLUMNS), is_recent
        )
    )
    events_df = project_events(assess_readings(recent_df, dataset.containers, limits))
    return views.zone_live_stats(
        upsert_sensors(dataset.sensors, dataset.readings), events_df, period.end
    )


def sensor_health(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Return each sensor's battery, signal and heartbeat age for the last hour, stalest first."""
    return views.sort_by_staleness(_sensor_health(Dataset(spark, folder), period))


def sensor_health_bands(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Classify each sensor by battery level, signal strength and online status."""
    banded_df = views.with_health_bands(
        _sensor_health(Dataset(spark, folder), period), limits
    )
    return banded_df.select("sensor_id", "battery_band", "signal_band", "status")


def anomaly_summary(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Count anomalies from the day before the export by type, severity and zone."""
    return views.anomaly_summary(
        to_anomaly_schema(Dataset(spark, folder).anomalies), period.start
    )


def vessel_status(spark: SparkSession, folder: str) -> DataFrame:
    """List every vessel with its total and flagged container counts."""
    dataset = Dataset(spark, folder)
    return views.vessel_status(dataset.vessels, dataset.containers)


def container_positions(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Return the position and condition of containers seen in the 15 minutes before the export."""
    return views.container_positions(Dataset(spark, folder).containers, period.start)


def port_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five port-level KPIs."""
    return kpis.port_kpis(get_exported_port_state(Dataset(spark, folder)))


def severity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and resolved anomalies by severity."""
    return kpis.severity_summary(Dataset(spark, folder).anomalies)


def container_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and flagged containers."""
    return kpis.container_summary(Dataset(spark, folder).containers)


def list_sensors(
    spark: SparkSession,
    folder: str,
    zone: str | None = None,
    is_active: bool | None = True,
    limit: int | None = 100,
) -> DataFrame:
    """List sensors ordered by ID. Defaults to the first 100 active sensors."""
    return listings.list_sensors(Dataset(spark, folder).sensors, zone, is_active, limit)


def list_containers(
    spark: SparkSession,
    folder: str,
    zone: str | None = None,
    is_flagged: bool | None = True,
    vessel_id: str | None = None,
    limit: int | None = 50,
) -> DataFrame:
    """List the most recently seen containers. Defaults to 50 flagged containers."""
    containers_df = Dataset(spark, folder).containers
    return listings.list_containers(containers_df, zone, is_flagged, vessel_id, limit)


def container_history(
    spark: SparkSession,
    folder: str,
    container_id: str | None = None,
    limit: int = 50,
    limits: Limits = Limits(),
) -> DataFrame:
    """Return the latest events for a container. Defaults to the latest 50 for every container."""
    dataset = Dataset(spark, folder)
    id_filter = F.col("container_id") == container_id if container_id else F.lit(True)
    assessed_df = assess_readings(
        dataset.readings.where(id_filter), dataset.containers.where(id_filter), limits
    )
    return listings.container_history(project_events(assessed_df), container_id, limit)


def lookup_container_events(
    spark: SparkSession,
    folder: str,
    container_ids: Sequence[str] | None = None,
    limit: int = 50,
    limits: Limits = Limits(),
) -> DataFrame:
    """Load historical events and all readings into a store, then run a point lookup per container.

    ``container_ids`` defaults to the containers in the open anomaly feed plus
    ``DEFAULT_LOOKUP_IDS``.
    """
    listings.validate_limit(limit, listings.MAX_HISTORY_ROWS)
    dataset = Dataset(spark, folder)
    store = create_store(
        spark,
        sensor_events=prepare_exported_events(dataset.stored_events, dataset.readings),
    )
    with store.transaction("load") as txn:
        assessed_df = assess_readings(dataset.readings, dataset.containers, limits)
        txn.append(SENSOR_EVENTS, project_events(assessed_df))

    if container_ids is None:
        feed_df = listings.list_anomalies(
            dataset.anomalies, is_resolved=False, limit=listings.FEED_ROWS
        )
        container_ids = [
            *(row.container_id for row in feed_df.collect()),
            *DEFAULT_LOOKUP_IDS,
        ]
    events_df = store.read(SENSOR_EVENTS)
    lookup_ids = sorted(set(filter(None, container_ids)))
    history_dfs = [
        listings.container_history(events_df, lookup_id, limit)
        for lookup_id in lookup_ids
    ]
    return union_by_name(
        history_dfs or [listings.container_history(events_df, limit=0)]
    ).drop("seq")


def list_anomalies(
    spark: SparkSession,
    folder: str,
    severity: str | None = "HIGH",
    is_resolved: bool | None = True,
    anomaly_type: str | None = None,
    limit: int | None = 50,
) -> DataFrame:
    """List the latest anomalies. Defaults to 50 resolved, high-severity anomalies."""
    anomalies_df = Dataset(spark, folder).anomalies
    return listings.list_anomalies(
        anomalies_df, severity, is_resolved, anomaly_type, limit
    )


def list_vessels(
    spark: SparkSession, folder: str, status: str | None = "LOADING"
) -> DataFrame:
    """List vessels in order of arrival. Defaults to vessels that are loading."""
    return listings.list_vessels(Dataset(spark, folder).vessels, status)


def vessel_containers(
    spark: SparkSession, folder: str, vessel_id: str | None = None
) -> DataFrame:
    """Return all containers for a vessel, or for every vessel by default."""
    return listings.vessel_containers(Dataset(spark, folder).containers, vessel_id)


def open_anomaly_feed(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Return the 20 latest unresolved anomalies with their age at export time."""
    return listings.open_anomaly_feed(Dataset(spark, folder).anomalies, period.start)


def _sensor_health(dataset: Dataset, period: Period) -> DataFrame:
    """Compute sensor health. Skips rule evaluation because health does not depend on anomalies."""
    sensors_df = upsert_sensors(dataset.sensors, dataset.readings)
    return views.sensor_health(sensors_df, project_events(dataset.readings), period.end)
