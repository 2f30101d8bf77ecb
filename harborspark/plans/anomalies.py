"""Batch plans for anomaly detection, resolution and alerting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborspark.jobs import anomalies as jobs
from harborspark.operators import liveness, movement, rules
from harborspark.operators.alerts import AlertChannel, render_alerts
from harborspark.operators.resolutions import find_refused_requests
from harborspark.operators.state import upsert_sensors
from harborspark.plans.workspace import Period, create_store
from harborspark.settings import Limits
from harborspark.sources.dataset import Dataset
from harborspark.tables import ALERT_OUTBOX, ANOMALIES, DELIVERY_LOG


def container_displacement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance between each reading and its container's previously stored position."""
    dataset = Dataset(spark, folder)
    displacements = movement.container_displacement(
        dataset.readings, dataset.containers
    )
    return displacements.select(
        "seq", "container_id", "prev_lat", "prev_lon", "distance_m"
    )


def detect_anomalies(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Apply the six anomaly rules, returning one row per reading and violated rule."""
    return _detect_rule_anomalies(Dataset(spark, folder), limits).select(
        *rules.VIOLATION_COLUMNS
    )


def describe_anomalies(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Return a deterministic ID and a human-readable description for each rule violation."""
    return _detect_rule_anomalies(Dataset(spark, folder), limits).select(
        "seq", "anomaly_type", F.col("id").alias("anomaly_id"), "description"
    )


def offline_episodes(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Reconstruct the offline anomalies that the per-minute sweep would raise over the period."""
    dataset = Dataset(spark, folder)
    states = liveness.replay_sweeps(
        dataset.sensors, dataset.readings, period.start, period.end, limits
    )
    return liveness.offline_anomalies(states, limits).select(*liveness.EPISODE_COLUMNS)


def offline_sweep(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Run one sweep at period end, deactivating offline sensors and raising anomalies and alerts."""
    dataset = Dataset(spark, folder)
    store = create_store(
        spark, sensors=upsert_sensors(dataset.sensors, dataset.readings)
    )
    jobs.sweep_offline_sensors(store, period.end, limits)
    return store.read(ANOMALIES).select(*liveness.EPISODE_COLUMNS, "description")


def resolve_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the operators' resolution requests into the anomaly table."""
    dataset = Dataset(spark, folder)
    store = create_store(spark, anomalies=dataset.anomalies)
    jobs.resolve(store, dataset.resolution_requests)
    return store.read(ANOMALIES).select(
        "id", "is_resolved", "resolved_at", "resolved_by"
    )


def refused_resolutions(spark: SparkSession, folder: str) -> DataFrame:
    """List rejected resolution requests with their reasons, so operators can resubmit them."""
    dataset = Dataset(spark, folder)
    return find_refused_requests(dataset.anomalies, dataset.resolution_requests)


def alert_outbox(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Render the chat message for every anomaly."""
    return render_alerts(Dataset(spark, folder).anomalies, limits)


def rehearse_delivery(alert: dict[str, str]) -> None:
    """Simulate delivery for dry runs. Sends nothing, and raises on GPS alerts to mimic a failure."""
    if alert["anomaly_type"] == "INVALID_GPS":
        raise ConnectionError("rehearsed failure")


def alert_dispatch(
    spark: SparkSession,
    folder: str,
    channel: AlertChannel = AlertChannel(
        rehearse_delivery, bot_id="dry-run", chat_id="dry-run"
    ),
) -> DataFrame:
    """Send one alert per anomaly through ``channel`` and return the delivery log."""
    store = create_store(spark)
    with store.transaction("queue") as txn:
        txn.append(ALERT_OUTBOX, alert_outbox(spark, folder))
    jobs.dispatch_alerts(store, channel)
    return store.read(DELIVERY_LOG).drop("error")


def _detect_rule_anomalies(dataset: Dataset, limits: Limits) -> DataFrame:
    return rules.detect_rule_anomalies(
        movement.with_displacement(dataset.readings, dataset.containers), limits
    )
