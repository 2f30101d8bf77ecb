"""Pipeline steps shared by batch and streaming jobs. Each writes within the caller's transaction."""

from pyspark.sql import DataFrame

from harborspark.operators import kpis, validation
from harborspark.operators.alerts import AlertWording, render_alerts
from harborspark.operators.events import project_events
from harborspark.operators.rules import assess_readings, detect_rule_anomalies
from harborspark.operators.state import upsert_containers, upsert_sensors
from harborspark.settings import Limits
from harborspark.sources.store import Transaction
from harborspark.tables import (
    ALERT_OUTBOX,
    ANOMALIES,
    BRONZE,
    CONTAINERS,
    QUARANTINE,
    SENSOR_EVENTS,
    SENSORS,
    SILVER,
    TOTALS,
    VESSELS,
)


def validate_and_quarantine(txn: Transaction, messages: DataFrame) -> DataFrame:
    """Validate messages against the store's vessels and quarantine those that fail."""
    validated = validation.validate_messages(messages, txn.before.read(VESSELS))
    validated = txn.scratch.keep(validated)
    rejected = validation.rejected_messages(validated)
    txn.append(QUARANTINE, rejected.hint("rebalance", "reject_reason"))
    return validated


def append_to_lake(txn: Transaction, validated: DataFrame) -> None:
    """Append JSON messages to bronze and valid ones to silver, leaving payloads unchanged."""
    txn.append(BRONZE, validated.where(validation.is_json()))
    txn.append(SILVER, validated.where(validation.is_valid()))


def assess_and_update_containers(
    txn: Transaction, readings: DataFrame, limits: Limits
) -> DataFrame:
    """Assess readings against the stored container positions and upsert the container state."""
    containers = txn.scratch.keep(txn.before.lookup(CONTAINERS, readings))
    assessed = txn.scratch.keep(assess_readings(readings, containers, limits))
    txn.upsert(CONTAINERS, upsert_containers(containers, assessed, changed_only=True))
    txn.append(TOTALS, kpis.container_count_deltas(containers, assessed))
    return assessed


def record_events(txn: Transaction, readings: DataFrame, limits: Limits) -> DataFrame:
    """Assess readings, append them to the event table and return the detected anomalies."""
    assessed = assess_and_update_containers(txn, readings, limits)
    txn.append(SENSOR_EVENTS, project_events(assessed))
    return detect_rule_anomalies(assessed, limits)


def store_anomalies(txn: Transaction, anomalies: DataFrame) -> None:
    """Append anomalies to the anomaly table and update the running totals."""
    txn.append(ANOMALIES, anomalies)
    txn.append(TOTALS, kpis.severity_summary(anomalies))


def store_anomalies_and_queue_alerts(
    txn: Transaction,
    anomalies: DataFrame,
    limits: Limits,
    wording: AlertWording = AlertWording(),
) -> None:
    """Store anomalies and queue their alerts in the outbox, so both are committed atomically."""
    store_anomalies(txn, anomalies)
    txn.append(ALERT_OUTBOX, render_alerts(anomalies, limits, wording))


def apply_readings(txn: Transaction, readings: DataFrame, limits: Limits) -> None:
    """Apply readings to the event, anomaly, alert, container and sensor tables."""
    sensors = txn.before.lookup(SENSORS, readings)
    txn.upsert(SENSORS, upsert_sensors(sensors, readings, changed_only=True))
    store_anomalies_and_queue_alerts(txn, record_events(txn, readings, limits), limits)
