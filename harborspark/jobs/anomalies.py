"""Anomaly jobs: detect offline sensors, resolve anomalies and dispatch alerts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.jobs import steps
from harborspark.jobs.compaction import compact_tables
from harborspark.operators import liveness, resolutions
from harborspark.operators.alerts import AlertChannel, send_alerts
from harborspark.scaling.frames import null_safe_anti_join
from harborspark.settings import Limits
from harborspark.sources.store import Store
from harborspark.tables import (
    ALERT_OUTBOX,
    ANOMALIES,
    DELIVERY_LOG,
    REFUSED_REQUESTS,
    RESOLUTION_REQUESTS,
    RESOLUTIONS,
    SENSORS,
    TOTALS,
    Table,
)


def sweep_offline_sensors(
    store: Store, as_of: datetime, limits: Limits = Limits()
) -> None:
    """Deactivate each sensor that is silent at ``as_of``, record an anomaly and queue an alert."""
    with store.transaction("sweep") as txn:
        sensors = txn.before.read(SENSORS)
        silent_sensors = txn.scratch.keep(
            liveness.find_silent_sensors(sensors, as_of, limits)
        )
        if not silent_sensors.isEmpty():
            txn.upsert(
                SENSORS, liveness.deactivate_sensors(silent_sensors, as_of, limits)
            )
            steps.store_anomalies_and_queue_alerts(
                txn, liveness.offline_anomalies(silent_sensors, limits), limits
            )
    compact_tables(store, txn.tables)


def resolve(store: Store, requests: DataFrame) -> None:
    """Merge resolution requests into the anomaly table and log those that cannot be applied.

    The anomaly table is scanned once and none of its files are rewritten: resolutions that change
    a row are stored separately and merged on read.
    """
    with store.transaction("resolve") as txn:
        snapshot = txn.before
        matched = txn.scratch.keep(
            resolutions.match_requests(snapshot.read(ANOMALIES), requests)
        )
        refused = resolutions.filter_refused_requests(matched)
        already_logged = snapshot.read(REFUSED_REQUESTS)
        txn.append(
            REFUSED_REQUESTS,
            null_safe_anti_join(refused, already_logged, RESOLUTION_REQUESTS.columns),
        )

        changed_resolutions = resolutions.get_changed_resolutions(matched)
        txn.upsert(RESOLUTIONS, changed_resolutions)
        newly_resolved = changed_resolutions.where(
            ~F.col("anomaly.is_resolved")
        ).groupBy("anomaly.severity")
        txn.append(TOTALS, newly_resolved.agg(F.count("*").alias("resolved")))
    compact_tables(store, txn.tables)


def dispatch_alerts(
    store: Store, channel: AlertChannel, outbox: Table = ALERT_OUTBOX
) -> None:
    """Attempt to send each queued alert once, then move it to the delivery log with its outcome.

    If the channel is not configured, nothing is sent and the alerts stay queued.
    """
    with store.transaction("dispatch") as txn:
        if channel.is_configured and txn.before.folders(outbox):
            txn.append(DELIVERY_LOG, send_alerts(txn.before.read(outbox), channel))
            txn.clear(outbox)
    compact_tables(store, [DELIVERY_LOG])
