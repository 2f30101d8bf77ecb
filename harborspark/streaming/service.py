"""Entry point for the end-to-end streaming monitoring service."""

import json
import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from harborspark import tables
from harborspark.functions.time import floor_datetime
from harborspark.jobs import steps
from harborspark.jobs.anomalies import dispatch_alerts
from harborspark.jobs.compaction import MIN_FOLDERS_PER_MERGE, compact_tables
from harborspark.operators.alerts import AlertChannel, AlertWording
from harborspark.operators.validation import get_accepted_readings
from harborspark.settings import Limits, LookbackWindows
from harborspark.sources.store import Store, Transaction
from harborspark.streaming.gold import GOLD_INTERVAL, GoldRefresher
from harborspark.streaming.liveness import SensorLivenessMonitor, swept_until
from harborspark.streaming.messages import validate_batch
from harborspark.streaming.runner import Timer, start_transactional_query

POLL_SECONDS = 0.5
GROWING_TABLES = (
    *tables.MONITORING_TABLES,
    *tables.LAKE_TIERS,
    tables.QUARANTINE,
    tables.TOTALS,
    tables.EARLY_READINGS,
)


@dataclass(frozen=True)
class ServiceSettings:
    """Storage paths, thresholds and intervals for the service.

    ``sweeps_after`` and ``sweeps_until`` restrict liveness sweeps to a time range, for replays.
    ``arrival_grace`` is the maximum delay between a message's arrival timestamp and Spark seeing
    it; wall-clock sweeps lag by that amount. ``partitions`` is the number of broker partitions that
    the sweeps wait for; see :class:`SensorLivenessMonitor`. ``accept_disorder`` treats files
    delivered out of order as late data instead of stopping the service.
    """

    store: str
    replica: str | None = None
    limits: Limits = Limits()
    look_backs: LookbackWindows = LookbackWindows()
    wording: AlertWording = AlertWording()
    alerts: AlertChannel | None = None
    sweeps_after: datetime | None = None
    sweeps_until: datetime | None = None
    batch_interval: timedelta = timedelta(seconds=5)
    gold_interval: timedelta = GOLD_INTERVAL
    merge_interval: timedelta = timedelta(minutes=1)
    arrival_grace: timedelta = timedelta(seconds=10)
    partitions: int = 1
    accept_disorder: bool = False


class MonitoringService:
    """Ingests a stream of raw ``messages`` into the data lake and the monitoring tables.

    Each micro-batch is a single commit covering bronze, silver, quarantine, events, anomalies,
    alerts, sensors, containers and any liveness sweeps that are due. Run it continuously with
    :meth:`start`, or on a schedule with :meth:`run_once`. Either mode resumes from where the
    previous run stopped, whichever mode that run used.
    """

    def __init__(self, messages: DataFrame, settings: ServiceSettings):
        spark = messages.sparkSession
        self.store = Store(spark, settings.store)
        self.replica = Store(spark, settings.replica) if settings.replica else None
        self._messages = messages
        self._settings = settings
        self._watch = SensorLivenessMonitor(
            settings.limits,
            settings.sweeps_after,
            settings.sweeps_until,
            settings.wording,
            settings.partitions,
        )
        self._gold = GoldRefresher(self.store, self.replica, settings.look_backs)
        self._sensor_writer = threading.Lock()
        self._consumer: StreamingQuery | None = None
        self._timers: list[Timer] = []

    def consume_available(self) -> None:
        """Process all currently available messages, then return."""
        self._consume(interval=None).awaitTermination()

    def catch_up(self, complete_until: datetime | None = None) -> None:
        """Process available messages, refresh the gold layer and send pending alerts.

        If the input is known to be complete up to some time, pass it as ``complete_until`` to run
        liveness sweeps up to that time.
        """
        self.consume_available()
        if complete_until:
            self._watch.sweep_through(self.store, complete_until)
        self._gold.refresh(clock=swept_until)
        self._send_alerts()

    def run_once(self, run_at: datetime | None = None) -> None:
        """Catch up, sweep through ``run_at`` even if the feed is down, and compact small files.

        Intended for scheduled runs. ``run_at`` defaults to now minus ``arrival_grace``, to allow
        for in-flight messages.
        """
        self.catch_up(run_at or datetime.now(UTC) - self._settings.arrival_grace)
        self.merge_small_files(at_least=2)

    def merge_small_files(self, at_least: int = MIN_FOLDERS_PER_MERGE) -> None:
        """Compact the small data directories of every table that grows as the service runs."""
        alert_channel = self._settings.alerts
        # Dispatch drains the outbox, and compacting it concurrently would send duplicate alerts.
        outbox_tables = (
            []
            if alert_channel and alert_channel.is_configured
            else [tables.ALERT_OUTBOX]
        )
        compact_tables(self.store, [*GROWING_TABLES, *outbox_tables], at_least)

    def start(self) -> None:
        """Start the consumer and timers for idle sweeps, gold refresh, compaction and alerts."""
        spark, settings = self.store.spark, self._settings
        self._consumer = self._consume(settings.batch_interval)
        self._timers = [
            Timer(spark, settings.batch_interval, self._sweep_if_caught_up),
            self._gold.start(settings.gold_interval),
            Timer(spark, settings.merge_interval, self.merge_small_files),
        ]
        if settings.alerts:
            self._timers.append(
                Timer(spark, settings.batch_interval, self._send_alerts)
            )

    def wait(self, is_done: Callable[[], bool]) -> None:
        """Block until ``is_done()`` is true or the consumer terminates; raise if it failed."""
        while not is_done():
            if self._consumer.awaitTermination(POLL_SECONDS):
                return

    def stop(self) -> None:
        """Stop gracefully, letting running timer callbacks and the current micro-batch finish."""
        while self._timers:
            self._timers.pop().stop()
        with self._sensor_writer:
            consumer, self._consumer = self._consumer, None
        if consumer:
            consumer.stop()

    def has_swept(self, until: datetime) -> bool:
        """Return whether all liveness sweeps up to ``until`` are committed."""
        last_sweep_time = swept_until(self.store.snapshot())
        return last_sweep_time is not None and last_sweep_time >= until

    def run_to_present(self) -> None:
        """Run continuously until all sweeps due at the time of the call have completed."""
        settings = self._settings
        target_time = floor_datetime(
            datetime.now(UTC) - settings.arrival_grace, settings.limits.sweep_period
        )
        self.start()
        try:
            self.wait(lambda: self.has_swept(target_time))
        finally:
            self.stop()

    def health(self) -> dict:
        """Return the consumer status, store version and sweep progress."""
        snapshot = self.store.snapshot()
        return {
            "consumer_running": bool(self._consumer and self._consumer.isActive),
            "version": snapshot.version,
            "swept_until": swept_until(snapshot),
        }

    def _consume(self, interval: timedelta | None) -> StreamingQuery:
        return start_transactional_query(
            self._messages,
            self.store,
            "service",
            self._apply,
            interval,
            guard=self._sensor_writer,
            merges_files=interval is None,
        )

    def _apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        limits = self._settings.limits
        validated_df = validate_batch(txn, batch_df, self._settings.accept_disorder)
        steps.append_to_lake(txn, validated_df)
        readings_df = get_accepted_readings(validated_df)
        rule_anomalies_df = steps.record_events(txn, readings_df, limits)
        anomalies_df = rule_anomalies_df.unionByName(
            self._watch.hear(txn, readings_df, validated_df)
        )
        steps.store_anomalies_and_queue_alerts(
            txn, anomalies_df, limits, self._settings.wording
        )

    def _sweep_if_caught_up(self) -> None:
        """Advance sweeps by wall-clock time once caught up, so idle partitions don't block them."""
        settings = self._settings
        if caught_up_time := get_caught_up_time(
            self._consumer, settings.batch_interval
        ):
            with self._sensor_writer:
                self._watch.sweep_through(
                    self.store, caught_up_time - settings.arrival_grace
                )

    def _send_alerts(self) -> None:
        if self._settings.alerts:
            dispatch_alerts(self.store, self._settings.alerts)


def get_caught_up_time(
    consumer: StreamingQuery, interval: timedelta
) -> datetime | None:
    """Return a time as of which ``consumer`` is known to have read all source data, or None.

    The consumer is caught up if it is idle, or if its last micro-batch reached the broker's latest
    offset on every partition.
    """
    last_poll_time = datetime.now(UTC) - interval
    status = consumer.status
    if status["message"].startswith("Waiting") and not status["isDataAvailable"]:
        return last_poll_time
    if progress := consumer.lastProgress:
        report = json.loads(progress.json)
        if all(
            source["endOffset"] == source.get("latestOffset")
            for source in report["sources"]
        ):
            return datetime.fromisoformat(report["timestamp"])
    return None
