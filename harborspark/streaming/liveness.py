"""Monitor a stream of readings for sensors that stop reporting."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harborspark.functions.time import (
    MICROSECOND,
    as_utc,
    from_micros,
    timestamp_literal,
    floor_datetime,
    to_micros,
    utc_hour,
)
from harborspark.jobs import steps
from harborspark.operators import liveness
from harborspark.operators.alerts import AlertWording
from harborspark.operators.state import merge_sensors
from harborspark.scaling.frames import union_by_name
from harborspark.settings import Limits
from harborspark.sources.store import Snapshot, Store, Transaction, between
from harborspark.streaming.runner import start_transactional_query
from harborspark.tables import ANOMALIES, EARLY_READINGS, SENSOR_READINGS, SENSORS

SWEPT_UNTIL = "swept_until"
# Metadata key for the earliest and latest arrival time of each broker partition.
ARRIVALS = "arrivals"


def swept_until(snapshot: Snapshot) -> datetime | None:
    """Return the time up to which :class:`SensorLivenessMonitor` has run this store's sweeps."""
    micros = snapshot.notes.get(SWEPT_UNTIL)
    return None if micros is None else from_micros(micros)


@dataclass(frozen=True)
class SensorLivenessMonitor:
    """Updates the sensor table and runs each sweep once, when the arrival watermark passes it.

    The watermark is based on ``received_at``, so processing a backlog yields the same anomalies as
    processing in real time. Sweeps begin after ``start`` (by default the first arrival) and stop at
    ``end``.

    The slowest broker partition sets the watermark, even if the batch has no messages from it.
    Readings ahead of the watermark are buffered in a table until it catches up. An idle partition
    therefore delays sweeps until :meth:`sweep_through` is called, but none is skipped. The
    watermark is also held back until ``partitions`` distinct partitions have been seen.
    """

    limits: Limits = Limits()
    start: datetime | None = None
    end: datetime | None = None
    wording: AlertWording = AlertWording()
    partitions: int = 1

    def hear(
        self, txn: Transaction, readings: DataFrame, arrivals: DataFrame
    ) -> DataFrame:
        """Process a batch of readings and return the newly confirmed offline anomalies.

        ``arrivals`` is the unfiltered batch, since rejected messages also advance the watermark. A
        sweep due exactly at the latest arrival time is deferred, because more messages with that
        timestamp may follow.
        """
        partition = F.col("partition") if "partition" in arrivals.columns else F.lit(0)
        arrival_micros = F.unix_micros("received_at")
        batch_ranges = (
            arrivals.groupBy(partition.cast("string"))
            .agg(F.min(arrival_micros), F.max(arrival_micros))
            .collect()
        )
        if not batch_ranges:
            return ANOMALIES.empty(readings.sparkSession)
        arrival_ranges = txn.notes[ARRIVALS] = dict(txn.before.notes.get(ARRIVALS, {}))
        for partition_id, *bounds in batch_ranges:
            bounds += arrival_ranges.get(partition_id, [])
            arrival_ranges[partition_id] = [min(bounds), max(bounds)]
        if len(arrival_ranges) < self.partitions:
            txn.append(EARLY_READINGS, self._waiting(readings))
            return ANOMALIES.empty(readings.sparkSession)
        return self._advance(
            txn, readings, from_micros(min(map(max, arrival_ranges.values())) - 1)
        )

    def sweep_through(self, store: Store, until: datetime) -> None:
        """Run the sweeps up to ``until``. Call only once all arrivals up to then are processed."""
        with store.transaction("sweep") as txn:
            watermark = swept_until(txn.before)
            has_buffered = bool(txn.before.folders(EARLY_READINGS))
            target_time = (
                as_utc(until)
                if has_buffered
                else floor_datetime(until, self.limits.sweep_period)
            )
            if watermark is None or watermark < target_time:
                anomalies = self._advance(
                    txn, SENSOR_READINGS.empty(store.spark), until
                )
                steps.store_anomalies_and_queue_alerts(
                    txn, anomalies, self.limits, self.wording
                )

    def _advance(
        self, txn: Transaction, readings: DataFrame, until: datetime
    ) -> DataFrame:
        arrival_ranges = (txn.before.notes | txn.notes).get(ARRIVALS, {}).values()
        arrival_times = [
            from_micros(micros) for bounds in arrival_ranges for micros in bounds
        ]
        default_start = min(arrival_times) - MICROSECOND if arrival_times else until
        after = as_utc(swept_until(txn.before) or self.start or default_start)
        until = max(after, min(as_utc(until), as_utc(self.end or until)))
        latest_time = max([until, *arrival_times])
        reached_end = self.end is not None and until >= as_utc(self.end)
        readings = self._due(
            txn,
            readings,
            latest_time if reached_end else until + MICROSECOND,
            latest_time,
        )

        is_sweep_due = floor_datetime(until, self.limits.sweep_period) > after
        sensors = (
            txn.before.read(SENSORS)
            if is_sweep_due
            else SENSORS.empty(readings.sparkSession)
        )
        states = liveness.replay_sweeps(sensors, readings, after, until, self.limits)
        states = txn.scratch.keep(states)
        updates = liveness.sensor_updates_from_sweeps(states)
        existing_sensors = txn.before.lookup(SENSORS, updates)
        txn.upsert(SENSORS, merge_sensors(existing_sensors, updates, changed_only=True))
        txn.notes[SWEPT_UNTIL] = to_micros(until)
        return liveness.offline_anomalies(states, self.limits)

    def _due(
        self,
        txn: Transaction,
        readings: DataFrame,
        cutoff: datetime,
        latest_time: datetime,
    ) -> DataFrame:
        """Return the new and buffered readings that arrived by ``cutoff``, and buffer the rest."""
        hour_filter = between("", cutoff.isoformat()[:13])
        if latest_time <= cutoff and not txn.before.folders(
            EARLY_READINGS, hour_filter
        ):
            return readings
        candidates = union_by_name(
            [txn.before.read(EARLY_READINGS, hour_filter), self._waiting(readings)]
        )
        is_due = F.col("received_at") <= timestamp_literal(cutoff)
        txn.replace(EARLY_READINGS, candidates.where(~is_due), hour_filter)
        return candidates.where(is_due)

    def _waiting(self, readings: DataFrame) -> DataFrame:
        boundary_readings = liveness.select_sweep_boundary_readings(
            readings, self.limits
        )
        return boundary_readings.withColumn("arrival_hour", utc_hour("received_at"))


def start_liveness_monitoring(
    readings: DataFrame,
    store: Store,
    monitor: SensorLivenessMonitor = SensorLivenessMonitor(),
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Emit one offline anomaly and one alert per sensor outage."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        steps.store_anomalies_and_queue_alerts(
            txn, monitor.hear(txn, batch, batch), monitor.limits, monitor.wording
        )

    return start_transactional_query(
        readings, store, "liveness", process_batch, interval
    )
