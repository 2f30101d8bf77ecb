"""Refresh the gold KPIs on a timer and keep the lake's replica in sync."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from harborspark.functions.time import as_utc
from harborspark.jobs.lake import list_lake_days, replicate_day
from harborspark.operators.kpis import build_gold_document
from harborspark.settings import LookbackWindows
from harborspark.sources.store import Snapshot, Store, between
from harborspark.streaming.runner import Timer
from harborspark.tables import GOLD, SENSOR_EVENTS, SENSORS, TOTALS

GOLD_INTERVAL = timedelta(seconds=10)

SnapshotClock = Callable[[Snapshot], datetime | None]


def wall_clock(_: Snapshot) -> datetime:
    """Return the current UTC time, ignoring the snapshot."""
    return datetime.now(UTC)


class GoldRefresher:
    """Appends one gold document per refresh, each built from a single snapshot of ``store``.

    A refresh reads the sensors, the events in the lookback window and the store's running totals.
    """

    def __init__(
        self,
        store: Store,
        replica: Store | None = None,
        lookbacks: LookbackWindows = LookbackWindows(),
    ):
        self._store = store
        self._replica = replica
        self._look_backs = lookbacks
        self._replicated: Snapshot | None = None

    def refresh(self, clock: SnapshotClock = wall_clock) -> None:
        """Append a document timestamped by ``clock`` and replicate. No-op if it returns None."""
        snapshot = self._store.snapshot()
        if as_of := clock(snapshot):
            first_month = (as_utc(as_of) - self._look_backs.zone_stats).isoformat()[:7]
            events = snapshot.read(SENSOR_EVENTS, between(first_month, "9999-12"))
            document = build_gold_document(
                snapshot.read(SENSORS),
                events,
                snapshot.read(TOTALS),
                as_of,
                self._look_backs,
            )
            with self._store.transaction("gold") as txn:
                txn.append(GOLD, document)
            if self._replica:
                self._replicate()

    def start(
        self, interval: timedelta = GOLD_INTERVAL, clock: SnapshotClock = wall_clock
    ) -> Timer:
        """Refresh every ``interval``, whether or not new data has arrived."""
        return Timer(self._store.spark, interval, lambda: self.refresh(clock))

    def _replicate(self) -> None:
        """Replicate the current day and any day changed since the last fully successful run."""
        snapshot = self._store.snapshot()
        results = [
            replicate_day(snapshot, self._replica, day, only_additions=True)
            for day in list_lake_days(snapshot, since=self._replicated)
        ]
        if not any("failed" in result.values() for result in results):
            self._replicated = snapshot
