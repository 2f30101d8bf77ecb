"""Streaming queries that consume typed readings.

State is kept in the store's tables between micro-batches, so these queries reuse the batch
operators, including their hot-key handling, and the state can be queried like any other table. No
query uses a watermark, because late readings must never be dropped.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harborspark.functions.time import from_micros
from harborspark.jobs import steps
from harborspark.operators.events import with_event_month
from harborspark.operators.rules import detect_rule_anomalies
from harborspark.settings import Limits
from harborspark.sources.store import Snapshot, Store, Transaction
from harborspark.streaming.runner import start_transactional_query
from harborspark.tables import READING_ARCHIVE

LATEST_ARRIVAL = "latest_arrival"


def get_latest_arrival(snapshot: Snapshot) -> datetime | None:
    """Return the latest arrival time committed to this store by :func:`start_reading_processing`."""
    micros = snapshot.notes.get(LATEST_ARRIVAL)
    return None if micros is None else from_micros(micros)


def start_archiving(
    readings: DataFrame, store: Store, interval: timedelta | None = None
) -> StreamingQuery:
    """Append the readings, unrounded, to the monthly reading archive."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(READING_ARCHIVE, with_event_month(batch))

    return start_transactional_query(
        readings, store, "archive", process_batch, interval
    )


def start_container_tracking(
    readings: DataFrame,
    store: Store,
    limits: Limits = Limits(),
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Keep the container table's positions, vessels, statuses and flags up to date."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        steps.assess_and_update_containers(txn, batch, limits)

    return start_transactional_query(
        readings, store, "containers", process_batch, interval
    )


def start_anomaly_detection(
    readings: DataFrame,
    store: Store,
    limits: Limits = Limits(),
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Detect anomalies as readings arrive. Also updates containers, whose positions it needs."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        steps.store_anomalies(
            txn,
            detect_rule_anomalies(
                steps.assess_and_update_containers(txn, batch, limits), limits
            ),
        )

    return start_transactional_query(readings, store, "detect", process_batch, interval)


def start_reading_processing(
    readings: DataFrame,
    store: Store,
    limits: Limits = Limits(),
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Process readings into events, anomalies, alerts and state, updating all tables atomically."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        steps.apply_readings(txn, batch, limits)
        previous_arrival = F.lit(txn.before.notes.get(LATEST_ARRIVAL))
        latest_arrival = F.greatest(
            F.max(F.unix_micros("received_at")), previous_arrival
        )
        txn.notes[LATEST_ARRIVAL] = batch.agg(latest_arrival).first()[0]

    return start_transactional_query(
        readings, store, "readings", process_batch, interval
    )
