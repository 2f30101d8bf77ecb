"""Streaming queries that consume raw messages from a topic or from files."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harborspark.jobs import steps
from harborspark.operators.validation import get_accepted_readings
from harborspark.scaling.frames import repartition_if_small
from harborspark.settings import Limits
from harborspark.sources import topic
from harborspark.sources.store import Store, Transaction
from harborspark.streaming.runner import start_transactional_query
from harborspark.tables import ACCEPTED

LAST_SEQ = "last_seq"


class OutOfOrderError(RuntimeError):
    """Messages arrived out of ``seq`` order, so results would depend on batch boundaries."""


def start_lake_ingest(
    messages: DataFrame, store: Store, interval: timedelta | None = None
) -> StreamingQuery:
    """Route each message to the bronze, silver and accepted tables, as far as validation allows.

    An invalid message is quarantined with its rejection reason and never fails the query.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        validated = validate_batch(txn, batch)
        steps.append_to_lake(txn, validated)
        txn.append(ACCEPTED, get_accepted_readings(validated))

    return start_transactional_query(messages, store, "lake", process_batch, interval)


def start_message_processing(
    messages: DataFrame,
    store: Store,
    limits: Limits = Limits(),
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Process messages into events, anomalies, alerts and state, updating all tables atomically."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        steps.apply_readings(
            txn, get_accepted_readings(validate_batch(txn, batch)), limits
        )

    return start_transactional_query(
        messages, store, "process", process_batch, interval
    )


def validate_batch(
    txn: Transaction, batch: DataFrame, allow_out_of_order: bool = False
) -> DataFrame:
    """Validate one micro-batch, first assigning ``seq`` if its messages come from a broker.

    An existing ``seq`` must be greater than the last committed one. With ``allow_out_of_order``,
    messages that violate this are accepted as late arrivals.
    """
    last_seq = txn.before.notes.get(LAST_SEQ)
    if "seq" not in batch.columns:
        records = txn.scratch.keep(batch)
        txn.notes[LAST_SEQ] = (last_seq or 0) + records.count()
        return steps.validate_and_quarantine(txn, topic.number(records, last_seq or 0))

    min_seq, max_seq = batch.agg(F.min("seq"), F.max("seq")).first()
    if max_seq is not None:
        if last_seq is not None and min_seq <= last_seq and not allow_out_of_order:
            raise OutOfOrderError(
                f"seq {min_seq} came after {last_seq}; deliver files whole and in order"
            )
        txn.notes[LAST_SEQ] = max_seq if last_seq is None else max(max_seq, last_seq)
    return steps.validate_and_quarantine(txn, repartition_if_small(batch))
