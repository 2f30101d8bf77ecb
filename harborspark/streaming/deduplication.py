"""Deduplicate a stream of readings so that resent measurements are counted once."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harborspark.operators.events import with_event_month
from harborspark.scaling.frames import union_by_name
from harborspark.sources.store import Store, Transaction
from harborspark.streaming.runner import start_transactional_query, use_disk_state_store
from harborspark.tables import READING_ARCHIVE

MEASUREMENTS = replace(READING_ARCHIVE, name="measurements")
MEASUREMENT_KEY = ("event_id", "sensor_id", "event_timestamp")


def start_deduplication(
    readings: DataFrame, store: Store, interval: timedelta | None = None
) -> StreamingQuery:
    """Append the first occurrence of each measurement to ``MEASUREMENTS``.

    The stream must be in ``seq`` order. ``dropDuplicates`` would keep an arbitrary duplicate, and a
    watermark would evict old keys, so the state holds just the minimum ``seq`` per measurement,
    indefinitely. Each micro-batch contains those minimums alongside its readings, and a reading is
    kept if its ``seq`` matches one of them.
    """
    min_seq_by_key = readings.groupBy(*MEASUREMENT_KEY).agg(
        F.min("seq").alias("first_seq")
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        materialized = txn.scratch.keep(batch)
        first_seqs = materialized.select(F.col("first_seq").alias("seq"))
        txn.append(
            MEASUREMENTS,
            with_event_month(materialized.join(first_seqs, "seq", "left_semi")),
        )

    combined = union_by_name([readings, min_seq_by_key.select("first_seq")])
    with use_disk_state_store(combined.sparkSession):
        return start_transactional_query(
            combined, store, "dedup", process_batch, interval
        )
