"""Helpers for writing a stream to a store transactionally and running periodic actions."""

import logging
import threading
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext, suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from harborspark.jobs.compaction import compact_tables
from harborspark.session import configured
from harborspark.sources.scratch import ScratchSpace
from harborspark.sources.store import CommitConflictError, Store, Transaction
from harborspark.tables import Table

MAX_CONFLICT_RETRIES = 3

log = logging.getLogger(__name__)


def start_transactional_query(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: timedelta | None = None,
    guard: AbstractContextManager = nullcontext(),
    merges_files: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch in its own transaction.

    The batch ID is committed with the batch's writes, which makes them idempotent: if Spark stops
    before checkpointing a batch and replays it, the replay is skipped. A batch that conflicts with
    another job's commit is retried against the latest snapshot. ``name`` must be unique within the
    store. ``guard`` is held while a batch is processed.

    A batch writes only its own rows. With ``merges_files``, small folders are compacted in separate
    commits: in the background if the query has an ``interval``, otherwise between batches.
    """
    last_batch_key = f"last_batch/{name}"
    compaction_lock = threading.Lock()

    def run_compaction(tables: set[Table]) -> None:
        try:
            compact_tables(store, tables)
        except Exception:
            log.exception(
                "merging small files failed and will be tried again after the next batch"
            )
        finally:
            compaction_lock.release()

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with guard, store.transaction(name) as txn:
            last_batch_id = txn.before.notes.get(last_batch_key, -1)
            if batch_id > last_batch_id:
                process_batch(txn, batch)
                txn.notes[last_batch_key] = batch_id
            elif batch_id == last_batch_id:
                # Force evaluation: a stateful query saves its state only when the batch is computed.
                batch.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(f"the checkpoint of {name} is older than the store")
        if merges_files and compaction_lock.acquire(blocking=False):
            if interval is None:
                run_compaction(txn.tables)
            else:
                threading.Thread(
                    target=run_compaction, args=[txn.tables], daemon=True
                ).start()

    def commit_with_retry(batch: DataFrame, batch_id: int) -> None:
        for _ in range(MAX_CONFLICT_RETRIES):
            with suppress(CommitConflictError):
                return commit_batch(batch, batch_id)
        return commit_batch(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_with_retry)
    return _start(writer, store.root / f"_checkpoints/{name}", interval)


def start_upsert_query(
    aggregate: DataFrame, store: Store, table: Table, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a query that keeps ``table`` in sync with a streaming aggregate by upserting changes."""
    return start_transactional_query(
        aggregate,
        store,
        table.name,
        lambda txn, batch: txn.upsert(table, batch),
        interval,
    )


def use_disk_state_store(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which new queries use RocksDB, for state too large for the heap."""
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    settings = {
        "spark.sql.streaming.stateStore.providerClass": provider,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return configured(spark, settings)


class Timer:
    """Calls ``action`` immediately and then every ``interval``. Failures are logged, not raised."""

    def __init__(
        self, spark: SparkSession, interval: timedelta, action: Callable[[], object]
    ):
        self._action = action
        self._busy = threading.Lock()
        self._stopped = False
        ticks = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        writer = ticks.writeStream.foreachBatch(lambda _batch, _batch_id: self._tick())
        self._scratch = ScratchSpace(spark)
        self.query = _start(writer, self._scratch.new_location(), interval)

    def stop(self) -> None:
        """Wait for any running action to finish, then stop the timer."""
        with self._busy:
            self._stopped = True
        self.query.stop()
        self._scratch.close()

    def _tick(self) -> None:
        with self._busy:
            try:
                if not self._stopped:
                    self._action()
            except Exception:
                log.exception(
                    "a timed action failed and will be tried again at its next turn"
                )


def _start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: timedelta | None
) -> StreamingQuery:
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval.total_seconds()} seconds")
    return writer.option("checkpointLocation", checkpoint_dir).start()
