"""A transactional store of Parquet and JSON tables with atomic multi-table commits.

Spark writes every change to a new batch folder, and a commit marker, written last, lists the
folders that now make up each table. Readers use the latest marker, so a job that fails midway
exposes no partial writes and can safely be rerun. No file is ever overwritten.

    root/_commits/0000000007.json
    root/sensor_events/batch=0000000007-ingest-1f0c9a2e/event_month=2026-05/part-....parquet
    root/containers/batch=0000000007-ingest-77b1d0c4/part-....parquet
"""

import json
import logging
import threading
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harborspark.scaling.frames import null_safe_anti_join
from harborspark.sources.files import NO_SUCCESS_FILE_OPTIONS, Folder
from harborspark.sources.scratch import ScratchSpace
from harborspark.tables import Table

COMMITS_DIR = "_commits"
MARKERS_KEPT = 20
MAX_PARALLEL_WRITES = 12
# For tables above this size, lookups of up to this many keys are pushed down to the scan.
SEARCHED_TABLE_BYTES = 128 * 2**20
MAX_SEARCHED_KEYS = 2000

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}
# Gzip files are not splittable, so start a new file after about 128 MB of typical messages.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 250_000,
}

PartitionFilter = Callable[[str], bool]

_COMMIT_LOCK = threading.Lock()
# Listener name -> (store location, callback to run after this process commits to that store).
_COMMIT_LISTENERS: dict[str, tuple[str, Callable[["Snapshot"], None]]] = {}

log = logging.getLogger(__name__)


def partition_filter_for_values(*values: object) -> PartitionFilter:
    """Return a filter that matches the given partition values."""
    partition_values = set(map(str, values))
    return lambda folder: _parse_partition_value(folder) in partition_values


def between(first: object, last: object) -> PartitionFilter:
    """Return a filter that matches time partitions from ``first`` to ``last``, inclusive."""
    return lambda folder: str(first) <= _parse_partition_value(folder) <= str(last)


def partition_filter_for_rows(table: Table, rows: DataFrame) -> PartitionFilter:
    """Return a filter that matches the partitions of ``table`` that ``rows`` belong to."""
    return partition_filter_for_values(
        *(value for (value,) in rows.select(table.partition).distinct().collect())
    )


class CommitConflictError(RuntimeError):
    """A concurrent job committed a conflicting change. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Snapshot:
    """The state of all tables at one commit, plus the jobs' progress metadata in ``notes``.

    ``tables`` maps each table's folders to the version that wrote their latest rows, ``sizes`` maps
    each folder to its size in bytes, and ``removals`` maps each table to the last version that may
    have deleted rows from it.
    """

    store: "Store"
    version: int = 0
    tables: dict[str, dict[str, int]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    removals: dict[str, int] = field(default_factory=dict)

    def folders(
        self, table: Table, where: PartitionFilter | None = None, after: int = 0
    ) -> list[str]:
        """List the table's folders that :meth:`read` would scan, oldest first."""
        return [
            folder
            for folder, version in self.tables.get(table.name, {}).items()
            if version > after and (where is None or where(folder))
        ]

    def partitions(
        self, table: Table, where: PartitionFilter | None = None
    ) -> list[str]:
        """Return the table's sorted partition values, optionally filtered by ``where``."""
        return sorted(
            {_parse_partition_value(folder) for folder in self.folders(table, where)}
        )

    def last_change(self, table: Table) -> int:
        """Return the last version that changed the table's rows. Compaction does not count."""
        versions = [
            self.removals.get(table.name, 0),
            *self.tables.get(table.name, {}).values(),
        ]
        return max(
            *versions, self.last_change(table.amendments) if table.amendments else 0
        )

    def read(
        self, table: Table, where: PartitionFilter | None = None, after: int = 0
    ) -> DataFrame:
        """Read the folders that match ``where`` and received rows after version ``after``.

        A table that was never written yields an empty DataFrame.
        """
        folders = self.folders(table, where, after)
        if not folders:
            return table.empty(self.store.spark)
        if not table.key or len(folders) == 1:
            return self._amended(table, self._scan(table, folders))
        upserts = self._scan(table, folders[1:])
        if len(folders) > 2:
            upserts = _get_latest_records(table, upserts)
        return _apply_upserts(
            table, self._scan(table, folders[:1]), upserts
        ).selectExpr(*table.columns)

    def changes(self, table: Table, after: int) -> DataFrame:
        """Return rows written or amended after version ``after``, plus any compacted with them."""
        new_rows = self.read(table, after=after)
        amendments = table.amendments
        if not (amendments and self.folders(amendments, after=after)):
            return new_rows
        old_rows = self.read(
            table, lambda folder: self.tables[table.name][folder] <= after
        )
        new_amendments = self.read(amendments, after=after)
        return new_rows.unionByName(
            old_rows.join(new_amendments, list(amendments.key), "left_semi")
        )

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows of a keyed table whose key appears in ``keys``.

        The semi join runs before upserts are merged, so a small batch shuffles only its own rows.
        For large tables the keys are also pushed down to the scan, which can skip pages because
        files are sorted by key.
        """
        folders = self.folders(table)
        if not folders:
            return table.empty(self.store.spark)
        distinct_keys = keys.select(*table.key).distinct()
        rows = self._scan(table, folders)
        if sum(self.sizes.get(folder, 0) for folder in folders) > SEARCHED_TABLE_BYTES:
            key_values = [key[0] for key in distinct_keys.take(MAX_SEARCHED_KEYS + 1)]
            if len(key_values) <= MAX_SEARCHED_KEYS:
                rows = rows.where(F.col(table.key[0]).isin(key_values))
        rows = rows.join(distinct_keys, list(table.key), "left_semi")
        return (
            _get_latest_records(table, rows) if len(folders) > 1 else rows
        ).selectExpr(*table.columns)

    def _amended(self, table: Table, rows: DataFrame) -> DataFrame:
        if (amendments := table.amendments) and self.folders(amendments):
            updates = self.read(amendments).select(
                *amendments.key, F.struct("*").alias("_newer")
            )
            value_columns = (
                name for name in amendments.columns if name not in amendments.key
            )
            amended_columns = {
                name: F.coalesce(f"_newer.{name}", name) for name in value_columns
            }
            rows = rows.join(updates, list(amendments.key), "left").withColumns(
                amended_columns
            )
        return rows.selectExpr(*table.columns)

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        root = self.store.root
        return (
            self.store.spark.read.format(table.file_format)
            .schema(f"{table.ddl}, batch string")
            .options(basePath=root / table.name, **FORMAT_OPTIONS[table.file_format])
            .load([root / folder for folder in folders])
        )


@dataclass(frozen=True)
class _PendingWrite:
    table: Table
    replaced: list[str]
    added: Future[dict[str, int]]
    is_merge: bool = False


class Transaction:
    """A set of changes committed atomically. Writes start immediately and run concurrently."""

    def __init__(
        self, before: Snapshot, label: str, scratch: ScratchSpace, pool: Executor
    ):
        self.before = before
        self.scratch = scratch
        self.notes: dict = {}
        self.writes: list[_PendingWrite] = []
        self.batches: list[str] = []
        self._label = label
        self._pool = pool

    @property
    def tables(self) -> set[Table]:
        """The tables this transaction has written to so far."""
        return {write.table for write in self.writes}

    def clear(self, table: Table, where: PartitionFilter | None = None) -> None:
        """Truncate the table, or only the folders that match ``where``, without dropping it."""
        self.writes.append(
            _PendingWrite(
                table, self.before.folders(table, where), self._pool.submit(dict)
            )
        )

    def append(self, table: Table, rows: DataFrame, label: str | None = None) -> None:
        """Append rows in a folder named with ``label`` or the job's label. Empty input adds none."""
        self._start(table, rows, replaced=[], label=label)

    def replace(
        self, table: Table, rows: DataFrame, where: PartitionFilter | None = None
    ) -> None:
        """Overwrite the table, or only the folders that match ``where``, with ``rows``."""
        self._start(table, rows, replaced=self.before.folders(table, where))
        if table.amendments and where is None:
            self.clear(table.amendments)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert or overwrite rows by key. Only these rows are written."""
        self.append(table, rows)

    def merge(self, table: Table, rows: DataFrame, folders: Sequence[str]) -> None:
        """Compact ``folders`` by replacing them with their ``rows``, recording no data change.

        Compaction never conflicts with an upsert. For a keyed table the folders must be consecutive.
        """
        self._start(table, rows, list(folders), is_merge=True)

    def _start(
        self,
        table: Table,
        rows: DataFrame,
        replaced: list[str],
        label: str | None = None,
        is_merge: bool = False,
    ) -> None:
        # Upsert precedence follows batch name order, so compaction reuses its latest input's number.
        batch_number = (
            max(map(_parse_batch_number, replaced))
            if is_merge
            else self.before.version + 1
        )
        batch_dir = f"{table.name}/batch={batch_number:010d}-{label or self._label}-{uuid.uuid4().hex[:8]}"
        self.batches.append(batch_dir)
        write_batch = inheritable_thread_target(self.before.store.spark)(self._write)
        future = self._pool.submit(write_batch, table, rows, batch_dir)
        self.writes.append(_PendingWrite(table, replaced, future, is_merge))

    def _write(self, table: Table, rows: DataFrame, batch_dir: str) -> dict[str, int]:
        """Write one batch and return the sizes of its non-empty folders."""
        root = self.before.store.root
        partition_columns = [table.partition] if table.partition else []
        rows = table.conform(rows)
        if sort_keys := table.sort_by or table.key:
            rows = rows.sortWithinPartitions(
                *partition_columns, *map(F.expr, sort_keys)
            )
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": "true" for name in table.searched_by
        }
        writer = rows.write.format(table.file_format).partitionBy(*partition_columns)
        options = (
            FORMAT_OPTIONS[table.file_format] | NO_SUCCESS_FILE_OPTIONS | bloom_options
        )
        if table.gzipped:
            options |= GZIP_OPTIONS
        writer.options(**options).save(root / batch_dir)

        if partition_columns:
            folders = (
                f"{batch_dir}/{entry}"
                for entry in root.names(batch_dir)
                if "=" in entry
            )
            sizes = {folder: root.size(folder) for folder in folders}
        else:
            is_empty = table.file_format == "parquet" and not root.has_rows(batch_dir)
            sizes = {} if is_empty else {batch_dir: root.size(batch_dir)}
        if not sizes:
            root.discard(batch_dir)
        return sizes


class Store:
    """A transactional table store rooted at ``location``.

    An instance deletes only files that it wrote itself: those from failed or conflicting
    transactions, and those superseded by a later commit. Superseded files are kept for
    ``retention`` so that active readers can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        retention: timedelta = timedelta(hours=1),
    ):
        self.spark = spark
        self.root = Folder(spark, location)
        self._retention = retention.total_seconds()
        self._own_folders: set[str] = set()
        self._own_superseded: deque[tuple[float, str]] = deque()
        self._own_markers: deque[str] = deque()

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        marker = self.root.last_name(f"{COMMITS_DIR}/*.json")
        if marker is None:
            return Snapshot(self)
        return Snapshot(
            self, **json.loads(self.root.read_text(f"{COMMITS_DIR}/{marker}"))
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table's latest version. Use one :meth:`snapshot` to read several consistently."""
        return self.snapshot().read(table)

    def follow(self, name: str, listener: Callable[[Snapshot], None]) -> None:
        """Call ``listener`` now and after each commit that this process makes to this location.

        Replaces any listener already registered under ``name``.
        """
        with _COMMIT_LOCK:
            listener(self.snapshot())
            _COMMIT_LISTENERS[name] = self.root.uri, listener

    @contextmanager
    def transaction(self, label: str) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or rolls back if the block raises.

        ``label`` identifies the job in the names of the batch folders that it writes.
        """
        with ScratchSpace(self.spark) as scratch, ThreadPoolExecutor(
            MAX_PARALLEL_WRITES
        ) as pool:
            txn = Transaction(self.snapshot(), label, scratch, pool)
            try:
                yield txn
                for write in txn.writes:
                    write.added.result()
            except Exception:
                pool.shutdown(cancel_futures=True)
                self._discard(txn)
                raise
        if txn.writes or txn.notes:
            with _COMMIT_LOCK:
                try:
                    self._commit(txn)
                except CommitConflictError:
                    self._discard(txn)
                    raise
                self._tell_followers()
                self._tidy(txn)

    def _discard(self, txn: Transaction) -> None:
        for batch_dir in txn.batches:
            self.root.discard(batch_dir)

    def _tell_followers(self) -> None:
        for name, (location, listener) in _COMMIT_LISTENERS.items():
            if location == self.root.uri:
                try:
                    listener(self.snapshot())
                except Exception:
                    log.exception(
                        "%s could not follow a commit, and will try at the next", name
                    )

    def _commit(self, txn: Transaction) -> None:
        while True:
            marker = _build_next_commit_marker(self.snapshot(), txn)
            marker_name = f"{marker['version']:010d}.json"
            temp_path = f"{COMMITS_DIR}/{uuid.uuid4().hex}.draft"
            self.root.write_text(temp_path, json.dumps(marker))
            if self.root.rename(temp_path, f"{COMMITS_DIR}/{marker_name}"):
                self._own_markers.append(f"{COMMITS_DIR}/{marker_name}")
                return
            self.root.discard(temp_path)
            if marker_name not in self.root.names(COMMITS_DIR):
                raise OSError(
                    f"cannot publish {marker_name} in {self.root / COMMITS_DIR}"
                )

    def _tidy(self, txn: Transaction) -> None:
        now = time.monotonic()
        for write in txn.writes:
            superseded = self._own_folders.intersection(write.replaced)
            self._own_superseded.extend((now, folder) for folder in superseded)
            self._own_folders.difference_update(superseded)
            self._own_folders.update(write.added.result())
        while (
            self._own_superseded and now - self._own_superseded[0][0] >= self._retention
        ):
            folder = self._own_superseded.popleft()[1]
            batch_dir = "/".join(folder.split("/")[:2])
            self.root.discard(folder)
            if not any("=" in name for name in self.root.names(batch_dir)):
                self.root.discard(batch_dir)
        while len(self._own_markers) > MARKERS_KEPT:
            self.root.discard(self._own_markers.popleft())


def _build_next_commit_marker(newest: Snapshot, txn: Transaction) -> dict:
    """Apply a transaction to the latest snapshot, checking for conflicts with concurrent commits."""
    before, version = txn.before, newest.version + 1
    for note_key in txn.notes:
        if newest.notes.get(note_key) != before.notes.get(note_key):
            raise CommitConflictError(f"another job has advanced {note_key}")
    tables, sizes, removals = (
        dict(newest.tables),
        dict(newest.sizes),
        dict(newest.removals),
    )
    for write in txn.writes:
        table, added = write.table, write.added.result()
        folders = dict(tables.get(table.name, {}))
        keyed_table_changed = table.key and newest.last_change(
            table
        ) != before.last_change(table)
        if (keyed_table_changed and not write.is_merge) or not folders.keys() >= set(
            write.replaced
        ):
            raise CommitConflictError(f"another job has changed {table.name}")
        replaced_versions = [folders.pop(folder) for folder in write.replaced]
        folders |= dict.fromkeys(
            added, max(replaced_versions) if write.is_merge else version
        )
        tables[table.name] = dict(sorted(folders.items(), key=lambda entry: entry[1]))
        sizes |= added
        if write.replaced and not write.is_merge:
            removals[table.name] = version
    return {
        "version": version,
        "tables": tables,
        "notes": newest.notes | txn.notes,
        "sizes": {
            folder: sizes.get(folder, 0)
            for folders in tables.values()
            for folder in folders
        },
        "removals": removals,
    }


def parse_batch_id(folder: str) -> str:
    """Extract the batch ID, which is unique within a table, from a folder path."""
    return f"{_parse_batch_number(folder)}.{folder.split('/')[1].rpartition('-')[2]}"


def _parse_batch_number(folder: str) -> int:
    return int(folder.partition("batch=")[2].partition("-")[0])


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _get_latest_records(table: Table, rows: DataFrame) -> DataFrame:
    recency_rank = F.row_number().over(
        Window.partitionBy(*table.key).orderBy(F.desc("batch"))
    )
    return rows.withColumn("_age", recency_rank).where("_age = 1").drop("_age")


def _apply_upserts(table: Table, base: DataFrame, upserts: DataFrame) -> DataFrame:
    return null_safe_anti_join(base, upserts, table.key).unionByName(upserts)
