"""Compact the small files produced by streaming ingest, optionally deduplicating resent rows.

Each merge is a separate commit and preserves concurrently appended rows, so these jobs can run
alongside a stream, and a rerun after an interruption only does the remaining work.
"""

import math
from collections.abc import Iterable, Sequence
from contextlib import suppress
from itertools import accumulate

from pyspark.sql import functions as F

from harborspark.operators.events import deduplicate_keep_first
from harborspark.sources.store import (
    CommitConflictError,
    Snapshot,
    Store,
    partition_filter_for_values,
)
from harborspark.tables import Table

# Target the larger file size, but go as low as the smaller one if needed to use all cores.
SMALL_FILE_BYTES = 8 * 2**20
LARGE_FILE_BYTES = 128 * 2**20
MIN_FOLDERS_PER_MERGE = 8

# Columns excluded from the deduplication key because they can differ when a row is resent.
ARRIVAL_COLUMNS = ("seq", "received_at", "processed_at", "is_anomaly")


def compact(
    store: Store,
    table: Table,
    partitions: Sequence[str] | None = None,
    drop_copies: bool = False,
) -> None:
    """Rewrite the given partitions (all by default) into a few files with non-overlapping ranges.

    With ``drop_copies``, deduplicate rows that differ only in ``ARRIVAL_COLUMNS``, keeping the first.
    """
    if not table.partition:
        raise ValueError(f"{table.name} has no partitions")
    label = "deduplicated" if drop_copies else "compacted"
    snapshot = store.snapshot()
    for partition_value in (
        snapshot.partitions(table) if partitions is None else partitions
    ):
        folders = snapshot.folders(table, partition_filter_for_values(partition_value))
        if not all(f"-{label}-" in folder for folder in folders):
            _rewrite_folders(store, table, folders, label, drop_copies)


def compact_table(
    store: Store, table: Table, at_least: int = MIN_FOLDERS_PER_MERGE
) -> None:
    """Merge the small folders of each partition that has ``at_least`` of them or more.

    An unpartitioned table is treated as one partition. Compaction is size-tiered: a folder counts
    as small if it is no larger than the combined size of the others in the merge. A row is thus
    rewritten only when its folder doubles, and the folder count per partition stays logarithmic.
    Planning uses only the commit marker. A merge that hits a commit conflict is discarded.
    """
    compact_tables(store, [table], at_least)


def compact_tables(
    store: Store, tables: Iterable[Table], at_least: int = MIN_FOLDERS_PER_MERGE
) -> None:
    """Compact each of ``tables`` as described in :func:`compact_table`."""
    snapshot = store.snapshot()
    for table in tables:
        for folders in _plan_merges(snapshot, table, at_least):
            with suppress(CommitConflictError):
                _rewrite_folders(store, table, folders, "merged", drop_copies=False)


def _plan_merges(snapshot: Snapshot, table: Table, at_least: int) -> list[list[str]]:
    folders_by_partition: dict[str, list[str]] = {}
    for folder in reversed(snapshot.folders(table)):
        folders_by_partition.setdefault(
            folder.split("/")[-1] if table.partition else "", []
        ).append(folder)
    merges = []
    for folders in folders_by_partition.values():
        # Upsert order must be preserved, so a keyed table can only merge its newest folders.
        if not table.key:
            folders.sort(key=lambda folder: snapshot.sizes.get(folder, 0))
        sizes = [snapshot.sizes.get(folder, 0) for folder in folders]
        merge_count = 0
        for position, (size, preceding_bytes) in enumerate(
            zip(sizes, accumulate(sizes, initial=0)), 1
        ):
            if size <= max(preceding_bytes, SMALL_FILE_BYTES):
                merge_count = position
        if merge_count >= max(at_least, 2):
            merges.append(folders[:merge_count])
    return merges


def _rewrite_folders(
    store: Store, table: Table, folders: list[str], label: str, drop_copies: bool
) -> None:
    folder_filter = set(folders).__contains__
    total_bytes = sum(map(store.root.size, folders))
    parallelism = store.spark.sparkContext.defaultParallelism
    target_files = max(
        math.ceil(total_bytes / LARGE_FILE_BYTES),
        min(parallelism, total_bytes // SMALL_FILE_BYTES),
    )
    sort_keys = [
        *table.sort_by,
        *table.key,
        "seq" if "seq" in table.columns else table.columns[0],
    ]
    with store.transaction(label) as txn:
        df = txn.before.read(table, folder_filter)
        num_files = max(1, min(target_files, len(df.inputFiles())))
        if table.summed_by:
            sum_columns = (
                name for name in table.columns if name not in table.summed_by
            )
            df = df.groupBy(*table.summed_by).agg(
                *(F.sum(name).alias(name) for name in sum_columns)
            )
        if drop_copies:
            dedup_columns = [
                name for name in table.columns if name not in ARRIVAL_COLUMNS
            ]
            df = deduplicate_keep_first(df, dedup_columns)
        df = df.repartitionByRange(num_files, *map(F.expr, sort_keys))
        if drop_copies:
            txn.replace(table, df, folder_filter)
        else:
            txn.merge(table, df, folders)
