"""Commits are atomic, concurrent jobs cause no lost updates, and files are cleaned up safely."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from harborspark.jobs import compaction
from harborspark.sources import scratch
from harborspark.sources import store as stores
from harborspark.sources.store import (
    CommitConflictError,
    Store,
    partition_filter_for_values,
)
from harborspark.tables import Table
from tests.support import collect_column, frame, collect_records

LOG_TABLE = Table("log", "seq bigint, day string", partition="day")
LEVELS_TABLE = Table("levels", "name string, level int", key=("name",))


def create_log_df(spark, **seq_by_day: int):
    return frame(
        spark, LOG_TABLE, *({"seq": seq, "day": day} for day, seq in seq_by_day.items())
    )


def upsert_levels(store: Store, levels: dict) -> None:
    rows = ({"name": name, "level": level} for name, level in levels.items())
    with store.transaction("test") as txn:
        txn.upsert(LEVELS_TABLE, frame(store.spark, LEVELS_TABLE, *rows))


def read_levels(store: Store) -> dict:
    rows = collect_records(store.read(LEVELS_TABLE))
    assert len(rows) == len({row["name"] for row in rows})
    return {row["name"]: row["level"] for row in rows}


def test_failed_write_rolls_back_transaction(spark, store):
    with pytest.raises(Exception, match="broken"), store.transaction("test") as txn:
        txn.append(LOG_TABLE, create_log_df(spark, mon=1))
        txn.append(
            LEVELS_TABLE, spark.range(1).select(F.raise_error("broken").alias("name"))
        )
    assert store.read(LOG_TABLE).isEmpty()
    assert store.snapshot().version == 0
    assert store.root.names(LOG_TABLE.name) == []


def test_snapshot_is_isolated_from_later_commits(spark, store):
    upsert_levels(store, {"a": 1})
    snapshot = store.snapshot()
    upsert_levels(store, {"a": 2})
    assert collect_records(snapshot.read(LEVELS_TABLE)) == [{"name": "a", "level": 1}]


def test_latest_upsert_per_key_is_read_before_and_after_compaction(store):
    expected = {}
    for level, names in enumerate(
        [("a", "b", None), ("a",), ("a", None), ("c",), ("b",)]
    ):
        expected |= (updates := dict.fromkeys(names, level))
        upsert_levels(store, updates)
        assert read_levels(store) == expected
        compaction.compact_table(store, LEVELS_TABLE, at_least=4)
        assert read_levels(store) == expected
    assert len(store.snapshot().folders(LEVELS_TABLE)) == 2

    keys_df = frame(store.spark, LEVELS_TABLE, *({"name": name} for name in "bbz"))
    assert collect_records(store.snapshot().lookup(LEVELS_TABLE, keys_df)) == [
        {"name": "b", "level": 4}
    ]


def test_partition_overwrite_preserves_other_partitions_and_concurrent_appends(
    spark, store
):
    with store.transaction("first") as txn:
        txn.append(LOG_TABLE, create_log_df(spark, mon=1, tue=2))
    with store.transaction("rewrite") as overwrite_txn:
        overwrite_txn.replace(
            LOG_TABLE, create_log_df(spark, mon=3), partition_filter_for_values("mon")
        )
        with store.transaction("meanwhile") as txn:
            txn.append(LOG_TABLE, create_log_df(spark, mon=4))
    assert collect_column(store.read(LOG_TABLE), "seq") == [2, 3, 4]
    assert all(
        "day=tue" in file
        for file in store.snapshot()
        .read(LOG_TABLE, partition_filter_for_values("tue"))
        .inputFiles()
    )


def test_commit_conflict_rolls_back_later_committer(spark, store):
    with pytest.raises(CommitConflictError), store.transaction("slow") as txn:
        txn.upsert(LEVELS_TABLE, frame(spark, LEVELS_TABLE, {"name": "a", "level": 1}))
        txn.append(LOG_TABLE, create_log_df(spark, mon=1))
        upsert_levels(store, {"a": 2})
    assert read_levels(store) == {"a": 2}
    assert store.read(LOG_TABLE).isEmpty()
    assert (
        len(store.root.names(LEVELS_TABLE.name)),
        store.root.names(LOG_TABLE.name),
    ) == (1, [])


def test_concurrent_compaction_and_upsert_commit_in_either_order(spark, store):
    upsert_levels(store, {"a": 1, "b": 1})
    upsert_levels(store, {"a": 2})
    with store.transaction("slow") as txn:
        txn.upsert(LEVELS_TABLE, frame(spark, LEVELS_TABLE, {"name": "a", "level": 3}))
        compaction.compact_table(store, LEVELS_TABLE, at_least=2)
    with store.transaction("slow") as txn:
        txn.merge(
            LEVELS_TABLE,
            txn.before.read(LEVELS_TABLE),
            txn.before.folders(LEVELS_TABLE),
        )
        upsert_levels(store, {"b": 4})
    assert read_levels(store) == {"a": 3, "b": 4}
    assert len(store.snapshot().folders(LEVELS_TABLE)) == 2


def test_small_upserts_are_compacted_without_rewriting_base_folder(store, monkeypatch):
    monkeypatch.setattr(compaction, "SMALL_FILE_BYTES", 1)
    upsert_levels(store, {f"name {n}": n for n in range(5000)})
    [base_folder] = store.snapshot().folders(LEVELS_TABLE)
    for level in range(9):
        upsert_levels(store, {"name 7": level})
        compaction.compact_table(store, LEVELS_TABLE, at_least=3)
        assert store.snapshot().folders(LEVELS_TABLE)[0] == base_folder
        assert len(store.snapshot().folders(LEVELS_TABLE)) <= 4
    assert read_levels(store)["name 7"] == 8


def test_empty_writes_create_no_folders(spark, store):
    with store.transaction("test") as txn:
        txn.append(LOG_TABLE, create_log_df(spark))
        txn.upsert(LEVELS_TABLE, LEVELS_TABLE.empty(spark))
    assert store.snapshot().tables == {"log": {}, "levels": {}}
    assert store.root.names(LOG_TABLE.name) == store.root.names(LEVELS_TABLE.name) == []


def test_cleanup_removes_only_superseded_files_from_same_run(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MARKERS_KEPT", 1)
    upsert_levels(store, {"a": 1})
    next_run_store = Store(spark, store.root.uri, retention=timedelta(0))
    for row in ({"name": "b", "level": 2}, {"name": "c", "level": 3}):
        with next_run_store.transaction("test") as txn:
            txn.replace(
                LEVELS_TABLE,
                txn.before.read(LEVELS_TABLE).union(frame(spark, LEVELS_TABLE, row)),
            )

    batch_ids = [
        int(name[len("batch=") :].split("-")[0]) for name in store.root.names("levels")
    ]
    assert batch_ids == [1, 3]
    assert store.root.names("_commits") == ["0000000001.json", "0000000003.json"]
    assert read_levels(store) == {"a": 1, "b": 2, "c": 3}


def test_scratch_tables_are_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with scratch.ScratchSpace(spark) as scratch_space:
        file_path = Path(
            urlparse(scratch_space.keep(spark.range(3)).inputFiles()[0]).path
        )
        assert file_path.is_relative_to(
            urlparse(scratch.get_checkpoint_dir(spark)).path
        )
        assert file_path.exists()
    assert not file_path.exists()


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.harborspark.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_checkpoint_dir(spark)
