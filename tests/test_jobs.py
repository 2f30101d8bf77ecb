"""Test that batch jobs write the expected files and rows and are idempotent."""

import gzip
import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from harborspark import tables
from harborspark.jobs import anomalies, compaction, lake, loading, setup, steps
from harborspark.operators.events import with_event_month
from harborspark.operators.registry import VESSEL_REGISTRY
from harborspark.plans import ingest
from harborspark.sources.catalog import read_port_state
from harborspark.sources.store import GZIP_OPTIONS, Store, partition_filter_for_values
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    frame,
    messages,
    make_payload,
    readings,
    collect_records,
    run_duckdb,
    make_uuid,
)

MAY_31 = date(2026, 5, 31)
JUNE_1 = date(2026, 6, 1)


@pytest.fixture
def second_store(spark, tmp_path) -> Store:
    return Store(spark, f"file://{tmp_path}/second")


def list_input_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def read_json_lines(df: DataFrame) -> list[dict]:
    return [
        json.loads(line)
        for file in list_input_files(df)
        for line in file.read_bytes().splitlines()
    ]


def test_lake_loads_are_idempotent_and_write_json_lines_partitioned_by_day(
    spark, store
):
    payloads = [
        make_payload(extra="é").replace(",", ",\n"),
        "[1]",
        "{bad",
        make_payload(),
    ]
    for count in (2, 4, 4):
        loading.load_bronze(store, messages(spark, *payloads[:count], minutes_apart=40))
    for _ in range(2):
        loading.load_silver(store, messages(spark, *payloads, minutes_apart=40))

    assert collect_column(store.read(tables.BRONZE), "seq") == [1, 2, 4]
    assert collect_column(store.read(tables.SILVER), "ingest_date") == [MAY_31, JUNE_1]
    [record] = read_json_lines(
        store.snapshot().read(tables.SILVER, partition_filter_for_values(MAY_31))
    )
    assert (record["payload"], record["received_at"]) == (
        payloads[0],
        "2026-05-31T22:40:00.000000Z",
    )


def test_load_events_is_idempotent(spark, store):
    readings_df = readings(
        spark, {"event_timestamp": at(0)}, {"event_timestamp": at(120)}
    )
    for _ in range(2):
        loading.load_events(store, readings_df, tables.CONTAINERS.empty(spark))
    assert collect_column(store.read(tables.SENSOR_EVENTS), "event_month") == [
        "2026-05",
        "2026-06",
    ]

    june_df = loading.read_events_between(store.snapshot(), at(120), at(180))
    assert collect_column(june_df, "seq") == [2]
    assert {file.parent.name for file in list_input_files(june_df)} == {
        "event_month=2026-06"
    }


def test_init_store_is_idempotent(spark, store):
    sensors_df = frame(
        spark, tables.SENSOR_REGISTRATIONS, {"line_no": 1, "sensor_id": "S"}
    )
    vessels_df = frame(
        spark, tables.VESSEL_REGISTRATIONS, {"line_no": 1, "vessel_id": "nameless"}
    )
    setup.init_store(store, sensors_df, vessels_df, at(0))
    initial_snapshot = store.snapshot()
    setup.init_store(store, sensors_df, vessels_df, at(9))

    assert store.snapshot() == initial_snapshot
    assert set(initial_snapshot.tables) == {
        table.name for table in tables.MONITORING_TABLES
    }
    assert spark.table("v_sensor_health").first().sensor_type == "COMBINED"
    assert spark.table("v_vessel_status").isEmpty()


def test_offline_sweep_deactivates_sensor_and_writes_one_anomaly_and_alert(
    spark, store
):
    rows = (
        {"sensor_id": f"S{n}", "last_seen": at(n), "is_active": True} for n in (0, 9)
    )
    setup.create_tables(store, sensors=frame(spark, tables.SENSORS, *rows))
    for _ in range(2):
        anomalies.sweep_offline_sensors(store, at(10))

    sensors = collect_records(store.read(tables.SENSORS), "sensor_id")
    states = [(row["is_active"], row["updated_at"]) for row in sensors]
    assert states == [(False, at(10)), (True, None)]
    [anomaly], [alert] = (
        collect_records(store.read(t)) for t in (tables.ANOMALIES, tables.ALERT_OUTBOX)
    )
    assert (anomaly["id"], anomaly["is_resolved"]) == (alert["anomaly_id"], False)


def test_resolve_writes_only_changed_rows_and_logs_rejected_requests_once(spark, store):
    rows = (
        {"id": make_uuid(n), "detected_at": at(n), "is_resolved": False}
        for n in (0, 200)
    )
    setup.create_tables(store, anomalies=frame(spark, tables.ANOMALY_EXPORT, *rows))
    requests = [
        (make_uuid(0).upper(), "ana"),
        (make_uuid(200), ""),
        *[("nothing", "ana")] * 2,
    ]
    requests_df = frame(
        spark,
        tables.RESOLUTION_REQUESTS,
        *(
            {"anomaly_id": anomaly_id, "resolved_by": name, "requested_at": at(300)}
            for anomaly_id, name in requests
        ),
    )
    folders_before = store.snapshot().folders(tables.ANOMALIES)
    anomalies.resolve(store, requests_df)
    resolved_snapshot = store.snapshot()
    anomalies.resolve(store, requests_df)

    assert collect_column(store.read(tables.ANOMALIES), "resolved_by", "id") == [
        "ana",
        None,
    ]
    assert resolved_snapshot.folders(tables.ANOMALIES) == folders_before
    assert resolved_snapshot.read(tables.RESOLUTIONS).count() == 1
    assert store.snapshot().tables == resolved_snapshot.tables
    rejected = collect_records(
        store.read(tables.REFUSED_REQUESTS).select("reason", "copies"), "reason"
    )
    assert [tuple(row.values()) for row in rejected] == [
        ("bad_name", 1),
        ("unknown_anomaly", 2),
    ]


def test_quarantine_replay_accepts_messages_after_vessel_is_registered(spark, store):
    payloads = [
        make_payload(container_id="C", vessel_id=name) for name in ("NEW", "GHOST")
    ]
    with store.transaction("test") as txn:
        steps.validate_and_quarantine(txn, messages(spark, *payloads, "{bad"))
    registration = {"line_no": 1, "vessel_id": "NEW", "vessel_name": "Newcomer"}
    setup.load_registry(
        store,
        VESSEL_REGISTRY,
        frame(spark, tables.VESSEL_REGISTRATIONS, registration),
        at(9),
    )
    for _ in range(2):
        loading.replay_quarantine(store)
    assert collect_column(store.read(tables.ACCEPTED), "seq") == [1]
    assert collect_column(store.read(tables.QUARANTINE), "reject_reason") == [
        "unknown_vessel",
        "not_json",
    ]


def test_backfill_respects_date_range_and_overwrites_previous_run(
    spark, store, second_store
):
    payloads = (
        make_payload(container_id="C", latitude=lat, longitude=-7.6)
        for lat in (33.6, 33.7)
    )
    loading.load_bronze(store, messages(spark, *payloads, minutes_apart=70))
    initial_state = read_port_state(store.snapshot())

    loading.backfill(store.snapshot(), initial_state, second_store)
    assert collect_column(second_store.read(tables.ANOMALIES), "anomaly_type") == [
        "UNEXPECTED_MOVEMENT"
    ]
    loading.backfill(store.snapshot(), initial_state, second_store, first_day=JUNE_1)
    assert collect_column(second_store.read(tables.SENSOR_EVENTS), "seq") == [2]
    assert second_store.read(tables.ANOMALIES).isEmpty()


def test_gold_writes_one_record_per_snapshot_with_explicit_nulls(spark, store):
    setup.create_tables(store, sensors=frame(spark, tables.SENSORS, {"sensor_id": "S"}))
    for minute in (0, 120):
        lake.append_gold(store, read_port_state(store.snapshot()), at(minute))
    assert store.snapshot().partitions(tables.GOLD) == ["2026-05-31", "2026-06-01"]
    null_fields = dict.fromkeys(
        ["zone", "avg_temperature", "max_temperature", "avg_battery"]
    )
    assert read_json_lines(
        store.snapshot().read(tables.GOLD, partition_filter_for_values(MAY_31))
    ) == [
        {
            "timestamp": "2026-05-31T22:00:00.000000Z",
            "zone_statistics": [
                null_fields | {"active_sensors": 0, "total_events_1h": 0}
            ],
            "anomalies_summary": [],
            "containers_summary": {"total_containers": 0, "flagged_containers": 0},
        }
    ]


def test_incremental_replication_handles_partition_appends_and_rewrites(
    spark, store, second_store
):
    def replicate_and_count_folders() -> int:
        lake.replicate_day(store.snapshot(), second_store, MAY_31, only_additions=True)
        assert_same_rows(second_store.read(tables.BRONZE), store.read(tables.BRONZE))
        return len(second_store.snapshot().folders(tables.BRONZE))

    loading.load_bronze(store, messages(spark, "1"))
    assert replicate_and_count_folders() == 1
    loading.load_bronze(store, messages(spark, "1", "2"))
    assert (replicate_and_count_folders(), replicate_and_count_folders()) == (2, 2)
    compaction.compact(store, tables.BRONZE)
    assert replicate_and_count_folders() == 1


def test_lake_and_replica_store_messages_as_gzipped_json_lines(
    spark, store, second_store
):
    payloads = [make_payload(event_id=make_uuid(n), note="é\n") for n in range(400)]
    messages_df = messages(spark, *payloads, minutes_apart=0.1)
    with store.transaction("test") as txn:
        steps.append_to_lake(txn, steps.validate_and_quarantine(txn, messages_df))
    lake.replicate_day(store.snapshot(), second_store, MAY_31)
    for current_store in (store, second_store):
        for tier in (tables.BRONZE, tables.SILVER):
            compressed = [
                file.read_bytes() for file in list_input_files(current_store.read(tier))
            ]
            assert sum(map(len, compressed)) < sum(map(len, payloads)) / 2
            lines = [
                line
                for content in compressed
                for line in gzip.decompress(content).splitlines()
            ]
            assert sorted(json.loads(line)["payload"] for line in lines) == payloads


def test_gzip_files_respect_record_limit_and_coexist_with_uncompressed_files(
    spark, store, second_store, monkeypatch
):
    monkeypatch.setitem(GZIP_OPTIONS, "maxRecordsPerFile", 2)
    rows = [
        {"seq": seq, "payload": str(seq), "ingest_date": MAY_31} for seq in range(6)
    ]
    uncompressed_table = replace(tables.BRONZE, gzipped=False)
    with store.transaction("test") as txn:
        txn.append(uncompressed_table, frame(spark, uncompressed_table, rows[0]))
        txn.append(
            tables.BRONZE, frame(spark, uncompressed_table, *rows[1:]).coalesce(1)
        )
    assert sorted(
        file.suffix for file in list_input_files(store.read(uncompressed_table))
    ) == [".gz"] * 3 + [".json"]
    lake.replicate_day(store.snapshot(), second_store, MAY_31)
    assert collect_column(second_store.read(tables.BRONZE), "payload") == list("012345")


def test_replication_continues_after_one_tier_fails(spark, store, second_store):
    loading.load_bronze(store, messages(spark, make_payload()))
    loading.load_silver(store, messages(spark, make_payload()))
    second_store.root.write_text("bronze", "a file where the tier's folder should go")
    statuses = lake.replicate_day(store.snapshot(), second_store, MAY_31)
    assert statuses == {"bronze": "failed", "silver": "copied", "gold": "missing"}


def test_interrupted_compaction_resumes_without_data_loss(spark, store, monkeypatch):
    duplicates = [
        {"event_id": make_uuid(1), "event_timestamp": at(m)} for m in (0, 0, 200, 200)
    ]
    with store.transaction("test") as txn:
        txn.append(
            tables.READING_ARCHIVE, with_event_month(readings(spark, *duplicates))
        )

    def interrupt_on_june_partition(folder: str) -> int:
        if "2026-06" in folder:
            raise KeyboardInterrupt
        return 1

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store.root, "size", interrupt_on_june_partition)
        compaction.compact(store, tables.READING_ARCHIVE, drop_copies=True)
    assert collect_column(store.read(tables.READING_ARCHIVE), "seq") == [1, 3, 4]

    for _ in range(2):
        compaction.compact(store, tables.READING_ARCHIVE, drop_copies=True)
    assert collect_column(store.read(tables.READING_ARCHIVE), "seq") == [1, 3]
    assert store.snapshot().version == 3


def test_small_batches_are_compacted_when_threshold_is_reached(spark, store):
    folder_counts = []
    for count in (1, 2, 3):
        loading.load_bronze(store, messages(spark, *"123"[:count]))
        compaction.compact_table(store, tables.BRONZE, at_least=3)
        folder_counts.append(len(store.snapshot().folders(tables.BRONZE)))
    assert folder_counts == [1, 2, 1]
    assert collect_column(store.read(tables.BRONZE), "payload") == ["1", "2", "3"]


def test_compaction_deduplicates_to_first_occurrence_and_reduces_file_count(
    spark, folder
):
    report = ingest.compact_event_store(spark, folder).toArrow()
    expected_sql = """
        SELECT strftime(event_timestamp, '%Y-%m') AS event_month, sum(n)::BIGINT AS events_before,
               count(*) AS events_after, count(DISTINCT sensor_id) AS sensor_count,
               min(first_seq) AS min_seq, max(first_seq) AS max_seq
        FROM (SELECT * EXCLUDE (seq, received_at), min(seq) AS first_seq, count(*) AS n
              FROM sensor_readings GROUP BY ALL)
        GROUP BY ALL
    """
    counts = report.drop(["files_before", "files_after"])
    assert_same_rows(counts, run_duckdb(folder, expected_sql))
    assert set(report["files_after"].to_pylist()) == {1}
    assert max(report["files_before"].to_pylist()) > 1
