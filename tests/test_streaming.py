"""Streams tolerate crashes and redelivered batches, and timers fire while the source is idle."""

import threading
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from harborspark import tables
from harborspark.jobs.compaction import MIN_FOLDERS_PER_MERGE
from harborspark.plans import streams
from harborspark.plans.cross_checks import load_cross_check_sql
from harborspark.session import configured
from harborspark.sources import topic
from harborspark.sources.replay import MIN_BATCHES_SETTING, Replay, replay
from harborspark.sources.store import Store
from harborspark.streaming import zone_windows
from harborspark.streaming.deduplication import MEASUREMENTS, start_deduplication
from harborspark.streaming.readings import start_anomaly_detection, start_archiving
from harborspark.streaming.runner import Timer, start_transactional_query
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    frame,
    make_payload,
    readings,
    run_duckdb,
    make_uuid,
)


def inject_commit_crash(monkeypatch, after_commit: bool) -> None:
    """Make the next commit raise an error, either just before or just after it takes effect."""
    original_commit = Store._commit

    def failing_commit(store, transaction):
        monkeypatch.setattr(Store, "_commit", original_commit)
        if after_commit:
            original_commit(store, transaction)
        raise OSError("simulated crash")

    monkeypatch.setattr(Store, "_commit", failing_commit)


def run_with_crashes(
    source: Replay, start_query, monkeypatch, after_commit: bool
) -> None:
    with source:
        for _ in source.deliveries():
            inject_commit_crash(monkeypatch, after_commit)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                start_query(source.stream).awaitTermination()
            start_query(source.stream).awaitTermination()


@pytest.mark.parametrize("after_commit", [False, True])
def test_anomalies_are_written_exactly_once_across_crashes(
    spark, store, monkeypatch, after_commit
):
    rows = (
        {"container_id": "C", "latitude": 33 + n / 10, "longitude": -8.0}
        for n in range(4)
    )
    run_with_crashes(
        Replay(readings(spark, *rows), "seq"),
        lambda stream_df: start_anomaly_detection(stream_df, store),
        monkeypatch,
        after_commit,
    )
    assert collect_column(store.read(tables.ANOMALIES), "seq") == [2, 3, 4]


def test_stateful_query_counts_redelivered_batch_once(spark, store, monkeypatch):
    minutes = (0, 20, 50_000, 1)
    readings_df = readings(
        spark, *({"event_timestamp": at(m), "temperature": 1.0 * m} for m in minutes)
    )
    run_with_crashes(
        Replay(readings_df, "seq"),
        lambda stream_df: zone_windows.start_zone_windows(stream_df, store),
        monkeypatch,
        after_commit=True,
    )
    assert_same_rows(
        store.read(zone_windows.ZONE_WINDOWS),
        zone_windows.aggregate_zone_windows(readings_df),
    )


def test_deduplicates_across_batches_and_crashes(spark, store, monkeypatch):
    rows = (
        {"event_id": make_uuid(n), "event_timestamp": at(0)} for n in (1, 1, 2, 2, 3, 1)
    )
    run_with_crashes(
        Replay(readings(spark, *rows), "seq"),
        lambda stream_df: start_deduplication(stream_df, store),
        monkeypatch,
        after_commit=False,
    )
    assert collect_column(store.read(MEASUREMENTS), "seq") == [1, 3, 5]


def test_lost_checkpoint_fails_query_instead_of_skipping_batches(spark, store):
    with store.transaction("earlier") as txn:
        txn.notes["last_batch/archive"] = 7
    with pytest.raises(StreamingQueryException, match="older than the store"):
        replay(
            readings(spark, {}),
            "seq",
            lambda stream_df: start_archiving(stream_df, store),
        )


def test_batch_is_retried_on_commit_conflict(spark, store):
    def process_batch(txn, batch_df):
        txn.upsert(tables.SENSORS, batch_df)
        if txn.before.version == 0:
            with store.transaction("other") as concurrent_txn:
                concurrent_txn.upsert(
                    tables.SENSORS, frame(spark, tables.SENSORS, {"sensor_id": "R"})
                )

    replay(
        readings(spark, {}),
        "seq",
        lambda stream_df: start_transactional_query(
            stream_df, store, "test", process_batch
        ),
    )
    assert collect_column(store.read(tables.SENSORS), "sensor_id", "sensor_id") == [
        "R",
        "S",
    ]


@pytest.mark.parametrize(
    "plan", [streams.stream_sensor_liveness, streams.stream_alert_throttle]
)
def test_result_is_independent_of_batch_count(spark, awkward_data, plan):
    with configured(spark, {MIN_BATCHES_SETTING: "5"}):
        result_df = plan(spark, awkward_data)
    assert_same_rows(
        result_df, run_duckdb(awkward_data, load_cross_check_sql(plan.__name__))
    )


def test_replay_batches_segments_with_overlapping_time_ranges_together(spark, store):
    minutes = (1, 2, 5, 4, 3, 6, 7, 8, 8, 9)
    readings_df = readings(spark, *({"received_at": at(minute)} for minute in minutes))
    batches = []

    def record_batch(_, batch_df):
        batches.append(collect_column(batch_df, "seq"))

    def start_query(stream_df):
        return start_transactional_query(stream_df, store, "test", record_batch)

    with configured(spark, {MIN_BATCHES_SETTING: "10"}):
        replay(readings_df, "seq", start_query, clock="received_at")
    assert batches == [[1], [2], [3, 4, 5], [6], [7], [8], [9], [10]]


def test_running_stream_compacts_files_in_background(spark, store):
    input_dir = store.root / "inbox"
    num_batches = MIN_FOLDERS_PER_MERGE + 1
    store.root.create("inbox")
    stream_df = spark.readStream.schema(tables.SENSOR_READINGS.ddl).parquet(input_dir)
    query = start_archiving(stream_df, store, interval=timedelta(milliseconds=50))
    try:
        for seq in range(num_batches):
            readings(spark, {"seq": seq}).write.mode("append").parquet(input_dir)
            query.processAllAvailable()
    finally:
        query.stop()
    deadline = time.monotonic() + 60
    while len(store.snapshot().folders(tables.READING_ARCHIVE)) > 2:
        assert time.monotonic() < deadline
        time.sleep(0.1)
    assert collect_column(store.read(tables.READING_ARCHIVE), "seq") == list(
        range(num_batches)
    )


def test_timer_keeps_firing_after_callback_failure(spark):
    calls, third_call = [], threading.Event()

    def failing_callback():
        calls.append(None)
        if len(calls) == 3:
            third_call.set()
        raise OSError("simulated failure")

    timer = Timer(spark, timedelta(milliseconds=100), failing_callback)
    assert third_call.wait(60)
    timer.stop()
    assert not timer.query.isActive


def test_kafka_source_reads_from_earliest_offsets_in_bounded_batches():
    source = topic.Topic("broker:9092", "telemetry", 500, {"kafka.client.id": "x"})
    assert source.reader_options(tasks=8) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "telemetry",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "8",
        "kafka.client.id": "x",
    }


def test_wall_clock_timer_detects_last_sensor_going_offline_on_idle_stream(
    spark, tmp_path
):
    old_timestamp = datetime(2020, 1, 1, tzinfo=UTC)
    payloads = [make_payload(timestamp=old_timestamp.isoformat()), None]
    rows_by_table = {
        tables.RAW_MESSAGES: [
            {"seq": seq, "payload": payload, "received_at": old_timestamp}
            for seq, payload in enumerate(payloads)
        ],
        tables.SENSORS: [
            {"sensor_id": "SPARE", "is_active": True, "created_at": old_timestamp}
        ],
        tables.CONTAINERS: [],
        tables.VESSELS: [],
    }
    for table, rows in rows_by_table.items():
        frame(spark, table, *rows).write.parquet(
            str(tmp_path / f"{table.name}.parquet")
        )
    totals = streams.consume_live_topic(spark, str(tmp_path)).first()
    assert (totals.stored_events, totals.rejected_messages) == (1, 1)
    assert (totals.offline_anomalies, totals.active_sensors) == (1, 1)
    assert not spark.streams.active
