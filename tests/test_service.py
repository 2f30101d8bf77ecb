"""The service loses no data across partitions, and its cost does not grow as history accumulates."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark import tables
from harborspark.jobs import anomalies, compaction, lake, setup, steps
from harborspark.operators import liveness
from harborspark.settings import Limits
from harborspark.sources import topic
from harborspark.sources.catalog import read_port_state
from harborspark.sources.dataset import Dataset
from harborspark.sources.store import Snapshot, Store
from harborspark.streaming.gold import GoldRefresher
from harborspark.streaming.service import (
    MonitoringService,
    ServiceSettings,
    get_caught_up_time,
)
from tests.support import (
    BROKER_RECORDS,
    assert_same_rows,
    at,
    collect_column,
    frame,
    messages,
    make_payload,
    readings,
    collect_records,
)


def create_broker_records_df(spark, *specs: tuple) -> DataFrame:
    """Create broker records from (sensor_id, partition, minutes[, seconds]) tuples.

    Minutes and seconds are relative to the test start time.
    """

    def make_record(sensor_id: str, partition: int, *elapsed: int) -> dict:
        value = make_payload(
            sensor_id=sensor_id, timestamp=at(*elapsed).isoformat()
        ).encode()
        return {
            "value": value,
            "partition": partition,
            "offset": elapsed[0],
            "timestamp": at(*elapsed),
        }

    return frame(spark, BROKER_RECORDS, *(make_record(*spec) for spec in specs))


def consume_batches(
    store: Store, batches: list[DataFrame], **settings
) -> MonitoringService:
    """Consume each batch of broker records with a new service instance and return the last one."""
    input_dir = store.root / "topic"
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        stream_df = topic.decode_records(
            store.spark.readStream.schema(BROKER_RECORDS.ddl).parquet(input_dir)
        )
        service = MonitoringService(
            stream_df, ServiceSettings(store.root.uri, **settings)
        )
        service.consume_available()
    return service


def collect_silence_anomalies(store: Store) -> list[tuple]:
    rows = collect_records(store.read(tables.ANOMALIES), "sensor_id", "detected_at")
    return [(row["sensor_id"], row["detected_at"]) for row in rows]


@pytest.mark.parametrize("partition_of_b", [0, 1])
def test_idle_partition_does_not_hide_offline_anomalies_in_other_partitions(
    spark, store, partition_of_b
):
    batch_df = create_broker_records_df(
        spark, ("A", 0, 0, 1), ("B", partition_of_b, 0, 2), ("A", 0, 120), ("A", 0, 240)
    )
    consume_batches(store, [batch_df]).catch_up(complete_until=at(250))
    assert collect_silence_anomalies(store) == [
        ("A", at(6)),
        ("A", at(126)),
        ("A", at(246)),
        ("B", at(6)),
    ]
    assert store.snapshot().folders(tables.EARLY_READINGS) == []


def test_partition_missing_from_batch_causes_no_false_offline_anomaly(spark, store):
    first_df = create_broker_records_df(spark, ("A", 0, 0), ("B", 1, 0))
    second_df = create_broker_records_df(spark, ("A", 0, 10), ("A", 0, 20))
    consume_batches(store, [first_df, second_df])
    assert collect_silence_anomalies(store) == []
    consume_batches(
        store,
        [
            create_broker_records_df(
                spark, *(("B", 1, minute) for minute in (4, 8, 12, 17))
            )
        ],
    )
    assert collect_silence_anomalies(store) == [("A", at(6)), ("A", at(16))]


@pytest.mark.parametrize("batches", [1, 3])
def test_offline_anomalies_match_ordered_stream_with_stalled_idle_and_late_partitions(
    spark, store, sample_data, batches
):
    records_df = spark.read.parquet(f"{sample_data}/broker_records.parquet").selectExpr(
        f"ntile({batches}) OVER (ORDER BY fetch_seq) AS batch",
        "record_key AS key",
        "record_value AS value",
        "partition_no AS partition",
        "record_offset AS offset",
        "appended_at AS timestamp",
    )
    sensors_df = Dataset(spark, sample_data).sensors
    partitions_df = records_df.select("partition").distinct()
    setup.create_tables(store, sensors=sensors_df)
    batch_dfs = [
        BROKER_RECORDS.conform(records_df.where(F.col("batch") == n + 1))
        for n in range(batches)
    ]
    consume_batches(
        store, batch_dfs, sweeps_after=at(0), partitions=partitions_df.count()
    ).catch_up(at(140))

    events_df = store.read(tables.SENSOR_EVENTS).withColumnRenamed(
        "processed_at", "received_at"
    )
    expected_df = liveness.offline_anomalies(
        liveness.replay_sweeps(sensors_df, events_df, at(0), at(140))
    )
    assert not expected_df.isEmpty()
    assert_same_rows(
        store.read(tables.ANOMALIES).where("anomaly_type = 'SENSOR_OFFLINE'"),
        expected_df,
    )


@pytest.mark.parametrize(("latest", "expected"), [(7, at(0)), (8, None)])
def test_busy_consumer_is_caught_up_at_latest_offsets(latest, expected):
    offsets = f'{{"endOffset": {{"t": {{"0": 7}}}}, "latestOffset": {{"t": {{"0": {latest}}}}}}}'
    progress = SimpleNamespace(
        json=f'{{"timestamp": "2026-05-31T22:00:00.000Z", "sources": [{offsets}]}}'
    )
    status = {"message": "Processing new data", "isDataAvailable": True}
    consumer = SimpleNamespace(status=status, lastProgress=progress)
    assert get_caught_up_time(consumer, timedelta(seconds=5)) == expected


def test_available_files_are_batched_together_and_out_of_order_file_fails_service(
    spark, store
):
    def write_input_file(*seqs: int) -> None:
        messages_df.where(F.col("seq").isin(*seqs)).coalesce(1).write.parquet(
            f"{input_dir}/{seqs[0]}"
        )

    def run_service(**settings) -> None:
        stream_df = topic.FileSource(input_dir).stream(spark)
        MonitoringService(
            stream_df, ServiceSettings(store.root.uri, **settings)
        ).consume_available()

    input_dir = store.root / "inbox"
    latitudes = (33.5, 33.6, 33.6, 33.6, 33.6, 33.6)
    messages_df = messages(
        spark,
        *(make_payload(container_id="C", latitude=x, longitude=-8) for x in latitudes),
    )
    write_input_file(2, 4, 6)
    write_input_file(1, 3)
    run_service()
    assert collect_column(store.read(tables.ANOMALIES), "seq") == [2]

    write_input_file(5)
    with pytest.raises(StreamingQueryException, match="seq 5 came after 6"):
        run_service()
    run_service(accept_disorder=True)
    assert collect_column(store.read(tables.SENSOR_EVENTS), "seq") == [1, 2, 3, 4, 5, 6]


def test_small_batches_are_compacted_without_table_rewrites(spark, store, monkeypatch):
    original_commit = Store._commit
    rewritten_tables = []

    def commit_spy(self, transaction):
        rewritten_tables.extend(
            w.table.name for w in transaction.writes if w.replaced and not w.is_merge
        )
        original_commit(self, transaction)

    monkeypatch.setattr(Store, "_commit", commit_spy)
    num_batches = compaction.MIN_FOLDERS_PER_MERGE + 2
    messages_df = messages(
        spark,
        *[make_payload(container_id="C", temperature=99), "{bad"] * num_batches,
        minutes_apart=0.1,
    )
    for batch_id in range(num_batches):
        messages_df.where(F.ceil(F.col("seq") / 2) == batch_id + 1).write.parquet(
            store.root / f"inbox/{batch_id}"
        )
        stream_df = topic.FileSource(store.root / "inbox").stream(spark)
        MonitoringService(
            stream_df, ServiceSettings(store.root.uri)
        ).consume_available()
        assert (
            max(map(len, store.snapshot().tables.values()))
            < compaction.MIN_FOLDERS_PER_MERGE
        )
    assert rewritten_tables == []
    for table in (
        tables.SENSOR_EVENTS,
        tables.ALERT_OUTBOX,
        tables.QUARANTINE,
        tables.SILVER,
    ):
        assert store.read(table).count() == num_batches


def test_incremental_gold_refresh_matches_full_recompute(spark, store, monkeypatch):
    containers = (
        {"container_id": name, "is_flagged": name == "A", "created_at": at(0)}
        for name in "AB"
    )
    anomaly = {"id": "x", "severity": "LOW", "is_resolved": False, "detected_at": at(0)}
    setup.create_tables(
        store,
        containers=frame(spark, tables.CONTAINERS, *containers),
        anomalies=frame(spark, tables.ANOMALY_EXPORT, anomaly),
    )
    reading_rows = [
        {"container_id": name, "temperature": 20.0 if name == "D" else 99.0}
        for name in "ABCD"
    ]
    for name in ("ana", "zoé"):
        with store.transaction("test") as txn:
            steps.apply_readings(txn, readings(spark, *reading_rows), Limits())
        request = {"anomaly_id": "x", "resolved_by": name, "requested_at": at(1)}
        anomalies.resolve(store, frame(spark, tables.RESOLUTION_REQUESTS, request))
    lake.append_gold(store, read_port_state(store.snapshot()), at(5))

    original_scan = Snapshot._scan
    scanned_tables = set()
    monkeypatch.setattr(
        Snapshot,
        "_scan",
        lambda *args: scanned_tables.add(args[1].name) or original_scan(*args),
    )
    GoldRefresher(store).refresh(lambda _: at(5))
    assert scanned_tables == {"sensors", "sensor_events", "totals"}

    recomputed, refreshed = collect_records(store.read(tables.GOLD))
    assert refreshed == recomputed
    assert refreshed["containers_summary"] == {
        "total_containers": 4,
        "flagged_containers": 3,
    }
    assert refreshed["anomalies_summary"] == [
        {"severity": "CRITICAL", "count": 6, "resolved": 0},
        {"severity": "LOW", "count": 1, "resolved": 1},
    ]
