"""Streaming plans. Each replays a dataset table as a stream, restarting the job for every batch."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harborspark.functions.time import MICROSECOND, timestamp_literal
from harborspark.operators import kpis
from harborspark.operators.liveness import EPISODE_COLUMNS
from harborspark.operators.rules import VIOLATION_COLUMNS
from harborspark.plans.state import read_container_state
from harborspark.plans.workspace import Period, get_exported_tables, create_store
from harborspark.scaling.frames import union_by_name
from harborspark.settings import Limits
from harborspark.sources.catalog import read_port_state
from harborspark.sources.dataset import Dataset
from harborspark.sources.files import Folder
from harborspark.sources.replay import Replay, replay
from harborspark.sources.scratch import ScratchSpace, materialize
from harborspark.sources.store import Snapshot
from harborspark.sources.topic import FileSource, Topic
from harborspark.streaming.deadlines import (
    DEADLINES,
    start_deadline_tracking,
    with_outcome,
)
from harborspark.streaming.deduplication import (
    MEASUREMENT_KEY,
    MEASUREMENTS,
    start_deduplication,
)
from harborspark.streaming.gold import GoldRefresher
from harborspark.streaming.liveness import (
    SensorLivenessMonitor,
    start_liveness_monitoring,
)
from harborspark.streaming.messages import start_lake_ingest, start_message_processing
from harborspark.streaming.readings import (
    get_latest_arrival,
    start_anomaly_detection,
    start_container_tracking,
    start_reading_processing,
)
from harborspark.streaming.service import MonitoringService, ServiceSettings
from harborspark.streaming.throttle import THROTTLED_OUTBOX, start_alert_throttle
from harborspark.streaming.zone_windows import ZONE_WINDOWS, start_zone_windows
from harborspark.tables import ACCEPTED, ANOMALIES, BRONZE, GOLD, QUARANTINE, SILVER
from harborspark.vocabulary import SENSOR_OFFLINE

RUN_INTERVAL = timedelta(minutes=90)


def run_monitoring_service(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Run the service end to end over the raw messages and return the final table counts."""
    dataset = Dataset(spark, folder)
    store = create_store(spark, **get_exported_tables(dataset))
    replica = create_store(spark)
    settings = ServiceSettings(
        store.root.uri,
        replica.root.uri,
        limits,
        sweeps_after=period.start,
        sweeps_until=period.messages_end,
    )
    with Replay(dataset.messages, "seq", clock="received_at") as message_replay:
        for is_last in message_replay.deliveries():
            service = MonitoringService(message_replay.stream, settings)
            service.catch_up(complete_until=period.messages_end if is_last else None)
    return service_totals(store.snapshot())


def run_scheduled_service(
    spark: SparkSession,
    folder: str,
    schedule: Sequence[datetime] | None = None,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Run the service at each scheduled time and return per-run deltas and state counts.

    Defaults to three runs, 90 minutes apart. The last run receives no new messages.
    """
    dataset = Dataset(spark, folder)
    store = create_store(spark, **get_exported_tables(dataset))
    # Messages are delivered by arrival time, which may be slightly out of order relative to seq.
    settings = ServiceSettings(
        store.root.uri, limits=limits, sweeps_after=period.start, accept_disorder=True
    )
    schedule = sorted(
        set(
            schedule
            or (period.start + run_index * RUN_INTERVAL for run_index in (1, 2, 3))
        )
    )
    totals_dfs = [materialize(service_totals(store.snapshot()))]
    pending_df = dataset.messages
    with ScratchSpace(spark) as scratch:
        landing_dir = Folder(spark, scratch.new_location())
        for run_index, run_at in enumerate(schedule):
            has_arrived = F.col("received_at") <= timestamp_literal(run_at)
            pending_df.where(has_arrived).write.parquet(landing_dir / str(run_index))
            pending_df = dataset.messages.where(~has_arrived)
            MonitoringService(
                FileSource(landing_dir.uri).stream(spark), settings
            ).run_once(run_at)
            totals_df = service_totals(store.snapshot()).withColumn(
                "run_at", timestamp_literal(run_at)
            )
            totals_dfs.append(materialize(totals_df))

    def compute_delta(total_col: str) -> Column:
        return (
            F.col(total_col) - F.lag(total_col).over(Window.orderBy("run_at"))
        ).alias(total_col)

    runs_df = union_by_name(totals_dfs).select(
        "run_at",
        compute_delta("stored_events").alias("new_events"),
        *map(
            compute_delta, ("rejected_messages", "rule_anomalies", "offline_anomalies")
        ),
        "active_sensors",
        "open_anomalies",
        "flagged_containers",
    )
    return runs_df.where(F.isnotnull("run_at"))


def consume_live_topic(
    spark: SparkSession,
    folder: str,
    topic: Topic | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Run the service live until offline sweeps reach the current time, and return table counts.

    Consumes ``topic`` if given. Otherwise, replays the dataset's messages as the backlog of an idle
    source, and the remaining sensors are marked offline based on wall-clock time.
    """
    dataset = Dataset(spark, folder)
    store = create_store(
        spark,
        sensors=dataset.sensors,
        containers=dataset.containers,
        vessels=dataset.vessels,
    )
    settings = ServiceSettings(
        store.root.uri, limits=limits, batch_interval=timedelta(seconds=1)
    )
    if topic:
        MonitoringService(topic.stream(spark), settings).run_to_present()
    else:
        with Replay(dataset.messages, "seq", clock="received_at") as backlog:
            service = MonitoringService(backlog.stream, settings)
            for _ in backlog.deliveries():
                service.consume_available()
            service.run_to_present()
    return service_totals(store.snapshot())


def service_totals(snapshot: Snapshot) -> DataFrame:
    """Return a single row of counts covering all consumed messages and the service's state."""
    state = read_port_state(snapshot)
    is_offline = F.col("anomaly_type") == SENSOR_OFFLINE
    is_raised_by_service = F.isnotnull("seq") | F.isnotnull("last_seen")
    totals_df = kpis.combine_single_row_frames(
        kpis.port_kpis(state),
        state.sensor_events.agg(F.count("*").alias("stored_events")),
        snapshot.read(QUARANTINE).agg(F.count("*").alias("rejected_messages")),
        state.anomalies.where(is_raised_by_service).agg(
            F.count_if(~is_offline).alias("rule_anomalies"),
            F.count_if(is_offline).alias("offline_anomalies"),
        ),
    )
    return totals_df.select(
        "stored_events",
        "rejected_messages",
        "total_containers",
        "flagged_containers",
        "rule_anomalies",
        "offline_anomalies",
        "open_anomalies",
        "active_sensors",
        "vessels_docked",
    )


def stream_lake_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw messages into the lake and return each one's highest tier and reject reason."""
    dataset = Dataset(spark, folder)
    store = create_store(spark, vessels=dataset.vessels)
    replay(
        dataset.messages, "seq", lambda stream_df: start_lake_ingest(stream_df, store)
    )

    final_snapshot = store.snapshot()
    tier_tables = {
        "none": QUARANTINE,
        "bronze": BRONZE,
        "silver": SILVER,
        "accepted": ACCEPTED,
    }
    all_tiers_df = union_by_name(
        final_snapshot.read(table).withColumn("depth", F.lit(depth))
        for depth, table in enumerate(tier_tables.values())
    )
    return all_tiers_df.groupBy("seq", "ingest_date").agg(
        F.get(F.lit(list(tier_tables)), F.max("depth")).alias("tier"),
        F.max("reject_reason").alias("reject_reason"),
    )


def stream_process_messages(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Process raw messages into all tables and return each stored event with its anomaly types."""
    dataset = Dataset(spark, folder)
    store = create_store(
        spark,
        sensors=dataset.sensors,
        containers=dataset.containers,
        vessels=dataset.vessels,
    )
    replay(
        dataset.messages,
        "seq",
        lambda stream_df: start_message_processing(stream_df, store, limits),
    )

    state = read_port_state(store.snapshot())
    anomaly_types = F.array_join(F.sort_array(F.collect_list("anomaly_type")), ",")
    types_by_event_df = state.anomalies.groupBy("seq").agg(anomaly_types.alias("types"))
    return state.sensor_events.join(types_by_event_df, "seq", "left").select(
        "seq",
        "event_id",
        "sensor_id",
        "container_id",
        "event_timestamp",
        "processed_at",
        "is_anomaly",
        F.coalesce("types", F.lit("")).alias("anomaly_types"),
    )


def stream_detect_anomalies(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Detect anomalies in the readings stream, tracking container positions across micro-batches."""
    dataset = Dataset(spark, folder)
    store = create_store(spark, containers=dataset.containers)
    replay(
        dataset.readings,
        "seq",
        lambda stream_df: start_anomaly_detection(stream_df, store, limits),
    )
    return store.read(ANOMALIES).select(*VIOLATION_COLUMNS)


def stream_container_state(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Incrementally update the container table from the readings stream."""
    dataset = Dataset(spark, folder)
    store = create_store(spark, containers=dataset.containers)
    replay(
        dataset.readings,
        "seq",
        lambda stream_df: start_container_tracking(stream_df, store, limits),
    )
    return read_container_state(store)


def stream_sensor_liveness(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Emit one offline anomaly per sensor outage as arrival time advances."""
    dataset = Dataset(spark, folder)
    store = create_store(spark, sensors=dataset.sensors)
    monitor = SensorLivenessMonitor(limits, period.start, period.end)
    replay(
        dataset.readings,
        "received_at",
        lambda stream_df: start_liveness_monitoring(stream_df, store, monitor),
    )
    monitor.sweep_through(store, period.end)
    return store.read(ANOMALIES).select(*EPISODE_COLUMNS)


def stream_gold_refresh(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Periodically refresh and replicate the gold table while streaming; return the last document."""
    dataset = Dataset(spark, folder)
    store = create_store(spark, **get_exported_tables(dataset))
    replica = create_store(spark)

    def get_replay_time(snapshot: Snapshot) -> datetime | None:
        latest_arrival = get_latest_arrival(snapshot)
        return latest_arrival and min(latest_arrival, period.end - MICROSECOND)

    refresher = GoldRefresher(store, replica)
    timer = refresher.start(clock=get_replay_time)
    try:
        replay(
            dataset.readings,
            "seq",
            lambda stream_df: start_reading_processing(stream_df, store, limits),
        )
    finally:
        timer.stop()
    refresher.refresh(clock=lambda _: period.end)
    return kpis.flatten_gold_documents(
        replica.read(GOLD).where(F.col("timestamp") == timestamp_literal(period.end))
    )


def stream_zone_windows(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Aggregate per-zone statistics over one-hour windows that slide every 15 minutes."""
    dataset = Dataset(spark, folder)
    store = create_store(spark)
    replay(
        dataset.readings,
        "seq",
        lambda stream_df: start_zone_windows(stream_df, store, limits),
    )
    return store.read(ZONE_WINDOWS)


def stream_dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate resent readings so that each measurement is counted once."""
    dataset = Dataset(spark, folder)
    store = create_store(spark)
    replay(
        dataset.readings, "seq", lambda stream_df: start_deduplication(stream_df, store)
    )
    return store.read(MEASUREMENTS).select("seq", *MEASUREMENT_KEY, "received_at")


def stream_alert_throttle(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle alerts to one per sensor and anomaly type every 15 minutes; count those suppressed."""
    dataset = Dataset(spark, folder)
    store = create_store(spark)
    replay(
        dataset.anomalies,
        "created_at",
        lambda stream_df: start_alert_throttle(stream_df, store),
    )
    return store.read(THROTTLED_OUTBOX).drop("message")


def stream_resolution_deadlines(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Join open anomalies to resolution requests and report which miss the 24-hour deadline."""
    dataset = Dataset(spark, folder)
    store = create_store(spark)
    with (
        Replay(dataset.anomalies, "created_at") as anomaly_replay,
        Replay(dataset.resolution_requests, "requested_at") as request_replay,
    ):
        for _ in zip_longest(anomaly_replay.deliveries(), request_replay.deliveries()):
            start_deadline_tracking(
                anomaly_replay.stream, request_replay.stream, store
            ).awaitTermination()
    return with_outcome(store.read(DEADLINES), period.end)
