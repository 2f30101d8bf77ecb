"""Batch plans that ingest raw messages into the data lake and the event table."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborspark.functions.time import utc_date
from harborspark.jobs import compaction, lake, loading, setup, steps
from harborspark.operators import validation
from harborspark.operators.parsing import parse_messages
from harborspark.operators.registry import VESSEL_REGISTRY
from harborspark.operators.rules import VIOLATION_COLUMNS
from harborspark.plans.workspace import Period, get_exported_port_state, create_store
from harborspark.scaling.frames import union_by_name
from harborspark.scaling.hot_keys import join_small_table
from harborspark.settings import Limits
from harborspark.sources.dataset import Dataset
from harborspark.sources.replay import replay
from harborspark.sources.scratch import materialize
from harborspark.sources.store import Snapshot, partition_filter_for_values
from harborspark.streaming.readings import start_archiving
from harborspark.tables import (
    ACCEPTED,
    ANOMALIES,
    BRONZE,
    QUARANTINE,
    RAW_MESSAGES,
    READING_ARCHIVE,
    SENSOR_EVENTS,
    SENSOR_READINGS,
    SILVER,
    VESSELS,
)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write all JSON messages to daily bronze partitions so downstream tables can be rebuilt."""
    store = create_store(spark)
    loading.load_bronze(store, Dataset(spark, folder).messages_to_parse)
    return store.read(BRONZE).select("seq", "ingest_date", "received_at", "payload")


def validate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each message against the message schema, reporting the reason for any failure."""
    is_valid = validation.is_valid()
    return parse_messages(Dataset(spark, folder).messages_to_parse).select(
        "seq",
        F.coalesce("reject_reason", F.lit("valid")).alias("verdict"),
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("sensor_id", "event_timestamp")
        ),
    )


def silver_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid messages unchanged to daily silver partitions and return them as typed rows."""
    store = create_store(spark)
    loading.load_silver(store, Dataset(spark, folder).messages_to_parse)
    payload_columns = [
        name for name in SENSOR_READINGS.columns if name not in RAW_MESSAGES.columns
    ]
    return parse_messages(store.read(SILVER)).select(
        "seq", "ingest_date", *payload_columns
    )


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Check schema-valid messages against the table constraints and quarantine rejected ones."""
    dataset = Dataset(spark, folder)
    store = create_store(spark)
    validated = QUARANTINE.conform(
        validation.validate_messages(dataset.messages_to_parse, dataset.vessels)
    )
    payload_if_rejected = F.when(F.isnotnull("reject_reason"), F.col("payload"))
    validated = materialize(validated.withColumn("payload", payload_if_rejected))
    with store.transaction("screen") as txn:
        txn.append(QUARANTINE, validation.rejected_messages(validated))
    verdict = F.coalesce("reject_reason", F.lit("accepted")).alias("verdict")
    return validated.where(validation.is_valid()).select("seq", verdict)


def event_store_load(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Load readings into monthly partitions at storage precision, flagging rule violations."""
    dataset = Dataset(spark, folder)
    store = create_store(spark)
    loading.load_events(store, dataset.readings, dataset.containers, limits)
    return store.read(SENSOR_EVENTS).drop("raw_payload")


def replay_quarantined_messages(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Load vessel registrations, then reprocess messages quarantined for an unknown vessel."""
    dataset = Dataset(spark, folder)
    store = create_store(spark, vessels=dataset.vessels)
    with store.transaction("screen") as txn:
        steps.validate_and_quarantine(txn, dataset.messages_to_parse)
    setup.load_registry(
        store, VESSEL_REGISTRY, dataset.vessel_registrations, period.start
    )
    loading.replay_quarantine(store)

    snapshot = store.snapshot()
    columns = ("seq", "vessel_id", "container_id", "event_timestamp")
    quarantined = RAW_MESSAGES.conform(
        snapshot.read(
            QUARANTINE, partition_filter_for_values(validation.UNKNOWN_VESSEL)
        )
    )
    outcomes = {
        "recovered": snapshot.read(ACCEPTED),
        "still_unknown": parse_messages(quarantined),
    }
    replayed = union_by_name(
        df.select(*columns, F.lit(outcome).alias("outcome"))
        for outcome, df in outcomes.items()
    )
    vessel_names = snapshot.read(VESSELS).select("vessel_id", "vessel_name")
    enriched = join_small_table(replayed, vessel_names, "vessel_id", spread_by="seq")
    return enriched.select(*columns, "outcome", "vessel_name")


def backfill_from_lake(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Rebuild the tables from bronze alone, as after an outage, and return the new anomalies."""
    dataset = Dataset(spark, folder)
    source = create_store(spark)
    target = create_store(spark)
    loading.load_bronze(source, dataset.messages_to_parse)
    initial_state = replace(
        get_exported_port_state(dataset), anomalies=ANOMALIES.empty(spark)
    )
    loading.backfill(source.snapshot(), initial_state, target, limits=limits)
    return target.read(ANOMALIES).select(
        *VIOLATION_COLUMNS, utc_date("created_at").alias("ingest_date")
    )


def lake_replicate(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate each daily partition, the latest one twice, and summarize the replica."""
    dataset = Dataset(spark, folder)
    source = create_store(spark)
    replica = create_store(spark)
    with source.transaction("load") as txn:
        parsed = validation.with_ingest_date(parse_messages(dataset.messages_to_parse))
        steps.append_to_lake(txn, txn.scratch.keep(QUARANTINE.conform(parsed)))

    snapshot = source.snapshot()
    days = lake.list_lake_days(snapshot)
    for day in days + days[-1:]:
        if "failed" in lake.replicate_day(snapshot, replica, day).values():
            raise OSError(f"the copy of {day} is incomplete")

    replicated = union_by_name(
        replica.read(tier).withColumn("tier", F.lit(tier.name))
        for tier in (BRONZE, SILVER)
    )
    return replicated.groupBy("tier", "ingest_date").agg(
        F.count("*").alias("messages"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
    )


def compact_event_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stream readings into monthly partitions and compare counts before and after compaction."""
    store = create_store(spark)
    replay(
        Dataset(spark, folder).readings,
        "seq",
        lambda stream: start_archiving(stream, store),
    )
    snapshot_before = store.snapshot()
    compaction.compact(store, READING_ARCHIVE, drop_copies=True)

    def summarize_by_month(
        snapshot: Snapshot, suffix: str, *extra_aggs: Column
    ) -> DataFrame:
        df = snapshot.read(READING_ARCHIVE).withColumn("file", F.input_file_name())
        file_count = F.count_distinct("file").alias(f"files_{suffix}")
        return df.groupBy("event_month").agg(
            F.count("*").alias(f"events_{suffix}"), *extra_aggs, file_count
        )

    stats_after = summarize_by_month(
        store.snapshot(),
        "after",
        F.count_distinct("sensor_id").alias("sensor_count"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )
    comparison = summarize_by_month(snapshot_before, "before").join(
        stats_after, "event_month"
    )
    return comparison.select(
        sorted(comparison.columns, key=lambda name: name.startswith("files_"))
    )
