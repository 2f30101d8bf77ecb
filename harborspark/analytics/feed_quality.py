"""Data quality metrics for device feeds: rejected messages, schema drift and late arrivals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.functions.fields import null_if_empty
from harborspark.functions.json_values import json_type
from harborspark.functions.time import seconds_between
from harborspark.operators.parsing import with_parsed_json
from harborspark.operators.validation import is_json, is_valid
from harborspark.scaling.ordered import (
    Ordered,
    exact_percentile,
    running_max,
    with_ranks,
)
from harborspark.vocabulary import MESSAGE_FIELDS


def ingest_quality(screened_messages: DataFrame) -> DataFrame:
    """Count failures at each validation stage and duplicate messages, per sender and day.

    An accepted message counts as ``resent`` unless it is the first with its payload. A single pass
    with two grouping sets computes both the per-sender counts and each payload's first sender, so
    payloads are parsed once and only their hashes are shuffled.
    """
    is_accepted = F.isnull("reject_reason")
    stage_conditions = {
        "messages": F.lit(True),
        "not_json": ~is_json(),
        "invalid": is_json() & ~is_valid(),
        "refused": is_valid() & ~is_accepted,
        "accepted": is_accepted,
    }
    hashed_messages = screened_messages.select(
        "seq",
        "reject_reason",
        F.struct("msg_key", "ingest_date").alias("sender"),
        F.when(is_accepted, F.unhex(F.sha2("payload", 256))).alias("digest"),
    )
    grouped_counts = hashed_messages.groupingSets(
        [["sender"], ["digest"]], "sender", "digest"
    ).agg(
        (F.grouping("digest") == 1).alias("by_sender"),
        F.min_by("sender", "seq").alias("first"),
        *(
            F.count_if(condition).alias(stage)
            for stage, condition in stage_conditions.items()
        ),
    )
    report = grouped_counts.groupBy("first.msg_key", "first.ingest_date").agg(
        *(
            F.sum(F.when(F.col("by_sender"), F.col(stage))).alias(stage)
            for stage in stage_conditions
        ),
        F.count("digest").alias("originals"),
    )
    derived_metrics = {
        "resent": F.col("accepted") - F.col("originals"),
        "reject_share": (F.col("messages") - F.col("accepted")) / F.col("messages"),
    }
    return report.withColumns(derived_metrics).drop("originals")


def schema_drift(messages: DataFrame) -> DataFrame:
    """Return message counts, sender counts and time range per top-level key and JSON type."""
    entries = messages.sparkSession.tvf.variant_explode(F.col("document").outer())
    return (
        with_parsed_json(messages)
        .lateralJoin(entries)
        .where(F.isnotnull("key"))
        .groupBy(
            F.col("key").alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.bool_or(F.col("key").isin(*MESSAGE_FIELDS)).alias("is_known"),
            F.count("*").alias("messages"),
            F.count_distinct("msg_key").alias("senders"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def arrival_lateness(
    readings: DataFrame, late_threshold: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Summarise arrival delay, out-of-order events and duplicate event ids per sensor.

    These indicate clock skew and unreliable network links.
    """
    delay = F.col("delay")
    delays = readings.select(
        "sensor_id",
        "seq",
        seconds_between("event_timestamp", "received_at").alias("delay"),
    )
    delay_stats = (
        with_ranks(delays, ["sensor_id"], "delay", tiebreak="seq")
        .groupBy("sensor_id")
        .agg(
            F.count_if(delay > late_threshold.total_seconds()).alias("late_readings"),
            F.count_if(delay < 0).alias("future_readings"),
            exact_percentile("delay", 50).alias("median_delay_seconds"),
            exact_percentile("delay", 99).alias("p99_delay_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
    arrivals = Ordered.by(readings, ["sensor_id"], ["seq"]).with_columns(
        newest=running_max("event_timestamp")
    )
    arrival_stats = arrivals.rows.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        (F.count("*") - F.count_distinct("event_id")).alias("repeated_ids"),
        F.count_if(F.col("event_timestamp") < F.col("newest")).alias("out_of_order"),
    )
    return arrival_stats.join(delay_stats, "sensor_id").select(
        "sensor_id",
        "readings",
        "repeated_ids",
        "late_readings",
        "future_readings",
        "out_of_order",
        "median_delay_seconds",
        "p99_delay_seconds",
        "max_delay_seconds",
    )


def stale_state(readings: DataFrame) -> DataFrame:
    """Find sensors and containers whose state comes from a late arrival, not their latest event."""
    entities = readings.withColumns(
        {"sensor": F.col("sensor_id"), "container": null_if_empty("container_id")}
    ).unpivot(
        ["seq", "event_timestamp", "zone"],
        ["sensor", "container"],
        "entity_kind",
        "entity_id",
    )
    entity_states = (
        entities.where(F.isnotnull("entity_id"))
        .groupBy("entity_kind", "entity_id")
        .agg(
            F.max(F.struct("seq", "event_timestamp", "zone")).alias("stored"),
            F.max(F.struct("event_timestamp", "seq", "zone")).alias("newest"),
        )
    )
    return entity_states.where(
        "stored.event_timestamp < newest.event_timestamp"
    ).select(
        "entity_kind",
        "entity_id",
        F.col("stored.seq").alias("stored_seq"),
        F.col("stored.event_timestamp").alias("stored_timestamp"),
        F.col("newest.seq").alias("newest_seq"),
        F.col("newest.event_timestamp").alias("newest_timestamp"),
        seconds_between("stored.event_timestamp", "newest.event_timestamp").alias(
            "seconds_behind"
        ),
        (~F.col("stored.zone").eqNullSafe(F.col("newest.zone"))).alias("zone_differs"),
    )
