"""Batch-load messages and readings into the data lake, the event table or a backfilled store."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.functions.time import MICROSECOND, as_utc, timestamp_literal
from harborspark.jobs import steps
from harborspark.operators import kpis, validation
from harborspark.operators.events import project_events, with_event_month
from harborspark.operators.parsing import parse_messages, with_parsed_json
from harborspark.operators.port import PortState
from harborspark.operators.rules import assess_readings
from harborspark.scaling.frames import repartition_if_small
from harborspark.settings import Limits
from harborspark.sources.store import (
    Snapshot,
    Store,
    partition_filter_for_values,
    between,
    partition_filter_for_rows,
)
from harborspark.tables import (
    ACCEPTED,
    BRONZE,
    MONITORING_TABLES,
    QUARANTINE,
    RAW_MESSAGES,
    SENSOR_EVENTS,
    SILVER,
    TOTALS,
    VESSELS,
    Table,
)


def load_bronze(store: Store, messages: DataFrame) -> None:
    """Write all JSON messages, valid or not, to bronze, uncompressed and partitioned by ingest date."""
    json_messages = with_parsed_json(messages).where("is_json")
    append_new_rows(
        store,
        replace(BRONZE, gzipped=False),
        validation.with_ingest_date(json_messages),
    )


def load_silver(store: Store, messages: DataFrame) -> None:
    """Write schema-valid messages to silver, uncompressed and partitioned by ingest date."""
    valid_messages = parse_messages(messages).where(validation.is_valid())
    append_new_rows(
        store,
        replace(SILVER, gzipped=False),
        validation.with_ingest_date(valid_messages),
    )


def load_events(
    store: Store, readings: DataFrame, containers: DataFrame, limits: Limits = Limits()
) -> None:
    """Append readings to the month-partitioned event table, flagging those that violate a rule."""
    assessed = assess_readings(readings, containers, limits)
    append_new_rows(store, SENSOR_EVENTS, project_events(assessed))


def prepare_exported_events(
    exported_events: DataFrame, readings: DataFrame
) -> DataFrame:
    """Conform exported events to the schema of the event table that ``readings`` will be added to.

    If necessary, their ``seq`` values are shifted below those of the readings, so that ``seq``
    reflects arrival order across the whole table.
    """
    max_exported_seq, min_reading_seq = kpis.combine_single_row_frames(
        exported_events.agg(F.max("seq").alias("last")),
        readings.agg(F.min("seq").alias("first")),
    ).first()
    shift = (
        0
        if max_exported_seq is None or min_reading_seq is None
        else max(max_exported_seq - min_reading_seq + 1, 0)
    )
    return SENSOR_EVENTS.conform(
        with_event_month(exported_events).withColumn("seq", F.col("seq") - shift)
    )


def read_events_between(
    snapshot: Snapshot, start: datetime, end: datetime
) -> DataFrame:
    """Read the events in ``[start, end)``, pruning month partitions outside that range."""
    first_month, last_month = (
        as_utc(dt).isoformat()[:7] for dt in (start, end - MICROSECOND)
    )
    event_time = F.col("event_timestamp")
    events = snapshot.read(SENSOR_EVENTS, between(first_month, last_month))
    return events.where(
        (event_time >= timestamp_literal(start)) & (event_time < timestamp_literal(end))
    )


def append_new_rows(store: Store, table: Table, df: DataFrame) -> None:
    """Append rows whose ``seq`` is not yet in the table, scanning only their target partitions."""
    with store.transaction("load") as txn:
        if txn.before.folders(table):
            df = txn.scratch.keep(table.conform(df))
            existing_df = txn.before.read(table, partition_filter_for_rows(table, df))
            df = df.join(existing_df, "seq", "left_anti")
        txn.append(table, df)


def replay_quarantine(store: Store, apply_under: Limits | None = None) -> None:
    """Revalidate messages quarantined for an unknown vessel and release those that now pass.

    Released messages move to the accepted table in the same commit, so replays are idempotent. If
    ``apply_under`` is set, they are also applied to the monitoring tables as late-arriving data,
    using those limits.
    """
    unknown_vessel_filter = partition_filter_for_values(validation.UNKNOWN_VESSEL)
    with store.transaction("replay") as txn:
        quarantined = RAW_MESSAGES.conform(
            txn.before.read(QUARANTINE, unknown_vessel_filter)
        )
        vessels = txn.before.read(VESSELS)
        validated = txn.scratch.keep(validation.validate_messages(quarantined, vessels))
        accepted = validation.get_accepted_readings(validated)
        txn.replace(
            QUARANTINE, validation.rejected_messages(validated), unknown_vessel_filter
        )
        txn.append(ACCEPTED, accepted)
        if apply_under:
            steps.apply_readings(txn, accepted, apply_under)


def backfill(
    lake: Snapshot,
    initial_state: PortState,
    target: Store,
    first_day: date = date.min,
    last_day: date = date.max,
    limits: Limits = Limits(),
) -> None:
    """Rebuild the tables of ``target`` from ``initial_state`` and a date range of bronze data.

    Existing table contents are overwritten. No offline sweeps run and no alerts are queued.
    """
    messages = lake.read(BRONZE, between(first_day, last_day))
    with target.transaction("backfill") as txn:
        validated = txn.scratch.keep(
            validation.validate_messages(
                repartition_if_small(messages), initial_state.vessels
            )
        )
        txn.replace(QUARANTINE, validation.rejected_messages(validated))
        readings = validation.get_accepted_readings(validated)
        assessed = txn.scratch.keep(
            assess_readings(readings, initial_state.containers, limits)
        )
        rebuilt_state = initial_state.after_readings(assessed, limits)
        for table in MONITORING_TABLES:
            txn.replace(table, getattr(rebuilt_state, table.name))
        txn.replace(TOTALS, kpis.port_totals(rebuilt_state))
