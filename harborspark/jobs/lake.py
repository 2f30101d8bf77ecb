"""Append gold documents to the data lake and replicate its tiers to a second file system."""

import logging
from datetime import date, datetime

from pyspark.sql import functions as F

from harborspark.operators.kpis import build_gold_document, port_totals
from harborspark.operators.port import PortState
from harborspark.settings import LookbackWindows
from harborspark.sources.store import (
    Snapshot,
    Store,
    partition_filter_for_values,
    parse_batch_id,
)
from harborspark.tables import GOLD, LAKE_TIERS, Table

log = logging.getLogger(__name__)


def append_gold(
    store: Store,
    port: PortState,
    as_of: datetime,
    lookbacks: LookbackWindows = LookbackWindows(),
) -> None:
    """Append one KPI document for ``port`` to the gold table, keeping earlier documents."""
    document = build_gold_document(
        port.sensors, port.sensor_events, port_totals(port), as_of, lookbacks
    )
    with store.transaction("gold") as txn:
        txn.append(GOLD, document)


def list_lake_days(lake: Snapshot, since: Snapshot | None = None) -> list[date]:
    """List the days with folders in any tier, ignoring folders already present in ``since``."""
    days = set()
    for tier in LAKE_TIERS:
        known_folders = set(since.folders(tier) if since else ())
        days.update(lake.partitions(tier, lambda folder: folder not in known_folders))
    return sorted(map(date.fromisoformat, days))


def replicate_day(
    source: Snapshot, target: Store, day: date, only_additions: bool = False
) -> dict[str, str]:
    """Replicate one day's partition of each tier from ``source`` to ``target``.

    Any previous copy of the day is overwritten. With ``only_additions`` the copy is incremental:
    already copied folders that still exist in the source are kept, so frequent runs stay cheap.
    Returns each tier's status: ``copied``, ``missing`` or ``failed``. A failure in one tier does
    not stop the others.
    """
    statuses = {}
    for tier in LAKE_TIERS:
        if not source.folders(tier, partition_filter_for_values(day)):
            statuses[tier.name] = "missing"
            continue
        try:
            _copy_tier_day(source, target, tier, day, only_additions)
            statuses[tier.name] = "copied"
        except Exception:
            log.exception(
                "could not copy %s of %s to %s", tier.name, day, target.root.uri
            )
            statuses[tier.name] = "failed"
    return statuses


def _copy_tier_day(
    source: Snapshot, target: Store, tier: Table, day: date, only_additions: bool
) -> None:
    """Copy a partition folder by folder, labelling each copy with its source batch ID."""
    day_filter = partition_filter_for_values(day)
    source_by_label = {
        f"copy.{parse_batch_id(folder)}": folder
        for folder in source.folders(tier, day_filter)
    }
    with target.transaction("copy") as txn:
        target_labels = {
            folder: folder.split("-")[1]
            for folder in txn.before.folders(tier, day_filter)
        }
        synced_labels = (
            source_by_label.keys() & set(target_labels.values())
            if only_additions
            else set()
        )
        if stale_folders := {
            folder
            for folder, label in target_labels.items()
            if label not in synced_labels
        }:
            txn.clear(tier, stale_folders.__contains__)
        for label in source_by_label.keys() - synced_labels:
            df = source.read(tier, source_by_label[label].__eq__)
            # A literal partition value saves the writer from buffering decompressed rows to sort them.
            txn.append(tier, df.withColumn(tier.partition, F.lit(day)), label)
