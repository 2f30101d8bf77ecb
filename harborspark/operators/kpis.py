"""Port KPIs and the gold-layer snapshot document that tracks them over time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.functions.fields import has_container
from harborspark.functions.time import timestamp_literal, utc_date
from harborspark.operators.port import PortState
from harborspark.operators.views import zone_live_stats
from harborspark.scaling.frames import union_by_name
from harborspark.settings import LookbackWindows

ZONE_METRICS = (
    "active_sensors",
    "total_events_1h",
    "avg_temperature",
    "max_temperature",
    "avg_battery",
)
SEVERITY_METRICS = ("count", "resolved")
CONTAINER_METRICS = ("total_containers", "flagged_containers")
PORT_KPIS = (
    "total_containers",
    "open_anomalies",
    "active_sensors",
    "vessels_docked",
    "flagged_containers",
)


def severity_summary(anomalies: DataFrame) -> DataFrame:
    """Return the all-time ``count`` and ``resolved`` totals for each severity present."""
    return anomalies.groupBy("severity").agg(
        F.count("*").alias("count"), F.count_if("is_resolved").alias("resolved")
    )


def container_summary(containers: DataFrame) -> DataFrame:
    """Return a single row with the total and flagged container counts."""
    return containers.agg(
        F.count("*").alias("total_containers"),
        F.count_if("is_flagged").alias("flagged_containers"),
    )


def container_count_deltas(
    containers: DataFrame, assessed_readings: DataFrame
) -> DataFrame:
    """Return the increments that the readings add to the :func:`container_summary` counts."""
    existing = containers.select(
        "container_id", "is_flagged", F.lit(True).alias("is_known")
    )
    incoming = assessed_readings.where(has_container()).select(
        "container_id", "is_anomaly"
    )
    flag_aggs = [
        (F.count_if(name) > 0).alias(name)
        for name in ("is_known", "is_flagged", "is_anomaly")
    ]
    return (
        union_by_name([existing, incoming])
        .groupBy("container_id")
        .agg(*flag_aggs)
        .selectExpr(
            "count_if(NOT is_known) AS total_containers",
            "count_if(is_anomaly AND NOT is_flagged) AS flagged_containers",
        )
    )


def port_kpis(port: PortState) -> DataFrame:
    """Return the five port KPIs as a single row. Every known vessel counts as docked."""
    counts = combine_single_row_frames(
        container_summary(port.containers),
        port.anomalies.agg(F.count_if(~F.col("is_resolved")).alias("open_anomalies")),
        port.sensors.agg(F.count_if("is_active").alias("active_sensors")),
        port.vessels.agg(F.count("*").alias("vessels_docked")),
    )
    return counts.select(*PORT_KPIS)


def combine_single_row_frames(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row. Column names must be unique across inputs."""
    unioned = union_by_name(single_row_dfs)
    return unioned.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def port_totals(port: PortState) -> DataFrame:
    """Recompute from scratch the counts that a store maintains as running totals."""
    return union_by_name(
        [severity_summary(port.anomalies), container_summary(port.containers)]
    )


def build_gold_document(
    sensors: DataFrame,
    events: DataFrame,
    totals: DataFrame,
    as_of: datetime,
    lookbacks: LookbackWindows = LookbackWindows(),
) -> DataFrame:
    """Build one nested row of zone statistics, anomalies by severity and container totals.

    The rows of ``totals`` must sum to :func:`port_totals`. The collected arrays stay small because
    they are bounded by the number of zones and severities.
    """

    def collect_structs(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))

    zones = zone_live_stats(sensors, events, as_of, lookbacks)
    zones = zones.withColumnRenamed("avg_battery_level", "avg_battery")
    severities = (
        totals.groupBy("severity")
        .agg(*_sum_columns(SEVERITY_METRICS))
        .where("count > 0")
    )
    containers = totals.agg(*_sum_columns(CONTAINER_METRICS))
    sections = combine_single_row_frames(
        collect_structs(zones, "zone_statistics", "zone", *ZONE_METRICS),
        collect_structs(severities, "anomalies_summary", "severity", *SEVERITY_METRICS),
        containers.select(F.struct("*").alias("containers_summary")),
    )
    snapshot_at = timestamp_literal(as_of)
    return sections.select(
        snapshot_at.alias("timestamp"),
        "*",
        utc_date(snapshot_at).alias("snapshot_date"),
    )


def flatten_gold_documents(documents: DataFrame) -> DataFrame:
    """Flatten gold documents for charting, with one row per snapshot, section, item and metric."""

    def to_metrics(
        section: str, item: Column, entry: Column, metrics: tuple[str, ...]
    ) -> Column:
        return F.array(
            *(
                F.struct(
                    F.lit(section).alias("section"),
                    item.cast("string").alias("item"),
                    F.lit(metric).alias("metric"),
                    entry[metric].cast("double").alias("amount"),
                )
                for metric in metrics
            )
        )

    def flatten_section(
        section: str, item_key: str, metrics: tuple[str, ...]
    ) -> Column:
        return F.flatten(
            F.transform(
                section,
                lambda entry: to_metrics(section, entry[item_key], entry, metrics),
            )
        )

    all_metrics = F.concat(
        flatten_section("zone_statistics", "zone", ZONE_METRICS),
        flatten_section("anomalies_summary", "severity", SEVERITY_METRICS),
        to_metrics(
            "containers_summary",
            F.lit(None),
            F.col("containers_summary"),
            CONTAINER_METRICS,
        ),
    )
    return documents.select(
        F.inline(all_metrics), F.col("timestamp").alias("snapshot_at")
    )


def _sum_columns(names: tuple[str, ...]) -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in names]
