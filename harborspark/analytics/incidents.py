"""Operator workload analytics: incidents, resolution times, backlog and threshold backtests."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborspark.functions.fields import null_if_empty
from harborspark.functions.time import micros_between, to_micros, utc_date
from harborspark.operators import rules
from harborspark.scaling.ordered import (
    Ordered,
    exact_percentile,
    lag,
    running_sum,
    with_ranks,
)
from harborspark.settings import Limits

RULE_BY_LIMIT = {
    "max_temperature": rules.high_temperature,
    "min_battery": rules.low_battery,
    "max_speed_kmh": rules.speed_violation,
    "max_movement_m": rules.unexpected_movement,
}

CANDIDATE_LIMITS = {
    "max_temperature": (8, 30, 60, 85, 100),
    "min_battery": (5, 10, 15, 25, 35),
    "max_speed_kmh": (15, 20, 25, 30, 40),
    "max_movement_m": (50, 100, 200, 500, 1000),
}


def group_incidents(
    anomalies: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Sessionize anomalies into incidents by sensor and type, splitting at gaps over ``max_gap``."""
    keys = ["sensor_id", "anomaly_type"]
    is_new_incident = micros_between("earlier_at", "detected_at") > to_micros(max_gap)
    sessionized = (
        Ordered.by(anomalies, keys, ["detected_at", "id"])
        .with_columns(earlier_at=lag("detected_at"))
        .with_columns(incident=running_sum(F.when(is_new_incident, 1).otherwise(0)))
    )
    incidents = sessionized.rows.groupBy(*keys, "incident").agg(
        F.min("detected_at").alias("started_at"),
        F.max("detected_at").alias("ended_at"),
        F.count("*").alias("anomaly_count"),
        F.count_if(~F.col("is_resolved")).alias("open_anomalies"),
        F.count_distinct(null_if_empty("container_id")).alias("container_count"),
        F.min("detected_value").alias("min_value"),
        F.max("detected_value").alias("max_value"),
    )
    return incidents.drop("incident")


def resolution_times(anomalies: DataFrame) -> DataFrame:
    """Return open anomaly counts and exact resolution time statistics per severity and zone."""
    keys = ["severity", "zone"]
    is_open = ~F.col("is_resolved")
    wait_minutes = F.when(~is_open, micros_between("detected_at", "resolved_at") / 6e7)
    ranked = with_ranks(
        anomalies.withColumn("wait", wait_minutes), keys, "wait", tiebreak="id"
    )
    return ranked.groupBy(*keys).agg(
        F.count("*").alias("anomaly_count"),
        F.count_if(is_open).alias("open_anomalies"),
        F.min(F.when(is_open, F.col("detected_at"))).alias("oldest_open_at"),
        F.avg("wait").alias("mean_minutes"),
        exact_percentile("wait", 50).alias("median_minutes"),
        exact_percentile("wait", 90).alias("p90_minutes"),
    )


def backlog_by_day(anomalies: DataFrame) -> DataFrame:
    """Count the opened, closed and still open anomalies per severity and day.

    Days without activity are included. Every step after the first aggregation operates on one row
    per severity and day.
    """
    open_date = utc_date("detected_at")
    close_date = F.when(
        F.col("is_resolved"), F.greatest(open_date, utc_date("resolved_at"))
    )
    changes = anomalies.select(
        "severity", F.posexplode(F.array(open_date, close_date)).alias("pos", "day")
    )
    active_days = (
        changes.where(F.isnotnull("day"))
        .groupBy("severity", "day")
        .agg(F.sum(1 - F.col("pos")).alias("opened"), F.sum("pos").alias("closed"))
    )

    # Fill date gaps: expand each active day up to the next, and the first back to the earliest date.
    severity_window = Window.partitionBy("severity").orderBy("day")
    global_window = Window.partitionBy()
    is_first = F.lag("day").over(severity_window).isNull()
    date_range = F.sequence(
        F.when(is_first, F.min("day").over(global_window)).otherwise(F.col("day")),
        F.coalesce(
            F.lead("day").over(severity_window) - 1, F.max("day").over(global_window)
        ),
    )
    is_active = F.col("report_date") == F.col("day")
    all_days = active_days.withColumn("covered", date_range).withColumn(
        "report_date", F.explode("covered")
    )
    daily_counts = all_days.select(
        "severity",
        "report_date",
        *(
            F.when(is_active, F.col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ),
    )
    running_window = Window.partitionBy("severity").orderBy("report_date")
    return daily_counts.withColumn(
        "open_at_end", F.sum(F.col("opened") - F.col("closed")).over(running_window)
    )


def backtest_limits(
    readings: DataFrame,
    candidates: Mapping[str, Sequence[float]] = CANDIDATE_LIMITS,
    limits: Limits = Limits(),
) -> DataFrame:
    """Count the anomalies that each candidate threshold would have raised.

    ``readings`` must include displacements, and ``candidates`` is keyed by limit name. The
    production rules are evaluated, so the counts cannot drift from what the service would do.
    """
    trials = []
    for limit_name, thresholds in candidates.items():
        for threshold in thresholds:
            rule = RULE_BY_LIMIT[limit_name](replace(limits, **{limit_name: threshold}))
            label = F.struct(
                F.lit(rule.anomaly_type).alias("anomaly_type"),
                F.lit(threshold).alias("threshold"),
            )
            trials.append((label, rule.fires))

    triggered_trials = F.array(
        *(F.when(condition, index) for index, (_, condition) in enumerate(trials))
    )
    counts = (
        readings.select(
            "sensor_id", "container_id", F.explode(triggered_trials).alias("trial")
        )
        .where(F.isnotnull("trial"))
        .groupBy("trial", "sensor_id", "container_id")
        .count()
        .groupBy("trial")
        .agg(
            F.sum("count").alias("anomaly_count"),
            F.count_distinct("sensor_id").alias("sensor_count"),
            F.count_distinct(null_if_empty("container_id")).alias("container_count"),
        )
    )
    labels = readings.sparkSession.tvf.posexplode(
        F.array(*(label for label, _ in trials))
    )
    all_trials = labels.select(F.col("pos").alias("trial"), "col.*")
    return all_trials.join(counts, "trial", "left").drop("trial").fillna(0)
