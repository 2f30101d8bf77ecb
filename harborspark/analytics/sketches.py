"""Approximate aggregations using bounded-size sketches, each built in one pass over the readings."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.functions.fields import null_if_empty
from harborspark.functions.time import DAY, HOUR, floor_timestamp
from harborspark.tables import Table

REPORTER_SKETCHES = Table(
    "reporter_sketches",
    "zone string, hour_start timestamp, readings bigint, sensors binary, containers binary",
)

# HyperLogLog with 2**14 registers: at most 16 KiB, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

QUANTILE_MEASURES = (
    "temperature",
    "humidity",
    "speed_kmh",
    "battery_level",
    "signal_strength",
)
ENTITY_ID_COLUMNS = {
    "sensor": "sensor_id",
    "container": "container_id",
    "vessel": "vessel_id",
}


def reporter_sketches(readings: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of sensor and container ids per zone and event hour."""

    def build_sketch(entity_id: Column) -> Column:
        # The sketch ignores empty strings, so add a prefix to count them like any other id.
        return F.hll_sketch_agg(F.concat(F.lit("#"), entity_id), HLL_LG_CONFIG_K)

    return readings.groupBy(
        "zone", floor_timestamp("event_timestamp", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("readings"),
        build_sketch(F.col("sensor_id")).alias("sensors"),
        build_sketch(null_if_empty("container_id")).alias("containers"),
    )


def distinct_reporters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors and containers per zone and hour, day or all time from sketches."""
    periods = {
        "hour": F.col("hour_start"),
        "day": floor_timestamp("hour_start", DAY),
        "all": F.lit(None).cast("timestamp"),
    }
    return (
        sketches.withColumns(periods)
        .unpivot(sketches.columns, list(periods), "grain", "period_start")
        .groupBy("grain", "zone", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("approx_sensors"),
            F.hll_sketch_estimate(F.hll_union_agg("containers")).alias(
                "approx_containers"
            ),
        )
    )


def measure_quantiles(
    readings: DataFrame,
    measures: Sequence[str] = QUANTILE_MEASURES,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
) -> DataFrame:
    """Estimate percentiles of each measure per zone, as a basis for choosing limits."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = readings.groupBy("zone").agg(
        *(
            F.struct(
                F.count(measure).alias("value_count"),
                F.percentile_approx(measure, quantiles, QUANTILE_ACCURACY).alias(
                    "estimates"
                ),
            ).alias(measure)
            for measure in measures
        )
    )
    estimates = F.map_from_arrays(F.lit(list(percentiles)), "summary.estimates")
    return (
        summaries.unpivot("zone", list(measures), "measure_name", "summary")
        .select("*", F.explode(estimates).alias("pct", "estimate"))
        .select("zone", "measure_name", "pct", "summary.value_count", "estimate")
    )


def heavy_reporters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the sensors, containers and vessels with at least ``min_share`` of an hour's readings.

    One frequent-items sketch per arrival hour avoids shuffling every id. Its error is under a tenth
    of ``min_share``, so no heavy hitter is missed and none below 0.8 * ``min_share`` is returned.
    """
    max_error = min_share / 10
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    max_tracked = math.ceil(4 / max_error)
    top_k_aggs = [
        F.expr(
            f"approx_top_k({column}, {top_k}, {max_tracked}) FILTER (WHERE {column} <> '')"
        ).alias(kind)
        for kind, column in ENTITY_ID_COLUMNS.items()
    ]
    hourly = readings.groupBy(
        floor_timestamp("received_at", HOUR).alias("hour_start")
    ).agg(F.count("*").alias("hour_readings"), *top_k_aggs)
    return (
        hourly.unpivot(
            ["hour_start", "hour_readings"],
            list(ENTITY_ID_COLUMNS),
            "entity_kind",
            "top",
        )
        .select("*", F.inline("top").alias("entity_id", "approx_readings"))
        .where(
            F.col("approx_readings") >= (min_share - max_error) * F.col("hour_readings")
        )
        .select(
            "hour_start", "entity_kind", "entity_id", "hour_readings", "approx_readings"
        )
    )
