"""Temperature series of containers and probes: excursions, spikes, stuck values and outliers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.functions.fields import has_container
from harborspark.functions.logic import first_matching_label
from harborspark.functions.time import (
    MICROSECOND,
    ceil_timestamp,
    micros_between,
    add_duration,
    timestamp_sequence,
    to_micros,
)
from harborspark.scaling.hot_keys import salted_join
from harborspark.scaling.ordered import Ordered, lead, with_run_numbers, running_sum
from harborspark.sources.scratch import materialize
from harborspark.vocabulary import EVENT_ORDER, REEFER

# Temperatures outside this range indicate a fault or a fire and do not represent normal operation.
PLAUSIBLE_RANGE_CELSIUS = (-30.0, 85.0)

# The 99.9th percentile of the chi-squared distribution with two degrees of freedom.
OUTLIER_SCORE_THRESHOLD = 13.82


def container_temperatures(readings: DataFrame) -> DataFrame:
    """Return the readings that have both a container and a temperature."""
    return readings.where(has_container() & F.isnotnull("temperature"))


def cold_chain_excursions(
    readings: DataFrame,
    containers: DataFrame,
    min_celsius: float = 0.0,
    max_celsius: float = 8.0,
) -> DataFrame:
    """Return one row per continuous period in which a reefer was too warm or too cold."""
    temperature = F.col("temperature")
    reefers = containers.where(F.col("container_type") == REEFER).select("container_id")
    series = container_temperatures(readings).select(
        "container_id", *EVENT_ORDER, "temperature"
    )
    range_status = first_matching_label(
        {"warm": temperature > max_celsius, "cold": temperature < min_celsius},
        otherwise="in_range",
    )
    reefer_readings = salted_join(
        series, reefers, ["container_id"], "left_semi"
    ).withColumn("side", range_status)
    runs = with_run_numbers(
        Ordered.by(materialize(reefer_readings), ["container_id"], EVENT_ORDER),
        "side",
        next_at=lead("event_timestamp"),
    )
    peak = F.when(F.col("side") == "warm", F.max(temperature)).otherwise(
        F.min(temperature)
    )
    excursions = (
        runs.rows.where("side <> 'in_range'")
        .groupBy("container_id", "side", "run_no")
        .agg(
            F.min(F.struct(*EVENT_ORDER))["seq"].alias("first_seq"),
            F.min("event_timestamp").alias("started_at"),
            F.when(F.every(F.isnotnull("next_at")), F.max("next_at")).alias("ended_at"),
            F.count("*").alias("readings"),
            peak.alias("peak_temperature"),
        )
    )
    return excursions.selectExpr("first_seq", "* EXCEPT (first_seq, run_no)")


def stuck_probes(
    readings: DataFrame,
    min_timestamps: int = 6,
    min_duration: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return one row per long run in which a sensor repeats exactly the same temperature."""
    series = readings.where(F.isnotnull("temperature"))
    runs = with_run_numbers(
        Ordered.by(series, ["sensor_id"], EVENT_ORDER), "temperature"
    )
    stuck_runs = (
        runs.rows.groupBy("sensor_id", "temperature", "run_no")
        .agg(
            F.min(F.struct(*EVENT_ORDER))["seq"].alias("first_seq"),
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            F.count_distinct("event_timestamp").alias("distinct_times"),
        )
        .where(F.col("distinct_times") >= min_timestamps)
        .where(micros_between("started_at", "ended_at") >= to_micros(min_duration))
    )
    return stuck_runs.selectExpr("first_seq", "* EXCEPT (first_seq, run_no)")


def temperature_spikes(
    readings: DataFrame,
    lookback: timedelta = timedelta(minutes=30),
    min_readings: int = 5,
    margin_celsius: float = 1.0,
    num_stddevs: float = 4.0,
) -> DataFrame:
    """Return the readings that deviate from their container's mean over the ``lookback`` window.

    A sliding window frame would re-aggregate a busy container's baseline for every reading. Instead,
    each baseline is the difference of two running sums, held as decimals so subtraction is exact.
    """
    sums = _compute_baseline_sums(container_temperatures(readings), lookback)
    count = F.col("baseline_readings")
    total = F.col("total")
    sum_squares = F.col("squares")
    # Centre on an approximate mean to avoid catastrophic cancellation in the naive variance formula.
    approx_mean = F.try_divide(total, count).cast("decimal(12,9)")
    residual = (total - count.cast("decimal(13,0)") * approx_mean).cast("decimal(24,9)")
    centred_squares = sum_squares - (approx_mean * (total + residual)).cast(
        "decimal(37,18)"
    )
    sum_squared_deviations = centred_squares.cast("double") - F.try_divide(
        F.pow(residual, 2), count
    )
    stddev = F.sqrt(
        F.try_divide(F.greatest(sum_squared_deviations, F.lit(0.0)), count - 1)
    )
    mean = approx_mean.cast("double") + F.try_divide(residual.cast("double"), count)
    with_baseline = sums.where(count >= min_readings).select(
        "seq",
        "container_id",
        "event_timestamp",
        "temperature",
        count,
        mean.alias("baseline_mean"),
        (margin_celsius + num_stddevs * stddev).alias("allowed_deviation"),
    )
    return with_baseline.where("abs(temperature - baseline_mean) > allowed_deviation")


def _compute_baseline_sums(series: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute the count, sum and sum of squares of the temperatures in each reading's baseline.

    Each reading is exploded into three rows: its value, and markers for the start (-1) and end (+1)
    of its baseline window. Markers sort before values with the same timestamp.
    """
    sign = F.col("sign")
    timeline = series.select(
        "container_id",
        *EVENT_ORDER,
        "temperature",
        F.explode(F.lit([-1, 0, 1])).alias("sign"),
    ).withColumns(
        {
            "at": F.when(
                sign == -1, add_duration("event_timestamp", -lookback)
            ).otherwise(F.col("event_timestamp")),
            "is_value": sign == 0,
        }
    )
    value = F.when(
        F.col("is_value"), F.col("temperature").cast("decimal(12,9)")
    ).otherwise(F.lit(0).cast("decimal(12,9)"))
    cumulative = Ordered.by(
        timeline, ["container_id"], ["at", "is_value", "seq"]
    ).with_columns(
        count=running_sum(F.col("is_value").cast("int")),
        total=running_sum(value),
        squares=running_sum(value * value),
    )

    def diff_between_markers(name: str) -> Column:
        return F.sum(F.when(sign == 1, F.col(name)).otherwise(-F.col(name)))

    markers = cumulative.rows.where("NOT is_value")
    return markers.groupBy("container_id", *EVENT_ORDER, "temperature").agg(
        diff_between_markers("count").alias("baseline_readings"),
        diff_between_markers("total").cast("decimal(24,9)").alias("total"),
        diff_between_markers("squares").cast("decimal(37,18)").alias("squares"),
    )


def resample_temperatures(
    readings: DataFrame,
    interval: timedelta = timedelta(minutes=5),
    max_gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Resample container temperatures to a regular grid, interpolating gaps up to ``max_gap``.

    Readings with the same container and timestamp are deduplicated, keeping the last to arrive.
    """
    series = container_temperatures(readings).selectExpr(
        "container_id", "seq", "event_timestamp AS at", "temperature AS value"
    )
    segments = (
        Ordered.by(series, ["container_id"], ["at", "seq"])
        .with_columns(next_reading_at=lead("at"))
        .where(~F.col("at").eqNullSafe(F.col("next_reading_at")))
        .with_columns(next_at=lead("at"), next_value=lead("value"))
    )
    gap_micros = micros_between("at", "next_at")
    segment_end = F.when(
        gap_micros <= to_micros(max_gap), add_duration("next_at", -MICROSECOND)
    )
    grid_times = timestamp_sequence(
        ceil_timestamp("at", interval), F.coalesce(segment_end, "at"), interval
    )
    is_measured = F.col("grid_time") == F.col("at")
    delta = (F.col("next_value") - F.col("value")) * (
        micros_between("at", "grid_time") / gap_micros
    )
    return segments.rows.withColumn("grid_time", F.explode(grid_times)).select(
        "container_id",
        "grid_time",
        (F.col("value") + F.when(is_measured, 0).otherwise(delta)).alias("temperature"),
        is_measured.alias("is_measured"),
    )


def climate_outliers(
    readings: DataFrame, containers: DataFrame, min_readings: int = 30
) -> DataFrame:
    """Score how unusual each reading's temperature and humidity are for its container type.

    The ``score`` is the squared Mahalanobis distance from the type's plausible readings. A type
    with too few plausible readings, or with a near-singular covariance matrix, is not scored.
    """
    # Wrap the type in a struct to make the join key null-safe, so null types form their own group.
    container_types = containers.select(
        "container_id", F.struct("container_type").alias("kind")
    )
    climate_readings = container_temperatures(readings).where(F.isnotnull("humidity"))
    climate_readings = climate_readings.select(
        "seq", "container_id", "temperature", "humidity"
    )
    with_type = materialize(
        salted_join(climate_readings, container_types, ["container_id"]).drop(
            "container_id"
        )
    )

    var_t = F.col("var_t")
    var_h = F.col("var_h")
    covariance = F.col("covariance")
    determinant = var_t * var_h - covariance**2
    type_stats = (
        with_type.where(F.col("temperature").between(*PLAUSIBLE_RANGE_CELSIUS))
        .groupBy("kind")
        .agg(
            F.count("*").alias("readings"),
            F.avg("temperature").alias("mean_t"),
            F.avg("humidity").alias("mean_h"),
            F.var_samp("temperature").alias("var_t"),
            F.var_samp("humidity").alias("var_h"),
            F.covar_samp("temperature", "humidity").alias("covariance"),
            (F.min("temperature") < F.max("temperature")).alias("t_varies"),
            (F.min("humidity") < F.max("humidity")).alias("h_varies"),
        )
        .where(
            (F.col("readings") >= min_readings) & F.col("t_varies") & F.col("h_varies")
        )
        .where(determinant > 1e-12 * var_t * var_h)
    )
    diff_t = F.col("temperature") - F.col("mean_t")
    diff_h = F.col("humidity") - F.col("mean_h")
    score = (
        var_h * diff_t**2 - 2 * covariance * diff_t * diff_h + var_t * diff_h**2
    ) / determinant
    return salted_join(with_type, type_stats, ["kind"]).select(
        "seq",
        "kind.container_type",
        score.alias("score"),
        (score > OUTLIER_SCORE_THRESHOLD).alias("is_outlier"),
    )
