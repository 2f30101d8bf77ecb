"""Fleet metrics: utilisation, availability, reliability, signal coverage and battery life."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborspark.functions.bands import POOR_SIGNAL_DBM
from harborspark.functions.geo import is_within_bounds
from harborspark.functions.time import (
    HOUR,
    floor_timestamp,
    timestamp_literal,
    micros_between,
    add_duration,
    to_micros,
)
from harborspark.operators.rules import equipment_error_rule, low_battery
from harborspark.scaling.ordered import Ordered, lead, aggregate_over_key, lag
from harborspark.settings import Limits
from harborspark.vocabulary import EVENT_ORDER, FAULT_STATUSES, SENSOR_OFFLINE

STATUSES_BY_DURATION_COLUMN = {
    "active_seconds": ("ACTIVE",),
    "idle_seconds": ("IDLE",),
    "maintenance_seconds": ("MAINTENANCE",),
    "fault_seconds": FAULT_STATUSES,
}

# A jump from below DRAINED_LEVEL to at least FRESH_LEVEL counts as a battery replacement.
DRAINED_LEVEL, FRESH_LEVEL = 50, 90

# Minimum drain rate, in percent per hour, required to produce a forecast.
MIN_DRAIN_PER_HOUR = 0.01


def equipment_utilisation(readings: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Compute time in each status, failures, utilisation and mean time between failures by machine.

    A status lasts until the next status reading, capped at the sensor offline timeout.
    """
    status = F.col("equipment_status")
    status_readings = readings.where(status.isNotNull())
    status_intervals = Ordered.by(
        status_readings, ["sensor_id"], EVENT_ORDER
    ).with_columns(next_at=lead("event_timestamp"), next_status=lead(status))
    duration_micros = F.least(
        F.zeroifnull(micros_between("event_timestamp", "next_at")),
        F.lit(to_micros(limits.offline_after)),
    )
    is_failure = ~status.isin(*FAULT_STATUSES) & F.col("next_status").isin(
        *FAULT_STATUSES
    )
    machine_stats = status_intervals.rows.groupBy("sensor_id").agg(
        *(
            (
                F.sum(F.when(status.isin(*statuses), duration_micros).otherwise(0))
                / 1e6
            ).alias(column_name)
            for column_name, statuses in STATUSES_BY_DURATION_COLUMN.items()
        ),
        F.count_if(is_failure).alias("failures"),
    )
    return machine_stats.withColumns(
        {
            "utilisation": F.try_divide(
                "active_seconds", sum(map(F.col, STATUSES_BY_DURATION_COLUMN))
            ),
            "mtbf_seconds": F.try_divide("active_seconds", "failures"),
        }
    )


def sensor_availability(
    readings: DataFrame,
    sensors: DataFrame,
    start: datetime,
    end: datetime,
    limits: Limits = Limits(),
) -> DataFrame:
    """Compute each sensor's outages and the fraction of the period covered by its readings.

    A reading covers the time until the offline timeout expires. Readings in a time slot of that
    length cover one contiguous interval, so the window runs over one row per slot, not per reading.
    """
    timeout = limits.offline_after
    period_micros = to_micros(end - start)

    def clamp_to_period(timestamp: Column) -> Column:
        return F.least(
            F.greatest(timestamp, timestamp_literal(start)), timestamp_literal(end)
        )

    # A sentinel reading at ``end`` adds no coverage, but gives each registered sensor a row.
    reading_times = sensors.select(
        "sensor_id", timestamp_literal(end).alias("at")
    ).union(readings.select("sensor_id", "event_timestamp"))
    clamped_at = F.least(
        F.greatest("at", timestamp_literal(start - timeout)), timestamp_literal(end)
    )
    covered_intervals = (
        reading_times.withColumn("at", clamped_at)
        .groupBy("sensor_id", floor_timestamp("at", timeout).alias("slot"))
        .agg(
            clamp_to_period(F.min("at")).alias("since"),
            clamp_to_period(add_duration(F.max("at"), timeout)).alias("until"),
        )
    )
    previous_end = F.lag("until").over(Window.partitionBy("sensor_id").orderBy("slot"))
    gap = F.greatest(
        micros_between(F.coalesce(previous_end, timestamp_literal(start)), "since"),
        F.lit(0),
    )
    trailing_gap = micros_between(F.max("until"), timestamp_literal(end))
    covered_micros = period_micros - F.sum("gap") - trailing_gap
    return (
        covered_intervals.withColumn("gap", gap)
        .groupBy("sensor_id")
        .agg(
            (covered_micros / 1e6).alias("covered_seconds"),
            (covered_micros / period_micros).alias("availability"),
            (F.count_if(F.col("gap") > 0) + (trailing_gap > 0).cast("long")).alias(
                "outages"
            ),
            (F.greatest(F.max("gap"), trailing_gap) / 1e6).alias(
                "longest_outage_seconds"
            ),
        )
    )


def model_reliability(
    sensors: DataFrame,
    readings: DataFrame,
    anomalies: DataFrame,
    limits: Limits = Limits(),
) -> DataFrame:
    """Count low-battery readings, faults and outages per manufacturer, model and firmware.

    Only registered sensors are included.
    """
    is_low_battery = low_battery(limits).fires
    is_fault = equipment_error_rule().fires
    sensor_stats = readings.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        F.count_if(is_low_battery).alias("low_battery_readings"),
        F.count_if(is_fault).alias("fault_readings"),
        F.count_if(is_low_battery | is_fault).alias("troubled"),
    )
    outages = (
        anomalies.where(F.col("anomaly_type") == SENSOR_OFFLINE)
        .groupBy("sensor_id")
        .agg(F.count("*").alias("past_outages"))
    )

    def sum_or_zero(name: str) -> Column:
        return F.zeroifnull(F.sum(name)).alias(name)

    return (
        sensors.join(sensor_stats, "sensor_id", "left")
        .join(outages, "sensor_id", "left")
        .groupBy("manufacturer", "model", "firmware_version")
        .agg(
            F.count("*").alias("sensor_count"),
            F.count("readings").alias("reporting_sensors"),
            sum_or_zero("readings"),
            sum_or_zero("low_battery_readings"),
            sum_or_zero("fault_readings"),
            (F.sum("troubled") / F.sum("readings")).alias("trouble_share"),
            sum_or_zero("past_outages"),
        )
    )


def signal_coverage(
    readings: DataFrame, cell_microdegrees: int = 1000, limits: Limits = Limits()
) -> DataFrame:
    """Aggregate signal strength per port grid cell. The default cell is about 100 metres wide."""

    def to_cell_index(coordinate: str) -> Column:
        microdegrees = (F.col(coordinate).cast("decimal(9,6)") * 1_000_000).cast("long")
        return F.floor(microdegrees / cell_microdegrees).cast("int")

    signal = F.col("signal_strength")
    return (
        readings.where(signal.isNotNull() & is_within_bounds(limits.bounds))
        .groupBy(
            to_cell_index("latitude").alias("cell_lat"),
            to_cell_index("longitude").alias("cell_lon"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("sensor_id").alias("sensor_count"),
            F.avg(signal).alias("avg_signal"),
            F.min(signal).alias("min_signal"),
            (F.count_if(signal <= POOR_SIGNAL_DBM) / F.count("*")).alias("poor_share"),
        )
    )


def battery_forecast(
    readings: DataFrame,
    as_of: datetime,
    max_clock_error: timedelta = HOUR,
    min_timestamps: int = 5,
    limits: Limits = Limits(),
) -> DataFrame:
    """Fit a linear regression to each sensor's current battery and forecast when it will be low."""
    level = F.col("battery_level")
    sort_key = F.struct(*EVENT_ORDER)
    clock_error = F.abs(micros_between("event_timestamp", "received_at"))
    battery_readings = readings.where(
        level.isNotNull() & (clock_error < to_micros(max_clock_error))
    )
    is_replacement = (F.col("level_before") < DRAINED_LEVEL) & (level >= FRESH_LEVEL)
    battery_history = (
        Ordered.by(battery_readings, ["sensor_id"], EVENT_ORDER)
        .with_columns(level_before=lag(level))
        .with_columns(
            last_change=aggregate_over_key(F.max, F.when(is_replacement, sort_key))
        )
    )

    hours = micros_between(timestamp_literal(as_of), "event_timestamp") / to_micros(
        HOUR
    )
    regressions = (
        battery_history.rows.where(
            F.isnull("last_change") | (sort_key >= F.col("last_change"))
        )
        .groupBy("sensor_id")
        .agg(
            F.count_distinct("event_timestamp").alias("times"),
            F.count("*").alias("points"),
            F.regr_slope(level, hours).alias("slope_per_hour"),
            F.regr_intercept(level, hours).alias("fitted_level"),
        )
    )
    headroom = F.col("fitted_level") - limits.min_battery
    drain_rate = -F.col("slope_per_hour")
    hours_to_low = F.when(headroom <= 0, 0.0).when(
        drain_rate >= MIN_DRAIN_PER_HOUR, headroom / drain_rate
    )
    valid_regressions = regressions.where(F.col("times") >= min_timestamps).drop(
        "times"
    )
    return valid_regressions.withColumn("hours_to_low", hours_to_low)
