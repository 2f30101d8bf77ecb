"""Analytics and models for sensors and the equipment they monitor."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborspark.analytics import (
    calibration,
    fault_risk,
    fleet,
    segments,
    temperatures,
    zone_map,
)
from harborspark.functions.geo import is_within_bounds
from harborspark.functions.time import timestamp_literal
from harborspark.plans.workspace import Period
from harborspark.settings import PortBounds
from harborspark.sources.dataset import Dataset
from harborspark.sources.scratch import materialize


def equipment_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute time in each status, utilisation and mean time between failures per machine."""
    return fleet.equipment_utilisation(Dataset(spark, folder).readings)


def sensor_availability(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Compute each sensor's uptime ratio and outages over the period."""
    dataset = Dataset(spark, folder)
    return fleet.sensor_availability(
        dataset.readings, dataset.sensors, period.start, period.end
    )


def device_model_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compare low batteries, faults and past outages by manufacturer, model and firmware."""
    dataset = Dataset(spark, folder)
    return fleet.model_reliability(dataset.sensors, dataset.readings, dataset.anomalies)


def signal_coverage_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate signal strength into grid cells of about 100 metres to find coverage gaps."""
    return fleet.signal_coverage(Dataset(spark, folder).readings)


def battery_depletion_forecast(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Forecast when each sensor's battery will be low, to plan replacements."""
    return fleet.battery_forecast(Dataset(spark, folder).readings, period.end)


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find probes stuck at a constant temperature, which could mask real overheating."""
    return temperatures.stuck_probes(Dataset(spark, folder).readings)


def sensor_offset_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the calibration offset of each temperature probe."""
    return calibration.probe_offsets(Dataset(spark, folder).readings)


def sensor_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sensors into five segments by battery, signal and reporting rate."""
    return segments.behaviour_segments(Dataset(spark, folder).readings)


def equipment_fault_prediction(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    held_out: timedelta = timedelta(hours=3),
    horizon: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Train a model to predict faults within ``horizon``, and score the holdout window.

    The holdout window is the final ``held_out`` of the period. The training and scoring sets each
    end one horizon early, so training labels do not leak holdout data and every scored example has
    a known label.
    """
    examples = materialize(
        fault_risk.build_fault_examples(
            Dataset(spark, folder).readings, horizon=horizon
        )
    )
    event_time = F.col("event_timestamp")
    cutoff = period.end - held_out
    scored = fault_risk.score_fault_risk(
        training=examples.where(event_time < timestamp_literal(cutoff - horizon)),
        cases=examples.where(
            (event_time >= timestamp_literal(cutoff))
            & (event_time < timestamp_literal(period.end - horizon))
        ),
    )
    return scored.drop(*fault_risk.FEATURES)


def zone_from_position(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    held_out: timedelta = timedelta(hours=2),
    bounds: PortBounds = PortBounds(),
) -> DataFrame:
    """Predict zones for unlabelled readings and, for validation, for the final ``held_out``."""
    in_bounds = Dataset(spark, folder).readings.where(is_within_bounds(bounds))
    is_training = F.isnotnull("zone") & (
        F.col("received_at") < timestamp_literal(period.end - held_out)
    )
    model = zone_map.learn_zone_map(in_bounds.where(is_training), bounds)
    scoring_set = in_bounds.where(~is_training).select(
        "seq", "zone", "latitude", "longitude"
    )
    return zone_map.predict_zones(scoring_set, model, bounds).drop(
        "latitude", "longitude"
    )
