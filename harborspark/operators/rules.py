"""The six anomaly detection rules evaluated on each reading, and the records they produce.

Rules are evaluated on unrounded values. Nulls and values equal to a threshold never trigger a rule.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.functions.fields import deterministic_uuid
from harborspark.functions.geo import is_within_bounds
from harborspark.functions.logic import any_of
from harborspark.functions.text import render_template, format_double
from harborspark.functions.time import utc_month
from harborspark.operators.movement import with_displacement
from harborspark.settings import Limits
from harborspark.tables import ANOMALIES
from harborspark.vocabulary import FAULT_STATUSES

VIOLATION_COLUMNS = (
    "seq",
    "anomaly_type",
    "event_id",
    "sensor_id",
    "container_id",
    "zone",
    "severity",
    "detected_value",
    "threshold_value",
    "detected_at",
)


@dataclass(frozen=True)
class Rule:
    """A trigger condition (``fires``) and the fields of the anomaly record it produces."""

    anomaly_type: str
    severity: str
    fires: Column
    description: Column
    value: Column | None = None
    threshold: float | None = None


def high_temperature(limits: Limits) -> Rule:
    """Flag cargo or equipment above the maximum temperature."""
    limit = float(limits.max_temperature)
    return Rule(
        "HIGH_TEMPERATURE",
        "CRITICAL",
        fires=F.col("temperature") > limit,
        description=render_template(
            "Temperature {celsius}°C exceeds threshold {limit}°C",
            celsius=format_double("temperature"),
            limit=limit,
        ),
        value=F.col("temperature"),
        threshold=limit,
    )


def low_battery(limits: Limits) -> Rule:
    """Flag sensors below the minimum battery level."""
    limit = float(limits.min_battery)
    level = F.call_function("format_number", F.col("battery_level"), F.lit("0.0"))
    return Rule(
        "LOW_BATTERY",
        "MEDIUM",
        fires=F.col("battery_level") < limit,
        description=render_template(
            "Sensor {sensor_id} battery at {level}% (threshold {limit}%)",
            level=level,
            limit=limit,
        ),
        value=F.col("battery_level"),
        threshold=limit,
    )


def speed_violation(limits: Limits) -> Rule:
    """Flag vehicles exceeding the speed limit in a speed-limited zone."""
    limit = float(limits.max_speed_kmh)
    return Rule(
        "SPEED_VIOLATION",
        "HIGH",
        fires=(F.col("speed_kmh") > limit)
        & F.col("zone").isin(list(limits.speed_limited_zones)),
        description=render_template(
            "Speed {speed} km/h exceeds limit {limit} km/h in {zone}",
            speed=format_double("speed_kmh"),
            limit=limit,
        ),
        value=F.col("speed_kmh"),
        threshold=limit,
    )


def equipment_error_rule() -> Rule:
    """Flag equipment that reports a fault status."""
    return Rule(
        "EQUIPMENT_ERROR",
        "HIGH",
        fires=F.col("equipment_status").isin(*FAULT_STATUSES),
        description=render_template("Equipment reported status: {equipment_status}"),
    )


def invalid_gps_rule(limits: Limits) -> Rule:
    """Flag non-null coordinates outside the port bounds. The recorded value is always latitude."""
    return Rule(
        "INVALID_GPS",
        "HIGH",
        fires=F.isnotnull("latitude")
        & F.isnotnull("longitude")
        & ~is_within_bounds(limits.bounds),
        description=render_template(
            "GPS ({lat}, {lon}) outside port bounds.",
            lat=format_double("latitude"),
            lon=format_double("longitude"),
        ),
        value=F.col("latitude"),
    )


def unexpected_movement(limits: Limits) -> Rule:
    """Flag containers too far from their previous position, regardless of elapsed time."""
    distance = F.col("distance_m")
    return Rule(
        "UNEXPECTED_MOVEMENT",
        "HIGH",
        fires=distance > limits.max_movement_m,
        description=render_template(
            "Container {container_id} moved {metres} m unexpectedly.",
            metres=F.rint(distance).cast("long"),
        ),
        value=F.round(distance, 1),
        threshold=float(limits.max_movement_m),
    )


@cache
def event_rules(limits: Limits = Limits()) -> tuple[Rule, ...]:
    """Return all six rules, configured with ``limits``."""
    return (
        high_temperature(limits),
        low_battery(limits),
        speed_violation(limits),
        equipment_error_rule(),
        invalid_gps_rule(limits),
        unexpected_movement(limits),
    )


def assess_readings(
    readings: DataFrame, containers: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Add container displacement and a non-null ``is_anomaly`` flag to each reading."""
    is_anomaly = any_of(rule.fires for rule in event_rules(limits))
    return with_displacement(readings, containers).withColumn("is_anomaly", is_anomaly)


def detect_rule_anomalies(
    assessed_readings: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Return one unresolved anomaly for each rule that each assessed reading violates."""
    return apply_rules(assessed_readings, event_rules(limits))


def apply_rules(readings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate ``rules`` in a single pass over ``readings`` and return the resulting anomalies.

    Anomaly IDs are derived from the reading and the rule, so they are stable across reruns. A
    resent reading has a different ``seq`` and therefore produces separate anomalies.
    """

    def get_rule_field(getter: Callable[[Rule], Column | str | float | None]) -> Column:
        cases = (
            F.when(F.col("anomaly_type") == rule.anomaly_type, getter(rule))
            for rule in rules
        )
        return F.coalesce(*cases)

    fired_types = F.array_compact(
        F.array(*(F.when(rule.fires, rule.anomaly_type) for rule in rules))
    )
    anomalous_readings = readings.where(any_of(rule.fires for rule in rules))
    violations = anomalous_readings.withColumn("anomaly_type", F.explode(fired_types))
    anomaly_cols = {
        "id": deterministic_uuid("event_id", "seq", "anomaly_type"),
        "severity": get_rule_field(lambda rule: rule.severity),
        "description": get_rule_field(lambda rule: rule.description),
        "detected_value": get_rule_field(lambda rule: rule.value),
        "threshold_value": get_rule_field(lambda rule: rule.threshold),
        "is_resolved": F.lit(False),
        "detected_at": F.col("event_timestamp"),
        "created_at": F.col("received_at"),
    }
    return to_anomaly_schema(violations.withColumns(anomaly_cols))


def to_anomaly_schema(anomalies: DataFrame) -> DataFrame:
    """Conform anomalies from any source to the anomaly table schema."""
    return ANOMALIES.conform(
        anomalies.withColumn("detected_month", utc_month("detected_at"))
    )
