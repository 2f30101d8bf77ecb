"""Test boundary conditions and output records for the six anomaly rules."""

from decimal import Decimal

from harborspark.operators import rules
from harborspark.operators.events import project_events
from harborspark.settings import Limits, PortBounds
from harborspark.tables import CONTAINERS
from tests.support import collect_column, readings, collect_records, make_uuid

ALL_FAULT_VALUES = {
    "temperature": 90.0,
    "battery_level": 1.0,
    "speed_kmh": 30.0,
    "zone": "GATE_EXIT",
    "equipment_status": "ERROR",
    "latitude": 0.0005,
    "longitude": -0.00000004,
}


def collect_rule_anomalies(spark, *rows: dict, limits: Limits = Limits()) -> list[dict]:
    assessed_df = rules.assess_readings(
        readings(spark, *rows), CONTAINERS.empty(spark), limits
    )
    return collect_records(
        rules.detect_rule_anomalies(assessed_df, limits), "seq", "anomaly_type"
    )


def test_boundary_and_null_values_produce_no_anomalies(spark):
    assert not collect_rule_anomalies(
        spark,
        {},
        {"temperature": 85.0, "battery_level": 15.0, "equipment_status": "MAINTENANCE"},
        {"latitude": 33.0, "longitude": -8.5},
        {"latitude": 34.5, "longitude": -7.0},
        {"latitude": 40.0},
        {"speed_kmh": 25.0, "zone": "YARD_NORTH"},
        {"speed_kmh": 40.0, "zone": "QUAY_A"},
        {"speed_kmh": 40.0},
    )


def test_one_reading_can_violate_multiple_rules(spark):
    columns = ("severity", "detected_value", "threshold_value", "description")
    assert [
        tuple(row[name] for name in columns)
        for row in collect_rule_anomalies(spark, ALL_FAULT_VALUES)
    ] == [
        ("HIGH", None, None, "Equipment reported status: ERROR"),
        ("CRITICAL", 90, 85, "Temperature 90.0°C exceeds threshold 85.0°C"),
        ("HIGH", Decimal("0.0005"), None, "GPS (0.0005, -4e-08) outside port bounds."),
        ("MEDIUM", 1, 15, "Sensor S battery at 1.0% (threshold 15.0%)"),
        ("HIGH", 30, 25, "Speed 30.0 km/h exceeds limit 25.0 km/h in GATE_EXIT"),
    ]


def test_rules_are_evaluated_before_values_are_rounded_for_storage(spark):
    readings_df = readings(spark, {"temperature": 85.001}, {"temperature": -2.675})
    events_df = project_events(
        rules.assess_readings(readings_df, CONTAINERS.empty(spark))
    )
    stored_values = [
        (row["temperature_celsius"], row["is_anomaly"])
        for row in collect_records(events_df, "seq")
    ]
    assert stored_values == [(Decimal("85.00"), True), (Decimal("-2.68"), False)]


def test_battery_level_formatting_matches_python_floats(spark):
    levels = [step / 100 for step in range(1500)] + [-0.04, -999.96]
    descriptions = [
        row["description"]
        for row in collect_rule_anomalies(
            spark, *({"battery_level": x} for x in levels)
        )
    ]
    assert descriptions == [
        f"Sensor S battery at {level:.1f}% (threshold 15.0%)" for level in levels
    ]


def test_limits_are_configurable(spark):
    strict_limits = Limits(
        max_temperature=8,
        speed_limited_zones=("QUAY_A",),
        bounds=PortBounds(1, 2, 3, 4),
    )
    reading = {"temperature": 9.0, "speed_kmh": 26.0, "zone": "QUAY_A"}
    anomalies = collect_rule_anomalies(
        spark, reading | {"latitude": 1.5, "longitude": 3.5}, limits=strict_limits
    )
    assert [row["description"] for row in anomalies] == [
        "Temperature 9.0°C exceeds threshold 8.0°C",
        "Speed 26.0 km/h exceeds limit 25.0 km/h in QUAY_A",
    ]


def test_anomaly_ids_are_deterministic_and_distinct_for_duplicate_readings(spark):
    duplicates = [ALL_FAULT_VALUES | {"event_id": make_uuid(1)}] * 2
    first_run_ids, second_run_ids = (
        [row["id"] for row in collect_rule_anomalies(spark, *duplicates)]
        for _ in range(2)
    )
    assert first_run_ids == second_run_ids
    assert len(set(first_run_ids)) == 10


def test_single_rule_runs_without_container_positions(spark):
    anomalies_df = rules.apply_rules(
        readings(spark, {}, ALL_FAULT_VALUES), [rules.equipment_error_rule()]
    )
    assert collect_column(anomalies_df, "anomaly_type") == ["EQUIPMENT_ERROR"]
