"""Sensor and container state follows arrival order, regardless of batch boundaries."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from harborspark.operators.rules import assess_readings, detect_rule_anomalies
from harborspark.operators.state import upsert_containers, upsert_sensors
from harborspark.tables import CONTAINERS, SENSORS
from tests.support import assert_same_rows, at, frame, readings, collect_records


def make_gps_reading(latitude: float, longitude: float = -7.6, **overrides) -> dict:
    return {
        "container_id": "C",
        "latitude": latitude,
        "longitude": longitude,
        **overrides,
    }


JOURNEY_READINGS = [
    make_gps_reading(33.6, vessel_id="V", equipment_status="IDLE"),
    make_gps_reading(33.6017),
    make_gps_reading(33.6035),
    {"container_id": "C", "temperature": 5.0},
    make_gps_reading(33.7),
    make_gps_reading(36.0, -4.0),
    make_gps_reading(33.7),
    make_gps_reading(0.0, 0.0),
    make_gps_reading(33.7, event_timestamp=at(-60), received_at=at(1)),
]


def test_movement_is_measured_from_stored_position(spark):
    anomalies_df = detect_rule_anomalies(
        assess_readings(readings(spark, *JOURNEY_READINGS), CONTAINERS.empty(spark))
    )
    movements = collect_records(
        anomalies_df.where("anomaly_type = 'UNEXPECTED_MOVEMENT'"), "seq"
    )
    # Reading 5 follows a null position and reading 9 follows (0, 0), so neither counts as movement.
    assert {row["seq"]: float(row["detected_value"]) for row in movements} == {
        3: 200.2,
        6: 416_266.2,
        7: 416_266.2,
        8: 3_830_375.8,
    }


@pytest.mark.parametrize("split", [0, 1, 3, 4, 8, 9])
def test_container_state_is_independent_of_batch_boundaries(spark, split):
    readings_df = readings(spark, *JOURNEY_READINGS)
    containers_df = CONTAINERS.empty(spark)
    for batch_df in (
        readings_df.where(F.col("seq") <= split),
        readings_df.where(F.col("seq") > split),
    ):
        merged_df = upsert_containers(
            containers_df, assess_readings(batch_df, containers_df)
        )
        containers_df = frame(spark, CONTAINERS, *collect_records(merged_df))
    expected = {
        "container_id": "C",
        "container_type": "20ft",
        "vessel_id": "V",
        "current_lat": Decimal("33.7"),
        "current_lon": Decimal("-7.6"),
        "prev_lat": Decimal(0),
        "prev_lon": Decimal(0),
        "equipment_status": "ACTIVE",
        "last_seen": at(-60),
        "is_flagged": True,
        "created_at": at(seconds=1),
        "updated_at": at(1),
    }
    assert_same_rows(containers_df, frame(spark, CONTAINERS, expected))


def test_readings_without_container_id_insert_no_containers(spark):
    empty_df = CONTAINERS.empty(spark)
    assessed_df = assess_readings(readings(spark, {"container_id": ""}, {}), empty_df)
    assert assessed_df.count() == 2
    assert upsert_containers(empty_df, assessed_df).isEmpty()


def test_upsert_infers_new_sensor_type_from_id_and_preserves_existing_metadata(spark):
    timestamps = {"created_at": at(-9), "updated_at": at(-9)}
    existing_sensor = {
        "sensor_id": "GPS-1",
        "sensor_type": "MOVEMENT",
        "model": "m",
        "zone": "QUAY_A",
    }
    idle_sensor = {"sensor_id": "QUIET", "sensor_type": "GPS", "is_active": False}
    sensors_df = frame(
        spark,
        SENSORS,
        existing_sensor | timestamps | {"is_active": False},
        idle_sensor | timestamps,
    )
    readings_df = readings(
        spark,
        *({"sensor_id": sensor_id} for sensor_id in ("GPS-1", "X-TEMP-GPS", "x-gps")),
    )

    changed_rows = collect_records(
        upsert_sensors(sensors_df, readings_df, changed_only=True), "sensor_id"
    )
    assert [row["sensor_type"] for row in changed_rows] == [
        "MOVEMENT",
        "GPS",
        "COMBINED",
    ]
    reactivated_sensor = {
        "zone": None,
        "model": "m",
        "is_active": True,
        "created_at": at(-9),
    }
    assert (
        changed_rows[0].items()
        >= (reactivated_sensor | {"updated_at": at(seconds=1)}).items()
    )
