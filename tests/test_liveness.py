"""Test that batch replay of liveness sweeps matches running them minute by minute."""

from datetime import timedelta

from hypothesis import given
from hypothesis import strategies as st

from harborspark.operators import liveness
from harborspark.operators.state import merge_sensors
from harborspark.tables import SENSORS
from tests.support import at, collect_column, frame, readings, collect_records

LAST_MINUTE = 40
timestamp_strategy = st.integers(-20, 2 * LAST_MINUTE + 6).map(
    lambda half_minutes: at(half_minutes / 2)
)
arrival_strategy = st.fixed_dictionaries(
    {
        "sensor_id": st.sampled_from("ABCDEFGH"),
        "event_timestamp": timestamp_strategy,
        "received_at": timestamp_strategy,
    }
)


def simulate_liveness_sweeps(
    initial_sensors: list[dict], arrivals: list[dict]
) -> tuple[set, dict]:
    last_seen = {row["sensor_id"]: row["last_seen"] for row in initial_sensors}
    active = {row["sensor_id"]: row["is_active"] for row in initial_sensors}
    pending = sorted(arrivals, key=lambda row: row["received_at"])
    episodes = set()
    for now in map(at, range(1, LAST_MINUTE + 1)):
        while pending and pending[0]["received_at"] <= now:
            row = pending.pop(0)
            last_seen[row["sensor_id"]], active[row["sensor_id"]] = (
                row["event_timestamp"],
                True,
            )
        for sensor_id, seen_at in last_seen.items():
            if active[sensor_id] and seen_at and now - seen_at > timedelta(minutes=5):
                active[sensor_id] = False
                episodes.add((sensor_id, now, seen_at))
    return episodes, active | {row["sensor_id"]: True for row in pending}


@given(arrivals=st.lists(arrival_strategy, min_size=30, max_size=60))
def test_replay_matches_simulation(spark, arrivals):
    initial_sensors = [
        {
            "sensor_id": sensor_id,
            "last_seen": last_seen,
            "is_active": is_active,
            "created_at": at(-99),
        }
        for sensor_id, last_seen, is_active in [
            ("A", at(-30), True),
            ("B", at(-30), False),
            ("C", at(2), True),
            ("NEVER", None, True),
            ("GONE", at(-4), True),
        ]
    ]
    sensors_df = frame(spark, SENSORS, *initial_sensors)
    states_df = liveness.replay_sweeps(
        sensors_df, readings(spark, *arrivals), at(0), at(LAST_MINUTE)
    )
    anomalies = collect_records(liveness.offline_anomalies(states_df))
    final_sensors = collect_records(
        merge_sensors(sensors_df, liveness.sensor_updates_from_sweeps(states_df))
    )

    expected_episodes, expected_active = simulate_liveness_sweeps(
        initial_sensors, arrivals
    )
    assert {
        (row["sensor_id"], row["detected_at"], row["last_seen"]) for row in anomalies
    } == expected_episodes
    assert len(anomalies) == len(expected_episodes)
    assert {
        row["sensor_id"]: row["is_active"] for row in final_sensors
    } == expected_active


def test_offline_anomaly_fires_once_per_outage_and_resets_on_next_reading(spark):
    readings_df = readings(
        spark, *({"event_timestamp": at(minute)} for minute in (0, 5.5, 20))
    )
    states_df = liveness.replay_sweeps(SENSORS.empty(spark), readings_df, at(0), at(30))
    offline_df = liveness.offline_anomalies(states_df)
    assert collect_column(offline_df, "detected_at", "detected_at") == [at(11), at(26)]


def test_single_sweep_requires_timeout_to_be_strictly_exceeded(spark):
    last_seen = {"late": at(-5, -1e-6), "on the limit": at(-5), "never seen": None}
    rows = (
        {"sensor_id": name, "last_seen": last_seen[name], "is_active": True}
        for name in last_seen
    )
    sensors_df = frame(spark, SENSORS, *rows)
    [anomaly] = collect_records(
        liveness.offline_anomalies(liveness.find_silent_sensors(sensors_df, at(0)))
    )
    assert (
        anomaly["description"]
        == "Sensor late in zone None has not reported for over 5 minutes."
    )
    assert liveness.find_silent_sensors(
        liveness.deactivate_sensors(sensors_df, at(0)), at(0)
    ).isEmpty()
