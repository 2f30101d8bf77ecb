"""Test edge cases for views, bands and listings."""

import pytest
from pyspark.sql import functions as F

from harborspark.functions import bands
from harborspark.jobs import setup, steps
from harborspark.operators import listings, movement, views
from harborspark.operators.events import project_events
from harborspark.operators.rules import assess_readings
from harborspark.operators.state import upsert_sensors
from harborspark.plans import reports
from harborspark.settings import Limits
from harborspark.sources import catalog
from harborspark.sources.store import Store
from harborspark.tables import ANOMALIES, CONTAINERS, SENSOR_EVENTS, SENSORS, VESSELS
from tests.support import at, collect_column, frame, readings, collect_records


def test_lookback_windows_differ_at_lower_bound_and_have_no_upper_bound(spark):
    readings_df = readings(
        spark,
        {"event_timestamp": at(0), "zone": "QUAY_A", "battery_level": 50.0},
        {"event_timestamp": at(90), "zone": "QUAY_B", "battery_level": 0.0},
    )
    sensors_df = upsert_sensors(SENSORS.empty(spark), readings_df)
    events_df = project_events(readings_df)

    [zone] = collect_records(views.zone_live_stats(sensors_df, events_df, at(60)))
    assert (zone["zone"], zone["total_events_1h"], zone["avg_temperature"]) == (
        "QUAY_B",
        2,
        None,
    )
    [health] = collect_records(views.sensor_health(sensors_df, events_df, at(60)))
    assert (health["events_last_hour"], health["avg_battery"]) == (1, 0.0)
    assert health["minutes_since_last"] == -30


@pytest.mark.parametrize(
    ("band", "expected"),
    [
        (bands.battery_band, {None: "unknown", 0: "critical", 15: "low", 35: "ok"}),
        (bands.signal_band, {None: "unknown", -64.9: "good", -65: "fair", -80: "poor"}),
        (
            lambda seconds: bands.format_age((seconds * 1e6).cast("long")),
            {
                -1.5: "-1s ago",
                -0.5: "0s ago",
                59.5: "60s ago",
                90: "2m ago",
                5400: "2h ago",
            },
        ),
    ],
)
def test_band_labels_at_boundaries(spark, band, expected):
    labels_df = spark.range(1).select(
        [band(F.lit(value).cast("double")) for value in expected]
    )
    assert list(labels_df.first()) == list(expected.values())


def test_zone_health_thresholds(spark):
    zones_df = (
        spark.range(7)
        .toDF("anomaly_count")
        .withColumn("health", F.expr(bands.ZONE_HEALTH_SQL))
    )
    assert collect_column(zones_df, "health", "anomaly_count") == [
        "ok",
        *["warn"] * 5,
        "danger",
    ]


def test_filters_apply_before_limit_and_empty_filters_are_ignored(spark, tiny_slices):
    rows = (
        {
            "sensor_id": f"S{n:02d}",
            "zone": "QUAY_A" if n > 19 else None,
            "is_active": n % 2 == 0,
        }
        for n in range(30)
    )
    sensors_df = frame(spark, SENSORS, *rows)
    inactive_df = listings.list_sensors(
        sensors_df, zone="QUAY_A", is_active=False, limit=2
    )
    assert collect_column(inactive_df, "sensor_id", "list_rank") == ["S21", "S23"]
    all_rows = listings.list_sensors(sensors_df, zone="", limit=None).collect()
    assert [(row.sensor_id, row.list_rank) for row in all_rows] == [
        (f"S{n:02d}", n + 1) for n in range(30)
    ]


def test_vessel_and_container_listings_are_empty_for_unknown_ids(spark):
    rows = ({"container_id": name, "vessel_id": name[0]} for name in ("A1", "A2", "B1"))
    containers_df = frame(spark, CONTAINERS, *rows)
    events_df = project_events(
        readings(spark, *({"container_id": name} for name in "ABA"))
    )
    assert listings.vessel_containers(containers_df, "A").count() == 2
    assert listings.vessel_containers(containers_df, "Z").isEmpty()
    assert collect_column(
        listings.container_history(events_df, "A"), "seq", "list_rank"
    ) == [3, 1]
    assert listings.container_history(events_df, "Z").isEmpty()


@pytest.mark.parametrize(
    ("listing", "table", "limit"),
    [
        (listings.list_sensors, SENSORS, 1001),
        (listings.list_containers, CONTAINERS, 1001),
        (listings.list_anomalies, ANOMALIES, -1),
        (listings.container_history, SENSOR_EVENTS, 501),
    ],
)
def test_out_of_range_limits_are_rejected(spark, listing, table, limit):
    with pytest.raises(ValueError, match="limit"):
        listing(table.empty(spark), limit=limit)


def test_reports_are_sorted_descending_with_nulls_last(spark, sample_data):
    ages = [
        row.minutes_since_last
        for row in reports.sensor_health(spark, sample_data).collect()
    ]
    non_null_ages = [age for age in ages if age is not None]
    assert ages == sorted(non_null_ages, reverse=True) + [None] * (
        len(ages) - len(non_null_ages)
    )
    totals = [
        row.total_count for row in reports.anomaly_summary(spark, sample_data).collect()
    ]
    assert totals == sorted(totals, reverse=True)


def test_published_views_reflect_table_updates_and_as_of_time(spark, store):
    def make_container_df(container_id: str, minute: int):
        return frame(
            spark, CONTAINERS, {"container_id": container_id, "last_seen": at(minute)}
        )

    def collect_container_ids(
        session, view_name: str = "v_container_positions"
    ) -> list[str]:
        return collect_column(session.table(view_name), "container_id", "container_id")

    setup.create_tables(store, containers=make_container_df("A", 0))
    catalog.publish(store, as_of=at(15))
    assert collect_container_ids(spark) == ["A"]
    with store.transaction("test") as txn:
        txn.upsert(CONTAINERS, make_container_df("B", 10))
    assert collect_container_ids(spark) == ["A", "B"]
    spark.sql("SET VARIABLE monitoring_as_of = TIMESTAMP '2026-05-31 22:16:00Z'")
    assert collect_container_ids(spark) == ["B"]
    assert collect_container_ids(
        spark.newSession(), "global_temp.v_container_positions"
    ) == ["A", "B"]


def test_commit_is_visible_to_second_session_in_all_five_views(spark, store):
    def query_view_totals() -> list[int | None]:
        metric_by_view = {
            "v_live_sensor_stats": "total_events_1h",
            "v_sensor_health": "events_last_hour",
            "v_container_positions": "int(is_flagged)",
            "v_anomaly_summary": "open_count",
            "v_vessel_status": "container_count",
        }
        queries = (
            f"SELECT sum({metric}) FROM global_temp.{view}"
            for view, metric in metric_by_view.items()
        )
        return [client_session.sql(query).first()[0] for query in queries]

    setup.create_tables(store, vessels=frame(spark, VESSELS, {"vessel_id": "V"}))
    catalog.publish(store, as_of=at(1))
    client_session = spark.newSession()
    assert query_view_totals() == [None, None, None, None, 0]
    with Store(spark, store.root.uri).transaction("elsewhere") as txn:
        overheating_reading = {
            "container_id": "C",
            "vessel_id": "V",
            "temperature": 99.0,
        }
        steps.apply_readings(txn, readings(spark, overheating_reading), Limits())
    assert query_view_totals() == [1, 1, 1, 1, 1]


@pytest.mark.parametrize("broadcast_rows", [movement.MAX_BROADCAST_ROWS, 0])
def test_window_input_includes_only_latest_row_of_prior_history(
    spark, monkeypatch, broadcast_rows
):
    def make_gps_fix(container_id: str, minute: int, latitude: float) -> dict:
        position = {"latitude": latitude, "longitude": -8.0}
        return {"container_id": container_id, "event_timestamp": at(minute), **position}

    monkeypatch.setattr(movement, "MAX_BROADCAST_ROWS", broadcast_rows)
    history = [make_gps_fix("C", minute, 33.0) for minute in range(5)] + [
        make_gps_fix("GONE", 5, 33.0)
    ]
    readings_df = readings(
        spark,
        *history,
        make_gps_fix("C", 100, 33.1),
        make_gps_fix("C", 7, 33.2),
        make_gps_fix("C", 101, 33.2),
    )
    filtered_df = movement.filter_with_predecessors(
        readings_df, F.col("event_timestamp") >= at(100)
    )
    assert collect_column(filtered_df, "seq") == [5, 7, 8, 9]
    # The last reading is compared with its late-arriving predecessor, so no movement is detected.
    assessed_df = assess_readings(filtered_df, CONTAINERS.empty(spark)).where(
        F.isnotnull("event_timestamp")
    )
    assert collect_column(assessed_df, "is_anomaly") == [True, False]
