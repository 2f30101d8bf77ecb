"""Test that Spark generates scalable physical plans."""

import re

import pytest

from harborspark.jobs import loading, setup
from harborspark.operators import listings, views
from harborspark.plans.index import discover_plans
from harborspark.session import configured
from harborspark.sources import store as stores
from harborspark.sources.catalog import publish, read_port_state
from harborspark.tables import CONTAINERS, SENSOR_EVENTS, SENSORS
from tests.support import at, frame, readings


@pytest.fixture
def explain(spark, capsys):
    def explain(df) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan_of(spark, sample_data, explain):
    return lambda name: explain(discover_plans()[name](spark, sample_data))


def test_anomaly_detection_shuffles_once_and_prunes_unused_columns(plan_of):
    plan = plan_of("detect_anomalies")
    assert plan.count("Exchange") == 1
    assert not any(
        "humidity" in schema for schema in re.findall("ReadSchema: .*", plan)
    )


@pytest.mark.parametrize(
    "name", ["validate_payloads", "ingest_quality_report", "payload_schema_drift"]
)
def test_payloads_are_parsed_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert plan.count("from_json") <= 1


def test_listings_push_down_filters_and_use_top_k_operators(plan_of):
    plan = plan_of("list_anomalies")
    assert "EqualTo(severity,HIGH)" in plan
    assert "TakeOrderedAndProject" in plan
    assert re.search("WindowGroupLimit .* Partial", plan_of("container_history"))


@pytest.mark.parametrize(
    "name",
    [
        "zone_live_stats",
        "port_kpis",
        "threshold_backtest",
        "offline_episodes",
        "open_backlog_by_day",
        "zone_occupancy_timeline",
        "locate_overheating",
        "temperature_spikes",
    ],
)
def test_no_nested_loop_joins_or_python_udfs_with_skewed_keys(
    plan_of, tiny_slices, name
):
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan_of(name))


def test_live_view_prunes_partitions_and_row_groups(spark, store, explain):
    setup.create_tables(store, sensors=frame(spark, SENSORS, {"sensor_id": "S"}))
    loading.load_events(store, readings(spark, {}), CONTAINERS.empty(spark))
    port_state = read_port_state(store.snapshot())
    publish(store, as_of=at(480))
    stats_df = views.zone_live_stats(
        port_state.sensors, port_state.sensor_events, at(480)
    )
    for plan in map(explain, (stats_df, spark.table("v_live_sensor_stats"))):
        assert re.search(r"PartitionFilters: \[[^]]*event_month#\d+ >= 2026-06", plan)
        assert "GreaterThanOrEqual(event_timestamp" in plan
        assert plan.count("FileScan") == 2


def test_container_history_pushes_filter_down_to_every_scan(
    spark, store, sample_data, explain
):
    loading.load_events(
        store, readings(spark, {"container_id": "C"}), CONTAINERS.empty(spark)
    )
    stored_history_df = listings.container_history(store.read(SENSOR_EVENTS), "C")
    for history_df in (
        stored_history_df,
        discover_plans()["container_history"](spark, sample_data, "C"),
    ):
        scans = re.findall("FileScan .*", explain(history_df))
        assert scans and all("EqualTo(container_id,C)" in scan for scan in scans)


def test_small_lookup_on_large_table_pushes_down_key_filter(
    spark, store, explain, monkeypatch
):
    monkeypatch.setattr(stores, "SEARCHED_TABLE_BYTES", 0)
    setup.create_tables(
        store, sensors=frame(spark, SENSORS, {"sensor_id": "A"}, {"sensor_id": "B"})
    )
    matched_df = store.snapshot().lookup(SENSORS, readings(spark, {"sensor_id": "B"}))
    assert "EqualTo(sensor_id,B)" in explain(matched_df)
    assert [row.sensor_id for row in matched_df.collect()] == ["B"]
