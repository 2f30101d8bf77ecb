"""Test alerts, KPIs and listings for a small synthetic port against hand-calculated results."""

import pytest

from harborspark import tables
from harborspark.operators import kpis, listings, views
from harborspark.operators.events import project_events
from harborspark.operators.port import PortState
from harborspark.operators.rules import to_anomaly_schema
from tests.support import at, collect_column, frame, readings, collect_records

ANOMALIES = [
    ("id", "anomaly_type", "severity", "zone", "is_resolved", "detected_at"),
    ("a", "LOW_BATTERY", "MEDIUM", "QUAY_A", False, at(-1440)),
    ("b", "LOW_BATTERY", "MEDIUM", "QUAY_A", True, at(-10)),
    ("c", "LOW_BATTERY", "MEDIUM", "QUAY_A", False, at(-1440, -1)),
    ("e", "SENSOR_OFFLINE", "HIGH", None, False, at(-2)),
    ("d", "INVALID_GPS", "HIGH", "YARD_NORTH", False, at(-2)),
]
CONTAINERS = [
    ("container_id", "vessel_id", "current_zone", "is_flagged", "last_seen"),
    ("C2", "V1", "QUAY_A", True, at(-5)),
    ("C1", "V1", "QUAY_A", False, at(-5)),
    ("C3", "V2", "QUAY_B", True, at(-1)),
    ("C4", None, "QUAY_A", True, None),
]
VESSELS = [
    ("vessel_id", "status", "arrival_time"),
    ("V1", "LOADING", None),
    ("V2", "ANCHORED", at(-60)),
    ("V3", "LOADING", at(-30)),
]
SENSORS = [
    ("sensor_id", "is_active"),
    ("due", True),
    ("late", True),
    ("off", False),
    ("spare", True),
]


@pytest.fixture(scope="module")
def port(spark) -> PortState:
    def create_df(schema, rows, **overrides):
        return frame(
            spark, schema, *(dict(zip(rows[0], row)) | overrides for row in rows[1:])
        )

    last_seen = {"due": at(-5), "late": at(-5, -1), "off": at(0)}
    events_df = readings(
        spark, *({"sensor_id": s, "event_timestamp": t} for s, t in last_seen.items())
    )
    anomalies_df = create_df(
        tables.ANOMALY_EXPORT, ANOMALIES, sensor_id="S_1", description="At 3.0%"
    )
    return PortState(
        sensors=create_df(tables.SENSORS, SENSORS),
        containers=create_df(tables.CONTAINERS, CONTAINERS),
        vessels=create_df(tables.VESSELS, VESSELS),
        sensor_events=project_events(events_df),
        anomalies=to_anomaly_schema(anomalies_df),
    )


def collect_tuples(df, *sort_cols: str) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(df, *sort_cols)]


def test_anomaly_summary_includes_24_hour_window_boundary(port):
    assert collect_tuples(
        views.anomaly_summary(port.anomalies, at(0)), "anomaly_type"
    ) == [
        ("INVALID_GPS", "HIGH", "YARD_NORTH", 1, 1, at(-2)),
        ("LOW_BATTERY", "MEDIUM", "QUAY_A", 2, 1, at(-10)),
        ("SENSOR_OFFLINE", "HIGH", None, 1, 1, at(-2)),
    ]


def test_vessel_status_counts_zero_containers_for_empty_vessel(port):
    status_df = views.vessel_status(port.vessels, port.containers)
    counts_df = status_df.select("vessel_id", "container_count", "flagged_containers")
    assert collect_tuples(counts_df, "vessel_id") == [
        ("V1", 2, 1),
        ("V2", 1, 1),
        ("V3", 0, 0),
    ]


def test_kpi_and_summary_counts(port):
    assert collect_records(kpis.port_kpis(port)) == [
        {
            "total_containers": 4,
            "open_anomalies": 4,
            "active_sensors": 3,
            "vessels_docked": 3,
            "flagged_containers": 3,
        }
    ]
    by_severity = collect_tuples(kpis.severity_summary(port.anomalies), "severity")
    assert by_severity == [("HIGH", 2, 0), ("MEDIUM", 3, 1)]
    assert collect_tuples(kpis.container_summary(port.containers)) == [(4, 3)]
    assert collect_tuples(kpis.container_summary(port.containers.limit(0))) == [(0, 0)]


@pytest.mark.parametrize(
    ("table", "filters", "expected"),
    [
        ("containers", {}, "C4 C3 C1 C2"),
        ("containers", {"zone": "QUAY_A", "is_flagged": True}, "C4 C2"),
        ("containers", {"vessel_id": "V1", "limit": 1}, "C1"),
        ("anomalies", {}, "d e b a c"),
        ("anomalies", {"severity": "MEDIUM", "is_resolved": False}, "a c"),
        ("anomalies", {"anomaly_type": "LOW_BATTERY", "limit": 1}, "b"),
        ("vessels", {}, "V2 V3 V1"),
        ("vessels", {"status": "LOADING"}, "V3 V1"),
    ],
)
def test_listings_filter_sort_and_limit_rows(port, table, filters, expected):
    listing_df = getattr(listings, f"list_{table}")(getattr(port, table), **filters)
    assert (
        collect_column(listing_df, listing_df.columns[0], "list_rank")
        == expected.split()
    )


def test_feed_returns_latest_open_anomalies(port):
    feed_df = listings.open_anomaly_feed(port.anomalies, at(0), limit=3)
    assert collect_tuples(
        feed_df.select("list_rank", "id", "zone", "age"), "list_rank"
    ) == [
        (1, "d", "YARD_NORTH", "2m ago"),
        (2, "e", None, "2m ago"),
        (3, "a", "QUAY_A", "24h ago"),
    ]


def test_sensor_is_offline_if_inactive_or_last_event_older_than_five_minutes(port):
    health_df = views.with_health_bands(
        views.sensor_health(port.sensors, port.sensor_events, at(0))
    )
    assert collect_tuples(health_df.select("sensor_id", "status"), "sensor_id") == [
        ("due", "ONLINE"),
        ("late", "OFFLINE"),
        ("off", "OFFLINE"),
        ("spare", "ONLINE"),
    ]
