"""A small synthetic test dataset that covers the edge cases the schemas allow.

Keys are skewed: one sensor and one container each account for a third of the readings. Timestamps
fall on, or a microsecond off, sweep and lookback boundaries. Measures hit thresholds and rounding
ties, IDs differ only in case or whitespace, and some payloads are deliberately malformed.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from harborspark import tables, vocabulary
from tests.support import create_arrow_table, at, make_uuid

SENSORS = [
    "GW",
    "X-TEMP-GPS",
    "x-gps",
    "A-MOV",
    "A-MOV ",
    "B-EQP",
    "Ａ-TEMP",
    "🚢",
    "",
    "C1",
]
CONTAINERS = ["HOT", "hot", "HOT ", "箱", *(f"C{i}" for i in range(20))]
VESSELS = ["V1", "V2", "v1", "V3", "V4"]
ZONES = [*vocabulary.ZONES[:6], None]
OPERATOR_NAMES = ["ana", "Zoé", " ", "", None, "🚢" * 100, "x" * 101]
TIMESTAMP_JITTER = [
    timedelta(microseconds=offset) for offset in (0, 0, 0, 0, 1, -1, 500_000)
]

EDGE_CASE_POSITIONS = [
    (None, None),
    (33.7, None),
    (None, -20.0),
    (0.0, 0.0),
    (0.00000004, -7.8),
    (33.0, -8.5),
    (34.5, -7.0),
    (33.65000005, -7.8490005),
    (-33.65, 172.0),
]
EDGE_CASE_FIELDS = [
    {"event_id": "abc"},
    {"event_id": "ABCDEF0123456789ABCDEF0123456789"},
    {"sensor_id": None},
    {"sensor_id": 7},
    {"sensor_id": "s" * 51},
    {"zone": "quay_a"},
    {"equipment_status": ""},
    {"temperature": " 12.5 "},
    {"temperature": "hot"},
    {"temperature": 999.995},
    {"humidity": True},
    {"timestamp": 1780266000},
    {"timestamp": 1780266000123},
    {"timestamp": "2026-06-01 00:20:00.5"},
    {"timestamp": "2026-06-01T00:20:00-03:30"},
    {"timestamp": "2026-02-30T00:00:00Z"},
    {"vessel_id": "NEW1"},
    {"vessel_id": "GHOST"},
    {"radio": {"zone": 1}, "tags": [1], "Zone": None},
]


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> str:
    """Write the ten tables to ``output_dir`` in random row order and return the directory path."""
    rng = random.Random(seed)
    rows_by_table = {
        tables.SENSOR_READINGS: _make_readings(rng, 2000, minutes=490),
        tables.RAW_MESSAGES: _messages(rng),
        tables.SENSORS: [
            _make_sensor(rng, sensor_id)
            for sensor_id in [*SENSORS[::2], "SPARE", "OLD", "DUE"]
        ],
        tables.CONTAINERS: [
            _make_container(rng, container_id)
            for container_id in [*CONTAINERS[:-4], "GONE", ""]
        ],
        tables.VESSELS: [_make_vessel(rng, vessel_id) for vessel_id in VESSELS],
        tables.ANOMALY_EXPORT: [_random_anomaly(rng, i) for i in range(300)],
        tables.RESOLUTION_REQUESTS: [
            _random_resolution_request(rng) for _ in range(150)
        ]
        * 2,
        tables.SENSOR_REGISTRATIONS: [_random_sensor_row(rng, i) for i in range(40)],
        tables.VESSEL_REGISTRATIONS: [_random_vessel_row(rng, i) for i in range(30)],
        tables.EVENT_EXPORT: [_make_stored_event(rng, i) for i in range(300)],
    }
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        pq.write_table(
            create_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _make_readings(rng: random.Random, count: int, minutes: int) -> list[dict]:
    rows = []
    for i in range(count):
        minute = i * minutes // count - 3
        row = (
            dict(rng.choice(rows))
            if rows and rng.random() < 0.05
            else _make_reading(rng, minute)
        )
        rows.append(
            row
            | {
                "seq": 3 * i - 10,
                "received_at": at(minute) + rng.choice(TIMESTAMP_JITTER),
            }
        )
    return rows


def _make_reading(rng: random.Random, minute: int) -> dict:
    sensor_id = _skewed_choice(rng, SENSORS)
    container_id = _skewed_choice(rng, [*CONTAINERS, None, None, None, ""])
    delay = rng.choice([0] * 12 + [5, 6, 30, 60, -2, 50_000])
    latitude, longitude = _make_position(rng, container_id, minute)
    normal_temperature = round(rng.gauss(4 + len(sensor_id) / 4, 1), 3)
    edge_case_temperature = rng.choice(
        [None, 85.0, 85.001, 0.0, 8.0, -0.005, 2.675, 101.5, -127.0]
    )
    temperature = rng.choice([normal_temperature] * 3 + [edge_case_temperature])
    return {
        "event_id": make_uuid(rng.randrange(3000)),
        "sensor_id": sensor_id,
        "event_timestamp": at(minute - delay) + rng.choice(TIMESTAMP_JITTER),
        "zone": rng.choice([ZONES[minute // 90 % 6]] * 10 + ZONES),
        "container_id": container_id,
        "vessel_id": rng.choice(
            [*VESSELS[:4], None, None if container_id else "GHOST"]
        ),
        "equipment_status": _skewed_choice(
            rng, [*vocabulary.EQUIPMENT_STATUSES, *["IDLE", None] * 8]
        ),
        "latitude": latitude,
        "longitude": longitude,
        "speed_kmh": rng.choice([None, 3.0, 3.0, 25.0, 25.004, 41.5]),
        "heading_degrees": rng.choice([None, 359.995]),
        "temperature": (
            5.0 if sensor_id == "B-EQP" and minute % 200 < 150 else temperature
        ),
        "humidity": rng.choice([None, *[round(rng.uniform(40, 90), 1)] * 5]),
        "load_percentage": rng.choice([None, *[round(rng.uniform(0, 100), 1)] * 5]),
        "operating_hours": rng.choice([None, 1e9, 1000.0 + minute / 60]),
        "battery_level": rng.choice(
            [100 - minute % 300 / 3.3] * 30 + [None, 0.0, 14.25, 15.0]
        ),
        "signal_strength": rng.choice([None, -65.0, -80.0, -72.125]),
    }


def _make_position(rng: random.Random, container_id: str | None, minute: int) -> tuple:
    """Generate a (latitude, longitude) pair for a container at the given minute.

    Containers are about 14 metres apart. Some move periodically, and the first drifts continuously.
    """
    if rng.random() < 0.03 or container_id not in CONTAINERS:
        return rng.choice(EDGE_CASE_POSITIONS)
    if rng.random() < 0.2:
        return None, None
    index = CONTAINERS.index(container_id)
    lon_offset = (
        minute * 1e-5 if index == 0 else 0.002 * (minute // 200) * (index % 3 == 0)
    )
    lat_noise, lon_noise = (rng.gauss(0, 2e-5) for _ in range(2))
    return round(33.65 + index * 1.25e-4 + lat_noise, 8), round(
        -7.85 + lon_offset + lon_noise, 6
    )


def _messages(rng: random.Random) -> list[dict]:
    rows = []
    for reading in _make_readings(rng, 700, minutes=190):
        fields = {
            name: reading[name]
            for name in (*vocabulary.TEXT_FIELDS, *vocabulary.MEASURES)
        }
        fields["timestamp"] = reading["event_timestamp"].isoformat()
        json_text = json.dumps(
            fields | rng.choice([{}] * 60 + EDGE_CASE_FIELDS), ensure_ascii=False
        )
        corrupted_payloads = [
            None,
            "",
            "null",
            json_text[:-1],
            f"[{json_text}]",
            f"{json_text} x",
            f"\n {json_text}\r\n",
            json_text[:-1] + ', "humidity": NaN}',
            json_text[:-1] + ', "zone": 1, "zone": "QUAY_C"}',
        ]
        payload = rng.choice([json_text] * 60 + corrupted_payloads)
        msg_key = rng.choice([reading["sensor_id"]] * 9 + [None])
        rows.append(reading | {"msg_key": msg_key, "payload": payload})
    return rows


def _make_stored_event(rng: random.Random, index: int) -> dict:
    """Generate an event whose ``seq`` interleaves with the readings' and whose time may tie."""
    return {
        "seq": 21 * index,
        "event_id": make_uuid(5000 + index),
        "sensor_id": _skewed_choice(rng, [*SENSORS, "UNKNOWN"]),
        "container_id": rng.choice([None, "", "XXXU0000000", *CONTAINERS[:3]]),
        "temperature_celsius": rng.choice([None, Decimal(0), Decimal("85.01")]),
        "event_timestamp": at(
            rng.choice([-90_000, -60, -60, -5, 420, *range(470, 480)])
        ),
        "processed_at": at(-rng.randrange(90)),
        "is_anomaly": rng.random() < 0.3,
    }


def _audit_timestamps() -> dict:
    return {"created_at": at(-9000), "updated_at": at(-100)}


def _make_sensor(rng: random.Random, sensor_id: str) -> dict:
    last_seen = {"SPARE": None, "OLD": at(-5000), "DUE": at(2)}.get(
        sensor_id, at(rng.randint(-8, 0))
    )
    return _audit_timestamps() | {
        "sensor_id": sensor_id,
        "sensor_type": rng.choice(vocabulary.SENSOR_TYPES),
        "zone": rng.choice([*ZONES, "WAREHOUSE_2"]),
        "manufacturer": rng.choice([None, "M"]),
        "model": rng.choice([None, "m", "M"]),
        "installation_date": date(2025, 1, 1),
        "last_seen": last_seen,
        "is_active": sensor_id != "x-gps",
    }


def _make_container(rng: random.Random, container_id: str) -> dict:
    return _audit_timestamps() | {
        "container_id": container_id,
        "owner": rng.choice([None, "O"]),
        "container_type": (
            "reefer"
            if container_id == "HOT"
            else rng.choice(["reefer", "Reefer", None])
        ),
        "vessel_id": _skewed_choice(rng, [*VESSELS[:2], None]),
        "current_zone": rng.choice(ZONES),
        "current_lat": rng.choice(
            [None, Decimal(0), Decimal("33.65"), Decimal("33.7")]
        ),
        "current_lon": rng.choice([None, *[Decimal("-7.85")] * 4]),
        "prev_lat": Decimal("33.1"),
        "equipment_status": "IDLE",
        "last_seen": rng.choice([None, at(-15), at(-15, -1e-6), at(-3), at(40)]),
        "is_flagged": rng.random() < 0.4,
    }


def _make_vessel(rng: random.Random, vessel_id: str) -> dict:
    return _audit_timestamps() | {
        "vessel_id": vessel_id,
        "vessel_name": f"Ship {vessel_id}",
        "arrival_time": rng.choice([None, at(60), at(60), at(-600)]),
        "departure_time": rng.choice([None, at(300)]),
        "status": rng.choice(["LOADING", "LOADING", "ANCHORED"]),
    }


def _random_anomaly(rng: random.Random, index: int) -> dict:
    minute = rng.choice([-9000, -1470, -1000, -60]) + 5 * rng.randrange(14)
    detected_at = at(minute) + rng.choice(TIMESTAMP_JITTER)
    resolution_delay = timedelta(minutes=rng.choice([-2000, 0, 7, 7, 90, 4000]))
    return {
        "id": make_uuid(index),
        "sensor_id": _skewed_choice(rng, SENSORS[:5]),
        "container_id": rng.choice([None, "", *CONTAINERS[:3]]),
        "anomaly_type": _skewed_choice(
            rng, ["LOW_BATTERY", "INVALID_GPS", "SENSOR_OFFLINE"]
        ),
        "severity": _skewed_choice(rng, ["HIGH", "LOW", "CRITICAL"]),
        "description": rng.choice(["plain", "two\nlines_{zone} $1 %s"]),
        "detected_value": rng.choice([None, Decimal("1.5"), Decimal(-3)]),
        "zone": rng.choice(ZONES[-3:]),
        "is_resolved": rng.random() < 0.5,
        "resolved_at": rng.choice([None, *[detected_at + resolution_delay] * 3]),
        "resolved_by": rng.choice([None, "earlier"]),
        "detected_at": detected_at,
        "created_at": detected_at + timedelta(minutes=rng.choice([0, 0, 10])),
    }


def _random_resolution_request(rng: random.Random) -> dict:
    anomaly_id = make_uuid(_skewed_choice(rng, list(range(320))))
    return {
        "anomaly_id": rng.choice(
            [anomaly_id] * 5 + [anomaly_id.upper(), anomaly_id.replace("-", "")]
        ),
        "resolved_by": rng.choice(OPERATOR_NAMES),
        "notes": rng.choice([None, "seen to"]),
        "requested_at": at(rng.choice([-2000, 0, 5, 10, 480, 500]))
        + rng.choice(TIMESTAMP_JITTER),
    }


def _random_sensor_row(rng: random.Random, line_no: int) -> dict:
    return {
        "line_no": line_no,
        "sensor_id": rng.choice(
            [None, "GW", "N1", "N1 ", "N2", "", "🚢" * 50, "n" * 51]
        ),
        "sensor_type": rng.choice([None, None, "GPS", "MOVEMENT", "gps"]),
        "zone": rng.choice([*ZONES, "MOON"]),
        "firmware_version": rng.choice([None, "1", "f" * 20, "f" * 21]),
        "is_active": rng.choice([None, True, False]),
    }


def _random_vessel_row(rng: random.Random, line_no: int) -> dict:
    return {
        "line_no": line_no,
        "vessel_id": rng.choice([None, "V1", "NEW1", "NEW1", "NEW2", "v" * 21]),
        "vessel_name": rng.choice([None, *[f"Line {line_no}"] * 4]),
        "berth_location": rng.choice([*ZONES, "MOON"]),
        "status": rng.choice([None, None, "ANCHORED", "SUNK"]),
    }
