"""Tests for the three validation stages applied to raw messages. All payloads are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from harborspark.functions.json_limits import MAX_SAFE_LENGTH
from harborspark.jobs.loading import load_bronze
from harborspark.operators import parsing, validation
from harborspark.scaling import hot_keys
from harborspark.session import DUPLICATE_KEYS_SETTING, configured
from harborspark.tables import BRONZE, VESSELS
from tests.support import (
    assert_same_rows,
    collect_column,
    frame,
    messages,
    make_payload,
    collect_records,
)


def make_payload_with_raw_json(raw_json: str) -> str:
    """Return a valid payload with raw JSON text appended as its last members."""
    return f"{make_payload()[:-1]}, {raw_json}}}"


LONG_NUMBER = "7" * 1200
DEEP = "[" * 1100 + '{"a": [1, {}]}' + "]" * 1100

PAYLOADS_BY_OUTCOME = {
    "not_json": [
        None,
        "",
        " ",
        "{bad",
        "{'a': 1}",
        "1, 2",
        "1] [2",
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "line\nbreak"}',
        "﻿{}",
        make_payload() + " x",
        make_payload() + make_payload(),
        make_payload(temperature=float("nan")),
        make_payload(temperature=float("-inf")),
        make_payload_with_raw_json(f'"extra": 0{LONG_NUMBER}'),
        make_payload_with_raw_json(f'"extra": {DEEP[:-1]}'),
        make_payload_with_raw_json(f'"extra": {DEEP.replace("1,", "1")}'),
        make_payload_with_raw_json(f'"\\x{"k" * 60_000}": 1'),
    ],
    "not_object": [
        "[1]",
        "null",
        "true",
        " 42 ",
        '"text"',
        f"[{make_payload()}]",
        DEEP,
        LONG_NUMBER,
    ],
    "missing_field": [
        "{}",
        make_payload(sensor_id=None),
        make_payload(timestamp=None, zone=3),
        make_payload().replace("event_id", "Event_id"),
        make_payload_with_raw_json('"event_id": null'),
    ],
    "wrong_type": [
        make_payload(sensor_id=7),
        make_payload(zone=True),
        make_payload(container_id=["C"]),
        *(
            make_payload(humidity=text)
            for text in ("hot", "", "NaN", "inf", "1,5", "1d", "0x10", "٣")
        ),
        make_payload(humidity="1e999"),
        make_payload_with_raw_json('"humidity": -1e999'),
        make_payload(latitude={"deg": 33}),
        make_payload_with_raw_json(f'"humidity": {LONG_NUMBER}'),
        make_payload_with_raw_json(f'"humidity": {DEEP}'),
        *(
            make_payload(timestamp=timestamp)
            for timestamp in (
                "soon",
                "2026",
                "2026-05-31",
                "2026-05-31T22:00Z",
                "2026-02-29T00:00:00Z",
                "2026-05-31T24:00:00Z",
                "2026-05-31T22:00:60Z",
                "2026-05-31T22:00:00+24:00",
                "2026-05-31T22:00:00Z\n",
                "0000-01-01T00:00:00Z",
                "1780264800",
                True,
                1e18,
            )
        ),
    ],
    "bad_event_id": [
        make_payload(event_id=x, zone="MOON") for x in ("", "g" * 32, "a" * 32 + "\n")
    ],
    "too_long": [
        make_payload(sensor_id="s" * 51),
        make_payload(vessel_id="v" * 21, zone="MOON"),
    ],
    "bad_zone": [
        make_payload(zone=zone, equipment_status="")
        for zone in ("", "quay_a", "QUAY_A ")
    ],
    "bad_status": [make_payload(equipment_status="", temperature=1000)],
    "overflow": [
        make_payload(temperature=999.995),
        make_payload(battery_level=-1e300),
        make_payload(heading_degrees=9999.995),
        make_payload(signal_strength="-99999.995"),
        make_payload(longitude=999.99999995, container_id="C", vessel_id="GHOST"),
    ],
    "unknown_vessel": [
        make_payload(container_id="C", vessel_id=name) for name in ("GHOST", "v", "")
    ],
    None: [
        f"\n\t{make_payload()}\r\n",
        make_payload(event_id="-ABCDEF0123456789-abcdef0123456789"),
        make_payload(sensor_id="🚢" * 50),
        make_payload(vessel_id="GHOST"),
        make_payload(vessel_id="GHOST", container_id=""),
        make_payload(vessel_id="V", container_id="C"),
        make_payload(temperature=999.994, operating_hours=1e300, zone=None),
        make_payload(extra={"temperature": "hot"}, note="x" * 40_000),
        make_payload_with_raw_json(
            '"zone": 1, "zone": "QUAY_A", "extra": {"a": 1, "a": 2}'
        ),
        make_payload_with_raw_json(f'"extra": {LONG_NUMBER}'),
        make_payload_with_raw_json(f'"extra": {DEEP}'),
        make_payload_with_raw_json(
            f'"humidity": 0.{LONG_NUMBER}, "temperature": -{LONG_NUMBER}e-1199'
        ),
        make_payload_with_raw_json(f'"{"k" * 60_000}": 1'),
    ],
}


@pytest.mark.parametrize("broadcast_rows", [hot_keys.MAX_BROADCAST_ROWS, 0])
def test_reject_reason_is_first_failed_check(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_ROWS", broadcast_rows)
    expected = [
        (payload, reason)
        for reason, payloads in PAYLOADS_BY_OUTCOME.items()
        for payload in payloads
    ]
    validated_df = validation.validate_messages(
        messages(spark, *(payload for payload, _ in expected)),
        frame(spark, VESSELS, {"vessel_id": "V"}),
    )
    rows = collect_records(
        validated_df.select("seq", "payload", "reject_reason"), "seq"
    )
    assert [(row["payload"], row["reject_reason"]) for row in rows] == expected


def test_measurements_accept_numbers_booleans_and_numeric_strings(spark):
    raw_values = [
        21,
        0.1 + 0.2,
        1e-30,
        10**25,
        True,
        False,
        " -12.5\t",
        "+.5",
        "5.",
        "1e3",
        None,
    ]
    parsed_df = parsing.parse_messages(
        messages(spark, *(make_payload(humidity=x) for x in raw_values))
    )
    assert collect_column(parsed_df, "humidity") == [
        None if x is None else float(x) for x in raw_values
    ]


def test_timestamps_are_parsed_as_utc_and_truncated_to_microseconds(spark):
    noon = datetime(2026, 5, 31, 12, tzinfo=UTC)
    cases = {
        "2026-05-31T12:00:00": noon,
        "2026-05-31 12:00:00.5Z": noon.replace(microsecond=500_000),
        "2026-05-31T12:00:00.123456999999": noon.replace(microsecond=123_456),
        "2026-05-31T08:30:00-03:30": noon,
        "2026-06-01T11:00:00+23:00": noon,
        1780228800: noon,
        1780228800123: noon.replace(microsecond=123_000),
        20_000_000_000: datetime(2603, 10, 11, 11, 33, 20, tzinfo=UTC),
        20_000_000_001: datetime(1970, 8, 20, 11, 33, 20, 1000, tzinfo=UTC),
        -1: datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    expected = {
        make_payload(timestamp=raw_value): timestamp
        for raw_value, timestamp in cases.items()
    }
    expected[make_payload_with_raw_json('"timestamp": 1780228800.0000019')] = (
        noon.replace(microsecond=1)
    )
    parsed_df = parsing.parse_messages(messages(spark, *expected))
    assert collect_column(parsed_df, "event_timestamp") == list(expected.values())


@pytest.mark.parametrize("padding", [0, MAX_SAFE_LENGTH])
def test_json_check_matches_strict_parser_on_fuzzed_payloads(spark, padding):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def is_strict_json(text: str) -> bool:
        try:
            json.loads(text, parse_constant=reject_constant)
        except ValueError:
            return False
        return True

    rng = random.Random(0)
    fuzzed_payloads = []
    for _ in range(5000):
        text = rng.choice(
            ['{"a": [1.5e3, "x\\n", null], "b": {}}', "[true]", "-0", '"\\u00e9"']
        )
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(text))
            token = rng.choice([*'{}[]",:\\ \n0e.-+/#\x00\x0b\xa0', "", "NaN"])
            text = text[:index] + token + text[index + rng.randint(0, 1) :]
        fuzzed_payloads.append(" " * padding + text)
    parsed_df = parsing.with_parsed_json(messages(spark, *fuzzed_payloads)).select(
        "seq", "is_json"
    )
    results = zip(fuzzed_payloads, collect_column(parsed_df, "is_json"))
    assert [text for text, is_json in results if is_json != is_strict_json(text)] == []


def test_fast_path_matches_general_parser(spark, monkeypatch):
    rng = random.Random(0)
    members = [
        f'"{name}":{whitespace}{value}'
        for name in (
            "zone",
            "sensor_id",
            "humidity",
            "Humidity",
            "timestamp",
            "extra",
            "",
        )
        for whitespace in ("", " ")
        for value in (
            "null",
            "true",
            "-0",
            "01",
            "1.",
            "0.30000000000000004",
            '""',
            '"é"',
            '"1"',
        )
    ]
    payloads = [
        make_payload_with_raw_json(",".join(rng.sample(members, 3)))
        for _ in range(2000)
    ]
    messages_df = messages(
        spark, *payloads, make_payload_with_raw_json(", ".join(['"many": 1'] * 20_000))
    )
    assert (
        messages_df.where(F.col("payload").rlike(parsing.PLAIN_MESSAGE)).count() > 300
    )

    fast_path_df = parsing.parse_messages(messages_df)
    monkeypatch.setattr(parsing, "PLAIN_MESSAGE", "matches nothing")
    assert_same_rows(fast_path_df, parsing.parse_messages(messages_df))


def test_accepted_readings_have_canonical_ids_and_preserve_raw_payload(spark):
    payload = make_payload(
        event_id="ABCDEF0123456789ABCDEF0123456789", sensor_id='é "x" '
    )
    validated_df = validation.validate_messages(
        messages(spark, payload, "{bad"), VESSELS.empty(spark)
    )
    [reading] = collect_records(validation.get_accepted_readings(validated_df))
    assert reading["event_id"] == "abcdef01-2345-6789-abcd-ef0123456789"
    assert (reading["sensor_id"], reading["raw_payload"]) == ('é "x" ', payload)


def test_messages_exceeding_parser_limits_are_loaded_to_bronze_unchanged(spark, store):
    payloads = [
        make_payload_with_raw_json(f'"extra": {LONG_NUMBER}'),
        make_payload_with_raw_json(f'"extra": {DEEP}'),
    ]
    load_bronze(store, messages(spark, *payloads))
    assert collect_column(store.read(BRONZE), "payload") == payloads


def test_parsing_requires_duplicate_keys_setting_without_modifying_session(spark):
    with configured(spark, {DUPLICATE_KEYS_SETTING: "false"}):
        with pytest.raises(RuntimeError, match=DUPLICATE_KEYS_SETTING):
            parsing.parse_messages(messages(spark, make_payload()))
        assert spark.conf.get(DUPLICATE_KEYS_SETTING) == "false"
