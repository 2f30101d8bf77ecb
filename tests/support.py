"""Helpers for building test data and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from harborspark.tables import RAW_MESSAGES, SENSOR_READINGS, Table

START_TIME = datetime(2026, 5, 31, 22, tzinfo=UTC)
BROKER_RECORDS = Table(
    "records",
    "key binary, value binary, partition int, offset bigint, timestamp timestamp",
)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(minutes=minutes, seconds=seconds)


def make_uuid(number: int) -> str:
    return f"0000000a-0000-4000-8000-{number:012x}"


def create_arrow_table(table: Table, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``records`` using the table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(table.schema))


def frame(spark: SparkSession, table: Table, *records: Mapping) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, records), table.schema)


def readings(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one reading per override, defaulting to sensor ``S`` at one-second intervals."""

    def build_reading(seq: int, values: Mapping) -> dict:
        event_time = values.get("event_timestamp", at(seconds=seq))
        defaults = {"seq": seq, "event_id": make_uuid(seq), "sensor_id": "S"}
        return {
            **defaults,
            "event_timestamp": event_time,
            "received_at": event_time,
            **values,
        }

    return frame(
        spark,
        SENSOR_READINGS,
        *(build_reading(n, o) for n, o in enumerate(overrides, 1)),
    )


def make_payload(**fields: object) -> str:
    """Return a valid JSON payload with the given fields added or overridden."""
    defaults = {
        "event_id": make_uuid(1),
        "sensor_id": "S",
        "timestamp": "2026-05-31T22:00:00Z",
    }
    return json.dumps(defaults | fields)


def messages(
    spark: SparkSession, *payloads: str | None, minutes_apart: float = 1
) -> DataFrame:
    records = (
        {
            "seq": seq,
            "msg_key": "S",
            "payload": payload,
            "received_at": at(seq * minutes_apart),
        }
        for seq, payload in enumerate(payloads, 1)
    )
    return frame(spark, RAW_MESSAGES, *records)


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def collect_column(df: DataFrame, column: str, order_by: str = "seq") -> list:
    return [record[column] for record in collect_records(df, order_by)]


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column types and rows match, ignoring order and floating-point rounding error."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    actual_types, expected_types = ({f.name: f.type for f in t.schema} for t in tables)
    assert actual_types == expected_types

    columns = sorted(
        actual_types, key=lambda name: (pa.types.is_floating(actual_types[name]), name)
    )
    actual_rows, expected_rows = (
        sorted(zip(*(table[name].to_pylist() for name in columns)), key=_sort_key)
        for table in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(map(_values_match, actual_row, expected_row)):
            raise AssertionError(
                f"in {columns}:\n got {actual_row}\n not {expected_row}"
            )
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
