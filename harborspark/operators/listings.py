"""Filtered, sorted listings of sensors, containers, anomalies and vessels.

Filters are exact matches combined with AND; ``None`` and empty-string filters are ignored.
Every listing includes a ``list_rank`` row number. ``limit=None`` returns all rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborspark.functions.bands import format_age
from harborspark.functions.fields import has_container
from harborspark.functions.time import timestamp_literal, micros_between
from harborspark.scaling.ordered import Ordered, row_number

MAX_LIST_ROWS = 1000
MAX_HISTORY_ROWS = 500
FEED_ROWS = 20

SENSOR_COLUMNS = ("sensor_id", "sensor_type", "zone", "is_active", "last_seen")
CONTAINER_COLUMNS = (
    "container_id",
    "vessel_id",
    "current_zone",
    "current_lat",
    "current_lon",
    "equipment_status",
    "temperature_celsius",
    "is_flagged",
    "last_seen",
)
HISTORY_COLUMNS = (
    "event_id",
    "sensor_id",
    "zone",
    "temperature_celsius",
    "humidity",
    "latitude",
    "longitude",
    "speed_kmh",
    "battery_level",
    "equipment_status",
    "is_anomaly",
    "event_timestamp",
)
ANOMALY_COLUMNS = (
    "id",
    "sensor_id",
    "container_id",
    "anomaly_type",
    "severity",
    "description",
    "detected_at",
    "is_resolved",
    "resolved_by",
    "resolved_at",
)
VESSEL_COLUMNS = (
    "vessel_id",
    "vessel_name",
    "flag_country",
    "vessel_type",
    "berth_location",
    "status",
    "arrival_time",
    "departure_time",
    "captain_name",
    "gross_tonnage",
)


def list_sensors(
    sensors: DataFrame,
    zone: str | None = None,
    is_active: bool | None = None,
    limit: int | None = 100,
) -> DataFrame:
    """List sensors ordered by ID."""
    filtered = _apply_filters(sensors, zone=zone, is_active=is_active)
    return _ranked(filtered.select(*SENSOR_COLUMNS), [F.col("sensor_id")], limit)


def list_containers(
    containers: DataFrame,
    zone: str | None = None,
    is_flagged: bool | None = None,
    vessel_id: str | None = None,
    limit: int | None = 50,
) -> DataFrame:
    """List containers by ``last_seen`` descending, nulls first."""
    filtered = _apply_filters(
        containers, current_zone=zone, is_flagged=is_flagged, vessel_id=vessel_id
    )
    order = [_newest_first_sort_key("last_seen"), F.col("container_id")]
    return _ranked(filtered.select(*CONTAINER_COLUMNS), order, limit)


def vessel_containers(containers: DataFrame, vessel_id: str | None = None) -> DataFrame:
    """List all containers of one vessel or of each vessel, ranked as in :func:`list_containers`."""
    filtered = _apply_filters(containers, vessel_id=vessel_id).where(
        F.isnotnull("vessel_id")
    )
    order = [_newest_first_sort_key("last_seen"), F.col("container_id")]
    return _with_list_rank(filtered.select(*CONTAINER_COLUMNS), ["vessel_id"], order)


def container_history(
    events: DataFrame, container_id: str | None = None, limit: int = 50
) -> DataFrame:
    """Return the latest events by event time, for one container or for each container.

    Spark pushes a rank limit of this size below the shuffle, so each task shuffles at most
    ``limit`` rows even for a hot container.
    """
    validate_limit(limit, MAX_HISTORY_ROWS)
    window = Window.partitionBy("container_id").orderBy(
        F.desc("event_timestamp"), F.desc("seq")
    )
    rank = F.row_number().over(window).alias("list_rank")
    return (
        _apply_filters(events.where(has_container()), container_id=container_id)
        .select("seq", "container_id", rank, *HISTORY_COLUMNS)
        .where(F.col("list_rank") <= limit)
    )


def list_anomalies(
    anomalies: DataFrame,
    severity: str | None = None,
    is_resolved: bool | None = None,
    anomaly_type: str | None = None,
    limit: int | None = 50,
) -> DataFrame:
    """List anomalies, newest first."""
    filtered = _apply_filters(
        anomalies, severity=severity, is_resolved=is_resolved, anomaly_type=anomaly_type
    )
    order = [_newest_first_sort_key("detected_at"), F.col("id")]
    return _ranked(filtered.select(*ANOMALY_COLUMNS), order, limit)


def list_vessels(vessels: DataFrame, status: str | None = None) -> DataFrame:
    """List vessels by ``arrival_time`` ascending, nulls last."""
    filtered = _apply_filters(vessels, status=status).select(*VESSEL_COLUMNS)
    order = [F.isnull("arrival_time"), F.col("arrival_time"), F.col("vessel_id")]
    return _ranked(filtered, order, limit=None)


def open_anomaly_feed(
    anomalies: DataFrame,
    as_of: datetime,
    limit: int = FEED_ROWS,
    ties: Sequence[str] = ("id",),
) -> DataFrame:
    """Return the latest unresolved anomalies with their age, using ``ties`` as tiebreakers."""
    display_cols = ("anomaly_type", "severity", "zone", "sensor_id")
    unresolved = anomalies.where(~F.col("is_resolved")).select(
        "id", "detected_at", *display_cols
    )
    feed = _ranked(
        unresolved, [_newest_first_sort_key("detected_at"), *map(F.col, ties)], limit
    )
    age = format_age(micros_between("detected_at", timestamp_literal(as_of)))
    return feed.select("id", "list_rank", *display_cols, age.alias("age"))


def validate_limit(limit: int, max_limit: int) -> None:
    """Raise ``ValueError`` unless ``limit`` is between 0 and ``max_limit``, inclusive."""
    if not 0 <= limit <= max_limit:
        raise ValueError(f"the limit must be between 0 and {max_limit}, not {limit}")


def _apply_filters(rows: DataFrame, **filters: str | bool | None) -> DataFrame:
    for name, value in filters.items():
        if value is not None and value != "":
            rows = rows.where(F.col(name) == value)
    return rows


def _newest_first_sort_key(timestamp_col: str) -> Column:
    """Return an ascending sort key that puts nulls first, then timestamps from newest to oldest."""
    return -F.unix_micros(timestamp_col)


def _ranked(rows: DataFrame, order: Sequence[Column], limit: int | None) -> DataFrame:
    if limit is None:
        return _with_list_rank(rows, [], order).orderBy("list_rank")
    validate_limit(limit, MAX_LIST_ROWS)
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.withColumn("list_rank", F.row_number().over(Window.orderBy(*order)))


def _with_list_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    sort_keys = {f"_order_{i}": column for i, column in enumerate(order)}
    ranked = Ordered.by(
        rows.withColumns(sort_keys), keys, list(sort_keys)
    ).with_columns(list_rank=row_number())
    return ranked.rows.select(*rows.columns, F.col("list_rank").cast("int"))
