"""Schemas and storage layouts for the input feeds, the data lake and the monitoring tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``partition`` is the partition column, ``sort_by`` is the sort order within each file as SQL
    expressions, and the ``searched_by`` columns get Parquet Bloom filters. A table with a ``key``
    holds one row per key and supports upserts. A table with ``summed_by`` holds count deltas that
    can be summed by those columns. ``amendments`` is a keyed table whose rows override some of this
    table's columns (merge-on-read), so small updates don't rewrite files. A ``gzipped`` JSON table
    writes compressed files and can also read uncompressed ones.
    """

    name: str
    ddl: str
    file_format: str = "parquet"
    partition: str | None = None
    sort_by: tuple[str, ...] = ()
    searched_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    summed_by: tuple[str, ...] = ()
    amendments: "Table | None" = None
    gzipped: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from ``ddl``."""
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return self.schema.fieldNames()

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer recognizes as empty."""
        return self.conform(spark.range(0).select().limit(0))

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, filling missing columns with null."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({f'`{field.name}`' if field.name in input_columns else 'NULL'}"
                f" AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in self.schema
            )
        )


# Input feeds

RAW_MESSAGES = Table(
    "raw_messages", "seq bigint, msg_key string, payload string, received_at timestamp"
)

SENSOR_READINGS = Table(
    "sensor_readings",
    """seq bigint, event_id string, sensor_id string, event_timestamp timestamp,
    received_at timestamp, zone string, container_id string, vessel_id string,
    equipment_status string, latitude double, longitude double, speed_kmh double,
    heading_degrees double, temperature double, humidity double, load_percentage double,
    operating_hours double, battery_level double, signal_strength double""",
)

RESOLUTION_REQUESTS = Table(
    "resolution_requests",
    "anomaly_id string, resolved_by string, notes string, requested_at timestamp",
)

SENSOR_REGISTRATIONS = Table(
    "sensor_registrations",
    """line_no bigint, sensor_id string, sensor_type string, zone string, location_name string,
    manufacturer string, model string, firmware_version string, installation_date date,
    is_active boolean""",
)

VESSEL_REGISTRATIONS = Table(
    "vessel_registrations",
    """line_no bigint, vessel_id string, vessel_name string, flag_country string,
    vessel_type string, imo_number string, berth_location string, arrival_time timestamp,
    departure_time timestamp, status string, captain_name string, gross_tonnage decimal(12,2)""",
)

ANOMALY_EXPORT = Table(
    "anomalies",
    """id string, event_id string, sensor_id string, container_id string, anomaly_type string,
    severity string, description string, detected_value decimal(10,4),
    threshold_value decimal(10,4), zone string, is_resolved boolean, resolved_at timestamp,
    resolved_by string, raw_payload string, detected_at timestamp, created_at timestamp""",
)

EVENT_EXPORT = Table(
    "stored_events",
    """seq bigint, event_id string, sensor_id string, container_id string, vessel_id string,
    zone string, equipment_status string, temperature_celsius decimal(5,2), humidity decimal(5,2),
    latitude decimal(10,7), longitude decimal(10,7), speed_kmh decimal(7,2),
    heading_degrees decimal(6,2), battery_level decimal(5,2), signal_strength decimal(7,2),
    load_percentage decimal(5,2), event_timestamp timestamp, processed_at timestamp,
    is_anomaly boolean""",
)

# Data lake

_LAKE_MESSAGE_DDL = f"{RAW_MESSAGES.ddl}, ingest_date date"

BRONZE = Table(
    "bronze", _LAKE_MESSAGE_DDL, "json", partition="ingest_date", gzipped=True
)

SILVER = Table(
    "silver", _LAKE_MESSAGE_DDL, "json", partition="ingest_date", gzipped=True
)

GOLD = Table(
    "gold",
    """timestamp timestamp,
    zone_statistics array<struct<zone: string, active_sensors: bigint, total_events_1h: bigint,
        avg_temperature: double, max_temperature: double, avg_battery: double>>,
    anomalies_summary array<struct<severity: string, count: bigint, resolved: bigint>>,
    containers_summary struct<total_containers: bigint, flagged_containers: bigint>,
    snapshot_date date""",
    "json",
    partition="snapshot_date",
    sort_by=("timestamp",),
)

LAKE_TIERS = (BRONZE, SILVER, GOLD)

QUARANTINE = Table(
    "quarantine",
    f"{_LAKE_MESSAGE_DDL}, reject_reason string",
    partition="reject_reason",
)

ACCEPTED = Table(
    "accepted",
    f"{SENSOR_READINGS.ddl}, raw_payload string, ingest_date date",
    partition="ingest_date",
)

READING_ARCHIVE = Table(
    "reading_archive",
    f"{SENSOR_READINGS.ddl}, event_month string",
    partition="event_month",
    sort_by=("event_timestamp",),
)

# Monitoring tables

SENSORS = Table(
    "sensors",
    """sensor_id string, sensor_type string, zone string, location_name string,
    manufacturer string, model string, firmware_version string, installation_date date,
    last_seen timestamp, is_active boolean, metadata string, created_at timestamp,
    updated_at timestamp""",
    key=("sensor_id",),
)

CONTAINERS = Table(
    "containers",
    """container_id string, owner string, container_type string, max_weight_kg decimal(10,2),
    vessel_id string, current_zone string, current_lat decimal(10,7), current_lon decimal(10,7),
    prev_lat decimal(10,7), prev_lon decimal(10,7), equipment_status string,
    temperature_celsius decimal(5,2), last_seen timestamp, is_flagged boolean, metadata string,
    created_at timestamp, updated_at timestamp""",
    key=("container_id",),
)

VESSELS = Table(
    "vessels",
    """vessel_id string, vessel_name string, flag_country string, vessel_type string,
    imo_number string, berth_location string, arrival_time timestamp, departure_time timestamp,
    status string, captain_name string, gross_tonnage decimal(12,2), created_at timestamp,
    updated_at timestamp""",
    key=("vessel_id",),
)

# Sorted by hour and then by container, so Parquet min/max statistics enable data skipping for both
# lookback queries and single-container history queries.
SENSOR_EVENTS = Table(
    "sensor_events",
    """seq bigint, event_month string, event_id string, sensor_id string, container_id string,
    vessel_id string, zone string, equipment_status string, temperature_celsius decimal(5,2),
    humidity decimal(5,2), latitude decimal(10,7), longitude decimal(10,7), speed_kmh decimal(7,2),
    heading_degrees decimal(6,2), battery_level decimal(5,2), signal_strength decimal(7,2),
    load_percentage decimal(5,2), event_timestamp timestamp, processed_at timestamp,
    is_anomaly boolean, raw_payload string""",
    partition="event_month",
    sort_by=("unix_seconds(event_timestamp) DIV 3600", "container_id"),
    searched_by=("container_id",),
)

RESOLUTIONS = Table(
    "resolutions",
    "id string, is_resolved boolean, resolved_at timestamp, resolved_by string",
    key=("id",),
)

# Rule-based anomalies carry their reading's seq; offline anomalies carry their sensor's last_seen.
# detected_value has enough precision for a position jump to the other side of the globe.
ANOMALIES = Table(
    "anomalies",
    """id string, seq bigint, event_id string, sensor_id string, container_id string,
    anomaly_type string, severity string, description string, detected_value decimal(12,4),
    threshold_value decimal(10,4), zone string, is_resolved boolean, resolved_at timestamp,
    resolved_by string, raw_payload string, last_seen timestamp, detected_at timestamp,
    created_at timestamp, detected_month string""",
    partition="detected_month",
    sort_by=("detected_at",),
    amendments=RESOLUTIONS,
)

MONITORING_TABLES = (SENSORS, CONTAINERS, VESSELS, SENSOR_EVENTS, ANOMALIES)

# Every commit that modifies anomalies or containers appends its count deltas to this table.
TOTALS = Table(
    "totals",
    """severity string, count bigint, resolved bigint, total_containers bigint,
    flagged_containers bigint""",
    summed_by=("severity",),
)

# Work queues and logs

# Readings buffered until the liveness sweeps catch up, while another broker partition is lagging.
EARLY_READINGS = Table(
    "early_readings",
    """seq bigint, sensor_id string, zone string, event_timestamp timestamp, received_at timestamp,
    arrival_hour string""",
    partition="arrival_hour",
)

ALERT_OUTBOX = Table(
    "alert_outbox",
    "anomaly_id string, sensor_id string, anomaly_type string, message string",
)

DELIVERY_LOG = Table(
    "delivery_log",
    """anomaly_id string, sensor_id string, anomaly_type string, outcome string, attempts int,
    error string""",
)

REFUSED_REQUESTS = Table(
    "refused_requests", f"{RESOLUTION_REQUESTS.ddl}, copies bigint, reason string"
)
