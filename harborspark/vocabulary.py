"""Enumerated values of the data model and field definitions for sensor messages."""

ZONES = (
    "QUAY_A",
    "QUAY_B",
    "QUAY_C",
    "YARD_NORTH",
    "YARD_SOUTH",
    "GATE_ENTRY",
    "GATE_EXIT",
    "WAREHOUSE_1",
    "WAREHOUSE_2",
    "MAINTENANCE_AREA",
)
EQUIPMENT_STATUSES = ("ACTIVE", "IDLE", "MAINTENANCE", "OFFLINE", "ERROR")
FAULT_STATUSES = ("OFFLINE", "ERROR")
SENSOR_TYPES = ("GPS", "TEMPERATURE", "MOVEMENT", "EQUIPMENT_STATUS", "COMBINED")
VESSEL_STATUSES = ("DOCKED", "LOADING", "UNLOADING", "DEPARTING", "ANCHORED")

SENSOR_OFFLINE = "SENSOR_OFFLINE"
REEFER = "reefer"

# Event-time order, with seq as the tiebreaker. Sorting by seq alone gives arrival order.
EVENT_ORDER = ("event_timestamp", "seq")

# A message has 17 fields: six strings, the timestamp and ten numeric measures.
TEXT_FIELDS = (
    "event_id",
    "sensor_id",
    "zone",
    "container_id",
    "vessel_id",
    "equipment_status",
)
MEASURES = (
    "latitude",
    "longitude",
    "speed_kmh",
    "heading_degrees",
    "temperature",
    "humidity",
    "load_percentage",
    "operating_hours",
    "battery_level",
    "signal_strength",
)
MESSAGE_FIELDS = (*TEXT_FIELDS, "timestamp", *MEASURES)
REQUIRED_FIELDS = ("event_id", "sensor_id", "timestamp")

# Decimal storage type of each measure. operating_hours is not stored.
STORED_TYPES = {
    "latitude": "decimal(10,7)",
    "longitude": "decimal(10,7)",
    "speed_kmh": "decimal(7,2)",
    "heading_degrees": "decimal(6,2)",
    "temperature": "decimal(5,2)",
    "humidity": "decimal(5,2)",
    "load_percentage": "decimal(5,2)",
    "battery_level": "decimal(5,2)",
    "signal_strength": "decimal(7,2)",
}

# Maximum length, in code points, of each length-limited string column.
MAX_LENGTHS = {
    "sensor_id": 50,
    "container_id": 20,
    "vessel_id": 20,
    "location_name": 100,
    "manufacturer": 100,
    "model": 100,
    "firmware_version": 20,
    "vessel_name": 100,
    "flag_country": 50,
    "vessel_type": 50,
    "imo_number": 20,
    "captain_name": 100,
    "resolved_by": 100,
}
