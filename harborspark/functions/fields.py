"""Field-level validation and conversion for IDs, length-limited strings and measures."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from harborspark.functions.logic import any_of, first_matching_label
from harborspark.vocabulary import MAX_LENGTHS, STORED_TYPES

# Sensor ID substring that identifies each sensor type, in order of precedence.
SENSOR_TYPE_MARKERS = {
    "GPS": "GPS",
    "TEMPERATURE": "TEMP",
    "MOVEMENT": "MOV",
    "EQUIPMENT_STATUS": "EQP",
}


def null_if_empty(col_name: str) -> Column:
    """Return column ``col_name`` with empty strings replaced by null."""
    return F.when(F.col(col_name) != "", F.col(col_name))


def has_container() -> Column:
    """Check whether a reading's ``container_id`` is neither null nor empty."""
    return F.col("container_id").isNotNull() & (F.col("container_id") != "")


def too_long(col_names: Sequence[str]) -> Column:
    """Check whether any length-limited column in ``col_names`` exceeds its maximum length."""
    return any_of(
        F.length(name) > MAX_LENGTHS[name] for name in col_names if name in MAX_LENGTHS
    )


def not_in_vocabulary(col_name: str, allowed_values: Sequence[str]) -> Column:
    """Check whether column ``col_name`` has a value outside ``allowed_values``. Null is allowed."""
    return F.col(col_name).isNotNull() & ~F.col(col_name).isin(*allowed_values)


def round_to_stored_precision(measure: str) -> Column:
    """Cast a measure to its stored precision, rounding half away from zero."""
    return F.col(measure).cast(STORED_TYPES[measure])


def overflows_precision(measure: str) -> Column:
    """Check whether a measure overflows its stored precision."""
    value = F.col(measure)
    # Every stored type has at least three integer digits, so most values skip the expensive cast.
    return (F.abs(value) > 999) & value.try_cast(STORED_TYPES[measure]).isNull()


def is_uuid(text: Column) -> Column:
    """Check whether ``text`` is 32 hexadecimal digits, ignoring case and hyphens."""
    return F.replace(text, F.lit("-")).rlike(r"\A[0-9a-fA-F]{32}\z")


def normalize_uuid(text: Column) -> Column:
    """Normalize a UUID to lowercase 8-4-4-4-12 format."""
    hex_digits = F.lower(F.replace(text, F.lit("-")))
    return F.regexp_replace(hex_digits, r"\A(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def deterministic_uuid(*parts: Column | str) -> Column:
    """Derive a UUID from a hash of ``parts``, so it is stable across runs."""
    return normalize_uuid(F.md5(F.concat_ws("|", *parts)))


def infer_sensor_type(sensor_id: Column) -> Column:
    """Infer the type of an unregistered sensor from its ID."""
    conditions = {
        sensor_type: sensor_id.contains(marker)
        for sensor_type, marker in SENSOR_TYPE_MARKERS.items()
    }
    return first_matching_label(conditions, otherwise="COMBINED")
