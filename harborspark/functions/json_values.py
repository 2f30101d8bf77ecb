"""Extract typed values from parsed JSON (Spark variants).

Each extractor returns null on a type mismatch and never raises, so a value that is present but
extracts as null indicates a type error in the message.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from harborspark.functions.logic import first_matching_label
from harborspark.functions.time import to_micros

DECIMAL_NUMBER_PATTERN = r"\A\s*+[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\s*+\z"
ISO_DATE_TIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d++)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)

# Epoch values of greater magnitude are interpreted as milliseconds instead of seconds.
MAX_EPOCH_SECONDS = 20_000_000_000


def is_absent(value: Column) -> Column:
    """Check whether a field is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    schema = F.schema_of_variant(value)
    conditions = {
        "string": schema == "STRING",
        "boolean": schema == "BOOLEAN",
        "null": schema == "VOID",
        "object": schema.startswith("OBJECT"),
        "array": schema.startswith("ARRAY"),
    }
    return first_matching_label(conditions, otherwise="number")


def as_text(value: Column) -> Column:
    """Extract a JSON string. Numbers and booleans are not coerced."""
    return F.when(_is_string(value), value.try_cast("string"))


def as_measure(value: Column) -> Column:
    """Convert a number, boolean (1 or 0) or decimal string to a double, which may be infinite."""
    is_castable = ~_is_string(value) | value.try_cast("string").rlike(
        DECIMAL_NUMBER_PATTERN
    )
    return F.when(is_castable, value.try_cast("double"))


def as_epoch_micros(value: Column) -> Column:
    """Convert an ISO 8601 string, or numeric epoch seconds or milliseconds, to epoch microseconds."""
    return F.when(_is_string(value), parse_iso_micros(value.try_cast("string"))).when(
        json_type(value) == "number",
        _number_to_epoch_micros(value.try_cast("decimal(30,15)")),
    )


def is_in_date_range(micros: Column) -> Column:
    """Check whether an epoch time falls within the years 1 to 9999."""
    return micros.between(to_micros(datetime.min), to_micros(datetime.max))


def parse_iso_micros(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to epoch microseconds, assuming UTC if it has no offset."""
    # Apply the offset manually: Spark's parser caps offsets at 18 hours, but ISO 8601 does not.
    sign = F.substring(text, -6, 1)
    has_offset = sign.isin("+", "-")
    hours, minutes = (
        F.substring(text, start, 2).try_cast("long") for start in (-5, -2)
    )
    parsed_offset = (
        F.when(sign == "+", 1).otherwise(-1) * (hours * 60 + minutes) * 60_000_000
    )
    local_text = F.when(has_offset, F.left(text, F.length(text) - 6)).otherwise(text)
    wall_clock = F.concat(F.rtrim(local_text, F.lit("Z")), F.lit("Z")).try_cast(
        "timestamp"
    )
    offset_micros = F.when(has_offset, parsed_offset).otherwise(0)
    return F.when(
        text.rlike(ISO_DATE_TIME_PATTERN), F.unix_micros(wall_clock) - offset_micros
    )


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _number_to_epoch_micros(number: Column) -> Column:
    micros_per_unit = F.when(F.abs(number) > MAX_EPOCH_SECONDS, 1_000).otherwise(
        1_000_000
    )
    return F.floor(number * micros_per_unit.cast("decimal(7,0)")).try_cast("long")
