"""Validate raw messages, producing typed readings and a reject reason for each failure.

Validation has three stages, in order: JSON parsing, message schema validation and table constraint
checks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.functions import fields
from harborspark.functions.logic import any_of, first_matching_label
from harborspark.functions.time import utc_date
from harborspark.operators.parsing import NOT_JSON, SCHEMA_FAILURES, parse_messages
from harborspark.scaling.hot_keys import join_small_table
from harborspark.tables import ACCEPTED
from harborspark.vocabulary import EQUIPMENT_STATUSES, STORED_TYPES, TEXT_FIELDS, ZONES

UNKNOWN_VESSEL = "unknown_vessel"


def enforce_constraints(parsed: DataFrame) -> DataFrame:
    """Set ``reject_reason`` for schema-valid messages that violate a table constraint."""
    violations = {
        "bad_event_id": ~fields.is_uuid(F.col("event_id")),
        "too_long": fields.too_long(TEXT_FIELDS),
        "bad_zone": fields.not_in_vocabulary("zone", ZONES),
        "bad_status": fields.not_in_vocabulary("equipment_status", EQUIPMENT_STATUSES),
        "overflow": any_of(
            fields.overflows_precision(measure) for measure in STORED_TYPES
        ),
    }
    return _with_reject_reason(parsed, first_matching_label(violations))


def validate_vessel_ids(parsed: DataFrame, vessels: DataFrame) -> DataFrame:
    """Set ``reject_reason`` for container messages that reference an unknown vessel."""
    known_vessels = vessels.select("vessel_id", F.lit(True).alias("_known"))
    joined = join_small_table(parsed, known_vessels, "vessel_id", spread_by="seq")
    is_unknown = fields.has_container() & F.isnotnull("vessel_id") & F.isnull("_known")
    return _with_reject_reason(joined, F.when(is_unknown, UNKNOWN_VESSEL)).select(
        *parsed.columns
    )


def validate_messages(messages: DataFrame, vessels: DataFrame) -> DataFrame:
    """Run all validation stages. ``reject_reason`` holds the first failure, or null if accepted."""
    return with_ingest_date(
        validate_vessel_ids(enforce_constraints(parse_messages(messages)), vessels)
    )


def with_ingest_date(messages: DataFrame) -> DataFrame:
    """Add the ``ingest_date`` partition column, based on arrival time rather than event time."""
    return messages.withColumn("ingest_date", utc_date("received_at"))


def is_json() -> Column:
    """Return a predicate for parsed or validated messages that are JSON and belong in bronze."""
    return ~F.col("reject_reason").eqNullSafe(NOT_JSON)


def is_valid() -> Column:
    """Return a predicate for parsed or validated messages that match the schema (silver layer)."""
    return F.isnull("reject_reason") | ~F.col("reject_reason").isin(
        NOT_JSON, *SCHEMA_FAILURES
    )


def get_accepted_readings(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation as readings, including their ``raw_payload``."""
    accepted = validated.where(F.isnull("reject_reason")).withColumns(
        {
            "event_id": fields.normalize_uuid(F.col("event_id")),
            "raw_payload": F.col("payload"),
        }
    )
    return ACCEPTED.conform(accepted)


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation."""
    return validated.where(F.isnotnull("reject_reason"))


def _with_reject_reason(parsed: DataFrame, reason: Column) -> DataFrame:
    return parsed.withColumn("reject_reason", F.coalesce("reject_reason", reason))
