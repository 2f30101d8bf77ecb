"""Parse the 17 message fields from JSON payloads in the JVM, without failing on malformed input.

Nearly all messages are flat objects whose values already have the expected JSON types. These take
the fast path: a regex identifies them and ``from_json`` parses them. The rest, including all
invalid messages, take a much slower fallback path that inspects and converts each value.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.functions import json_values
from harborspark.functions.json_limits import wrap_with_sentinel
from harborspark.functions.logic import any_of, first_matching_label
from harborspark.scaling.frames import evaluate_once
from harborspark.session import DUPLICATE_KEYS_SETTING
from harborspark.vocabulary import (
    MEASURES,
    MESSAGE_FIELDS,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
)

NOT_JSON = "not_json"
SCHEMA_FAILURES = ("not_object", "missing_field", "wrong_type")

_STRING_PATTERN = r'"[^"\\\x00-\x1f]{0,1000}+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d{0,17}+)(?:\.\d{1,30}+)?+"
_MEMBER_PATTERN = (
    rf'(?:"(?:{"|".join(TEXT_FIELDS)}|timestamp)": ?+(?:{_STRING_PATTERN}|null)'
    rf'|"(?:{"|".join(MEASURES)})": ?+(?:{_NUMBER_PATTERN}|null)'
    rf'|(?!"(?:{"|".join(MESSAGE_FIELDS)})"){_STRING_PATTERN}: ?+(?:{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null))'
)
PLAIN_MESSAGE = rf"\A\{{{_MEMBER_PATTERN}(?:, ?+{_MEMBER_PATTERN})*+\}}\z"


def with_parsed_json(
    rows: DataFrame, json_col: str = "payload", as_type: str = "variant"
) -> DataFrame:
    """Parse ``json_col`` and add the ``is_json`` and ``document`` columns.

    ``is_json`` is true if the input is exactly one strict JSON value. ``document`` is that value
    cast to ``as_type``, or null if the cast fails; for long inputs only the top level is returned.
    Duplicate keys resolve to the last value. Spark only supports that through a session config, so
    ``DUPLICATE_KEYS_SETTING`` must be enabled.
    """
    if rows.sparkSession.conf.get(DUPLICATE_KEYS_SETTING).lower() != "true":
        raise RuntimeError(
            f"parsing messages needs a session with {DUPLICATE_KEYS_SETTING}=true"
        )
    # Spark's parser ignores anything after the first value, so wrap the input in an array with its
    # own hash as a sentinel. The sentinel is at index 1 only if exactly one value precedes it.
    sentinel = F.xxhash64(json_col)
    wrapped = wrap_with_sentinel(json_col, sentinel)
    is_json = F.try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(sentinel)
    document = F.when(is_json, F.try_variant_get("_sealed", "$[0]", as_type))
    parsed = evaluate_once(rows, _sealed=F.try_parse_json(wrapped))
    return evaluate_once(parsed, is_json=is_json, document=document).drop("_sealed")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the 17 typed message fields and ``reject_reason``, which is null for valid messages.

    The reason is ``not_json``, ``not_object``, ``missing_field`` or ``wrong_type``. ``timestamp``
    is renamed to ``event_timestamp``. Ranges and allowed values are not validated here.
    """

    def coalesce_fields(fallback_col: str, names: tuple[str, ...]) -> list[str]:
        return [
            f"coalesce({fallback_col}[{i}], plain.{n}) AS {n}"
            for i, n in enumerate(names)
        ]

    return _parse_fallback(_parse_fast_path(messages)).selectExpr(
        *messages.columns,
        *coalesce_fields("texts", TEXT_FIELDS),
        "timestamp_micros(coalesce(micros, plain_micros)) AS event_timestamp",
        *coalesce_fields("measures", MEASURES),
        "reject_reason",
    )


def _parse_fast_path(messages: DataFrame) -> DataFrame:
    """Add ``plain``, the fields of a valid fast-path message, and its time as ``plain_micros``."""
    schema = ", ".join(
        f"{n} {'double' if n in MEASURES else 'string'}" for n in MESSAGE_FIELDS
    )
    fields = F.when(
        F.col("payload").rlike(PLAIN_MESSAGE), F.from_json("payload", schema)
    )
    micros = json_values.parse_iso_micros(F.col("fields.timestamp"))
    parsed = evaluate_once(evaluate_once(messages, fields=fields), plain_micros=micros)
    has_ids = F.isnotnull("fields.event_id") & F.isnotnull("fields.sensor_id")
    is_valid = has_ids & json_values.is_in_date_range(F.col("plain_micros"))
    return parsed.withColumn("plain", F.when(is_valid, F.col("fields")))


def _parse_fallback(messages: DataFrame) -> DataFrame:
    """Add ``texts``, ``measures``, ``micros`` and ``reject_reason`` where ``plain`` is null."""
    variant_schema = ", ".join(f"{name}: variant" for name in MESSAGE_FIELDS)
    fallback_input = messages.withColumn(
        "other", F.when(F.isnull("plain"), F.col("payload"))
    )
    texts, measures, required = (
        F.expr(f"array({', '.join(f'document.{name}' for name in names)})")
        for names in (TEXT_FIELDS, MEASURES, REQUIRED_FIELDS)
    )
    is_object = F.isnotnull("document")
    # Convert arrays rather than 17 columns to keep the generated code small enough to JIT-compile.
    typed = evaluate_once(
        with_parsed_json(fallback_input, "other", f"struct<{variant_schema}>"),
        texts=F.when(is_object, F.transform(texts, json_values.as_text)),
        measures=F.when(is_object, F.transform(measures, json_values.as_measure)),
        micros=F.when(
            is_object, json_values.as_epoch_micros(F.col("document.timestamp"))
        ),
    )
    has_valid_timestamp = any_of([json_values.is_in_date_range(F.col("micros"))])
    has_infinity = F.arrays_overlap("measures", F.lit([-math.inf, math.inf]))
    reject_conditions = {
        NOT_JSON: ~F.col("is_json"),
        "not_object": ~is_object,
        "missing_field": F.exists(required, json_values.is_absent),
        "wrong_type": _conversion_failed(texts, "texts")
        | _conversion_failed(measures, "measures")
        | has_infinity
        | ~has_valid_timestamp,
    }
    return evaluate_once(
        typed,
        reject_reason=F.when(
            F.isnull("plain"), first_matching_label(reject_conditions)
        ),
    )


def _conversion_failed(raw_values: Column, converted_col: str) -> Column:
    """Check whether any value present in ``raw_values`` became null during conversion."""

    def is_failed_cast(raw: Column, converted: Column) -> Column:
        return converted.isNull() & ~json_values.is_absent(raw)

    return F.array_contains(F.zip_with(raw_values, converted_col, is_failed_cast), True)
