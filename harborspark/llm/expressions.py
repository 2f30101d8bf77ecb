"""Column expressions shared by several operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Also works inside higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is 0."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima by recursive doubling, as appending would copy the array."""

    def scan_step(acc: Column, step: Column) -> Column:
        def combine_at_offset(offset: Column) -> Column:
            return F.transform(
                acc,
                lambda x, i: F.when(i >= offset, combine(acc[i - offset], x)).otherwise(
                    x
                ),
            )

        return let(F.pow(2, step).cast("int"), combine_at_offset)

    def scan(values: Column) -> Column:
        num_steps = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
        return F.aggregate(indices(num_steps), values, scan_step)

    return let(numbers, scan)


def row_identity(*content_cols: str) -> Column:
    """Build a key from ``doc_id`` and a content hash, as ids may be null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(*content_cols).alias("hash"),
    )


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash monotonically to the open interval (0, 1)."""
    return (F.shiftright(hash_value, 12) + F.lit(2.0**51 + 0.5)) / F.lit(2.0**52)
