"""Detect hot keys and distribute their rows across tasks to mitigate data skew.

A single gateway, placeholder container ID or busy quay can account for a third of all rows. Hot
keys are detected from a small sample, much as a range partitioner estimates its bounds. Sampling
only affects partitioning, never the result.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.scaling.frames import evaluate_once, get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.harborspark.minSliceRows"
MIN_SLICE_ROWS = 10_000
SLICES_PER_TASK = 16
MAX_SLICES = 100_000
SAMPLES_PER_SLICE = 16

MAX_BROADCAST_ROWS = 500_000
DEFAULT_SALT_BUCKETS = 128

SLICE_COLUMN = "_slice"


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, list[range]]:
    """Range-partition each hot key's rows into contiguous slices by ``order``.

    Returns the rows and the range of slice IDs for each hot key. If there are hot keys, adds
    ``SLICE_COLUMN``, which increases with ``order`` and is null for all other keys.
    """
    hot_keys = _sample_slice_boundaries(rows, keys, order)
    if hot_keys is None:
        return rows, []
    slice_counts = [
        num_bounds + 1
        for num_bounds in pc.list_value_length(hot_keys["_cuts"]).to_pylist()
    ]
    slice_ranges = [
        range(end - count, end)
        for count, end in zip(slice_counts, accumulate(slice_counts))
    ]
    hot_keys = hot_keys.append_column(
        "_first", pa.array([ids.start for ids in slice_ranges], pa.int32())
    )

    # Binary search for the number of boundaries at or before each row, one projection per step.
    # Whole-stage code generation fuses the steps with the join, so the boundaries are not copied.
    joined_df = _join_hot_keys(rows, keys, rows.sparkSession.createDataFrame(hot_keys))
    joined_df = joined_df.withColumns(
        {"_place": _to_struct(order), "_passed": F.lit(0)}
    )
    offset = F.col("_passed")
    for bit in reversed(range(max(slice_counts).bit_length())):
        reached_bound = F.get("_cuts", offset + (2**bit - 1)) <= F.col("_place")
        joined_df = joined_df.withColumn(
            "_passed", F.when(reached_bound, offset + 2**bit).otherwise(offset)
        )
    sliced_df = evaluate_once(joined_df, **{SLICE_COLUMN: F.col("_first") + offset})
    return sliced_df.select(*rows.columns, SLICE_COLUMN), slice_ranges


class SaltedFrame:
    """The large side of one or more joins on ``keys``, with hot keys salted across tasks.

    The salt is a hash of the whole row, so partitioning is deterministic across task retries.
    Duplicate rows get the same salt, so pre-aggregate them into counts.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)
        self._hot = _sample_slice_boundaries(rows, keys, order=())

    def join(self, other_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``other_df``, replicating only its hot-key rows."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would return the replicated rows")
        rows, keys = self._rows, self._keys
        if self._hot is None:
            return rows.join(other_df, keys, how)
        hot_keys_df = rows.sparkSession.createDataFrame(self._hot)
        salt_counts_df = hot_keys_df.select(
            "_key", F.size("_cuts").cast("long").alias("_salts")
        )
        num_salts = F.coalesce("_salts", F.lit(1))
        salted_df = _join_hot_keys(rows, keys, salt_counts_df).select(
            *rows.columns, F.pmod(F.xxhash64(*rows.columns), num_salts).alias("_salt")
        )
        replicated_df = _join_hot_keys(other_df, keys, salt_counts_df).select(
            *other_df.columns,
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
        )
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``other_df``, salting any hot keys in ``rows``. See :class:`SaltedFrame`."""
    return SaltedFrame(rows, keys).join(other_df, how)


def join_small_table(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``rows`` to a narrow, usually small lookup table without sampling ``rows``.

    Counts the lookup table and broadcasts it if it has at most ``MAX_BROADCAST_ROWS`` rows.
    Otherwise, salts every key by the ``spread_by`` column and distributes null-key rows evenly.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, "left")
    salt_hash = F.xxhash64(spread_by)
    salt = F.when(F.isnull(key), salt_hash).otherwise(
        F.pmod(salt_hash, DEFAULT_SALT_BUCKETS)
    )
    all_salts = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(DEFAULT_SALT_BUCKETS - 1))
    )
    salted_df = rows.withColumn("_salt", salt)
    return salted_df.join(
        lookup_df.withColumn("_salt", all_salts), [key, "_salt"], "left"
    ).drop("_salt")


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> pa.Table | None:
    """Return keys that fill at least two slices, with sorted boundaries, or None if there are none.

    The sampling fraction decreases as the input grows, which caps the result at roughly
    ``MAX_SLICES`` boundaries regardless of row count or key cardinality.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    rows_per_slice = max(
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
        row_count // min(SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES),
    )
    if row_count < 2 * rows_per_slice:
        return None
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    hot_keys = (
        rows.select(_to_struct(keys).alias("_key"), _to_struct(order).alias("_place"))
        .sample(stride / rows_per_slice, seed=0)
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list("_place")).alias("_places"))
        .where(F.size("_places") >= 2 * stride)
        .select(
            "_key",
            F.filter("_places", lambda _, i: (i + 1) % stride == 0).alias("_cuts"),
        )
        .toArrow()
    )
    return hot_keys if hot_keys.num_rows else None


def _to_struct(column_names: Sequence[str]) -> Column:
    """Pack the columns into a struct, in which null fields compare equal and sort first."""
    return F.struct(*column_names) if column_names else F.struct(F.lit(0).alias("all"))


def _join_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    return rows.withColumn("_key", _to_struct(keys)).join(
        F.broadcast(hot_keys_df), "_key", "left"
    )
