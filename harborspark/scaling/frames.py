"""Small DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that.

    Use before expensive per-row work to avoid idle cores. Only small inputs are shuffled, since
    large ones already have enough partitions.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, however often they are referenced.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do so through a generator, so a single-row generator emits the columns.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no matching key in ``other_df``, using null-safe equality."""
    other_keys_df = other_df.select(
        *(F.col(key).alias(f"_taken_{key}") for key in keys)
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_taken_{key}")) for key in keys]
    return rows.join(other_keys_df, join_condition, "left_anti")
