"""DataFrame transformations shared by multiple operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborspark.llm.expressions import hash_to_unit_interval
from harborspark.scaling.frames import get_shuffle_partitions
from harborspark.scaling.hot_keys import MAX_BROADCAST_ROWS
from harborspark.session import configured
from harborspark.sources.scratch import ScratchSpace

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
SLICES_PER_TASK = 2


def keep(rows: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the intermediate shuffle files.

    Without ``scratch``, the output files are retained so the result can be read later.
    """
    with configured(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return (scratch or ScratchSpace(rows.sparkSession)).keep(rows)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_row_number_by_hash(
    rows: DataFrame,
    output_col: str,
    group: Column,
    sort_hash: Column,
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each ``group``, ordered by ``sort_hash``.

    To avoid sending a whole group to one task, the hash range is split into buckets. Rows are
    numbered within their bucket, then offset by the row count of the preceding buckets. ``rows`` is
    read twice.
    """
    bucket_col = unique_column_name(rows, "place")
    offset_col = unique_column_name(rows, "before")
    num_buckets = SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    bucketed_df = rows.withColumn(
        bucket_col,
        F.struct(
            group.alias("group"),
            F.floor(hash_to_unit_interval(sort_hash) * num_buckets).alias("slice"),
        ),
    )
    group_window = Window.partitionBy(F.col(bucket_col)["group"]).orderBy(
        F.col(bucket_col)["slice"]
    )
    counts_df = bucketed_df.groupBy(bucket_col).count()
    offsets_df = counts_df.select(
        bucket_col,
        (F.sum("count").over(group_window) - F.col("count")).alias(offset_col),
    )
    row_in_bucket = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(sort_hash, *tiebreakers)
    )
    numbered_df = bucketed_df.join(offsets_df, bucket_col).withColumn(
        output_col, F.col(offset_col) + row_in_bucket - 1
    )
    return numbered_df.drop(bucket_col, offset_col)


def with_group_aggregates(
    rows: DataFrame,
    group: str,
    spread_by: str,
    **aggregates: tuple[Callable, Column | str],
) -> DataFrame:
    """Add one column per keyword argument, holding an aggregate over the row's ``group``.

    Each aggregate pairs ``F.sum``, ``F.min`` or ``F.max`` with a column. The aggregation and join
    are salted with a hash of ``spread_by`` to avoid sending a whole group to one task.
    """
    salt_col = unique_column_name(rows, "slice")
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn(salt_col, F.pmod(F.xxhash64(spread_by), num_salts))
    group_window = Window.partitionBy(group)
    partial_agg_df = salted_df.groupBy(group, salt_col).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_agg_df = partial_agg_df.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted_df.join(group_agg_df, [group, salt_col]).drop(salt_col)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with ``ids`` on ``doc_id``, broadcasting ``ids`` if it is small enough."""
    ids = ids.select("doc_id")
    can_broadcast = ids.count() <= MAX_BROADCAST_ROWS
    return docs.join(F.broadcast(ids) if can_broadcast else ids, "doc_id", "left_semi")


def replicate_documents(
    docs: DataFrame, identity: Column, decisions: DataFrame
) -> DataFrame:
    """Deduplicate by ``identity``, then repeat each row by its total ``copies`` in ``decisions``."""
    key_col, copies_col, rank_col = (
        unique_column_name(docs, name) for name in ("identity", "copies", "rank")
    )
    copy_counts_df = decisions.groupBy(F.col("identity").alias(key_col)).agg(
        F.sum("copies").alias(copies_col)
    )
    return (
        docs.withColumn(key_col, identity)
        .join(copy_counts_df.where(F.col(copies_col) > 0), key_col)
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        )
        .where(F.col(rank_col) == 1)
        .withColumn(rank_col, F.explode(F.sequence(F.lit(1), F.col(copies_col))))
        .drop(key_col, copies_col, rank_col)
    )
