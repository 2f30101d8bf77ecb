"""Replay a table as an ordered stream, in batches sized for the cluster."""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harborspark.scaling.frames import get_shuffle_partitions
from harborspark.sources.files import Folder
from harborspark.sources.scratch import ScratchSpace

MIN_BATCHES_SETTING = "spark.harborspark.minReplayBatches"
MIN_BATCHES = 2
MAX_BATCHES = 1000
ROWS_PER_TASK = 1_000_000

# Above this many segments, a shuffle is cheaper than writing one file per task per segment.
MAX_UNSHUFFLED_SEGMENTS = 8


class Replay(AbstractContextManager):
    """Replays ``rows`` in segments, range-partitioned by the numeric or timestamp column ``order``.

    The segments are written once, in parallel, then moved one at a time into the source directory
    of :attr:`stream`. If ``clock`` names a timestamp column, segments with overlapping time ranges
    are delivered together, so that batches are ordered by both columns. The staged files are
    deleted when the context exits.
    """

    def __init__(self, rows: DataFrame, order: str, clock: str | None = None):
        spark = rows.sparkSession
        self._scratch = ScratchSpace(spark)
        self._root = Folder(spark, self._scratch.new_location())
        boundaries = _compute_segment_boundaries(rows, order)
        lower_bounds = F.filter(
            F.lit(boundaries).cast("array<double>"),
            lambda bound: bound < _order_as_double(order),
        )
        segmented_df = rows.withColumn("segment", F.size(lower_bounds))
        if len(boundaries) >= MAX_UNSHUFFLED_SEGMENTS:
            segmented_df = segmented_df.hint("rebalance", "segment")
        segmented_df.write.partitionBy("segment").parquet(self._root / "waiting")
        if clock:
            self._batches = _merge_overlapping_segments(segmented_df, clock) or [[]]
        else:
            partition_dirs = (
                name
                for name in self._root.names("waiting")
                if name.startswith("segment=")
            )
            self._batches = sorted(
                [int(name.removeprefix("segment="))] for name in partition_dirs
            ) or [[]]
        self._root.create("inbox")
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(self._root / "inbox")

    def deliveries(self) -> Iterator[bool]:
        """Deliver one batch to :attr:`stream` per iteration, yielding whether it is the last."""
        for batch in self._batches:
            for segment in batch:
                if not self._root.rename(
                    f"waiting/segment={segment}", f"inbox/{segment}"
                ):
                    raise OSError(
                        f"cannot deliver segment {segment} in {self._root.uri}"
                    )
            yield batch is self._batches[-1]

    def __exit__(self, *_) -> None:
        self._scratch.close()


def replay(
    rows: DataFrame,
    order: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    clock: str | None = None,
) -> None:
    """Replay ``rows`` through a query that stops once caught up, restarting it for each batch."""
    with Replay(rows, order, clock) as source:
        for _ in source.deliveries():
            start_query(source.stream).awaitTermination()


def _order_as_double(order: str) -> Column:
    return F.col(order).cast("double")


def _compute_segment_boundaries(rows: DataFrame, order: str) -> list[float]:
    """Return the ``order`` values that split ``rows`` into segments of roughly equal size."""
    spark = rows.sparkSession
    fractions_sql = ", ".join(f"{step / MAX_BATCHES}D" for step in range(MAX_BATCHES))
    row_count, quantiles = (
        rows.select(_order_as_double(order).alias("place"))
        .selectExpr("count(*)", f"approx_percentile(place, array({fractions_sql}))")
        .first()
    )
    min_batches = int(spark.conf.get(MIN_BATCHES_SETTING, str(MIN_BATCHES)))
    required_batches = math.ceil(
        row_count / (ROWS_PER_TASK * get_shuffle_partitions(spark))
    )
    num_segments = min(max(min_batches, required_batches), MAX_BATCHES, row_count)
    return [quantiles[i * MAX_BATCHES // num_segments] for i in range(1, num_segments)]


def _merge_overlapping_segments(segmented_df: DataFrame, clock: str) -> list[list[int]]:
    """Merge consecutive segments into batches so that ``clock`` never decreases across batches."""
    time_micros = F.unix_micros(clock)
    time_ranges = sorted(
        segmented_df.groupBy("segment")
        .agg(F.min(time_micros), F.max(time_micros))
        .collect()
    )
    batches: list[tuple[list[int], int]] = []
    for segment, min_time, max_time in time_ranges:
        segments = [segment]
        while batches and batches[-1][1] > min_time:
            prev_segments, prev_max_time = batches.pop()
            segments, max_time = prev_segments + segments, max(max_time, prev_max_time)
        batches.append((segments, max_time))
    return [segments for segments, _ in batches]
