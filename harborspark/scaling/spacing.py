"""Downsample each key's ordered rows, keeping a row only if it is far enough from the last kept row.

No window function can express this, since each decision depends on the previous one. Each task
compares a sorted batch in NumPy, then follows successor pointers from one kept row to the next.
The slices of a hot key are scanned in parallel once each slice's seed (the last point kept before
it) has been resolved. The result is identical to a single sequential scan.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborspark.functions.time import to_micros
from harborspark.scaling.hot_keys import SLICE_COLUMN, salted_join
from harborspark.scaling.ordered import Ordered, last_non_null
from harborspark.sources.scratch import ScratchSpace

Point = tuple[float, ...]
SpacingPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

LOOK_AHEAD = 16
INITIAL_CANDIDATES = 64
MAX_CANDIDATES = 1_000_000


def mark_kept_by_distance(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    point: Column,
    far_enough: SpacingPredicate,
) -> DataFrame:
    """Add ``is_kept``: true for a key's first row and where ``far_enough(last_kept, current)``.

    ``point`` is a numeric array, such as a position. ``far_enough`` is vectorized: its arguments
    have one row per coordinate and one column per point. For timestamps, use
    :func:`mark_kept_by_interval`.
    """
    ordered = Ordered.by(rows.withColumn("_point", point), keys, order)
    seeds = _resolve_seeds_by_composition(ordered, far_enough) if ordered.slices else {}
    return _mark_kept_rows(ordered, seeds, far_enough).select(*rows.columns, "is_kept")


def mark_kept_by_interval(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    min_interval: timedelta,
) -> DataFrame:
    """Add ``is_kept``: true for a key's first row and at least ``min_interval`` after the last kept."""
    interval_micros = to_micros(min_interval)
    if interval_micros <= 0:
        raise ValueError("the pause must be positive")
    ordered = Ordered.by(
        rows.withColumn("_point", F.array(F.unix_micros(time_col))), keys, order
    )
    seeds = (
        _resolve_seeds_by_pointer_jumping(ordered, interval_micros)
        if ordered.slices
        else {}
    )
    marked_df = _mark_kept_rows(
        ordered, seeds, lambda last, current: current[0] - last[0] >= interval_micros
    )
    return marked_df.select(*rows.columns, "is_kept")


class _PointSequence:
    """Sorted points with successor indices precomputed up to ``LOOK_AHEAD`` rows ahead."""

    def __init__(
        self, points: pa.Array, group_ends: np.ndarray, far_enough: SpacingPredicate
    ):
        self.points = points.flatten().to_numpy().reshape(len(points), -1).T
        self._far_enough = far_enough
        successors = np.full(len(points), -1)
        pending = np.arange(len(points))
        for offset in range(1, LOOK_AHEAD + 1):
            resolved = pending + offset >= group_ends[pending]
            in_bounds = pending[~resolved]
            resolved[~resolved] = far_enough(
                self.points[:, in_bounds], self.points[:, in_bounds + offset]
            )
            successors[pending[resolved]] = pending[resolved] + offset
            pending = pending[~resolved]
        self._successors = successors.tolist()

    def first_far(self, anchor: Point | np.ndarray | None, start: int, end: int) -> int:
        """Return the first index from ``start`` far enough from ``anchor``, or ``end`` if none is."""
        window_size = LOOK_AHEAD
        while anchor is not None and start < end:
            window = self.points[:, start : min(start + window_size, end)]
            is_far = self._far_enough(np.asarray(anchor)[:, None], window)
            if is_far.any():
                return start + int(is_far.argmax())
            start = start + window_size
            window_size = 4 * window_size
        return min(start, end)

    def kept_from(self, index: int, end: int) -> Iterator[int]:
        """Yield ``index`` and the indices of the rows kept after it, stopping before ``end``."""
        while index < end:
            yield index
            if self._successors[index] < 0:
                search_start = index + LOOK_AHEAD + 1
                self._successors[index] = self.first_far(
                    self.points[:, index], search_start, end
                )
            index = self._successors[index]


def _resolve_seeds_by_composition(
    ordered: Ordered, far_enough: SpacingPredicate
) -> dict[int, Point]:
    """Return the last point kept before each slice, by composing per-slice seed-to-exit mappings.

    Regardless of its seed, a slice has only a few possible exit points (last kept points), since
    every scan keeps one of its first rows. One pass computes candidate exits, and the next evaluates
    each as a seed of the following slice. For a steadily moving key, composing the results converges
    in two passes. If it reaches a seed that has not been evaluated, the next pass evaluates that
    seed and tries four times as many candidates.
    """
    exit_points: dict[tuple[int, Point | None], Point | None] = {}
    latest_exits: dict[int, Point | None] = {}
    pending = {(slice_id, None) for slices in ordered.slices for slice_id in slices}
    last_slices = {slices[-1] for slices in ordered.slices}
    candidate_limit = MAX_CANDIDATES // len(pending)
    with ScratchSpace(ordered.frame.sparkSession) as scratch:
        hot_df = ordered.frame.where(F.isnotnull(SLICE_COLUMN))
        row_num = F.row_number().over(
            Window.partitionBy(SLICE_COLUMN).orderBy(*ordered.order)
        )
        hot_df = scratch.keep(
            hot_df.select(
                SLICE_COLUMN,
                row_num.alias("place"),
                F.col("_point").cast("array<double>"),
            )
        )
        for attempt in count():
            candidates = set()
            num_candidates = min(INITIAL_CANDIDATES * 4**attempt, candidate_limit)
            for slice_id, is_candidate, seed, exit_point in _cross(
                hot_df, pending, num_candidates, far_enough
            ):
                if not is_candidate:
                    exit_points[slice_id, seed] = exit_point
                elif slice_id not in last_slices:
                    candidates.add((slice_id + 1, exit_point))

            pending, unresolved_slices = set(), set()
            for slices in ordered.slices:
                point, is_resolved = None, True
                for slice_id in slices:
                    if (slice_id, point) in exit_points:
                        latest_exits[slice_id] = exit_points[slice_id, point]
                    else:
                        pending.add((slice_id, point))
                        is_resolved = False
                    if not is_resolved:
                        unresolved_slices.add(slice_id)
                    point = (
                        latest_exits.setdefault(slice_id, exit_points[slice_id, None])
                        or point
                    )
            if not pending:
                return _propagate_slice_seeds(ordered.slices, latest_exits)
            pending |= {
                pair
                for pair in candidates - exit_points.keys()
                if pair[0] in unresolved_slices
            }


def _cross(
    hot: DataFrame,
    wanted: set[tuple[int, Point | None]],
    guesses: int,
    far_enough: SpacingPredicate,
) -> Iterator[tuple[int, bool, Point | None, Point | None]]:
    """Compute the exit point, if any, of each ``(slice_id, seed)`` in ``wanted`` in a single pass.

    Yields ``(slice_id, is_candidate, seed, exit_point)``. The results also include candidate exits,
    found by scanning from up to ``guesses`` of each slice's first rows.
    """
    schema = f"{SLICE_COLUMN} int, is_guess boolean, entry array<double>, left_at array<double>"

    def scan_slice(rows: pa.Table, seed_table: pa.Table) -> pa.Table:
        seeds = seed_table["entry"].to_pylist()
        end = len(rows)
        exit_cache = {}
        results = [(False, seed, None) for seed in seeds]
        if end:
            points = rows.sort_by("place")["_point"].combine_chunks()
            sequence = _PointSequence(points, np.full(end, end), far_enough)

            def find_exit_point(start: int) -> Point | None:
                visited = []
                for index in sequence.kept_from(start, end):
                    visited.append(index)
                    if index in exit_cache:
                        break
                if visited:
                    exit_cache.update(
                        dict.fromkeys(visited, exit_cache.get(index, index))
                    )
                return tuple(sequence.points[:, exit_cache[start]]) if visited else None

            results = [
                (False, seed, find_exit_point(sequence.first_far(seed, 0, end)))
                for seed in seeds
            ]
            for third_kept in islice(sequence.kept_from(0, end), 2, 3):
                candidates = {
                    find_exit_point(start)
                    for start in range(min(third_kept + 1, guesses))
                }
                results += [(True, None, exit_point) for exit_point in candidates]
        is_candidate, *point_columns = zip(*results)
        columns = [
            pa.repeat(seed_table[SLICE_COLUMN][0], len(results)),
            pa.array(is_candidate),
        ]
        columns += [
            pa.array(points, pa.list_(pa.float64())) for points in point_columns
        ]
        return pa.table(columns, [SLICE_COLUMN, "is_guess", "entry", "left_at"])

    slice_ids, seeds = zip(*wanted)
    seed_columns = {
        SLICE_COLUMN: pa.array(slice_ids, pa.int32()),
        "entry": pa.array(seeds, pa.list_(pa.float64())),
    }
    grouped_seeds = hot.sparkSession.createDataFrame(pa.table(seed_columns)).groupBy(
        SLICE_COLUMN
    )
    grouped_rows = hot.where(
        f"{SLICE_COLUMN} IN ({', '.join(map(str, set(slice_ids)))})"
    ).groupBy(SLICE_COLUMN)
    exit_table = (
        grouped_rows.cogroup(grouped_seeds).applyInArrow(scan_slice, schema).toArrow()
    )
    for slice_id, is_candidate, seed, exit_point in zip(
        *exit_table.to_pydict().values()
    ):
        yield slice_id, is_candidate, seed and tuple(seed), exit_point and tuple(
            exit_point
        )


def _resolve_seeds_by_pointer_jumping(
    ordered: Ordered, interval_micros: int
) -> dict[int, Point]:
    """Return the last timestamp kept before each slice, using pointer jumping.

    In a dense, steady stream, scans from different candidate seeds never converge. However, each
    timestamp determines the next one kept, so doubling the successor pointers resolves a chain of
    n timestamps in log2(n) passes.
    """
    keys = list(ordered.keys)
    with ScratchSpace(ordered.frame.sparkSession) as scratch:
        times_df = scratch.keep(
            ordered.frame.where(F.isnotnull(SLICE_COLUMN))
            .groupBy(*keys, F.get("_point", 0).alias("at"))
            .agg(F.min(F.struct(SLICE_COLUMN, *ordered.order)).alias("first_row"))
        )
        kept_df = scratch.keep(
            times_df.groupBy(*keys).agg(F.min_by("at", "first_row").alias("at"))
        )
        pointers_df = scratch.keep(
            _build_successor_pointers(times_df, keys, interval_micros)
        )
        while True:
            reached_df = pointers_df.join(
                kept_df, [*keys, "at"], "left_semi"
            ).selectExpr(*keys, "lands AS at")
            reached_df = scratch.keep(reached_df)
            if reached_df.isEmpty():
                break
            kept_df = kept_df.unionByName(reached_df)
            next_hop_df = pointers_df.selectExpr(
                *keys, "at AS lands", "lands AS then_lands"
            )
            doubled_df = salted_join(pointers_df, next_hop_df, [*keys, "lands"])
            pointers_df = scratch.keep(
                doubled_df.selectExpr(*keys, "at", "then_lands AS lands")
            )
        kept_by_slice = times_df.join(kept_df, [*keys, "at"], "left_semi").groupBy(
            f"first_row.{SLICE_COLUMN}"
        )
        return _propagate_slice_seeds(
            ordered.slices, dict(kept_by_slice.agg(F.array(F.max("at"))).collect())
        )


def _build_successor_pointers(
    times_df: DataFrame, keys: list[str], interval_micros: int
) -> DataFrame:
    """Map each timestamp ``at`` to ``lands``, its key's first one at least ``interval_micros`` later."""
    probe_flag = F.col("asks")
    timeline_df = times_df.select(*keys, "at", F.explode(F.lit([0, 1])).alias("asks"))
    timeline_df = timeline_df.withColumn(
        "backwards", -(F.col("at") + probe_flag * interval_micros)
    )
    matched = Ordered.by(timeline_df, keys, ["backwards", "asks"]).with_columns(
        lands=last_non_null(F.when(probe_flag == 0, F.col("at")))
    )
    return matched.rows.where((probe_flag == 1) & F.isnotnull("lands")).select(
        *keys, "at", "lands"
    )


def _propagate_slice_seeds(
    slice_ranges: Sequence[range], last_kept: dict[int, Point | None]
) -> dict[int, Point]:
    seeds = {}
    for slices in slice_ranges:
        point = None
        for slice_id in slices:
            if point is not None:
                seeds[slice_id] = point
            point = last_kept.get(slice_id) or point
    return seeds


def _mark_kept_rows(
    ordered: Ordered, seeds: dict[int, Point], far_enough: SpacingPredicate
) -> DataFrame:
    def mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = None
        for batch in filter(len, batches):
            is_group_start = batch["_starts"].to_numpy(zero_copy_only=False)
            boundaries = np.union1d(np.flatnonzero(is_group_start), [0, len(batch)])
            sequence = _PointSequence(
                batch["_point"], boundaries[1:].repeat(np.diff(boundaries)), far_enough
            )
            is_kept = np.zeros(len(batch), bool)
            for start, end in pairwise(boundaries.tolist()):
                if is_group_start[start]:
                    anchor = batch["_entering"][start].as_py()
                if kept_indices := list(
                    sequence.kept_from(sequence.first_far(anchor, start, end), end)
                ):
                    is_kept[kept_indices], anchor = (
                        True,
                        sequence.points[:, kept_indices[-1]],
                    )
            yield batch.append_column("is_kept", pa.array(is_kept))

    df = ordered.frame
    point_type = df.schema["_point"].dataType.simpleString()
    if seeds:
        seeds_df = df.sparkSession.createDataFrame(
            pa.table({SLICE_COLUMN: list(seeds), "_entering": list(seeds.values())}),
            f"{SLICE_COLUMN} int, _entering {point_type}",
        )
        df = df.join(F.broadcast(seeds_df), SLICE_COLUMN, "left")
    else:
        df = df.withColumn("_entering", F.lit(None).cast(point_type))
    window = Window.partitionBy(*ordered.partitioning).orderBy(*ordered.order)
    df = df.withColumn("_starts", F.row_number().over(window) == 1)
    return df.sortWithinPartitions(*ordered.partitioning, *ordered.order).mapInArrow(
        mark_batches, f"{df.schema.toDDL()}, is_kept boolean"
    )
