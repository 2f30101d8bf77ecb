"""Skew-tolerant window functions that avoid processing a hot key in a single task.

Hot keys are split into consecutive slices, and the window is evaluated per slice. Values that cross
slice boundaries (the previous row, the running sum) come from one summary row per slice. The
summaries are broadcast, which is safe because the number of slices is capped. Without hot keys
the plan is a plain ``Window.partitionBy(keys)``.

    Ordered.by(readings, ["sensor_id"], ["seq"]).with_columns(before=lag("zone")).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from harborspark.scaling.hot_keys import SLICE_COLUMN, slice_hot_keys

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into steps that can be evaluated per slice.

    ``local`` evaluates the function within a slice. ``summary`` aggregates a slice, given each
    row's sort key. ``carried`` is a window function over a key's summaries that computes the value
    carried into each slice. ``merged`` combines the local and carried values.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    merged: Callable[[Column, Column, WindowSpec], Column]


@dataclass(frozen=True)
class Ordered:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique per key."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: Sequence[range]

    @classmethod
    def by(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Ordered":
        """Count and sample ``df`` to detect hot keys. Materialize expensive input first."""
        sliced_df, slices = slice_hot_keys(df, keys, order)
        return cls(sliced_df, keys, order, slices)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal slice column."""
        return self.frame.drop(SLICE_COLUMN)

    @property
    def partitioning(self) -> list[str]:
        """The window partition columns: the keys, plus the slice column if there are hot keys."""
        return [*self.keys, SLICE_COLUMN] if self.slices else list(self.keys)

    def with_columns(self, **columns: WindowScan | Column) -> "Ordered":
        """Add the window scans first, then the plain columns, which may reference them.

        Chained calls share a single shuffle and sort.
        """
        scans = {
            name: scan for name, scan in columns.items() if isinstance(scan, WindowScan)
        }
        plain_columns = {
            name: column for name, column in columns.items() if name not in scans
        }
        scanned_df = self._scanned(scans) if scans else self.frame
        return replace(self, frame=scanned_df.withColumns(plain_columns))

    def where(self, condition: Column) -> "Ordered":
        """Filter the rows. Later scans see only the matching rows and need no extra shuffle."""
        return replace(self, frame=self.frame.where(condition))

    def _scanned(self, scans: dict[str, WindowScan]) -> DataFrame:
        local_window = Window.partitionBy(*self.partitioning).orderBy(*self.order)
        if not self.slices:
            return self.frame.withColumns(
                {name: scan.local(local_window) for name, scan in scans.items()}
            )

        carry_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carry_names = {name: f"_inherited_{name}" for name in scans}
        carry_df = (
            self.frame.where(F.col(SLICE_COLUMN).isNotNull())
            .groupBy(*self.partitioning)
            .agg(
                *(
                    scan.summary(F.struct(*self.order)).alias(n)
                    for n, scan in scans.items()
                )
            )
            .select(
                SLICE_COLUMN,
                *(
                    scan.carried(F.col(n), carry_window).alias(carry_names[n])
                    for n, scan in scans.items()
                ),
            )
        )
        merged_columns = {
            name: scan.merged(
                scan.local(local_window), F.col(carry_names[name]), local_window
            )
            for name, scan in scans.items()
        }
        joined_df = self.frame.join(F.broadcast(carry_df), SLICE_COLUMN, "left")
        return joined_df.withColumns(merged_columns).drop(*carry_names.values())


def lag(value: Column | str) -> WindowScan:
    """Return ``value`` from the previous row, without skipping nulls; null in a key's first row."""
    return _offset_scan(value, F.lag, F.max_by)


def lead(value: Column | str) -> WindowScan:
    """Return ``value`` from the next row, without skipping nulls; null in a key's last row."""
    return _offset_scan(value, F.lead, F.min_by)


def last_non_null(value: Column) -> WindowScan:
    """Return the last non-null ``value`` up to and including the current row."""
    return WindowScan(
        local=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carried=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        merged=lambda local, carry, _: F.coalesce(local, carry),
    )


def running_sum(value: Column | str) -> WindowScan:
    """Sum ``value``, which must not be null, up to and including the current row."""
    return _running_scan(
        F.sum, value, lambda local, carry, _: F.coalesce(local + carry, local)
    )


def running_max(value: Column | str) -> WindowScan:
    """Return the maximum ``value`` up to and including the current row."""
    return _running_scan(F.max, value, lambda local, carry, _: F.greatest(local, carry))


def row_number() -> WindowScan:
    """Return the 1-based row number within each key, as a bigint."""
    return running_sum(F.lit(1))


def aggregate_over_key(aggregate: Aggregate, value: Column | str) -> WindowScan:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` to ``value`` over all rows of each key."""
    frame_end = Window.unboundedFollowing
    return WindowScan(
        local=lambda window: aggregate(value).over(
            _cumulative_window(window, frame_end)
        ),
        summary=lambda _: aggregate(value),
        carried=lambda summary, window: aggregate(summary).over(
            _cumulative_window(window, frame_end)
        ),
        merged=lambda local, carry, _: F.coalesce(carry, local),
    )


def with_run_numbers(
    ordered: Ordered, value: str, **extra_scans: WindowScan
) -> Ordered:
    """Add ``run_no``, a 1-based index per key of consecutive runs of equal, non-null ``value``.

    ``extra_scans`` are computed in the same pass.
    """
    has_changed = ~F.col(value).eqNullSafe(F.col("_value_before"))
    lagged = ordered.with_columns(_value_before=lag(value), **extra_scans)
    numbered = lagged.with_columns(run_no=running_sum(has_changed.cast("int")))
    return replace(numbered, frame=numbered.frame.drop("_value_before"))


def with_ranks(
    df: DataFrame, keys: Sequence[str], value: str, tiebreak: str
) -> DataFrame:
    """Rank the rows of each key by ``value``, as required by :func:`exact_percentile`."""
    has_value = F.col(value).isNotNull().cast("int")
    ordered = Ordered.by(df, keys, [value, tiebreak])
    return ordered.with_columns(
        _rank=running_sum(has_value), _ranked=aggregate_over_key(F.sum, has_value)
    ).rows


def exact_percentile(value: str, percent: int) -> Column:
    """Aggregate the output of :func:`with_ranks` to the nearest-rank percentile of ``value``.

    Unlike the built-in exact percentiles, this does not hold a group's values in memory.
    """
    return F.min(
        F.when(F.col("_rank") * 100 >= F.col("_ranked") * percent, F.col(value))
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _running_scan(
    aggregate: Aggregate, value: Column | str, merge_fn: Callable
) -> WindowScan:
    return WindowScan(
        local=lambda window: aggregate(value).over(_cumulative_window(window, 0)),
        summary=lambda _: aggregate(value),
        carried=lambda summary, window: aggregate(summary).over(
            _cumulative_window(window, -1)
        ),
        merged=merge_fn,
    )


def _offset_scan(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> WindowScan:
    def merge(local: Column, carry: Column, window: WindowSpec) -> Column:
        in_same_slice = offset_fn(F.lit(True)).over(window)
        return F.when(in_same_slice, local).otherwise(carry)

    return WindowScan(
        local=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_agg(value, sort_key),
        carried=lambda summary, window: offset_fn(summary).over(window),
        merged=merge,
    )
