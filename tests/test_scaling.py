"""Splitting hot keys balances skewed workloads without changing results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from harborspark.scaling import hot_keys, ordered, spacing
from harborspark.scaling.components import connected_components
from harborspark.scaling.ordered import Ordered
from harborspark.scaling.spacing import mark_kept_by_interval, mark_kept_by_distance
from harborspark.session import configured
from harborspark.sources.scratch import ScratchSpace
from tests.support import assert_same_rows, collect_column

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def create_skewed_df(spark, num_rows: int):
    """Create a skewed DataFrame in which a third of the keys are 0 and a sixth are null.

    The time column contains duplicates, and the value column contains nulls.
    """
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id % 500 END AS key",
        "nullif(pmod(hash(id), 3), 0) AS time",
        "IF(pmod(hash(id, 1), 20) < 3, id % 97, NULL) AS value",
    )


def test_sliced_scans_match_native_window_functions(spark, tiny_slices):
    df = create_skewed_df(spark, 900)
    value = F.col("value")
    sliced = Ordered.by(df, ["key"], ["time", "id"])
    assert max(map(len, sliced.slices)) > 20

    window = Window.partitionBy("key").orderBy("time", "id")
    expr_pairs = {
        "before": (ordered.lag(value), F.lag(value).over(window)),
        "after": (ordered.lead(value), F.lead(value).over(window)),
        "latest": (ordered.last_non_null(value), F.last(value, True).over(window)),
        "sum": (ordered.running_sum("id"), F.sum("id").over(window)),
        "peak": (ordered.running_max(value), F.max(value).over(window)),
        "place": (ordered.row_number(), F.count("*").over(window)),
        "total": (
            ordered.aggregate_over_key(F.sum, value),
            F.sum(value).over(Window.partitionBy("key")),
        ),
    }
    assert_same_rows(
        sliced.with_columns(
            **{name: scan for name, (scan, _) in expr_pairs.items()}
        ).rows,
        df.withColumns({name: native for name, (_, native) in expr_pairs.items()}),
    )


def test_hot_key_slice_size_is_bounded_with_tied_times(spark):
    df = create_skewed_df(spark, 900_000).withColumn("time", F.lit(1))
    sliced = Ordered.by(df, ["key"], ["time", "id"])
    slice_sizes_df = sliced.frame.groupBy(*sliced.partitioning).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 3 * hot_keys.MIN_SLICE_ROWS


def test_slice_count_is_capped(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_SLICES", 20)
    [slices] = Ordered.by(spark.range(100_000), [], ["id"]).slices
    assert 10 < len(slices) < 30


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(100_000).withColumn("key", F.col("id") % 1000)
    assert Ordered.by(df, ["key"], ["id"]).frame is df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, how):
    left_df = create_skewed_df(spark, 900)
    right_df = spark.range(200).selectExpr("id % 100 AS key", "id AS detail")
    assert_same_rows(
        hot_keys.salted_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left_df = create_skewed_df(spark, 900_000)
    right_df = spark.range(500).toDF("key")
    with configured(spark, NO_BROADCAST_CONF):
        joined_df = hot_keys.salted_join(left_df, right_df, ["key"], "left")
        partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 900_000 / 4


@pytest.mark.parametrize(
    "step",
    [
        lambda rng: rng.gauss(0, 4),
        lambda rng: 100.0 * (rng.random() < 0.02),
        lambda _: 1.0,
    ],
    ids=["wandering", "mostly still", "steady drift"],
)
def test_distance_downsampling_matches_sequential_scan(spark, step):
    rng = random.Random(0)
    rows = []
    expected = []
    positions = {}
    last_kept = {}
    for seq in range(400):
        key = rng.choice("AAAAAABBBC")
        position = positions[key] = positions.get(key, 0.0) + step(rng)
        expected.append(key not in last_kept or abs(position - last_kept[key]) > 10)
        if expected[-1]:
            last_kept[key] = position
        rows.append((key, seq, position))

    points_df = spark.createDataFrame(rows, "key string, seq int, place double")
    with configured(spark, {hot_keys.MIN_SLICE_ROWS_SETTING: "40"}):
        marked_df = mark_kept_by_distance(
            points_df,
            ["key"],
            ["seq"],
            F.array("place"),
            lambda a, b: abs(a[0] - b[0]) > 10,
        )
        assert collect_column(marked_df, "is_kept") == expected


@pytest.mark.parametrize(
    ("step", "jitter", "most_passes"), [(1, 0.1, 2), (1, 0, 2), (0.13, 0, 3)]
)
def test_distance_downsampling_converges_in_few_passes_for_steady_movement(
    spark, monkeypatch, step, jitter, most_passes
):
    rng = random.Random(0)
    calls = []
    original_cross = spacing._cross
    monkeypatch.setattr(
        spacing, "_cross", lambda *args: calls.append(args) or original_cross(*args)
    )
    positions = [step * n + rng.uniform(-jitter, jitter) for n in range(20_000)]
    expected = [0]
    for seq, position in enumerate(positions):
        if abs(position - positions[expected[-1]]) > 25:
            expected.append(seq)

    points_df = spark.createDataFrame(
        list(enumerate(positions)), "seq int, place double"
    )
    with configured(spark, {hot_keys.MIN_SLICE_ROWS_SETTING: "1000"}):
        marked_df = mark_kept_by_distance(
            points_df, [], ["seq"], F.array("place"), lambda a, b: abs(a - b)[0] > 25
        )
        assert collect_column(marked_df.where("is_kept"), "seq") == expected
    assert len(calls[0][1]) >= 15 and len(calls) <= most_passes


def test_interval_downsampling_handles_hot_key_with_duplicate_timestamps(spark):
    events_df = spark.range(3000).selectExpr(
        "0 AS key", "id", "timestamp_seconds(id DIV 2 * 7) AS at"
    )
    with configured(spark, {hot_keys.MIN_SLICE_ROWS_SETTING: "40"}):
        marked_df = mark_kept_by_interval(
            events_df, ["key"], ["at", "id"], "at", timedelta(seconds=700)
        )
        assert collect_column(marked_df.where("is_kept"), "id", "id") == list(
            range(0, 3000, 200)
        )


@pytest.mark.parametrize("finishing_edges", [0, 1000])
def test_connected_components_of_chain_star_and_self_loop(spark, finishing_edges):
    chain_df = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1001, 1300).selectExpr("1000L AS a", "id AS b")
    self_loop_df = spark.range(5000, 5001).selectExpr("id AS a", "id AS b")
    with configured(spark, {hot_keys.MIN_SLICE_ROWS_SETTING: "40"}), ScratchSpace(
        spark
    ) as scratch:
        labels_df = connected_components(
            chain_df.union(star_df).union(self_loop_df), scratch, finishing_edges
        )
        components_df = labels_df.groupBy("component").agg(
            F.min("node"), F.max("node"), F.count("*")
        )
        actual = sorted(tuple(row[1:]) for row in components_df.collect())
    assert actual == [(0, 300, 301), (1000, 1299, 300), (5000, 5000, 1)]
