import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from harborspark.llm.mixing import apply_mix, fit_budget, plan_mix
from harborspark.llm.queries import assign_round_robin_weights
from harborspark.session import configured
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


def weights(spark, **weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight int"
    )


def totals(plan):
    words_by_source = Counter()
    for row in plan:
        words_by_source[row.source] += row.copies * row.size
    return words_by_source


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 4), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_fit_budget_minimizes_distance_to_budget(histogram, fraction):
    lengths, counts = map(np.array, zip(*sorted(histogram.items())))
    budget = int(fraction * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget)
    min_error = min(
        abs(lengths @ candidate - budget)
        for candidate in product(*(range(n + 1) for n in counts))
    )
    assert abs(lengths @ selected_counts - budget) == min_error
    assert np.all((selected_counts >= 0) & (selected_counts <= counts))


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(50, 5000)
    counts = np.full(4950, 10**6)
    budget = int(lengths @ counts) * 3 // 10 + 1
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(0.3, abs=0.001)


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    sizes_by_source = {"a": [2], "b": [5, 5], "c": [1] * 88, "unweighted": [0]}
    rows = [
        ("w " * size, None, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    docs = documents(spark, ((n, *row) for n, row in enumerate(rows)))
    plan = plan_mix(docs, weights(spark, a=5, b=2, c=1)).collect()
    assert {row.source: row.target for row in plan} == {
        "a": 6,
        "b": 30,
        "c": 64,
        "unweighted": 0,
    }
    assert totals(plan) == {"a": 6, "b": 30, "c": 64, "unweighted": 0}


def test_plan_meets_targets_and_depends_on_seed_but_not_partitioning(
    spark, tiny_slices
):
    rng = random.Random(0)
    sizes = [7 if n % 3 == 0 else rng.randrange(60) for n in range(900)]
    docs = documents(
        spark, ((n, "w " * size, None, "aab"[n % 3]) for n, size in enumerate(sizes))
    )
    weights_df = weights(spark, a=1, b=3)
    plan = sorted(plan_mix(docs, weights_df, budget=20_000).collect())
    assert totals(plan) == {"a": 5_000, "b": 15_000}
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sorted(plan_mix(docs.repartition(7), weights_df, budget=20_000).collect())
            == plan
        )
    assert sorted(plan_mix(docs, weights_df, budget=20_000, seed=1).collect()) != plan


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        ((1, "", None, source) for source in ["b", None, "B", "😀", "\uffff", "b"]),
    )
    assert dict(assign_round_robin_weights(docs).collect()) == {
        "B": 5,
        "b": 2,
        "\uffff": 1,
        "😀": 5,
        None: 2,
    }


def test_edge_case_rows_are_planned_and_upsampled_unchanged(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    plan_df = plan_mix(docs, assign_round_robin_weights(docs), budget=10**9)
    assert [row.copies for row in plan_df.collect()] == [3] * len(EDGE_CASE_ROWS)
    assert Counter(apply_mix(docs, plan_df).collect()) == Counter(docs.collect() * 3)


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert (
        apply_mix(docs, plan_mix(docs, assign_round_robin_weights(docs))).collect()
        == []
    )
