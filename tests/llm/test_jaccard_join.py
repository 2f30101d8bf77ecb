import random
from itertools import combinations

import numpy as np
import pytest

from harborspark.llm import jaccard_join
from harborspark.llm.count_tree import CountTree
from harborspark.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    build_shingles,
    find_connected_components,
    with_conflicting_columns,
)


def generate_overlapping_texts():
    """Generate near-duplicates around the threshold, plus chained, templated and shared-passage texts."""
    rng = random.Random(0)
    passages = [generate_text(30 + 9 * n, ("passage", n)) for n in range(6)]
    texts = [
        replace_random_words(generate_text(110, n % 4), rng.randrange(7), n)
        for n in range(160)
    ]
    texts += [
        " ".join(generate_text(400, "chain").split()[9 * n : 9 * n + 90])
        for n in range(25)
    ]
    texts += [
        f"{generate_text(70, 'template')} {generate_text(rng.randrange(5, 25), n)}"
        for n in range(50)
    ]
    texts += [" ".join(rng.sample(passages, rng.randrange(1, 5))) for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 14))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


def assert_matches_brute_force(spark, texts, percent, **options):
    shingle_sets = [build_shingles(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    groups_df = group_near_duplicates(
        documents(spark, enumerate(texts)), percent=percent, **options
    )
    actual = sorted(groups_df.select("doc_id", "n_shingles", "component_id").collect())
    assert actual == list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            find_connected_components(len(shingle_sets), edges),
        )
    )


@pytest.mark.parametrize(
    ("percent", "tile_shingles"), [(75, 300_000), (75, 1_500), (50, 4_000)]
)
def test_groups_match_brute_force(spark, tiny_slices, percent, tile_shingles):
    assert_matches_brute_force(
        spark, generate_overlapping_texts(), percent, tile_shingles=tile_shingles
    )


def test_prefix_filtering_without_anchors_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "ANCHORS", 0)
    assert_matches_brute_force(
        spark, generate_overlapping_texts(), 75, tile_shingles=3_000
    )


@pytest.mark.parametrize(
    "edits", [1, 3], ids=["all alike", "alike only to the original"]
)
def test_large_near_duplicate_group_avoids_all_pairs_comparison(
    spark, monkeypatch, edits
):
    def spy_tile_pairs(tiled_df, scratch):
        pairs_df = real_tile_pairs(tiled_df, scratch)
        pair_counts.append(pairs_df.count())
        return pairs_df

    real_tile_pairs = jaccard_join._tile_pairs
    pair_counts = []
    original = generate_text(120, "original")
    monkeypatch.setattr(jaccard_join, "_tile_pairs", spy_tile_pairs)
    texts = [*(replace_random_words(original, edits, n) for n in range(3000)), original]
    groups_df = group_near_duplicates(
        documents(spark, enumerate(texts)), tile_shingles=20_000
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    # The group spans about 30 tiles. Its few still-unmatched documents may be compared with each tile.
    assert pair_counts[0] <= 70


def test_default_threshold_is_75_percent_inclusive(spark):
    texts = [
        "a b c d e f g",
        "A b c d e f g h",
        "s t u v w x",
        "s t u v w x y",
        "É",
        "é",
        "p q",
        "P\tq",
    ]
    groups = sorted(group_near_duplicates(documents(spark, enumerate(texts))).collect())
    assert [row.component_id for row in groups] == [0, 0, 2, 3, 4, 5, 6, 6]


def test_count_tree_returns_all_similar_sets_with_few_false_positives():
    rng = np.random.default_rng(0)
    base_sets = rng.integers(0, 2**63, (30, 120)).astype(np.uint64)
    token_sets = [
        np.sort(rng.choice(base_sets[n % 30], rng.integers(70, 120), False))
        for n in range(600)
    ]
    tree = CountTree(token_sets, np.array([len(tokens) for tokens in token_sets]))
    for query in range(0, 600, 13):
        query_set = set(token_sets[query])
        similar = {
            n
            for n, s in enumerate(token_sets)
            if 4 * len(query_set & set(s)) >= 3 * len(query_set | set(s))
        }
        candidates = set(tree.search(query, 75, np.ones(600, bool)).tolist())
        assert similar <= candidates <= set(range(query % 30, 600, 30))


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    long_near_duplicate = (-5, replace_random_words(EDGE_CASE_ROWS[7][1], 300, 0))
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, long_near_duplicate, (9, "no id here"), (10, "")]
        )
    )
    groups = group_near_duplicates(docs).collect()
    assert len(groups) == len(EDGE_CASE_ROWS) + 3
    assert {(r.doc_id, r.component_id) for r in groups if not r.kept} == {
        (7, -5),
        (None, 9),
    }

    deduplicated = drop_near_duplicates(docs).collect()
    assert (
        sorted(str(row.doc_id) for row in deduplicated)
        == "-5 0 1 10 2 3 4 4 5 6 9 None".split()
    )
    assert set(deduplicated) <= set(docs.collect())


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
