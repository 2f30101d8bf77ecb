import math
from collections import Counter

import numpy as np
import pytest

from harborspark.llm.cells import CellIndex, assign_cells
from harborspark.llm.embedding_dedup import group_similar_embeddings
from harborspark.sources.scratch import ScratchSpace
from tests.llm.corpora import find_connected_components, with_conflicting_columns

TWO_LEVEL_INDEX = CellIndex(
    cell_vectors=16, crowded_vectors=500, sample_per_cell=8, max_sample_values=12_000
)


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_randomly(vectors, cosines, rng):
    """Rotate each unit vector randomly to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def compute_groups_and_adjacency(spark, vectors, index):
    results = sorted(
        group_similar_embeddings(
            create_embeddings_df(spark, enumerate(vectors.tolist())), index=index
        ).collect()
    )
    return results, (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_edges_are_counted_once_across_cells_tiles_dense_clusters_and_duplicates(
    spark, tiny_slices
):
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.normal(size=(120, 16)))
    dense_cluster = rotate_randomly(
        centroids[[0] * 200], rng.uniform(0.95, 1, 200) ** 0.5, rng
    )
    loose_clusters = rotate_randomly(
        centroids[rng.integers(0, 20, 200)], rng.uniform(0.93, 1, 200), rng
    )
    vectors = rng.permutation(
        np.concatenate(
            [
                centroids,
                dense_cluster,
                loose_clusters,
                dense_cluster[[0] * 60],
                3 * loose_clusters[:9],
            ]
        )
    )
    results, adjacency = compute_groups_and_adjacency(
        spark, vectors, CellIndex(cell_vectors=80, tile_vectors=90)
    )
    assert [row.n_links for row in results] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in results] == find_connected_components(
        len(vectors), np.argwhere(adjacency)
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in results)


@pytest.mark.parametrize(
    "index", [CellIndex(cell_vectors=16, sample_per_cell=2), TWO_LEVEL_INDEX]
)
def test_high_recall_and_no_false_positives_near_threshold(spark, index):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.concatenate(
        [vectors, rotate_randomly(vectors, np.resize([0.9501, 0.9499], 2000), rng)]
    )
    results, adjacency = compute_groups_and_adjacency(spark, vectors, index)
    degrees = np.array([row.n_links for row in results])
    assert np.all(degrees <= adjacency.sum(axis=1))
    assert degrees.sum() / adjacency.sum() >= 0.97


def test_oversized_cells_are_split(spark):
    vectors = np.random.default_rng(2).normal(size=(4000, 64))
    nodes_df = create_embeddings_df(spark, enumerate(vectors.tolist())).selectExpr(
        "*", "vec_id node", "vec_id digest"
    )
    with ScratchSpace(spark) as scratch:
        assignments = assign_cells(nodes_df, 0.95, TWO_LEVEL_INDEX, scratch).collect()
    cell_sizes = Counter(cell for row in assignments for cell in row.cells)
    assert len(assignments) == 4000 and max(cell_sizes.values()) <= 500
    assert len(cell_sizes) > 10 * TWO_LEVEL_INDEX.most_cells(64)


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.1]),
    ]
    valid_rows += [
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0, 2.0, 0.1]),
        (24, [-1.0, -1.0]),
        (25, [0.0, 0.0, 1.0]),
    ]
    valid_rows += [(26, [1.0, 0.0])]
    result_df = group_similar_embeddings(
        with_conflicting_columns(
            create_embeddings_df(spark, [*enumerate(invalid_vectors), *valid_rows])
        )
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 24, 25, 26)]
        + [
            (20, 3, 20, True),
            (21, 3, 20, False),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
        + [(22, 1, 22, True), (23, 1, 22, False)]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(create_embeddings_df(spark, [])).collect() == []
