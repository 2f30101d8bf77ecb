"""Partition vectors into overlapping cells using spherical k-means with up to two levels.

The first level is fitted on a bounded sample and broadcast. Each oversized cell then gets its own
centroids, fitted in a task, so the number of cells scales with the number of vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.llm.arrays import concat_ranges
from harborspark.llm.expressions import hash_to_unit_interval
from harborspark.llm.steps import keep
from harborspark.scaling.hot_keys import salted_join
from harborspark.sources.scratch import ScratchSpace

MAX_PRODUCT_ENTRIES = 1 << 22
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CellIndex:
    """Configuration for building and probing the cell index.

    There is one centroid per ``cell_vectors`` distinct vectors, and each vector is assigned to its
    ``probes`` nearest cells. Each k-means run is fitted on a seeded sample of ``sample_per_cell``
    vectors per centroid, capped at about ``max_sample_values`` values, which also limits the number
    of centroids. Cells with more than ``crowded_vectors`` vectors are split again. Cells are
    compared in tiles of ``tile_vectors`` vectors.
    """

    cell_vectors: int = 200
    probes: int = 4
    crowded_vectors: int = 12_000
    tile_vectors: int = 1500
    sample_per_cell: int = 24
    max_sample_values: int = 1 << 23
    iterations: int = 8
    seed: int = 0

    def most_cells(self, dim: int) -> int:
        """Return the maximum number of centroids per k-means run for ``dim``-dimensional vectors."""
        return max(self.max_sample_values // (dim * self.sample_per_cell), 1)


def assign_cells(
    nodes: DataFrame, min_cosine: float, index: CellIndex, scratch: ScratchSpace
) -> DataFrame:
    """Assign ``cells`` and a ``core`` to each ``node`` based on its ``embedding`` and ``digest``.

    A core is the set of vectors within half the ``min_cosine`` angle of a centroid; -1 means no
    core. Centroids use the most common dimension, and other vectors are truncated or padded to it.
    """
    embedding_size = F.size("embedding")
    num_nodes, dim = nodes.select(
        F.count("*"), F.mode(embedding_size, deterministic=True)
    ).first()
    if not num_nodes:
        return nodes.selectExpr("node", "array(0L) AS cells", "-1L AS core")
    num_cells = min(math.ceil(num_nodes / index.cell_vectors), index.most_cells(dim))
    hashed_nodes = nodes.select(
        "node", "embedding", F.xxhash64("digest", F.lit(index.seed)).alias("draw")
    )
    sample = (
        hashed_nodes.where(embedding_size == dim)
        .orderBy("draw")
        .limit(num_cells * index.sample_per_cell)
    )
    points = to_unit_matrix(sample.toArrow()["embedding"], dim)
    centroids = spherical_k_means(points, num_cells, index.iterations, min_cosine)
    assignments = keep(
        _assign_to_centroids(nodes, centroids, min_cosine, index.probes), scratch
    )
    return _split_oversized_cells(
        assignments, hashed_nodes, dim, min_cosine, index, scratch
    )


def spherical_k_means(
    points: np.ndarray, k: int, iterations: int, min_cosine: float
) -> np.ndarray:
    """Fit up to ``k`` unit centroids to unit ``points``, with pairwise cosine below ``min_cosine``.

    Deduplicating centroids leaves a dense cluster of near duplicates with one central centroid.
    """
    centroids = points[:k]
    for _ in range(iterations):
        centroids = _deduplicate_centroids(centroids, min_cosine)
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids, 1)[:, 0], points)
        centroids = _normalize_rows(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return _deduplicate_centroids(centroids, min_cosine)


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert ``vectors`` to a matrix of L2-normalized rows of ``dim`` doubles."""
    return _normalize_rows(to_padded_matrix(vectors, dim, 0.0))


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None, padding: float
) -> np.ndarray:
    """Convert lists to matrix rows, truncated or padded to ``width`` (the longest list if None)."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.full((len(lengths), width or lengths.max()), padding)
    rows = np.arange(len(lengths)).repeat(lengths)
    columns = concat_ranges(0 * lengths, lengths)
    in_bounds = columns < matrix.shape[1]
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _assign_to_centroids(
    nodes: DataFrame, centroids: np.ndarray, min_cosine: float, num_probes: int
) -> DataFrame:
    broadcast_centroids = nodes.sparkSession.sparkContext.broadcast(centroids)
    dim = centroids.shape[1]
    core_cosine = math.cos(math.acos(min_cosine) / 2) + ROUNDING_TOLERANCE

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_unit_matrix(batch["embedding"], dim)
            cells = _nearest_centroids(points, broadcast_centroids.value, num_probes)
            in_core = (
                np.einsum("ij,ij->i", points, broadcast_centroids.value[cells[:, 0]])
                >= core_cosine
            )
            in_core &= batch["embedding"].value_lengths().to_numpy() == dim
            cell_lists = pa.FixedSizeListArray.from_arrays(
                cells.ravel(), cells.shape[1]
            )
            cores = np.where(in_core, cells[:, 0], -1)
            columns = [batch["node"], cell_lists.cast(pa.list_(pa.int64())), cores]
            yield pa.record_batch(columns, ["node", "cells", "core"])

    vectors = nodes.select("node", "embedding")
    return vectors.mapInArrow(assign_batches, "node long, cells array<long>, core long")


def _split_oversized_cells(
    assignments: DataFrame,
    hashed_nodes: DataFrame,
    dim: int,
    min_cosine: float,
    index: CellIndex,
    scratch: ScratchSpace,
) -> DataFrame:
    """Reassign members of oversized cells to their nearest subcells. Cell size excludes cores."""
    members = assignments.select("node", "core", F.explode("cells").alias("cell"))
    max_cells = index.most_cells(dim)
    is_non_core = F.col("core") < 0
    oversized_cells = members.groupBy("cell").agg(
        F.count_if(is_non_core).alias("loose"),
        F.least(
            F.ceil(F.count_if(is_non_core) / index.cell_vectors), F.lit(max_cells)
        ).alias("wanted"),
        F.ceil(F.count("*") / (max_cells * index.sample_per_cell)).alias("parts"),
    )
    oversized_cells = oversized_cells.where(F.col("loose") > index.crowded_vectors)
    if oversized_cells.isEmpty():
        return assignments

    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = to_unit_matrix(sample.sort_by("draw")["embedding"], dim)
        num_subcells = sample["wanted"][0].as_py()
        centroids = spherical_k_means(
            points, num_subcells, index.iterations, min_cosine
        ).tobytes()
        return (
            sample[:1]
            .select(["cell", "parts"])
            .append_column("centroids", [[centroids]])
        )

    def assign_subcells(partition: pa.Table, model: pa.Table) -> pa.Table:
        if not len(partition) or not len(model):
            return partition.select(["node", "core", "cell"])
        centroids = np.frombuffer(model["centroids"][0].as_py()).reshape(-1, dim)
        subcells = _nearest_centroids(
            to_unit_matrix(partition["embedding"], dim), centroids, index.probes
        )
        repeated_rows = partition.select(["node", "core"]).take(
            np.arange(len(partition)).repeat(subcells.shape[1])
        )
        id_offset = (partition["cell"][0].as_py() + 1) * max_cells
        return repeated_rows.append_column("cell", [id_offset + subcells.ravel()])

    members_with_stats = keep(
        salted_join(members, oversized_cells, ["cell"], "left"), scratch
    )
    members_to_split = members_with_stats.where(F.isnotnull("loose")).join(
        hashed_nodes, "node"
    )
    sample_fraction = index.sample_per_cell * F.col("wanted") / F.col("loose")
    samples = members_to_split.where(
        is_non_core & (hash_to_unit_interval(F.col("draw")) < sample_fraction)
    ).groupBy("cell")
    models = keep(
        samples.applyInArrow(fit_centroids, "cell long, parts long, centroids binary"),
        scratch,
    )
    partitions = members_to_split.withColumn("part", F.pmod("draw", "parts")).groupBy(
        "cell", "part"
    )
    replicated_models = models.withColumn(
        "part", F.expr("explode(sequence(0L, parts - 1))")
    )
    reassigned = partitions.cogroup(
        replicated_models.groupBy("cell", "part")
    ).applyInArrow(assign_subcells, members.schema)
    all_members = (
        members_with_stats.where(F.isnull("loose"))
        .select(members.columns)
        .union(reassigned)
    )
    cells_by_node = all_members.groupBy("node", "core").agg(
        F.collect_list("cell").alias("cells")
    )
    return keep(cells_by_node, scratch)


def _normalize_rows(points: np.ndarray) -> np.ndarray:
    """L2-normalize rows, first scaling by a power of two to avoid overflow and underflow."""
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(norms > 0, norms, 1)


def _iter_dot_products(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    batch_size = max(MAX_PRODUCT_ENTRIES // len(centroids), 1)
    for start in range(0, len(points), batch_size):
        yield slice(start, start + batch_size), points[
            start : start + batch_size
        ] @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` nearest centroids for each point, nearest first."""
    nearest = np.zeros((len(points), min(k, len(centroids))), np.int64)
    for rows, cosines in _iter_dot_products(points, centroids):
        for rank in range(nearest.shape[1]):
            nearest[rows, rank] = best = cosines.argmax(axis=1)
            cosines[np.arange(len(best)), best] = -np.inf
    return nearest


def _deduplicate_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to an earlier one is at least ``min_cosine``."""
    is_first = np.ones(len(centroids), bool)
    for rows, cosines in _iter_dot_products(centroids, centroids):
        is_first[rows] = ~np.tril(cosines >= min_cosine, rows.start - 1).any(axis=1)
    return centroids[is_first]
