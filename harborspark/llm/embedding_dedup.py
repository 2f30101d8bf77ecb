"""Deduplicate embeddings by cosine similarity, keeping one per group (Abbas et al., 2023).

Spherical k-means partitions the vectors into cells. Each vector is assigned to several nearby cells
so that similar pairs across a boundary are still compared, and each cell is compared in tiles of
bounded size. Every edge is verified in double precision. An edge is missed only if the two vectors
have no cell in common.

Identical vectors are compared once. Vectors within half the threshold angle of a centroid are all
similar to each other, so the edges within such a *core* are counted without pairwise comparison.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.llm.cells import (
    CellIndex,
    to_padded_matrix,
    assign_cells,
    to_unit_matrix,
)
from harborspark.llm.linking import assign_tiles, build_tile_tasks, with_components
from harborspark.llm.steps import keep, with_group_aggregates
from harborspark.scaling.components import connected_components
from harborspark.scaling.hot_keys import salted_join
from harborspark.sources.scratch import ScratchSpace

MIN_COSINE = 0.95


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: CellIndex = CellIndex(),
) -> DataFrame:
    """Group rows (``vec_id``, ``embedding``) connected by a cosine of at least ``min_cosine``.

    For every row, returns ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its group) and ``kept`` (whether it has that id). Vectors
    that are null, empty or zero, or contain a null or non-finite value, have no links, and vectors
    of different dimensions are never linked. Duplicate rows are linked to each other. A null id is
    used as ``component_id`` only if the group has no non-null id.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    digest = F.struct(
        F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")
    )
    valid_rows = embeddings.where(is_valid).select(
        "vec_id", "embedding", digest.alias("digest")
    )

    with ScratchSpace(embeddings.sparkSession) as scratch:
        nodes = valid_rows.groupBy("digest").agg(
            F.min("vec_id").alias("first"),
            F.count("*").alias("rows"),
            F.first(vector).alias("embedding"),
        )
        nodes = keep(nodes.withColumn("node", F.monotonically_increasing_id()), scratch)
        cells = assign_cells(nodes, min_cosine, index, scratch)
        assigned_nodes = keep(
            nodes.select("node", "rows", "embedding").join(cells, "node"), scratch
        )
        tile_edges = _compare_tiles(
            assigned_nodes, min_cosine, index.tile_vectors, scratch
        )
        edges = keep(tile_edges.union(_link_core_members(assigned_nodes)), scratch)

        components = connected_components(
            edges.selectExpr("node AS a", "leader AS b"), scratch
        )
        labeled_nodes = with_components(
            nodes.drop("embedding"), keep(components, scratch)
        )
        nodes_with_min_id = with_group_aggregates(
            labeled_nodes, "component", "node", least=(F.min, "first")
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = nodes_with_min_id.join(link_counts, "node", "left")
        valid_results = salted_join(
            valid_rows.drop("embedding"), node_stats, ["digest"]
        ).select("vec_id", F.coalesce("links", F.lit(0)) + F.col("rows") - 1, "least")
        invalid_results = embeddings.where(~is_valid).select(
            "vec_id", F.lit(0).cast("long"), "vec_id"
        )
        groups = valid_results.union(invalid_results).toDF(
            "vec_id", "n_links", "component_id"
        )
        return keep(
            groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        )


def _link_core_members(assigned_nodes: DataFrame) -> DataFrame:
    """Count the links within each core and connect its members to one synthetic node."""
    members = assigned_nodes.where("core >= 0").select("node", "rows", "core")
    members_with_totals = with_group_aggregates(
        members, "core", "node", total=(F.sum, "rows")
    )
    return members_with_totals.selectExpr(
        "node", "total - rows AS links", "-1 - core AS leader"
    )


def _compare_tiles(
    assigned_nodes: DataFrame,
    min_cosine: float,
    tile_vectors: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each linked ``node``, its ``links`` count and its root (``leader``) per tile pair."""
    group = F.struct("cell", F.size("embedding").alias("width"), "core").alias("group")
    members = assigned_nodes.withColumn("cell", F.explode("cells")).select(
        "node", group
    )
    tile_assignments = keep(
        assign_tiles(members.withColumn("load", F.lit(1)), tile_vectors), scratch
    )
    tiles = tile_assignments.select("tile").distinct().select("tile", "tile.group.*")
    tile_pairs = (
        tiles.alias("a")
        .join(tiles.alias("b"), ["cell", "width"])
        .where("a.tile <= b.tile AND (a.core < 0 OR a.core <> b.core)")
        .selectExpr("a.tile AS left", "b.tile AS right")
    )

    def compare_tile_pair(task: pa.Table) -> pa.Table:
        group = task["task"][0]["left"]["group"].as_py()
        points = to_unit_matrix(task["embedding"], group["width"])
        cells = to_padded_matrix(task["cells"], None, padding=group["cell"])
        ids, row_counts, is_left = (
            task[name].to_numpy() for name in ("node", "rows", "is_left")
        )
        left = np.flatnonzero(is_left)
        right = left if is_left.all() else np.flatnonzero(~is_left)
        is_similar = points[left] @ points[right].T >= min_cosine
        src, dst = np.nonzero(np.triu(is_similar, 1) if right is left else is_similar)
        src, dst = _filter_pairs_by_first_shared_cell(
            group["cell"], cells, left[src], right[dst]
        )
        link_counts = np.bincount(src, row_counts[dst], len(ids)) + np.bincount(
            dst, row_counts[src], len(ids)
        )
        columns = (
            ids,
            link_counts.astype(np.int64),
            ids[_find_component_roots(len(ids), src, dst)],
        )
        return pa.table(
            [column[link_counts > 0] for column in columns], ["node", "links", "leader"]
        )

    tasks = (
        build_tile_tasks(tile_assignments, tile_pairs)
        .join(assigned_nodes, "node")
        .groupBy("task")
    )
    return tasks.applyInArrow(compare_tile_pair, "node long, links long, leader long")


def _filter_pairs_by_first_shared_cell(
    cell: int, cells: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs that share no cell id below ``cell``, so each pair is counted in only one cell."""
    shares_earlier_cell = np.zeros(len(src), bool)
    for src_probe in np.where(cells < cell, cells, -1).T:
        earlier_cells = src_probe[src]
        for dst_probe in cells.T:
            shares_earlier_cell |= earlier_cells == dst_probe[dst]
    return src[~shares_earlier_cell], dst[~shares_earlier_cell]


def _find_component_roots(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest vertex in each vertex's component, using hooking and pointer jumping."""
    parents = np.arange(num_vertices)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return parents
