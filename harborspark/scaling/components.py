"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the lowest hash. This shrinks the graph by
a constant factor regardless of its diameter, and the edges of high-degree nodes are partially
aggregated before the shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.scaling.hot_keys import salted_join
from harborspark.sources.scratch import ScratchSpace

UNION_FIND_MAX_EDGES = 100_000


def connected_components(
    edges_df: DataFrame,
    scratch: ScratchSpace,
    union_find_max_edges: int = UNION_FIND_MAX_EDGES,
) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected ``edges_df`` (``a``, ``b``).

    Each component is labelled with an arbitrary member node. Once at most ``union_find_max_edges``
    edges remain, a single task finishes with union-find, avoiding the last few small iterations.
    The result reads from data materialized in ``scratch``.
    """
    edges_df = scratch.keep(edges_df.select("a", "b").distinct())
    leader_dfs = []
    while edges_df.count() > union_find_max_edges:
        endpoints_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), "a", "b"
        )
        leader_dfs.append(
            scratch.keep(_select_leaders(endpoints_df, seed=len(leader_dfs)))
        )
        edges_df = scratch.keep(_contract_edges(endpoints_df, leader_dfs[-1]))

    node_type = edges_df.schema["a"].dataType.simpleString()
    labels_df = edges_df.coalesce(1).mapInArrow(
        _union_find, f"node {node_type}, component {node_type}"
    )
    for leaders_df in reversed(leader_dfs):
        joined_df = salted_join(
            leaders_df,
            labels_df.withColumnRenamed("node", "leader"),
            ["leader"],
            "left",
        )
        labels_df = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels_df


def _select_leaders(endpoints_df: DataFrame, seed: int) -> DataFrame:
    a, b = (
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    return endpoints_df.groupBy("node").agg(F.min(F.least(a, b))["id"].alias("leader"))


def _contract_edges(endpoints_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    relabelled_df = (
        salted_join(endpoints_df, leaders_df, ["node"])
        .groupBy("a", "b")
        .agg(F.min("leader").alias("low"), F.max("leader").alias("high"))
    )
    return (
        relabelled_df.where("low <> high")
        .selectExpr("low AS a", "high AS b")
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    node_type = None
    for batch in batches:
        node_type = batch["a"].type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
    if parent:
        columns = list(parent), [find_root(node) for node in parent]
        yield pa.record_batch(
            [pa.array(ids, node_type) for ids in columns], ["node", "component"]
        )
