"""Group documents by the Jaccard similarity of their word n-gram sets, with no false negatives.

Every edge is found by searching an R-tree of count vectors and verifying the matches (see
``count_tree``). The rest of this module decides which documents are compared in the same tree:

1. Count shingles across the corpus and prune documents with too few shared shingles to match any
   other. The rest are *candidates* (the ``contender`` column) and keep only their shared shingles.
2. Compare candidates that share an anchor, a shingle of typical frequency. This connects nearly all
   near duplicates in linear time, however many there are, but does not guarantee full recall.
3. Two similar sets always share one of their rarest shingles (the prefix filter of Xiao et al.,
   WWW 2008). Compare candidates that share one and are still unconnected, one tile pair at a time.

Shingles and shingle sets are identified by 64-bit hashes.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.llm import blocks
from harborspark.llm.arrays import lengths_to_offsets, run_sums
from harborspark.llm.blocks import (
    messages,
    compress_values,
    compress_keys,
    shard_slices,
    decompress_values,
    unpack_keys,
)
from harborspark.llm.count_tree import find_spanning_edges
from harborspark.llm.expressions import row_identity
from harborspark.llm.linking import assign_tiles, build_tile_tasks, with_components
from harborspark.llm.steps import keep, replicate_documents, with_group_aggregates
from harborspark.llm.words import RaggedArray, Words, build_shingle_sets
from harborspark.scaling.components import connected_components
from harborspark.sources.scratch import ScratchSpace

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75
TILE_SHINGLES = 300_000
# Fixed load per document on top of its shingles. This limits the number of documents per tile.
DOCUMENT_OVERHEAD = 100
ANCHORS = 2
ANCHOR_TILE_DOCUMENTS = 100

COUNTS_SCHEMA = "block long, shard long, keys binary, counts binary"
TOTALS_SCHEMA = "block long, shard long, counts binary"
CANDIDATE_TYPE = pa.struct(
    {
        "shared": pa.binary(),
        "load": pa.int64(),
        "anchors": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "short_prefix": pa.int64(),
        "home": pa.int64(),
        "centrality": pa.int64(),
    }
)
PROFILES_SCHEMA = (
    "identity struct<doc_id: long, hash: long not null>, node long, n_shingles long, "
    "contender struct<shared: binary, load: long, anchors: array<long>, prefix: array<long>, "
    "short_prefix: long, home: long, centrality: long>"
)


def group_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least ``percent``.

    Each document is represented by its set of ``width``-word shingles. Words are split on ASCII
    whitespace, and only A-Z is lowercased. A document with fewer words is a single shingle. A
    document with no words or a null text has no shingles and matches nothing.

    For every row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    group), ``kept`` (whether it has that id) and ``identity``. Duplicate rows get identical results.
    Rows that share only an id are separate documents, and null ids sort last.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    with ScratchSpace(docs.sparkSession) as scratch:
        profiles = keep(_build_profiles(docs, width, percent), scratch)
        candidate_profiles = profiles.where(F.col("contender.load").isNotNull())
        candidates = keep(
            candidate_profiles.select(
                "node", "n_shingles", "contender.*"
            ).dropDuplicates(["node"]),
            scratch,
        )
        anchor_edges = keep(
            _find_anchor_edges(candidates, percent, tile_shingles), scratch
        )
        components = keep(connected_components(anchor_edges, scratch), scratch)
        remaining_edges = _find_remaining_edges(
            candidates, components, percent, tile_shingles, scratch
        )
        if not remaining_edges.isEmpty():
            components = keep(
                connected_components(anchor_edges.union(remaining_edges), scratch),
                scratch,
            )

        sort_key = F.struct(F.isnull("identity.doc_id").alias("is_null"), "identity")
        labeled_rows = with_components(
            profiles.select("identity", "node", "n_shingles"), components
        )
        rows_with_min_id = with_group_aggregates(
            labeled_rows, "component", "identity", first=(F.min, sort_key)
        )
        has_words = F.col("n_shingles") > 0
        representative = F.when(has_words, F.col("first.identity")).otherwise(
            F.col("identity")
        )
        return keep(
            rows_with_min_id.select(
                "identity.doc_id",
                "n_shingles",
                representative["doc_id"].alias("component_id"),
                (representative == F.col("identity")).alias("kept"),
                "identity",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Keep one row, with the smallest id, from each group of :func:`group_near_duplicates`."""
    representatives = (
        group_near_duplicates(docs, width, percent)
        .where("kept")
        .select("identity")
        .distinct()
    )
    return replicate_documents(
        docs, row_identity("text"), representatives.withColumn("copies", F.lit(1))
    )


def _build_profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each row's node id and shingle count, plus candidate data once per node and block."""
    num_blocks = blocks.estimate_block_count(docs)
    docs_with_block = blocks.with_block_id(docs.select("doc_id", "text"), num_blocks)
    by_block = (
        docs_with_block.withColumn("identity", row_identity("text"))
        .drop("doc_id")
        .groupBy("block")
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        keys, counts = blocks.count_keys(
            build_shingle_sets(Words(block["text"]).hashes(), width).values
        )
        block_id = block["block"][0].as_py()
        slices = shard_slices(keys, num_blocks)
        rows = [
            (block_id, shard, compress_keys(keys[part]), compress_values(counts[part]))
            for shard, part in slices
        ]
        return messages(rows, COUNTS_SCHEMA)

    def profile_block(block: pa.Table, shard_totals: pa.Table) -> pa.Table:
        sets = build_shingle_sets(Words(block["text"]).hashes(), width)
        totals = [
            decompress_values(counts, np.int64)
            for counts in shard_totals.sort_by("shard")["counts"]
        ]
        inverse_indices = np.unique(sets.values, return_inverse=True)[1]
        frequencies = RaggedArray(
            np.concatenate([np.zeros(0, np.int64), *totals])[inverse_indices],
            sets.offsets,
        )
        nodes = run_sums(sets.values, sets.offsets).view(np.int64)
        shared_counts = run_sums(frequencies.values > 1, sets.offsets).astype(np.int64)
        is_candidate = (shared_counts > 0) & (
            100 * shared_counts >= percent * sets.lengths
        )
        candidates = [None] * len(sets)
        for row in np.unique(nodes, return_index=True)[1]:
            if is_candidate[row]:
                candidates[row] = _build_candidate(sets[row], frequencies[row], percent)
        columns = [
            block["identity"],
            nodes,
            sets.lengths,
            pa.array(candidates, CANDIDATE_TYPE),
        ]
        return pa.table(columns, ["identity", "node", "n_shingles", "contender"])

    shard_totals = (
        by_block.applyInArrow(count_shingles, COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_sum_document_frequencies, TOTALS_SCHEMA)
    )
    return by_block.cogroup(shard_totals.groupBy("block")).applyInArrow(
        profile_block, PROFILES_SCHEMA
    )


def _sum_document_frequencies(shard: pa.Table) -> pa.Table:
    """Return the corpus-wide document frequency of every shingle that each block sent."""
    keys = [unpack_keys(packed) for packed in shard["keys"]]
    counts = np.concatenate(
        [decompress_values(packed, np.int64) for packed in shard["counts"]]
    )
    inverse_indices = np.unique(np.concatenate(keys), return_inverse=True)[1]
    totals = np.bincount(inverse_indices, counts).astype(np.int64)[inverse_indices]
    totals_by_block = RaggedArray(
        totals, lengths_to_offsets([len(block_keys) for block_keys in keys])
    )
    packed = pa.array(
        [compress_values(totals_by_block[row]) for row in range(len(totals_by_block))],
        pa.binary(),
    )
    return shard.select(["block", "shard"]).append_column("counts", packed)


def _build_candidate(
    shingles: np.ndarray, frequencies: np.ndarray, percent: int
) -> dict:
    """Build a candidate record with a set's shared shingles and its blocking keys.

    Any similar set has a shingle from this set's ``prefix`` in its own prefix. If it is at least as
    large, it has one of the first ``short_prefix``. Shingles unique to this document sort first in
    the prefix and are omitted. ``anchors`` have near-median frequency, so they come from neither
    edits nor boilerplate. ``home`` is the first of the prefix's frequent shingles, which generate
    the most candidate pairs. ``centrality`` is highest for the unedited original in a group of near
    duplicates.
    """
    size, is_shared = len(shingles), frequencies > 1
    shared = shingles[is_shared].view(np.int64)
    frequencies = frequencies[is_shared]
    frequency_order = np.argsort(frequencies, kind="stable")
    min_overlap = math.ceil(Fraction(percent * size, 100))
    min_overlap_with_larger = math.ceil(Fraction(2 * percent * size, 100 + percent))
    prefix = frequency_order[: len(shared) - min_overlap + 1]
    median_frequency = frequencies[frequency_order[len(frequency_order) // 2]]
    is_near_median = (2 * frequencies >= median_frequency) & (
        frequencies <= 2 * median_frequency
    )
    return {
        "shared": shared.tobytes(),
        "load": len(shared) + DOCUMENT_OVERHEAD,
        "anchors": shared[is_near_median][:ANCHORS],
        "prefix": shared[prefix],
        "short_prefix": len(shared) - min_overlap_with_larger + 1,
        "home": shared[
            prefix[np.argmax(2 * frequencies[prefix] > frequencies[prefix[-1]])]
        ],
        "centrality": 2 * np.count_nonzero(is_near_median) - size,
    }


def _find_anchor_edges(
    candidates: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Find edges within small tiles, split differently for each anchor so that the tiles overlap.

    Near duplicates may match only their original, so the most central document is in every tile.
    """
    load = F.greatest("load", F.lit(tile_shingles // ANCHOR_TILE_DOCUMENTS)).alias(
        "load"
    )
    anchor_members = candidates.select(
        "node", F.explode("anchors").alias("group"), load, "centrality"
    )
    tile_assignments = assign_tiles(
        anchor_members, tile_shingles, min_members=2, hub_by="centrality"
    )
    tasks = tile_assignments.select(
        F.col("tile").alias("task"), "node", F.lit(True).alias("is_left")
    )
    return _find_edges(
        tasks, candidates.withColumn("component", F.col("node")), percent
    )


def _find_remaining_edges(
    candidates: DataFrame,
    components: DataFrame,
    percent: int,
    tile_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find edges the anchor pass missed. Large components get dedicated tiles to skip self-joins."""
    labeled_nodes = with_components(
        candidates.select("node", "load", "home"), components
    )
    nodes_with_load = with_group_aggregates(
        labeled_nodes, "component", "node", component_load=(F.sum, "load")
    )
    is_large = F.col("component_load") > tile_shingles / 4
    group = F.when(is_large, F.col("component")).otherwise(F.col("home")).alias("group")
    group_members = nodes_with_load.select("node", group, "load", "component")
    tile_assignments = keep(assign_tiles(group_members, tile_shingles), scratch)
    placed = candidates.join(
        tile_assignments.select("node", "component", "tile"), "node"
    )
    return keep(
        _find_edges(
            build_tile_tasks(tile_assignments, _tile_pairs(placed, scratch)),
            placed,
            percent,
        ),
        scratch,
    )


def _tile_pairs(placed: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the tile pairs in which documents from different components share a prefix shingle."""
    postings = placed.select(
        "tile",
        "component",
        "short_prefix",
        F.posexplode("prefix").alias("place", "shingle"),
    )
    # The owner is the only component with this shingle in this tile, or null if there are several.
    tile_postings = postings.groupBy("shingle", "tile").agg(
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "owner"
        ),
        F.bool_or(F.col("place") < F.col("short_prefix")).alias("is_short"),
    )
    tile_postings = keep(tile_postings, scratch)
    cross_component = (
        tile_postings.groupBy("shingle", "owner")
        .agg(F.count("owner").alias("tiles"), F.bool_or("is_short").alias("is_short"))
        .groupBy("shingle")
        .agg(
            F.max_by("owner", F.struct("tiles", "owner")).alias("main_owner"),
            F.expr("bool_or(is_short) AND (count(*) > 1 OR count(owner) = 0)").alias(
                "is_open"
            ),
        )
        .where("is_open")
    )
    cross_component = keep(tile_postings.join(cross_component, "shingle"), scratch)
    owners_differ = ~F.coalesce(F.col("a.owner") == F.col("b.owner"), F.lit(False))
    non_main_postings = cross_component.where(
        ~F.coalesce(F.col("owner") == F.col("main_owner"), F.lit(False))
    )
    return (
        non_main_postings.alias("a")
        .join(cross_component.alias("b"), "shingle")
        .where(owners_differ & (F.col("a.is_short") | F.col("b.is_short")))
        .selectExpr(
            "least(a.tile, b.tile) AS left", "greatest(a.tile, b.tile) AS right"
        )
        .distinct()
    )


def _find_edges(tasks: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    def find_task_edges(task: pa.Table) -> pa.Table:
        task = task.sort_by("node")
        sets = [
            np.frombuffer(shared, np.uint64) for shared in task["shared"].to_pylist()
        ]
        node_attributes = (
            task[name].to_numpy() for name in ("n_shingles", "component", "is_left")
        )
        pairs = np.array(
            list(find_spanning_edges(sets, *node_attributes, percent)), np.int64
        ).reshape(-1, 2)
        return pa.table(list(task["node"].to_numpy()[pairs.T]), ["a", "b"])

    members = tasks.join(
        candidates.select("node", "n_shingles", "component", "shared"), "node"
    )
    return members.groupBy("task").applyInArrow(find_task_edges, "a long, b long")
