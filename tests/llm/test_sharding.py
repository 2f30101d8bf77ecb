from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from harborspark.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from harborspark.session import configured
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns

NUM_KEYS = 40_000
SHARD_TREE = ShardTree.regular(16)


def collect_shard_assignments(spark, *trees):
    keys_df = spark.range(NUM_KEYS)
    return keys_df.select(*(tree.shard_of(keys_df.id) for tree in trees)).collect()


def test_keys_are_distributed_in_proportion_to_shard_weights(spark):
    shards = [
        Shard(0, "n", "a", 1),
        Shard(1, "n", "a", 4),
        Shard(2, "n", "b", 2),
        Shard(7, "s", "a", 3),
    ]
    counts = Counter(
        shard
        for (shard,) in collect_shard_assignments(
            spark, ShardTree([*shards, Shard(9, "w", "a", 0)])
        )
    )
    fractions = {shard: count / NUM_KEYS for shard, count in counts.items()}
    assert fractions == pytest.approx({0: 0.1, 1: 0.4, 2: 0.2, 7: 0.3}, abs=0.01)


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    destinations = [
        new
        for old, new in collect_shard_assignments(
            spark, SHARD_TREE, ShardTree.regular(17)
        )
        if new != old
    ]
    assert set(destinations) == {16}
    assert len(destinations) / NUM_KEYS == pytest.approx(1 / 17, abs=0.005)


def test_adding_shard_to_pinned_rack_moves_keys_only_within_that_rack(spark):
    expanded_tree = ShardTree(
        [*SHARD_TREE.shards, Shard(16, "region-0", "rack-1")],
        {("region-0", "rack-1"): 4},
    )
    moves = {
        (old, new)
        for old, new in collect_shard_assignments(spark, SHARD_TREE, expanded_tree)
        if new != old
    }
    assert moves == {(4, 16), (5, 16), (6, 16), (7, 16)}


def test_increasing_shard_weight_moves_no_keys_between_unchanged_subtrees(spark):
    reweighted_tree = ShardTree(
        [replace(SHARD_TREE.shards[0], weight=3), *SHARD_TREE.shards[1:]]
    )
    moves = {
        (old, new)
        for old, new in collect_shard_assignments(spark, SHARD_TREE, reweighted_tree)
        if new != old
    }
    assert moves and all(
        new < 8 <= old or new < 4 <= old or new == 0 for old, new in moves
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *((n, "text") for n in range(100, 2000))])
    )
    assignments = assign_shards(docs, SHARD_TREE).collect()
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc[row.doc_id].add(row.shard)
    assert len(slots_by_shard) == 16 and all(
        sorted(s) == list(range(len(s))) for s in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc.values())
    assert {(row.place, row.before, row["count"]) for row in assignments} == {
        ("mine",) * 3
    }
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert Counter(
            assign_shards(docs.repartition(5), SHARD_TREE).collect()
        ) == Counter(assignments)


def test_written_shards_round_trip(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    write_shards(docs, SHARD_TREE, str(tmp_path / "shards"))
    loaded_df = spark.read.parquet(str(tmp_path / "shards")).select(docs.columns)
    assert Counter(loaded_df.collect()) == Counter(docs.collect())
    assert assign_shards(documents(spark, []), SHARD_TREE).collect() == []


@pytest.mark.parametrize(
    "shards", [[], [Shard(1, "n", "a", 0)], [Shard(1, "n", "a"), Shard(1, "s", "a")]]
)
def test_invalid_shard_tree_raises_value_error(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
