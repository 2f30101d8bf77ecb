"""Assign documents to shards via a weighted tree of regions and racks, using Spark built-ins.

At each level, every child gets an exponentially distributed score from a hash of the document ID
and the child's name, scaled by its weight. The child with the lowest score is selected (CRUSH straw
buckets, Weil et al., SC 2006). A child's score is independent of its siblings, so when weights
change, documents move only into or out of the affected subtrees.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.llm.expressions import hash_to_unit_interval
from harborspark.llm.steps import with_row_number_by_hash

Path = tuple[str | int, ...]
LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A leaf node that receives documents in proportion to its weight, and none at weight 0."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy in which a node's weight is the sum of its children's weights.

    ``pinned`` overrides the weight of a ``(region,)`` or ``(region, rack)``. Adding a shard to a
    new region or a pinned rack moves documents only to that shard. Adding one elsewhere also
    increases the weight of its region and rack, so some documents move to their existing shards.
    """

    shards: Sequence[Shard]
    pinned: Mapping[Path, float] = field(default_factory=dict)

    def __post_init__(self):
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must differ")
        if not any(shard.weight > 0 for shard in self.shards):
            raise ValueError("at least one shard needs a positive weight")
        if any(s.weight < 0 for s in self.shards) or any(
            w <= 0 for w in self.pinned.values()
        ):
            raise ValueError("weights cannot be negative, nor pinned ones zero")

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, filling racks and regions in order."""
        rack_ids = (shard_id // shards_per_rack for shard_id in range(num_shards))
        return cls(
            [
                Shard(n, f"region-{r // racks_per_region}", f"rack-{r}")
                for n, r in enumerate(rack_ids)
            ]
        )

    def shard_of(self, doc_id: Column) -> Column:
        """Return the shard number assigned to ``doc_id``."""
        shard_key = doc_id.cast("long")

        def score_child(child: Column) -> Column:
            score = (
                -F.log(hash_to_unit_interval(F.xxhash64(shard_key, child["name"])))
                / child["weight"]
            )
            return F.struct(score.alias("straw"), child["number"].alias("number"))

        node = F.lit(0)
        for level in self._levels():
            children = F.from_json(
                F.lit(json.dumps(level)),
                "array<array<struct<name: string, weight: double, number: int>>>",
            )
            node = F.array_min(F.transform(children[node], score_child))["number"]
        return node

    def _levels(self) -> list[list[list[dict]]]:
        """Return the nodes of each level, from the top down, grouped by parent."""
        nodes = {
            (s.region, s.rack, s.number): (s.number, s.weight)
            for s in self.shards
            if s.weight
        }
        levels = []
        for _ in LEVELS:
            children_by_parent = defaultdict(list)
            for path, (number, weight) in sorted(nodes.items()):
                child = {"name": json.dumps(path), "weight": weight, "number": number}
                children_by_parent[path[:-1]].append(child)
            levels.insert(0, list(children_by_parent.values()))
            nodes = {
                path: (
                    number,
                    self.pinned.get(path, sum(child["weight"] for child in children)),
                )
                for number, (path, children) in enumerate(children_by_parent.items())
            }
        return levels


def assign_shards(docs: DataFrame, tree: ShardTree, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's position within its shard.

    The shard depends only on ``doc_id`` and the tree. Slots are contiguous from 0, in a
    pseudorandom order determined by ``seed``, and are computed without sending a whole shard to one
    task. Rows with the same ID, including a null ID, share a shard and get consecutive slots.
    """
    shard_key = F.col("doc_id").cast("long")
    sharded_df = docs.withColumn("shard", tree.shard_of(shard_key))
    row_hash = F.xxhash64(F.to_json(F.struct(sharded_df["*"])))
    return with_row_number_by_hash(
        sharded_df,
        "slot",
        F.col("shard"),
        F.xxhash64(shard_key, F.lit(seed)),
        [row_hash],
    )


def write_shards(
    docs: DataFrame, tree: ShardTree, output_path: str, seed: int = 0
) -> None:
    """Write ``docs`` to a new Parquet dataset partitioned by shard, one file per slot range."""
    sharded_df = assign_shards(docs, tree, seed).orderBy("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(output_path)
