"""Shared similarity join helpers: bounded-size tiles, tile-pair tasks and connected components.

A *node* represents all rows with the same content, so exact duplicates are compared only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.llm.steps import with_group_aggregates
from harborspark.scaling.hot_keys import salted_join


def assign_tiles(
    members: DataFrame, capacity: int, min_members: int = 1, hub_by: str | None = None
) -> DataFrame:
    """Hash-partition each group into tiles with a total ``load`` of about ``capacity``.

    Adds ``tile``, a struct of ``group`` and ``part``, to rows of (``node``, ``group``, ``load``).
    Groups with fewer than ``min_members`` members are dropped. If ``hub_by`` is set, the member
    with the highest value in that column is replicated to every tile of its group.
    """
    aggregates = {"group_load": (F.sum, "load"), "members": (F.sum, F.lit(1))}
    tile_count = F.ceil(F.col("group_load") / capacity)
    part_ids = F.array(F.pmod(F.xxhash64("node", "group"), tile_count))
    if hub_by:
        hub_key = F.struct(hub_by, "node")
        aggregates["hub"] = F.max, hub_key
        part_ids = F.when(
            hub_key == F.col("hub"), F.sequence(F.lit(0), tile_count - 1)
        ).otherwise(part_ids)
    return (
        with_group_aggregates(members, "group", "node", **aggregates)
        .where(F.col("members") >= min_members)
        .withColumn("part", F.explode(part_ids))
        .select(*members.columns, F.struct("group", "part").alias("tile"))
    )


def build_tile_tasks(tiled_members: DataFrame, tile_pairs: DataFrame) -> DataFrame:
    """Expand each tile pair (``left``, ``right``) into a row per member ``node``, with ``is_left``.

    ``task`` identifies the pair. A tile paired with itself has all its members on the left.
    """
    tiles = F.posexplode(F.array_distinct(F.array("left", "right"))).alias(
        "side", "tile"
    )
    task_tiles = tile_pairs.select(F.struct("left", "right").alias("task"), tiles)
    return tiled_members.join(task_tiles, "tile").select(
        "task", "node", (F.col("side") == 0).alias("is_left")
    )


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An unmatched node is its own component."""
    joined = salted_join(df, components, ["node"], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))
