"""Learn the zone layout from positions, to impute the zone of readings that lack one.

The map is a tile pyramid in which each level's tiles are twice as wide as those below. A position
is assigned the most frequent training zone of the finest enclosing tile that has enough votes.
Zones can therefore have any shape or be disjoint, and positions without nearby training data fall
back to a coarser tile.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.scaling.hot_keys import salted_join
from harborspark.settings import PortBounds

# The finest tiles are about 50 metres wide and need a minimum vote count to override their parent.
CELLS_PER_DEGREE = 2000
MIN_FINEST_TILE_VOTES = 20


def learn_zone_map(
    training_df: DataFrame, bounds: PortBounds = PortBounds()
) -> DataFrame:
    """Learn each ``tile``'s ``predicted_zone`` by majority vote of readings inside ``bounds``."""
    cell_votes = (
        _with_cell(training_df, bounds)
        .groupBy("cell", "zone")
        .agg(F.count("*").alias("votes"))
    )
    tile_votes = (
        _explode_tiles(cell_votes, bounds)
        .groupBy("tile", "zone")
        .agg(F.sum("votes").alias("votes"))
    )
    tile_zones = tile_votes.groupBy("tile").agg(
        F.min(F.struct(-F.col("votes"), "zone"))["zone"].alias("predicted_zone"),
        F.sum("votes").alias("votes"),
    )
    return tile_zones.where(
        (F.col("tile.level") > 0) | (F.col("votes") >= MIN_FINEST_TILE_VOTES)
    )


def predict_zones(
    readings: DataFrame, zone_map: DataFrame, bounds: PortBounds = PortBounds()
) -> DataFrame:
    """Add ``predicted_zone`` to readings inside ``bounds``. It is null only if the map is empty.

    The lookup runs once per distinct cell, not per reading, so the port's area bounds its cost.
    """
    readings_with_cell = _with_cell(readings, bounds)
    cell_zones = (
        _explode_tiles(readings_with_cell.select("cell").distinct(), bounds)
        .join(zone_map, "tile")
        .groupBy("cell")
        .agg(F.min_by("predicted_zone", "tile.level").alias("predicted_zone"))
    )
    return salted_join(readings_with_cell, cell_zones, ["cell"], "left").drop("cell")


def _with_cell(readings: DataFrame, bounds: PortBounds) -> DataFrame:
    """Add the finest grid ``cell``, indexed from the whole degrees south and west of the port."""
    row, col = (
        F.floor(F.col(coordinate) * CELLS_PER_DEGREE)
        - math.floor(lower_bound) * CELLS_PER_DEGREE
        for coordinate, lower_bound in (
            ("latitude", bounds.south),
            ("longitude", bounds.west),
        )
    )
    return readings.withColumn("cell", F.struct(row.alias("row"), col.alias("col")))


def _explode_tiles(cells: DataFrame, bounds: PortBounds) -> DataFrame:
    """Explode each row into one per ``tile`` containing its cell, up to the port-wide root tile."""
    span_degrees = max(bounds.north - bounds.south, bounds.east - bounds.west) + 1
    max_level = math.ceil(span_degrees * CELLS_PER_DEGREE).bit_length()
    row, col = (
        F.expr(f"shiftright(cell.{axis}, level)").alias(axis) for axis in ("row", "col")
    )
    with_level = cells.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(max_level)))
    )
    return with_level.withColumn("tile", F.struct("level", row, col)).drop("level")
