"""Connected components of sensors and containers linked by readings, and of adjacent containers."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.functions.fields import has_container, null_if_empty
from harborspark.functions.geo import (
    Grid,
    bounding_box,
    distance_m,
    gap_m,
    is_within_bounds,
    nearest_point_in_box,
    point,
)
from harborspark.functions.logic import any_of
from harborspark.operators.rules import high_temperature
from harborspark.scaling.components import connected_components
from harborspark.scaling.hot_keys import SaltedFrame, salted_join
from harborspark.settings import Limits, PortBounds
from harborspark.sources.scratch import ScratchSpace, materialize
from harborspark.vocabulary import EVENT_ORDER

NEIGHBOUR_OFFSETS = [
    (north, east) for north, east in product((-1, 0, 1), repeat=2) if north or east
]


def sensor_container_groups(readings: DataFrame) -> DataFrame:
    """Assign each sensor and container to its connected component, using readings as edges.

    A component is all the state that one faulty device can affect, so it is the scope of a replay.
    """
    sensor_node = F.concat(F.lit("s"), "sensor_id")
    container_node = F.concat(F.lit("c"), null_if_empty("container_id"))
    edges = readings.select(
        sensor_node.alias("a"), F.coalesce(container_node, sensor_node).alias("b")
    )
    with ScratchSpace(readings.sparkSession) as scratch:
        nodes = materialize(connected_components(edges, scratch))

    is_sensor = F.col("node").startswith("s")
    node_id = F.substr("node", F.lit(2))
    groups = nodes.groupBy("component").agg(
        F.min(F.when(is_sensor, node_id)).alias("group_id"),
        F.count_if(is_sensor).alias("group_sensors"),
        F.count_if(~is_sensor).alias("group_containers"),
    )
    return salted_join(nodes, groups, ["component"]).select(
        F.when(is_sensor, "sensor").otherwise("container").alias("node_kind"),
        node_id.alias("node_id"),
        *groups.columns[1:],
    )


def container_stacks(
    readings: DataFrame, touch_m: float = 15.0, limits: Limits = Limits()
) -> DataFrame:
    """Cluster containers into stacks by transitively linking latest positions within ``touch_m``.

    Grid cells are small enough that all containers in a cell are within ``touch_m`` of each other.
    The graph's nodes are therefore cells, not containers, so the port's area bounds their number.
    """
    cell = Grid.at_most(touch_m, limits.bounds).cell(F.col("position"))
    latest_fix = F.max(
        F.when(
            is_within_bounds(limits.bounds), F.struct(*EVENT_ORDER, point().alias("at"))
        )
    )
    latest_positions = (
        readings.where(has_container())
        .groupBy("container_id")
        .agg(
            latest_fix["at"].alias("position"),
            F.bool_or(any_of([high_temperature(limits).fires])).alias("overheated"),
        )
        .where(F.isnotnull("position"))
    )
    with ScratchSpace(readings.sparkSession) as scratch:
        binned_containers = scratch.keep(
            latest_positions.withColumns({"cell": cell, "node": _encode_cell_id(cell)})
        )
        containers_by_cell = SaltedFrame(binned_containers, ["node"])
        cell_pairs = scratch.keep(
            _neighbouring_cells(binned_containers, touch_m, limits.bounds)
        )
        edges = _build_cell_edges(cell_pairs, containers_by_cell, touch_m, scratch)
        members = materialize(
            containers_by_cell.join(
                connected_components(edges, scratch), "left"
            ).select(
                "container_id",
                "overheated",
                F.coalesce("component", "node").alias("stack"),
            )
        )

    stacks = members.groupBy("stack").agg(
        F.min("container_id").alias("stack_id"),
        F.count("*").alias("stack_size"),
        F.count_if("overheated").alias("overheated_in_stack"),
    )
    return salted_join(members, stacks, ["stack"]).drop("stack", "overheated")


def _encode_cell_id(cell: Column) -> Column:
    return F.shiftleft(cell["row"], 32) + cell["col"]


def _neighbouring_cells(
    placed: DataFrame, touch_m: float, bounds: PortBounds
) -> DataFrame:
    """Return the cell pairs whose bounding boxes are within ``touch_m`` of each other.

    ``proven`` is true if an outermost container of one cell, taken in eight directions, is within
    ``touch_m`` of an outermost container of the other.
    """
    position = F.col("position")
    extreme_points = [
        F.max_by(position, north * position["lat"] + east * position["lon"])
        for north, east in NEIGHBOUR_OFFSETS
    ]
    cells = placed.groupBy("node", "cell").agg(
        bounding_box(position).alias("box"),
        F.array_distinct(F.array(*extreme_points)).alias("rim"),
    )
    nearby_cells = Grid.at_most(touch_m, bounds).cells_around(
        F.col("cell"), touch_m, bounds
    )
    summary = F.struct("node", "box", "rim")
    exploded_cells = cells.select(
        F.explode(nearby_cells).alias("cell"), summary.alias("a")
    )
    forward_neighbours = exploded_cells.where(
        F.col("a.node") < _encode_cell_id(F.col("cell"))
    )
    # Force a sort-merge join: Spark estimates one exploded row per cell and would broadcast them.
    pairs = forward_neighbours.join(
        cells.select("cell", summary.alias("b")).hint("merge"), "cell"
    )
    nearest_point = nearest_point_in_box(
        F.col("a.box"), point("b.box.south", "b.box.west")
    )
    is_confirmed = F.exists(
        "a.rim", lambda p: F.exists("b.rim", lambda q: distance_m(p, q) <= touch_m)
    )
    candidate_pairs = pairs.where(gap_m(nearest_point, F.col("b.box")) <= touch_m)
    return candidate_pairs.select("a", "b", is_confirmed.alias("proven"))


def _build_cell_edges(
    cell_pairs: DataFrame,
    containers_by_cell: SaltedFrame,
    touch_m: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return cell edges: the ``proven`` pairs, plus those verified by pairwise distance checks."""
    edge = F.struct(F.col("a.node").alias("a"), F.col("b.node").alias("b")).alias(
        "edge"
    )
    confirmed_edges = cell_pairs.where("proven").select(edge)
    unconfirmed_pairs = cell_pairs.where("NOT proven")
    if unconfirmed_pairs.isEmpty():
        return confirmed_edges.select("edge.*")

    def get_candidate_positions(side: str, other_side: str) -> DataFrame:
        target_boxes = unconfirmed_pairs.select(
            f"{side}.node", f"{other_side}.box", edge
        )
        nearby_containers = containers_by_cell.join(target_boxes).where(
            gap_m(F.col("position"), F.col("box")) <= touch_m
        )
        return nearby_containers.select(
            "edge", F.col("position").alias(side)
        ).distinct()

    position_pairs = salted_join(
        scratch.keep(get_candidate_positions("a", "b")),
        get_candidate_positions("b", "a"),
        ["edge"],
    )
    additional_edges = position_pairs.where(
        distance_m(F.col("a"), F.col("b")) <= touch_m
    ).select("edge")
    return confirmed_edges.union(additional_edges).select("edge.*")
