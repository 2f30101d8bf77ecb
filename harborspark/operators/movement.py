"""Compute the distance between each reading and its container's previous position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.functions.fields import has_container, round_to_stored_precision
from harborspark.functions.geo import haversine_m
from harborspark.scaling.frames import union_by_name
from harborspark.scaling.hot_keys import MAX_BROADCAST_ROWS, salted_join
from harborspark.scaling.ordered import Ordered, lag
from harborspark.sources.scratch import materialize


def container_displacement(readings: DataFrame, containers: DataFrame) -> DataFrame:
    """Return readings that have a container, with ``prev_lat``, ``prev_lon`` and ``distance_m``.

    The previous position is what the container table holds when the reading arrives: the position
    of the preceding reading by ``seq``, at stored precision, or the one in ``containers`` for the
    first reading. A reading without a position resets it to null. A stored coordinate of 0 means
    the receiver had no GPS fix and yields a null distance.
    """
    # Union each stored position with its container's readings as a row with a null seq, which
    # sorts first. This avoids a join, which a hot container would skew.
    initial_positions = containers.select(
        "container_id",
        F.col("current_lat").alias("_lat"),
        F.col("current_lon").alias("_lon"),
    ).where(F.isnotnull("_lat") | F.isnotnull("_lon"))
    container_readings = readings.where(has_container()).withColumns(
        {
            "_lat": round_to_stored_precision("latitude"),
            "_lon": round_to_stored_precision("longitude"),
        }
    )
    prev_lat = F.col("prev_lat").cast("double")
    prev_lon = F.col("prev_lon").cast("double")
    distance = haversine_m(prev_lat, prev_lon, F.col("latitude"), F.col("longitude"))
    with_distance = Ordered.by(
        union_by_name([container_readings, initial_positions]),
        ["container_id"],
        ["seq"],
    ).with_columns(
        prev_lat=lag("_lat"),
        prev_lon=lag("_lon"),
        distance_m=F.when((prev_lat != 0) & (prev_lon != 0), distance),
    )
    return with_distance.rows.where(F.isnotnull("seq")).drop("_lat", "_lon")


def with_displacement(readings: DataFrame, containers: DataFrame) -> DataFrame:
    """Add displacement columns to all readings. Those without a container bypass the shuffle."""
    return union_by_name(
        [container_displacement(readings, containers), readings.where(~has_container())]
    )


def filter_with_predecessors(readings: DataFrame, predicate: Column) -> DataFrame:
    """Return readings matching ``predicate``, plus those needed to compute their displacement.

    For each container, this keeps every reading from its first match with a position onwards, plus
    the one just before. Earlier history is reduced to that single row: map-side if there are few
    enough containers to broadcast, otherwise after shuffling four narrow columns.
    """
    has_position = has_container() & F.isnotnull("latitude") & F.isnotnull("longitude")
    first_matches = readings.where(predicate & has_position).groupBy("container_id")
    first_matches = materialize(first_matches.agg(F.min("seq").alias("first_wanted")))
    non_matching = readings.where(~predicate & has_container())
    non_matching = non_matching.select("container_id", "seq", "latitude", "longitude")
    if first_matches.count() <= MAX_BROADCAST_ROWS:
        non_matching = non_matching.join(F.broadcast(first_matches), "container_id")
    else:
        non_matching = salted_join(non_matching, first_matches, ["container_id"])
    group_key = F.when(F.col("seq") > F.col("first_wanted"), F.col("seq"))
    predecessors = non_matching.groupBy(
        "container_id", group_key.alias("own_group")
    ).agg(
        *(
            F.max_by(name, "seq").alias(name)
            for name in ("seq", "latitude", "longitude")
        )
    )
    return union_by_name([readings.where(predicate), predecessors.drop("own_group")])
