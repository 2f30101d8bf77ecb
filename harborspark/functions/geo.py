"""Distances, the port geofence and spatial grids for neighbour search without a cross join."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from harborspark.settings import PortBounds

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def point(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Build a position struct with ``lat`` and ``lon`` in degrees."""
    return F.struct(latitude, longitude).cast("struct<lat: double, lon: double>")


def haversine_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # Clamp to [0, 1]: floating-point error can push the term just outside it and produce NaN.
    half_angle = F.asin(F.sqrt(F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))))
    return F.when(
        (lat_a + lon_a + lat_b + lon_b).isNotNull(), 2 * EARTH_RADIUS_M * half_angle
    )


def distance_m(a: Column, b: Column) -> Column:
    """Return the distance in metres between two :func:`point` structs."""
    return haversine_m(a["lat"], a["lon"], b["lat"], b["lon"])


def distance_m_numpy(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute :func:`distance_m` in NumPy. Arrays hold latitudes in row 0, longitudes in row 1."""
    sin_lat, sin_lon = np.sin(np.radians(b - a) / 2)
    cos_product = np.cos(np.radians(a[0])) * np.cos(np.radians(b[0]))
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.minimum(np.sqrt(sin_lat**2 + cos_product * sin_lon**2), 1))
    )


def is_within_bounds(bounds: PortBounds) -> Column:
    """Check whether a reading's ``latitude`` and ``longitude`` are within ``bounds``, inclusive."""
    return F.col("latitude").between(bounds.south, bounds.north) & F.col(
        "longitude"
    ).between(bounds.west, bounds.east)


def bounding_box(position: Column) -> Column:
    """Aggregate positions into a bounding box: ``south``, ``north``, ``west``, ``east``."""
    return F.struct(
        F.min(position["lat"]).alias("south"),
        F.max(position["lat"]).alias("north"),
        F.min(position["lon"]).alias("west"),
        F.max(position["lon"]).alias("east"),
    )


def nearest_point_in_box(box: Column, position: Column) -> Column:
    """Return the point in ``box`` closest to ``position``, which must be near the box."""
    return F.struct(
        F.least(F.greatest(position["lat"], box["south"]), box["north"]).alias("lat"),
        F.least(F.greatest(position["lon"], box["west"]), box["east"]).alias("lon"),
    )


def gap_m(position: Column, box: Column) -> Column:
    """Return a lower bound on the distance in metres from ``position`` to a nearby ``box``."""
    # Clamping each coordinate independently ignores curvature; the margin compensates for that.
    return distance_m(position, nearest_point_in_box(box, position)) * (1 - 1e-6)


@dataclass(frozen=True)
class Grid:
    """A grid of ``lat_step`` by ``lon_step`` degree cells, keyed by a ``row``, ``col`` struct."""

    lat_step: float
    lon_step: float

    @classmethod
    def at_least(cls, side_m: float, bounds: PortBounds) -> "Grid":
        """Create a grid whose cell sides exceed ``side_m`` everywhere in ``bounds``."""
        step = 1.001 * side_m / METRES_PER_DEGREE
        max_abs_lat = max(abs(bounds.south), abs(bounds.north))
        return cls(step, step / math.cos(math.radians(max_abs_lat)))

    @classmethod
    def at_most(cls, diagonal_m: float, bounds: PortBounds) -> "Grid":
        """Create a grid whose cell diagonals are below ``diagonal_m`` everywhere in ``bounds``."""
        step = 0.999 * diagonal_m / math.sqrt(2) / METRES_PER_DEGREE
        min_abs_lat = max(bounds.south, -bounds.north, 0.0)
        return cls(step, step / math.cos(math.radians(min_abs_lat)))

    def cell(self, position: Column) -> Column:
        """Return the cell that contains ``position``."""
        return F.struct(
            F.floor(position["lat"] / self.lat_step).alias("row"),
            F.floor(position["lon"] / self.lon_step).alias("col"),
        )

    def finer(self, subdivisions: int) -> "Grid":
        """Return a grid with each cell side split into ``subdivisions`` equal parts."""
        return Grid(self.lat_step / subdivisions, self.lon_step / subdivisions)

    def cells_around(self, cell: Column, radius_m: float, bounds: PortBounds) -> Column:
        """Return ``cell`` and its neighbours that may contain a point within ``radius_m`` of it."""
        radius_grid = Grid.at_least(radius_m, bounds)
        row_radius = math.ceil(radius_grid.lat_step / self.lat_step)
        col_radius = math.ceil(radius_grid.lon_step / self.lon_step)
        return F.array(
            *(
                F.struct(
                    (cell["row"] + row_offset).alias("row"),
                    (cell["col"] + col_offset).alias("col"),
                )
                for row_offset in range(-row_radius, row_radius + 1)
                for col_offset in range(-col_radius, col_radius + 1)
            )
        )
