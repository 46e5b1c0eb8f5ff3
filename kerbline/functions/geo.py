"""Geospatial expressions over the ``latitude`` and ``longitude`` columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0
CELL_COLUMNS = ("cell_y", "cell_x")
AXES = ("x", "y", "z")


def has_coordinates() -> Column:
    """Check that both coordinates are non-null and not the (0, 0) placeholder. Never null."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )


def is_valid_point() -> Column:
    """Check that the collision has coordinates and that both are in range. Never null."""
    in_range = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    return has_coordinates() & in_range


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the ``cell_y`` and ``cell_x`` grid indices, or nulls for an invalid point."""
    is_valid = is_valid_point()
    return {
        cell_col: F.when(
            is_valid, F.floor(F.col(coord_col) * cells_per_degree).try_cast("int")
        )
        for cell_col, coord_col in zip(CELL_COLUMNS, ("latitude", "longitude"))
    }


def cartesian_coordinates() -> dict[str, Column]:
    """Convert the point to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    Distances in these coordinates need no special handling at the poles or the antimeridian.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    axis_distance = F.cos(latitude) * EARTH_RADIUS_METRES
    return {
        "x": axis_distance * F.cos(longitude),
        "y": axis_distance * F.sin(longitude),
        "z": F.sin(latitude) * EARTH_RADIUS_METRES,
    }


def chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))
