"""Exact totals within a radius of many sites, without a cross join of sites and points.

Points are indexed in a hierarchical grid of cubes. A sparse cube stores its points; a dense cube
stores its 64 sub-cubes instead, each as a bounding box with totals. A site adds the totals of boxes
fully inside its radius, prunes those fully outside, and descends only into those on the boundary.
Each site therefore joins to a bounded number of rows per cube, regardless of point density.
"""

import itertools
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.aggregates import sum_columns
from kerbline.functions.geo import AXES, chord_metres, cartesian_coordinates
from kerbline.operators.columns import union_batches
from kerbline.operators.ranking import count_by
from kerbline.operators.skew import lookup_join, task_count
from kerbline.schema import POINT_COLUMNS
from kerbline.workspace import checkpoint_dataframe, stage_to_parquet

_CUBE_COLUMNS = tuple(f"cube_{axis}" for axis in AXES)
_SUB_CUBE_COLUMNS = tuple(f"sub_cube_{axis}" for axis in AXES)
# A power of two, so that a sub-cube's bounds are exact in floating point and it has one parent.
_SUBDIVISIONS_PER_AXIS = 4
# A box within this tolerance counts as fully inside, so subdivision ends for coincident points.
_TOLERANCE_METRES = 1e-7


def sum_within_radius(
    sites: DataFrame,
    points: DataFrame,
    measures: Sequence[str],
    radius_metres: float,
    points_per_cube: int = 256,
) -> DataFrame:
    """Sum ``measures`` per site over the points within ``radius_metres`` (great-circle distance).

    Both inputs need valid ``latitude`` and ``longitude`` columns and are read several times; sites
    must be distinct. Sites with no point in range are omitted. ``points_per_cube`` only affects
    performance.
    """
    chord_radius = chord_metres(radius_metres)
    cube_size = 2 * (chord_radius + _TOLERANCE_METRES)
    points = points.withColumns(cartesian_coordinates()).select(*AXES, *measures)
    site_cubes = _explode_candidate_cubes(sites, cube_size)
    partial_sums = []
    while True:
        boxes, points = _build_cube_index(points, measures, cube_size, points_per_cube)
        probe_df = site_cubes.repartition(
            task_count(sites.sparkSession), *POINT_COLUMNS
        )
        matched_df = lookup_join(probe_df, boxes, _CUBE_COLUMNS).filter(
            _min_distance_to_box() <= chord_radius
        )
        is_contained = _max_distance_to_box() <= chord_radius + _TOLERANCE_METRES
        partial_sums.append(
            matched_df.filter(is_contained).select(*POINT_COLUMNS, *measures)
        )
        if points is None:
            break
        boundary_df = matched_df.filter(~is_contained).select(
            *POINT_COLUMNS, *AXES, *_SUB_CUBE_COLUMNS
        )
        site_cubes = stage_to_parquet(
            boundary_df.toDF(*POINT_COLUMNS, *AXES, *_CUBE_COLUMNS)
        )
        if site_cubes.isEmpty():
            break
        cube_size /= _SUBDIVISIONS_PER_AXIS
    return (
        union_batches(partial_sums).groupBy(*POINT_COLUMNS).agg(*sum_columns(*measures))
    )


def _explode_candidate_cubes(sites: DataFrame, cube_size: float) -> DataFrame:
    """Pair each site with the eight cubes around its nearest grid vertex, covering its radius."""
    offsets = F.explode(
        F.lit([list(offset) for offset in itertools.product((-1, 0), repeat=3)])
    )
    exploded_df = sites.withColumns(cartesian_coordinates()).select(
        *POINT_COLUMNS, *AXES, offsets.alias("step")
    )
    cubes = {
        cube: F.floor(F.col(axis) / cube_size + 0.5) + F.col("step")[index]
        for index, (axis, cube) in enumerate(zip(AXES, _CUBE_COLUMNS))
    }
    return exploded_df.withColumns(cubes).drop("step")


def _build_cube_index(
    points: DataFrame, measures: Sequence[str], cube_size: float, points_per_cube: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return each cube's bounding boxes and the points in dense cubes (None if there are none)."""
    indexed_df = points.withColumns(_cube_coordinates(_CUBE_COLUMNS, cube_size))
    point_counts = count_by(indexed_df, *_CUBE_COLUMNS, name="points")
    dense_cubes = checkpoint_dataframe(
        point_counts.filter(F.col("points") > points_per_cube)
    )
    if dense_cubes.isEmpty():
        return _to_bounding_boxes(indexed_df, measures), None
    joined_df = stage_to_parquet(
        lookup_join(indexed_df, dense_cubes, _CUBE_COLUMNS, "left")
    )
    dense_points = joined_df.filter(F.isnotnull("points"))
    sub_cubes = (
        dense_points.withColumns(
            _cube_coordinates(_SUB_CUBE_COLUMNS, cube_size / _SUBDIVISIONS_PER_AXIS)
        )
        .groupBy(*_CUBE_COLUMNS, *_SUB_CUBE_COLUMNS)
        .agg(
            *sum_columns(*measures),
            *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
        )
    )
    point_boxes = _to_bounding_boxes(joined_df.filter(F.isnull("points")), measures)
    return union_batches([sub_cubes, point_boxes]), dense_points.select(
        *AXES, *measures
    )


def _cube_coordinates(names: Sequence[str], cube_size: float) -> dict[str, Column]:
    return {name: F.floor(F.col(axis) / cube_size) for name, axis in zip(names, AXES)}


def _to_bounding_boxes(points: DataFrame, measures: Sequence[str]) -> DataFrame:
    bounds = (
        F.col(axis).alias(f"{prefix}_{axis}")
        for prefix in ("min", "max")
        for axis in AXES
    )
    return points.select(*_CUBE_COLUMNS, *measures, *bounds)


def _min_distance_to_box() -> Column:
    return _euclidean_norm(
        F.greatest(-from_min, -to_max, F.lit(0)) for from_min, to_max in _axis_offsets()
    )


def _max_distance_to_box() -> Column:
    return _euclidean_norm(F.greatest(*offsets) for offsets in _axis_offsets())


def _axis_offsets() -> list[tuple[Column, Column]]:
    """Return the signed offsets (site - box minimum, box maximum - site) for each axis."""
    return [(F.col(a) - F.col(f"min_{a}"), F.col(f"max_{a}") - F.col(a)) for a in AXES]


def _euclidean_norm(offsets: Iterable[Column]) -> Column:
    return F.sqrt(reduce(operator.add, (offset * offset for offset in offsets)))
