"""Spatial reports on collisions with valid coordinates. Grids do not wrap at the antimeridian."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import labels
from kerbline.functions.aggregates import TOTALS, casualty_totals, zero_if_null
from kerbline.functions.geo import CELL_COLUMNS, grid_cell, is_valid_point
from kerbline.operators.components import with_component
from kerbline.operators.radius import sum_within_radius
from kerbline.operators.ranking import mode_per_group, count_by
from kerbline.operators.skew import lookup_join
from kerbline.schema import PERSONS_KILLED, POINT_COLUMNS
from kerbline.workspace import checkpoint_dataframe

# Cell IDs are row-major, with a stride large enough for any 32-bit ``cell_x``.
_ROW_STRIDE = 2**32


def grid_density(collisions: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Compute totals per non-empty cell, plus ``nearby_collisions`` over its 3x3 neighbourhood."""
    cell_totals = (
        _with_grid_cell(collisions, cells_per_degree)
        .groupBy(*CELL_COLUMNS)
        .agg(*casualty_totals())
    )
    offsets = F.lit(
        [list(offset) for offset in itertools.product((-1, 0, 1), repeat=2)]
    )
    dy, dx = F.col("step")[0], F.col("step")[1]
    is_centre_cell = (dy == 0) & (dx == 0)
    return (
        cell_totals.withColumn("step", F.explode(offsets))
        .groupBy(
            (F.col("cell_y") + dy).alias("cell_y"),
            (F.col("cell_x") + dx).alias("cell_x"),
        )
        .agg(
            *(
                F.sum(F.when(is_centre_cell, F.col(name))).alias(name)
                for name in TOTALS
            ),
            F.sum("collisions").alias("nearby_collisions"),
        )
        .filter(F.isnotnull("collisions"))
    )


def borough_backfill(collisions: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Return each collision ID with its borough and provenance from ``with_filled_boroughs``."""
    locations = collisions.select("collision_id", "borough", *POINT_COLUMNS)
    filled = with_filled_boroughs(locations, cells_per_degree)
    basis = F.col("borough_basis").alias("basis")
    return filled.select("collision_id", "borough", basis, "vote_share")


def with_filled_boroughs(
    collisions: DataFrame, cells_per_degree: int = 200
) -> DataFrame:
    """Impute missing boroughs with the most frequently reported borough in the same grid cell.

    ``borough_basis`` is ``reported``, ``inferred`` or ``none``. For inferred rows, ``vote_share``
    is the mode's share of the cell's collisions that report a borough.
    """
    with_cells = collisions.withColumns(grid_cell(cells_per_degree))
    is_reported = labels.is_reported_borough()
    cell_modes = mode_per_group(with_cells.filter(is_reported), CELL_COLUMNS, "borough")
    basis = (
        F.when(is_reported, "reported")
        .when(F.isnotnull("winner"), "inferred")
        .otherwise("none")
    )
    borough = F.when(is_reported, F.col("borough")).otherwise(F.col("winner"))
    provenance_columns = {
        "borough_basis": basis,
        "vote_share": F.when(basis == "inferred", F.col("share")),
    }
    return (
        lookup_join(with_cells, cell_modes, CELL_COLUMNS, "left")
        .withColumns(
            {
                "borough": F.coalesce(borough, F.lit(labels.UNKNOWN_BOROUGH)),
                **provenance_columns,
            }
        )
        .select(*collisions.columns, *provenance_columns)
    )


def fatal_site_surroundings(
    collisions: DataFrame, radius_metres: float = 100.0
) -> DataFrame:
    """Count collisions and casualties within ``radius_metres`` of each fatal collision site."""
    fatal_count = F.count_if(F.col(PERSONS_KILLED) > 0).alias("fatal_collisions")
    by_point = collisions.filter(is_valid_point()).groupBy(*POINT_COLUMNS)
    point_totals = checkpoint_dataframe(by_point.agg(fatal_count, *casualty_totals()))
    fatal_sites = point_totals.filter(F.col("fatal_collisions") > 0).select(
        *POINT_COLUMNS, "fatal_collisions"
    )
    nearby_totals = sum_within_radius(fatal_sites, point_totals, TOTALS, radius_metres)
    return fatal_sites.join(
        nearby_totals.toDF(*POINT_COLUMNS, *(f"nearby_{name}" for name in TOTALS)),
        list(POINT_COLUMNS),
    )


def hotspot_zones(
    collisions: DataFrame, cells_per_degree: int = 500, min_density_ratio: int = 2
) -> DataFrame:
    """Assign each dense grid cell to a zone: a connected component by edge or corner adjacency.

    A cell is dense if its collision count is at least ``min_density_ratio`` times the mean of
    non-empty cells. ``zone_y`` and ``zone_x`` identify a zone by its cell with the lowest ID.
    """
    cell_counts = checkpoint_dataframe(
        count_by(_with_grid_cell(collisions, cells_per_degree), *CELL_COLUMNS)
    )
    num_cells, total_collisions = cell_counts.agg(
        F.count("*"), zero_if_null(F.sum("collisions"))
    ).first()
    min_collisions = -(-min_density_ratio * total_collisions // max(num_cells, 1))
    dense_cells = cell_counts.filter(F.col("collisions") >= min_collisions).withColumn(
        "node", _cell_id()
    )

    offsets = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
    forward_neighbour = F.explode(
        F.array(*(F.col("node") + offset for offset in offsets))
    )
    candidate_edges = dense_cells.select("node", forward_neighbour).toDF(
        "source", "node"
    )
    members = with_component(
        dense_cells, "node", candidate_edges.join(dense_cells, "node", "left_semi")
    )

    zones = members.groupBy("component").agg(
        F.min_by("cell_y", "node").alias("zone_y"),
        F.min_by("cell_x", "node").alias("zone_x"),
        F.count("*").alias("zone_cells"),
        F.sum("collisions").alias("zone_collisions"),
    )
    return lookup_join(members, zones, ["component"]).drop("node", "component")


def _with_grid_cell(collisions: DataFrame, cells_per_degree: int) -> DataFrame:
    return collisions.filter(is_valid_point()).withColumns(grid_cell(cells_per_degree))


def _cell_id() -> Column:
    return F.col("cell_y").cast("bigint") * _ROW_STRIDE + F.col("cell_x")
