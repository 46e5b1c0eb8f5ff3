"""Repairs for misaligned or missing export values, and checks for incorrect ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import labels
from kerbline.functions.aggregates import zero_if_null
from kerbline.functions.geo import CELL_COLUMNS
from kerbline.functions.parsing import parse_count, parse_export_date
from kerbline.functions.text import tidy
from kerbline.operators.columns import cast_columns
from kerbline.operators.filters import filter_has_id, filter_not_null
from kerbline.operators.ranking import mode_per_group, count_by
from kerbline.operators.skew import conditional_lookup_join, lookup_join
from kerbline.schema import CORNER_COLUMNS, COUNT_COLUMNS, EXPORT_FIELDS, POINT_COLUMNS
from kerbline.workspace import checkpoint_dataframe

# Line breaks occur in the address, so a record's second line starts with the rest of that field.
_SPLIT_FIELD_INDEX = EXPORT_FIELDS.index("off_street_name")


def recover_broken_records(export: DataFrame) -> DataFrame:
    """Recover the id, counts, factors and vehicles of records split in two by a line break.

    When read line by line, such a record yields two rows without an id, which every load drops.
    The second row holds these values shifted nine columns to the left. It is identified by an
    unparseable date, a count in the time column, and nulls in its last nine fields.
    """
    continuation_rows = export.filter(
        F.coalesce(
            *(
                F.col(name).cast("string")
                for name in EXPORT_FIELDS[-_SPLIT_FIELD_INDEX:]
            )
        ).isNull()
        & parse_export_date("crash_date").isNull()
        & parse_count("crash_time").isNotNull()
    )

    def restore_raw_text(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.regexp_replace(text, r"\.0\z", "") if name in POINT_COLUMNS else text

    column_pairs = zip(EXPORT_FIELDS[1:], EXPORT_FIELDS[_SPLIT_FIELD_INDEX + 1 :])
    realigned = continuation_rows.select(
        *(restore_raw_text(source).alias(target) for source, target in column_pairs)
    )
    typed = cast_columns(
        realigned, {"collision_id": "bigint", **dict.fromkeys(COUNT_COLUMNS, "int")}
    )
    return filter_has_id(typed).select(
        "collision_id", *typed.drop("collision_id").columns
    )


def repair_coordinates(collisions: DataFrame) -> DataFrame:
    """Return each collision's id, coordinates from ``with_repaired_points`` and their ``basis``."""
    repaired = with_repaired_points(
        collisions.select("collision_id", *POINT_COLUMNS, *CORNER_COLUMNS)
    )
    return repaired.select(
        "collision_id", *POINT_COLUMNS, F.col("point_basis").alias("basis")
    )


def with_repaired_points(
    collisions: DataFrame, min_density_ratio: int = 10
) -> DataFrame:
    """Fix swapped coordinates and impute unusable ones so that those collisions can be mapped.

    A zero coordinate is treated as missing. ``point_basis`` is the first of these that applies:

    - ``swapped``: swapping latitude and longitude moves the point to a one-degree grid cell with
      at least ``min_density_ratio`` times as many collisions, or from an out-of-range latitude
      to any non-empty cell.
    - ``reported``: the original coordinates are in range.
    - ``corner``: imputed from the most frequent reported point at the same intersection.
    - ``none``: no usable point is available.
    """
    abs_lat, abs_lon = map(F.abs, POINT_COLUMNS)
    is_candidate_point = (
        (abs_lat > 0) & (abs_lat <= 180) & (abs_lon > 0) & (abs_lon <= 180)
    )
    is_valid_point = is_candidate_point & (abs_lat <= 90)
    on_street, cross_street = map(tidy, CORNER_COLUMNS)
    with_join_keys = collisions.withColumns(
        {
            **{
                cell: F.floor(F.when(is_candidate_point, F.col(name)))
                for cell, name in zip(CELL_COLUMNS, POINT_COLUMNS)
            },
            "corner": F.when(
                (on_street != "") & (cross_street != ""),
                F.sort_array(F.array(on_street, cross_street)),
            ),
        }
    )
    cell_counts = checkpoint_dataframe(
        count_by(with_join_keys.filter(is_valid_point), *CELL_COLUMNS)
    )
    cell_pairs = cell_counts.toDF(*reversed(CELL_COLUMNS), "opposite").join(
        cell_counts, list(CELL_COLUMNS), "left"
    )
    swapped_cells = cell_pairs.filter(
        F.col("opposite") >= min_density_ratio * zero_if_null("collisions")
    )
    # The number of one-degree cells is bounded, so this is safe to broadcast at any data volume.
    swap_lookup = F.broadcast(checkpoint_dataframe(swapped_cells.drop("collisions")))
    flagged = with_join_keys.join(swap_lookup, list(CELL_COLUMNS), "left")

    is_swapped = F.isnotnull("opposite") & (abs_lon <= 90)
    reported_point = F.when(is_valid_point & ~is_swapped, F.struct(*POINT_COLUMNS))
    reference_rows = filter_not_null(
        flagged.withColumn("point", reported_point), "point", "corner"
    )
    intersection_points = mode_per_group(reference_rows, ["corner"], "point").select(
        "corner", "winner"
    )
    swapped_point = F.struct(
        *(
            F.col(source).alias(target)
            for source, target in zip(POINT_COLUMNS[::-1], POINT_COLUMNS)
        )
    )
    candidates = {
        "swapped": F.when(is_swapped, swapped_point),
        "reported": reported_point,
        "corner": "winner",
    }
    best_point = F.coalesce(*candidates.values())
    basis_exprs = (
        F.when(F.isnotnull(candidate), basis) for basis, candidate in candidates.items()
    )
    updates = {
        "point_basis": F.coalesce(*basis_exprs, F.lit("none")),
        **{name: best_point[name] for name in POINT_COLUMNS},
    }
    needs_imputation = ~is_swapped & F.isnull(reported_point) & F.isnotnull("corner")
    repaired = conditional_lookup_join(
        flagged, intersection_points, ["corner"], needs_imputation
    ).withColumns(updates)
    return repaired.select(*collisions.columns, "point_basis")


def borough_mismatches(
    collisions: DataFrame, min_share: float = 0.9, min_collisions: int = 20
) -> DataFrame:
    """Find collisions whose borough differs from the dominant borough of their ZIP code.

    Only five-digit ZIP codes where at least ``min_collisions`` collisions have a borough are
    checked. Borough names are normalized before comparison, so case and padding are ignored.
    """
    placeholders = ("", labels.PLACEHOLDER_BOROUGH, labels.UNKNOWN_BOROUGH.upper())
    normalized = collisions.select(
        "collision_id", "zip_code", "borough", tidy("borough").alias("name")
    )
    normalized = normalized.filter(
        labels.is_valid_zip_code() & ~F.col("name").isin(*placeholders)
    )
    dominant_boroughs = mode_per_group(normalized, ["zip_code"], "name").filter(
        (F.col("votes") >= min_collisions) & (F.col("share") >= min_share)
    )
    return (
        lookup_join(normalized, dominant_boroughs, ["zip_code"])
        .filter(F.col("name") != F.col("winner"))
        .withColumnsRenamed({"winner": "expected_borough", "share": "vote_share"})
        .select("collision_id", "zip_code", "borough", "expected_borough", "vote_share")
    )
