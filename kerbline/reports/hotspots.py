"""Collision hotspot rankings by point, borough, intersection and street."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.aggregates import TOTALS, casualty_totals, sum_columns
from kerbline.functions.geo import has_coordinates
from kerbline.functions.labels import PLACEHOLDER_BOROUGH, any_positive
from kerbline.functions.text import tidy
from kerbline.operators.columns import with_pushdown_barrier, union_batches
from kerbline.operators.filters import (
    filter_valid_date,
    filter_valid_borough,
    filter_geolocated,
    filter_not_null,
)
from kerbline.operators.ordered import group_sum, build_ordered_groups, sum_before
from kerbline.operators.ranking import count_by, with_rank, top_k, top_k_per_group
from kerbline.schema import (
    CORNER_COLUMNS,
    PERSONS_INJURED,
    PERSONS_KILLED,
    POINT_COLUMNS,
)
from kerbline.workspace import checkpoint_dataframe

_INTERSECTION_COLUMNS = ("street_a", "street_b")


def top_points(
    collisions: DataFrame, k: int = 10, drop_origin: bool = True
) -> DataFrame:
    """Return the top ``k`` points by collision count, excluding the (0, 0) placeholder by default."""
    geolocated = (
        filter_geolocated(collisions)
        if drop_origin
        else filter_not_null(collisions, *POINT_COLUMNS)
    )
    return top_k(count_by(geolocated, *POINT_COLUMNS), "collisions", POINT_COLUMNS, k)


def borough_counts(collisions: DataFrame, valid_only: bool = True) -> DataFrame:
    """Rank boroughs by collision count, excluding null and the misplaced value ``0`` by default."""
    counts = count_by(
        filter_valid_borough(collisions) if valid_only else collisions, "borough"
    )
    return with_rank(counts, "collisions", ["borough"])


def top_corners(collisions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` raw (on-street, cross street) name pairs by collision count."""
    return top_k(
        count_by(filter_not_null(collisions, *CORNER_COLUMNS), *CORNER_COLUMNS),
        "collisions",
        CORNER_COLUMNS,
        k,
    )


def top_streets(collisions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` raw on-street names by collision count."""
    counts = count_by(filter_not_null(collisions, "on_street_name"), "on_street_name")
    return top_k(counts, "collisions", ["on_street_name"], k)


def hotspot_report(collisions: DataFrame, k: int = 10) -> DataFrame:
    """Combine the point, borough, intersection and street rankings as sections of one table.

    The ``_raw`` sections keep placeholder values. Each pair of sections shares one aggregation,
    so no column is scanned twice.
    """
    points = count_by(filter_not_null(collisions, *POINT_COLUMNS), *POINT_COLUMNS)
    # Keep one extra row in case the (0, 0) placeholder is in the top k.
    points = points.orderBy(F.desc("collisions"), *POINT_COLUMNS).limit(k + 1)
    points = _explode_sections(points, points_raw=F.lit(True), points=has_coordinates())

    is_valid_borough = F.col("borough") != PLACEHOLDER_BOROUGH
    boroughs = count_by(collisions, "borough")
    boroughs = _explode_sections(
        boroughs, boroughs_raw=F.lit(True), boroughs=is_valid_borough
    )
    rank_window = Window.partitionBy("section").orderBy(F.desc("collisions"), "borough")

    on_street, cross_street = CORNER_COLUMNS
    pair_counts = count_by(
        filter_not_null(collisions, on_street), on_street, cross_street
    )
    streets = (
        _explode_sections(
            pair_counts, intersections=F.isnotnull(cross_street), streets=F.lit(True)
        )
        .groupBy(
            "section",
            on_street,
            F.when(F.col("section") != "streets", F.col(cross_street)).alias(
                cross_street
            ),
        )
        .agg(*sum_columns("collisions"))
    )
    report = union_batches(
        [
            top_k_per_group(points, ["section"], "collisions", POINT_COLUMNS, k),
            boroughs.withColumn("rank", F.row_number().over(rank_window)),
            top_k_per_group(streets, ["section"], "collisions", CORNER_COLUMNS, k),
        ]
    )
    return report.select(
        "section",
        "rank",
        F.coalesce("borough", "on_street_name").alias("name"),
        F.col("cross_street_name").alias("cross_name"),
        *POINT_COLUMNS,
        "collisions",
    )


def _explode_sections(counts: DataFrame, **conditions: Column) -> DataFrame:
    """Emit each row once for every ``section`` whose condition it meets."""
    sections = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return counts.withColumn("section", F.explode(F.array_compact(sections)))


def intersection_ranking(collisions: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` intersections by collision count, ignoring name case, padding and order.

    ``spellings`` is the number of raw street name pairs merged into each intersection.
    """
    raw_totals = (
        filter_not_null(collisions, *CORNER_COLUMNS)
        .groupBy(*CORNER_COLUMNS)
        .agg(*casualty_totals())
    )
    totals = (
        _normalize_intersections(raw_totals)
        .groupBy(*_INTERSECTION_COLUMNS)
        .agg(*sum_columns(*TOTALS), F.count("*").alias("spellings"))
    )
    return top_k(totals, "collisions", _INTERSECTION_COLUMNS, k).select(
        *_INTERSECTION_COLUMNS, "rank", "collisions", "injured", "killed", "spellings"
    )


def intersection_excess_harm(
    collisions: DataFrame, k: int = 100, prior_collisions: int = 25
) -> DataFrame:
    """Return the top ``k`` intersections by casualty collisions in excess of the baseline rate.

    This highlights severity, whereas ranking by volume finds busy intersections. Each
    ``harm_rate`` is smoothed towards the rate across all intersections with a pseudo-count of
    ``prior_collisions``, so low-volume intersections do not rank highly by chance.
    """
    has_casualties = any_positive([PERSONS_INJURED, PERSONS_KILLED])
    grouped = filter_not_null(collisions, *CORNER_COLUMNS).groupBy(*CORNER_COLUMNS)
    raw_counts = grouped.agg(
        F.count("*").alias("collisions"), F.count_if(has_casualties).alias("harmful")
    )
    totals = checkpoint_dataframe(
        _normalize_intersections(raw_counts)
        .groupBy(*_INTERSECTION_COLUMNS)
        .agg(*sum_columns("collisions", "harmful"))
    )
    baseline_rate = F.col("usual")
    smoothed_rate = (F.col("harmful") + prior_collisions * baseline_rate) / (
        F.col("collisions") + prior_collisions
    )
    scored = (
        totals.withColumn(
            "usual", totals.agg(F.sum("harmful") / F.sum("collisions")).scalar()
        )
        .withColumns(
            {
                "harm_rate": smoothed_rate,
                "excess": (smoothed_rate - baseline_rate) * F.col("collisions"),
            }
        )
        .drop("usual")
    )
    return top_k(scored.filter(F.col("excess") > 0), "excess", _INTERSECTION_COLUMNS, k)


def persistent_hotspots(collisions: DataFrame, k: int = 10) -> DataFrame:
    """Return intersections in any year's top ``k``, with their years listed and longest streak."""
    intersection_collisions = filter_valid_date(
        filter_not_null(collisions, *CORNER_COLUMNS)
    )
    raw_counts = count_by(
        intersection_collisions, F.year("crash_date").alias("year"), *CORNER_COLUMNS
    )
    yearly_counts = (
        _normalize_intersections(raw_counts)
        .groupBy("year", *_INTERSECTION_COLUMNS)
        .agg(*sum_columns("collisions"))
    )
    yearly_top_k = top_k_per_group(
        yearly_counts, ["year"], "collisions", _INTERSECTION_COLUMNS, k
    )
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    streak_id = F.col("year") - F.row_number().over(
        Window.partitionBy(*_INTERSECTION_COLUMNS).orderBy("year")
    )
    streak_years = F.count("*").over(
        Window.partitionBy(*_INTERSECTION_COLUMNS, "streak")
    )
    return (
        yearly_top_k.withColumn("streak", streak_id)
        .withColumn("streak_years", streak_years)
        .groupBy(*_INTERSECTION_COLUMNS)
        .agg(
            F.count("*").cast("int").alias("years_listed"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min("rank").alias("best_rank"),
            F.max("streak_years").cast("int").alias("longest_streak"),
        )
    )


def high_injury_streets(collisions: DataFrame, target_share: float = 0.5) -> DataFrame:
    """Return the fewest streets per borough that account for ``target_share`` of its casualties."""
    street_collisions = filter_valid_borough(collisions).filter(
        F.trim("on_street_name") != ""
    )
    raw_totals = street_collisions.groupBy("borough", "on_street_name").agg(
        F.count("*").alias("collisions"),
        F.sum(_non_negative(PERSONS_INJURED) + _non_negative(PERSONS_KILLED)).alias(
            "casualties"
        ),
    )
    street_totals = checkpoint_dataframe(
        raw_totals.groupBy("borough", tidy("on_street_name").alias("street"))
        .agg(*sum_columns("collisions", "casualties"))
        .filter(F.col("casualties") > 0)
        .withColumn("worst_first", -F.col("casualties"))
    )
    running_totals = build_ordered_groups(
        street_totals, ["borough"], ["worst_first", "street"]
    ).scan(
        ahead=sum_before(F.lit(1)),
        before=sum_before("casualties"),
        total=group_sum("casualties"),
    )
    return running_totals.rows.filter(
        F.col("before") < F.col("total") * target_share
    ).select(
        "borough",
        "street",
        (F.col("ahead") + 1).cast("int").alias("rank"),
        "collisions",
        "casualties",
        ((F.col("before") + F.col("casualties")) / F.col("total")).alias(
            "running_share"
        ),
    )


def _non_negative(column: str) -> Column:
    return F.greatest(F.col(column).cast("bigint"), F.lit(0))


def _normalize_intersections(street_pairs: DataFrame) -> DataFrame:
    """Add the normalized street names in sorted order, dropping blank or same-street pairs.

    Pass pre-aggregated pairs so that each spelling is normalized only once.
    """
    on_street, cross_street = map(tidy, CORNER_COLUMNS)
    names = F.struct(
        F.least(on_street, cross_street).alias("street_a"),
        F.greatest(on_street, cross_street).alias("street_b"),
    )
    normalized = with_pushdown_barrier(street_pairs, "names", names).select(
        "*", "names.*"
    )
    return normalized.filter(
        (F.col("street_a") != "") & (F.col("street_a") != F.col("street_b"))
    )
