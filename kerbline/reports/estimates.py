"""Approximate reports that shuffle only fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.aggregates import sum_columns
from kerbline.functions.geo import has_coordinates
from kerbline.functions.labels import borough_or_unknown
from kerbline.operators.filters import filter_valid_date, filter_not_null
from kerbline.schema import POINT_COLUMNS

# 2**14 buckets give a standard error of 0.8%.
_SKETCH_BUCKET_BITS = 14
# Aggregation level names, indexed by ``grouping_id()`` over borough and year.
_GROUPING_LEVELS = ["borough_year", "borough", "year", "all"]
# This many counters per reportable street keeps the count error below 10% of the threshold.
_COUNTERS_PER_STREET = 30


def build_site_sketches(collisions: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of ids and points, plus exact ``records``, by borough and year."""
    # Adding zero normalizes -0.0 to 0.0 so that both hash to the same value.
    point_hash = F.when(
        has_coordinates(), F.xxhash64(*(F.col(name) + 0.0 for name in POINT_COLUMNS))
    )
    return (
        filter_valid_date(collisions)
        .groupBy(borough_or_unknown(), F.year("crash_date").alias("year"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("collision_id", _SKETCH_BUCKET_BITS).alias("id_sketch"),
            F.hll_sketch_agg(point_hash, _SKETCH_BUCKET_BITS).alias("site_sketch"),
        )
    )


def estimate_distinct_sites(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids and points from ``build_site_sketches``, cubed by borough and year."""

    def estimate_cardinality(sketch_column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))

    return (
        sketches.cube("borough", "year")
        .agg(
            F.get(F.lit(_GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level"),
            *sum_columns("records"),
            estimate_cardinality("id_sketch").alias("collisions"),
            estimate_cardinality("site_sketch").alias("sites"),
        )
        .select("level", "borough", "year", "records", "collisions", "sites")
    )


def estimate_frequent_streets(
    collisions: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Find streets with an estimated ``1 / share_denominator`` or more of a year's collisions.

    The frequent-items sketch never undercounts, so there are no false negatives.
    """
    frequent_streets = F.call_function(
        "approx_top_k",
        F.col("on_street_name"),
        F.lit(2 * share_denominator),
        F.lit(_COUNTERS_PER_STREET * share_denominator),
    )
    return (
        filter_valid_date(filter_not_null(collisions, "on_street_name"))
        .groupBy(F.year("crash_date").alias("year"))
        .agg(frequent_streets.alias("streets"), F.count("*").alias("year_collisions"))
        .select(
            "year", F.inline("streets").alias("street", "collisions"), "year_collisions"
        )
        .filter(F.col("collisions") * share_denominator >= F.col("year_collisions"))
    )
