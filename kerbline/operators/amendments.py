"""Compute incremental changes to each collision's contribution to running totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from kerbline.functions.aggregates import zero_if_null
from kerbline.functions.labels import borough_or_unknown
from kerbline.functions.parsing import parse_count, parse_feed_date
from kerbline.operators.versions import filter_valid_id
from kerbline.schema import (
    DELIVERY_ORDER,
    PERSONS_INJURED,
    PERSONS_KILLED,
    schema_from_types,
)

CONTRIBUTION_SCHEMA = schema_from_types(
    collision_id=LongType(),
    delivered_at=TimestampNTZType(),
    delivery_id=LongType(),
    crash_date=DateType(),
    borough=StringType(),
    injured=LongType(),
    killed=LongType(),
)


def extract_contributions(feed: DataFrame) -> DataFrame:
    """Extract the ``CONTRIBUTION_SCHEMA`` columns from raw feed records with a valid id."""
    return filter_valid_id(feed).select(
        "collision_id",
        *DELIVERY_ORDER,
        parse_feed_date("crash_date").alias("crash_date"),
        borough_or_unknown(),
        zero_if_null(parse_count(PERSONS_INJURED)).cast("bigint").alias("injured"),
        zero_if_null(parse_count(PERSONS_KILLED)).cast("bigint").alias("killed"),
    )


def compare_versions(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return each collision's latest contribution ``before`` and ``after`` the incoming records.

    Both are structs. ``before`` is null for a new collision. ``changed`` is false if no newer
    version arrived.
    """
    combined_df = stored_df.withColumn("is_stored", F.lit(True)).unionByName(
        incoming_df.withColumn("is_stored", F.lit(False))
    )
    # For a given id, these structs sort in delivery order.
    version = F.struct(*CONTRIBUTION_SCHEMA.names)
    return (
        combined_df.groupBy("collision_id")
        .agg(
            F.max(F.when(F.col("is_stored"), version)).alias("before"),
            F.max(version).alias("after"),
        )
        .withColumn("changed", ~F.col("before").eqNullSafe(F.col("after")))
    )


def build_signed_deltas(versions: DataFrame) -> DataFrame:
    """Convert ``compare_versions`` output to deltas that retract old versions and add new ones."""
    signed_versions = F.stack(F.lit(2), F.lit(-1), "before", F.lit(1), "after").alias(
        "sign", "version"
    )
    return (
        versions.filter("changed")
        .select(signed_versions)
        .filter(F.isnotnull("version"))
        .select(
            "version.crash_date",
            "version.borough",
            F.col("sign").cast("bigint").alias("collisions"),
            (F.col("sign") * F.col("version.injured")).alias("injured"),
            (F.col("sign") * F.col("version.killed")).alias("killed"),
        )
    )
