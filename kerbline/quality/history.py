"""Change tracking for collisions across feed deliveries, and export-to-feed reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.aggregates import sum_columns
from kerbline.functions.parsing import parse_count, parse_minute_of_day
from kerbline.functions.text import fingerprint
from kerbline.operators.curation import parse_export, parse_feed
from kerbline.operators.filters import filter_has_id
from kerbline.operators.ordered import (
    lead_measure,
    build_ordered_groups,
    lag_measure,
    sum_before,
)
from kerbline.operators.versions import filter_valid_id
from kerbline.schema import (
    COUNT_COLUMNS,
    DELIVERY_ORDER,
    FACTOR_COLUMNS,
    FEED_TEXT_FIELDS,
    LOCATION_SCHEMA,
    PERSONS_INJURED,
    PERSONS_KILLED,
)

_SECONDS_PER_DAY = 24 * 60 * 60
# All payload fields of a feed record, used for change detection.
CONTENT_FIELDS = (
    *(name for name in FEED_TEXT_FIELDS if name != "collision_id"),
    *(f"location.{field}" for field in LOCATION_SCHEMA.names),
)


def version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each collision, with a validity period per version.

    A delivery starts a new version unless its raw content matches the previous delivery.
    ``valid_to`` is null for the current version, and ``deliveries`` is the number of times
    the version was delivered.
    """
    deliveries = filter_valid_id(feed).select(
        "collision_id",
        *DELIVERY_ORDER,
        fingerprint(CONTENT_FIELDS).alias("content"),
        parse_count(PERSONS_INJURED).alias("injured"),
        parse_count(PERSONS_KILLED).alias("killed"),
    )
    is_new_version = (~F.col("content").eqNullSafe(F.col("previous_content"))).cast(
        "int"
    )
    versioned_deliveries = (
        build_ordered_groups(deliveries, ["collision_id"], DELIVERY_ORDER)
        .scan(
            previous_content=lag_measure("content"),
            next_at=lead_measure("delivered_at"),
        )
        .scan(opened_before=sum_before(is_new_version))
        .rows.withColumn(
            "version_no", (F.col("opened_before") + is_new_version).cast("int")
        )
    )
    versions = versioned_deliveries.groupBy("collision_id", "version_no").agg(
        F.min(F.struct(*DELIVERY_ORDER, "injured", "killed")).alias("opening"),
        F.max_by("next_at", F.struct(*DELIVERY_ORDER)).alias("valid_to"),
        F.count("*").alias("deliveries"),
    )
    return versions.select(
        "collision_id",
        "version_no",
        "opening.delivery_id",
        F.col("opening.delivered_at").alias("valid_from"),
        "valid_to",
        "deliveries",
        "opening.injured",
        "opening.killed",
    )


def amended_fields(feed: DataFrame) -> DataFrame:
    """Count changes to each ``field`` between consecutive deliveries of a collision.

    ``amendments`` is broken down into ``filled`` (null to value), ``cleared`` (value to null) and
    ``altered`` (value to another value). ``mean_days`` is the mean time since the previous
    delivery, which indicates how long the field takes to stabilize.
    """
    deliveries = filter_valid_id(feed).select(
        "collision_id", *DELIVERY_ORDER, F.array(*CONTENT_FIELDS).alias("new")
    )
    with_previous = build_ordered_groups(
        deliveries, ["collision_id"], DELIVERY_ORDER
    ).scan(old=lag_measure("new"), old_at=lag_measure("delivered_at"))
    elapsed_seconds = (F.col("delivered_at") - F.col("old_at")).cast("bigint")
    field_values = F.arrays_zip(
        F.lit(list(CONTENT_FIELDS)).alias("field"), "old", "new"
    )
    return (
        with_previous.rows.filter(F.isnotnull("old"))
        .select(elapsed_seconds.alias("seconds"), F.inline(field_values))
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .groupBy("field")
        .agg(
            F.count("*").alias("amendments"),
            F.count_if(F.isnull("old")).alias("filled"),
            F.count_if(F.isnull("new")).alias("cleared"),
            F.count_if(F.col("old") != F.col("new")).alias("altered"),
            (F.avg("seconds") / _SECONDS_PER_DAY).alias("mean_days"),
        )
    )


def reconcile(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Reconcile the raw export and feed, returning row counts and a ``status`` for each id.

    The status is ``export_only``, ``feed_only``, ``same`` if any export row matches the latest
    delivery on date, time, borough, street, first factor and counts, or otherwise ``changed``.
    Uses a union and aggregation instead of a join, so an id may have any number of rows.
    """
    export_records = filter_has_id(parse_export(export)).select(
        "collision_id",
        _comparison_struct(),
        F.lit(1).alias("export_rows"),
        F.lit(0).alias("feed_rows"),
    )
    latest_feed_records = (
        filter_has_id(parse_feed(feed))
        .select("collision_id", *DELIVERY_ORDER, _comparison_struct())
        .groupBy("collision_id")
        .agg(
            F.max_by("facts", F.struct(*DELIVERY_ORDER)).alias("facts"),
            F.lit(0).alias("export_rows"),
            F.count("*").alias("feed_rows"),
        )
    )
    in_export = F.col("export_rows") > 0
    in_feed = F.col("feed_rows") > 0
    status = (
        F.when(~in_feed, "export_only")
        .when(~in_export, "feed_only")
        .when(F.col("agree"), "same")
        .otherwise("changed")
    )
    return (
        export_records.unionByName(latest_feed_records)
        .groupBy("collision_id", "facts")
        .agg(*sum_columns("export_rows", "feed_rows"))
        .groupBy("collision_id")
        .agg(
            F.bool_or(in_export & in_feed).alias("agree"),
            *sum_columns("export_rows", "feed_rows"),
        )
        .select("collision_id", "export_rows", "feed_rows", status.alias("status"))
    )


def _comparison_struct() -> Column:
    minute_of_day = parse_minute_of_day("crash_time").alias("minute")
    text_columns = ("borough", "on_street_name", FACTOR_COLUMNS[0])
    return F.struct("crash_date", minute_of_day, *text_columns, *COUNT_COLUMNS).alias(
        "facts"
    )
