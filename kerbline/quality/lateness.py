"""Audits of late-arriving feed records and their effect on nightly loads with a strict watermark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.aggregates import zero_if_null
from kerbline.functions.parsing import event_timestamp, parse_feed_date
from kerbline.operators.filters import filter_not_null
from kerbline.operators.ranking import count_by
from kerbline.operators.skew import lookup_join
from kerbline.operators.versions import get_earliest_records, filter_valid_id
from kerbline.schema import DELIVERY_ORDER
from kerbline.workspace import checkpoint_dataframe

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def delivery_day_ledger(feed: DataFrame) -> DataFrame:
    """Return each delivery day's record counts and the watermark before and after its load.

    Records are ``undated``, ``fresh`` if dated after the watermark, or otherwise ``late``. Fresh
    records with an id count as ``loaded``.
    """
    counts = checkpoint_dataframe(
        _select_delivery_dates(feed)
        .groupBy("delivery_day", "crash_date")
        .agg(F.count("*").alias("records"), F.count("collision_id").alias("with_id"))
    )
    is_undated = F.isnull("crash_date")
    is_late = F.coalesce(F.col("crash_date") <= F.col("mark_before"), F.lit(False))
    is_fresh = ~is_undated & ~is_late
    count_exprs = {
        "undated": F.when(is_undated, F.col("records")),
        "fresh": F.when(is_fresh, F.col("records")),
        "late": F.when(is_late, F.col("records")),
        "loaded": F.when(is_fresh, F.col("with_id")),
    }
    return (
        lookup_join(counts, _compute_daily_watermarks(counts), ["delivery_day"])
        .groupBy("delivery_day", "mark_before", "mark_after")
        .agg(
            F.sum("records").alias("delivered"),
            *(
                zero_if_null(F.sum(expr)).alias(name)
                for name, expr in count_exprs.items()
            ),
        )
    )


def missed_collisions(feed: DataFrame) -> DataFrame:
    """Find collisions whose crash date was at or before the watermark in every dated delivery.

    Returns the first such delivery of each, with the ``lookback_days`` needed to fetch it.
    """
    return (
        _join_watermarks(feed)
        .groupBy("collision_id")
        .agg(
            F.min("lookback_days").alias("shortest"),
            F.min(
                F.struct(*DELIVERY_ORDER, "crash_date", "mark", "lookback_days")
            ).alias("first"),
        )
        .filter(F.col("shortest") > 0)
        .select("collision_id", "first.*")
        .drop("delivered_at")
    )


def lookback_tradeoff(
    feed: DataFrame, lookbacks: Sequence[int] = (0, 1, 3, 7, 14, 30, 60, 90, 180, 365)
) -> DataFrame:
    """Count the dated collisions that nightly loads would fetch and miss per lookback in days."""
    min_lookbacks = (
        _join_watermarks(feed)
        .groupBy("collision_id")
        .agg(F.min("lookback_days").alias("need"))
    )
    covered_count = F.when(F.col("need") <= F.col("lookback_days"), F.col("collisions"))
    fetched = zero_if_null(F.sum(covered_count))
    total = F.sum("collisions")
    return (
        count_by(min_lookbacks, "need")
        .withColumn("lookback_days", F.explode(F.lit(list(lookbacks))))
        .groupBy("lookback_days")
        .agg(
            fetched.alias("fetched"),
            (total - fetched).alias("missed"),
            (fetched / total).alias("coverage"),
        )
    )


def reporting_lag(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the seconds from collision to first delivery, by delivery month.

    Uses mergeable quantile summaries to avoid collecting or sorting each month's lags.
    """
    deliveries = feed.select(
        "collision_id", *DELIVERY_ORDER, "crash_date", "crash_time"
    )
    event_time = event_timestamp(parse_feed_date("crash_date"), "crash_time")
    lags = get_earliest_records(
        filter_valid_id(deliveries), ["collision_id"], DELIVERY_ORDER
    ).select(
        F.trunc(F.col("delivered_at").cast("date"), "month").alias("month_start"),
        F.floor((F.col("delivered_at") - event_time).cast("decimal(20, 6)")).alias(
            "lag"
        ),
    )
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.col("lag").cast("bigint"), fractions, _QUANTILE_ACCURACY
    )
    return (
        filter_not_null(lags, "lag")
        .groupBy("month_start")
        .agg(F.count("*").alias("collisions"), quantiles.alias("quantiles"))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("position", "percent")
        )
        .withColumn("lag_seconds", F.get("quantiles", "position"))
        .select("month_start", "percent", "collisions", "lag_seconds")
    )


def _select_delivery_dates(feed: DataFrame) -> DataFrame:
    return feed.select(
        "collision_id",
        *DELIVERY_ORDER,
        F.col("delivered_at").cast("date").alias("delivery_day"),
        parse_feed_date("crash_date").alias("crash_date"),
    )


def _join_watermarks(feed: DataFrame) -> DataFrame:
    """Return dated records with an id, their watermark (``mark``) and required ``lookback_days``."""
    deliveries = filter_not_null(_select_delivery_dates(feed), "crash_date")
    watermarks = _compute_daily_watermarks(deliveries).select(
        "delivery_day", F.col("mark_before").alias("mark")
    )
    with_watermark = lookup_join(
        filter_valid_id(deliveries), watermarks, ["delivery_day"]
    )
    required_lookback = F.greatest(F.datediff("mark", "crash_date") + 1, F.lit(0))
    return with_watermark.withColumn("lookback_days", required_lookback)


def _compute_daily_watermarks(deliveries: DataFrame) -> DataFrame:
    """Compute the watermark before and after each delivery day.

    The window is unpartitioned, but runs over only one row per calendar day.
    """
    daily_max_dates = deliveries.groupBy("delivery_day").agg(
        F.max("crash_date").alias("newest")
    )
    cumulative_window = Window.orderBy("delivery_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_max_dates.select(
        "delivery_day",
        F.max("newest").over(preceding_window).alias("mark_before"),
        F.max("newest").over(cumulative_window).alias("mark_after"),
    )
