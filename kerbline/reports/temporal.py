"""Temporal collision reports: profiles, rates, trends and seasonality.

Window functions run on per-period aggregates, so partition size is bounded by the number of periods
rather than by data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import labels
from kerbline.functions.aggregates import (
    TOTALS,
    casualty_totals,
    zero_if_null,
    sum_columns,
)
from kerbline.operators.filters import filter_valid_timestamp
from kerbline.operators.ranking import count_by
from kerbline.operators.series import daily_by_borough, monthly_by_borough

_HOURS, _WEEKDAYS, _MONTHS = 24, 7, 12


def time_profiles(collisions: DataFrame) -> DataFrame:
    """Count collisions per ``bucket`` of ``hour``, ``month``, ``year`` and ``day_of_week``.

    Unknown values form a null bucket. ``sort_order`` orders hours by descending collision count
    and the other profiles by bucket.
    """
    buckets = {
        "hour": F.hour("crash_timestamp"),
        "month": F.month("crash_date"),
        "year": F.year("crash_date"),
        "day_of_week": F.dayofweek("crash_date"),
    }
    hourly_count_desc = F.when(F.col("profile") == "hour", F.col("collisions")).desc()
    sort_window = Window.partitionBy("profile").orderBy(hourly_count_desc, "bucket")
    return (
        count_by(collisions.withColumns(buckets), *buckets)
        .unpivot("collisions", list(buckets), "profile", "bucket")
        .groupBy("profile", "bucket")
        .agg(*sum_columns("collisions"))
        .withColumn("sort_order", F.row_number().over(sort_window))
    )


def weekday_hour_rates(collisions: DataFrame) -> DataFrame:
    """Compute totals and collisions per calendar day for all 168 hours of the week.

    ``days`` counts occurrences of the weekday from the first collision date to the last, including
    days with no collisions.
    """
    hour_of_week = (F.dayofweek("crash_timestamp") - 1) * _HOURS + F.hour(
        "crash_timestamp"
    )
    hourly_totals = (
        filter_valid_timestamp(collisions)
        .groupBy(hour_of_week.alias("id"))
        .agg(
            *casualty_totals(),
            F.min("crash_timestamp").cast("date").alias("first"),
            F.max("crash_timestamp").cast("date").alias("last"),
        )
    )
    hour_spine = collisions.sparkSession.range(_WEEKDAYS * _HOURS, numPartitions=1)
    day_of_week = (F.floor(F.col("id") / _HOURS) + 1).cast("int")
    global_window = Window.partitionBy()
    first_date = F.min("first").over(global_window)
    last_date = F.max("last").over(global_window)
    weekday_offset = F.pmod(day_of_week - F.dayofweek(first_date), F.lit(_WEEKDAYS))
    num_days = (
        F.floor((F.datediff(last_date, first_date) - weekday_offset) / _WEEKDAYS) + 1
    )
    return (
        hour_spine.join(hourly_totals, "id", "left")
        .select(
            day_of_week.alias("day_of_week"),
            (F.col("id") % _HOURS).cast("int").alias("hour"),
            labels.is_weekend(day_of_week).alias("is_weekend"),
            *(zero_if_null(name).alias(name) for name in TOTALS),
            zero_if_null(num_days).cast("int").alias("days"),
        )
        .withColumn("per_day", F.try_divide("collisions", "days"))
    )


def daily_trend_spikes(collisions: DataFrame, spike_ratio: float = 2.0) -> DataFrame:
    """Return each borough's daily series with trailing moving averages and a spike flag.

    ``mean_7`` includes the current day; ``baseline_28`` excludes it. A day is a ``spike`` if its
    collision count exceeds ``spike_ratio`` times a positive baseline.
    """
    borough_window = Window.partitionBy("borough").orderBy("crash_date")

    def moving_average(start: int, end: int) -> Column:
        has_full_window = F.row_number().over(borough_window) > -start
        return F.when(
            has_full_window,
            F.avg("collisions").over(borough_window.rowsBetween(start, end)),
        )

    baseline = F.col("baseline_28")
    is_spike = (baseline > 0) & (F.col("collisions") > baseline * spike_ratio)
    return (
        daily_by_borough(collisions)
        .withColumns(
            {"mean_7": moving_average(-6, 0), "baseline_28": moving_average(-28, -1)}
        )
        .withColumn("spike", F.coalesce(is_spike, F.lit(False)))
    )


def year_over_year_change(collisions: DataFrame) -> DataFrame:
    """Return each borough's monthly series with year-to-date totals and year-over-year change."""
    borough_window = Window.partitionBy("borough").orderBy("month_start")
    ytd_window = Window.partitionBy("borough", F.year("month_start")).orderBy(
        "month_start"
    )
    yoy_difference = F.col("collisions") - F.col("year_before")
    return (
        monthly_by_borough(collisions)
        .withColumn("year_to_date", F.sum("collisions").over(ytd_window))
        .withColumn("year_before", F.lag("collisions", _MONTHS).over(borough_window))
        .withColumn("change", F.try_divide(yoy_difference, "year_before"))
    )


def seasonal_index(collisions: DataFrame) -> DataFrame:
    """Compute the mean ratio of daily collision rate to trend, by borough and calendar month.

    The trend is the classical centred moving average: 13 months, the outer two at half weight.
    ``years`` is the number of ratios averaged.
    """
    borough_window = Window.partitionBy("borough").orderBy("month_start")
    outer_window = borough_window.rowsBetween(-6, 6)
    inner_window = borough_window.rowsBetween(-5, 5)
    daily_rate = F.col("collisions") / F.dayofmonth(F.last_day("month_start"))
    trend = (
        F.sum(daily_rate).over(outer_window) + F.sum(daily_rate).over(inner_window)
    ) / (2 * _MONTHS)
    ratio = F.when(
        F.count("*").over(outer_window) == _MONTHS + 1, F.try_divide(daily_rate, trend)
    )
    # Explode each row across all twelve months so that even a short series returns every month.
    month_ratio = F.when(F.month("month_start") == F.col("month"), F.col("ratio"))
    return (
        monthly_by_borough(collisions)
        .withColumn("ratio", ratio)
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(_MONTHS))))
        .groupBy("borough", "month")
        .agg(
            F.count(month_ratio).cast("int").alias("years"),
            F.avg(month_ratio).alias("seasonal_index"),
        )
    )
