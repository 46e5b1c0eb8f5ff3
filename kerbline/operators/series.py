"""Gap-filled time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.filters import filter_valid_date, filter_valid_borough
from kerbline.operators.ranking import count_by
from kerbline.workspace import checkpoint_dataframe


def daily_by_borough(collisions: DataFrame, min_days: int = 1) -> DataFrame:
    """Count ``collisions`` per valid ``borough`` and ``crash_date``, zero-filling missing days.

    A series shorter than ``min_days`` is extended backwards to that length.
    """
    counts = count_by(
        filter_valid_date(filter_valid_borough(collisions)), "borough", "crash_date"
    )
    return _fill_gaps(counts, "crash_date", "INTERVAL 1 DAY", min_days)


def monthly_by_borough(collisions: DataFrame) -> DataFrame:
    """Count ``collisions`` per valid ``borough`` and ``month_start``, zero-filling gaps."""
    month_start = F.trunc("crash_date", "month").alias("month_start")
    counts = count_by(
        filter_valid_date(filter_valid_borough(collisions)), "borough", month_start
    )
    return _fill_gaps(counts, "month_start", "INTERVAL 1 MONTH")


def _fill_gaps(
    counts: DataFrame, period: str, step: str, min_periods: int = 1
) -> DataFrame:
    """Zero-fill each borough's missing periods across the date range of all boroughs.

    The result is partitioned by borough for downstream window functions. The number of periods
    bounds each borough's row count.
    """
    counts = checkpoint_dataframe(counts)
    end = F.max(period)
    start = F.least(
        F.min(period), (end - F.expr(step) * (min_periods - 1)).cast("date")
    )
    calendar = counts.agg(F.sequence(start, end, F.expr(step))).scalar()
    date_spine = (
        counts.select("borough")
        .distinct()
        .withColumn("calendar", calendar)
        .select(
            "borough", F.explode("calendar").alias(period), F.lit(0).alias("collisions")
        )
    )
    return (
        counts.unionByName(date_spine)
        .repartition("borough")
        .groupBy("borough", period)
        .agg(F.sum("collisions").alias("collisions"))
    )
