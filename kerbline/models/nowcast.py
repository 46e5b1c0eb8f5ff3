"""Estimate final collision counts for recent days that are incomplete due to reporting delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.aggregates import zero_if_null
from kerbline.functions.parsing import date_literal, parse_feed_date
from kerbline.operators.ranking import count_by
from kerbline.operators.versions import get_earliest_records, filter_valid_id
from kerbline.schema import DELIVERY_ORDER
from kerbline.workspace import checkpoint_dataframe


def reporting_nowcast(feed: DataFrame, horizon_days: int = 60) -> DataFrame:
    """Return the ``reported`` and ``expected`` counts for each of the last ``horizon_days`` days.

    This corrects the undercount caused by late-arriving reports. ``completeness`` is the fraction
    of older days' collisions reported by the same age, out of all reported to date, however late.
    If it is zero or null, the estimate is null. Ages are relative to the latest delivery date.
    """
    (last_delivery_date,) = feed.agg(F.max("delivered_at").cast("date")).first()
    as_of_date = date_literal(last_delivery_date)
    valid_df = filter_valid_id(
        feed.select("collision_id", *DELIVERY_ORDER, "crash_date")
    )
    date = parse_feed_date("crash_date")
    first_reports = get_earliest_records(
        valid_df, ["collision_id"], DELIVERY_ORDER
    ).select(
        F.datediff(as_of_date, date).alias("age"),
        F.datediff("delivered_at", date).alias("delay"),
    )
    # Delays at or beyond the horizon share one bucket, counted only in the completeness denominator.
    delay = F.least(F.greatest("delay", F.lit(0)), F.lit(horizon_days)).alias("delay")
    counts = checkpoint_dataframe(
        count_by(first_reports.filter(F.col("age") >= 0), "age", delay)
    )

    by_age = counts.groupBy("age").agg(F.sum("collisions").alias("reported"))
    mature_df = counts.filter(F.col("age") >= horizon_days)
    by_delay = mature_df.groupBy(F.col("delay").alias("age")).agg(
        F.sum("collisions").alias("usual")
    )
    ages = feed.sparkSession.range(horizon_days + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("age")
    )
    cumulative_count = zero_if_null(F.sum("usual").over(Window.orderBy("age")))
    completeness = F.try_divide(
        cumulative_count, F.sum("usual").over(Window.partitionBy())
    )
    return (
        ages.join(by_age, "age", "left")
        .join(by_delay, "age", "left")
        .withColumns(
            {"crash_date": F.date_sub(as_of_date, "age"), "completeness": completeness}
        )
        .filter((F.col("age") < horizon_days) & F.isnotnull("crash_date"))
        .select(
            "crash_date", zero_if_null("reported").alias("reported"), "completeness"
        )
        .withColumn("expected", F.try_divide("reported", "completeness"))
    )
