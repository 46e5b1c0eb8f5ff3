"""Row filters. As in SQL, a row for which the condition is null is dropped."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import labels
from kerbline.functions.geo import has_coordinates
from kerbline.functions.parsing import date_literal, parse_feed_date
from kerbline.operators.columns import with_pushdown_barrier
from kerbline.schema import PERSONS_KILLED, POINT_COLUMNS


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        df = df.filter(F.isnotnull(column))
    return df


def filter_has_id(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null collision id."""
    return filter_not_null(df, "collision_id")


def filter_valid_date(collisions: DataFrame) -> DataFrame:
    """Keep collisions with a valid date."""
    return filter_not_null(
        with_pushdown_barrier(collisions, "crash_date"), "crash_date"
    )


def filter_valid_timestamp(collisions: DataFrame) -> DataFrame:
    """Keep collisions with a valid date and time."""
    return filter_not_null(
        with_pushdown_barrier(collisions, "crash_timestamp"), "crash_timestamp"
    )


def exclude_values(
    df: DataFrame, column: str, placeholders: Sequence[str]
) -> DataFrame:
    """Drop rows where ``column`` is null or exactly matches one of the placeholders."""
    return df.filter(F.isnotnull(column) & ~F.col(column).isin(*placeholders))


def filter_valid_borough(collisions: DataFrame) -> DataFrame:
    """Drop collisions whose borough is null or the count value that malformed records put there."""
    return exclude_values(collisions, "borough", [labels.PLACEHOLDER_BOROUGH])


def filter_geolocated(collisions: DataFrame) -> DataFrame:
    """Keep collisions with both coordinates, excluding the placeholder (0, 0)."""
    return collisions.filter(has_coordinates())


def filter_fatal_with_coordinates(collisions: DataFrame) -> DataFrame:
    """Keep fatal collisions with both coordinates, including the placeholder (0, 0)."""
    return filter_not_null(collisions, *POINT_COLUMNS).filter(F.col(PERSONS_KILLED) > 0)


def filter_by_cohort(collisions: DataFrame, cohort: str) -> DataFrame:
    """Keep collisions in a road-user cohort. Those with unknown counts may be in neither cohort."""
    return collisions.filter(labels.cohort() == cohort)


def filter_severe(collisions: DataFrame) -> DataFrame:
    """Keep collisions with an injury or fatality, and add their ``outcome``."""
    labelled_df = with_pushdown_barrier(collisions, "outcome", labels.outcome())
    return labelled_df.filter(F.col("outcome") != labels.MINOR_DAMAGE)


def filter_after_watermark(
    feed: DataFrame, watermark: datetime.date | None, lookback_days: int = 0
) -> DataFrame:
    """Keep raw feed records dated strictly after ``watermark`` minus ``lookback_days``.

    If ``watermark`` is None, keep all records with a valid date.
    """
    date = parse_feed_date("crash_date")
    if watermark is None:
        return feed.filter(date.isNotNull())
    cutoff = F.date_sub(date_literal(watermark), lookback_days)
    # ISO date strings sort chronologically, and the string predicate lets Parquet skip row groups.
    return feed.filter((F.col("crash_date") > cutoff.cast("string")) & (date > cutoff))
