"""Range pruning to find the stored rows matching a small batch, at a cost that scales with it."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from kerbline.operators.skew import lookup_join
from kerbline.workspace import checkpoint_dataframe

_MAX_RANGES = 32


def compute_covering_ranges(df: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return a short list of inclusive (min, max) ranges covering the column's non-null values."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value == max_value:
        return [] if min_value is None else [(min_value, max_value)]
    bucket = F.floor(F.col(column) / ((max_value - min_value) / _MAX_RANGES))
    bounds_df = (
        df.filter(F.isnotnull(column)).groupBy(bucket).agg(F.min(column), F.max(column))
    )
    return sorted((low, high) for _, low, high in bounds_df.collect())


def overlaps_any_range(ranges: Sequence[tuple], start_col: str, end_col: str) -> Column:
    """Return whether the interval between two columns overlaps any of the ranges.

    Parquet skips pages with no overlap.
    """
    predicates = (
        (F.col(start_col) <= high) & (F.col(end_col) >= low) for low, high in ranges
    )
    return reduce(or_, predicates, F.lit(False))


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the stored rows whose keys occur in the batch, using null-safe matching.

    If the first key is an integer or a date, the scan is pruned to ranges covering the batch's
    values. No stored row is shuffled unless the batch is too large to broadcast.
    """
    batch_keys = checkpoint_dataframe(batch_df.select(*keys).distinct())
    key = F.struct(*keys).alias("_key")
    pruned_df = stored_df.filter(_build_range_predicate(batch_keys, keys[0])).select(
        "*", key
    )
    return lookup_join(pruned_df, batch_keys.select(key), ["_key"], "left_semi").drop(
        "_key"
    )


def _build_range_predicate(batch_keys: DataFrame, column: str) -> Column:
    data_type = batch_keys.schema[column].dataType
    if isinstance(data_type, IntegralType):
        ranges = compute_covering_ranges(batch_keys, column)
    elif isinstance(data_type, DateType):
        day_ranges = compute_covering_ranges(
            batch_keys.withColumn(column, F.unix_date(column)), column
        )
        ranges = [
            tuple(F.date_from_unix_date(F.lit(day)) for day in span)
            for span in day_ranges
        ]
    else:
        return F.lit(True)
    in_range = overlaps_any_range(ranges, column, column)
    return (
        in_range
        if batch_keys.filter(F.isnull(column)).isEmpty()
        else in_range | F.isnull(column)
    )
