"""Deduplicate versioned records by selecting one version per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.parsing import parse_id
from kerbline.operators.columns import with_pushdown_barrier
from kerbline.operators.filters import filter_has_id
from kerbline.schema import DELIVERY_ORDER


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, according to the ``order`` columns.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    return _select_row_per_key(df, keys, order, F.max_by)


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest record for each key, according to the ``order`` columns."""
    return _select_row_per_key(df, keys, order, F.min_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(values, F.struct(*order)).alias("picked")
    )
    return deduplicated_df.select(*keys, "picked.*")


def filter_valid_id(feed: DataFrame) -> DataFrame:
    """Keep raw feed records whose id is an integer string, and cast that id to a number."""
    return filter_has_id(
        with_pushdown_barrier(feed, "collision_id", parse_id("collision_id"))
    )


def filter_invalid_id(feed: DataFrame) -> DataFrame:
    """Return the raw feed records that ``filter_valid_id`` rejects, unchanged."""
    return feed.filter(parse_id("collision_id").isNull())


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest raw feed record for each collision, with a numeric id."""
    return get_latest_records(filter_valid_id(feed), ["collision_id"], DELIVERY_ORDER)
