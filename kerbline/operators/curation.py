"""Parse raw records into typed collisions and transform those into warehouse rows.

A *typed collision* has the feed's column names, with numeric id, count and coordinate columns,
a date ``crash_date`` and an added ``crash_timestamp``. Warehouse rows are also typed collisions,
so every report can run on the export, the feed or the warehouse. No transformation here shuffles.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import labels
from kerbline.functions.parsing import (
    event_timestamp,
    parse_export_date,
    parse_feed_date,
)
from kerbline.operators.columns import cast_columns, serialize_nested
from kerbline.operators.filters import filter_has_id
from kerbline.schema import (
    COUNT_COLUMNS,
    EXPORT_VEHICLE_COLUMNS,
    FEED_RECORD_SCHEMA,
    INJURED_COLUMNS,
    KILLED_COLUMNS,
    POINT_COLUMNS,
    VEHICLE_COLUMNS,
    WAREHOUSE_SCHEMA,
)

_NUMBER_TYPES = {
    "collision_id": "bigint",
    **dict.fromkeys(POINT_COLUMNS, "double"),
    **dict.fromkeys(COUNT_COLUMNS, "int"),
}


def parse_feed(raw_df: DataFrame) -> DataFrame:
    """Parse feed records into typed collisions. Invalid values become null; no row is dropped."""
    return _parse_records(raw_df, parse_feed_date)


def parse_export(raw_df: DataFrame) -> DataFrame:
    """Parse export rows into typed collisions. Invalid values become null; no row is dropped."""
    renamed_df = raw_df.withColumnsRenamed(
        dict(zip(EXPORT_VEHICLE_COLUMNS, VEHICLE_COLUMNS))
    )
    return _parse_records(renamed_df, parse_export_date)


def _parse_records(raw_df: DataFrame, parse_date: Callable[[str], Column]) -> DataFrame:
    return (
        cast_columns(raw_df, _NUMBER_TYPES)
        .withColumn("crash_date", parse_date("crash_date"))
        .withColumn("crash_timestamp", event_timestamp("crash_date", "crash_time"))
    )


def with_calendar(collisions: DataFrame) -> DataFrame:
    """Add calendar columns. They derive from the timestamp, so they need a valid date and time."""
    day_of_week = F.dayofweek("crash_timestamp")
    return collisions.withColumns(
        {
            "year": F.year("crash_timestamp"),
            "month": F.month("crash_timestamp"),
            "day_of_week": day_of_week,
            "is_weekend": labels.is_weekend(day_of_week),
            "time_of_day": labels.time_of_day(F.hour("crash_timestamp")),
        }
    )


def with_severity(collisions: DataFrame, persons_only: bool = False) -> DataFrame:
    """Add ``total_injuries``, ``total_fatalities`` and ``severity_category``.

    The warehouse totals add the persons count to its three road-user components, which
    double-counts most people. Dashboards are calibrated to that; ``persons_only`` counts them once.
    """
    num_columns = 1 if persons_only else len(INJURED_COLUMNS)
    totals = {
        "total_injuries": labels.sum_counts(INJURED_COLUMNS[:num_columns]).try_cast(
            "int"
        ),
        "total_fatalities": labels.sum_counts(KILLED_COLUMNS[:num_columns]).try_cast(
            "int"
        ),
    }
    category = labels.severity_category(labels.sum_counts(list(totals)))
    return collisions.withColumns(totals).withColumn("severity_category", category)


def to_warehouse(collisions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Enrich typed collisions and select the ``keep`` columns, then the 38 warehouse columns."""
    enriched_df = serialize_nested(with_severity(with_calendar(collisions)), "location")
    return enriched_df.select(*keep, *WAREHOUSE_SCHEMA.names)


def curate_feed(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Transform feed records into warehouse rows, filling any missing feed columns with nulls.

    Records without an id are dropped before the id is parsed, so a record with a malformed id is
    retained with a null id, where an audit can find it.
    """
    missing_columns = set(FEED_RECORD_SCHEMA.names) - set(raw_df.columns)
    padded_df = raw_df.withColumns(
        {name: F.lit(None).cast("string") for name in missing_columns}
    )
    return to_warehouse(parse_feed(filter_has_id(padded_df)), keep)


def curate_export(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Transform export rows that have an id into warehouse rows, using the feed's rules."""
    return to_warehouse(parse_export(filter_has_id(raw_df)), keep)
