"""Test data builders and result comparison helpers."""

import datetime
import itertools
import math
from collections import Counter
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline.operators.curation import parse_export
from kerbline.schema import (
    COUNT_COLUMNS,
    EXPORT_TABLE_SCHEMA,
    FEED_PAGES_SCHEMA,
    FEED_TABLE_SCHEMA,
)
from kerbline.sources.tables import SCHEMAS

NO_CASUALTIES = dict.fromkeys(COUNT_COLUMNS, "0")


def parse_date(text):
    return datetime.date.fromisoformat(text)


def parse_datetime(text):
    return datetime.datetime.fromisoformat(text)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Build a DataFrame from dicts, filling missing keys with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_df_from_columns(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def make_export_df(spark, *overrides):
    """Build one export row per override, defaulting to a unique id and no casualties."""
    defaults = {"crash_date": "03/04/2021", "crash_time": "9:05", **NO_CASUALTIES}
    rows = (
        {"collision_id": n, **defaults, **row} for n, row in enumerate(overrides, 1)
    )
    return make_df(spark, rows, EXPORT_TABLE_SCHEMA)


def collisions(spark, *overrides):
    return parse_export(make_export_df(spark, *overrides))


def feed(spark, *overrides, first_delivery=1):
    """Build one feed row per override, by default delivered a minute apart with no casualties."""
    rows = (
        {
            "delivery_id": n,
            "delivered_at": parse_datetime("2023-05-03")
            + datetime.timedelta(minutes=n),
            "collision_id": str(n),
            "crash_date": "2023-05-01T00:00:00.000",
            "crash_time": "9:05",
            **NO_CASUALTIES,
            **row,
        }
        for n, row in enumerate(overrides, first_delivery)
    )
    return make_df(spark, rows, FEED_TABLE_SCHEMA)


def make_responses_df(spark, *responses):
    """Build stored responses from (pull_id, offset, body), with page limit 10 and status 200."""
    defaults = {
        "page_limit": 10,
        "status_code": 200,
        "fetched_at": parse_datetime("2023-05-01"),
    }
    rows = (
        {
            "response_id": n,
            "pull_id": pull_id,
            "page_offset": offset,
            "body": body,
            **defaults,
        }
        for n, (pull_id, offset, body) in enumerate(responses)
    )
    return make_df(spark, rows, FEED_PAGES_SCHEMA)


def values(df, *columns):
    """Collect the values of one column, or tuples of several, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_row_multiset(table):
    """Return an Arrow table's rows as a multiset, rounding floats to ten significant digits."""

    def normalize(value):
        if not isinstance(value, float):
            return value
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")

    return Counter(
        zip(*(map(normalize, column.to_pylist()) for column in table.columns))
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stop(owner, method, after_calls=0):
    """Simulate a crash in ``method`` after ``after_calls`` calls and assert the block raises."""
    original = getattr(owner, method)
    call_counter = itertools.count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise RuntimeError("stopped for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, inject_failure):
        with pytest.raises(RuntimeError, match="stopped for the test"):
            yield
