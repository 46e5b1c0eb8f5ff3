"""Test that skew-aware operators match native Spark results without overloading a single task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from kerbline.operators import ordered, skew
from kerbline.operators.sessions import label_sessions
from kerbline.schema import schema_from_names
from tests.helpers import (
    make_df_from_columns,
    make_df,
    parse_datetime,
    get_physical_plan,
    values,
)


def make_skewed_df(spark, num_rows, hot_key):
    """Build a DataFrame in which a third of the rows share the same key and time."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(num_rows).select(
        F.when(is_hot, F.lit(hot_key)).otherwise(F.col("id") % 500).alias("key"),
        F.when(is_hot, 0).otherwise(F.hash("id")).alias("time"),
        "id",
        F.nullif(F.hash("id", "id") % 5, F.lit(0)).alias("value"),
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("keys", "hot_key"), [(["key"], -1), (["key"], None), ([], -1)]
)
def test_sliced_scans_match_native_window_functions(spark, keys, hot_key):
    skewed_df = make_skewed_df(spark, 3000, hot_key)
    groups = ordered.build_ordered_groups(skewed_df, keys, ["time", "id"])
    scanned_groups = groups.scan(
        a=ordered.lag_measure("value"),
        b=ordered.lead_measure("value"),
        c=ordered.group_sum("value"),
        d=ordered.max_before(F.col("value") * F.col("id")),
    ).scan(e=ordered.sum_before("a"))

    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed_df.select(
        "*",
        F.lag("value").over(window).alias("a"),
        F.lead("value").over(window).alias("b"),
        F.sum("value").over(Window.partitionBy(*keys)).alias("c"),
        F.max(F.col("value") * F.col("id")).over(preceding_window).alias("d"),
    ).withColumn("e", F.coalesce(F.sum("a").over(preceding_window), F.lit(0)))
    assert groups.cut is not None
    assert values(scanned_groups.rows) == values(expected_df)


def test_skewed_group_is_split_into_small_slices(spark):
    groups = ordered.build_ordered_groups(
        make_skewed_df(spark, 600_000, -1), ["key"], ["time", "id"]
    )
    slice_sizes = values(groups.cut.groupBy("key", "_slice").count(), "count")
    assert sum(slice_sizes) == 200_000
    assert max(slice_sizes) < 600_000 / skew.task_count(spark)


def test_unskewed_groups_use_a_single_shuffle(spark):
    df = spark.range(100_000).withColumn("key", F.col("id") % 500)
    groups = ordered.build_ordered_groups(df, ["key"], ["id"])
    scanned_groups = groups.scan(a=ordered.lag_measure("id")).scan(
        b=ordered.sum_before("a")
    )
    assert get_physical_plan(scanned_groups.rows).count("Exchange") == 1


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, how):
    skewed_df = make_skewed_df(spark, 1500, -1).union(make_skewed_df(spark, 1500, None))
    lookup_df = make_df_from_columns(
        spark, key=[-1, -1, 4, 5, None, 9999], label=list("abcdef")
    )
    joined_df = skew.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", how))


def test_lookup_table_is_broadcast_only_below_size_threshold(spark):
    skewed_df = make_skewed_df(spark, 100_000, -1)

    def get_join_plan(text_length):
        text = F.repeat(F.col("id").cast("string"), text_length).alias("text")
        lookup_df = spark.range(10).select(F.col("id").alias("key"), text)
        return get_physical_plan(skew.lookup_join(skewed_df, lookup_df, ["key"]))

    assert "_salt" not in get_join_plan(10)
    assert "_salt" in get_join_plan(4_000_000)


def test_session_gap_is_inclusive_and_crosses_midnight(spark):
    timestamps = [
        parse_datetime(f"2023-05-{text}")
        for text in ("01 23:50", "02 00:05", "02 00:21")
    ]
    events_df = make_df(
        spark,
        ({"at": ts} for ts in timestamps),
        schema_from_names(["at"], at=TimestampNTZType()),
    )
    ordered_events = ordered.build_ordered_groups(events_df, [], ["at"])
    sessions = values(label_sessions(ordered_events, 15), "session_start", "alone")
    assert sessions == [
        (timestamps[0], False),
        (timestamps[0], False),
        (timestamps[2], True),
    ]
