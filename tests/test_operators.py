from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from kerbline.operators import columns, duplicates, ranking, versions
from kerbline.schema import schema_from_names
from tests.helpers import make_df_from_columns, values


def test_cast_skips_missing_and_already_typed_columns(spark):
    df = make_df_from_columns(spark, a=["1", "x"], b=[1.5, 2.5])
    typed_df = columns.cast_columns(df, {"a": "int", "b": "int", "c": "double"})
    assert values(typed_df) == [(None, 2.5), (1, 1.5)]


def test_conform_to_schema_reorders_drops_and_fills_columns(spark):
    df = make_df_from_columns(spark, c=["c"], x=[0], a=["a"])
    schema = schema_from_names("abc", b=IntegerType())
    assert columns.conform_to_schema(df, schema).dtypes == [
        ("a", "string"),
        ("b", "int"),
        ("c", "string"),
    ]
    assert columns.conform_to_schema(df, schema, fill_missing=False).columns == [
        "a",
        "c",
    ]


def test_sanitize_names_preserves_case(spark):
    df = make_df_from_columns(spark, **{"ZIP CODE": [1], "On Street Name": [2]})
    assert columns.sanitize_names(df).columns == ["ZIP_CODE", "On_Street_Name"]


def test_batches_with_different_columns_are_unioned_by_name(spark):
    first_df = make_df_from_columns(spark, a=[1], b=[2])
    second_df = make_df_from_columns(spark, c=[4], a=[3])
    union_df = columns.union_batches([first_df, second_df, first_df])
    assert values(union_df, "a", "b", "c") == [(1, 2, None), (1, 2, None), (3, None, 4)]


def test_melt_keeps_slots_paired_and_numbered(spark):
    df = make_df_from_columns(
        spark, id=[1, 2], a1=["p", None], a2=["q", "r"], b1=[5, 6], b2=[7, 8]
    )
    melted_df = columns.melt_slots(df, ["id"], a=["a1", "a2"], b=["b1", "b2"])
    assert values(melted_df) == [
        (1, 1, "p", 5),
        (1, 2, "q", 7),
        (2, 1, None, 6),
        (2, 2, "r", 8),
    ]


def test_rankings_break_ties_by_key(spark):
    totals_df = make_df_from_columns(
        spark, group=list("xxxyy"), key=list("cbaed"), n=[2, 2, 1, 5, 5]
    )
    assert values(ranking.top_k(totals_df, "n", ["key"], 3), "rank", "key") == [
        (1, "d"),
        (2, "e"),
        (3, "b"),
    ]
    assert values(
        ranking.top_k_per_group(totals_df, ["group"], "n", ["key"], 1), "key"
    ) == ["b", "d"]


def test_latest_and_earliest_records_keep_entire_row_including_nulls(spark):
    df = make_df_from_columns(
        spark, id=[1, 1, 1], at=[5, 9, 9], n=[3, 1, 2], text=["a", "b", None]
    )
    assert values(versions.get_latest_records(df, ["id"], ["at", "n"]), "text") == [
        None
    ]
    assert values(versions.get_earliest_records(df, ["id"], ["at", "n"]), "text") == [
        "a"
    ]


def test_distinct_and_duplicate_rows_reconstruct_input(spark):
    texts = ["a", "a", "a", "A", "", None, None]
    df = make_df_from_columns(spark, text=texts)
    duplicate_texts = values(duplicates.surplus_duplicates(df), "text")
    assert duplicate_texts == [None, "a", "a"]
    assert Counter(
        duplicate_texts + values(duplicates.distinct_rows(df), "text")
    ) == Counter(texts)


def test_subtract_rows_matches_except_all(spark):
    left_df = make_df_from_columns(spark, text=["a", "a", "a", "b", None, None])
    right_df = make_df_from_columns(spark, text=["a", "b", "b", "c", None])
    assert values(duplicates.subtract_rows(left_df, right_df)) == values(
        left_df.exceptAll(right_df)
    )


def test_duplicates_of_one_row_are_distributed_across_partitions(spark):
    duplicates_df = duplicates.surplus_duplicates(
        spark.range(200_001).select(F.lit("same").alias("a"))
    )
    partition_sizes = values(
        duplicates_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 200_000 / 3
