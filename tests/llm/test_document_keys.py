"""Tests that rows with null ids remain distinct when their 32-bit text hashes collide."""

import pytest
from pyspark.sql import functions as F

from kerbline.llm.decontamination import drop_contaminated
from kerbline.llm.simhash import drop_near_duplicates
from tests.helpers import values
from tests.llm.corpora import BENCHMARK_SCHEMA, table


@pytest.fixture(scope="module")
def twins(spark):
    """Return two synthetic words whose 32-bit hashes collide."""
    words_df = spark.range(300_000).select(
        F.md5(F.col("id").cast("string")).alias("word")
    )
    groups_df = words_df.groupBy(F.hash("word")).agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )
    return groups_df.filter(F.size("words") == 2).first().words


def test_hash_collision_with_contaminated_row_does_not_drop_clean_row(spark, twins):
    documents_df = table(spark, [(None, word) for word in twins])
    clean_df = drop_contaminated(
        documents_df, table(spark, [(1, twins[0])], BENCHMARK_SCHEMA)
    )
    assert values(clean_df, "text") == twins[1:]


def test_rows_with_colliding_hashes_are_not_deduplicated(spark, twins):
    documents_df = table(spark, [(None, word) for word in twins])
    assert values(drop_near_duplicates(documents_df), "text") == twins
