"""Deduplication and multiset operations on whole rows, with null-safe, exact comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.text import fingerprint
from kerbline.operators.ranking import count_by
from kerbline.operators.skew import aggregate_in_chunks, lookup_join, task_count
from kerbline.workspace import checkpoint_dataframe

_COPIES_PER_CHUNK = 5_000


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns."""
    return aggregate_in_chunks(df, df.columns, F.count("*").alias("_copies")).drop(
        "_copies"
    )


def surplus_duplicates(df: DataFrame) -> DataFrame:
    """Return the rows ``distinct_rows`` removes: n - 1 copies of a row that occurs n times."""
    return _replicate_rows(
        aggregate_in_chunks(df, df.columns, (F.count("*") - 1).alias("_copies"))
    )


def subtract_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Remove one matching row from ``df`` per row of ``other_df``: a skew-safe ``exceptAll``."""
    signed = df.withColumn("_sign", F.lit(1)).unionByName(
        other_df.withColumn("_sign", F.lit(-1))
    )
    return _replicate_rows(
        aggregate_in_chunks(signed, df.columns, F.sum("_sign").alias("_copies"))
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("collision_id",)) -> DataFrame:
    """Return duplicate keys with their counts of ``occurrences`` and distinct ``versions``.

    One version means exact duplicates; more mean conflicting rows. Null is treated as a key value.
    """
    # Adding zero normalizes -0.0 to 0.0, matching how ``distinct_rows`` compares them.
    columns = [
        F.col(name) + 0.0 if dtype == "double" else name for name, dtype in df.dtypes
    ]
    candidates = _filter_duplicate_keys(df, keys)
    return _summarize_by_key(
        count_by(candidates, *keys, fingerprint(columns), name="_copies"), keys
    )


def build_duplicate_audits(
    df: DataFrame, keys: Sequence[str] = ("collision_id",)
) -> dict[str, DataFrame]:
    """Compute the ``surplus_duplicates`` and ``duplicate_keys`` audits from one grouping."""
    candidates = _filter_duplicate_keys(df, keys)
    versions = checkpoint_dataframe(count_by(candidates, *df.columns, name="_copies"))
    return {
        "surplus_duplicates": _replicate_rows(
            versions.withColumn("_copies", F.col("_copies") - 1)
        ),
        "duplicate_keys": _summarize_by_key(versions, keys),
    }


def _filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows with a repeated key. Most keys are unique, so few duplicate candidates remain."""
    key = F.struct(*keys).alias("_key")
    duplicate_keys = (
        count_by(df, *keys, name="copies").filter(F.col("copies") > 1).select(key)
    )
    return lookup_join(df.select("*", key), duplicate_keys, ["_key"], "left_semi")


def _summarize_by_key(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    occurrences = F.sum("_copies").alias("occurrences")
    return versions.groupBy(*keys).agg(occurrences, F.count("*").alias("versions"))


def _replicate_rows(counts: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, splitting large counts into chunks across tasks."""
    copies = F.col("_copies")
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    chunks = counts.filter(copies > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), copies, chunk_size))
    )
    repartitioned_df = chunks.repartition(
        task_count(counts.sparkSession), *chunks.columns
    )
    chunk_end = F.least(copies, F.col("_first") + chunk_size - 1)
    return repartitioned_df.withColumn(
        "_copy", F.explode(F.sequence("_first", chunk_end))
    ).drop("_copies", "_first", "_copy")
