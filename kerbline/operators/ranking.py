"""Counting and ranking. Ties are broken by key, so rankings are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: Column | str, name: str = "collisions") -> DataFrame:
    """Count rows per key. Map-side partial aggregation means hot keys add no extra cost."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def mode_per_group(df: DataFrame, group_keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's mode (``winner``), its ``share`` of rows and the row count (``votes``)."""
    counts = count_by(df, *group_keys, column, name="tally")
    return counts.groupBy(*group_keys).agg(
        F.min_by(column, F.struct(-F.col("tally"), column)).alias("winner"),
        (F.max("tally") / F.sum("tally")).alias("share"),
        F.sum("tally").alias("votes"),
    )


def with_rank(totals: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Add a consecutive, 1-based ``rank`` ordered by ``measure`` descending.

    The window runs in a single task, so use this only on small inputs, such as one row per borough.
    """
    return totals.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc(measure), *keys))
    )


def top_k(totals: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    return with_rank(totals.orderBy(F.desc(measure), *keys).limit(k), measure, keys)


def top_k_per_group(
    totals: DataFrame,
    group_keys: Sequence[str],
    measure: str,
    keys: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark applies the limit within each task before the shuffle, so a group may be of any size.
    """
    window = Window.partitionBy(*group_keys).orderBy(F.desc(measure), *keys)
    return totals.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
