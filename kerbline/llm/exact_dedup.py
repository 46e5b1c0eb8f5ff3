"""Sort-based exact deduplication.

Normalised texts are range-partitioned using sampled boundaries. Each task sorts its partition,
spilling to disk as needed, so duplicates become adjacent and a group ends where consecutive texts
differ. Equality is always decided by comparing bytes, never by a hash alone.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.corpus import ascii_lower, or_empty
from kerbline.operators.skew import detect_hot_keys, key_hash, lookup_join
from kerbline.workspace import checkpoint_dataframe

# The partition key is a text's prefix, a checksum of the full text and, if groups are skewed, a
# salt. It stays small regardless of text length, and can separate texts that share a prefix.
_PREFIX_BYTES = 64
_ROWS_PER_DOCUMENT = 40

KeepStrategy = Literal["smallest", "largest"]


def find_exact_duplicates(
    documents: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and normalised ``content`` per row.

    Among rows whose texts are equal after ``normalise``, exactly one is kept: the one with the
    smallest or largest id, with ties broken arbitrarily. Null text is treated as empty, and a null
    id is kept only if its group has no non-null id. Other columns are ignored. Empty input gives an
    empty result.
    """
    groups = _group_duplicates(documents.select("doc_id", "text"), keep, normalise)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "content")


def drop_exact_duplicates(
    documents: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    return _group_duplicates(documents, keep, normalise).filter("kept").select("row.*")


def _group_duplicates(
    documents: DataFrame, keep: KeepStrategy, normalise: Callable[[Column], Column]
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    id_agg, id_order = (
        (F.min, F.asc_nulls_last) if keep == "smallest" else (F.max, F.desc)
    )
    content = normalise(or_empty("row.text")).cast("binary")
    keyed = documents.select("doc_id", F.struct("*").alias("row")).withColumns(
        {
            "head": F.substring(content, 1, _PREFIX_BYTES),
            "checksum": F.xxhash64(content),
        }
    )
    keyed = _salt_skewed_groups(keyed)
    partition_cols = keyed.drop("doc_id", "row").columns
    # The range partitioning already satisfies this window, so it adds a sort but no second shuffle.
    # The content is recomputed after the shuffle to avoid shuffling two copies of each text.
    group_window = Window.partitionBy(*partition_cols, "content").orderBy(
        id_order("doc_id")
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    groups = (
        keyed.repartitionByRange(*partition_cols)
        .withColumn("content", content)
        .withColumns(
            {
                "keep_id": id_agg("doc_id").over(full_window),
                "group_size": F.count("*").over(full_window),
                "kept": F.row_number().over(group_window) == 1,
            }
        )
    )
    return _merge_salted_groups(groups, id_agg) if "slice" in partition_cols else groups


def _salt_skewed_groups(df: DataFrame) -> DataFrame:
    """Add a salt column, ``slice``, if any group is too large for one task.

    Salts start at 1 for skewed groups and are 0 for all others.
    """
    hot_keys = detect_hot_keys(df, ["checksum"], row_weight=_ROWS_PER_DOCUMENT)
    if hot_keys is None or (hot_keys := checkpoint_dataframe(hot_keys)).isEmpty():
        return df
    # Safe to broadcast: there are fewer hot keys than tasks.
    joined = df.join(
        F.broadcast(hot_keys), key_hash(["checksum"]) == F.col("key_hash"), "left"
    )
    salt = F.coalesce(F.pmod(F.hash("doc_id"), F.col("slices")) + 1, F.lit(0))
    return joined.select(*df.columns, salt.alias("slice"))


def _merge_salted_groups(
    groups: DataFrame, id_agg: Callable[[str], Column]
) -> DataFrame:
    """Combine ``keep_id`` and ``group_size`` across a group's salts, comparing one text per salt."""
    is_salted = F.col("slice") > 0
    totals = (
        groups.filter(is_salted & F.col("kept"))
        .groupBy(F.col("content").alias("sliced_content"))
        .agg(
            id_agg("keep_id").alias("overall_id"),
            F.sum("group_size").alias("overall_size"),
        )
    )
    keyed = groups.withColumn("sliced_content", F.when(is_salted, F.col("content")))
    keep_id = F.coalesce("overall_id", "keep_id")
    return lookup_join(keyed, totals, ["sliced_content"], "left").withColumns(
        {
            "kept": F.col("kept") & F.col("doc_id").eqNullSafe(keep_id),
            "keep_id": keep_id,
            "group_size": F.coalesce("overall_size", "group_size"),
        }
    )
