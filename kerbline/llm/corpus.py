"""DataFrame utilities shared by the corpus operators."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kerbline.operators.ranking import count_by
from kerbline.operators.skew import lookup_join
from kerbline.workspace import new_scratch_path

# Composite document key that tolerates duplicate or null IDs: the ID (nulls last) and a text hash.
KEY = ("doc", "version")
KEY_FIELDS = "doc long, version int"
MAX_STRATA = 256

_MAX_ID = 2**63 - 1
_SURROGATE_ID_COUNT = 2**56
_SAMPLING_HASH_RANGE = 2**40
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # Percent-encoding protects non-ASCII letters from lower() and is much cheaper than translate().
    ascii_lowered = F.url_decode(F.lower(F.url_encode(text)))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        ascii_lowered
    )


def excerpt(text: str, max_chars: int) -> Column:
    """Extract a substring of up to ``max_chars`` at an offset derived from the text's hash."""
    max_offset = F.greatest(F.length(text) - max_chars, F.lit(0))
    return F.substring(text, F.pmod(F.hash(text), max_offset + 1) + 1, max_chars)


def key_columns() -> list[Column]:
    """Build the ``KEY`` columns for a document row.

    A 32-bit hash distinguishes the few texts that share an ID, but any number of rows may have a
    null ID. Those get a surrogate ID from the top of the 64-bit range, derived from a second hash.
    """
    text = or_empty("text")
    surrogate_id = _MAX_ID - F.pmod(F.xxhash64(text), F.lit(_SURROGATE_ID_COUNT))
    doc = F.coalesce(F.col("doc_id").cast("long"), surrogate_id)
    return [doc.alias("doc"), F.hash(text).alias("version")]


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, the ``KEY`` columns and ``text``, treating null text as empty."""
    return documents.select("doc_id", *key_columns(), or_empty("text").alias("text"))


def filter_by_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents whose ``KEY`` is in ``keys``."""
    keyed_df = documents.select(F.struct("*").alias("row"), *key_columns())
    return lookup_join(keyed_df, keys.select(*KEY).distinct(), KEY, how).select("row.*")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files.

    Spark would otherwise keep them until its next garbage collection, and a job that shuffles the
    corpus twice would need disk space for both copies.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    return spark.read.schema(df.schema).parquet(path)


def collect_training_sample(
    df: DataFrame,
    id_col: str,
    columns: Sequence[Column],
    limit: int,
    per: Column | None = None,
) -> list[Row]:
    """Collect a stratified sample of ``columns``, with up to ``limit`` rows per value of ``per``.

    Rows are sampled by a hash of ``id_col`` and their values, so the result is independent of
    partitioning and duplicates count once. Only about twice the limit is collected to the driver
    per stratum, regardless of its size. Raises ``ValueError`` for more than ``MAX_STRATA`` strata
    to keep the sample size bounded.
    """
    example = F.struct(*columns)
    hashed_df = df.select(
        (F.lit("all") if per is None else per).alias("stratum"),
        F.pmod(F.xxhash64(id_col, example), F.lit(_SAMPLING_HASH_RANGE)).alias("draw"),
        example.alias("example"),
    )
    stratum_counts = count_by(hashed_df, "stratum").head(MAX_STRATA + 1)
    if len(stratum_counts) > MAX_STRATA:
        raise ValueError(f"Cannot learn more than {MAX_STRATA} different labels.")
    if not stratum_counts:
        return []
    stratum_size = F.create_map(
        *(F.lit(value) for pair in stratum_counts for value in pair)
    )[F.col("stratum")]
    # The scaled hash approximates a row's rank within its stratum closely enough to avoid a sort.
    approx_rank = F.col("draw") / _SAMPLING_HASH_RANGE * stratum_size
    max_rank = 2 * limit + 20
    candidates_df = (
        hashed_df.filter(approx_rank < max_rank)
        .distinct()
        .orderBy(approx_rank)
        .limit(max_rank * len(stratum_counts))
    )
    sample, seen_counts = [], Counter()
    for row in candidates_df.collect():
        seen_counts[row.stratum] += 1
        if seen_counts[row.stratum] <= limit:
            sample.append(row.example)
    return sample
