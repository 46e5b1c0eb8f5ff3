"""Data skew handling: hot key detection, size-checked broadcast joins and salted joins.

Work is measured in *slices*: a quarter of the average number of rows per task. A key is hot if a
sample shows that it spans more than five. The number of slices is derived from
``spark.sql.shuffle.partitions``, so the sample and the list of hot keys do not grow with the data.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.workspace import checkpoint_dataframe

# Session config keys with their defaults.
BROADCAST_BYTES_CONF = ("spark.kerbline.broadcastBytes", str(32 * 1024 * 1024))
MIN_SLICE_ROWS_CONF = ("spark.kerbline.minSliceRows", "2000")
CHUNK_ROWS_CONF = ("spark.kerbline.portionRows", "200000")

_SAMPLES_PER_SLICE = 32
_SLICES_PER_TASK = 4
_HOT_KEY_SLICE_THRESHOLD = 5
_FIXED_FIELD_BYTES = 16
# Up to this many partitions, Spark streams a shuffle to disk without buffering it.
_STREAMED_PARTITIONS = 200
_KEYS_PER_BLOOM_WORD = 4
_MAX_BLOOM_WORDS = 1 << 20


def task_count(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash that identifies hot keys. A hash collision only splits a key needlessly."""
    return F.xxhash64(F.lit(0), *keys)


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], *sample_aggregates: Column, row_weight: int = 1
) -> DataFrame | None:
    """Return one row per hot key with its ``key_hash``, estimated ``slices`` and sample aggregates.

    Returns None without sampling if there are too few rows for any key to be hot. Large rows count
    as ``row_weight`` regular rows towards the minimum slice size.
    """
    spark = df.sparkSession
    row_count = df.count()
    min_slice_rows = max(1, int(spark.conf.get(*MIN_SLICE_ROWS_CONF)) // row_weight)
    slice_rows = max(row_count / (_SLICES_PER_TASK * task_count(spark)), min_slice_rows)
    if row_count <= _HOT_KEY_SLICE_THRESHOLD * slice_rows:
        return None
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    num_slices = F.ceil(F.count("*") / (fraction * slice_rows)).cast("int")
    return (
        df.sample(fraction, seed=0)
        .groupBy(key_hash(keys).alias("key_hash"))
        .agg(num_slices.alias("slices"), *sample_aggregates)
        .filter(F.col("slices") > _HOT_KEY_SLICE_THRESHOLD)
    )


def aggregate_in_chunks(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(keys).agg(aggregates)`` for wide rows in mostly small groups.

    Map-side aggregation saves nothing for such rows and makes each task hold its whole input split.
    They are therefore repartitioned first, at about ``CHUNK_ROWS_CONF`` rows per task, and only hot
    keys are aggregated map-side. For more than 200 chunks, raise the session's shuffle partitions.
    """
    spark = df.sparkSession
    num_chunks = -(-df.count() // int(spark.conf.get(*CHUNK_ROWS_CONF)))
    if num_chunks <= 1:
        return df.groupBy(*keys).agg(*aggregates)
    max_partitions = max(_STREAMED_PARTITIONS, task_count(spark))
    num_partitions = min(
        max(num_chunks, spark.sparkContext.defaultParallelism), max_partitions
    )
    hot_keys = detect_hot_keys(df, keys)
    hot_hashes = (
        [] if hot_keys is None else [row["key_hash"] for row in hot_keys.collect()]
    )
    hashed_df = df.withColumn("_key_hash", key_hash(keys))
    is_hot = F.col("_key_hash").isin(hot_hashes)

    def aggregate_by_key(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy("_key_hash", *keys).agg(*aggregates).drop("_key_hash")

    non_hot_df = aggregate_by_key(
        hashed_df.filter(~is_hot).repartition(num_partitions, "_key_hash")
    )
    return (
        non_hot_df.union(aggregate_by_key(hashed_df.filter(is_hot)))
        if hot_hashes
        else non_hot_df
    )


def build_bloom_splitter(
    lookup_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Return a function that splits rows into possible ``lookup_df`` matches and non-matches.

    It avoids shuffling the rows by broadcasting a bounded-size Bloom filter, in which each key sets
    three bits of one word. False positives are rare, though they increase beyond about ten million
    keys; there are no false negatives. Key types must match ``lookup_df``, which is read twice.
    """
    num_words = min(lookup_df.count() // _KEYS_PER_BLOOM_WORD + 1, _MAX_BLOOM_WORDS)
    digest = key_hash(keys)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(digest, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    word_index = F.pmod(F.shiftright(digest, 18), F.lit(num_words))
    bloom_df = checkpoint_dataframe(
        lookup_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)

    def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
        return tuple(
            joined_df.filter(cond).drop(*bloom_df.columns)
            for cond in (may_match, ~may_match)
        )

    return split


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has few rows per key.

    The lookup table is checkpointed and its size estimated. It is broadcast if small enough, and
    joined by ``salted_join`` otherwise. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. The last two shuffle only the rows that ``build_bloom_splitter`` cannot rule out.
    """
    lookup_df = checkpoint_dataframe(lookup_df)
    if _can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    is_semi_or_anti = how in ("left_semi", "left_anti")
    if not is_semi_or_anti or df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        return salted_join(df, lookup_df, keys, how)
    candidate_df, unmatched_df = build_bloom_splitter(lookup_df, keys)(df)
    joined_df = salted_join(candidate_df, lookup_df, keys, how)
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df


def conditional_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Perform a left ``lookup_join`` for values needed only where ``condition`` is true.

    Other rows are never shuffled, and may get nulls even if their key is in the lookup table.
    """
    lookup_df = checkpoint_dataframe(lookup_df)
    if _can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    joined_df = salted_join(df.filter(condition), lookup_df, keys, "left")
    return joined_df.unionByName(
        df.filter(~condition.eqNullSafe(True)), allowMissingColumns=True
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting each hot key of ``df`` across as many tasks as it needs.

    Only the lookup rows for hot keys are replicated, once per salt value.
    """
    hot_keys = detect_hot_keys(df, keys)
    # Checkpoint the hot keys first, because both sides of the join must see the same sample.
    if hot_keys is None or (hot_keys := checkpoint_dataframe(hot_keys)).isEmpty():
        return df.join(lookup_df, list(keys), how)
    hot_keys = F.broadcast(hot_keys.toDF("_key_hash", "_salts"))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = input_df.withColumn("_key_hash", key_hash(keys)).join(
            hot_keys, "_key_hash", "left"
        )
        return tagged_df.select(*input_df.columns, salt.alias("_salt"))

    # Unlike a random salt, this one is deterministic across task retries. Including the partition
    # id spreads out exact duplicate rows.
    row_salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    joined_df = add_salt(df, row_salt).join(
        add_salt(lookup_df, all_salts), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt")


def _can_broadcast(df: DataFrame) -> bool:
    return _estimate_size_in_bytes(df) <= int(
        df.sparkSession.conf.get(*BROADCAST_BYTES_CONF)
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    row_bytes = F.lit(_FIXED_FIELD_BYTES * len(df.columns)).cast("bigint")
    for name, data_type in df.dtypes:
        if data_type.startswith(("string", "binary", "struct", "array", "map")):
            row_bytes += F.coalesce(
                F.octet_length(F.col(name).cast("string")), F.lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0
