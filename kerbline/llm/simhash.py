"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``radius`` share a *variant* within half the radius
(rounded up) of both. Each distinct fingerprint therefore emits its half-radius Hamming ball, the
variants are shuffled, and fingerprints that collide on a variant are verified and linked. Each is
linked to just one representative per variant, giving the same connected components as all pairs.

A ball of radius 2 has 2081 variants, so they are shuffled in packed form. A variant's bucket is the
XOR of its bit groups, which takes few distinct values over a ball, and one row represents all of a
fingerprint's variants in one bucket. The task processing that bucket expands and sorts them.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from math import comb
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import find_equal_runs
from kerbline.llm.corpus import (
    KEY,
    KEY_FIELDS,
    filter_by_key,
    key_columns,
    select_keyed_text,
    materialize,
)
from kerbline.operators.components import component_members
from kerbline.operators.skew import lookup_join, salted_join, task_count

_BITS = 64
_SEED = 42
_VARIANTS_PER_BUCKET = 1 << 20
_BUCKETS_PER_TASK = 8
_VOTE_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle counts as
    one shingle; null or blank text has fingerprint 0 and is matched like any other. Rows are
    matched on text alone, even if ids are duplicated. ``component_id`` is the group's minimum id,
    and is null only if all its ids are. Other columns are ignored. Empty input gives empty output.
    """
    groups = _group_near_duplicates(documents, shingle_words, radius)
    return groups.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row with the minimum id per ``find_near_duplicates`` group, with all its columns."""
    is_leader = (F.col("doc") == F.col("leader.doc")) & (
        F.col("version") == F.col("leader.version")
    )
    groups = _group_near_duplicates(documents, shingle_words, radius)
    key_counts = groups.groupBy(*KEY, is_leader.alias("leads")).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1))
    )
    unique_leader_rows = filter_by_key(documents, duplicate_keys, "left_anti")
    duplicate_leader_keys = duplicate_keys.filter("leads")
    if duplicate_leader_keys.isEmpty():
        return unique_leader_rows
    duplicate_leader_rows = filter_by_key(documents, duplicate_leader_keys, "left_semi")
    keyed_rows = duplicate_leader_rows.select(
        F.struct("*").alias("row"), *key_columns()
    )
    return unique_leader_rows.union(
        keyed_rows.dropDuplicates(list(KEY)).select("row.*")
    )


def build_fingerprint_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct fingerprints.

    Every pair within Hamming distance ``radius`` is connected, directly or transitively.
    """
    half_radius = (radius + 1) // 2
    n_variants = fingerprints.count() * sum(
        comb(_BITS, n_flips) for n_flips in range(half_radius + 1)
    )
    n_tasks = task_count(fingerprints.sparkSession)
    width = (
        max(n_variants // _VARIANTS_PER_BUCKET, _BUCKETS_PER_TASK * n_tasks) - 1
    ).bit_length()
    masks = _masks_by_shift(half_radius, width)
    packed = fingerprints.select(
        "fingerprint",
        _bucket(F.col("fingerprint"), width).alias("home"),
        F.explode(F.lit(list(masks))).alias("shift"),
    ).select(
        F.col("home").bitwiseXOR(F.col("shift")).alias("bucket"), "shift", "fingerprint"
    )

    def link_collisions(bucket: pa.Table) -> pa.Table:
        return _link_bucket_collisions(bucket, masks)

    buckets = packed.repartition(n_tasks, "bucket").groupBy("bucket")
    candidate_pairs = buckets.applyInArrow(link_collisions, "a long, b long").distinct()
    return candidate_pairs.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    )


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, with the key and id of its group's ``leader``."""
    if shingle_words < 1 or radius < 0:
        raise ValueError("A shingle needs a word, and the radius cannot be negative.")
    schema = f"doc_id long, {KEY_FIELDS}, fingerprint long"
    hashed_docs = materialize(
        select_keyed_text(documents).mapInArrow(
            partial(_simhash_batches, shingle_words), schema
        )
    )
    min_key = F.min(F.struct(*KEY, "doc_id")).alias("leader")
    fingerprints = materialize(hashed_docs.groupBy("fingerprint").agg(min_key))
    members = component_members(
        materialize(build_fingerprint_edges(fingerprints, radius))
    )
    linked = materialize(
        fingerprints.join(members.toDF("fingerprint", "component"), "fingerprint")
    )
    leaders = linked.groupBy("component").agg(F.min("leader").alias("leader"))
    with_leaders = lookup_join(linked.drop("leader"), leaders, ["component"]).drop(
        "component"
    )
    singletons = fingerprints.join(linked, "fingerprint", "left_anti")
    return salted_join(
        hashed_docs, materialize(singletons.unionByName(with_leaders)), ["fingerprint"]
    )


def _simhash_batches(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            _compute_simhash(text.as_py(), size)
            for text in batch["text"].cast(pa.binary())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                **{name: batch[name] for name in KEY},
                "fingerprint": np.array(fingerprints, np.int64),
            }
        )


def _compute_simhash(text: bytes, size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    votes = np.zeros(_BITS, np.int64)
    for offset in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[offset : offset + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _bucket(fingerprint: Column, width: int) -> Column:
    """XOR-fold a fingerprint to ``width`` bits. Flipping bit i flips output bit i mod width."""
    groups = (
        F.shiftrightunsigned(fingerprint, offset) for offset in range(0, _BITS, width)
    )
    return reduce(Column.bitwiseXOR, groups).bitwiseAND((1 << width) - 1)


def _masks_by_shift(max_flips: int, width: int) -> dict[int, np.ndarray]:
    """Return all masks with up to ``max_flips`` set bits, keyed by the bucket id bits they flip."""
    masks = defaultdict(list)
    for n_flips in range(max_flips + 1):
        for bits in combinations(range(_BITS), n_flips):
            shift = reduce(xor, (1 << bit % width for bit in bits), 0)
            masks[shift].append(sum(1 << bit for bit in bits))
    return {shift: np.array(group, np.uint64) for shift, group in masks.items()}


def _link_bucket_collisions(bucket: pa.Table, masks: dict[int, np.ndarray]) -> pa.Table:
    """Link the fingerprints that share a variant to the one nearest to that variant."""
    bucket = bucket.sort_by("shift")
    shifts = bucket["shift"].to_numpy()
    fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
    groups = [
        (fingerprints[start:stop], masks[shifts[start]])
        for start, stop in zip(*find_equal_runs(shifts))
    ]
    variants = np.concatenate(
        [(group[:, None] ^ flip_masks).ravel() for group, flip_masks in groups]
    )
    sources = np.concatenate(
        [group.repeat(len(flip_masks)) for group, flip_masks in groups]
    )
    order = variants.argsort()
    sorted_variants = variants[order]
    duplicate_indices = np.flatnonzero(sorted_variants[1:] == sorted_variants[:-1])
    collision_indices = order[np.union1d(duplicate_indices, duplicate_indices + 1)]
    variants = variants[collision_indices]
    sources = sources[collision_indices]
    sources = sources[
        np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    ]
    starts, stops = find_equal_runs(variants)
    nearest = sources[starts].repeat(stops - starts)
    pairs = np.sort(
        np.stack([nearest, sources])[:, nearest != sources].view(np.int64), axis=0
    )
    # Deduplicate the edges, since close fingerprints collide on over a hundred variants.
    edges = pa.table({"a": pairs[0], "b": pairs[1]})
    return edges.group_by(["a", "b"], use_threads=False).aggregate([])
