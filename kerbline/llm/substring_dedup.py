"""Deduplication of repeated word windows using difference-cover anchors.

A difference cover modulo ``period`` is a set of residues such that any two positions land in the
set after a common shift of less than ``period``. Anchors of ``window - period + 1`` words are
hashed at those positions only. Two identical windows therefore always share an anchor at the same
offset, even though only 4 of every 13 positions are hashed by default. Each shared anchor is then
expanded to the windows containing it, which are compared by 96-bit fingerprint to find the first
occurrence of each.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.anchors import (
    POSITION_FIELDS,
    build_position_columns,
    find_repeated_positions,
)
from kerbline.llm.arrays import (
    iter_chunks,
    merge_ranges,
    mix64,
    find_item_indices,
    concat_ranges,
    build_span_lists,
    split_words,
)
from kerbline.llm.corpus import KEY, select_keyed_text, materialize

_CHUNK_BYTES = 4 << 20
_MAX_SEARCH_PERIOD = 31
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start:long,end:long>>, text string"


def remove_repeated_windows(
    documents: DataFrame, window: int = 20, period: int = 13
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Text is split on ASCII
    whitespace. A larger ``period`` hashes fewer but shorter anchors and does not change the
    result.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, ``removed`` word ranges, and the
    remaining words joined by spaces as ``text``. Null text has no words. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as
    one document and get the same result. Other columns are ignored. Empty input gives empty output.
    """
    if window < 1 or period < 1:
        raise ValueError("The window and the period must be positive.")
    period = min(period, window)
    texts = select_keyed_text(documents)
    find_anchors = partial(
        _anchors, window=window, period=period, cover=difference_cover(period)
    )
    anchors = find_repeated_positions(texts.mapInArrow(find_anchors, POSITION_FIELDS))
    candidates = texts.join(_starts_by_document(anchors), list(KEY))
    expand_anchors = partial(_windows_around_anchors, window=window, period=period)
    windows = candidates.mapInArrow(
        expand_anchors, f"{POSITION_FIELDS}, check int"
    ).drop("shared")
    earliest_first = Window.partitionBy("route", "check").orderBy(*KEY, "start")
    flagged_windows = windows.withColumn(
        "later", F.col("later") | (F.rank().over(earliest_first) > 1)
    )
    annotated_texts = texts.join(
        _starts_by_document(flagged_windows.filter("later")), list(KEY), "left"
    )
    return annotated_texts.mapInArrow(
        partial(_remove_windows, window=window), f"doc_id long, {_RESULT_SCHEMA}"
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover modulo ``period``, of minimum size when the period is small."""
    if period > _MAX_SEARCH_PERIOD:
        step = isqrt(period)
        return tuple(
            sorted({*range(step), *(i % period for i in range(0, period + step, step))})
        )
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


def _starts_by_document(positions: DataFrame) -> DataFrame:
    return materialize(
        positions.groupBy(*KEY).agg(F.collect_set("start").alias("starts"))
    )


def _anchors(
    batches: Iterator[pa.RecordBatch], window: int, period: int, cover: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    length = window - period + 1
    in_cover = np.isin(np.arange(period), cover)
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        words, offsets = split_words(chunk["text"])
        sizes = np.diff(offsets)
        counts = np.where(sizes >= window, sizes - length + 1, 0)
        row = np.repeat(np.arange(len(sizes)), counts)
        start = concat_ranges(np.zeros_like(sizes), counts)
        is_anchor = in_cover[start % period]
        row, start = row[is_anchor], start[is_anchor]
        hashes = _sequence_hashes(_word_hashes(words)[0], offsets[row] + start, length)
        yield pa.record_batch(build_position_columns(chunk, row, start, hashes))


def _windows_around_anchors(
    batches: Iterator[pa.RecordBatch], window: int, period: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        words, offsets = split_words(chunk["text"])
        row, anchor = _flatten_starts(chunk, offsets)
        min_start = np.maximum(anchor - period + 1, offsets[row])
        max_start = np.minimum(anchor, offsets[row + 1] - window)
        starts, stops = merge_ranges(min_start, max_start + 1, offsets)
        positions = concat_ranges(starts, stops - starts)
        row = find_item_indices(offsets, positions)
        route_hash, check_hash = (
            _sequence_hashes(hashes, positions, window)
            for hashes in _word_hashes(words)
        )
        columns = build_position_columns(
            chunk, row, positions - offsets[row], route_hash, check_hash
        )
        # Known duplicates need no check hash, and zeros compress well in the shuffle.
        yield pa.record_batch(
            {**columns, "check": check_hash.astype(np.int32) * ~columns["later"]}
        )


def _remove_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        words, offsets = split_words(chunk["text"])
        _, duplicate_starts = _flatten_starts(chunk, offsets)
        starts, stops = merge_ranges(
            duplicate_starts, duplicate_starts + window, offsets
        )
        removed_positions = concat_ranges(starts, stops - starts)
        keep_mask = np.ones(len(words), bool)
        keep_mask[removed_positions] = False
        n_removed_before = np.searchsorted(removed_positions, offsets)
        remaining_words = pa.ListArray.from_arrays(
            offsets - n_removed_before, words.filter(keep_mask)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].cast(pa.int64()),
                "n_words": np.diff(offsets),
                "n_removed": np.diff(n_removed_before),
                "removed": build_span_lists(starts, stops, offsets),
                "text": pc.binary_join(remaining_words, " "),
            }
        )


def _flatten_starts(
    chunk: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and chunk-level word position of each entry in ``starts``."""
    counts = pc.list_value_length(chunk["starts"]).fill_null(0).to_numpy()
    row = np.repeat(np.arange(len(counts)), counts)
    return row, offsets[row] + chunk["starts"].flatten().to_numpy()


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Return two rows of independent 64-bit hashes, hashing each distinct word only once."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, distinct_words)), np.uint64
    )
    return digests.reshape(-1, 2).T.take(encoded.indices.to_numpy(), axis=1)


def _sequence_hashes(
    word_hashes: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + word_hashes[offset:].take(positions))
    return hashes
