"""Exact substring deduplication using suffix arrays.

A single suffix array over the corpus would run as one task, and arbitrary sharding would miss
duplicates across shards, so the data is partitioned by content. A *window* is a substring of the
minimum length, and its *anchor* is its minimizer: the smallest hash among its n-grams. Identical
windows have identical anchors. Consecutive windows with the same anchor form a *segment*, and
segments are partitioned by anchor.

To reduce the shuffle, segments with a unique anchor are filtered out, and identical segments are
deduplicated into one row with a count. Each shard then builds a suffix array on disk and uses its
longest common prefix (LCP) array to find duplicate windows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.anchors import (
    POSITION_FIELDS,
    build_position_columns,
    find_repeated_positions,
)
from kerbline.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    iter_chunks,
    concatenated_bytes,
    find_equal_runs,
    merge_ranges,
    mix64,
    find_item_indices,
    concat_ranges,
    build_span_lists,
)
from kerbline.llm.corpus import KEY, KEY_FIELDS, select_keyed_text, materialize
from kerbline.llm.suffix_array import ScratchSpace
from kerbline.llm.suffix_search import (
    EVERY_PHASE,
    REPEAT_FIELDS,
    SYMBOL_BYTES,
    search_shard,
)
from kerbline.operators.skew import salted_join, task_count

_CHUNK_BYTES = 1 << 20
_HASH_BATCH_SIZE = 1 << 15
_SAMPLED_DOCUMENTS_PER_TASK = 16
_MIN_HOT_ANCHOR_SEGMENTS = 32
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_POSITIONS_SCHEMA = f"{POSITION_FIELDS}, size int, anchor long, phase byte"
_CONTENTS_SCHEMA = (
    f"{KEY_FIELDS}, start int, anchor long, phase byte, digest binary, content binary"
)
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary"


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 200, scratch: ScratchSpace = ScratchSpace()
) -> DataFrame:
    """Remove every repeated substring of at least ``min_length`` UTF-8 bytes.

    All occurrences are removed, including overlapping ones. Matches never span document boundaries.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the merged
    ``removed`` byte ranges and the ``kept`` bytes, which may contain partial characters. Null text
    is treated as empty. IDs may be null or duplicated. Each row counts as an occurrence, so
    duplicate rows match each other. Other columns are ignored, and empty input gives empty output.
    """
    if min_length < 1:
        raise ValueError("The minimum length must be positive.")
    texts = select_keyed_text(documents)
    segmenter = _detect_hot_anchors(texts, _Segmenter(min_length))
    segments = _segments_with_shared_anchors(texts, segmenter)
    copy_count = F.count("*").alias("copies")
    distinct_segments = segments.groupBy("anchor", "digest", "phase", "content").agg(
        copy_count
    )
    shards = distinct_segments.repartition(task_count(documents.sparkSession), "anchor")
    search = partial(
        search_shard, length=min_length, scratch=scratch, chunk_bytes=_CHUNK_BYTES
    )
    repeats = materialize(shards.mapInArrow(search, REPEAT_FIELDS))
    occurrences = salted_join(
        segments.drop("phase", "content"), repeats, ["anchor", "digest"]
    )
    span = F.struct(
        (F.col("start") + F.col("low")).alias("start"), F.col("high") - F.col("low")
    )
    spans = materialize(
        occurrences.groupBy(*KEY).agg(F.collect_set(span).alias("listed"))
    )
    return texts.join(spans, list(KEY), "left").mapInArrow(
        _remove_byte_ranges, f"doc_id long, {_RESULT_SCHEMA}"
    )


class _Segments(NamedTuple):
    """Segment metadata as parallel arrays.

    A segment with phase ``EVERY_PHASE`` contains its anchor more than once, so it may have
    internal repeats.
    """

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    phase: np.ndarray


@dataclass(frozen=True)
class _Segmenter:
    """Splits texts into segments, using longer n-grams for the hot anchors in ``crowded``."""

    length: int
    crowded: tuple[np.ndarray, ...] = ()

    @property
    def grams(self) -> list[int]:
        """The n-gram size at each level. The last level hashes the entire window."""
        return sorted(
            {max(1, self.length * percent // 100) for percent in (16, 60, 90, 100)}
        )

    def segments(self, chunk: pa.RecordBatch) -> _Segments:
        """Return all segments in a chunk of documents."""
        data, offsets = concatenated_bytes(chunk["text"])
        anchors = np.empty(max(0, len(data) - self.length + 1), np.uint64)
        positions = np.empty(len(anchors), np.int64)
        for start in range(0, len(anchors), _HASH_BATCH_SIZE):
            stop = start + _HASH_BATCH_SIZE
            anchors[start:stop], local_positions = self._anchors(
                data[start : stop + self.length - 1]
            )
            np.add(local_positions, start, out=positions[start:stop])
        boundaries = np.union1d(find_equal_runs(anchors)[0], offsets)
        row = find_item_indices(offsets, boundaries[:-1])
        stops = np.minimum(boundaries[1:], offsets[row + 1] - self.length + 1)
        # Periodic text has the same anchor throughout, so split long runs to cap the segment size.
        counts = np.maximum(0, -((boundaries[:-1] - stops) // self.length))
        starts = (
            boundaries[:-1].repeat(counts)
            + concat_ranges(np.zeros_like(counts), counts) * self.length
        )
        sizes = np.minimum(stops.repeat(counts) - starts, self.length) + self.length - 1
        row = row.repeat(counts)
        is_periodic = positions[starts] != positions[starts + sizes - self.length]
        phase = np.where(
            is_periodic, EVERY_PHASE, (positions[starts] - starts) % SYMBOL_BYTES
        )
        anchor = anchors[starts].view(np.int64)
        return _Segments(
            row, starts - offsets[row], sizes, anchor, phase.astype(np.int8)
        )

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        anchors, positions = _compute_minimizers(data, self.grams[0], self.length)
        for hot_anchors, ngram_size in zip(self.crowded, self.grams[1:]):
            starts, stops = find_equal_runs(anchors)
            is_hot = np.isin(anchors[starts].view(np.int64), hot_anchors)
            if not is_hot.any():
                break
            for current, rehashed in zip(
                (anchors, positions), _compute_minimizers(data, ngram_size, self.length)
            ):
                np.copyto(current, rehashed, where=is_hot.repeat(stops - starts))
        return anchors, positions


def _detect_hot_anchors(texts: DataFrame, segmenter: _Segmenter) -> _Segmenter:
    """Return a segmenter that records the anchors with enough distinct segments to skew a shard.

    Hot anchors are detected from a sample, and each level has fewer of them than there are tasks.
    They only affect partitioning: the result is the same whichever anchors are selected.
    """
    num_tasks = task_count(texts.sparkSession)
    fraction = min(1.0, _SAMPLED_DOCUMENTS_PER_TASK * num_tasks / max(1, texts.count()))
    sample = materialize(texts.sample(fraction, seed=0))
    for _ in segmenter.grams[1:]:
        segments = materialize(
            sample.mapInArrow(
                partial(_extract_segment_contents, segmenter.segments), _CONTENTS_SCHEMA
            )
        )
        distinct_segments = segments.select("anchor", "digest").distinct()
        threshold = max(_MIN_HOT_ANCHOR_SEGMENTS, segments.count() / num_tasks)
        hot_anchor_rows = (
            distinct_segments.groupBy("anchor")
            .count()
            .filter(F.col("count") > threshold)
            .collect()
        )
        if not hot_anchor_rows:
            break
        hot_anchors = np.array([row.anchor for row in hot_anchor_rows])
        segmenter = replace(segmenter, crowded=(*segmenter.crowded, hot_anchors))
    return segmenter


def _segments_with_shared_anchors(texts: DataFrame, segmenter: _Segmenter) -> DataFrame:
    positions = texts.mapInArrow(
        partial(_extract_segment_positions, segmenter), _POSITIONS_SCHEMA
    )
    segment_set = F.collect_set(F.struct("start", "size", "anchor", "phase")).alias(
        "listed"
    )
    candidates = materialize(
        find_repeated_positions(positions).groupBy(*KEY).agg(segment_set)
    )
    return materialize(
        texts.join(candidates, list(KEY)).mapInArrow(
            partial(_extract_segment_contents, _flatten_listed_structs),
            _CONTENTS_SCHEMA,
        )
    )


def _extract_segment_positions(
    segmenter: _Segmenter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        row, start, size, anchor, phase = segmenter.segments(chunk)
        columns = build_position_columns(chunk, row, start, anchor.view(np.uint64))
        columns["shared"] |= phase == EVERY_PHASE
        columns |= {"size": size.astype(np.int32), "anchor": anchor, "phase": phase}
        yield pa.record_batch(columns)


def _extract_segment_contents(
    segments_of: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        row, start, size, anchor, phase = segments_of(chunk)
        spans = zip(row.tolist(), start.tolist(), (start + size).tolist())
        contents = [texts[row_index][low:high] for row_index, low, high in spans]
        yield pa.record_batch(
            {
                **{name: chunk[name].take(row) for name in KEY},
                "start": start.astype(np.int32),
                "anchor": anchor,
                "phase": phase,
                "digest": pa.array(map(xxhash.xxh3_128_digest, contents), pa.binary()),
                "content": pa.array(contents, pa.binary()),
            }
        )


def _compute_minimizers(
    data: np.ndarray, ngram_size: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each window's minimum-hash n-gram, leftmost on ties.

    Only the upper 32 bits of each hash are compared, leaving the lower 32 for the position.
    """
    width = min(8, 1 << (ngram_size.bit_length() - 1))
    packed = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    values = packed.astype(np.uint64)
    while width < ngram_size:
        step = min(width, ngram_size - width)
        values = mix64(mix64(values[:-step])) + values[step:]
        width = width + step
    hashes = mix64(values)
    values = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    while width < length:
        step = min(width - ngram_size + 1, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    positions = (values & _LOW_32_BITS_MASK).view(np.int64)
    return hashes.take(positions), positions


def _flatten_listed_structs(chunk: pa.RecordBatch) -> list[np.ndarray]:
    """Flatten the ``listed`` column into row indices followed by one array per struct field."""
    counts = pc.list_value_length(chunk["listed"]).fill_null(0).to_numpy()
    fields = chunk["listed"].flatten().flatten()
    return [
        np.arange(len(counts)).repeat(counts),
        *(field.to_numpy() for field in fields),
    ]


def _remove_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        data, offsets = concatenated_bytes(chunk["text"])
        row, start, size = _flatten_listed_structs(chunk)
        starts, stops = merge_ranges(
            offsets[row] + start, offsets[row] + start + size, offsets
        )
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
        )
        retained_bytes = data[
            (np.arange(len(boundaries) - 1) % 2 == 0).repeat(np.diff(boundaries))
        ]
        cumulative_removed = sizes_to_offsets(stops - starts)[
            np.searchsorted(starts, offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].cast(pa.int64()),
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(cumulative_removed),
                "removed": build_span_lists(starts, stops, offsets),
                "kept": to_binary_array(retained_bytes, offsets - cumulative_removed),
            }
        )
