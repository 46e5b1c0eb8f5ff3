"""Duplicate window detection within a shard of segments, using suffix and LCP arrays.

Identical windows have their anchor at the same offset. Segments are therefore padded to align their
anchors to three-byte boundaries, and every three bytes are encoded as one symbol for suffix
sorting. Identical windows then span identical symbols and are grouped together in the suffix array.
Comparing the remaining bytes before and after those symbols confirms an exact match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kerbline.llm.arrays import (
    sizes_to_offsets,
    iter_chunks,
    concatenated_bytes,
    find_equal_runs,
    merge_ranges,
    find_item_indices,
    concat_ranges,
)
from kerbline.llm.suffix_array import ScratchSpace, SuffixArray, sort_suffixes

SYMBOL_BYTES = 3
# A segment's phase is its anchor offset modulo SYMBOL_BYTES, or this sentinel if its anchor repeats.
EVERY_PHASE = -1
REPEAT_FIELDS = "anchor long, digest binary, low int, high int"

_SLOTS_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "digest": pa.binary(),
        "padding": pa.int64(),
        "size": pa.int64(),
    }
)


def search_shard(
    batches: Iterator[pa.RecordBatch],
    length: int,
    scratch: ScratchSpace,
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges covered by repeated ``length``-byte windows in each segment of a shard.

    Input rows have ``anchor``, ``digest``, ``phase``, ``content`` and a ``copies`` count.
    """
    with scratch.file() as text_file, scratch.file() as weight_file, scratch.file() as slot_file:
        with pa.ipc.new_stream(slot_file, _SLOTS_SCHEMA) as writer:
            for chunk in iter_chunks(batches, "content", chunk_bytes):
                slots, text, weights = _pack_segments(chunk, length)
                writer.write(slots)
                text_file.write(text)
                weight_file.write(weights)
        if not text_file.tell():
            return
        text, weights = (
            np.asarray(np.memmap(f, np.uint8, "r")) for f in (text_file, weight_file)
        )
        is_repeated = _mark_repeated_windows(text, weights, length, scratch)
        slot_file.seek(0)
        for slots in pa.ipc.open_stream(slot_file):
            offsets = sizes_to_offsets(slots["size"].to_numpy())
            windows, is_repeated = (
                np.flatnonzero(is_repeated[: offsets[-1]]),
                is_repeated[offsets[-1] :],
            )
            starts, stops = merge_ranges(windows, windows + length, offsets)
            row = find_item_indices(offsets, starts)
            segment_starts = offsets[row] + slots["padding"].to_numpy()[row]
            yield pa.record_batch(
                {
                    "anchor": slots["anchor"].take(row),
                    "digest": slots["digest"].take(row),
                    "low": (starts - segment_starts).astype(np.int32),
                    "high": (stops - segment_starts).astype(np.int32),
                }
            )


def _pack_segments(
    chunk: pa.RecordBatch, length: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Pack segments into symbol-aligned slots and return the slot metadata, bytes and weights.

    A byte's weight is 0 if no window starts there, 2 if the segment has duplicates, and 1 otherwise.
    """
    phase = chunk["phase"].to_numpy()
    alignment_counts = np.where(phase == EVERY_PHASE, SYMBOL_BYTES, 1)
    padding = -concat_ranges(phase, alignment_counts) % SYMBOL_BYTES
    chunk = chunk.take(np.arange(len(chunk)).repeat(alignment_counts))
    data, offsets = concatenated_bytes(chunk["content"])
    sizes = np.diff(offsets)
    slot_sizes = -(-(padding + sizes) // SYMBOL_BYTES) * SYMBOL_BYTES
    segment_starts = sizes_to_offsets(slot_sizes)[:-1] + padding
    text, weights = np.zeros((2, slot_sizes.sum()), np.uint8)
    text[concat_ranges(segment_starts, sizes)] = data
    window_counts = sizes - length + 1
    weights[concat_ranges(segment_starts, window_counts)] = np.minimum(
        chunk["copies"].to_numpy(), 2
    ).repeat(window_counts)
    slots = pa.record_batch(
        [chunk["anchor"], chunk["digest"], padding, slot_sizes], schema=_SLOTS_SCHEMA
    )
    return slots, text, weights


def _mark_repeated_windows(
    text: np.ndarray, weights: np.ndarray, length: int, scratch: ScratchSpace
) -> np.ndarray:
    """Return a mask of the windows that have weight 2 or match another window."""
    min_lcp = max(0, (length + 1) // SYMBOL_BYTES - 1)
    suffixes = sort_suffixes(*_encode_symbols(text, scratch), max(1, min_lcp), scratch)
    is_repeated = scratch.zeros(len(weights), bool)
    for head_size in range(min(SYMBOL_BYTES, length)):
        tail_offset = head_size + min_lcp * SYMBOL_BYTES
        pending_windows = pending_groups = np.empty(0, np.int64)
        for windows, groups in _iter_sorted_windows(
            suffixes, weights, head_size, min_lcp, scratch
        ):
            is_repeated[windows.compress(weights.take(windows) > 1)] = True
            windows = np.append(pending_windows, windows)
            groups = np.append(pending_groups, groups)
            # Windows that match from their first full symbol onwards are adjacent in suffix order.
            starts, stops = find_equal_runs(
                groups, _pack_bytes(text, windows + tail_offset, length - tail_offset)
            )
            run_ids = np.arange(len(starts)).repeat(stops - starts)
            keys = run_ids << 8 * head_size | _pack_bytes(text, windows, head_size)
            order = keys.argsort(kind="stable")
            key_starts, key_stops = find_equal_runs(keys.take(order))
            is_repeated[
                windows.take(
                    order.compress(
                        (key_stops - key_starts > 1).repeat(key_stops - key_starts)
                    )
                )
            ] = True
            # The last run may continue in the next block, so carry over one window per distinct key.
            pending_indices = order.take(key_starts.compress(key_starts >= starts[-1]))
            pending_windows = windows.take(pending_indices)
            pending_groups = groups.take(pending_indices)
    return is_repeated


def _iter_sorted_windows(
    suffixes: SuffixArray,
    weights: np.ndarray,
    head_size: int,
    min_lcp: int,
    scratch: ScratchSpace,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of windows starting ``head_size`` bytes before a suffix, with their group IDs.

    Suffixes that share their first ``min_lcp`` symbols have the same group ID.
    """
    group_offset = 0
    for block in scratch.blocks(len(suffixes.positions)):
        groups = group_offset + np.cumsum(suffixes.lcps[block] < min_lcp)
        starts = suffixes.positions[block].astype(np.int64) * SYMBOL_BYTES - head_size
        is_window = (weights.take(starts) > 0) & (starts >= 0)
        if is_window.any():
            yield starts.compress(is_window), groups.compress(is_window)
        group_offset = groups[-1]


def _encode_symbols(text: np.ndarray, scratch: ScratchSpace) -> tuple[np.ndarray, int]:
    """Return the dense rank of each three-byte symbol and the alphabet size."""
    symbols = scratch.zeros(len(text) // SYMBOL_BYTES, np.int32)
    seen = np.zeros(256**SYMBOL_BYTES, bool)
    for block in scratch.blocks(len(symbols)):
        packed = _pack_bytes(
            text, np.arange(block.start, block.stop) * SYMBOL_BYTES, SYMBOL_BYTES
        )
        symbols[block], seen[packed] = packed, True
    alphabet = np.flatnonzero(seen)
    ranks = np.empty(len(seen), np.int32)
    ranks[alphabet] = np.arange(len(alphabet), dtype=np.int32)
    for block in scratch.blocks(len(symbols)):
        symbols[block] = ranks.take(symbols[block])
    return symbols, len(alphabet)


def _pack_bytes(text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Pack the ``size`` bytes at each start into a big-endian integer, preserving sort order."""
    packed = np.zeros(len(starts), np.int64)
    for offset in range(size):
        packed = packed << 8 | text[offset:].take(starts)
    return packed
