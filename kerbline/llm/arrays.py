"""NumPy and Arrow array utilities for executor-side code."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` of a text column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, stop in zip(
            *find_equal_runs(sizes_to_offsets(sizes)[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position, given the item ``offsets``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return start and stop indices for runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    np.not_equal(columns[0][1:], columns[0][:-1], out=is_boundary[1:-1])
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:]


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each item delimited by ``offsets``."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    has_gap = np.zeros(len(starts), bool)
    has_gap[1:] = starts[1:] > max_stops[:-1]
    run_starts, run_stops = find_equal_runs(
        np.cumsum(has_gap), find_item_indices(offsets, starts)
    )
    return starts[run_starts], max_stops[run_stops - 1]


def build_span_lists(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted ranges into a span list per item, with item-relative ``start`` and ``end``."""
    item_starts = offsets[find_item_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - item_starts, stops - item_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning a flat word array and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    is_empty = pc.binary_length(words).to_numpy() == 0
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    return words.filter(~is_empty), offsets - np.searchsorted(
        np.flatnonzero(is_empty), offsets
    )


def concatenated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and byte offsets of ``texts``, which must not contain nulls."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    # Force a copy so that a sliced array's buffer starts at its own first value.
    data = pa.concat_arrays([texts, texts[:0]]).buffers()[-1]
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting the bytes of ``data`` at 64-bit ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _GOLDEN_RATIO_64
    values ^= values >> np.uint64(29)
    return values
