"""Suffix and longest common prefix (LCP) arrays for one shard, built by external induced sorting.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A suffix is *S-type* (``small``) if it sorts before the next one and *L-type* (large) otherwise. An
S-type suffix preceded by an L-type one is a leftmost S-type, or *LMS*, suffix (``seeds``). Once
the LMS suffixes are sorted, one ascending and one descending pass over a priority queue induce the
order of all suffixes, along with their LCPs. The LMS suffixes are sorted by recursing on a reduced
text at most half as long.

All arrays are processed in blocks. Any array above a size threshold, including the queues, spills
to a memory-mapped file, so memory usage is bounded regardless of shard size.
"""

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import IO, NamedTuple

import numpy as np
from numpy.typing import DTypeLike

from kerbline.llm.arrays import find_equal_runs, concat_ranges

_EMPTY = -1


@dataclass(frozen=True)
class ScratchSpace:
    """Per-task spill space, backed by anonymous temporary files that are deleted automatically."""

    block: int = 1 << 15
    largest_in_memory: int = 48 << 20

    def file(self) -> IO[bytes]:
        """Create a temporary file in this executor's Spark spill directory."""
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        return tempfile.TemporaryFile(dir=spill_dir or None)

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if it exceeds ``largest_in_memory`` bytes."""
        if size * np.dtype(dtype).itemsize <= self.largest_in_memory:
            return np.zeros(size, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=(size,)))

    def blocks(self, size: int) -> list[slice]:
        """Return consecutive slices covering an array, each small enough to process in memory."""
        return [slice(i, min(i + self.block, size)) for i in range(0, size, self.block)]


class SuffixArray(NamedTuple):
    """Sorted suffix positions and, optionally, the LCP of each suffix with its predecessor."""

    positions: np.ndarray
    lcps: np.ndarray | None = None


def sort_suffixes(
    symbols: np.ndarray, alphabet_size: int, cap: int, scratch: ScratchSpace
) -> SuffixArray:
    """Sort all suffixes of a non-empty text. LCP values are limited to ``cap``."""
    text = _RecursionLevel(symbols, alphabet_size, cap, scratch)
    ranks, n_distinct = text.name_seeds()
    if n_distinct < len(ranks):
        reduced = sort_suffixes(ranks, n_distinct, cap, scratch)
    else:
        reduced = SuffixArray(text.numbers(len(ranks)), text.lengths(len(ranks)))
        for block in scratch.blocks(len(ranks)):
            reduced.positions[ranks[block]] = np.arange(block.start, block.stop)
    return text.induce(text.seeds_in_order(reduced))


class _RecursionLevel:
    """One level of the recursion. A suffix's *key* is twice its first symbol, plus 1 if S-type."""

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, cap: int, scratch: ScratchSpace
    ):
        self.symbols = symbols
        self.cap = cap
        self.scratch = scratch
        self.keys = scratch.zeros(len(symbols), np.min_scalar_type(-2 * alphabet_size))
        self.runs = self.lengths(len(symbols))
        self.longest_run = self.lengths(2 * alphabet_size)
        self.key_counts = self.numbers(2 * alphabet_size)
        self._classify()
        self.seeds, self.large_and_seed_counts = self._find_seeds()

    def numbers(self, size: int) -> np.ndarray:
        """Allocate a zeroed array with a dtype wide enough for any text position."""
        return self.scratch.zeros(
            size, np.int32 if len(self.symbols) < 2**31 else np.int64
        )

    def lengths(self, size: int) -> np.ndarray:
        """Allocate a zeroed array with a dtype wide enough for any LCP value."""
        return self.scratch.zeros(size, np.min_scalar_type(self.cap + 1))

    def _classify(self) -> None:
        """Compute each suffix's key and leading run length, scanning right to left."""
        next_symbol = -1
        next_is_s_type = False
        next_run = 0
        for block in reversed(self.scratch.blocks(len(self.symbols))):
            symbols = self.symbols[block].astype(np.int64)
            starts, stops = find_equal_runs(symbols)
            sizes = stops - starts
            run_symbols = symbols[starts]
            ends = stops.copy()
            is_s_type = run_symbols < np.append(run_symbols[1:], next_symbol)
            if run_symbols[-1] == next_symbol:
                is_s_type[-1] = next_is_s_type
                ends[-1] += next_run
            keys = 2 * run_symbols + is_s_type
            self.keys[block] = keys.repeat(sizes)
            self.runs[block] = np.minimum(
                ends.repeat(sizes) - np.arange(len(symbols)), self.cap
            )
            np.add.at(self.key_counts, keys, sizes.astype(self.key_counts.dtype))
            np.maximum.at(self.longest_run, keys, self.runs[block][starts])
            next_symbol = run_symbols[0]
            next_is_s_type = is_s_type[0]
            next_run = ends[0]

    def _find_seeds(self) -> tuple[np.ndarray, np.ndarray]:
        lms_positions = self.numbers(len(self.symbols) // 2)
        n_lms = 0
        counts = self.numbers(len(self.key_counts))
        counts[::2] = self.key_counts[::2]
        for block in self.scratch.blocks(len(self.symbols) - 1):
            is_lms = (self.keys[1:][block] & 1) > (self.keys[block] & 1)
            positions = is_lms.nonzero()[0] + block.start + 1
            lms_positions[n_lms : n_lms + len(positions)] = positions
            np.add.at(counts, self.keys[positions], counts.dtype.type(1))
            n_lms += len(positions)
        return lms_positions[:n_lms], counts

    def name_seeds(self) -> tuple[np.ndarray, int]:
        """Return the reduced text (each LMS substring's rank) and the number of distinct ranks."""
        ranks = self.numbers(len(self.seeds))
        last = len(self.seeds) - 1
        n_distinct, prev_index = 0, last
        for lms_indices in self._seed_numbers(
            self.induce(SuffixArray(self.seeds)).positions
        ):
            indices = np.append(prev_index, lms_indices)
            starts = self.seeds[indices]
            # The last LMS substring extends to the end of the text, so it is always unique.
            sizes = np.where(
                indices < last,
                self.seeds[np.minimum(indices + 1, last)] - starts + 1,
                0,
            )
            limit = np.where(sizes[1:] == sizes[:-1], sizes[1:], 0)
            differs = (limit == 0) | (
                self.common_prefix(starts[:-1], starts[1:], limit) < limit
            )
            ranks[lms_indices] = n_distinct + differs.cumsum() - 1
            n_distinct = n_distinct + int(differs.sum())
            prev_index = lms_indices[-1]
        return ranks, n_distinct

    def _seed_numbers(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield blocks of indices into ``seeds`` for the LMS suffixes in ``positions``."""
        lms_lookup = self.numbers(len(self.symbols))
        for block in self.scratch.blocks(len(self.seeds)):
            lms_lookup[self.seeds[block]] = np.arange(block.start, block.stop) + 1
        for block in self.scratch.blocks(len(positions)):
            ordinals = lms_lookup.take(positions[block])
            if ordinals.any():
                yield ordinals.compress(ordinals > 0) - 1

    def seeds_in_order(self, reduced: SuffixArray) -> SuffixArray:
        """Map the reduced suffix array to sorted LMS suffixes, with LCPs measured in symbols."""
        lms = SuffixArray(self.numbers(len(self.seeds)), self.lengths(len(self.seeds)))
        for block in self.scratch.blocks(len(self.seeds)):
            lms.positions[block] = self.seeds[reduced.positions[block]]
        for block in self.scratch.blocks(len(self.seeds) - 1):
            previous = lms.positions[block]
            current = lms.positions[1:][block]
            base_lcp = (
                self.seeds[reduced.positions[1:][block] + reduced.lcps[1:][block]]
                - current
            )
            extra_lcp = self.common_prefix(
                previous + base_lcp, current + base_lcp, self.cap - base_lcp
            )
            lms.lcps[1:][block] = np.minimum(base_lcp + extra_lcp, self.cap)
        return lms

    def common_prefix(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, up to ``limit``."""
        limit = np.minimum(limit, len(self.symbols) - np.maximum(a, b))
        lengths = np.zeros_like(limit)
        active = (limit > 0).nonzero()[0]
        offset = 0
        while len(active):
            shifted = self.symbols[offset:]
            active = active.compress(
                shifted.take(a.take(active)) == shifted.take(b.take(active))
            )
            offset += 1
            lengths[active] = offset
            active = active.compress(limit.take(active) > offset)
        return lengths

    def induce(self, lms: SuffixArray) -> SuffixArray:
        """Induce the order of all suffixes from the order of the LMS suffixes."""
        return self._sweep(self._sweep(lms, small=False), small=True)

    def _sweep(self, source: SuffixArray, small: bool) -> SuffixArray:
        """Induce suffixes of one type from the other type. The result is in reverse pop order."""
        counts = self.key_counts if small else self.large_and_seed_counts
        queue = _SuffixQueue(
            self, counts, descending=small, with_lcps=source.lcps is not None
        )
        self._enqueue(queue, source, not small)
        if not small:
            # The empty suffix sorts first and induces the suffix starting at the last symbol.
            queue.push(self.keys[-1:], np.array([len(self.keys) - 1]), None)
        minima = _RunningMinima(self) if queue.lcps is not None else None
        for positions, lcps in queue.drain():
            keys = self.keys.take(positions - 1)
            keys, inducers = _group_by_key(
                keys, ((keys & 1) == small) & (positions > 0)
            )
            induced_lcps = minima.induced_lcps(lcps, keys, inducers) if minima else None
            queue.push(keys, positions.take(inducers) - 1, induced_lcps)
        return queue.popped_in_reverse()

    def _enqueue(self, queue: "_SuffixQueue", source: SuffixArray, small: bool) -> None:
        for block in self.scratch.blocks(len(source.positions)):
            keys = self.keys.take(source.positions[block])
            keys, indices = _group_by_key(keys, (keys & 1) == small)
            lcps = None if source.lcps is None else source.lcps[block].take(indices)
            bucket_heads = queue.push(keys, source.positions[block].take(indices), lcps)
            if lcps is not None:
                # At a symbol's L/S boundary, the common prefix is only a run of that symbol.
                head_positions = queue.positions[bucket_heads]
                other_run = self.longest_run[self.keys[head_positions] ^ 1]
                queue.lcps[bucket_heads] = np.minimum(
                    self.runs[head_positions], other_run
                )


class _SuffixQueue:
    """A disk-backed priority queue of (position, LCP) tuples, ordered by key, then by insertion.

    The tuple count per key is known up front, so each key has a contiguous bucket in the file.
    Pushes append to their buckets, and pops scan the file once sequentially, a block at a time.
    """

    def __init__(
        self,
        text: _RecursionLevel,
        counts: np.ndarray,
        descending: bool,
        with_lcps: bool,
    ):
        self._text = text
        self._counts = counts
        self._descending = descending
        self._start = text.numbers(len(counts))
        self._tail = text.numbers(len(counts))
        order = slice(None, None, -1 if descending else 1)
        np.cumsum(counts[order][:-1], dtype=counts.dtype, out=self._start[order][1:])
        self._tail[:] = self._start
        self.positions = text.numbers(int(counts.sum()))
        self.positions.fill(_EMPTY)
        self.lcps = text.lengths(len(self.positions) + 1) if with_lcps else None

    def push(
        self, keys: np.ndarray, positions: np.ndarray, lcps: np.ndarray | None
    ) -> np.ndarray:
        """Push tuples grouped by key and return the slots of those that start a bucket."""
        starts, stops = find_equal_runs(keys)
        keys, sizes = keys.take(starts), stops - starts
        tails = self._tail.take(keys)
        slots = concat_ranges(tails, sizes)
        self._tail[keys] = tails + sizes
        self.positions[slots] = positions
        bucket_heads = tails.compress(tails == self._start.take(keys))
        if lcps is not None:
            self.lcps[slots] = lcps
            self.lcps[bucket_heads] = 0
        return bucket_heads

    def drain(self) -> Iterator[SuffixArray]:
        """Pop all tuples in batches, ending each batch before any slot a later push could fill."""
        head = 0
        while head < len(self.positions):
            block = self.positions[head : head + self._text.scratch.block]
            if block.min() == _EMPTY:
                self._anticipate(head, block)
            first_empty = int(block.argmin())
            ready = slice(
                head,
                head + (first_empty if block[first_empty] == _EMPTY else len(block)),
            )
            yield SuffixArray(
                self.positions[ready], None if self.lcps is None else self.lcps[ready]
            )
            head = ready.stop

    def _anticipate(self, head: int, block: np.ndarray) -> None:
        """Prefill the tuples a block will push into itself, so it can be popped in one batch.

        With a large alphabet, a pop would otherwise stop at an empty slot every few hundred tuples.
        """
        positions, inducers = self._descendants(block, head + len(block))
        tails = self._tail.take(self._text.keys.take(positions)).astype(np.int64) - head
        order = tails.argsort(kind="stable")
        starts, stops = find_equal_runs(tails.take(order))
        free_slots = concat_ranges(tails.take(order.take(starts)), stops - starts)
        slots = np.arange(len(block) + len(positions))
        assigned_slots = slots[len(block) :]
        # Tuples in a bucket follow their inducers' order; each pass resolves one more generation.
        while not np.array_equal(assigned_slots.take(order), free_slots):
            assigned_slots[order] = free_slots
            order = (tails * len(block) + slots.take(inducers)).argsort()
        block[assigned_slots] = positions
        if self.lcps is not None:
            previous = block.take(assigned_slots - 1)
            self.lcps[head + assigned_slots] = self._text.common_prefix(
                previous, positions, self._text.cap
            )

    def _descendants(
        self, block: np.ndarray, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes a block transitively induces into buckets ending by slot ``stop``.

        Also returns each inducer's index into the block concatenated with the returned suffixes.
        """
        positions, offset, generations = block, 0, []
        while len(positions):
            keys = self._text.keys.take(positions - 1, mode="clip")
            indices = (((keys & 1) == self._descending) & (positions > 0)).nonzero()[0]
            keys = keys.take(indices)
            indices = indices.compress(
                self._start.take(keys) + self._counts.take(keys) <= stop
            )
            generations.append((positions.take(indices) - 1, offset + indices))
            positions, offset = generations[-1][0], offset + len(positions)
        positions, inducers = zip(*generations)
        return np.concatenate(positions), np.concatenate(inducers)

    def popped_in_reverse(self) -> SuffixArray:
        """Return all tuples in reverse pop order. The queue must be drained first."""
        return SuffixArray(
            self.positions[::-1], None if self.lcps is None else self.lcps[:0:-1]
        )


class _RunningMinima:
    """Tracks the minimum LCP popped since the last push to each key."""

    def __init__(self, text: _RecursionLevel):
        self._cap, self._popped = text.cap, 0
        # 1-based pop numbers of each key's last inducer, and of the last LCP <= each length.
        self._last_inducer = text.numbers(len(text.key_counts))
        self._last_at_most = np.zeros(text.cap + 1, self._last_inducer.dtype)

    def induced_lcps(
        self, lcps: np.ndarray, keys: np.ndarray, inducers: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of consecutive suffixes in a bucket as their inducers' LCP plus one."""
        starts, stops = find_equal_runs(keys)
        keys = keys.take(starts)
        range_starts = np.empty_like(inducers)
        range_starts[1:] = inducers[:-1] + 1
        range_starts[starts] = 0
        min_lcps = _range_minima(lcps, range_starts, inducers + 1)
        prev_minima = self._last_at_most.searchsorted(
            self._last_inducer.take(keys), side="right"
        )
        min_lcps[starts] = np.minimum(min_lcps.take(starts), prev_minima)
        self._last_inducer[keys] = self._popped + 1 + inducers.take(stops - 1)
        pop_numbers = (
            np.arange(1, len(lcps) + 1, dtype=self._last_at_most.dtype) + self._popped
        )
        np.maximum.at(self._last_at_most, lcps, pop_numbers)
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        self._popped += len(lcps)
        return np.minimum(min_lcps + 1, self._cap)


def _group_by_key(keys: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort the keys selected by ``mask`` and return them with their original indices."""
    indices = mask.nonzero()[0]
    shift = len(keys).bit_length()
    packed = keys.take(indices).astype(np.int64) << shift | indices
    packed.sort()
    return packed >> shift, packed & ((1 << shift) - 1)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range using a sparse table."""
    size = len(values)
    table = np.empty((size.bit_length(), size), values.dtype)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << (row - 1)
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    level = np.frexp((stops - starts).astype(np.float32))[1].astype(np.int64) - 1
    offsets = level * size
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + stops - (1 << level))
    )
