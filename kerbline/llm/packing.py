"""Bulk-synchronous best-fit packing of pieces into sequences.

Pieces are grouped into length bands, longest first, and each band is processed in parallel. A *gap*
is the remaining capacity of an open sequence. Each step:

1. Range-partitions and sorts the band's pieces together with the gaps, by descending size.
2. Sweeps the sorted rows. Gaps push slots (``seats``) onto a stack and each piece pops the top one,
   which belongs to the smallest gap that fits it. The stack ``height`` is a prefix sum carried
   across partitions, so each task sweeps its own partition. A piece's ``successor`` is the sequence
   of the slot most recently pushed at its height.
3. Resolves conflicts by rank: pieces competing for a gap have different stack heights, so the first
   gets it and the others get the next larger gaps. Pieces without a slot open new sequences.
4. Subtracts the assigned pieces from the gaps.

The number of steps depends on the capacity and not on the number of pieces.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.corpus import materialize
from kerbline.workspace import stage_to_parquet

# ``place`` is the partition id followed by this many bits for the row index within the partition.
_POSITION_BITS = 33


def pack_best_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows by ``length``, adding each row's ``sequence_id`` and ``offset`` in that sequence.

    Each sequence holds at most ``capacity`` tokens, contiguous from offset 0. Every row is a
    separate piece, including duplicates, and placement among equal-length pieces is unspecified.
    Both columns are null if the length is null, non-positive or over the capacity. Existing columns
    with these two names are replaced and all others are preserved. Empty input gives an empty
    result.
    """
    indexed = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("id"),
        F.col("length").cast("long").alias("size"),
        F.struct("*").alias("row"),
    )
    indexed = materialize(indexed)
    items = indexed.select("id", "size").filter(F.col("size").between(1, capacity))
    # Window partitions are bounded: a sequence has at most ``capacity`` pieces.
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "id")
    offset = F.sum("size").over(sequence_window) - F.col("size")
    assignments = _assign_sequences(items, capacity).select(
        "id", "sequence_id", offset.alias("offset")
    )
    return indexed.join(assignments, "id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def _assign_sequences(items: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` to each item."""
    sizes = {row.size for row in items.select("size").distinct().collect()}
    gaps = unassigned = items.limit(0)
    assignments = [unassigned.withColumn("sequence_id", F.lit(None).cast("long"))]
    n_opened, max_size = 0, max(sizes, default=0)
    while max_size:
        lower_bound = _band_lower_bound(max_size, capacity)
        band = items.filter(
            F.col("size").between(lower_bound + 1, max(sizes, default=0))
        )
        sizes = {size for size in sizes if size <= lower_bound}
        sorted_df = _sort_gaps_and_pieces(unassigned.union(band), gaps, max_size)
        runs = _Runs.of(sorted_df)
        n_new = runs.sequences_needed(max_size, capacity)
        # Pieces without a slot have stack heights 0, -1, -2 and so on, longest first.
        new_index = F.floor(-F.col("height") / (capacity // max_size))
        sequence_id = F.coalesce(
            "successor", F.when(new_index < n_new, n_opened + new_index)
        )
        result = stage_to_parquet(
            _sweep(sorted_df, runs).select(
                "id", "size", sequence_id.alias("sequence_id")
            )
        )
        assignments.append(result.filter(F.col("sequence_id").isNotNull()))
        unassigned = result.filter(F.col("sequence_id").isNull()).drop("sequence_id")
        gaps = _remaining_gaps(sorted_df, assignments[-1], capacity)
        n_opened += n_new
        may_have_unassigned = runs.seatless > n_new * (capacity // max_size)
        max_unassigned = (
            unassigned.agg(F.max("size")).first()[0] if may_have_unassigned else None
        )
        max_size = max_unassigned or max(sizes, default=0)
    return reduce(DataFrame.union, assignments)


def _band_lower_bound(max_size: int, capacity: int) -> int:
    """Return the band's exclusive lower bound; pieces up to this length go in a later step.

    Bands widen as pieces get shorter, because a suboptimal fit wastes less capacity.
    """
    per_sequence = capacity // max_size
    return capacity // (per_sequence + 1 + per_sequence**2 // 10)


def _sort_gaps_and_pieces(
    pieces: DataFrame, gaps: DataFrame, max_size: int
) -> DataFrame:
    """Sort gaps and pieces by descending size.

    Adds each row's position as ``place`` and its change to the slot count as ``seats``.
    """
    slots = F.greatest(F.floor(F.col("size") / max_size), F.lit(1))
    combined = gaps.withColumn("seats", slots).union(
        pieces.withColumn("seats", F.lit(-1))
    )
    sort_cols = [F.desc("size"), F.desc("seats"), F.asc("id")]
    sorted_df = combined.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return stage_to_parquet(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )


@dataclass(frozen=True)
class _Runs:
    """Run-length encoding of the sorted rows: at most two runs per size, plus one per partition."""

    first_place: np.ndarray
    size: np.ndarray
    seats: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, sorted_df: DataFrame) -> "_Runs":
        runs = sorted_df.groupBy(
            F.shiftright("place", _POSITION_BITS), "size", "seats"
        ).agg(F.min("place").alias("first_place"), F.count("*").alias("rows"))
        collected = runs.select("first_place", "size", "seats", "rows").collect()
        return cls(*np.array(sorted(collected), np.int64).T)

    @property
    def height_after(self) -> np.ndarray:
        return np.cumsum(self.seats * self.rows)

    @property
    def height_before(self) -> np.ndarray:
        return self.height_after - self.seats * self.rows

    @property
    def seatless(self) -> int:
        return max(0, -int(self.height_after.min()))

    def sequences_needed(self, max_size: int, capacity: int) -> int:
        """Return the number of new sequences to open.

        Slots are sized for the longest piece, which leaves capacity for shorter ones in the next
        step. Using the mean piece length accounts for that spare capacity.
        """
        is_piece = self.seats < 0
        mean_size = np.average(self.size[is_piece], weights=self.rows[is_piece])
        slots = np.where(
            ~is_piece & (self.size >= max_size), self.size // mean_size, self.seats
        )
        shortfall = max(0, -np.cumsum(slots * self.rows).min())
        return int(np.ceil(shortfall / (capacity // mean_size)))


def _sweep(sorted_df: DataFrame, runs: _Runs) -> DataFrame:
    """Return each piece with its slot's stack ``height`` and sequence id (``successor``)."""
    run_offsets = pa.table(
        {
            "range": runs.first_place >> _POSITION_BITS,
            "size": runs.size,
            "seats": runs.seats,
            "first_place": runs.first_place,
            "carry": runs.height_before,
        }
    )
    joined = sorted_df.withColumn("range", F.shiftright("place", _POSITION_BITS)).join(
        F.broadcast(sorted_df.sparkSession.createDataFrame(run_offsets)),
        ["range", "size", "seats"],
    )
    before = F.col("carry") + (F.col("place") - F.col("first_place")) * F.col("seats")
    after = before + F.col("seats")
    # Only generate slots within the range of stack heights that pieces reach.
    is_piece = runs.seats < 0
    low = (
        F.greatest(
            F.least(before, after), F.lit(int(runs.height_after[is_piece].min()))
        )
        + 1
    )
    high = F.least(
        F.greatest(before, after), F.lit(int(runs.height_before[is_piece].max()))
    )
    stack_ops = joined.filter(low <= high).withColumn(
        "height", F.explode(F.sequence(low, high))
    )
    # At a given height, slots and pieces alternate and each size appears at most twice.
    successor = F.lag("id").over(Window.partitionBy("height").orderBy("place"))
    return stack_ops.withColumn("successor", successor).filter(F.col("seats") < 0)


def _remaining_gaps(
    sorted_df: DataFrame, assigned: DataFrame, capacity: int
) -> DataFrame:
    previous = sorted_df.filter(F.col("seats") > 0).select(
        "id", F.col("size").alias("room")
    )
    used = assigned.select(
        F.col("sequence_id").alias("id"), F.col("size").alias("taken")
    )
    free = F.coalesce(F.max("room"), F.lit(capacity)) - F.coalesce(
        F.sum("taken"), F.lit(0)
    )
    gaps = (
        previous.unionByName(used, allowMissingColumns=True)
        .groupBy("id")
        .agg(free.alias("size"))
    )
    return gaps.filter(F.col("size") > 0)
