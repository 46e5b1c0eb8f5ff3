"""Find corpus positions that share a hash while avoiding skew from hot keys.

Positions are first compared locally within each chunk of documents. Only the first occurrence of a
hash uses it as its shuffle key (``route``). The others are known duplicates and are spread across
partitions, so a passage that appears in every document sends its reducer only one row per chunk.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import find_equal_runs, mix64
from kerbline.llm.corpus import KEY_FIELDS

POSITION_FIELDS = f"{KEY_FIELDS}, start int, route long, shared boolean, later boolean"


def build_position_columns(
    chunk: pa.RecordBatch,
    row_indices: np.ndarray,
    start: np.ndarray,
    *hashes: np.ndarray,
) -> dict[str, np.ndarray]:
    """Build the ``POSITION_FIELDS`` columns for positions sorted by chunk row index and ``start``.

    ``shared`` flags positions whose ``hashes`` also occur elsewhere in the chunk, and ``later``
    flags those with an earlier occurrence in the chunk.
    """
    doc = chunk["doc"].to_numpy()[row_indices]
    version = chunk["version"].to_numpy()[row_indices]
    order = np.lexsort((version, doc, hashes[0]))
    run_starts, run_stops = find_equal_runs(*(column[order] for column in hashes))
    first_idx = np.empty_like(order)
    is_shared = np.empty(len(order), bool)
    first_idx[order] = np.repeat(order[run_starts], run_stops - run_starts)
    is_shared[order] = np.repeat(run_stops - run_starts > 1, run_stops - run_starts)
    is_later = (
        (doc != doc[first_idx])
        | (version != version[first_idx])
        | (start != start[first_idx])
    )
    position_hashes = mix64(mix64(doc.view(np.uint64)) + start.astype(np.uint64))
    return {
        "doc": doc,
        "version": version,
        "start": start.astype(np.int32),
        "route": np.where(is_later, position_hashes, hashes[0]).view(np.int64),
        "shared": is_shared,
        "later": is_later,
    }


def find_repeated_positions(positions_df: DataFrame) -> DataFrame:
    """Return the positions whose hash occurs more than once in the corpus."""
    has_duplicate_key = F.count("*").over(Window.partitionBy("route")) > 1
    return positions_df.withColumn(
        "shared", F.col("shared") | has_duplicate_key
    ).filter("shared")
