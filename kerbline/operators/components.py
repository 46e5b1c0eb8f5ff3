"""Compute the connected components of a graph from an edge list.

Each task first collapses the edges in its partition. The results are merged by alternating
large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014). The number of steps is logarithmic in the longest path length. No step collects a whole
component into one task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.skew import lookup_join
from kerbline.workspace import stage_to_parquet

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_component(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column with the minimum key in each node's connected component.

    ``key`` is a unique numeric or string column, and ``edges`` has two columns of such keys.
    """
    labelled_df = nodes.join(
        component_members(edges).toDF(key, "component"), key, "left"
    )
    return labelled_df.withColumn("component", F.coalesce("component", key))


def component_members(edges: DataFrame, collapse_in_tasks: bool = True) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the minimum key.

    Disabling ``collapse_in_tasks`` takes more iterations, but runs no Python on the executors.
    """
    src, dst = edges.columns
    graph_df = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    if collapse_in_tasks:
        # Nearby keys tend to be connected, so range partitioning collapses more edges than hashing.
        partitioned_df = graph_df.repartitionByRange("low", "high")
        graph_df = stage_to_parquet(
            partitioned_df.mapInArrow(_collapse_partition, graph_df.schema)
        )
    else:
        graph_df = stage_to_parquet(graph_df.distinct())
    while not _is_star_forest(graph_df):
        graph_df = stage_to_parquet(
            _small_star(stage_to_parquet(_large_star(graph_df)))
        )
    roots = graph_df.select("low", "low").toDF("node", "component").distinct()
    return graph_df.toDF("node", "component").union(roots)


def _collapse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with edges from each node to its local component's minimum node."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
    root = _find_component_roots(len(nodes), *np.split(endpoint_indices, 2))
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    yield from pa.table(
        [nodes[non_roots], nodes[root[non_roots]]], schema=edges.schema
    ).to_batches()


def _find_component_roots(
    num_nodes: int, high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    root = np.arange(num_nodes)
    while np.any(root[high] != root[low]):
        endpoint_roots = root[high], root[low]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while np.any(root[root] != root):
            root = root[root]
    return root


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    is_unconverged = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    nodes = _neighbours(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    return nodes.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    return (
        lookup_join(
            edges.withColumnRenamed("low", "node"), min_neighbours, ["node"], "left"
        )
        .select("high", F.coalesce("least", "node").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )
