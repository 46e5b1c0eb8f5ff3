"""Cluster ZIP codes by their hourly collision distribution.

Runs k-means on each ZIP code's 24 hourly fractions. Clusters are initialised by peak time of day
rather than from random centroids, so the result is deterministic and never worse than that
baseline grouping. Only the centroids are collected to the driver.
"""

import json
import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.aggregates import zero_if_null, sum_columns
from kerbline.functions.labels import is_valid_zip_code
from kerbline.operators.filters import filter_valid_timestamp
from kerbline.operators.ranking import count_by
from kerbline.workspace import checkpoint_dataframe

_HOURS = 24
# Squared distances below this are treated as floating-point error.
_DISTANCE_TOLERANCE = 1e-24

Centroids = dict[int, list[float]]


def zip_time_profile_clusters(
    collisions: DataFrame, num_clusters: int = 4, min_collisions: int = 20
) -> DataFrame:
    """Assign a ``cluster`` to each five-digit ZIP code with at least ``min_collisions`` collisions.

    ``distance`` is the squared Euclidean distance to the centroid. The result has fewer than
    ``num_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles = checkpoint_dataframe(hourly_profiles(collisions, min_collisions))
    peak_hour = F.array_position("profile", F.array_max("profile")) - 1
    initial_cluster = F.floor(peak_hour * num_clusters / _HOURS).cast("int")
    centroids = _compute_centroids(profiles.withColumn("cluster", initial_cluster))
    while centroids:
        assignments = _assign_clusters(profiles, centroids)
        new_centroids = _compute_centroids(assignments)
        if not _has_converged(new_centroids, centroids):
            centroids = new_centroids
        elif len(centroids) < num_clusters and (
            outlier := _farthest_profile(assignments)
        ):
            centroids[min(set(range(num_clusters)) - set(centroids))] = outlier
        else:
            break
    return _assign_clusters(profiles, centroids).drop("profile")


def hourly_profiles(collisions: DataFrame, min_collisions: int) -> DataFrame:
    """Return each ZIP code's ``collisions`` count and its ``profile`` of hourly fractions."""
    valid_df = filter_valid_timestamp(collisions).filter(is_valid_zip_code())
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "collisions")))
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(_HOURS - 1)),
        lambda hour: zero_if_null(F.try_element_at("by_hour", hour))
        / F.col("collisions"),
    )
    return (
        count_by(valid_df, "zip_code", F.hour("crash_timestamp").alias("hour"))
        .groupBy("zip_code")
        .agg(by_hour.alias("by_hour"), *sum_columns("collisions"))
        .filter(F.col("collisions") >= min_collisions)
        .select("zip_code", "collisions", profile.alias("profile"))
    )


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    def score_centroid(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid["value"], lambda a, b: (a - b) * (a - b)
        )
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(
            distance.alias("distance"), centroid["key"].cast("int").alias("cluster")
        )

    entries = F.map_entries(
        F.from_json(F.lit(json.dumps(centroids)), "map<string, array<double>>")
    )
    nearest_df = profiles.withColumn(
        "nearest", F.array_min(F.transform(entries, score_centroid))
    )
    return nearest_df.select(*profiles.columns, "nearest.cluster", "nearest.distance")


def _compute_centroids(assignments: DataFrame) -> Centroids:
    mean = vector_to_array(Summarizer.mean(array_to_vector("profile")))
    return dict(assignments.groupBy("cluster").agg(mean).collect())


def _has_converged(a: Centroids, b: Centroids) -> bool:
    return a.keys() == b.keys() and all(
        math.dist(a[k], b[k]) ** 2 < _DISTANCE_TOLERANCE for k in a
    )


def _farthest_profile(assignments: DataFrame) -> list[float] | None:
    """Return the profile farthest from its centroid, to seed a new cluster.

    Returns None if every profile is within tolerance of its centroid.
    """
    candidates = assignments.filter(F.col("distance") > _DISTANCE_TOLERANCE)
    return candidates.agg(
        F.max_by("profile", F.struct("distance", "zip_code"))
    ).first()[0]
