"""Reports on vehicle types, their contributing factors and collision severity."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import labels
from kerbline.functions.aggregates import zero_if_null, sum_columns
from kerbline.operators.columns import melt_slots, union_batches
from kerbline.operators.filters import filter_severe
from kerbline.operators.ranking import count_by, top_k, top_k_per_group
from kerbline.operators.skew import lookup_join
from kerbline.schema import FACTOR_COLUMNS, PERSONS_COUNT_COLUMNS, VEHICLE_COLUMNS
from kerbline.workspace import checkpoint_dataframe


def vehicle_slots(collisions: DataFrame) -> DataFrame:
    """Unpivot to one row per slot with a ``vehicle_type`` or ``factor``, keeping raw values."""
    slots = melt_slots(
        collisions,
        ["collision_id", "crash_date"],
        vehicle_type=VEHICLE_COLUMNS,
        factor=FACTOR_COLUMNS,
    )
    return slots.filter(F.isnotnull("vehicle_type") | F.isnotnull("factor"))


def vehicle_outcome_counts(collisions: DataFrame) -> DataFrame:
    """Count ``mentions`` of each known vehicle type in injury and fatal collisions, by outcome."""
    slots = melt_slots(
        filter_severe(collisions), ["outcome"], vehicle_type=VEHICLE_COLUMNS
    )
    known_vehicles = slots.filter(labels.is_known_vehicle("vehicle_type"))
    return count_by(known_vehicles, "outcome", "vehicle_type", name="mentions")


def severe_vehicle_rankings(collisions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of ``vehicle_outcome_counts``, ``overall`` and ``per_outcome``."""
    counts = vehicle_outcome_counts(collisions)
    per_outcome = top_k_per_group(counts, ["outcome"], "mentions", ["vehicle_type"], k)
    overall = top_k(per_outcome, "mentions", ["vehicle_type", "outcome"], k)
    return union_batches(
        df.select(
            F.lit(ranking).alias("ranking"),
            "outcome",
            "vehicle_type",
            "rank",
            "mentions",
        )
        for ranking, df in (("overall", overall), ("per_outcome", per_outcome))
    )


def vehicle_factor_lift(collisions: DataFrame) -> DataFrame:
    """Compute mentions, share and lift for each vehicle type and factor recorded in the same slot.

    ``share`` is the factor's fraction of the vehicle type's mentions. ``lift`` divides this by the
    factor's share of all mentions, so values above 1 indicate over-representation.
    """
    slots = melt_slots(collisions, vehicle_type=VEHICLE_COLUMNS, factor=FACTOR_COLUMNS)
    valid_slots = slots.filter(
        labels.is_known_vehicle("vehicle_type") & labels.is_stated_factor("factor")
    )
    pair_counts = checkpoint_dataframe(
        count_by(valid_slots, "vehicle_type", "factor", name="mentions")
    )
    with_totals = pair_counts
    for key in ("vehicle_type", "factor"):
        totals = pair_counts.groupBy(key).agg(
            F.sum("mentions").alias(f"{key}_mentions")
        )
        with_totals = lookup_join(with_totals, totals, [key])
    share = F.col("mentions") / F.col("vehicle_type_mentions")
    baseline_share = (
        F.col("factor_mentions") / pair_counts.agg(F.sum("mentions")).scalar()
    )
    return with_totals.withColumns(
        {"share": share, "lift": share / baseline_share}
    ).select("vehicle_type", "factor", "mentions", "share", "lift")


def vehicle_pair_severity(collisions: DataFrame) -> DataFrame:
    """Count total, fatal and injury collisions for each unordered pair of vehicle types.

    A collision has five slots, so it yields at most ten pairs. Collisions are pre-aggregated by
    vehicle types and outcome before the pairs are exploded.
    """
    vehicle_types = F.sort_array(
        F.filter(F.array(*VEHICLE_COLUMNS), labels.is_known_vehicle)
    )
    collision_counts = count_by(
        collisions, *VEHICLE_COLUMNS, labels.outcome().alias("outcome")
    )
    pairs = [
        F.struct(F.get("types", i).alias("type_a"), F.get("types", j).alias("type_b"))
        for i, j in itertools.combinations(range(len(VEHICLE_COLUMNS)), 2)
    ]

    def count_outcome(outcome: str) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("outcome") == outcome, F.col("collisions")))
        )

    return (
        collision_counts.withColumn("types", vehicle_types)
        .select("outcome", "collisions", F.inline(F.array_distinct(F.array(*pairs))))
        .filter(F.isnotnull("type_b"))
        .groupBy("type_a", "type_b")
        .agg(
            *sum_columns("collisions"),
            count_outcome(labels.FATALITY).alias("fatal"),
            count_outcome(labels.SERIOUS_INJURY).alias("injury"),
        )
        .withColumn(
            "severe_share", (F.col("fatal") + F.col("injury")) / F.col("collisions")
        )
    )


def harmful_combinations(collisions: DataFrame, one_in: int = 200) -> DataFrame:
    """Find frequent itemsets of factors and vehicle types in collisions with casualties.

    Minimum support is ``1 / one_in``. A collision has at most ten items, so its subsets can be
    enumerated directly, with counts partially aggregated before the shuffle. Identical itemsets
    are merged and infrequent items pruned first.
    """
    casualty_collisions = collisions.filter(labels.any_positive(PERSONS_COUNT_COLUMNS))
    baskets = checkpoint_dataframe(
        count_by(casualty_collisions, _build_itemset().alias("members"))
    )
    (total_collisions,) = baskets.agg(zero_if_null(F.sum("collisions"))).first()
    is_frequent = F.col("collisions") * one_in >= total_collisions

    def sum_collisions_by(df: DataFrame, group_key: Column) -> DataFrame:
        grouped = df.withColumn("members", group_key).groupBy("members")
        return grouped.agg(*sum_columns("collisions"))

    # At most ``10 * one_in`` items can be frequent, regardless of data volume.
    item_counts = sum_collisions_by(baskets, F.explode("members")).filter(is_frequent)
    frequent_items = item_counts.agg(F.collect_list("members")).scalar()
    pruned_baskets = sum_collisions_by(
        baskets, F.array_intersect("members", frequent_items)
    )
    subsets = F.aggregate(
        "members",
        F.array(F.array().cast("array<string>")),
        lambda acc, item: F.concat(
            acc, F.transform(acc, lambda subset: F.array_append(subset, item))
        ),
    )
    frequent_itemsets = sum_collisions_by(pruned_baskets, F.explode(subsets)).filter(
        is_frequent & (F.size("members") > 0)
    )
    return frequent_itemsets.select(
        F.array_join("members", " | ").alias("items"),
        F.size("members").alias("item_count"),
        "collisions",
        (F.col("collisions") / total_collisions).alias("support"),
    )


def _build_itemset() -> Column:
    factors = F.filter(F.array(*FACTOR_COLUMNS), labels.is_stated_factor)
    vehicle_types = F.filter(F.array(*VEHICLE_COLUMNS), labels.is_known_vehicle)
    return F.sort_array(
        F.array_union(
            F.transform(factors, lambda factor: F.concat(F.lit("factor="), factor)),
            F.transform(
                vehicle_types,
                lambda vehicle_type: F.concat(F.lit("vehicle="), vehicle_type),
            ),
        )
    )
