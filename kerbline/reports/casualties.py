"""Reports on collision severity and casualties by road user type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import labels
from kerbline.functions.aggregates import sum_columns
from kerbline.functions.geo import has_coordinates
from kerbline.operators.filters import (
    filter_valid_date,
    exclude_values,
    filter_fatal_with_coordinates,
)
from kerbline.operators.ranking import count_by, with_rank
from kerbline.schema import (
    INJURED_COLUMNS,
    KILLED_COLUMNS,
    PERSONS_INJURED,
    PERSONS_KILLED,
)

# Maps each road user type to its (injured, killed) count columns.
ROAD_USERS = dict(
    zip(
        ("pedestrian", "cyclist", "motorist"),
        zip(INJURED_COLUMNS[1:], KILLED_COLUMNS[1:]),
    )
)


def collision_labels(collisions: DataFrame) -> DataFrame:
    """Return each collision's id with the labels that reports group by, for drill-down."""
    at_intersection = F.isnotnull("on_street_name") & F.isnotnull("cross_street_name")
    return collisions.select(
        "collision_id",
        labels.outcome().alias("outcome"),
        labels.cohort().alias("cohort"),
        labels.factor_flag(labels.SPEEDING).alias("speeding_related"),
        labels.borough_or_unknown(),
        has_coordinates().alias("located"),
        at_intersection.alias("at_intersection"),
    )


def outcome_counts(collisions: DataFrame) -> DataFrame:
    """Count collisions per ``outcome`` under each ``rule`` in a single pass."""
    rules = list(labels.OUTCOME_RULES)
    return (
        count_by(collisions, *(labels.outcome(rule).alias(rule) for rule in rules))
        .unpivot("collisions", rules, "rule", "outcome")
        .groupBy("rule", "outcome")
        .agg(*sum_columns("collisions"))
    )


def cohort_casualties(collisions: DataFrame) -> DataFrame:
    """Sum injuries and fatalities for collisions with and without a pedestrian or cyclist casualty.

    Always returns a row for both cohorts. A sum with no non-null inputs is null.
    """

    def aggregate_cohort(cohort: str) -> Column:
        in_cohort = F.col("cohort") == cohort
        return F.struct(
            F.lit(cohort).alias("cohort"),
            F.count_if(in_cohort).alias("collisions"),
            F.sum(F.when(in_cohort, F.col(PERSONS_INJURED))).alias("injuries"),
            F.sum(F.when(in_cohort, F.col(PERSONS_KILLED))).alias("fatalities"),
        )

    cohort_totals = F.array(
        aggregate_cohort(labels.VULNERABLE_COHORT),
        aggregate_cohort(labels.VEHICLE_COHORT),
    )
    labelled = collisions.withColumn("cohort", labels.cohort())
    return labelled.agg(cohort_totals.alias("cohorts")).select(F.inline("cohorts"))


def fatalities_by_borough(collisions: DataFrame) -> DataFrame:
    """Rank known boroughs by fatalities in collisions that have coordinates."""
    fatal_collisions = exclude_values(
        filter_fatal_with_coordinates(collisions), "borough", [labels.UNKNOWN_BOROUGH]
    )
    totals = fatal_collisions.groupBy("borough").agg(
        F.sum(PERSONS_KILLED).alias("fatalities")
    )
    return with_rank(totals, "fatalities", ["borough"])


def road_user_casualty_trend(collisions: DataFrame) -> DataFrame:
    """Count casualty collisions, injuries and fatalities by year, borough and road user type.

    Null and negative counts are treated as 0. ``killed_share`` is the type's share of the
    fatalities across all three types.
    """

    def aggregate_road_user(road_user: str) -> Column:
        injured, killed = (
            F.greatest(column, F.lit(0)) for column in ROAD_USERS[road_user]
        )
        return F.struct(
            F.lit(road_user).alias("road_user"),
            F.count_if((injured > 0) | (killed > 0)).alias("collisions"),
            F.sum(injured).alias("injured"),
            F.sum(killed).alias("killed"),
        )

    total_killed = F.aggregate(
        "users.killed", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        filter_valid_date(collisions)
        .groupBy(F.year("crash_date").alias("year"), labels.borough_or_unknown())
        .agg(F.array(*map(aggregate_road_user, ROAD_USERS)).alias("users"))
        .select("*", F.inline("users"))
        .withColumn("killed_share", F.try_divide("killed", total_killed))
        .drop("users")
    )
