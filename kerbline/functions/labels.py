"""Labelling rules for typed collision records.

There are two severity scales: the warehouse's ``severity_category``, based on casualty totals,
and the analysts' ``outcome``, based on casualty type. Both fall back to their last label when the
counts match no other rule.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.parsing import as_column
from kerbline.schema import (
    FACTOR_COLUMNS,
    INJURED_COLUMNS,
    KILLED_COLUMNS,
    PERSONS_INJURED,
    PERSONS_KILLED,
    VULNERABLE_COUNT_COLUMNS,
)

# Placeholders that the source uses for missing values.
UNKNOWN_BOROUGH = "Unknown"
PLACEHOLDER_BOROUGH = "0"
UNKNOWN_VEHICLE = "UNKNOWN"
UNSPECIFIED_FACTOR = "Unspecified"

SPEEDING = "Unsafe Speed"

# Outcomes, from most to least severe, and road-user cohorts.
FATALITY = "Fatality"
SERIOUS_INJURY = "Serious Injury"
MINOR_DAMAGE = "Minor Damage"
VULNERABLE_COHORT = "pedestrian_or_cyclist"
VEHICLE_COHORT = "vehicle_only"

# Time-of-day buckets and their hours, in chronological order.
DAY_PARTS = {
    "Late Night": range(0, 6),
    "Morning": range(6, 12),
    "Afternoon": range(12, 17),
    "Evening": range(17, 21),
    "Night": range(21, 24),
}

# The (injured, killed) count columns used by each outcome rule.
OUTCOME_RULES = {
    "persons": ((PERSONS_INJURED,), (PERSONS_KILLED,)),
    "any_injury": (INJURED_COLUMNS, (PERSONS_KILLED,)),
    "any_casualty": (INJURED_COLUMNS, KILLED_COLUMNS),
}


def is_weekend(day_of_week: Column | str) -> Column:
    """Check whether the day is Sunday (1) or Saturday (7); false for null input."""
    return F.coalesce(as_column(day_of_week).isin(1, 7), F.lit(False))


def time_of_day(hour: Column | str) -> Column:
    """Map an hour to its time-of-day bucket, defaulting to ``Night`` if it is unknown."""
    labels_by_hour = [label for label, hours in DAY_PARTS.items() for _ in hours]
    return F.coalesce(F.get(F.lit(labels_by_hour), hour), F.lit("Night"))


def sum_counts(count_cols: Sequence[str]) -> Column:
    """Sum the count columns row-wise as a bigint; null if any count is null."""
    return reduce(operator.add, (F.col(name).cast("bigint") for name in count_cols))


def severity_category(casualties: Column) -> Column:
    """Label casualty totals: ``Minor`` for 0, ``Moderate`` up to 2, ``Severe`` for more or null."""
    return (
        F.when(casualties == 0, "Minor")
        .when(casualties <= 2, "Moderate")
        .otherwise("Severe")
    )


def any_positive(count_cols: Sequence[str]) -> Column:
    """Check whether any count is positive; null if the result depends on a null count."""
    return reduce(operator.or_, (F.col(name) > 0 for name in count_cols))


def all_zero(count_cols: Sequence[str]) -> Column:
    """Check whether all counts are zero; null if the result depends on a null count."""
    return reduce(operator.and_, (F.col(name) == 0 for name in count_cols))


def outcome(rule: str = "any_casualty") -> Column:
    """Classify the collision's outcome using one of ``OUTCOME_RULES``."""
    injured_cols, killed_cols = OUTCOME_RULES[rule]
    return (
        F.when(any_positive(killed_cols), FATALITY)
        .when(any_positive(injured_cols) & all_zero(killed_cols), SERIOUS_INJURY)
        .otherwise(MINOR_DAMAGE)
    )


def cohort() -> Column:
    """Assign a cohort based on pedestrian and cyclist casualties; null if inconclusive."""
    return F.when(any_positive(VULNERABLE_COUNT_COLUMNS), VULNERABLE_COHORT).when(
        all_zero(VULNERABLE_COUNT_COLUMNS), VEHICLE_COHORT
    )


def factor_flag(factor: str = SPEEDING) -> Column:
    """Return 1 if any contributing factor column equals ``factor``, otherwise 0."""
    return F.when(F.lit(factor).isin(*map(F.col, FACTOR_COLUMNS)), 1).otherwise(0)


def is_stated_factor(factor: Column | str) -> Column:
    """Check that the factor is neither empty nor ``Unspecified``; null for null input."""
    return ~as_column(factor).isin("", UNSPECIFIED_FACTOR)


def is_known_vehicle(vehicle_type: Column | str) -> Column:
    """Check that the vehicle type is not ``UNKNOWN``; null for null input."""
    return as_column(vehicle_type) != UNKNOWN_VEHICLE


def is_reported_borough() -> Column:
    """Check that ``borough`` is not a placeholder; null for null input."""
    return ~F.col("borough").isin(PLACEHOLDER_BOROUGH, UNKNOWN_BOROUGH)


def is_valid_zip_code() -> Column:
    """Check that ``zip_code`` is exactly five digits; null for null input."""
    return F.col("zip_code").rlike(r"^[0-9]{5}\z")


def borough_or_unknown() -> Column:
    """Return the ``borough`` column with nulls replaced by ``Unknown``."""
    return F.coalesce("borough", F.lit(UNKNOWN_BOROUGH)).alias("borough")
