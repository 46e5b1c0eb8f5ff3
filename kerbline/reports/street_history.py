"""Street-level collision history preceding each fatal collision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.aggregates import zero_if_null
from kerbline.operators.filters import filter_not_null, filter_valid_timestamp
from kerbline.operators.ordered import max_before, build_ordered_groups, sum_before
from kerbline.schema import PERSONS_INJURED, PERSONS_KILLED
from kerbline.workspace import checkpoint_dataframe

# Row types in a street's timeline. The boundary markers also act as signs when subtracting running
# totals, and sort before collisions in the same minute so that only earlier ones are counted.
_PERIOD_START, _PERIOD_END, _COLLISIONS = -1, 1, 2


def fatal_crash_street_history(
    collisions: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Count same-street collisions and injuries in the lookback period of each fatal collision.

    ``last_injury_at`` is the street's latest prior injury, even if outside that period. A range
    join would pair each fatal collision on a busy street with a year of rows. To avoid this, start
    and end markers are added to the street's timeline and their running totals are subtracted.
    """
    timeline = checkpoint_dataframe(_build_street_timeline(collisions, lookback_days))
    running_totals = build_ordered_groups(
        timeline, ["street"], ["at", "kind", "collision_id"]
    ).scan(
        collisions_before=sum_before("collisions"),
        injured_before=sum_before("injured"),
        injury_before=max_before(F.when(F.col("any_injured"), F.col("at"))),
    )
    row_type = F.col("kind")
    row_timestamp = F.col("at")
    crash_timestamp = F.when(row_type == _PERIOD_END, row_timestamp).otherwise(
        row_timestamp + _day_interval(lookback_days)
    )
    return (
        running_totals.rows.filter(row_type != _COLLISIONS)
        .groupBy("collision_id", "street", crash_timestamp.alias("crash_timestamp"))
        .agg(
            F.sum(row_type * F.col("collisions_before")).alias("prior_collisions"),
            F.sum(row_type * F.col("injured_before")).alias("prior_injured"),
            F.max("injury_before").alias("last_injury_at"),
        )
    )


def _build_street_timeline(collisions: DataFrame, lookback_days: int) -> DataFrame:
    """Aggregate collisions by street and minute, with two boundary markers per fatal collision."""
    valid_collisions = filter_valid_timestamp(
        filter_not_null(collisions, "on_street_name")
    )
    row_types = F.when(
        F.col(PERSONS_KILLED) > 0, F.lit([_COLLISIONS, _PERIOD_START, _PERIOD_END])
    )
    crash_timestamp = F.col("crash_timestamp")
    is_collision = F.col("kind") == _COLLISIONS
    row_timestamp = F.when(
        F.col("kind") == _PERIOD_START, crash_timestamp - _day_interval(lookback_days)
    ).otherwise(crash_timestamp)
    injured = F.when(is_collision, F.col(PERSONS_INJURED))
    return (
        valid_collisions.withColumn(
            "kind", F.explode(row_types.otherwise(F.lit([_COLLISIONS])))
        )
        .groupBy(
            F.col("on_street_name").alias("street"),
            row_timestamp.alias("at"),
            "kind",
            F.when(~is_collision, F.col("collision_id")).alias("collision_id"),
        )
        .agg(
            F.count_if(is_collision).alias("collisions"),
            F.sum(zero_if_null(injured)).alias("injured"),
            (F.max(injured) > 0).alias("any_injured"),
        )
    )


def _day_interval(days: int) -> Column:
    return F.expr(f"INTERVAL {days:d} DAYS")
