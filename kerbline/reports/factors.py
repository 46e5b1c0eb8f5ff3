"""Reports on contributing factors.

Factors are matched exactly, and each occurrence in a factor column counts as one mention.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import labels
from kerbline.functions.aggregates import zero_if_null
from kerbline.operators.columns import melt_slots
from kerbline.operators.filters import exclude_values
from kerbline.operators.ranking import count_by, top_k, top_k_per_group
from kerbline.schema import FACTOR_COLUMNS, PERSONS_KILLED
from kerbline.workspace import checkpoint_dataframe


def top_factors(collisions: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` factors by mentions, excluding ``Unspecified`` and empty strings."""
    return _rank_factors_by_mentions(collisions, [labels.UNSPECIFIED_FACTOR, ""], k)


def factor_frequency(collisions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` factors by mentions, excluding ``Unspecified`` but not empty strings."""
    return _rank_factors_by_mentions(collisions, [labels.UNSPECIFIED_FACTOR], k)


def _rank_factors_by_mentions(
    collisions: DataFrame, placeholders: list[str], k: int
) -> DataFrame:
    mentions = exclude_values(
        melt_slots(collisions, factor=FACTOR_COLUMNS), "factor", placeholders
    )
    return top_k(
        count_by(mentions, "factor", name="mentions"), "mentions", ["factor"], k
    )


def factor_rankings(
    collisions: DataFrame, raw_k: int = 5, cleaned_k: int = 10
) -> DataFrame:
    """Return the ``raw`` and ``cleaned`` factor rankings in one table.

    ``raw`` is ``top_factors`` over all rows; ``cleaned`` is ``factor_frequency`` over rows with an id.
    """
    unpivoted = melt_slots(collisions, keep=["collision_id"], factor=FACTOR_COLUMNS)
    is_non_empty = F.col("factor") != ""
    counts = (
        exclude_values(unpivoted, "factor", [labels.UNSPECIFIED_FACTOR])
        .groupBy("factor")
        .agg(
            F.count_if(is_non_empty).alias("raw"),
            F.count("collision_id").alias("cleaned"),
        )
        .unpivot("factor", ["raw", "cleaned"], "ranking", "mentions")
        .filter(F.col("mentions") > 0)
    )
    ranked = top_k_per_group(
        counts, ["ranking"], "mentions", ["factor"], max(raw_k, cleaned_k)
    )
    max_rank = F.when(F.col("ranking") == "raw", raw_k).otherwise(cleaned_k)
    return ranked.filter(F.col("rank") <= max_rank).select(
        "ranking", "rank", "factor", "mentions"
    )


def factor_impact(collisions: DataFrame, factor: str) -> DataFrame:
    """Return fatalities, accidents and their ratio for collisions with (1) and without (0) a factor.

    A row without an id contributes its fatalities but is not counted as an accident.
    """
    return (
        collisions.groupBy(labels.factor_flag(factor).alias("names_factor"))
        .agg(
            F.sum(PERSONS_KILLED).alias("fatalities"),
            F.count("collision_id").alias("accidents"),
        )
        .withColumn("fatality_rate", F.try_divide("fatalities", "accidents"))
    )


def speeding_fatalities(collisions: DataFrame) -> DataFrame:
    """Compute ``factor_impact`` for speeding."""
    impact = factor_impact(collisions, labels.SPEEDING)
    return impact.withColumnRenamed("names_factor", "speeding_related")


def factor_fatality_rates(collisions: DataFrame) -> DataFrame:
    """Compute fatalities per collision with and without each stated factor, and the rate ratio."""
    agg_exprs = [
        F.count("*").alias("accidents"),
        F.sum(zero_if_null(PERSONS_KILLED)).alias("fatalities"),
    ]
    factor = F.explode(F.array_distinct(F.array(*FACTOR_COLUMNS))).alias("factor")
    stated_factors = collisions.select(PERSONS_KILLED, factor).filter(
        labels.is_stated_factor("factor")
    )
    accidents = F.col("accidents")
    fatalities = F.col("fatalities")
    rate_without = F.try_divide(
        F.col("overall.fatalities") - fatalities, F.col("overall.accidents") - accidents
    )
    return (
        stated_factors.groupBy("factor")
        .agg(*agg_exprs)
        .withColumn("overall", collisions.agg(F.struct(*agg_exprs)).scalar())
        .withColumns({"rate": fatalities / accidents, "rate_without": rate_without})
        .withColumn("rate_ratio", F.try_divide("rate", "rate_without"))
        .drop("overall")
    )


def top_factors_by_borough_and_time(collisions: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` factors per borough and time of day, with their share of mentions."""
    group_keys = ["borough", "time_of_day"]
    labelled = collisions.select(
        labels.borough_or_unknown(),
        labels.time_of_day(F.hour("crash_timestamp")).alias("time_of_day"),
        *FACTOR_COLUMNS,
    )
    stated_factors = melt_slots(labelled, group_keys, factor=FACTOR_COLUMNS).filter(
        labels.is_stated_factor("factor")
    )
    counts = checkpoint_dataframe(
        count_by(stated_factors, *group_keys, "factor", name="mentions")
    )
    totals = counts.groupBy(group_keys).agg(F.sum("mentions").alias("total"))
    share = (F.col("mentions") / F.col("total")).alias("share")
    ranked = top_k_per_group(counts, group_keys, "mentions", ["factor"], k)
    return ranked.join(totals, group_keys).select(
        *group_keys, "rank", "factor", "mentions", share
    )
