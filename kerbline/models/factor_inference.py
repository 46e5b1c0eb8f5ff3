"""Infer the leading contributing factor of a collision from its time, location and vehicles."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.aggregates import sum_columns
from kerbline.functions.labels import is_stated_factor
from kerbline.models.features import CONTEXT_FEATURES, build_feature_transformer
from kerbline.operators.filters import filter_not_null
from kerbline.operators.ranking import count_by
from kerbline.operators.skew import lookup_join
from kerbline.schema import FACTOR_COLUMNS
from kerbline.workspace import checkpoint_dataframe

# Most informative first. Each feature subdivides the groups of the previous level.
_SPLIT_FEATURES = ("site_kind", "pile_up", "after_dark", "first_vehicle")


def infer_factors(
    history: DataFrame, collisions: DataFrame, prior_rows: int = 100
) -> DataFrame:
    """Add ``stated_factor`` (null if unstated) and the predicted ``likely_factor`` to ``collisions``.

    The prediction is the most probable stated factor among similar collisions in ``history``. Each
    group's factor shares are smoothed towards those of its parent group, with a pseudocount of
    ``prior_rows``. Any factor can be predicted, regardless of cardinality, and the prediction is
    null only if there is no labelled training data.
    """
    add_features = build_feature_transformer(
        {name: CONTEXT_FEATURES[name] for name in _SPLIT_FEATURES}
    ).transform
    train_df = add_features(
        filter_not_null(_with_stated_factor(history), "stated_factor")
    )
    counts = checkpoint_dataframe(
        count_by(train_df, *_SPLIT_FEATURES, "stated_factor", name="rows")
    )
    total = counts.agg(F.sum("rows")).first()[0]
    shares = counts.groupBy("stated_factor").agg(
        (F.sum("rows") / F.lit(total)).alias("share")
    )
    top_share, top_factor = shares.agg(F.max(_factor_candidate())).first()[0] or (
        None,
        None,
    )
    global_best = F.struct(
        F.lit(top_share).cast("double").alias("share"),
        F.lit(top_factor).cast("string").alias("stated_factor"),
    )
    input_df = _with_stated_factor(collisions)
    scored_df = add_features(input_df).withColumn("answer", global_best)
    for group_keys, top_factors in _top_factor_by_cell(
        counts, shares, global_best, prior_rows
    ):
        scored_df = lookup_join(scored_df, top_factors, group_keys, "left")
        scored_df = scored_df.withColumn("answer", F.coalesce("best", "answer")).drop(
            "best"
        )
    return scored_df.select(
        *input_df.columns, F.col("answer.stated_factor").alias("likely_factor")
    )


def _top_factor_by_cell(
    counts: DataFrame, shares: DataFrame, global_best: Column, prior_rows: int
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield the grouping keys and each group's ``best`` share and factor, coarsest level first.

    Factors not observed in a group keep their ranking from the parent group. Only the top one can
    be selected, so the tables need to store only the observed (group, factor) pairs.
    """
    keys, top_factors = [], None
    for feature in _SPLIT_FEATURES:
        parent_keys, keys = keys, [*keys, feature]
        sizes = counts.groupBy(keys).agg((F.sum("rows") + prior_rows).alias("size"))
        if parent_keys:
            sizes = lookup_join(sizes, top_factors, parent_keys)
        else:
            sizes = sizes.withColumn("best", global_best)
        observed_df = lookup_join(
            counts.groupBy(*keys, "stated_factor").agg(*sum_columns("rows")),
            sizes,
            keys,
        )
        share = (F.col("rows") + prior_rows * F.col("share")) / F.col("size")
        smoothed_df = lookup_join(
            observed_df, shares, [*parent_keys, "stated_factor"]
        ).withColumn("share", share)
        backoff_share = prior_rows * F.col("best.share") / F.col("size")
        best = F.max(
            F.greatest(
                _factor_candidate(), F.col("best").withField("share", backoff_share)
            )
        )
        top_factors = checkpoint_dataframe(
            smoothed_df.groupBy(keys).agg(best.alias("best"))
        )
        shares = smoothed_df.select(*keys, "stated_factor", "share")
        yield keys, top_factors


def _factor_candidate() -> Column:
    return F.struct("share", "stated_factor")


def _with_stated_factor(collisions: DataFrame) -> DataFrame:
    leading_factor = F.col(FACTOR_COLUMNS[0])
    return collisions.withColumn(
        "stated_factor", F.when(is_stated_factor(leading_factor), leading_factor)
    )
