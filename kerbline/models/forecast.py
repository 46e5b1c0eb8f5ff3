"""Forecasts of daily collisions per borough.

The model is multiplicative: a borough's recent level, times a weekday effect, times a month effect.
Both effects are pooled across all boroughs, which keeps them stable when counts are small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.aggregates import zero_if_null, sum_columns
from kerbline.operators.series import daily_by_borough
from kerbline.operators.skew import lookup_join
from kerbline.workspace import checkpoint_dataframe

# Pseudocount added to the observed and expected totals to shrink each effect towards 1.
_PRIOR_COLLISIONS = 100.0
_HALF_YEAR_DAYS = 182


def backtest(
    collisions: DataFrame, test_days: int = 56, half_life_days: int = 120
) -> DataFrame:
    """Return the ``actual`` and ``forecast`` counts for each borough's last ``test_days`` days.

    The forecast is trained only on earlier days. A borough's level weights them with exponential
    decay, halving every ``half_life_days``. A borough with no training data is forecast at 0.
    """
    daily_counts = checkpoint_dataframe(
        daily_by_borough(collisions, min_days=test_days)
    )
    effects = _calendar_effects(daily_counts, test_days)
    is_train = F.col("age") >= 0
    weight = F.when(is_train, F.pow(0.5, F.col("age") / half_life_days))
    borough_window = Window.partitionBy("borough")
    level = F.try_divide(
        F.sum(weight * F.col("collisions")).over(borough_window),
        F.sum(weight * F.col("effect")).over(borough_window),
    )
    return (
        lookup_join(daily_counts, effects, ["crash_date"])
        .withColumn("forecast", zero_if_null(level) * F.col("effect"))
        .filter(~is_train)
        .select(
            "borough", "crash_date", F.col("collisions").alias("actual"), "forecast"
        )
    )


def _calendar_effects(daily_counts: DataFrame, test_days: int) -> DataFrame:
    """Compute each date's ``age`` as of the last training day and its combined ``effect``.

    Effects compare training days with a centred one-year moving average, so that trend is not
    mistaken for seasonality. The windows run over one row per calendar day.
    """
    date = F.col("crash_date")
    age = F.datediff(F.max(date).over(Window.partitionBy()), date) - test_days
    observed = F.when(F.col("age") >= 0, F.col("collisions"))
    year_window = Window.orderBy(date).rowsBetween(-_HALF_YEAR_DAYS, _HALF_YEAR_DAYS)
    expected = F.when(F.col("age") >= 0, F.avg(observed).over(year_window))
    weekday_effect, month_effect = (
        (zero_if_null(F.sum(observed).over(window)) + _PRIOR_COLLISIONS)
        / (zero_if_null(F.sum("expected").over(window)) + _PRIOR_COLLISIONS)
        for window in (
            Window.partitionBy(F.dayofweek(date)),
            Window.partitionBy(F.month(date)),
        )
    )
    return (
        daily_counts.groupBy(date)
        .agg(*sum_columns("collisions"))
        .withColumn("age", age)
        .withColumn("expected", expected)
        .select(date, "age", (weekday_effect * month_effect).alias("effect"))
    )
