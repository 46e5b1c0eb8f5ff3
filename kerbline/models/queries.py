"""Fit the models to the tables in a data directory. Export rows without an id are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.models import (
    factor_inference,
    forecast,
    injury_risk,
    nowcast,
    speeding_odds,
    zip_clusters,
)
from kerbline.sources.tables import read_collisions_with_id, read_table
from kerbline.workspace import new_scratch_path

_HELD_OUT_FROM = "2022-01-01"


def injury_risk_model(
    spark: SparkSession, data_dir: str, held_out_from: str = _HELD_OUT_FROM
) -> DataFrame:
    """Fit and save an injury risk model on collisions before ``held_out_from``, then score the rest."""
    train_df, test_df = _split_by_date(
        read_collisions_with_id(spark, data_dir), held_out_from
    )
    model = injury_risk.fit(train_df)
    model.save(new_scratch_path(spark, "injury-risk-model"))
    scored_df = injury_risk.score(injury_risk.with_label(test_df), model)
    return scored_df.select("collision_id", "crash_date", "injured", "risk")


def unspecified_factor_inference(
    spark: SparkSession, data_dir: str, held_out_from: str = _HELD_OUT_FROM
) -> DataFrame:
    """Predict the leading factor of held-out collisions, training on earlier ones."""
    train_df, test_df = _split_by_date(
        read_collisions_with_id(spark, data_dir), held_out_from
    )
    predictions = factor_inference.infer_factors(train_df, test_df)
    return predictions.select(
        "collision_id", "crash_date", "stated_factor", "likely_factor"
    )


def speeding_adjusted_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the odds ratios of a fatal collision for speeding, nights, weekends and pile-ups."""
    return speeding_odds.speeding_adjusted_odds(
        read_collisions_with_id(spark, data_dir)
    )


def daily_collision_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily collision forecast on each borough's last eight weeks."""
    return forecast.backtest(read_collisions_with_id(spark, data_dir))


def zip_time_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ZIP codes into four clusters by their hourly collision distribution."""
    return zip_clusters.zip_time_profile_clusters(
        read_collisions_with_id(spark, data_dir)
    )


def reporting_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final daily collision counts for the feed's last 60 days, including late reports."""
    return nowcast.reporting_nowcast(read_table(spark, data_dir, "crash_feed"))


def _split_by_date(
    collisions: DataFrame, cutoff_date: str
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("crash_date") < F.lit(cutoff_date).cast("date")
    return collisions.filter(is_before_cutoff), collisions.filter(~is_before_cutoff)
