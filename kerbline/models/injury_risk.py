"""Predict a collision's injury probability from its time, location, factors and vehicles."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.models.features import (
    CONTEXT_FEATURES,
    LEADING_FACTOR_FEATURES,
    OTHER_VEHICLE_FEATURES,
    build_feature_transformer,
    build_feature_hasher,
)
from kerbline.operators.filters import filter_not_null
from kerbline.operators.ranking import count_by
from kerbline.schema import PERSONS_INJURED
from kerbline.workspace import checkpoint_dataframe

_FEATURES = {**CONTEXT_FEATURES, **OTHER_VEHICLE_FEATURES, **LEADING_FACTOR_FEATURES}


def with_label(collisions: DataFrame) -> DataFrame:
    """Drop collisions with a null injury count and add the boolean ``injured`` label."""
    valid_df = filter_not_null(collisions, PERSONS_INJURED)
    return valid_df.withColumn("injured", F.col(PERSONS_INJURED) > 0)


def fit(collisions: DataFrame) -> PipelineModel:
    """Fit a logistic regression pipeline that can be saved and scores typed collisions directly.

    Collisions with the same features and label are aggregated into one weighted example, so each
    solver iteration scans far fewer rows.
    """
    transformer = build_feature_transformer(_FEATURES)
    hasher = build_feature_hasher(_FEATURES)
    features_df = transformer.transform(with_label(collisions))
    examples = count_by(
        features_df, *_FEATURES, F.col("injured").cast("int"), name="weight"
    )
    # Add one blank example per label as a prior, so the fit is defined on empty or one-class data.
    prior = collisions.sparkSession.range(2, numPartitions=1).select(
        *(F.lit("") for _ in _FEATURES), "id", F.lit(1)
    )
    regression = LogisticRegression(
        labelCol="injured", weightCol="weight", regParam=0.01, maxIter=50, tol=1e-4
    )
    model = regression.fit(
        hasher.transform(checkpoint_dataframe(examples.union(prior)))
    )
    return PipelineModel([transformer, hasher, model])


def score(collisions: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``risk`` column with each collision's predicted injury probability, from 0 to 1."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(collisions).select(*collisions.columns, risk.alias("risk"))
