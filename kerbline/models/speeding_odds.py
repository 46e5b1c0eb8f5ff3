"""Estimate the effect of speeding on the odds of a fatal collision, adjusted for covariates.

Four binary predictors give only 16 combinations. Spark counts them in one pass, and those counts
are sufficient statistics for the logistic regression, so fitting needs no further scan.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import labels
from kerbline.operators.filters import filter_not_null, filter_valid_timestamp
from kerbline.schema import PERSONS_KILLED, VEHICLE_COLUMNS

_RESULT_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "collisions": pa.int64(),
        "fatal": pa.int64(),
        "odds_ratio": pa.float64(),
    }
)
_MAX_NEWTON_STEPS = 200
_STEP_TOLERANCE = 1e-12


def speeding_adjusted_odds(collisions: DataFrame) -> DataFrame:
    """Return the collision count, fatal collision count and odds ratio for each model ``term``.

    A unit ridge penalty on all terms except the intercept keeps the ratios finite when a term has
    no fatalities. The result is empty if all collisions are fatal or none are.
    """
    terms = {
        "intercept": F.lit(True),
        "speeding": labels.factor_flag(labels.SPEEDING) == 1,
        "night": ~F.hour("crash_timestamp").between(6, 20),
        "weekend": labels.is_weekend(F.dayofweek("crash_timestamp")),
        "pile_up": sum(F.isnotnull(column).cast("int") for column in VEHICLE_COLUMNS)
        >= 3,
    }
    counts_df = (
        filter_valid_timestamp(filter_not_null(collisions, PERSONS_KILLED))
        .withColumns(terms)
        .groupBy(*terms)
        .agg(F.count("*"), F.count_if(F.col(PERSONS_KILLED) > 0))
    )
    counts = np.array(sorted(counts_df.collect()), dtype=np.int64).reshape(
        -1, len(terms) + 2
    )
    design = counts[:, :-2]
    total = counts[:, -2]
    fatal = counts[:, -1]
    result = {name: [] for name in _RESULT_SCHEMA.names}
    if 0 < fatal.sum() < total.sum():
        result = {
            "term": list(terms),
            "collisions": total @ design,
            "fatal": fatal @ design,
            "odds_ratio": np.exp(_fit_logistic_regression(design, total, fatal)),
        }
    return collisions.sparkSession.createDataFrame(
        pa.table(result, schema=_RESULT_SCHEMA)
    )


def _fit_logistic_regression(
    design: np.ndarray, total: np.ndarray, fatal: np.ndarray
) -> np.ndarray:
    """Fit coefficients to grouped data with Newton's method, damping steps to avoid overshooting."""
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (fatal - total * probability) - penalty @ coefficients
        neg_hessian = (
            design.T * total * probability * (1 - probability)
        ) @ design + penalty
        step = np.linalg.solve(neg_hessian, gradient)
        max_logit_change = np.abs(design @ step).max()
        coefficients += step / max(1.0, max_logit_change)
        if max_logit_change < _STEP_TOLERANCE:
            break
    return coefficients
