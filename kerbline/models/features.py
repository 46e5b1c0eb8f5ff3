"""Categorical features for typed collisions, defined in SQL so they are saved with the model."""

from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher, SQLTransformer

from kerbline.schema import FACTOR_COLUMNS, STREET_COLUMNS, VEHICLE_COLUMNS

_STREET_NOT_NULL_CHECKS = ", ".join(f"isnotnull({street})" for street in STREET_COLUMNS)
_STREET_TYPE = "upper(substring_index(trim(on_street_name), ' ', -1))"

CONTEXT_FEATURES = {
    "after_dark": "hour(crash_timestamp) NOT BETWEEN 6 AND 20",
    "season": "month(crash_date) % 12 DIV 3",
    # Encodes the location type (intersection, road segment or address) and the street type.
    "site_kind": f"concat_ws(' ', {_STREET_NOT_NULL_CHECKS}, {_STREET_TYPE})",
    "first_vehicle": f"upper(trim({VEHICLE_COLUMNS[0]}))",
    "pile_up": f"isnotnull({VEHICLE_COLUMNS[2]})",
}
OTHER_VEHICLE_FEATURES = {
    "second_vehicle": f"upper(trim({VEHICLE_COLUMNS[1]}))",
    "third_vehicle": f"upper(trim({VEHICLE_COLUMNS[2]}))",
}
LEADING_FACTOR_FEATURES = {"leading_factor": f"upper(trim({FACTOR_COLUMNS[0]}))"}


def build_feature_transformer(features: Mapping[str, str]) -> SQLTransformer:
    """Build a stage that adds each feature as a string column, replacing nulls with empty strings."""
    columns = (
        f"coalesce(string({sql}), '') AS {name}" for name, sql in features.items()
    )
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def build_feature_hasher(
    features: Mapping[str, str], num_buckets: int = 4096
) -> FeatureHasher:
    """Build a stage that encodes the feature columns as a one-hot ``features`` vector.

    Hashing avoids collecting a vocabulary and needs no special handling for unseen values.
    """
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=num_buckets
    )
