"""Audits of the stored responses from paginated feed downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType

from kerbline.functions.aggregates import zero_if_null, sum_columns
from kerbline.operators.ranking import count_by
from kerbline.operators.skew import lookup_join
from kerbline.schema import FEED_RECORD_SCHEMA, schema_from_names
from kerbline.sources.feed_pages import parse_response_objects
from kerbline.workspace import checkpoint_dataframe

_NUMERIC_COLUMNS = ("pull_id", "responses", "bad_responses", "pages", "records")
PULL_SUMMARY_SCHEMA = schema_from_names(
    (*_NUMERIC_COLUMNS, "status"), **dict.fromkeys(_NUMERIC_COLUMNS, LongType())
)


def summarize_pulls(pull_index: DataFrame) -> DataFrame:
    """Summarize ``index_pulls`` output per pull: responses, accepted pages and records, and status."""
    return (
        pull_index.groupBy("pull_id", "status")
        .agg(
            *sum_columns("responses", "bad_responses"),
            F.count_if("taken").alias("pages"),
            zero_if_null(F.sum(F.when(F.col("taken"), F.col("records")))).alias(
                "records"
            ),
        )
        .select(PULL_SUMMARY_SCHEMA.names)
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Return the keys in each month's feed records and the share of records containing each.

    A key that is not ``known`` is new or renamed, and its values are dropped on load.
    """
    records = responses.select(
        F.trunc(F.col("fetched_at").cast("date"), "month").alias("month_start"),
        F.explode(parse_response_objects(MapType(StringType(), StringType()))).alias(
            "object"
        ),
    )
    # There are few distinct key sets, so pre-aggregate them before exploding the keys. A null
    # key is appended to each set to get the monthly record total.
    key_set_counts = count_by(
        records, "month_start", F.map_keys("object").alias("keys"), name="records"
    )
    field = F.explode(
        F.array_append(F.array_distinct("keys"), F.lit(None).cast("string"))
    )
    field_counts = checkpoint_dataframe(
        key_set_counts.withColumn("field", field)
        .groupBy("month_start", "field")
        .agg(*sum_columns("records"))
    )
    monthly_totals = field_counts.filter(F.isnull("field")).select(
        "month_start", F.col("records").alias("total")
    )
    return lookup_join(
        field_counts.filter(F.isnotnull("field")), monthly_totals, ["month_start"]
    ).select(
        "month_start",
        "field",
        "records",
        (F.col("records") / F.col("total")).alias("share"),
        F.col("field").isin(FEED_RECORD_SCHEMA.names).alias("known"),
    )
