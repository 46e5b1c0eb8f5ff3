"""Readers for the JSON feed: record files and stored responses from paginated downloads.

A response is *valid* if its status is 200 and its body is a JSON array of objects. Records omit
null fields, so they are always read with the fixed feed schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from kerbline.functions.aggregates import zero_if_null
from kerbline.functions.strict_json import parse_object_array, quote_numbers
from kerbline.operators.ordered import (
    group_sum,
    build_ordered_groups,
    lag_measure,
    sum_before,
)
from kerbline.schema import FEED_RECORD_SCHEMA, schema_from_names
from kerbline.workspace import checkpoint_dataframe

COMPLETE = "complete"
GAP = "gap"
UNFINISHED = "unfinished"


def read_records(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read feed records from JSON files with one record or array per line.

    With ``multiline``, each file is one array. Malformed JSON fails the read, since skipping it
    would silently drop records.
    """
    return spark.read.schema(FEED_RECORD_SCHEMA).json(
        path, multiLine=multiline, mode="FAILFAST"
    )


def parse_response_objects(object_type: DataType, body: Column | None = None) -> Column:
    """Parse a response body into an array of ``object_type``, or null if the response is invalid."""
    objects = parse_object_array(F.col("body") if body is None else body, object_type)
    return F.when(F.col("status_code") == 200, objects)


def record_count() -> Column:
    """Count a response's records without fully parsing them. Null for invalid responses."""
    return F.array_size(parse_response_objects(schema_from_names(["collision_id"])))


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with an ``objects`` array of raw feed records, null for invalid responses."""
    objects = parse_response_objects(FEED_RECORD_SCHEMA, quote_numbers(F.col("body")))
    return responses.withColumn("objects", objects).drop("body")


def extract_page_records(responses: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode valid responses into rows of ``keep`` columns, ``record_no`` and raw feed fields."""
    return explode_parsed_records(parse_bodies(responses), keep)


def explode_parsed_records(parsed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode the output of ``parse_bodies`` into records, as in ``extract_page_records``."""
    # An inner explode would add a filter on the array size, causing the JSON to be parsed twice.
    exploded = F.posexplode_outer("objects").alias("position", "record")
    records_df = parsed_df.select(*keep, exploded).filter(F.isnotnull("position"))
    return records_df.select(
        *keep, (F.col("position") + 1).alias("record_no"), "record.*"
    )


def filter_failed_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that failed or whose body cannot be parsed."""
    return responses.filter(record_count().isNull())


def index_pulls(
    responses: DataFrame, record_count_col: Column | None = None
) -> DataFrame:
    """Build a page index with one row per pull and requested offset.

    The latest valid response is selected as the page; if there is none, ``response_id`` and
    ``records`` are null. A page is flagged ``taken`` unless an earlier empty page ended the pull.
    ``status`` applies to the whole pull: ``unfinished`` if there is no empty page, ``gap`` if the
    ``taken`` pages are not contiguous from offset 0, otherwise ``complete``. Bodies are never
    shuffled, and are not read if ``record_count_col`` supplies each response's ``record_count``.
    """
    counted_df = responses.withColumn(
        "records", record_count() if record_count_col is None else record_count_col
    )
    is_valid = F.isnotnull("records")
    page = F.struct("fetched_at", "response_id", "page_limit", "records")
    offsets_df = checkpoint_dataframe(
        counted_df.groupBy("pull_id", "page_offset")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(~is_valid).alias("bad_responses"),
            F.max(F.when(is_valid, page)).alias("page"),
        )
        .select("*", "page.*")
        .drop("page", "fetched_at")
        .withColumn("failed", ~is_valid)
    )
    is_empty_page = (F.col("records") == 0).cast("int")
    is_included = is_valid & (F.col("ends_before") == 0)
    has_offset_mismatch = is_included & (
        F.col("page_offset") != zero_if_null("expected_offset")
    )
    # Sort offsets with no valid response last, so the lag always refers to the previous valid page.
    scanned_groups = (
        build_ordered_groups(offsets_df, ["pull_id"], ["failed", "page_offset"])
        .scan(
            ends=group_sum(is_empty_page),
            ends_before=sum_before(is_empty_page),
            expected_offset=lag_measure(F.try_add("page_offset", "page_limit")),
        )
        .scan(gaps=group_sum(has_offset_mismatch.cast("int")))
    )
    status = (
        F.when(zero_if_null("ends") == 0, UNFINISHED)
        .when(F.col("gaps") > 0, GAP)
        .otherwise(COMPLETE)
    )
    return scanned_groups.rows.select(
        "pull_id",
        "page_offset",
        "responses",
        "bad_responses",
        "response_id",
        "records",
        is_included.alias("taken"),
        status.alias("status"),
    )
