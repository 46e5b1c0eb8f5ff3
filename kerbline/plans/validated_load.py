"""Validate feed records against the warehouse's column types and lengths before loading them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import parsing
from kerbline.operators.curation import curate_feed
from kerbline.operators.pruning import filter_by_batch_keys
from kerbline.schema import (
    COUNT_COLUMNS,
    DELIVERY_ORDER,
    POINT_COLUMNS,
    WAREHOUSE_MAX_LENGTHS,
)
from kerbline.sinks.parquet_table import ParquetTable
from kerbline.workspace import run_concurrently, stage_to_parquet

_REQUIRED_FIELDS = ("collision_id", "crash_date", "crash_time")
_FIELD_PARSERS = {
    "collision_id": parsing.parse_id,
    "crash_date": parsing.parse_feed_date,
    "crash_time": parsing.parse_minute_of_day,
    **dict.fromkeys(POINT_COLUMNS, parsing.parse_coordinate),
    **dict.fromkeys(COUNT_COLUMNS, parsing.parse_count),
}


class RowCountMismatchError(RuntimeError):
    """Raised when the loaded and quarantined row counts do not reconcile with the input count."""


def with_validation_errors(feed: DataFrame) -> DataFrame:
    """Add ``problems``, a possibly empty array of (``field``, ``problem``, ``raw_value``) structs.

    A field is ``missing`` if it is required and null, ``unreadable`` if it cannot be parsed as its
    type, and ``too_long`` if its byte length exceeds the warehouse column's limit.
    """
    checks = [
        *(
            _validation_error(name, "missing", F.isnull(name))
            for name in _REQUIRED_FIELDS
        ),
        *(
            _validation_error(
                name, "unreadable", F.isnotnull(name) & parse(name).isNull()
            )
            for name, parse in _FIELD_PARSERS.items()
        ),
        *(
            _validation_error(name, "too_long", F.octet_length(name) > max_bytes)
            for name, max_bytes in WAREHOUSE_MAX_LENGTHS.items()
        ),
    ]
    return feed.withColumn("problems", F.array_compact(F.array(*checks)))


def _validation_error(field: str, error_type: str, condition: Column) -> Column:
    struct_sql = f"named_struct('field', '{field}', 'problem', '{error_type}', 'raw_value', {field})"
    return F.when(condition, F.expr(struct_sql))


def load_validated(
    feed: DataFrame, target: ParquetTable, quarantine_path: str
) -> DataFrame:
    """Append valid records to ``target``, and quarantine and return the invalid ones.

    ``target`` is a warehouse table with lineage columns. Invalid records are written raw to
    ``quarantine_path`` with their ``problems``. Both outputs skip deliveries they already contain,
    so reruns are idempotent.
    """
    validated = stage_to_parquet(with_validation_errors(feed))
    is_valid = F.size("problems") == 0
    quarantine_table = ParquetTable(
        feed.sparkSession, quarantine_path, validated.schema
    )

    def append_and_read_back(table: ParquetTable, df: DataFrame) -> DataFrame:
        table.append_absent(df, ["delivery_id"])
        return filter_by_batch_keys(table.read(), df, ["delivery_id"])

    loaded, quarantined = run_concurrently(
        feed.sparkSession,
        [
            lambda: append_and_read_back(
                target, curate_feed(validated.filter(is_valid), keep=DELIVERY_ORDER)
            ),
            lambda: append_and_read_back(quarantine_table, validated.filter(~is_valid)),
        ],
    )
    input_count = validated.count()
    loaded_count = loaded.count()
    quarantined_count = quarantined.count()
    if loaded_count + quarantined_count != input_count:
        raise RowCountMismatchError(
            f"Received {input_count}, loaded {loaded_count}, quarantined {quarantined_count}."
        )
    return quarantined
