"""Jobs that process stored responses from paginated feed pulls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.curation import curate_feed
from kerbline.operators.pruning import filter_by_batch_keys
from kerbline.operators.skew import lookup_join
from kerbline.quality.pulls import PULL_SUMMARY_SCHEMA, summarize_pulls
from kerbline.schema import FEED_TEXT_FIELDS, LOCATION_SCHEMA, PAGE_POSITION_COLUMNS
from kerbline.sinks.files import write_parquet
from kerbline.sinks.parquet_table import ParquetTable
from kerbline.sources.feed_pages import (
    COMPLETE,
    filter_failed_responses,
    index_pulls,
    explode_parsed_records,
    extract_page_records,
    parse_bodies,
)
from kerbline.workspace import checkpoint_dataframe, run_concurrently, stage_to_parquet


def land_records(responses: DataFrame, landing: str, rejects: str) -> DataFrame:
    """Flatten the raw records of successful responses, write them to ``landing`` and return them.

    Failed responses are written in full to ``rejects``.
    """
    records = extract_page_records(responses, keep=["response_id"]).select(
        "response_id",
        "record_no",
        *FEED_TEXT_FIELDS,
        *(
            F.col("location")[name].alias(f"location_{name}")
            for name in LOCATION_SCHEMA.names
        ),
    )
    landed, _ = run_concurrently(
        responses.sparkSession,
        [
            lambda: write_parquet(records, landing),
            lambda: write_parquet(filter_failed_responses(responses), rejects),
        ],
    )
    return landed


def load_pulls(responses: DataFrame, target: ParquetTable, ledger: str) -> DataFrame:
    """Append the curated records of each complete pull once, and return the incomplete pulls.

    ``target`` is a warehouse table with lineage columns. Pulls are recorded in ``ledger/loaded``
    after they are appended, and incomplete pulls are reported in ``ledger/incomplete``. If a run
    fails before updating the ledger, the next run appends only the missing records. Each response
    body is parsed once per run, and pulls that are already loaded are skipped.
    """
    loaded = ParquetTable(
        responses.sparkSession, f"{ledger}/loaded", PULL_SUMMARY_SCHEMA
    )
    parsed = stage_to_parquet(parse_bodies(_filter_pending_pulls(responses, loaded)))
    pull_index = checkpoint_dataframe(
        index_pulls(parsed, F.array_size("objects.collision_id"))
    )
    pulls = summarize_pulls(pull_index)
    is_complete = F.col("status") == COMPLETE

    pages = pull_index.filter(is_complete & F.col("taken"))
    selected = lookup_join(
        parsed, pages.select("response_id"), ["response_id"], "left_semi"
    )
    records = curate_feed(
        explode_parsed_records(selected, ["pull_id", "page_offset"]),
        keep=PAGE_POSITION_COLUMNS,
    )
    target.append(target.absent(records, PAGE_POSITION_COLUMNS, leading_keys=pages))

    loaded.append_absent(pulls.filter(is_complete), ["pull_id"])
    return write_parquet(pulls.filter(~is_complete), f"{ledger}/incomplete")


def _filter_pending_pulls(responses: DataFrame, loaded: ParquetTable) -> DataFrame:
    """Return the responses of pulls that have not been loaded yet.

    Joining to the few pending pull ids instead of the ledger avoids shuffling the response bodies.
    """
    if loaded.read().isEmpty():
        return responses
    pending_pulls = loaded.absent(responses.select("pull_id").distinct(), ["pull_id"])
    return filter_by_batch_keys(responses, pending_pulls, ["pull_id"])
