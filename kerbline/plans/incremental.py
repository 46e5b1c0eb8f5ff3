"""Incremental loads of the feed into the warehouse, driven by a high watermark.

Data and watermark cannot be committed atomically, so the watermark is committed last and each load
skips rows that are already stored. A load that fails at any point raises and is safe to retry.
"""

import datetime
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.parsing import date_literal, parse_feed_date
from kerbline.operators.curation import curate_export, curate_feed
from kerbline.operators.duplicates import subtract_rows
from kerbline.operators.filters import filter_after_watermark
from kerbline.operators.pruning import filter_by_batch_keys
from kerbline.operators.versions import (
    get_latest_deliveries,
    filter_valid_id,
    filter_invalid_id,
)
from kerbline.schema import DELIVERY_ORDER, FEED_TABLE_SCHEMA
from kerbline.sinks.database import DatabaseTable
from kerbline.sinks.files import write_parquet
from kerbline.sinks.load_state import BatchStats, LoadState, LoadPosition
from kerbline.sinks.parquet_table import ParquetTable, warehouse_table
from kerbline.workspace import run_concurrently

log = logging.getLogger(__name__)

# Takes the watermark and returns raw feed records, including at least all those dated after it.
FeedSource = Callable[[datetime.date | None], DataFrame]


def compute_batch_stats(fetched: DataFrame, start: LoadPosition) -> BatchStats:
    """Compute the raw record count and maximum date in one pass, before any records are dropped."""
    # Avoid Observation: using one stops Spark 4.1 from serialising the session, and therefore any
    # newly fitted model that holds a training summary.
    stats = fetched.agg(
        F.count("*"), F.max(parse_feed_date("crash_date")).cast("string")
    )
    record_count, max_date = stats.first()
    log.info("Fetched %d records dated after %s.", record_count, start.mark)
    return BatchStats(
        start, record_count, max_date and datetime.date.fromisoformat(max_date)
    )


def load_daily(
    source: FeedSource,
    staging_path: str,
    target: ParquetTable | DatabaseTable,
    state: LoadState,
) -> BatchStats:
    """Append every record dated after the watermark, then advance the watermark.

    Duplicates and amendments are included. An empty batch leaves the table and watermark unchanged.
    Records that arrive after their date has been loaded are missed; ``NewCollisionLoad`` can pick
    them up with a lookback window.
    """
    start = state.read()
    fetched = filter_after_watermark(source(start.mark), start.mark)
    batch_stats = compute_batch_stats(fetched, start)
    curated = write_parquet(curate_feed(fetched), staging_path)
    if batch_stats.records:
        target.recover()
        target.append(_exclude_already_loaded(curated, target.read(), start.mark))
        log.info("The mark is now %s.", state.commit(batch_stats).mark)
    return batch_stats


def _exclude_already_loaded(
    curated: DataFrame, stored: DataFrame, watermark: datetime.date | None
) -> DataFrame:
    """Exclude stored rows dated after the watermark, left by a run that failed before its commit."""
    if watermark is not None:
        stored = stored.filter(F.col("crash_date") > date_literal(watermark))
        stored = stored.filter(F.isnull("year") | (F.col("year") >= watermark.year))
    return (
        curated
        if stored.isEmpty()
        else subtract_rows(curated, stored.select(curated.columns))
    )


@dataclass(frozen=True)
class NewCollisionLoad:
    """Appends the latest delivery of each collision that is not yet in the target.

    The target has lineage columns. Existing ids are skipped, so refetching is safe and
    ``lookback_days`` can extend the load before the watermark to pick up late-arriving collisions.
    Records without a valid id are written to ``rejects``, once each.
    """

    target: ParquetTable
    rejects: ParquetTable
    state: LoadState
    lookback_days: int = 0

    @classmethod
    def below(
        cls, spark: SparkSession, folder: str, lookback_days: int = 0
    ) -> "NewCollisionLoad":
        """Create a load that stores its ``table``, ``rejects`` and ``state`` under ``folder``."""
        return cls(
            warehouse_table(spark, f"{folder}/table", traced=True),
            ParquetTable(spark, f"{folder}/rejects", FEED_TABLE_SCHEMA),
            LoadState(spark, f"{folder}/state"),
            lookback_days,
        )

    def run(self, feed: DataFrame) -> BatchStats:
        """Load landed deliveries and commit the watermark."""
        batch_stats = self.append(feed)
        self.state.commit(batch_stats)
        return batch_stats

    def append(self, feed: DataFrame) -> BatchStats:
        """Load without committing the watermark. ``run_no`` is the version that ``run`` commits."""
        start = self.state.read()
        fetched = filter_after_watermark(feed, start.mark, self.lookback_days)
        self.target.recover()
        target_ids = self.target.read().select("collision_id")
        # Deduplicate, since historical data can contain the same id any number of times.
        existing_ids = filter_by_batch_keys(
            target_ids, filter_valid_id(fetched), ["collision_id"]
        ).distinct()
        new_records = get_latest_deliveries(fetched).join(
            existing_ids, "collision_id", "left_anti"
        )
        curated = curate_feed(new_records, keep=DELIVERY_ORDER)
        batch_stats, *_ = run_concurrently(
            feed.sparkSession,
            [
                lambda: compute_batch_stats(fetched, start),
                lambda: self.target.append(
                    curated.withColumn("run_no", F.lit(start.version + 1))
                ),
                lambda: self.rejects.append_absent(
                    filter_invalid_id(fetched), ["delivery_id"]
                ),
            ],
        )
        return batch_stats


def backfill(export: DataFrame, target: ParquetTable, state: LoadState) -> LoadPosition:
    """Overwrite the warehouse with the historical export and set the watermark for daily loads.

    The watermark is reset to the export's maximum date even if that moves it back, since any rows
    after that date have been removed and must be fetched again.
    """
    target.overwrite(curate_export(export))
    stats = target.read().agg(F.count("*"), F.max("crash_date")).first()
    return state.commit(
        BatchStats(LoadPosition(state.read().version, mark=None), *stats)
    )
