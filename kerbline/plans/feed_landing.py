"""Nightly live feed job: land the raw records, then load them with a lookback window."""

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.plans.incremental import NewCollisionLoad
from kerbline.schema import FEED_TABLE_SCHEMA
from kerbline.sinks import storage
from kerbline.sinks.load_state import BatchStats
from kerbline.sinks.parquet_table import ParquetTable
from kerbline.sources.paged_feed import PagedFeed, fetch_feed

# Low bits of a delivery id reserved for the record number. The high bits hold the run number.
RECORD_BITS = 40


@dataclass(frozen=True)
class FeedLanding:
    """Stores every fetched record under ``landing`` as a delivery for batch or streaming loads.

    A run is identified by its timestamp. Its records are published in a single move once the fetch
    completes. A rerun loads the landed records without fetching or landing them again.
    """

    landing: str
    load: NewCollisionLoad

    def cutoff(self) -> datetime.date | None:
        """Return the next fetch's exclusive start date: the watermark, if any, minus the lookback."""
        watermark = self.load.state.read().mark
        cutoff_ordinal = (
            watermark.toordinal() - self.load.lookback_days if watermark else 0
        )
        return datetime.date.fromordinal(cutoff_ordinal) if cutoff_ordinal > 0 else None

    def run(self, feed: PagedFeed, run_at: datetime.datetime) -> BatchStats:
        """Fetch, land and load. An incomplete fetch raises, leaving data and watermark unchanged."""
        run_dir = f"run={run_at:%Y%m%dT%H%M%S}"
        entries = storage.list_directory(self.load.state.spark, self.landing)
        landed_runs = [entry for entry in entries if entry.startswith("run=")]
        if run_dir not in landed_runs:
            if landed_runs and run_dir < landed_runs[-1]:
                raise ValueError(f"A run later than {run_at} has landed already.")
            self._land(feed, run_at, run_dir, run_no=len(landed_runs) + 1)
        return self.load.run(self._read(f"{self.landing}/{run_dir}"))

    def deliveries(self) -> DataFrame:
        """Return all records landed so far."""
        return self._read(self.landing)

    def _land(
        self, feed: PagedFeed, run_at: datetime.datetime, run_dir: str, run_no: int
    ) -> None:
        spark = self.load.state.spark
        records = fetch_feed(spark, feed, self.cutoff()).withColumns(
            {
                "delivery_id": F.col("record_no") + (run_no << RECORD_BITS),
                "delivered_at": F.lit(run_at.isoformat()).cast("timestamp_ntz"),
            }
        )
        # Readers skip folders whose names start with an underscore.
        staging_path = f"{self.landing}/_incoming/{uuid.uuid4().hex}/{run_dir}"
        ParquetTable(spark, staging_path, FEED_TABLE_SCHEMA).overwrite(records)
        storage.move_into(spark, staging_path, self.landing)

    def _read(self, path: str) -> DataFrame:
        return ParquetTable(self.load.state.spark, path, FEED_TABLE_SCHEMA).read()
