"""The watermark for incremental loads: the latest collision date loaded so far."""

import datetime
import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kerbline.functions.parsing import date_prefix, parse_feed_date
from kerbline.functions.strict_json import parse_json
from kerbline.schema import LOAD_STATE_SCHEMA, schema_from_names
from kerbline.sinks.parquet_table import ParquetTable

_WATERMARK_KEY = "last_collision_date"


class LoadPosition(NamedTuple):
    """Load progress: the latest saved version (numbered from 1) and the current watermark."""

    version: int
    mark: datetime.date | None


class BatchStats(NamedTuple):
    """The starting position, record count and maximum date of the batch fetched by one run."""

    start: LoadPosition
    records: int
    high_water_mark: datetime.date | None


@dataclass(frozen=True)
class LoadState:
    """An append-only table of versions of the object ``{"last_collision_date": "yyyy-MM-dd"}``.

    Nothing is overwritten, so a version that was cut off or mistyped leaves the one before in
    force, and an operator can set the mark back by saving a new version.
    """

    spark: SparkSession
    path: str

    @property
    def versions(self) -> ParquetTable:
        """The table of saved versions."""
        return ParquetTable(self.spark, self.path, LOAD_STATE_SCHEMA)

    def read(self) -> LoadPosition:
        """Return the load position, using the watermark of the latest version with a valid date."""
        date_str = parse_json(F.col("body"), schema_from_names([_WATERMARK_KEY]))[
            _WATERMARK_KEY
        ]
        watermark = F.when(date_str == date_prefix(date_str), parse_feed_date(date_str))
        watermarks_df = self.versions.read().select(
            "version_id", watermark.alias("mark")
        )
        valid_version = F.when(F.isnotnull("mark"), F.col("version_id"))
        version, watermark = watermarks_df.agg(
            F.max("version_id"), F.max_by("mark", valid_version)
        ).first()
        return LoadPosition(version or 0, watermark)

    def commit(self, batch: BatchStats) -> LoadPosition:
        """Save the next version with the batch's record count. The watermark never decreases."""
        start = batch.start
        watermark = max(filter(None, (start.mark, batch.high_water_mark)), default=None)
        body = {
            _WATERMARK_KEY: watermark and watermark.isoformat(),
            "batch_records": batch.records,
        }
        version_df = self.spark.range(1, numPartitions=1).select(
            F.lit(start.version + 1).cast("bigint").alias("version_id"),
            F.localtimestamp().alias("saved_at"),
            F.lit(json.dumps(body)).alias("body"),
        )
        self.versions.append(version_df)
        return LoadPosition(start.version + 1, watermark)
