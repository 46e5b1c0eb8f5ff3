"""A Parquet table with one row per key, maintained by numbered batches of upserts."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from kerbline.operators.pruning import filter_by_batch_keys
from kerbline.operators.skew import lookup_join
from kerbline.operators.versions import get_latest_records
from kerbline.schema import extend_schema
from kerbline.sinks import storage
from kerbline.sinks.parquet_table import empty_frame

_BATCH_FOLDER = re.compile(r"([0-9]+)-(snapshot|changes)")
_MAX_CHANGE_FOLDERS = 64
_SNAPSHOT_BYTES_PER_CHANGE_BYTE = 4
# Files are sorted by key, so a point lookup reads one Parquet page of this many rows per file.
_ROWS_PER_PAGE = 1000


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row per key, by ``version`` and then batch ID.

    Each batch writes a new directory that becomes visible once Spark adds its ``_SUCCESS`` marker,
    so merges are crash-safe and idempotent. Updates are spread across the table, so applying each
    batch directly would require a full rewrite. Once the snapshot exceeds ``rewrite_below_bytes``,
    batches therefore store only their changes. These are applied at read time and compacted into a
    new snapshot when they reach a quarter of the current snapshot's size.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str] = ()
    rewrite_below_bytes: int = 32 * 1024 * 1024

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        folders = self._live_folders()
        return int(_BATCH_FOLDER.fullmatch(folders[-1])[1]) if folders else -1

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the table, optionally as it was before a batch. Only changed rows are shuffled."""
        folders = self._live_folders(before_batch)
        snapshot_df = self._read_folders(folders[:1])
        changes_df = self._read_folders(folders[1:])
        if len(folders) < 2:
            return snapshot_df.select(self.schema.names)
        key = F.struct(*self.keys).alias("_key")
        changed_keys_df = changes_df.select(key).distinct()
        unchanged_df = lookup_join(
            snapshot_df.select("*", key), changed_keys_df, ["_key"], "left_anti"
        )
        upserted_df = self._resolve(
            filter_by_batch_keys(snapshot_df, changes_df, self.keys).union(changes_df)
        )
        return (
            unchanged_df.drop("_key").unionByName(upserted_df).select(self.schema.names)
        )

    def look_up(self, keys_df: DataFrame, before_batch: int | None = None) -> DataFrame:
        """Read the rows for the keys in ``keys_df``. Small lookups skip most of the table."""
        if not self._live_folders(before_batch):
            return empty_frame(self.spark, self.schema)
        matched_df = filter_by_batch_keys(
            self.unresolved(before_batch), keys_df, self.keys
        )
        return self._resolve(matched_df).select(self.schema.names)

    def unresolved(self, before_batch: int | None = None) -> DataFrame:
        """Scan rows with their ``batch_id`` without deduplicating, so some may be superseded."""
        return self._read_folders(self._live_folders(before_batch))

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert rows, unless this batch has already been committed."""
        if batch_id <= self.last_batch():
            # A stateful stream commits its state only when the batch has been computed.
            changes_df.write.format("noop").mode("append").save()
            return
        df = changes_df.select(
            *self.schema.names, F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        folders = self._live_folders()
        if self._should_rewrite(folders):
            batch_type = "snapshot"
            df = self._read_folders(folders).union(df)
        else:
            batch_type = "changes"
        writer = (
            self._resolve(df).sortWithinPartitions(*self.keys).write.mode("overwrite")
        )
        writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer_with_marker.parquet(f"{self.path}/{batch_id:012d}-{batch_type}")

    def superseded_folders(self) -> list[str]:
        """List the directories no longer needed to read the table or replay its last batch.

        A retention job may remove them once no earlier reader is still running.
        """
        required_folders = self._live_folders(self.last_batch()) or self._live_folders()
        names = filter(
            _BATCH_FOLDER.fullmatch, storage.list_directory(self.spark, self.path)
        )
        return [
            f"{self.path}/{name}"
            for name in names
            if required_folders and name < required_folders[0]
        ]

    def _live_folders(self, before_batch: int | None = None) -> list[str]:
        """List the latest committed snapshot and subsequent committed changes, oldest first."""
        live_folders = []
        for name in reversed(storage.list_directory(self.spark, self.path)):
            match = _BATCH_FOLDER.fullmatch(name)
            if not match or (
                before_batch is not None and int(match[1]) >= before_batch
            ):
                continue
            if storage.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                live_folders.insert(0, name)
                if match[2] == "snapshot":
                    break
        return live_folders

    def _should_rewrite(self, folders: Sequence[str]) -> bool:
        if not 0 < len(folders) <= _MAX_CHANGE_FOLDERS:
            return True
        paths = (f"{self.path}/{name}" for name in folders)
        snapshot_size, *change_sizes = (
            storage.size_in_bytes(self.spark, path) for path in paths
        )
        compaction_threshold = _SNAPSHOT_BYTES_PER_CHANGE_BYTE * sum(change_sizes)
        return snapshot_size <= max(self.rewrite_below_bytes, compaction_threshold)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = extend_schema(self.schema, batch_id=LongType())
        if not folders:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.keys, [*self.version, "batch_id"])
