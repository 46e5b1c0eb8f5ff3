"""Base class for streaming jobs: the file source, sink helpers and ``availableNow`` execution."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kerbline.schema import FEED_TABLE_SCHEMA
from kerbline.sinks.parquet_table import ParquetTable

# No watermark is safe, since amendments can arrive years late. State therefore grows with the
# number of collisions, so store it on disk. Explicit session settings override these defaults.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Prevents jobs that start concurrently from saving each other's overrides as the original config.
_STREAM_START_LOCK = threading.Lock()


class FeedStream(ABC):
    """A streaming job over feed files that stores its outputs and checkpoints under one directory.

    Results do not depend on how the files are batched or ordered. Rerunning a job with the same
    directory resumes from its checkpoints.
    """

    # The feed columns that the job reads.
    columns: Sequence[str] = tuple(FEED_TABLE_SCHEMA.names)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, deliveries: DataFrame) -> Sequence[DataStreamWriter]:
        """Build the job's writers for a stream of raw feed records, without starting them."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def run(
        self,
        landing_dir: str,
        files_per_batch: int = 1000,
        state_partitions: int | None = None,
    ) -> None:
        """Process the Parquet files under ``landing_dir`` that are new to this job, then return.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after
        the first run.
        """
        reader = self.spark.readStream.schema(FEED_TABLE_SCHEMA)
        source = reader.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        }
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        queries = []
        try:
            with _STREAM_START_LOCK, _temporary_session_conf(self.spark, settings):
                for writer in self.writers(
                    source.parquet(landing_dir).select(*self.columns)
                ):
                    queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _append(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Build a Parquet sink, whose metadata log guarantees exactly-once output."""
        writer = self._checkpointed(df, name).format("parquet")
        return writer.option("path", f"{self.folder}/{name}")

    def _appended(self, name: str, schema: StructType) -> DataFrame:
        return ParquetTable(self.spark, f"{self.folder}/{name}", schema).read()

    def _each_batch(
        self, df: DataFrame, name: str, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build an update-mode sink. A restart may replay the last batch to ``process_batch``."""
        return (
            self._checkpointed(df, name)
            .outputMode("update")
            .foreachBatch(process_batch)
        )

    def _checkpointed(self, df: DataFrame, name: str) -> DataStreamWriter:
        return df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings.

    A streaming query copies the settings on start, so they can be restored immediately afterward.
    """
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
