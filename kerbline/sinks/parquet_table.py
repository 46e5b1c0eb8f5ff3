"""A plain Parquet table, readable by any tool, that supports appends and partial rewrites."""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.operators.columns import conform_to_schema
from kerbline.operators.pruning import filter_by_batch_keys
from kerbline.operators.skew import lookup_join
from kerbline.schema import WAREHOUSE_LINEAGE_SCHEMA, WAREHOUSE_SCHEMA
from kerbline.sinks import storage
from kerbline.sinks.files import (
    OPEN_FILES_PER_TASK,
    create_overwrite_writer,
    unsorted_partitions,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions involving it."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


class _PendingReplacement(NamedTuple):
    """An in-progress file replacement: its staging directory and the files being replaced."""

    folder: str
    outgoing: list[str]


@dataclass(frozen=True)
class ParquetTable:
    """A table with a fixed schema and at most one numeric or date partition column.

    The table is initially empty and does not support concurrent writers.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None

    def read(self) -> DataFrame:
        """Read the current rows, treating an interrupted ``replace_files`` as completed."""
        return self.read_with_files().drop("file")

    def read_with_files(self) -> DataFrame:
        """Read the table with a ``file`` column holding the partition directory and file name."""
        if not storage.exists(self.spark, self.path):
            return empty_frame(self.spark, self.schema).withColumn("file", F.lit(""))
        existing_df = self._read_folder(self.path)
        pending = self._pending()
        if pending is None:
            return existing_df
        staged_df = self._read_folder(f"{pending.folder}/new")
        return existing_df.filter(~F.col("file").isin(pending.outgoing)).union(
            staged_df
        )

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read the given files of a partitioned table."""
        if not files:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{file}" for file in files)).select(
            self.schema.names
        )

    def in_partitions(self, values: Sequence) -> Column:
        """Build a predicate matching the given partition values, which may include None."""
        partition_value = F.coalesce(
            F.col(self.partition).cast("string"), F.lit(_NULL_PARTITION)
        )
        return partition_value.isin(
            [_NULL_PARTITION if value is None else str(value) for value in values]
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. If it is partitioned, ``df`` is evaluated more than once."""
        self._write_folder(self._with_small_partitions_gathered(df), self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows, filling missing columns with null."""
        self.recover()
        with unsorted_partitions(df.sparkSession):
            conform_to_schema(df, self.schema).write.parquet(
                self.path, "append", self.partition
            )

    def append_absent(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append rows whose key is not in the table. Keys must be unique in ``df``."""
        self.append(self.absent(df, keys))

    def absent(
        self, df: DataFrame, keys: Sequence[str], leading_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return rows whose key is not in the table, pruning existing rows by the first key column.

        ``leading_keys`` can supply that column's values when it is cheaper to compute than ``df``.
        """
        self.recover()
        if not storage.exists(self.spark, self.path):
            return df
        batch_df = df if leading_keys is None else leading_keys
        existing_keys_df = filter_by_batch_keys(
            self.read().select(*keys), batch_df, keys[:1]
        )
        return lookup_join(df, existing_keys_df, keys, "left_anti")

    def replace_partitions(self, df: DataFrame, values: Sequence) -> None:
        """Overwrite the given partitions with ``df``, which may be derived from this table."""
        folders = set(map(self._folder_of, values))
        if folders:
            self.replace_files(df, self._files_in(self.path, folders.__contains__))

    def replace_files(self, df: DataFrame, files: Sequence[str]) -> None:
        """Replace the given files with ``df``, which may be derived from this partitioned table.

        Spark's dynamic overwrite replaces whole partitions and deletes each one before moving its
        replacement in, so a crash in between loses data. This method first stages the new files and
        writes a manifest, which commits the replacement. If the call is then interrupted,
        ``recover`` completes it. Replaced files are archived under ``_history``, which readers skip.
        """
        if self._pending() is not None:
            raise RuntimeError(
                "Call recover() before reading the rows to replace files with."
            )
        commit_id = uuid.uuid4().hex
        self._write_folder(df, f"{self._history}/{commit_id}/new")
        storage.write_text(
            self.spark, self._note, json.dumps({"name": commit_id, "outgoing": files})
        )
        self.recover()

    def recover(self) -> None:
        """Complete an interrupted replacement. Call this before any read-modify-write."""
        pending = self._pending()
        if pending is None:
            return
        archive_dir = f"{pending.folder}/old"
        staging_dir = f"{pending.folder}/new"
        staged_files = self._files_in(
            staging_dir, lambda name: name.startswith(f"{self.partition}=")
        )
        moves = (self.path, archive_dir, pending.outgoing), (
            staging_dir,
            self.path,
            staged_files,
        )
        for source, target, files in moves:
            for file in files:
                if storage.exists(self.spark, f"{source}/{file}"):
                    storage.move_into(
                        self.spark, f"{source}/{file}", f"{target}/{dirname(file)}"
                    )
        storage.write_text(self.spark, self._note, "")

    @property
    def _history(self) -> str:
        return f"{self.path}/_history"

    @property
    def _note(self) -> str:
        return f"{self._history}/pending.json"

    def _folder_of(self, value: object) -> str:
        return f"{self.partition}={_NULL_PARTITION if value is None else value}"

    def _pending(self) -> _PendingReplacement | None:
        text = storage.read_text(self.spark, self._note)
        # A truncated manifest means the job stopped while writing it, before modifying the table.
        if not text.endswith("}"):
            return None
        manifest = json.loads(text)
        return _PendingReplacement(
            f"{self._history}/{manifest['name']}", manifest["outgoing"]
        )

    def _files_in(self, root: str, folder_filter: Callable[[str], bool]) -> list[str]:
        return [
            f"{folder}/{name}"
            for folder in filter(
                folder_filter, storage.list_directory(self.spark, root)
            )
            for name in storage.list_directory(self.spark, f"{root}/{folder}")
        ]

    def _with_small_partitions_gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance small partitions so that each task writes either few partitions or few rows.

        A task that reaches the open file limit sorts all its remaining input, and scattered rows
        with mistyped years can trigger this. With that many partitions, only the largest are left
        unshuffled. The rest are rebalanced to Spark's advisory partition size.
        """
        if self.partition is None:
            return df
        df = conform_to_schema(df, self.schema)
        counts_df = (
            df.groupBy(self.partition).count().orderBy(F.desc("count"), self.partition)
        )
        largest_partitions = [value for value, _ in counts_df.take(OPEN_FILES_PER_TASK)]
        if len(largest_partitions) < OPEN_FILES_PER_TASK:
            return df
        in_large_partition = self.in_partitions(
            largest_partitions[: OPEN_FILES_PER_TASK // 2]
        )
        return df.filter(in_large_partition).union(
            df.filter(~in_large_partition).hint("rebalance", self.partition)
        )

    def _write_folder(self, df: DataFrame, path: str) -> None:
        with unsorted_partitions(df.sparkSession):
            create_overwrite_writer(conform_to_schema(df, self.schema)).parquet(
                path, partitionBy=self.partition
            )

    def _read_folder(self, path: str) -> DataFrame:
        file_col = F.substring_index("_metadata.file_path", "/", -2).alias("file")
        return (
            self.spark.read.schema(self.schema)
            .parquet(path)
            .select(*self.schema.names, file_col)
        )


def warehouse_table(
    spark: SparkSession, path: str, traced: bool = False
) -> ParquetTable:
    """Return the 38-column collision table, partitioned by year.

    ``traced`` adds the lineage columns. They are read as null for rows written without them, so all
    loads can share one table.
    """
    return ParquetTable(
        spark,
        path,
        WAREHOUSE_LINEAGE_SCHEMA if traced else WAREHOUSE_SCHEMA,
        partition="year",
    )
