"""Batch writers that overwrite their target, so jobs using them are safe to rerun."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from kerbline.sources.export_csv import CSV_DIALECT

# Multiline CSV is not splittable, so keep each file small enough for one task.
_CSV_ROWS_PER_FILE = 500_000

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES_PER_TASK = 64
_writes_by_session = Counter()
_writes_lock = Lock()


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a directory with Parquet and return a DataFrame over the written files."""
    with unsorted_partitions(rows.sparkSession):
        create_overwrite_writer(rows, partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a directory with CSV files with headers, preserving spaces, quotes and newlines."""
    create_overwrite_writer(rows).options(
        **CSV_DIALECT, header=True, lineSep="\n", maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).csv(path)


def write_catalog_table(
    rows: DataFrame,
    name: str,
    folder: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the Parquet table ``database.table``, creating the database if it is missing.

    If ``folder`` is set, files are written under it instead of the session's warehouse directory.
    """
    spark = rows.sparkSession
    database, _, table = name.rpartition(".")
    if database:
        location_clause = "" if folder is None else " LOCATION {folder}"
        create_sql = (
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER({database})" + location_clause
        )
        spark.sql(create_sql, database=database, folder=folder)
    options = {} if folder is None else {"path": f"{folder}/{table}"}
    with unsorted_partitions(spark):
        create_overwrite_writer(rows, partition_by).format("parquet").options(
            **options
        ).saveAsTable(name)
    return spark.table(name)


def create_overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Create a full-overwrite writer, regardless of the session's partition overwrite mode."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, one per partition, for writes in this context.

    By default, each task sorts all its rows and spills them to disk, uncompressed. With concurrent
    writers, only tasks that reach the open file limit do so. The setting is session-scoped, so it
    stays set until the last concurrent write finishes. A value set by the caller is left unchanged.
    """
    session = spark._jsparkSession
    with _writes_lock:
        owns_setting = (
            session in _writes_by_session
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_OPEN_FILES_SETTING, OPEN_FILES_PER_TASK)
            _writes_by_session[session] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _writes_lock:
                _writes_by_session[session] -= 1
                if not _writes_by_session[session]:
                    del _writes_by_session[session]
                    spark.conf.unset(_OPEN_FILES_SETTING)
