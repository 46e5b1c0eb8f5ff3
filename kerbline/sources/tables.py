"""Readers for the raw tables, each stored as a Parquet file or directory in the data directory.

All tables are read with explicit schemas to avoid a schema inference job.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline import schema
from kerbline.operators.curation import parse_export
from kerbline.operators.filters import filter_has_id

SCHEMAS = {
    "crash_export": schema.EXPORT_TABLE_SCHEMA,
    "crash_feed": schema.FEED_TABLE_SCHEMA,
    "export_lines": schema.EXPORT_LINES_SCHEMA,
    "feed_pages": schema.FEED_PAGES_SCHEMA,
    "load_state": schema.LOAD_STATE_SCHEMA,
    "scene_notes": schema.SCENE_NOTES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables listed in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_all_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export rows as typed collisions, including duplicates and rows without an id."""
    return parse_export(read_table(spark, data_dir, "crash_export"))


def read_collisions_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export rows that have an id as typed collisions, without deduplicating."""
    return filter_has_id(read_all_collisions(spark, data_dir))
