"""Queries that apply the CSV readers to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources import export_csv
from kerbline.sources.tables import read_table


def export_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export line into its 29 fields and flag malformed lines."""
    return export_csv.parse_lines(read_table(spark, data_dir, "export_lines"))


def export_multiline_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export record into its 29 fields, reassembling multiline records."""
    return export_csv.repair_records(read_table(spark, data_dir, "export_lines"))
