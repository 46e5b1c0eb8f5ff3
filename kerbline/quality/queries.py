"""Entry points that run the data quality audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import duplicates
from kerbline.quality import export_audits, history, lateness, pulls, repairs
from kerbline.sinks.files import write_parquet
from kerbline.sources.feed_pages import index_pulls
from kerbline.sources.tables import read_collisions_with_id, read_table
from kerbline.workspace import new_scratch_path


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export with exact duplicate rows removed."""
    return duplicates.distinct_rows(read_table(spark, data_dir, "crash_export"))


def surplus_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extra copies of duplicated export rows."""
    return duplicates.surplus_duplicates(read_table(spark, data_dir, "crash_export"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's duplicate ids with their row and distinct version counts."""
    return duplicates.duplicate_keys(read_table(spark, data_dir, "crash_export"))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows with a missing id, date or time."""
    return export_audits.null_audit(read_table(spark, data_dir, "crash_export"))


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each string column in the export."""
    return export_audits.column_profile(read_table(spark, data_dir, "crash_export"))


def casualty_count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the export's person totals with its road-user counts, by year."""
    return export_audits.casualty_count_consistency(
        read_collisions_with_id(spark, data_dir)
    )


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate export reports: different ids at the same point, minutes apart."""
    return export_audits.duplicate_report_groups(
        read_collisions_with_id(spark, data_dir)
    )


def feed_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which paginated downloads are complete and which are missing pages."""
    return pulls.summarize_pulls(index_pulls(read_table(spark, data_dir, "feed_pages")))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys present in each month's feed records."""
    return pulls.schema_drift(read_table(spark, data_dir, "feed_pages"))


def delivery_day_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's feed volume, watermark and late record count."""
    return lateness.delivery_day_ledger(read_table(spark, data_dir, "crash_feed"))


def missed_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collisions that a nightly load with a strict watermark never fetches."""
    return lateness.missed_collisions(read_table(spark, data_dir, "crash_feed"))


def approx_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of the lag from a collision to its first feed delivery."""
    return lateness.reporting_lag(read_table(spark, data_dir, "crash_feed"))


def collision_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each collision's version history to Parquet and return it."""
    versions = history.version_history(read_table(spark, data_dir, "crash_feed"))
    return write_parquet(versions, new_scratch_path(spark, "version-history"))


def export_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which collisions are missing from the export or feed, or changed since the export."""
    export, feed = (
        read_table(spark, data_dir, name) for name in ("crash_export", "crash_feed")
    )
    return history.reconcile(export, feed)


def amended_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field is amended and the mean time since the previous delivery."""
    return history.amended_fields(read_table(spark, data_dir, "crash_feed"))


def lookback_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collisions that nightly loads would fetch with each lookback window."""
    return lateness.lookback_tradeoff(read_table(spark, data_dir, "crash_feed"))


def broken_record_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the ids, counts, factors and vehicles of export records split by a line break."""
    return repairs.recover_broken_records(read_table(spark, data_dir, "crash_export"))


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collision's coordinates, unswapped or imputed from its intersection as needed."""
    return repairs.repair_coordinates(read_collisions_with_id(spark, data_dir))


def borough_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collisions whose borough is inconsistent with their ZIP code."""
    return repairs.borough_mismatches(read_collisions_with_id(spark, data_dir))
