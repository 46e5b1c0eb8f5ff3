"""Entry points that run the batch jobs end to end on the tables in a data directory.

Each run writes to new paths in the shared scratch folder and returns the stored output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.aggregates import casualty_totals, sum_columns
from kerbline.functions.parsing import date_literal
from kerbline.operators import curation
from kerbline.plans import (
    dashboard,
    export_jobs,
    incremental,
    paged_load,
    upsert,
    validated_load,
)
from kerbline.plans.incremental import NewCollisionLoad
from kerbline.plans.master_table import publish_master
from kerbline.reports.vehicles import vehicle_slots
from kerbline.schema import (
    EXPORT_TABLE_SCHEMA,
    FEED_TABLE_SCHEMA,
    PAGE_POSITION_COLUMNS,
    PERSONS_INJURED,
    PERSONS_KILLED,
    WAREHOUSE_SCHEMA,
)
from kerbline.sinks.files import write_csv, write_parquet
from kerbline.sinks.load_state import LoadState
from kerbline.sinks.parquet_table import ParquetTable, warehouse_table
from kerbline.sources.export_csv import read_published_csv, parse_lines
from kerbline.sources.tables import (
    read_all_collisions,
    read_collisions_with_id,
    read_table,
)
from kerbline.workspace import checkpoint_dataframe, new_scratch_path


def curate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records that have an id, in the 38-column warehouse schema."""
    return curation.curate_feed(read_table(spark, data_dir, "crash_feed"))


def daily_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one daily load from the saved state and return the warehouse rows with ``new_mark``."""
    folder = new_scratch_path(spark, "daily-load")
    feed = read_table(spark, data_dir, "crash_feed")
    target = warehouse_table(spark, f"{folder}/table")
    state = LoadState(spark, f"{folder}/state")
    state.versions.append(read_table(spark, data_dir, "load_state"))
    incremental.load_daily(lambda _: feed, f"{folder}/staging", target, state)
    return target.read().withColumn("new_mark", date_literal(state.read().mark))


def load_restart_recovery(
    spark: SparkSession, data_dir: str, first_run_on: str = "2024-01-01"
) -> DataFrame:
    """Run two loads, restarting the second before its commit, and return the stored collisions.

    The first load reads records delivered before ``first_run_on``; the second reads the full feed.
    """
    folder = new_scratch_path(spark, "restarted-load")
    feed = read_table(spark, data_dir, "crash_feed")
    load = NewCollisionLoad.below(spark, folder)
    load.run(feed.filter(_delivered_before(first_run_on)))
    load.append(feed)
    restarted = NewCollisionLoad.below(spark, folder)
    restarted.run(feed)
    final_watermark = date_literal(restarted.state.read().mark).alias("final_mark")
    stored = restarted.target.read()
    return stored.select(
        "collision_id", "delivery_id", "crash_date", "run_no", final_watermark
    )


def lookback_load(
    spark: SparkSession, data_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Backfill from the export, run a load with a lookback window and return the added collisions.

    ``recovered`` flags late-arriving collisions that a strict watermark would have missed.
    """
    load = NewCollisionLoad.below(
        spark, new_scratch_path(spark, "lookback-load"), lookback_days
    )
    export = read_table(spark, data_dir, "crash_export")
    start = incremental.backfill(export, load.target, load.state)
    load.run(read_table(spark, data_dir, "crash_feed"))
    is_recovered = F.coalesce(
        F.col("crash_date") <= date_literal(start.mark), F.lit(False)
    )
    appended = load.target.read().filter(F.isnotnull("delivery_id"))
    return appended.select(
        "collision_id",
        "delivery_id",
        "crash_date",
        "borough",
        is_recovered.alias("recovered"),
    )


def export_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the year-partitioned warehouse from the historical export and return its rows."""
    folder = new_scratch_path(spark, "backfill")
    target = warehouse_table(spark, f"{folder}/table")
    state = LoadState(spark, f"{folder}/state")
    incremental.backfill(read_table(spark, data_dir, "crash_export"), target, state)
    return target.read()


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the historical export data and return each row with its ``origin``."""
    folder = new_scratch_path(spark, "upsert")
    target = warehouse_table(spark, f"{folder}/table", traced=True)
    target.overwrite(
        curation.curate_export(read_table(spark, data_dir, "crash_export"))
    )
    rejects = ParquetTable(spark, f"{folder}/rejects", FEED_TABLE_SCHEMA)
    upsert.merge_feed(read_table(spark, data_dir, "crash_feed"), target, rejects)
    return target.read().select(
        "collision_id",
        F.when(F.isnull("delivery_id"), "export").otherwise("feed").alias("origin"),
        "crash_date",
        "crash_time",
        "borough",
        "on_street_name",
        PERSONS_INJURED,
        PERSONS_KILLED,
        "contributing_factor_vehicle_1",
    )


def warehouse_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a validated load and return one row per validation error in the quarantined records."""
    folder = new_scratch_path(spark, "validated-load")
    quarantined = validated_load.load_validated(
        read_table(spark, data_dir, "crash_feed"),
        warehouse_table(spark, f"{folder}/table", traced=True),
        f"{folder}/quarantine",
    )
    return quarantined.select("delivery_id", F.inline("problems"))


def paged_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all complete pulls and return each warehouse row with its position in its pull."""
    folder = new_scratch_path(spark, "paged-load")
    target = warehouse_table(spark, f"{folder}/table", traced=True)
    paged_load.load_pulls(
        read_table(spark, data_dir, "feed_pages"), target, f"{folder}/ledger"
    )
    return target.read().select(*PAGE_POSITION_COLUMNS, *WAREHOUSE_SCHEMA.names)


def feed_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and return the raw records of all successful feed responses."""
    folder = new_scratch_path(spark, "page-records")
    responses = read_table(spark, data_dir, "feed_pages")
    return paged_load.land_records(responses, f"{folder}/landing", f"{folder}/rejects")


def export_clean_publish(
    spark: SparkSession, data_dir: str, table: str = "kerbline_scratch.collisions"
) -> DataFrame:
    """Clean and publish the CSV lines, and return the catalog table with lowercase column names."""
    records = parse_lines(read_table(spark, data_dir, "export_lines"))
    published = export_jobs.clean_and_publish(
        records, table, new_scratch_path(spark, "clean-export")
    )
    return published.toDF(*(name.lower() for name in published.columns))


def collision_master_publish(
    spark: SparkSession, data_dir: str, table: str = "kerbline_scratch.collision_master"
) -> DataFrame:
    """Publish the master table, with one repaired row per collision, and return its main columns."""
    export, feed = (
        read_table(spark, data_dir, name) for name in ("crash_export", "crash_feed")
    )
    return publish_master(
        export, feed, table, new_scratch_path(spark, "master")
    ).select(
        "collision_id",
        "origin",
        "crash_date",
        "crash_timestamp",
        "latitude",
        "longitude",
        "point_basis",
        "borough",
        "borough_basis",
        "on_street_name",
        "off_street_name",
        "street",
        PERSONS_INJURED,
        PERSONS_KILLED,
        "severity_category",
    )


def collision_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven analyses on the CSV lines and return a summary of the stored results."""
    records = parse_lines(read_table(spark, data_dir, "export_lines"))
    return export_jobs.run_analyses(records, new_scratch_path(spark, "analyses"))


def export_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as CSV with a header and read it back."""
    path = new_scratch_path(spark, "export-csv")
    export = read_table(spark, data_dir, "crash_export")
    write_csv(export.toDF(*(name.upper() for name in export.columns)), path)
    return read_published_csv(spark, path, EXPORT_TABLE_SCHEMA)


def vehicle_slot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a long-format table of involved vehicles and their contributing factors."""
    slots = vehicle_slots(read_all_collisions(spark, data_dir))
    return write_parquet(slots, new_scratch_path(spark, "vehicle-slots"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish totals for every combination of borough, year, time of day and severity."""
    cube = dashboard.dashboard_cube(read_collisions_with_id(spark, data_dir))
    return write_parquet(cube, new_scratch_path(spark, "dashboard-cube"))


def dashboard_incremental_refresh(
    spark: SparkSession, data_dir: str, refresh_from: str = "2024-10-01"
) -> DataFrame:
    """Return the monthly summary after refreshing it with deliveries from ``refresh_from`` onward."""
    feed = read_table(spark, data_dir, "crash_feed")
    in_initial_batch = _delivered_before(refresh_from)
    monthly = dashboard.MonthlySummary(
        spark, new_scratch_path(spark, "monthly-summary")
    )
    monthly.refresh(feed.filter(in_initial_batch))
    monthly.refresh(feed.filter(~in_initial_batch))
    return monthly.summary.read()


def _delivered_before(cutoff_date: str) -> Column:
    return F.col("delivered_at") < F.lit(cutoff_date).cast("timestamp_ntz")
