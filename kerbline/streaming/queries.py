"""Queries that replay a data directory's feed through each streaming job, including a restart."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.schema import PERSONS_INJURED, PERSONS_KILLED
from kerbline.sources.tables import read_table
from kerbline.streaming.alerts import CasualtyEscalations, HotspotAlerts
from kerbline.streaming.bursts import StreetBursts
from kerbline.streaming.loads import CuratedLoad, DropRedeliveries, LatestUpsert
from kerbline.streaming.replay import replay
from kerbline.streaming.runner import FeedStream
from kerbline.streaming.totals import CorrectedDailyTotals, SlidingBoroughCounts
from kerbline.workspace import new_scratch_path


def stream_curated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery that has an id as a warehouse row, exactly once."""
    return _replay_feed(
        CuratedLoad(spark, new_scratch_path(spark, "curated-load")), data_dir
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed records, regardless of how far apart the duplicates arrive."""
    return _replay_feed(
        DropRedeliveries(spark, new_scratch_path(spark, "distinct-records")), data_dir
    )


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the latest version of each collision."""
    latest = _replay_feed(
        LatestUpsert(spark, new_scratch_path(spark, "latest-upsert")), data_dir
    )
    return latest.select(
        "collision_id",
        "delivery_id",
        "delivered_at",
        "crash_date",
        "crash_time",
        "borough",
        PERSONS_INJURED,
        PERSONS_KILLED,
        "contributing_factor_vehicle_1",
    )


def stream_corrected_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per borough with all amendments applied."""
    return _replay_feed(
        CorrectedDailyTotals(spark, new_scratch_path(spark, "daily-totals")), data_dir
    )


def stream_sliding_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time reports per borough over sliding seven-day windows."""
    return _replay_feed(
        SlidingBoroughCounts(spark, new_scratch_path(spark, "sliding-counts")), data_dir
    )


def stream_street_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of collisions on the same street, using a 30-minute session gap."""
    return _replay_feed(
        StreetBursts(spark, new_scratch_path(spark, "street-bursts")), data_dir
    )


def stream_casualty_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collisions whose injuries or deaths were revised upward since their first report."""
    return _replay_feed(
        CasualtyEscalations(spark, new_scratch_path(spark, "escalations")), data_dir
    )


def stream_hotspot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries with casualties at the export's top 100 hotspot intersections."""
    history = read_table(spark, data_dir, "crash_export")
    return _replay_feed(
        HotspotAlerts(spark, new_scratch_path(spark, "hotspot-alerts"), history),
        data_dir,
    )


def _replay_feed(job: FeedStream, data_dir: str) -> DataFrame:
    return replay(job, read_table(job.spark, data_dir, "crash_feed"))
