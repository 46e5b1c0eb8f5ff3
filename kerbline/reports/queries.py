"""Report entry points that run against the collision export in a data directory.

No report deduplicates its input. The headline rankings use the raw export, including rows without
a collision ID; the other reports use only the rows that the warehouse would load.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.reports import (
    casualties,
    estimates,
    factors,
    hotspots,
    spatial,
    spellings,
    street_history,
    street_names,
    temporal,
    vehicles,
)
from kerbline.reports.street_matching import match_notes
from kerbline.sinks.files import write_parquet
from kerbline.sources.tables import (
    read_all_collisions,
    read_collisions_with_id,
    read_table,
)
from kerbline.workspace import new_scratch_path


def hotspot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points, boroughs, intersections and streets with the most collisions."""
    return hotspots.hotspot_report(read_all_collisions(spark, data_dir))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions by outcome under each of the three classification rules."""
    return casualties.outcome_counts(read_all_collisions(spark, data_dir))


def severe_vehicle_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicle types by involvement in injury and fatal collisions."""
    return vehicles.severe_vehicle_rankings(read_all_collisions(spark, data_dir))


def cohort_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare casualties in collisions with and without pedestrian or cyclist casualties."""
    return casualties.cohort_casualties(read_all_collisions(spark, data_dir))


def fatalities_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by fatalities in collisions with a recorded location."""
    return casualties.fatalities_by_borough(read_all_collisions(spark, data_dir))


def speeding_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fatalities and fatality rates with and without speeding."""
    return factors.speeding_fatalities(read_all_collisions(spark, data_dir))


def factor_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contributing factors by mention count, before and after cleaning."""
    return factors.factor_rankings(read_all_collisions(spark, data_dir))


def collision_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every collision with the labels that the reports group by."""
    return casualties.collision_labels(read_all_collisions(spark, data_dir))


def time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions by hour, month, year and day of week."""
    return temporal.time_profiles(read_collisions_with_id(spark, data_dir))


def weekday_hour_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute collisions per calendar day for each hour of the week."""
    return temporal.weekday_hour_rates(read_collisions_with_id(spark, data_dir))


def daily_trend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's daily series with moving averages and spike flags."""
    return temporal.daily_trend_spikes(read_collisions_with_id(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in monthly collisions for each borough."""
    return temporal.year_over_year_change(read_collisions_with_id(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's seasonal index, adjusted for trend and month length."""
    return temporal.seasonal_index(read_collisions_with_id(spark, data_dir))


def road_user_casualty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum pedestrian, cyclist and motorist injuries and fatalities by borough and year."""
    return casualties.road_user_casualty_trend(read_collisions_with_id(spark, data_dir))


def factor_fatality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fatalities per collision with and without each contributing factor."""
    return factors.factor_fatality_rates(read_collisions_with_id(spark, data_dir))


def top_factors_by_borough_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five contributing factors for each borough and time of day."""
    return factors.top_factors_by_borough_and_time(
        read_collisions_with_id(spark, data_dir)
    )


def vehicle_factor_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each contributing factor for each vehicle type."""
    return vehicles.vehicle_factor_lift(read_collisions_with_id(spark, data_dir))


def vehicle_pair_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise collision severity for each pair of vehicle types."""
    return vehicles.vehicle_pair_severity(read_collisions_with_id(spark, data_dir))


def harmful_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of factors and vehicle types in collisions with casualties."""
    return vehicles.harmful_combinations(read_collisions_with_id(spark, data_dir))


def intersection_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 worst intersections, merging spelling and direction variants."""
    return hotspots.intersection_ranking(read_collisions_with_id(spark, data_dir))


def persistent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intersections that repeatedly rank among the year's ten worst."""
    return hotspots.persistent_hotspots(read_collisions_with_id(spark, data_dir))


def high_injury_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest set of streets accounting for half of each borough's casualties."""
    return hotspots.high_injury_streets(read_collisions_with_id(spark, data_dir))


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heat map totals for each grid cell and its neighbourhood."""
    return spatial.grid_density(read_collisions_with_id(spark, data_dir))


def borough_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collision's borough, imputing missing values from its grid cell."""
    return spatial.borough_backfill(read_collisions_with_id(spark, data_dir))


def fatal_site_surroundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions and casualties within 100 metres of each fatal collision site."""
    return spatial.fatal_site_surroundings(read_collisions_with_id(spark, data_dir))


def fatal_crash_street_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise collisions on the same street in the year before each fatal collision."""
    return street_history.fatal_crash_street_history(
        read_collisions_with_id(spark, data_dir)
    )


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense grid cells into zones and corridors."""
    return spatial.hotspot_zones(read_collisions_with_id(spark, data_dir))


def vehicle_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of each vehicle type under a canonical name."""
    return spellings.vehicle_spelling_groups(read_collisions_with_id(spark, data_dir))


def street_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw street name and address to its canonical street."""
    return street_names.resolve_street_names(read_collisions_with_id(spark, data_dir))


def scene_note_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match free-text street names in scene notes to streets in the export."""
    notes = read_table(spark, data_dir, "scene_notes")
    return match_notes(notes, read_collisions_with_id(spark, data_dir))


def approx_heavy_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy hitters: streets with a large share of each year's collisions."""
    return estimates.estimate_frequent_streets(read_collisions_with_id(spark, data_dir))


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ID and point counts by borough and year from stored sketches."""
    sketches = estimates.build_site_sketches(read_collisions_with_id(spark, data_dir))
    return estimates.estimate_distinct_sites(
        write_parquet(sketches, new_scratch_path(spark, "site-sketches"))
    )


def resolved_street_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 streets by collisions, merging spelling variants and addresses."""
    return street_names.resolved_street_ranking(
        read_collisions_with_id(spark, data_dir)
    )


def intersection_excess_harm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 intersections where casualty collisions most exceed the expected level."""
    return hotspots.intersection_excess_harm(read_collisions_with_id(spark, data_dir))
