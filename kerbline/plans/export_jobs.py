"""Batch jobs on the CSV export: one cleans and publishes it, the other runs the analyses."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.aggregates import zero_if_null
from kerbline.operators.columns import sanitize_names, union_batches
from kerbline.operators.curation import parse_export
from kerbline.operators.duplicates import build_duplicate_audits
from kerbline.operators.filters import filter_has_id
from kerbline.quality.export_audits import null_audit
from kerbline.reports import casualties, factors, hotspots, temporal, vehicles
from kerbline.schema import EXPORT_FIELDS, EXPORT_HEADER
from kerbline.sinks.files import write_catalog_table, write_csv, write_parquet
from kerbline.workspace import run_concurrently, stage_to_parquet

# Analysis name -> (report function, column to sum for the summary).
ANALYSES = {
    "hotspot_report": (hotspots.hotspot_report, "collisions"),
    "outcome_counts": (casualties.outcome_counts, "collisions"),
    "severe_vehicle_rankings": (vehicles.severe_vehicle_rankings, "mentions"),
    "cohort_casualties": (casualties.cohort_casualties, "injuries"),
    "fatalities_by_borough": (casualties.fatalities_by_borough, "fatalities"),
    "speeding_fatalities": (factors.speeding_fatalities, "accidents"),
    "factor_rankings": (factors.factor_rankings, "mentions"),
}
_EXCLUDED_COLUMNS = (
    "crash_date",
    "crash_time",
    "crash_timestamp",
    "zip_code",
    "location",
    "off_street_name",
)


def clean_and_publish(records: DataFrame, table: str, output: str) -> DataFrame:
    """Audit, parse and profile the 29 string fields of export records, and publish the result.

    Records without an id are dropped; duplicates are reported but retained. The result is written
    to the catalog ``table``, which is returned, and to ``output/csv``, using the header's column
    names with underscores. Audits and profiles go to ``output/reports``. A rerun overwrites all
    outputs.
    """
    raw = stage_to_parquet(records.select(*EXPORT_FIELDS))
    published, _ = run_concurrently(
        records.sparkSession,
        [
            partial(_publish, raw, table, output),
            partial(_write_audit_reports, raw, output),
        ],
    )
    return published


def run_analyses(records: DataFrame, output: str) -> DataFrame:
    """Run each of ``ANALYSES`` on the export records and write it to ``output/<name>``.

    The CSV is parsed once, and each analysis then reads only the columns it needs. Returns a
    summary with the ``result_rows`` and ``total`` of each ``analysis``.
    """
    collisions = stage_to_parquet(
        parse_export(records.select(*EXPORT_FIELDS)).drop(*_EXCLUDED_COLUMNS)
    )
    results = {name: analyse(collisions) for name, (analyse, _) in ANALYSES.items()}
    stored = _write_results(results, output)
    return union_batches(
        stored[name].agg(
            F.lit(name).alias("analysis"),
            F.count("*").alias("result_rows"),
            zero_if_null(F.sum(measure)).alias("total"),
        )
        for name, (_, measure) in ANALYSES.items()
    )


def _publish(raw: DataFrame, table: str, output: str) -> DataFrame:
    """Parse the records once into the catalog table, then derive the CSV and profiles from it."""
    parsed = parse_export(filter_has_id(raw))
    renamed = sanitize_names(parsed.toDF(*EXPORT_HEADER, "CRASH TIMESTAMP"))
    published = write_catalog_table(renamed, table, folder=f"{output}/catalog")
    collisions = published.toDF(*parsed.columns)
    profiles = {
        "time_profiles": temporal.time_profiles(collisions),
        "factor_frequency": factors.factor_frequency(collisions),
    }
    run_concurrently(
        raw.sparkSession,
        [
            lambda: write_csv(published, f"{output}/csv"),
            lambda: _write_results(profiles, f"{output}/reports"),
        ],
    )
    return published


def _write_audit_reports(raw: DataFrame, output: str) -> None:
    _write_results(
        {**build_duplicate_audits(raw), "null_audit": null_audit(raw)},
        f"{output}/reports",
    )


def _write_results(
    results: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    spark = next(iter(results.values())).sparkSession
    write_tasks = [
        partial(write_parquet, df, f"{folder}/{name}") for name, df in results.items()
    ]
    return dict(zip(results, run_concurrently(spark, write_tasks)))
