"""Tests for the physical plan properties that keep jobs efficient on large inputs."""

import re

import pytest

from kerbline.cli import QUERIES
from kerbline.operators.curation import curate_feed
from kerbline.operators.filters import filter_after_watermark
from kerbline.sinks.parquet_table import warehouse_table
from kerbline.sources.feed_pages import extract_page_records
from kerbline.sources.tables import read_table
from tests.helpers import parse_date, get_physical_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: get_physical_plan(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    "name", ["collision_labels", "curate_feed", "export_csv_scan", "null_audit"]
)
def test_narrow_transformations_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "cohort_casualties",
        "export_column_profile",
        "factor_rankings",
        "grid_density",
        "outcome_counts",
        "surplus_duplicates",
        "time_profiles",
        "vehicle_pair_severity",
    ],
)
def test_report_scans_its_table_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


def test_hotspot_report_reads_each_column_once(plan_of):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of("hotspot_report"))
    assert sorted(len(schema.split(",")) for schema in read_schemas) == [1, 2, 2]


def test_casting_preserves_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("fatalities_by_borough")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 4
    assert "IsNotNull(latitude)" in plan


def test_timestamp_is_parsed_once_even_when_filtered_on(plan_of):
    assert plan_of("weekday_hour_rates").count("RLIKE(crash_time") == 1


def test_top_k_per_group_is_limited_before_the_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("persistent_hotspots"))


def test_watermark_filter_is_pushed_down_to_file_scan(spark, data_root):
    feed_df = read_table(spark, str(data_root / "sf0.001"), "crash_feed")
    plan = get_physical_plan(
        filter_after_watermark(feed_df, parse_date("2023-05-02"), lookback_days=1)
    )
    assert "GreaterThan(crash_date,2023-05-01)" in plan


def test_year_filter_prunes_partitions(spark, data_root, tmp_path):
    table = warehouse_table(spark, str(tmp_path))
    table.overwrite(QUERIES["curate_feed"](spark, str(data_root / "sf0.001")))
    plan = get_physical_plan(table.read().filter(table.in_partitions([2023, None])))
    assert re.search(r"PartitionFilters: \[[^\]]*year", plan)


def test_each_page_body_is_parsed_once(spark, data_root):
    responses_df = read_table(spark, str(data_root / "sf0.001"), "feed_pages")
    assert (
        get_physical_plan(curate_feed(extract_page_records(responses_df, []))).count(
            "from_json("
        )
        == 1
    )


@pytest.mark.parametrize("name", ["curate_feed", "export_csv_scan"])
def test_wide_projections_stay_below_jit_method_size_limit(
    spark, data_root, capsys, name
):
    QUERIES[name](spark, str(data_root / "sf0.001")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000
