"""Test each query against its reference SQL on the supplied, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pytest

from kerbline.cli import QUERIES
from kerbline.crosscheck import has_reference_sql, build_reference_sql
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.helpers import assert_same_rows, get_physical_plan, run_sql

# Queries whose plan changes when a key is skewed or a lookup table is too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    "amended_fields",
    "borough_backfill",
    "collision_version_history",
    "coordinate_repair",
    "duplicate_report_groups",
    "export_multiline_repair",
    "fatal_crash_street_history",
    "fatal_site_surroundings",
    "feed_pull_audit",
    "high_injury_streets",
    "hotspot_zones",
    "missed_collisions",
    "paged_feed_load",
    "stream_street_bursts",
    "vehicle_factor_lift",
    "warehouse_upsert",
]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    write_empty_tables(empty_dir)
    return {
        "supplied": data_root / "sf0.001",
        "awkward": edge_case_dir,
        "empty": empty_dir,
    }


def check_query(spark, name, data_dir):
    result_df = QUERIES[name](spark, str(data_dir))
    result_table = result_df.toArrow()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result_df)
    package = QUERIES[name].__module__.split(".")[1]
    if has_reference_sql(package, name):
        assert_same_rows(
            result_table, run_sql(data_dir, build_reference_sql(package, name))
        )


@pytest.fixture(scope="class")
def checks(request, spark, folders):
    """Run the selected checks in a thread pool, since a single check leaves most cores idle."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]
    # Runs of the same query must not overlap, since they may publish the same catalog table.
    query_locks = {name: Lock() for name, _ in cases}

    def check_with_lock(name, dataset):
        with query_locks[name]:
            check_query(spark, name, folders[dataset])

    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(check_with_lock, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_model_can_be_fitted_after_load_in_same_session(spark, folders):
    check_query(spark, "daily_incremental_load", folders["supplied"])
    check_query(spark, "injury_risk_model", folders["supplied"])
