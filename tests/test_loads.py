"""Tests for batch job idempotency, failure recovery and chaining."""

import pytest

from kerbline.operators.curation import curate_export
from kerbline.plans import export_jobs, incremental, paged_load, upsert, validated_load
from kerbline.plans.dashboard import MonthlySummary
from kerbline.plans.master_table import ADDED_COLUMNS, publish_master
from kerbline.schema import EXPORT_FIELDS, FEED_TABLE_SCHEMA, schema_from_names
from kerbline.sinks import storage
from kerbline.sinks.keyed_table import KeyedTable
from kerbline.sinks.load_state import LoadState
from kerbline.sinks.parquet_table import ParquetTable, warehouse_table
from kerbline.sources.export_csv import read_published_csv
from tests.helpers import (
    parse_date,
    make_export_df,
    feed,
    make_df,
    make_responses_df,
    stop,
    values,
)


@pytest.fixture
def target(spark, tmp_path):
    return warehouse_table(spark, str(tmp_path / "table"), traced=True)


@pytest.fixture
def rejects(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "rejects"), FEED_TABLE_SCHEMA)


@pytest.fixture
def state(spark, tmp_path):
    return LoadState(spark, str(tmp_path / "state"))


@pytest.fixture
def load_daily(tmp_path, target, state):
    staging_path = str(tmp_path / "staging")
    return lambda feed_df: incremental.load_daily(
        lambda _: feed_df, staging_path, target, state
    )


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def test_daily_load_resumes_from_backfill_watermark(spark, load_daily, target, state):
    history_df = make_export_df(spark, {"collision_id": 9, "crash_date": "04/30/2023"})
    incremental.backfill(history_df, target, state)
    at_watermark = {"crash_date": "2023-04-30"}
    null_id = {"collision_id": None}
    feed_df = feed(spark, at_watermark, {}, {**null_id, "crash_date": "2023-05-07"})
    assert load_daily(feed_df).records == 2
    assert load_daily(feed_df).records == 0
    assert values(target.read(), "collision_id") == [2, 9]
    assert state.read() == (2, parse_date("2023-05-07"))


def test_failed_append_does_not_advance_watermark(spark, load_daily, state):
    with stop(ParquetTable, "append"):
        load_daily(feed(spark, {}))
    assert state.read().mark is None


def test_daily_load_is_idempotent_after_failed_commit(spark, load_daily, target):
    load_daily(feed(spark, {"collision_id": "5", "crash_date": "2022-12-31"}))
    replayed_records = [
        {"collision_id": "7"},
        {"collision_id": "7"},
        {"crash_time": None},
    ]
    with stop(LoadState, "commit"):
        load_daily(feed(spark, *replayed_records))
    load_daily(feed(spark, *replayed_records, {"collision_id": "7"}))
    assert values(target.read(), "collision_id") == [3, 5, 7, 7, 7]


def test_lookback_loads_late_arriving_collisions_once(spark, target, rejects, state):
    history_df = make_export_df(
        spark, {"collision_id": 1, "crash_date": "05/10/2023", "borough": "OLD"}
    )
    incremental.backfill(history_df, target, state)
    feed_df = feed(
        spark, {}, {}, {"crash_date": "2023-04-10"}, {"collision_id": "void"}
    )
    load = incremental.NewCollisionLoad(target, rejects, state, lookback_days=30)
    with stop(LoadState, "commit"):
        load.run(feed_df)
    load.run(feed_df)
    assert values(target.read(), "collision_id", "borough") == [(1, "OLD"), (2, None)]
    assert values(rejects.read(), "delivery_id") == [4]
    assert state.read().mark == parse_date("2023-05-10")


def test_merge_rewrites_only_changed_year_partitions(spark, tmp_path, target, rejects):
    dates_by_id = {1: "01/01/2019", 2: "01/01/2020", 3: "pending"}
    history_records = [
        {"collision_id": n, "crash_date": date} for n, date in dates_by_id.items()
    ]
    target.overwrite(
        curate_export(make_export_df(spark, *history_records, *history_records))
    )
    files_before = list_parquet_files(tmp_path / "table/year=2020")
    amendments = [{"collision_id": n, "borough": "NEW"} for n in ("01", "3", "x")]
    feed_df = feed(spark, *amendments, first_delivery=10)
    assert set(upsert.merge_feed(feed_df, target, rejects)) == {None, 2019, 2023}

    stale_df = feed(spark, {"collision_id": "1", "borough": "STALE"})
    assert upsert.merge_feed(feed_df.union(stale_df), target, rejects) == []
    merged_rows = values(target.read(), "collision_id", "borough")
    assert merged_rows == [(1, "NEW"), (2, None), (2, None), (3, "NEW")]
    assert values(rejects.read(), "collision_id") == ["x"]
    assert list_parquet_files(tmp_path / "table/year=2020") == files_before


def test_single_amendment_rewrites_one_file_in_partition(
    spark, tmp_path, target, rejects
):
    for n in (1, 3, 5):
        target.append(
            curate_export(
                make_export_df(spark, {"collision_id": n}, {"collision_id": n + 1})
            )
        )
    files_before = list_parquet_files(tmp_path / "table/year=2021")
    amendment_df = feed(spark, {"collision_id": "3", "crash_date": "2021-01-01"})
    upsert.merge_feed(amendment_df, target, rejects)
    assert len(files_before - list_parquet_files(tmp_path / "table/year=2021")) == 1
    assert values(target.read(), "collision_id") == [1, 2, 3, 4, 5, 6]


def test_interrupted_merge_can_be_retried(spark, target, rejects):
    target.overwrite(
        curate_export(make_export_df(spark, {}, {"crash_date": "01/01/2019"}))
    )
    feed_df = feed(spark, {"collision_id": "2", "borough": "NEW"})
    with stop(storage, "move_into", after_calls=1):
        upsert.merge_feed(feed_df, target, rejects)
    assert values(target.read(), "collision_id", "borough") == [(1, None), (2, "NEW")]
    upsert.merge_feed(feed_df, target, rejects)
    stored_df = spark.read.parquet(target.path)
    assert values(stored_df, "collision_id", "borough") == [(1, None), (2, "NEW")]


def test_pull_is_loaded_once_and_only_when_complete(spark, tmp_path):
    target = warehouse_table(spark, str(tmp_path / "table"), traced=True)
    one_record_body = '[{"collision_id": "1"}]'
    two_record_body = '[{"collision_id": "2"}, {"collision_id": "3"}]'
    initial_responses = [
        (1, 0, one_record_body),
        (1, 10, "[]"),
        (2, 0, two_record_body),
    ]
    incomplete_df = paged_load.load_pulls(
        make_responses_df(spark, *initial_responses), target, str(tmp_path)
    )
    assert values(incomplete_df, "pull_id", "status") == [(2, "unfinished")]
    assert values(target.read(), "collision_id") == [1]

    all_responses_df = make_responses_df(
        spark, *initial_responses, (1, 0, two_record_body), (2, 10, "[]")
    )
    assert paged_load.load_pulls(all_responses_df, target, str(tmp_path)).isEmpty()
    assert values(target.read(), "pull_id", "collision_id") == [(1, 1), (2, 2), (2, 3)]


def test_pull_load_is_idempotent_after_failing_to_record_completion(
    spark, tmp_path, target
):
    responses_df = make_responses_df(
        spark, (1, 0, '[{"collision_id": "1"}]'), (1, 10, "[]")
    )
    with stop(ParquetTable, "append_absent"):
        paged_load.load_pulls(responses_df, target, str(tmp_path))
    paged_load.load_pulls(responses_df, target, str(tmp_path))
    assert values(target.read(), "collision_id") == [1]


def test_master_table_keeps_best_record_per_collision(spark, tmp_path):
    intersection = {"on_street_name": "ELM RD", "cross_street_name": "OAK LANE"}
    complete = {
        "collision_id": 1,
        "latitude": 33.25,
        "longitude": -41.5,
        "borough": "NORTH",
        **intersection,
    }
    address_only = {
        "collision_id": 3,
        "on_street_name": "gate; left",
        "off_street_name": "4 Elm Rd",
    }
    sparse = {"collision_id": 1, "borough": "ZZZ"}
    stale = {**complete, "collision_id": 2, "borough": "OLD"}
    history_df = make_export_df(
        spark, complete, complete, sparse, stale, address_only, {"collision_id": None}
    )
    feed_df = feed(spark, {"collision_id": "x"}, intersection)
    for _ in range(2):
        master_df = publish_master(
            history_df, feed_df, "published.master", str(tmp_path)
        )
    assert values(master_df, "collision_id", "latitude", "borough", *ADDED_COLUMNS) == [
        (1, 33.25, "NORTH", "export", "reported", "reported", "ELM ROAD"),
        (2, 33.25, "NORTH", "feed", "corner", "inferred", "ELM ROAD"),
        (3, None, "Unknown", "export", "none", "none", "ELM ROAD"),
    ]
    for source in ("export", "feed"):
        assert spark.read.parquet(f"{tmp_path}/rejects/{source}").count() == 1


def test_landing_quarantines_malformed_responses(spark, tmp_path):
    responses_df = make_responses_df(spark, (1, 0, "[{}]"), (1, 10, "[{"))
    landed_df = paged_load.land_records(
        responses_df, str(tmp_path / "landing"), str(tmp_path / "bad")
    )
    assert landed_df.count() == 1
    assert values(spark.read.parquet(str(tmp_path / "bad")), "body") == ["[{"]


def test_invalid_record_is_quarantined_once_with_all_errors(spark, tmp_path, target):
    feed_df = feed(
        spark, {"zip_code": "é" * 5}, {"zip_code": "é" * 6, "crash_time": "about noon?"}
    )
    quarantined_df = validated_load.load_validated(
        feed_df, target, str(tmp_path / "quarantine")
    )
    assert values(target.read(), "collision_id") == [1]
    assert values(quarantined_df, "problems.field", "problems.problem") == [
        (
            ["crash_time", "crash_time", "zip_code"],
            ["unreadable", "too_long", "too_long"],
        )
    ]


def test_validated_load_preserves_existing_rows_and_is_idempotent(
    spark, tmp_path, target
):
    target.overwrite(curate_export(make_export_df(spark, {"collision_id": 99})))
    quarantine_path = str(tmp_path / "quarantine")
    invalid_record = {"crash_time": None}
    for first_delivery in (1, 3, 3):
        batch_df = feed(spark, {}, invalid_record, first_delivery=first_delivery)
        quarantined_df = validated_load.load_validated(
            batch_df, target, quarantine_path
        )
    assert values(quarantined_df, "delivery_id") == [4]
    assert values(target.read(), "collision_id") == [1, 3, 99]
    assert values(spark.read.parquet(quarantine_path), "delivery_id") == [2, 4]


def test_validated_load_raises_on_row_count_mismatch(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(ParquetTable, "append", lambda self, df: None)
    with pytest.raises(validated_load.RowCountMismatchError):
        validated_load.load_validated(
            feed(spark, {}), target, str(tmp_path / "quarantine")
        )


def test_refresh_overwrites_only_affected_months_and_is_idempotent(spark, tmp_path):
    monthly = MonthlySummary(spark, str(tmp_path))
    monthly.refresh(
        feed(spark, {"crash_date": "2023-01-05"}, {"crash_date": "2023-02-05"}, {})
    )
    files_before = list_parquet_files(tmp_path / "summary/month_start=2023-02-01")
    amendment_df = feed(spark, {"collision_id": "1"}, first_delivery=10)
    for _ in range(2):
        monthly.refresh(amendment_df)
    assert values(
        monthly.summary.read(), "month_start", "collisions", "previous_collisions"
    ) == [
        (parse_date("2023-02-01"), 1, 1),
        (parse_date("2023-05-01"), 2, 1),
    ]
    assert (
        list_parquet_files(tmp_path / "summary/month_start=2023-02-01") == files_before
    )


@pytest.mark.parametrize(
    "step",
    [(KeyedTable, "merge"), (storage, "move_into", 1), (storage, "write_text", 2)],
)
def test_interrupted_refresh_does_not_double_count_on_retry(spark, tmp_path, step):
    monthly = MonthlySummary(spark, str(tmp_path))
    monthly.refresh(feed(spark, {}))
    with stop(*step):
        monthly.refresh(feed(spark, {}, first_delivery=2))
    monthly.refresh(feed(spark, {}, first_delivery=2))
    assert values(monthly.summary.read(), "collisions") == [2]


@pytest.fixture
def csv_records(spark):
    valid = {"collision_id": "1", "crash_date": "03/04/2021", "crash_time": "4:05"}
    missing_date = {
        "collision_id": "x",
        "crash_time": "4:05",
        "contributing_factor_vehicle_2": "Glare",
    }
    return make_df(
        spark,
        [valid, valid, missing_date, {"borough": "0"}],
        schema_from_names(EXPORT_FIELDS),
    )


def test_cleaning_job_publishes_table_csv_and_reports(spark, tmp_path, csv_records):
    for _ in range(2):
        table_df = export_jobs.clean_and_publish(
            csv_records, "cleaned.collisions", str(tmp_path)
        )
    csv_df = spark.read.csv(str(tmp_path / "csv"), header=True)
    assert (
        table_df.columns
        == csv_df.columns
        == [*map(str.upper, EXPORT_FIELDS), "CRASH_TIMESTAMP"]
    )
    assert values(table_df) == values(
        read_published_csv(spark, str(tmp_path / "csv"), table_df.schema)
    )
    assert values(table_df, "COLLISION_ID") == [None, 1, 1]

    def read_report(name, *columns):
        return values(spark.read.parquet(str(tmp_path / "reports" / name)), *columns)

    assert read_report("surplus_duplicates", "collision_id") == ["1"]
    assert read_report("duplicate_keys") == [("1", 2, 1)]
    assert read_report("null_audit", "missing_field") == ["collision_id", "crash_date"]
    assert read_report("factor_frequency", "factor") == ["Glare"]
    assert sum(read_report("time_profiles", "collisions")) == 4 * 3


def test_analysis_job_overwrites_previous_results(spark, tmp_path, csv_records):
    export_jobs.run_analyses(csv_records.union(csv_records), str(tmp_path))
    summary_df = export_jobs.run_analyses(csv_records, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == set(export_jobs.ANALYSES)
    assert dict(values(summary_df, "analysis", "total"))["outcome_counts"] == 3 * 4
