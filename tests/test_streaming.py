"""Tests for the streaming jobs, using manually landed deliveries and a new job instance per run."""

import pytest

from kerbline.crosscheck import build_reference_sql
from kerbline.sinks.keyed_table import KeyedTable
from kerbline.sources.tables import read_table
from kerbline.streaming.alerts import CasualtyEscalations
from kerbline.streaming.bursts import StreetBursts
from kerbline.streaming.loads import CuratedLoad, DropRedeliveries, LatestUpsert
from kerbline.streaming.replay import replay
from kerbline.streaming.totals import CorrectedDailyTotals, SlidingBoroughCounts
from tests.awkward import write_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    parse_date,
    feed,
    parse_datetime,
    run_sql,
    values,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that lands records, runs a job and deletes its last commit to simulate a crash."""

    def land_and_run(job_type, *records, first_delivery):
        landing_path = str(tmp_path / "landing")
        feed(spark, *records, first_delivery=first_delivery).write.parquet(
            landing_path, mode="append"
        )
        job = job_type(spark, str(tmp_path / "job"))
        job.run(landing_path, state_partitions=2)
        for commits_dir in tmp_path.glob("job/checkpoints/*/commits"):
            last_commit = max(commits_dir.glob("[0-9]*"))
            last_commit.unlink()
            (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
        return job

    return land_and_run


def test_curated_load_writes_each_delivery_exactly_once(deliver):
    deliver(CuratedLoad, {}, {"collision_id": None}, first_delivery=1)
    job = deliver(
        CuratedLoad, {"collision_id": "1", "crash_date": None}, first_delivery=3
    )
    assert values(job.read(), "delivery_id", "collision_id", "year") == [
        (1, 1, 2023),
        (3, 1, None),
    ]


def test_drops_redelivery_but_keeps_amendment_after_restart(deliver):
    record = {"collision_id": "1"}
    deliver(DropRedeliveries, record, first_delivery=1)
    job = deliver(DropRedeliveries, record, {**record, "borough": ""}, first_delivery=2)
    assert values(job.read(), "borough") == [None, ""]


def test_upsert_ignores_late_arriving_older_version(deliver):
    deliver(LatestUpsert, {"collision_id": "1", "borough": "NEW"}, first_delivery=5)
    job = deliver(
        LatestUpsert, {"collision_id": "01", "borough": "OLD"}, {}, first_delivery=1
    )
    assert values(job.read(), "collision_id", "borough") == [(1, "NEW"), (2, None)]


def test_amendment_retracts_previous_version_from_daily_totals(deliver):
    original = {
        "collision_id": "1",
        "borough": "NORTH",
        "number_of_persons_injured": "2",
    }
    job = deliver(
        CorrectedDailyTotals, original, {"crash_date": None}, first_delivery=1
    )
    assert values(job.read()) == [
        (None, "Unknown", 1, 0, 0),
        (parse_date("2023-05-01"), "NORTH", 1, 2, 0),
    ]
    amended = {"collision_id": "1", "crash_date": "", "number_of_persons_killed": "1"}
    job = deliver(CorrectedDailyTotals, amended, first_delivery=3)
    assert values(job.read()) == [(None, "Unknown", 2, 0, 1)]


def test_reports_outside_delay_limits_are_quarantined(deliver):
    def make_records(*delivery_times):
        return ({"delivered_at": parse_datetime(time)} for time in delivery_times)

    early_records = make_records("2023-05-01 09:04:59", "2023-05-01 09:05")
    deliver(SlidingBoroughCounts, *early_records, first_delivery=1)
    late_records = make_records("2023-05-31 09:05", "2023-05-31 09:05:00.000001")
    job = deliver(SlidingBoroughCounts, *late_records, first_delivery=3)
    assert values(job.read(), "reports") == [2] * 7
    assert values(job.read(), "window_start")[0] == parse_date("2023-04-25")
    assert values(job.set_aside(), "delivery_id") == [1, 4]


def test_late_report_merges_two_bursts(deliver):
    def make_records(*crash_times):
        return (
            {"on_street_name": "ELM ROAD", "crash_time": time} for time in crash_times
        )

    job = deliver(
        StreetBursts,
        *make_records("8:40", "9:00", "10:00", "10:29", "11:00"),
        first_delivery=1,
    )
    assert values(job.read(), "collisions") == [2, 2]
    job = deliver(StreetBursts, *make_records("9:30", "8:10"), first_delivery=6)
    expected_burst = (
        "ELM ROAD",
        parse_datetime("2023-05-01 08:10"),
        parse_datetime("2023-05-01 10:29"),
        6,
        6,
    )
    assert values(job.read()) == [expected_burst]


def test_retracted_escalation_is_removed(deliver):
    deliver(CasualtyEscalations, {"number_of_persons_killed": "1"}, first_delivery=5)
    job = deliver(CasualtyEscalations, {"collision_id": "5"}, first_delivery=1)
    assert values(job.read(), "collision_id", "became_fatal") == [(5, True)]
    assert (
        deliver(CasualtyEscalations, {"collision_id": "5"}, first_delivery=9)
        .read()
        .isEmpty()
    )


def test_run_restores_session_config_and_leaves_no_active_streams(spark, deliver):
    original_conf = spark.conf.getAll
    deliver(DropRedeliveries, {}, first_delivery=1)
    assert spark.conf.getAll == original_conf
    assert spark.streams.active == []


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (StreetBursts, "stream_street_bursts"),
        (CorrectedDailyTotals, "stream_corrected_daily_totals"),
    ],
)
def test_replay_without_table_rewrites_matches_reference_sql(
    spark, tmp_path, monkeypatch, job_type, name
):
    monkeypatch.setattr(
        KeyedTable, "_should_rewrite", lambda self, folders: not folders
    )
    write_edge_case_tables(tmp_path, seed=1)
    deliveries_df = read_table(spark, str(tmp_path), "crash_feed")
    result_df = replay(job_type(spark, str(tmp_path / "job")), deliveries_df, batches=6)
    assert len(list(tmp_path.glob("job/checkpoints/*/commits/[0-9]*"))) == 6
    assert_same_rows(
        result_df.toArrow(), run_sql(tmp_path, build_reference_sql("streaming", name))
    )
