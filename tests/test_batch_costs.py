"""Check that the cost of a single-record batch does not grow with the existing data volume."""

from typing import NamedTuple
from unittest import mock

import pytest
from pyspark.sql import functions as F

from kerbline.operators.amendments import extract_contributions
from kerbline.operators.curation import parse_feed
from kerbline.plans import paged_load, upsert
from kerbline.plans.dashboard import MonthlySummary
from kerbline.plans.incremental import NewCollisionLoad
from kerbline.sinks.keyed_table import KeyedTable
from kerbline.sinks.parquet_table import warehouse_table
from kerbline.streaming.bursts import StreetBursts
from kerbline.streaming.loads import DropRedeliveries
from kerbline.streaming.totals import CorrectedDailyTotals
from tests.helpers import feed, make_responses_df, values

HISTORY_ROW_COUNT = 30_000


class RowMetrics(NamedTuple):
    read: int
    shuffled: int
    written: int


def collect_row_metrics(spark, action):
    """Run ``action`` and sum Spark's input, shuffle and output row counts across its stages."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    baseline_stage_id = iter_stages().next().stageId()
    counts = []
    action()
    stages_desc = iter_stages()
    while (stage := stages_desc.next()).stageId() > baseline_stage_id:
        counts.append(
            (stage.inputRecords(), stage.shuffleWriteRecords(), stage.outputRecords())
        )
    return RowMetrics(*map(sum, zip(*counts)))


def look_back(spark, folder):
    return lambda batch_df, _: NewCollisionLoad.below(spark, folder, 9999).run(batch_df)


def merge(spark, folder):
    load = NewCollisionLoad.below(spark, folder)
    return lambda batch_df, _: upsert.merge_feed(batch_df, load.target, load.rejects)


def monthly_summary(spark, folder):
    return lambda batch_df, _: MonthlySummary(spark, folder).refresh(batch_df)


def daily_totals(spark, folder):
    job = CorrectedDailyTotals(spark, folder)
    return lambda batch_df, batch_id: job.apply_batch(
        extract_contributions(batch_df), batch_id
    )


def bursts(spark, folder):
    def process_batch(batch_df, batch_id):
        reports_df = parse_feed(batch_df).select(
            "on_street_name", "crash_timestamp", "collision_id"
        )
        renamed_df = reports_df.toDF("street", "at", "collision_id")
        StreetBursts(spark, folder).apply_batch(renamed_df, batch_id)

    return process_batch


@pytest.mark.parametrize(
    "job", [look_back, merge, monthly_summary, daily_totals, bursts]
)
def test_single_record_batch_reads_shuffles_and_writes_few_rows(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(
        KeyedTable, "_should_rewrite", lambda self, folders: not folders
    )
    record_df = feed(
        spark, {"on_street_name": "ELM ROAD"}, first_delivery=HISTORY_ROW_COUNT + 1
    )
    history_df = record_df.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(HISTORY_ROW_COUNT)))
    ).withColumns(
        {
            "delivery_id": F.col("n").cast("long"),
            "collision_id": F.col("n").cast("string"),
            "crash_date": F.expr("string(DATE '2023-04-01' - n % 3000)"),
        }
    )
    process_batch = job(spark, str(tmp_path))
    process_batch(history_df.drop("n"), 0)
    assert (
        0 < max(collect_row_metrics(spark, lambda: process_batch(record_df, 1))) < 100
    )


def test_single_amendment_reads_one_page_per_file_and_writes_affected_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        KeyedTable, "_should_rewrite", lambda self, folders: not folders
    )
    ids = F.explode(
        F.sequence(F.lit(1), F.lit(HISTORY_ROW_COUNT)).cast("array<string>")
    )
    process_batch = daily_totals(spark, str(tmp_path))
    process_batch(feed(spark, {}).withColumn("collision_id", ids), 0)
    amendment_df = feed(
        spark, {"collision_id": "12345", "borough": "NEW"}, first_delivery=2
    )
    metrics = collect_row_metrics(spark, lambda: process_batch(amendment_df, 1))
    assert (
        metrics.read < HISTORY_ROW_COUNT / 3
        and metrics.shuffled < 100
        and metrics.written == 3
    )


def test_response_bodies_of_loaded_pulls_are_not_reparsed(spark, tmp_path):
    target = warehouse_table(spark, str(tmp_path / "table"), traced=True)
    old_responses, new_responses = (
        [(n, 0, f'[{{"collision_id": "{n}"}}]'), (n, 10, "[]")] for n in (1, 2)
    )
    paged_load.load_pulls(
        make_responses_df(spark, *old_responses), target, str(tmp_path)
    )
    with mock.patch.object(
        paged_load, "parse_bodies", wraps=paged_load.parse_bodies
    ) as parse_spy:
        paged_load.load_pulls(
            make_responses_df(spark, *old_responses, *new_responses),
            target,
            str(tmp_path),
        )
    assert [values(call.args[0], "pull_id") for call in parse_spy.call_args_list] == [
        [2, 2]
    ]
    assert values(target.read(), "collision_id") == [1, 2]


def test_redeliveries_are_deduplicated_before_shuffle(spark, tmp_path):
    delivery_ids = F.explode(
        F.sequence(F.lit(1), F.lit(HISTORY_ROW_COUNT)).cast("array<long>")
    )
    feed(spark, {}, {}).withColumn("delivery_id", delivery_ids).write.parquet(
        f"{tmp_path}/landing"
    )
    job = DropRedeliveries(spark, f"{tmp_path}/job")
    metrics = collect_row_metrics(
        spark, lambda: job.run(f"{tmp_path}/landing", state_partitions=2)
    )
    assert metrics.shuffled < 100
    assert values(job.read(), "collision_id") == ["1", "2"]
