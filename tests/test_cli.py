import json

import pytest
from pyspark.errors import AnalysisException

from kerbline import cli
from kerbline.schema import EXPORT_HEADER
from kerbline.sinks.parquet_table import warehouse_table
from tests.helpers import values


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Return a CLI runner that expands ``{data}`` and ``{out}`` to the input and output paths."""
    return lambda command: cli.main(
        command.format(data=data_root / "sf0.001", out=tmp_path).split()
    )


def test_all_loads_can_share_one_table(spark, run, tmp_path):
    source_arg = "--source {data}/crash_feed.parquet"
    target_arg = "--target {out}/table"
    state_arg = "--state {out}/state"
    rejects_arg = "--rejects {out}/rejects"
    id_counts = []
    for command in (
        f"backfill --source {{data}}/crash_export.parquet --format parquet {target_arg} {state_arg}",
        f"daily-load {source_arg} --staging {{out}}/staging {target_arg} {state_arg}",
        f"lookback-load {source_arg} {target_arg} {state_arg} {rejects_arg} --days 9999",
        f"load-pages --source {{data}}/feed_pages.parquet {target_arg} --ledger {{out}}/ledger",
        f"validate {source_arg} {target_arg} --rejects {{out}}/quarantine",
        f"merge {source_arg} {target_arg} {rejects_arg}",
    ):
        run(command)
        target_df = spark.read.parquet(str(tmp_path / "table"))
        id_counts.append(len(set(values(target_df, "collision_id"))))
    assert (
        id_counts[0]
        < id_counts[1]
        < id_counts[2]
        < id_counts[3]
        <= id_counts[4]
        <= id_counts[5]
    )
    lineage_df = warehouse_table(spark, str(tmp_path / "table"), traced=True).read()
    assert not lineage_df.filter("pull_id IS NOT NULL").isEmpty()


def test_saved_model_can_be_used_for_batch_scoring(spark, run, tmp_path):
    run("query curate_feed --source {data} --output {out}/rows")
    run("fit-risk --source {out}/rows --model {out}/model")
    run("score-risk --source {out}/rows --model {out}/model --output {out}/scored")
    risk_scores = values(spark.read.parquet(str(tmp_path / "scored")), "risk")
    assert 0 < risk_scores[0] < risk_scores[-1] < 1


@pytest.mark.parametrize(
    ("line", "result"),
    [
        ("analyse --source {out}/export.csv --output {out}/a", "a/outcome_counts"),
        (
            "clean-export --source {out}/export.csv --table cli.rows --output {out}",
            "catalog/rows",
        ),
        (
            "validate --source {data}/crash_feed.parquet --target {out}/t --rejects {out}/r",
            "r",
        ),
        (
            "ingest-export --source {out}/*.csv --lines {out}/l --target {out}/t --rejects {out}/r",
            "t",
        ),
        (
            "refresh-summary --source {data}/crash_feed.parquet --output {out}",
            "summary",
        ),
        (
            "stream curated-load --source {data}/crash_feed* --output {out}",
            "collisions",
        ),
        (
            "alert --source {data}/crash_feed* --history {data}/crash_feed.parquet --output {out}",
            "alerts",
        ),
        ("query time_profiles --source {data} --output {out}/profiles", "profiles"),
    ],
    ids=lambda text: text.split()[0],
)
def test_job_writes_output(spark, run, tmp_path, line, result):
    (tmp_path / "export.csv").write_text(
        ",".join(EXPORT_HEADER) + "\n" + "," * 23 + "17,,,,,\n"
    )
    run(line)
    assert not spark.read.parquet(str(tmp_path / result)).isEmpty()


def test_lines_after_unmatched_quote_are_quarantined_and_logged(
    spark, run, tmp_path, caplog
):
    (tmp_path / "export.csv").write_text('header\na,12" pipe\nb\nc\n')
    run(
        "backfill --source {out}/export.csv --multiline --rejects {out}/stray"
        " --target {out}/table --state {out}/state"
    )
    assert values(spark.read.parquet(str(tmp_path / "stray")), "line_text") == [
        "b",
        "c",
    ]
    assert "2 lines follow a stray quote" in caplog.text


def test_missing_source_raises_analysis_exception(run):
    with pytest.raises(AnalysisException):
        run(
            "daily-load --source {out}/absent --staging {out}/s --target {out}/t --state {out}/m"
        )
