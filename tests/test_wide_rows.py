"""Tests that jobs avoid unnecessary sorts and shuffles, which are expensive for wide collision rows."""

from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from kerbline.operators import duplicates, skew
from kerbline.operators.curation import curate_export
from kerbline.plans import incremental, upsert
from kerbline.plans.master_table import publish_master
from kerbline.quality.repairs import with_repaired_points
from kerbline.sinks.files import (
    OPEN_FILES_PER_TASK,
    unsorted_partitions,
    write_catalog_table,
)
from kerbline.workspace import stage_to_parquet
from tests.helpers import collisions, make_export_df, feed, get_physical_plan, values

HISTORY_ROW_COUNT = 20_000
# 512 characters of synthetic padding that is unique per row and compresses poorly.
PADDING_EXPR = (
    "concat("
    + ", ".join(f"sha2(concat(collision_id, '-{n}'), 512)" for n in range(4))
    + ")"
)
HISTORY_BYTES = 512 * HISTORY_ROW_COUNT


class StageMetrics(NamedTuple):
    shuffled_bytes: int
    written_rows: int
    memory_of_writers: int


def collect_stage_metrics(spark, action):
    """Run the action and return Spark's metrics summed over the stages it triggers."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    spark.range(1).collect()
    baseline_stage_id = iter_stages().next().stageId()
    stage_metrics = []
    action()
    stages_newest_first = iter_stages()
    while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
        writer_memory = stage.peakExecutionMemory() if stage.outputRecords() else 0
        stage_metrics.append(
            (stage.shuffleWriteBytes(), stage.outputRecords(), writer_memory)
        )
    return StageMetrics(*map(sum, zip(*stage_metrics)))


def generate_wide_rows(template_df):
    """Return ``HISTORY_ROW_COUNT`` padded copies of a single row, with IDs starting at 1."""
    ids_df = template_df.sparkSession.range(1, HISTORY_ROW_COUNT + 1).toDF(
        "collision_id"
    )
    replicated_df = ids_df.crossJoin(
        F.broadcast(stage_to_parquet(template_df).drop("collision_id"))
    )
    return stage_to_parquet(replicated_df.withColumn("location", F.expr(PADDING_EXPR)))


@pytest.fixture
def small_portions(spark):
    spark.conf.set("spark.kerbline.portionRows", "100")
    yield
    spark.conf.unset("spark.kerbline.portionRows")


def test_master_table_shuffles_only_conflicting_rows_and_stages_once(spark, tmp_path):
    history_df = generate_wide_rows(
        make_export_df(spark, {"off_street_name": "4 Elm Rd"})
    )
    feed_df = feed(spark, {"on_street_name": "Oak Ln"})
    metrics = collect_stage_metrics(
        spark, lambda: publish_master(history_df, feed_df, "wide.master", str(tmp_path))
    )
    assert metrics.shuffled_bytes < HISTORY_BYTES / 10
    assert metrics.written_rows == 2 * HISTORY_ROW_COUNT
    counts_df = spark.table("wide.master").groupBy("origin", "street").count()
    assert values(counts_df) == [
        ("export", "ELM ROAD", HISTORY_ROW_COUNT - 1),
        ("feed", "OAK LANE", 1),
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_point_repair_shuffles_only_rows_missing_coordinates(spark):
    intersection = {"on_street_name": "ELM ROAD", "cross_street_name": "OAK LANE"}
    geocoded_df = generate_wide_rows(
        collisions(spark, {"latitude": 33.25, "longitude": -41.5, **intersection})
    )
    repaired_df = with_repaired_points(
        geocoded_df.union(collisions(spark, intersection, {}))
    )
    assert (
        collect_stage_metrics(spark, repaired_df.toArrow).shuffled_bytes
        < HISTORY_BYTES / 10
    )
    assert values(repaired_df.groupBy("point_basis", "latitude").count()) == [
        ("corner", 33.25, 1),
        ("none", None, 1),
        ("reported", 33.25, HISTORY_ROW_COUNT),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-50_000, 50_000)
    is_member = F.col("id") % 10 == 0
    candidates_df, unmatched_df = skew.build_bloom_splitter(
        df.filter(is_member), ["id"]
    )(df)
    assert unmatched_df.filter(is_member).isEmpty()
    assert candidates_df.count() == 100_000 - unmatched_df.count() < 12_000


@pytest.mark.usefixtures("as_if_huge", "small_portions")
def test_chunked_aggregation_matches_plain_aggregation(spark):
    key = F.when(F.col("id") % 2 == 0, F.col("id") % 700)
    df = spark.range(3000).withColumn("key", key)
    max_expr = F.max(F.struct("id")).alias("last")
    result_df = skew.aggregate_in_chunks(df, ["key"], max_expr)
    assert values(result_df) == values(df.groupBy("key").agg(max_expr))


def test_partitioned_catalog_table_is_written_without_sorting(spark, tmp_path):
    df = spark.range(100).withColumn("year", F.col("id") % 3)
    metrics = collect_stage_metrics(
        spark, lambda: write_catalog_table(df, "wide.all", str(tmp_path), ["year"])
    )
    assert metrics == (0, 100, 0)
    assert values(spark.table("wide.all")) == values(df)


def test_unsorted_partitions_restores_session_config(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    session = spark.newSession()
    with unsorted_partitions(session):
        with pytest.raises(OSError), unsorted_partitions(session):
            raise OSError
        assert int(session.conf.get(conf_key)) > 0
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, "3")
    with unsorted_partitions(session):
        assert session.conf.get(conf_key) == "3"
    assert session.conf.get(conf_key) == "3"


@pytest.mark.usefixtures("as_if_huge")
def test_merge_too_large_to_broadcast_does_not_shuffle_unchanged_rows(spark, tmp_path):
    load = incremental.NewCollisionLoad.below(spark, str(tmp_path))
    load.target.overwrite(curate_export(generate_wide_rows(make_export_df(spark, {}))))
    feed_df = feed(spark, {"borough": "NEW"}, {"collision_id": "-1", "borough": "NEW"})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        metrics = collect_stage_metrics(
            spark, lambda: upsert.merge_feed(feed_df, load.target, load.rejects)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert metrics.shuffled_bytes < HISTORY_BYTES / 10
    counts_df = load.target.read().groupBy("borough").count()
    assert values(counts_df) == [(None, HISTORY_ROW_COUNT - 1), ("NEW", 2)]


def test_backfill_writes_year_partitions_without_sorting(spark, tmp_path):
    load = incremental.NewCollisionLoad.below(spark, str(tmp_path))
    dates = ["01/01/2019", "01/01/2020", None] * 4
    history_df = make_export_df(spark, *({"crash_date": date} for date in dates))
    metrics = collect_stage_metrics(
        spark, lambda: incremental.backfill(history_df, load.target, load.state)
    )
    assert metrics.memory_of_writers == 0
    assert values(load.target.read().groupBy("year").count()) == [
        (None, 4),
        (2019, 4),
        (2020, 4),
    ]


def test_backfill_keeps_all_rows_when_partitions_exceed_open_file_limit(
    spark, tmp_path
):
    load = incremental.NewCollisionLoad.below(spark, str(tmp_path))
    years = [*range(1950, 2020)] * 2
    history_df = make_export_df(
        spark, *({"crash_date": f"01/01/{year}"} for year in years)
    )
    incremental.backfill(history_df.coalesce(1), load.target, load.state)
    assert values(load.target.read(), "year") == sorted(years)


@pytest.mark.parametrize("undated", [1, 500])
def test_outlier_years_do_not_force_full_sort_in_backfill(spark, tmp_path, undated):
    load = incremental.NewCollisionLoad.below(spark, str(tmp_path))
    outlier_years = [*range(1900, 1970)] * 2
    years = outlier_years + [2020, 2021] * 1000
    dates = [f"01/01/{year}" for year in years] + [None] * undated
    history_df = stage_to_parquet(
        make_export_df(spark, *({"crash_date": date} for date in dates)).coalesce(1)
    )
    incremental.backfill(history_df, load.target, load.state)
    assert values(load.target.read(), "year") == [None] * undated + sorted(years)
    by_task = load.target.read_with_files().groupBy(
        F.regexp_extract("file", r"part-(\d+)", 1)
    )
    for _, file_count, row_count in by_task.agg(
        F.count_distinct("file"), F.count("*")
    ).collect():
        assert file_count < OPEN_FILES_PER_TASK or row_count <= len(outlier_years)


def test_append_writes_year_partitions_without_shuffle_or_sort(spark, tmp_path):
    target = incremental.NewCollisionLoad.below(spark, str(tmp_path)).target
    df = curate_export(
        make_export_df(spark, {}, {"crash_date": None}, {}, {"crash_date": None})
    )
    assert collect_stage_metrics(spark, lambda: target.append(df)) == (0, 4, 0)
    assert values(target.read(), "year") == [None, None, 2021, 2021]


@pytest.fixture
def lookalikes(spark):
    """Return a DataFrame with duplicates, hash collisions and a hot key covering half of the rows."""
    edge_cases = [
        (None, "a", 0.0),
        ("a", None, 0.0),
        ("a", None, -0.0),
        ("a", "", 0.0),
        (None,) * 3,
    ] * 2
    rows = [
        *edge_cases,
        *((str(n % 300), "", 1.0) for n in range(500)),
        *[("hot", None, None)] * 500,
    ]
    return spark.createDataFrame(rows, "a string, b string, x double")


def shuffles_before_aggregation(df):
    before_first_shuffle = get_physical_plan(df).rpartition("Exchange")[2]
    return "Aggregate" not in before_first_shuffle


@pytest.mark.usefixtures("small_portions")
def test_get_duplicate_rows_shuffles_before_aggregating(spark):
    assert shuffles_before_aggregation(duplicates.surplus_duplicates(spark.range(2000)))


@pytest.mark.usefixtures("as_if_huge", "small_portions")
def test_chunked_duplicate_detection_matches_except_all(lookalikes):
    distinct_df = lookalikes.distinct()
    expected = values(lookalikes.exceptAll(distinct_df))
    assert values(duplicates.surplus_duplicates(lookalikes)) == expected
    assert values(duplicates.subtract_rows(lookalikes, distinct_df)) == expected


@pytest.mark.usefixtures("small_portions")
def test_distinct_rows_scales_partitions_with_row_count(spark):
    result_df = duplicates.distinct_rows(spark.range(15_000))
    assert shuffles_before_aggregation(result_df)
    assert result_df.rdd.getNumPartitions() >= 150


@pytest.mark.usefixtures("as_if_huge", "small_portions")
def test_chunked_deduplication_matches_distinct(lookalikes):
    assert values(duplicates.distinct_rows(lookalikes)) == values(lookalikes.distinct())
