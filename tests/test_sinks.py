import json
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from kerbline.operators.curation import curate_feed
from kerbline.schema import schema_from_names
from kerbline.sinks import storage
from kerbline.sinks.files import write_catalog_table
from kerbline.sinks.keyed_table import KeyedTable
from kerbline.sinks.load_state import BatchStats, LoadState, LoadPosition
from kerbline.sinks.parquet_table import ParquetTable
from tests.helpers import make_df_from_columns, parse_date, feed, make_df, stop, values

YEARLY_SCHEMA = schema_from_names(("year", "text"), year=IntegerType())
KEYED_SCHEMA = schema_from_names(
    ("key", "version", "text"), key=LongType(), version=LongType()
)


def make_yearly_df(spark, *rows):
    return make_df(
        spark, (dict(zip(YEARLY_SCHEMA.names, row)) for row in rows), YEARLY_SCHEMA
    )


def make_keyed_df(spark, *rows):
    return make_df(
        spark, (dict(zip(KEYED_SCHEMA.names, row)) for row in rows), KEYED_SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "table"), YEARLY_SCHEMA, partition="year"
    )
    table.append(
        make_yearly_df(spark, (None, "a"), (2020, "b"), (2021, "c"), (2022, "d"))
    )
    return table


def test_replace_partitions_can_empty_partitions_and_preserves_others(
    spark, tmp_path, table
):
    files_before = set((tmp_path / "table/year=2022").iterdir())
    table.replace_partitions(
        make_yearly_df(spark, (2021, "x"), (2023, "y")), [None, 2020, 2021, 2023]
    )
    expected = [(2021, "x"), (2022, "d"), (2023, "y")]
    assert values(table.read()) == expected
    assert values(spark.read.parquet(table.path), "year", "text") == expected
    assert set((tmp_path / "table/year=2022").iterdir()) == files_before


def test_null_partition_can_be_selected_alone(table):
    assert values(table.read().filter(table.in_partitions([None])), "text") == ["a"]


@pytest.mark.parametrize("moves_made", range(4))
def test_replace_partitions_loses_no_data_when_interrupted_between_moves(
    spark, table, moves_made
):
    with stop(storage, "move_into", after_calls=moves_made):
        table.replace_partitions(
            make_yearly_df(spark, (2019, "x"), (2020, "y")), [2019, 2020, 2021]
        )
    expected = [(None, "a"), (2019, "x"), (2020, "y"), (2022, "d")]
    assert values(table.read()) == expected
    table.recover()
    assert values(spark.read.parquet(table.path), "year", "text") == expected


@pytest.mark.parametrize(
    "rewrite_below_bytes", [0, 2**30], ids=["changes", "snapshots"]
)
def test_keyed_table_keeps_highest_version_per_key(
    spark, tmp_path, rewrite_below_bytes
):
    table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], ["version"], rewrite_below_bytes
    )
    table.merge(make_keyed_df(spark, (1, 5, "a"), (1, 4, "old"), (None, 1, "b")), 0)
    table.merge(make_keyed_df(spark, (1, 3, "late"), (None, 2, None), (2, 1, "c")), 1)
    table.merge(make_keyed_df(spark, (2, 9, "replayed")), 1)
    assert values(table.read()) == [(None, 2, None), (1, 5, "a"), (2, 1, "c")]
    assert values(
        table.look_up(make_keyed_df(spark, (None, 0, "")), before_batch=1)
    ) == [(None, 1, "b")]


def test_keyed_table_compacts_accumulated_changes_into_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], rewrite_below_bytes=0
    )
    for batch_id, num_rows in enumerate([4000, 100, 2000, 100, 100]):
        text = F.md5(F.concat("id", F.lit(batch_id)))
        version = F.lit(batch_id).cast("bigint")
        table.merge(
            spark.range(num_rows).select("id", version, text).toDF(*KEYED_SCHEMA.names),
            batch_id,
        )
    batch_types = [path.name.split("-")[1] for path in sorted(tmp_path.iterdir())]
    assert batch_types == ["snapshot", "changes", "changes", "snapshot", "changes"]
    assert values(table.read().groupBy("version").count()) == [
        (0, 2000),
        (2, 1900),
        (4, 100),
    ]
    assert table.superseded_folders() == [
        str(path) for path in sorted(tmp_path.iterdir())[:3]
    ]


def test_keyed_table_ignores_uncommitted_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"])
    table.merge(make_keyed_df(spark, (1, 1, "a")), 0)
    table.merge(make_keyed_df(spark, (1, 2, "half")), 1)
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert values(table.read(), "text") == ["a"]
    table.merge(make_keyed_df(spark, (1, 2, "whole")), 1)
    assert values(table.read(), "text") == ["whole"]


def test_watermark_starts_unset_and_never_decreases(spark, tmp_path):
    state = LoadState(spark, str(tmp_path / "state"))
    assert state.read() == LoadPosition(0, None)
    for record_count, date in [(7, "2023-05-02"), (3, "2023-05-01")]:
        state.commit(BatchStats(state.read(), record_count, parse_date(date)))
    assert state.read() == LoadPosition(2, parse_date("2023-05-02"))
    _, latest_body = values(state.versions.read(), "version_id", "body")[-1]
    assert json.loads(latest_body) == {
        "last_collision_date": "2023-05-02",
        "batch_records": 3,
    }


def test_write_catalog_table_creates_database_and_overwrites_table(spark):
    write_catalog_table(make_df_from_columns(spark, a=[1, 2]), "new_database.rows")
    write_catalog_table(make_df_from_columns(spark, a=[3]), "new_database.rows")
    assert values(spark.table("new_database.rows"), "a") == [3]


@pytest.fixture
def batch(spark):
    edge_case = {
        "crash_date": "2023-03-12",
        "crash_time": "2:30",
        "on_street_name": "é" * 40_000,
    }
    return curate_feed(
        feed(spark, {}, edge_case, {"collision_id": "x", "crash_date": None})
    )
