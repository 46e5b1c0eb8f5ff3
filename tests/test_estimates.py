"""Check that sketch-based reports match exact results within their error bounds."""

import datetime
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kerbline.quality.lateness import reporting_lag
from kerbline.reports import estimates
from kerbline.sources.tables import read_collisions_with_id
from tests.helpers import collisions, parse_date, feed, parse_datetime, values


def test_distinct_estimates_are_within_five_percent_at_every_level(spark, data_root):
    collisions_df = read_collisions_with_id(spark, str(data_root / "sf0.1"))
    records_by_group = defaultdict(list)
    columns = ("crash_date", "borough", "collision_id", "latitude", "longitude")
    for date, borough, *record in values(
        collisions_df.filter("crash_date IS NOT NULL"), *columns
    ):
        borough_name = "Unknown" if borough is None else borough
        records_by_group["borough_year", borough_name, date.year].append(record)
        records_by_group["borough", borough_name, None].append(record)
        records_by_group["year", None, date.year].append(record)
        records_by_group["all", None, None].append(record)

    actual = values(
        estimates.estimate_distinct_sites(estimates.build_site_sketches(collisions_df))
    )
    assert {row[:3] for row in actual} == set(records_by_group)
    for *group_key, record_count, id_count, site_count in actual:
        group_records = records_by_group[tuple(group_key)]
        points = {
            (lat, lon) for _, lat, lon in group_records if None not in (lat, lon)
        } - {(0, 0)}
        assert record_count == len(group_records)
        assert id_count == pytest.approx(
            len({record[0] for record in group_records}), rel=0.05, abs=2
        )
        assert site_count == pytest.approx(len(points), rel=0.05, abs=2)


def test_site_count_excludes_placeholders_and_normalizes_signed_zeros(spark):
    points = [("A", 0.0, 0.0), ("A", None, 1.0), ("B", 0.0, 1.0), ("B", -0.0, 1.0)]
    collisions_df = collisions(
        spark, *(dict(zip(("borough", "latitude", "longitude"), p)) for p in points)
    )
    result_df = estimates.estimate_distinct_sites(
        estimates.build_site_sketches(collisions_df)
    ).filter("level = 'borough'")
    assert values(result_df, "borough", "sites") == [("A", 0), ("B", 1)]


def test_finds_heavy_hitters_when_street_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    street = F.when(row_id % 2 == 0, F.floor(F.pow(row_id, 0.4))).otherwise(-row_id)
    collisions_df = spark.range(300_000).select(
        F.nullif(street, F.lit(150)).cast("string").alias("on_street_name"),
        F.lit(parse_date("2021-03-04")).alias("crash_date"),
    )
    exact_counts = Counter(
        filter(None, collisions_df.toArrow()["on_street_name"].to_pylist())
    )
    total = exact_counts.total()
    heavy_hitters_df = estimates.estimate_frequent_streets(collisions_df)
    estimated_counts = dict(values(heavy_hitters_df, "street", "collisions"))
    required_streets = {
        street for street, count in exact_counts.items() if count >= total / 200
    }
    assert required_streets and required_streets <= set(estimated_counts)
    assert set(values(heavy_hitters_df, "year", "year_collisions")) == {(2021, total)}
    for street, count in estimated_counts.items():
        assert exact_counts[street] >= total / 400
        assert abs(count - exact_counts[street]) <= total / 1000


def test_lag_percentile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(0)
    lags = [int(rng.expovariate(1e-5)) - 600 for _ in range(20_000)]
    event_time = parse_datetime("2023-05-01 09:05")
    delays = (datetime.timedelta(seconds=lag + 0.5) for lag in lags)
    records = [{"delivered_at": event_time + delay} for delay in delays]
    ignored_records = [
        {"collision_id": "1", "delivered_at": parse_datetime("2023-07-01")},
        {"crash_time": "noon"},
    ]
    actual = values(
        reporting_lag(feed(spark, *records, *ignored_records, {"collision_id": "void"}))
    )
    assert [row[:3] for row in actual] == [
        (parse_date("2023-05-01"), p, len(lags)) for p in (50, 90, 99)
    ]
    for _, percentile, count, lag in actual:
        assert lag in lags
        assert (
            sum(other < lag for other in lags) <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(other <= lag for other in lags)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_negative_lag_is_floored_to_whole_seconds(spark):
    feed_df = feed(spark, {"delivered_at": parse_datetime("2023-05-01 09:04:58.5")})
    assert values(reporting_lag(feed_df), "lag_seconds") == [-2] * 3
