import pytest

from kerbline.functions import labels
from kerbline.operators import curation, filters
from kerbline.reports.casualties import outcome_counts
from kerbline.reports.factors import factor_frequency, top_factors
from kerbline.reports.hotspots import hotspot_report
from kerbline.reports.temporal import time_profiles
from kerbline.schema import WAREHOUSE_SCHEMA
from kerbline.sources.tables import read_collisions_with_id, read_table
from tests.helpers import collisions, parse_date, feed, values


def make_count_fields(**counts):
    return {f"number_of_{name}": value for name, value in counts.items()}


def test_hours_map_to_time_of_day_buckets(spark):
    feed_df = feed(spark, *({"crash_time": f"{hour}:59"} for hour in range(24)))
    curated_df = curation.curate_feed(feed_df)
    buckets = [
        bucket for _, bucket in values(curated_df, "collision_id", "time_of_day")
    ]
    hours_per_bucket = {
        "Late Night": 6,
        "Morning": 6,
        "Afternoon": 5,
        "Evening": 4,
        "Night": 3,
    }
    assert buckets == [
        bucket for bucket, hours in hours_per_bucket.items() for _ in range(hours)
    ]


def test_unparseable_time_keeps_date_but_nulls_calendar_fields(spark):
    saturday = {"crash_date": "2023-05-06T00:00:00.000"}
    curated_df = curation.curate_feed(
        feed(spark, saturday, {**saturday, "crash_time": "noon"})
    )
    assert values(
        curated_df, "year", "day_of_week", "is_weekend", "time_of_day", "crash_date"
    ) == [
        (None, None, False, "Night", parse_date("2023-05-06")),
        (2023, 7, True, "Morning", parse_date("2023-05-06")),
    ]


def test_totals_sum_person_and_road_user_counts(spark):
    cases = [
        (make_count_fields(), (0, "Minor")),
        (make_count_fields(persons_injured="1", motorist_injured="1"), (2, "Moderate")),
        (make_count_fields(persons_injured="2", motorist_injured="2"), (4, "Severe")),
        (make_count_fields(persons_injured="-1"), (-1, "Moderate")),
        (make_count_fields(cyclist_injured=None), (None, "Severe")),
        (
            make_count_fields(persons_injured="2147483647", cyclist_injured="1"),
            (None, "Severe"),
        ),
    ]
    curated_df = curation.curate_feed(feed(spark, *(fields for fields, _ in cases)))
    actual = values(curated_df, "collision_id", "total_injuries", "severity_category")
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_persons_only_totals_avoid_double_counting(spark):
    collisions_df = collisions(
        spark, make_count_fields(persons_injured="2", motorist_injured="2")
    )
    result_df = curation.with_severity(collisions_df, persons_only=True)
    assert values(result_df, "total_injuries", "severity_category") == [(2, "Moderate")]


def test_drops_rows_with_null_id_but_keeps_rows_with_unparseable_id(spark):
    feed_df = feed(
        spark, {"collision_id": None}, {"collision_id": "x"}, {"collision_id": " 9"}
    )
    assert values(curation.curate_feed(feed_df), "collision_id") == [None, 9]


def test_input_with_missing_columns_conforms_to_warehouse_schema(spark):
    curated_df = curation.curate_feed(
        feed(spark, {}).select("collision_id", "crash_date")
    )
    assert curated_df.schema.simpleString() == WAREHOUSE_SCHEMA.simpleString()
    assert (len(curated_df.columns), curated_df.count()) == (38, 1)


def test_location_is_serialized_as_compact_json(spark):
    locations = [None, {}, {"longitude": "-41.5", "address": "É 1"}]
    curated_df = curation.curate_feed(
        feed(spark, *({"location": location} for location in locations))
    )
    assert values(curated_df, "location") == [
        None,
        '{"longitude":"-41.5","address":"É 1"}',
        "{}",
    ]


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        (
            make_count_fields(cyclist_injured="1"),
            ("Minor Damage", "Serious Injury", "Serious Injury"),
        ),
        (
            make_count_fields(pedestrians_killed="1"),
            ("Minor Damage", "Minor Damage", "Fatality"),
        ),
        (
            make_count_fields(persons_injured="1", persons_killed=None),
            ("Minor Damage",) * 3,
        ),
        (make_count_fields(persons_injured="1", persons_killed="1"), ("Fatality",) * 3),
    ],
)
def test_outcome_rules_assign_expected_labels(spark, given, expected):
    outcomes_df = collisions(spark, given).select(
        *map(labels.outcome, labels.OUTCOME_RULES)
    )
    assert tuple(outcomes_df.first()) == expected


def test_null_count_can_exclude_collision_from_both_cohorts(spark):
    collisions_df = collisions(
        spark,
        make_count_fields(),
        make_count_fields(cyclist_injured=None),
        make_count_fields(cyclist_injured=None, pedestrians_killed="1"),
    )
    assert values(
        filters.filter_by_cohort(collisions_df, labels.VEHICLE_COHORT), "collision_id"
    ) == [1]
    assert values(
        filters.filter_by_cohort(collisions_df, labels.VULNERABLE_COHORT),
        "collision_id",
    ) == [3]


def test_only_origin_is_treated_as_placeholder_coordinates(spark):
    points = [(0.0, 0.0), (0.0, -41.5), (None, -41.5)]
    fatal_counts = make_count_fields(persons_killed="1")
    collisions_df = collisions(
        spark,
        *({"latitude": lat, "longitude": lon, **fatal_counts} for lat, lon in points),
    )
    assert values(filters.filter_geolocated(collisions_df), "collision_id") == [2]
    assert values(
        filters.filter_fatal_with_coordinates(collisions_df), "collision_id"
    ) == [1, 2]


def test_empty_factor_appears_only_in_frequency_report(spark):
    factors = ["", "Unspecified", "Glare", None]
    collisions_df = collisions(
        spark, *({"contributing_factor_vehicle_5": name} for name in factors)
    )
    assert values(top_factors(collisions_df), "factor") == ["Glare"]
    assert values(factor_frequency(collisions_df), "factor") == ["", "Glare"]


def test_watermark_is_exclusive_and_shifted_by_lookback(spark):
    dates = [
        "2023-05-01T23:59:00.000",
        "2023-05-02",
        "2023-04-30",
        "2023-13-01",
        "pending",
        None,
    ]
    feed_df = feed(spark, *({"crash_date": date} for date in dates))
    watermark = parse_date("2023-05-01")
    assert values(
        filters.filter_after_watermark(feed_df, watermark), "delivery_id"
    ) == [2]
    assert values(
        filters.filter_after_watermark(feed_df, watermark, lookback_days=1),
        "delivery_id",
    ) == [1, 2]
    assert values(filters.filter_after_watermark(feed_df, None), "delivery_id") == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("report", [hotspot_report, outcome_counts, time_profiles])
def test_reports_match_for_export_and_warehouse_rows(spark, data_root, report):
    data_dir = str(data_root / "sf0.001")
    warehouse_df = curation.curate_export(read_table(spark, data_dir, "crash_export"))
    assert values(report(warehouse_df)) == values(
        report(read_collisions_with_id(spark, data_dir))
    )
