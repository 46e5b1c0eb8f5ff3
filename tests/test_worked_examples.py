"""Tests for reports and audits on small synthetic datasets with hand-calculated expected results."""

import calendar

import pytest

from kerbline.plans.dashboard import dashboard_cube
from kerbline.quality import export_audits, history, lateness, pulls, repairs
from kerbline.reports import casualties, factors, hotspots, spatial, temporal, vehicles
from kerbline.schema import (
    CORNER_COLUMNS,
    EXPORT_VEHICLE_COLUMNS,
    FACTOR_COLUMNS,
    POINT_COLUMNS,
)
from kerbline.schema import PERSONS_INJURED as INJURED
from kerbline.schema import PERSONS_KILLED as KILLED
from tests.helpers import (
    collisions,
    parse_date,
    make_export_df,
    feed,
    parse_datetime,
    make_responses_df,
    values,
)

NO_ID = {"collision_id": None}


def at(*point):
    return dict(zip(POINT_COLUMNS, point))


def street_fields(*streets):
    return dict(zip(CORNER_COLUMNS, streets))


def vehicle_fields(*types):
    return dict(zip(EXPORT_VEHICLE_COLUMNS, types))


def factor_fields(*names):
    return dict(zip(FACTOR_COLUMNS, names))


def make_delivered_row(delivery_date, crash_date, **fields):
    return {
        "delivered_at": parse_datetime(f"2023-{delivery_date}"),
        "crash_date": f"2023-{crash_date}",
        **fields,
    }


def test_hotspot_sections_break_ties_and_keep_or_drop_placeholders(spark):
    df = collisions(
        spark,
        *[{**at(0.0, 0.0), **street_fields("B", "A"), **NO_ID}] * 2,
        {**at(1.0, 0.0), **street_fields("A", "B"), "borough": "0"},
        {**at(1.0, 2.0), **street_fields("A"), "borough": "N"},
        {**at(3.0, 2.0), **street_fields("a", "B"), "borough": "N"},
        {**at(None, 2.0), **street_fields(None, "B"), "borough": "n"},
    )
    assert values(hotspots.hotspot_report(df, k=2)) == [
        ("boroughs", 1, "N", None, None, None, 2),
        ("boroughs", 2, "n", None, None, None, 1),
        ("boroughs_raw", 1, None, None, None, None, 2),
        ("boroughs_raw", 2, "N", None, None, None, 2),
        ("boroughs_raw", 3, "0", None, None, None, 1),
        ("boroughs_raw", 4, "n", None, None, None, 1),
        ("intersections", 1, "B", "A", None, None, 2),
        ("intersections", 2, "A", "B", None, None, 1),
        ("points", 1, None, None, 1.0, 0.0, 1),
        ("points", 2, None, None, 1.0, 2.0, 1),
        ("points_raw", 1, None, None, 0.0, 0.0, 2),
        ("points_raw", 2, None, None, 1.0, 0.0, 1),
        ("streets", 1, "A", None, None, None, 2),
        ("streets", 2, "B", None, None, None, 2),
    ]
    assert values(hotspots.top_points(df, 1), *POINT_COLUMNS) == [(1.0, 0.0)]
    assert values(hotspots.borough_counts(df), "rank", "borough") == [
        (1, "N"),
        (2, "n"),
    ]
    assert values(hotspots.top_streets(df, 1), "on_street_name") == ["A"]


def test_each_vehicle_in_severe_collision_counts_as_one_mention(spark):
    df = collisions(
        spark,
        {INJURED: "1", **vehicle_fields("Van", "Van", "UNKNOWN", "Bus")},
        {"number_of_cyclist_killed": "1", **vehicle_fields("Bus", "Unknown")},
        {INJURED: "1", KILLED: None, **vehicle_fields("Tram")},
        vehicle_fields("Tram"),
    )
    rankings_df = vehicles.severe_vehicle_rankings(df)
    assert values(
        rankings_df.filter("ranking = 'overall'"), "rank", "vehicle_type", "outcome"
    ) == [
        (1, "Van", "Serious Injury"),
        (2, "Bus", "Fatality"),
        (3, "Bus", "Serious Injury"),
        (4, "Unknown", "Fatality"),
    ]
    assert values(
        rankings_df.filter("ranking = 'per_outcome'"),
        "rank",
        "vehicle_type",
        "mentions",
    ) == [
        (1, "Bus", 1),
        (1, "Van", 2),
        (2, "Bus", 1),
        (2, "Unknown", 1),
    ]


def test_empty_cohort_has_null_sums_and_null_road_user_count_is_excluded(spark):
    null_count_row = {"number_of_cyclist_killed": None, INJURED: "9"}
    df = collisions(
        spark,
        {INJURED: "3", KILLED: None},
        {INJURED: "-1", KILLED: "x"},
        null_count_row,
    )
    assert values(casualties.cohort_casualties(df)) == [
        ("pedestrian_or_cyclist", 0, None, None),
        ("vehicle_only", 2, 2, None),
    ]


def test_outcome_rules_differ_on_road_user_counts(spark):
    df = collisions(
        spark, {"number_of_cyclist_killed": "1", "number_of_motorist_injured": "1"}
    )
    assert values(casualties.outcome_counts(df)) == [
        ("any_casualty", "Fatality", 1),
        ("any_injury", "Serious Injury", 1),
        ("persons", "Minor Damage", 1),
    ]


def test_fatalities_by_borough_requires_both_coordinates_and_borough(spark):
    fatal_row = {KILLED: "2", **at(0.0, 0.0)}
    geocoded_rows = (
        {**fatal_row, "borough": name} for name in ("N", "0", "Unknown", None)
    )
    df = collisions(
        spark, *geocoded_rows, {**fatal_row, "borough": "N", "latitude": None}
    )
    assert values(casualties.fatalities_by_borough(df)) == [("0", 2, 1), ("N", 2, 2)]


def test_rows_without_id_count_toward_fatalities_but_not_collisions(spark):
    speeding_row = {KILLED: "1", **factor_fields(None, "Unsafe Speed")}
    lowercase_row = {KILLED: None, **factor_fields("unsafe speed")}
    df = collisions(spark, speeding_row, speeding_row | NO_ID, lowercase_row)
    assert values(factors.speeding_fatalities(df)) == [
        (0, None, 1, None),
        (1, 2, 1, 2.0),
    ]


def test_raw_factor_ranking_counts_all_rows_and_cleaned_ranking_counts_empty_strings(
    spark,
):
    df = collisions(
        spark,
        factor_fields("Ice", "", "Unspecified"),
        factor_fields("Fog", "Fog") | NO_ID,
    )
    assert values(factors.factor_rankings(df)) == [
        ("cleaned", 1, "", 1),
        ("cleaned", 2, "Ice", 1),
        ("raw", 1, "Fog", 2),
        ("raw", 2, "Ice", 1),
    ]


def test_factor_fatality_rate_counts_each_collision_once_and_compares_to_all_others(
    spark,
):
    df = collisions(
        spark, {KILLED: "2", **factor_fields("Ice", "Ice")}, {KILLED: "1"}, {}
    )
    assert values(factors.factor_fatality_rates(df)) == [("Ice", 1, 2, 2.0, 0.5, 4.0)]


def test_time_profiles_have_null_buckets_and_list_hours_busiest_first(spark):
    sunday_row = {"crash_date": "01/02/2022", "crash_time": "24:00"}
    df = collisions(spark, {}, {}, {}, sunday_row, {"crash_date": "02/30/2021"})
    assert values(temporal.time_profiles(df)) == [
        *[
            ("day_of_week", None, 1, 1),
            ("day_of_week", 1, 1, 2),
            ("day_of_week", 5, 3, 3),
        ],
        *[("hour", None, 2, 2), ("hour", 9, 3, 1)],
        *[("month", None, 1, 1), ("month", 1, 1, 2), ("month", 3, 3, 3)],
        *[("year", None, 1, 1), ("year", 2021, 3, 2), ("year", 2022, 1, 3)],
    ]


def test_weekday_rate_includes_days_without_collisions(spark):
    rates_df = temporal.weekday_hour_rates(
        collisions(spark, {}, {"crash_date": "03/25/2021"})
    )
    assert rates_df.count() == 168
    assert values(rates_df.filter("collisions > 0")) == [(5, 9, False, 2, 0, 0, 4, 0.5)]


def test_spike_requires_full_window_and_more_than_twice_the_baseline(spark):
    def make_january_rows(borough, last_day_count):
        days = [*range(1, 29), *[29] * last_day_count]
        return ({"borough": borough, "crash_date": f"01/{n:02}/2021"} for n in days)

    trend_df = temporal.daily_trend_spikes(
        collisions(spark, *make_january_rows("A", 2), *make_january_rows("B", 3))
    )
    assert values(trend_df.filter("baseline_28 IS NOT NULL OR spike")) == [
        ("A", parse_date("2021-01-29"), 2, 8 / 7, 1.0, False),
        ("B", parse_date("2021-01-29"), 3, 9 / 7, 1.0, True),
    ]


def test_year_over_year_change_is_null_when_prior_year_month_is_empty(spark):
    dates = ["01/05/2020", "01/06/2020", "01/05/2021", "02/05/2021"]
    df = collisions(spark, *({"borough": "A", "crash_date": date} for date in dates))
    assert values(temporal.year_over_year_change(df))[-3:] == [
        ("A", parse_date("2020-12-01"), 0, 2, None, None),
        ("A", parse_date("2021-01-01"), 1, 1, 2, -0.5),
        ("A", parse_date("2021-02-01"), 1, 2, 0, None),
    ]


def test_cube_distinguishes_null_year_from_rolled_up_year(spark):
    cube_df = dashboard_cube(
        collisions(spark, {INJURED: "1"}, {"crash_time": None, KILLED: "x"})
    )
    assert values(cube_df.filter("rolled_up IN (0, 11, 15)")) == [
        (0, "Unknown", None, "Night", "Severe", 1, 0, 0),
        (0, "Unknown", 2021, "Morning", "Moderate", 1, 1, 0),
        (11, None, None, None, None, 1, 0, 0),
        (11, None, 2021, None, None, 1, 1, 0),
        (15, None, None, None, None, 2, 1, 0),
    ]


def test_grid_density_floors_coordinates_and_includes_diagonal_neighbors(spark):
    points = [(-0.001, -0.001), (0.0, 0.001), (0.001, 0.011), (0.0, 0.0), (91.0, 1.0)]
    grid_df = spatial.grid_density(collisions(spark, *(at(*point) for point in points)))
    cells = values(grid_df, "cell_y", "cell_x", "nearby_collisions")
    assert cells == [(-1, -1, 2), (0, 0, 2), (0, 2, 1)]


def test_intersection_ranking_normalizes_only_order_case_and_whitespace(spark):
    pairs = [("A ST", "B"), (" b", "a  st"), ("A STREET", "B"), ("B", "b "), ("B", " ")]
    ranking_df = hotspots.intersection_ranking(
        collisions(spark, *(street_fields(*pair) for pair in pairs))
    )
    assert values(ranking_df, "rank", "street_a", "spellings") == [
        (1, "A ST", 2),
        (2, "A STREET", 1),
    ]


def test_high_injury_streets_stop_when_cumulative_share_is_exactly_half(spark):
    injuries = {"A": "2", "B": "1", "C": "1", "D": "-5"}
    df = collisions(
        spark,
        *(
            {"borough": "N", INJURED: n, **street_fields(s)}
            for s, n in injuries.items()
        ),
    )
    assert values(hotspots.high_injury_streets(df), "street", "running_share") == [
        ("A", 0.5)
    ]


def test_smoothing_ranks_low_volume_intersection_below_consistently_harmful_one(spark):
    def make_rows(name, n_harmful, n_harmless):
        return [{**street_fields(name, "Z"), INJURED: "1"}] * n_harmful + [
            street_fields(name, "Z")
        ] * n_harmless

    df = collisions(
        spark, *make_rows("A", 2, 0), *make_rows("B", 8, 2), *make_rows("C", 0, 8)
    )
    result_df = hotspots.intersection_excess_harm(df, prior_collisions=10)
    assert values(result_df, "rank", "street_a", "harm_rate") == [
        (1, "B", 13 / 20),
        (2, "A", 7 / 12),
    ]


@pytest.mark.parametrize("home", [(34.05, -118.25), (33.25, -41.5)])
def test_swapped_and_partially_missing_coordinates_are_repaired(spark, home):
    intersection = street_fields("ELM ROAD", "OAK LANE")
    edge_cases = [
        at(*home[::-1]),
        {**at(home[0], 0.0), **street_fields("oak lane ", "Elm Road")},
        {**at(0.0, home[1]), **intersection},
        at(0.0, home[1]),
        at(95.0, 10.0),
        at(10.0, 20.0),
    ]
    actual = values(
        repairs.repair_coordinates(
            collisions(spark, *edge_cases, *[at(*home) | intersection] * 10)
        )
    )
    assert actual[:7] == [
        (1, *home, "swapped"),
        (2, *home, "corner"),
        (3, *home, "corner"),
        (4, None, None, "none"),
        (5, None, None, "none"),
        (6, 10.0, 20.0, "reported"),
        (7, *home, "reported"),
    ]


def test_borough_mismatches_ignore_case_whitespace_and_placeholders(spark):
    names = ["South", "North", " NORTH ", "unknown", "0", " ", None, *["NORTH"] * 17]
    df = collisions(spark, *({"zip_code": "00447", "borough": name} for name in names))
    assert values(repairs.borough_mismatches(df)) == [
        (1, "00447", "South", "NORTH", 0.95)
    ]


def test_amended_fields_counts_filled_changed_and_cleared_values(spark):
    borough_by_day = {"01": None, "02": "A", "03": "A", "05": "B", "08": None}
    records = (
        {
            "collision_id": "1",
            "delivered_at": parse_datetime(f"2023-06-{day}"),
            "borough": borough,
        }
        for day, borough in borough_by_day.items()
    )
    assert values(history.amended_fields(feed(spark, *records))) == [
        ("borough", 3, 1, 1, 1, 2.0)
    ]


def test_lookback_window_must_start_before_late_collision_date(spark):
    date_pairs = [
        ("05-11", "05-10"),
        ("05-12", "05-10"),
        ("05-12", "05-07"),
        ("05-12", "05-11"),
    ]
    records = (make_delivered_row(*date_pair) for date_pair in date_pairs)
    assert values(lateness.lookback_tradeoff(feed(spark, *records), (0, 1, 3, 4))) == [
        (0, 2, 2, 0.5),
        (1, 3, 1, 0.75),
        (3, 3, 1, 0.75),
        (4, 4, 0, 1.0),
    ]


def test_seasonal_index_is_ratio_of_daily_rate_to_centered_moving_average(spark):
    # One collision per day for 13 months, except three per day in the middle month.
    months = [
        *((2021, month) for month in range(1, 13)),
        (2022, 1),
        (2021, 7),
        (2021, 7),
    ]
    rows = (
        {"borough": "A", "crash_date": f"{month:02}/01/{year}"}
        for year, month in months
        for _ in range(calendar.monthrange(year, month)[1])
    )
    index_df = temporal.seasonal_index(collisions(spark, *rows))
    assert values(index_df, "month", "years", "seasonal_index") == [
        (7, 1, pytest.approx(3 / (14 / 12))) if month == 7 else (month, 0, None)
        for month in range(1, 13)
    ]


def test_casualty_trend_uses_road_user_counts_and_ignores_negatives(spark):
    df = collisions(
        spark,
        {
            KILLED: "9",
            "number_of_cyclist_killed": "3",
            "number_of_cyclist_injured": "-1",
        },
        {"number_of_pedestrians_killed": "1", "number_of_pedestrians_injured": "2"},
        {"number_of_motorist_killed": "5", "crash_date": None},
    )
    assert values(casualties.road_user_casualty_trend(df)) == [
        (2021, "Unknown", "cyclist", 1, 0, 3, 0.75),
        (2021, "Unknown", "motorist", 0, 0, 0, 0.0),
        (2021, "Unknown", "pedestrian", 1, 2, 1, 0.25),
    ]


def test_factor_share_denominator_includes_mentions_outside_top_k(spark):
    df = collisions(
        spark,
        {"crash_time": "5:59", **factor_fields("Ice", "Ice", "Fog", "Fog", "Sun")},
        {"crash_time": "24:00", **factor_fields("Ice", "", "Unspecified")},
    )
    assert values(factors.top_factors_by_borough_and_time(df, k=1)) == [
        ("Unknown", "Late Night", 1, "Fog", 2, 0.4),
        ("Unknown", "Night", 1, "Ice", 1, 1.0),
    ]


def test_lift_pairs_vehicles_and_factors_by_position(spark):
    vehicle_types = vehicle_fields("Van", "Van", "Bus", "UNKNOWN", "Bus")
    df = collisions(
        spark, vehicle_types | factor_fields("Ice", "Fog", "Fog", "Ice", "Unspecified")
    )
    assert values(vehicles.vehicle_factor_lift(df)) == [
        ("Bus", "Fog", 1, 1.0, pytest.approx(1.5)),
        ("Van", "Fog", 1, 0.5, pytest.approx(0.75)),
        ("Van", "Ice", 1, 0.5, pytest.approx(1.5)),
    ]


def test_collision_counts_once_per_unordered_vehicle_type_pair(spark):
    df = collisions(
        spark,
        {KILLED: "1", **vehicle_fields("Van", "Bus", "Van", "UNKNOWN")},
        {INJURED: "1", KILLED: None, **vehicle_fields("Bus", "Van")},
    )
    assert values(vehicles.vehicle_pair_severity(df)) == [
        ("Bus", "Van", 2, 1, 0, 0.5),
        ("Van", "Van", 1, 1, 0, 1.0),
    ]


def test_itemset_at_exactly_minimum_support_is_frequent(spark):
    harmful_rows = [
        *[factor_fields("Ice") | vehicle_fields("Van", "Van")] * 2,
        vehicle_fields("Bus"),
        {},
    ]
    df = collisions(
        spark, *({INJURED: "1", **row} for row in harmful_rows), vehicle_fields("Bus")
    )
    assert values(vehicles.harmful_combinations(df, one_in=2)) == [
        ("factor=Ice", 1, 2, 0.5),
        ("factor=Ice | vehicle=Van", 2, 2, 0.5),
        ("vehicle=Van", 1, 2, 0.5),
    ]


def test_year_outside_top_k_ends_hotspot_streak(spark):
    streets_by_year = {2016: "A", 2017: "A", 2018: "B", 2019: "BA", 2021: "A"}
    rows = (
        {"crash_date": f"01/01/{year}", **street_fields(street, "Z")}
        for year, streets in streets_by_year.items()
        for street in streets
    )
    assert values(hotspots.persistent_hotspots(collisions(spark, *rows), k=1)) == [
        ("A", "Z", 4, 2016, 2021, 1, 2),
        ("B", "Z", 1, 2018, 2018, 1, 1),
    ]


def test_borough_backfill_breaks_ties_alphabetically_and_ignores_zero_coordinates(
    spark,
):
    cell_rows = ({"borough": name, **at(1.001, 1.001)} for name in ("B", "A", "0"))
    origin_rows = ({"borough": name, **at(0.0, 0.0)} for name in ("C", None))
    assert values(
        spatial.borough_backfill(collisions(spark, *cell_rows, *origin_rows))
    )[2:] == [
        (3, "A", "inferred", 0.5),
        (4, "C", "reported", None),
        (5, "Unknown", "none", None),
    ]


def test_null_audit_skips_other_fields_when_id_is_missing(spark):
    null_datetime = {"crash_date": None, "crash_time": None}
    audit_df = export_audits.null_audit(
        make_export_df(spark, null_datetime, null_datetime | NO_ID, {"crash_date": ""})
    )
    assert values(audit_df, "collision_id", "missing_field") == [
        (None, "collision_id"),
        (1, "crash_date"),
        (1, "crash_time"),
    ]


def test_column_profile_measures_bytes_and_treats_blanks_as_non_null(spark):
    df = make_export_df(
        spark, *({"borough": name} for name in ("éé", "abc", "", " ", None))
    )
    profile_df = export_audits.column_profile(df).filter(
        "column_name IN ('borough', 'zip_code')"
    )
    assert values(profile_df) == [
        ("borough", 1, 2, 4, 4, "", 1),
        ("zip_code", 5, 0, 0, None, None, 0),
    ]


def test_casualty_counts_are_compared_only_when_all_four_are_valid(spark):
    pairs = [("1", "1"), ("3", "1"), ("0", "2"), ("5", "-1"), ("x", "1")]
    df = collisions(
        spark, *({INJURED: a, "number_of_cyclist_injured": b} for a, b in pairs)
    )
    assert values(export_audits.casualty_count_consistency(df)) == [
        (2021, "injured", 2, 1, 1, 1, 4, 8),
        (2021, "killed", 0, 5, 0, 0, 0, 0),
    ]


def test_record_without_id_advances_watermark_and_record_at_watermark_is_late(spark):
    first_batch = [
        make_delivered_row("05-11", "05-10", **NO_ID),
        make_delivered_row("05-11", "02-30"),
    ]
    feed_df = feed(
        spark,
        *first_batch,
        make_delivered_row("05-13", "05-10"),
        make_delivered_row("05-13", "05-11"),
    )
    assert values(lateness.delivery_day_ledger(feed_df)) == [
        (parse_date("2023-05-11"), None, parse_date("2023-05-10"), 2, 1, 1, 0, 0),
        (
            parse_date("2023-05-13"),
            parse_date("2023-05-10"),
            parse_date("2023-05-11"),
            2,
            0,
            1,
            1,
            1,
        ),
    ]


def test_collision_is_missed_only_if_all_its_deliveries_are_late(spark):
    feed_df = feed(
        spark,
        make_delivered_row("05-11", "05-10"),
        make_delivered_row("05-12", "05-08", collision_id="7"),
        make_delivered_row("05-13", "05-10", collision_id="07"),
        make_delivered_row("05-12", "05-09", collision_id="8"),
        make_delivered_row("05-14", "05-11", collision_id="8"),
    )
    missed_df = lateness.missed_collisions(feed_df)
    assert values(missed_df) == [
        (7, 2, parse_date("2023-05-08"), parse_date("2023-05-10"), 3)
    ]


def test_reverted_content_creates_new_version_but_redelivery_does_not(spark):
    feed_df = feed(
        spark, *({"collision_id": "1", INJURED: n} for n in ("1", "1", "01", "1"))
    )
    versions_df = history.version_history(feed_df)
    assert values(
        versions_df, "version_no", "delivery_id", "deliveries", "injured", "valid_to"
    ) == [
        (1, 1, 2, 1, parse_datetime("2023-05-03T00:03")),
        (2, 3, 1, 1, parse_datetime("2023-05-03T00:04")),
        (3, 4, 1, 1, None),
    ]


def test_reconcile_matches_latest_delivery_to_any_export_row_by_value(spark):
    export_df = make_export_df(spark, {}, {}, {}, {"collision_id": 1, "borough": "N"})
    matching = {"crash_date": "2021-03-04", "crash_time": "09:05", INJURED: " 00"}
    feed_df = feed(
        spark,
        matching,
        matching,
        {**matching, "collision_id": "2", "borough": ""},
        matching,
    )
    assert values(history.reconcile(export_df, feed_df)) == [
        (1, 2, 1, "same"),
        (2, 1, 2, "changed"),
        (3, 1, 0, "export_only"),
        (4, 0, 1, "feed_only"),
    ]


def test_schema_drift_counts_key_once_per_record_regardless_of_value(spark):
    body = '[{"borough": null, "borough": "N", "Borough": 1}, {}]'
    drift_df = pulls.schema_drift(
        make_responses_df(spark, (1, 0, body), (1, 10, '[{"cut": "off'))
    )
    assert values(drift_df, "field", "records", "share", "known") == [
        ("Borough", 1, 0.5, False),
        ("borough", 1, 0.5, True),
    ]
