"""Test the models against simple baselines on holdout data and against their defining equations."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from kerbline.models import (
    factor_inference,
    forecast,
    injury_risk,
    nowcast,
    queries,
    zip_clusters,
)
from kerbline.models.speeding_odds import speeding_adjusted_odds
from kerbline.schema import (
    FACTOR_COLUMNS,
    PERSONS_INJURED,
    PERSONS_KILLED,
    VEHICLE_COLUMNS,
)
from kerbline.sources.tables import read_collisions_with_id
from tests.helpers import collisions, parse_date, feed, parse_datetime, values

PRIMARY_FACTOR_COLUMN = FACTOR_COLUMNS[0]
HOLDOUT_START_DATE = parse_date("2022-01-01")


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(data_root, request):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def known(spark, folder):
    pdf = read_collisions_with_id(spark, folder).toArrow().to_pandas()
    return pdf[pdf.crash_date.notna()]


def compute_roc_auc(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (~labels).sum()


def test_injury_risk_outperforms_primary_factor_baseline(spark, folder, known):
    pdf = known[known[PERSONS_INJURED].notna()]
    pdf = pdf.assign(
        injured=pdf[PERSONS_INJURED] > 0, factor=pdf[PRIMARY_FACTOR_COLUMN].map(repr)
    )
    train_pdf = pdf[pdf.crash_date < HOLDOUT_START_DATE]
    holdout_pdf = pdf[pdf.crash_date >= HOLDOUT_START_DATE]
    injury_rates = train_pdf.groupby("factor").injured.mean()
    baseline_scores = holdout_pdf.factor.map(injury_rates).fillna(
        train_pdf.injured.mean()
    )

    scored_pdf = queries.injury_risk_model(spark, folder).toArrow().to_pandas()
    assert len(scored_pdf) == len(holdout_pdf)
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.injured.mean(), abs=0.02)
    auc_gain = compute_roc_auc(scored_pdf.injured, scored_pdf.risk) - compute_roc_auc(
        holdout_pdf.injured, baseline_scores
    )
    assert auc_gain >= 0.03


def test_saved_risk_model_scores_unseen_and_missing_values(spark, tmp_path):
    injury_record = {"vehicle_type_code_1": "Cycle", PERSONS_INJURED: "1"}
    train_df = collisions(spark, *[injury_record, {"vehicle_type_code_1": "Van"}] * 20)
    injury_risk.fit(train_df).save(str(tmp_path / "model"))
    vehicle_types = [" cycle", "Van", "Airship", None]
    batch_df = collisions(
        spark, *({"vehicle_type_code_1": t, "crash_time": None} for t in vehicle_types)
    )
    scored_df = injury_risk.score(batch_df, PipelineModel.load(str(tmp_path / "model")))
    cycle_risk, van_risk, *other_risks = (
        risk for _, risk in values(scored_df, "collision_id", "risk")
    )
    assert all(0 < van_risk < risk < cycle_risk < 1 for risk in other_risks)


def test_factor_inference_outperforms_majority_class_baseline(spark, folder, known):
    train_labels = known[known.crash_date < HOLDOUT_START_DATE][
        PRIMARY_FACTOR_COLUMN
    ].dropna()
    train_labels = train_labels[~train_labels.isin(["", "Unspecified"])]
    inferred_pdf = (
        queries.unspecified_factor_inference(spark, folder).toArrow().to_pandas()
    )
    assert len(inferred_pdf) == (known.crash_date >= HOLDOUT_START_DATE).sum()
    assert set(inferred_pdf.likely_factor) <= set(train_labels)
    labelled_pdf = inferred_pdf[inferred_pdf.stated_factor.notna()]
    accuracy = (labelled_pdf.stated_factor == labelled_pdf.likely_factor).mean()
    assert (
        accuracy - (labelled_pdf.stated_factor == train_labels.mode()[0]).mean()
        >= 0.005
    )


@pytest.mark.parametrize(
    ("factor", "expected"), [("Glare", "Glare"), ("Unspecified", None)]
)
def test_factor_inference_handles_one_or_zero_classes(spark, factor, expected):
    train_df = collisions(spark, {PRIMARY_FACTOR_COLUMN: factor})
    unlabelled_df = collisions(spark, {PRIMARY_FACTOR_COLUMN: ""})
    inferred_df = factor_inference.infer_factors(train_df, unlabelled_df)
    assert values(inferred_df, "stated_factor", "likely_factor") == [(None, expected)]


def test_factor_inference_can_predict_rarest_of_many_classes(spark):
    common_records = [
        {PRIMARY_FACTOR_COLUMN: f"Factor {n}", "on_street_name": "ELM ROAD"}
        for n in range(600)
    ] * 4
    tunnel_record = {"on_street_name": "HARBOUR TUNNEL"}
    train_df = collisions(
        spark, *common_records, *[{PRIMARY_FACTOR_COLUMN: "Fumes", **tunnel_record}] * 3
    )
    inferred_df = factor_inference.infer_factors(
        train_df, collisions(spark, tunnel_record)
    )
    assert values(inferred_df, "likely_factor") == ["Fumes"]


def test_report_delayed_beyond_horizon_lowers_completeness(spark):
    delivery_times = (parse_datetime(date) for date in ("2023-05-02", "2023-07-30"))
    result_df = nowcast.reporting_nowcast(
        feed(spark, *({"delivered_at": ts} for ts in delivery_times))
    )
    assert max(values(result_df, "completeness")) == 0.5


def test_odds_ratios_maximise_the_penalised_likelihood(spark, folder, known):
    pdf = known[known.crash_timestamp.notna() & known[PERSONS_KILLED].notna()]
    features = pd.DataFrame(
        {
            "intercept": True,
            "speeding": pdf[list(FACTOR_COLUMNS)].eq("Unsafe Speed").any(axis=1),
            "night": pdf.crash_timestamp.dt.hour.isin([21, 22, 23, 0, 1, 2, 3, 4, 5]),
            "weekend": pdf.crash_timestamp.dt.dayofweek >= 5,
            "pile_up": pdf[list(VEHICLE_COLUMNS)].notna().sum(axis=1) >= 3,
        }
    ).astype(int)
    is_fatal = (pdf[PERSONS_KILLED] > 0).astype(int)

    fitted_pdf = (
        queries.speeding_adjusted_odds(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index("term")
    )
    assert fitted_pdf.collisions.to_dict() == features.sum().to_dict()
    assert fitted_pdf.fatal.to_dict() == (is_fatal @ features).to_dict()
    weights = np.log(fitted_pdf.odds_ratio)
    penalty_gradient = weights.where(weights.index != "intercept", 0)
    gradient = (
        is_fatal - 1 / (1 + np.exp(-features @ weights))
    ) @ features - penalty_gradient
    assert gradient.abs().max() < 1e-6


def test_odds_stay_finite_under_separation_and_require_both_classes(spark):
    fatal_record = {PRIMARY_FACTOR_COLUMN: "Unsafe Speed", PERSONS_KILLED: "1"}
    odds_ratios = values(
        speeding_adjusted_odds(collisions(spark, *[fatal_record, {}] * 50)),
        "odds_ratio",
    )
    assert 0 < min(odds_ratios) and max(odds_ratios) < 1000
    assert speeding_adjusted_odds(
        collisions(spark, {}, {PERSONS_KILLED: "one"})
    ).isEmpty()


def test_forecast_outperforms_seasonal_naive_baseline(spark, folder, known):
    with_borough_pdf = known[known.borough.notna() & (known.borough != "0")]
    daily_counts = with_borough_pdf.groupby(["borough", "crash_date"]).size()
    forecast_rows = values(queries.daily_collision_forecast(spark, folder))
    holdout_start = with_borough_pdf.crash_date.max() - datetime.timedelta(55)
    assert len(forecast_rows) == 56 * with_borough_pdf.borough.nunique()
    model_sse = baseline_sse = 0
    for borough, date, actual, predicted in forecast_rows:
        assert actual == daily_counts.get((borough, date), 0)
        baseline_date = holdout_start + datetime.timedelta(
            (date - holdout_start).days % 7 - 7
        )
        model_sse += (actual - predicted) ** 2
        baseline_sse += (actual - daily_counts.get((borough, baseline_date), 0)) ** 2
    assert model_sse < baseline_sse


def test_forecast_does_not_leak_holdout_data(spark):
    def make_records(borough, *days):
        return [
            {"borough": borough, "crash_date": f"03/{day:02d}/2021"} for day in days
        ]

    history_records = [*make_records("OLD", *range(1, 22)), *make_records("NEW", 28)]
    base_forecast, perturbed_forecast = (
        values(
            forecast.backtest(collisions(spark, *history_records, *extra_records), 7),
            "borough",
            "forecast",
        )
        for extra_records in ([], make_records("OLD", 22, 25, 28) * 30)
    )
    assert base_forecast == perturbed_forecast == [("NEW", 0)] * 7 + [("OLD", 1)] * 7


def test_backtest_covers_every_holdout_day_with_short_history(spark):
    forecast_rows = values(
        forecast.backtest(collisions(spark, {"borough": "NORTH"})), "actual", "forecast"
    )
    assert forecast_rows == [(0, 0)] * 55 + [(1, 0)]


def test_clusters_converge_and_are_no_worse_than_peak_hour_baseline(
    spark, folder, known
):
    pdf = known[
        known.crash_timestamp.notna()
        & known.zip_code.str.fullmatch("[0-9]{5}", na=False)
    ]
    hourly_counts = pd.crosstab(pdf.zip_code, pdf.crash_timestamp.dt.hour)
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 20]
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)

    def compute_squared_distances(clusters):
        return ((profiles - profiles.groupby(clusters).transform("mean")) ** 2).sum(
            axis=1
        )

    result_pdf = queries.zip_time_profile_clusters(spark, folder).toArrow().to_pandas()
    result_pdf = result_pdf.set_index("zip_code").sort_index()
    assert result_pdf.collisions.to_dict() == hourly_counts.sum(axis=1).to_dict()
    assert set(result_pdf.cluster) == {0, 1, 2, 3}
    assert np.allclose(
        result_pdf.distance,
        compute_squared_distances(result_pdf.cluster),
        rtol=0,
        atol=1e-12,
    )
    for _, centroid in profiles.groupby(result_pdf.cluster).mean().iterrows():
        assert (
            result_pdf.distance <= ((profiles - centroid) ** 2).sum(axis=1) + 1e-12
        ).all()
    assert (
        result_pdf.distance.sum()
        <= compute_squared_distances(profiles.idxmax(axis=1) // 6).sum()
    )


@pytest.mark.parametrize(
    ("hours", "clusters"), [([1, 1, 1], 1), ([1, 1, 2], 2), (range(6), 4)]
)
def test_cluster_count_when_zip_codes_peak_in_same_time_block(spark, hours, clusters):
    records = [
        {"zip_code": f"0000{n}", "crash_time": f"{hour}:00"}
        for n, hour in enumerate(hours)
    ]
    result_df = zip_clusters.zip_time_profile_clusters(
        collisions(spark, *records), min_collisions=1
    )
    assert len(set(values(result_df, "cluster"))) == clusters


def test_nowcast_estimates_totals_for_partially_reported_days(spark):
    start = parse_datetime("2023-05-01 08:00")
    delays = [1, 2, 2, 4]
    records = [
        {
            "crash_date": (start + datetime.timedelta(day_offset)).isoformat(),
            "delivered_at": start + datetime.timedelta(day_offset + delay),
        }
        for day_offset in range(20)
        for delay in delays
        if day_offset + delay < 20
    ]
    edge_cases = [
        {"collision_id": "1"},
        {"collision_id": None},
        {"crash_date": "2030-01-01"},
    ]
    nowcast_rows = values(
        nowcast.reporting_nowcast(feed(spark, *records, *edge_cases), horizon_days=5)
    )
    assert nowcast_rows == [
        (parse_date("2023-05-16"), 4, 1.0, 4.0),
        (parse_date("2023-05-17"), 3, 0.75, 4.0),
        (parse_date("2023-05-18"), 3, 0.75, 4.0),
        (parse_date("2023-05-19"), 1, 0.25, 4.0),
        (parse_date("2023-05-20"), 0, 0.0, None),
    ]
