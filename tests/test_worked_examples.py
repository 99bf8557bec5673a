"""Test small examples against hand-calculated results, independent of any reference implementation."""

import math
from datetime import date

import pytest

from holdfast.customers import KEY_COLUMN, LABEL_COLUMN
from holdfast.operators import (
    alerts,
    drift,
    evaluation,
    exploration,
    features,
    hosts,
    traffic,
    trends,
)
from holdfast.operators.frames import create_literal_df
from tests.support import NAN, at, make_customers, frame, collect_sorted_rows


def assert_rows(result, expected: list[tuple]) -> None:
    rows = collect_sorted_rows(result)
    assert len(rows) == len(expected)
    for row, expected_row in zip(rows, expected):
        assert row == tuple(
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected_row
        )


@pytest.fixture
def scored(spark):
    """Three churned and three retained customers. Of the nine pairs, six are concordant and one is tied."""
    rows = [(1, 0.9), (1, 0.6), (1, 0.3), (0, 0.6), (0, 0.5), (0, 0.1)]
    return create_literal_df(
        spark, rows, f"{LABEL_COLUMN} bigint, churn_probability double"
    )


def test_metrics_use_exclusive_threshold_and_give_auc_ties_half_credit(scored):
    metrics = evaluation.classification_metrics(scored).select(
        "tp", "fp", "fn", "tn", "f1_score", "roc_auc"
    )
    assert_rows(metrics, [(2, 1, 1, 2, 2 / 3, 6.5 / 9)])


def test_sweep_thresholds_are_inclusive(scored):
    sweep = evaluation.sweep_thresholds(scored, [50, 60, 70])
    assert_rows(
        sweep, [(50, 4, 2, 2, 1, None), (60, 3, 2, 1, 1, 1), (70, 1, 1, 0, 2, 2)]
    )


def test_calibration_bins_are_closed_on_the_right(scored):
    assert_rows(
        evaluation.calibration_bins(scored, bins=2),
        [(0, 3, 0.3, 1 / 3), (1, 3, 0.7, 2 / 3)],
    )


def test_ratio_and_binned_features(spark):
    customers = make_customers(
        spark, age=[30, 31, 0], tenure=[4, 0, 1], credit_score=[580, 581, 851]
    )
    recipe = features.build_ratio_recipe() | features.build_binning_recipe(
        features.feature_statistics(customers)
    )
    features_df = features.add_features(customers, recipe)
    assert_rows(
        features_df.select(
            KEY_COLUMN,
            "tenure_balance_ratio",
            "tenure_to_age",
            "age_group",
            "credit_score_group",
        ),
        [(0, 200.0, 4 / 30, 0, 0), (1, 1000.0, 0.0, 1, 1), (2, 500.0, None, -1, -1)],
    )


def test_category_shares_and_group_profiles(spark):
    customers = make_customers(
        spark,
        geography=["A", "A", "B", None],
        age=[20, 40, 60, 99],
        exited=[1, 0, 0, 1],
    )
    shares = exploration.category_shares(customers, ["geography"])
    assert_rows(shares, [("geography", "A", 2, 50.0), ("geography", "B", 1, 25.0)])
    profiles = exploration.group_profile(customers, "geography", {"age": "age"})
    assert_rows(profiles, [("A", 2, 1, 50.0, 30.0, 0.5), ("B", 1, 0, 0.0, 60.0, 1.0)])


def test_population_stability_index(spark):
    baseline = make_customers(spark, gender=["Female", "Male"])
    current = make_customers(
        spark, gender=["Female", "Female", "Female", "Male"]
    ).selectExpr("*", "1 AS week")
    # (3/4 - 1/2) ln(3/2) + (1/4 - 1/2) ln(1/2)
    result = drift.compute_psi(baseline, current, "week", ["age"], ["gender"])
    assert_rows(result, [(1, "age", 4, 0.0), (1, "gender", 4, math.log(3) / 4)])


def test_missing_dates_are_zero_filled_and_null_scores_are_counted(spark):
    scores = [(0, 0.8, True), (86_399, None, None), (2 * 86_400, 0.2, False)]
    rows = [
        {"ts": at(second), "churn_probability": p, "churn_prediction": prediction}
        for second, p, prediction in scores
    ]
    daily_df = trends.fill_missing_dates(
        trends.daily_rollup(frame(spark, "prediction_log", rows))
    ).drop("avg_confidence")
    expected_metrics = [(2, 1, 0.5, 0.8), (0, 0, 0.0, 0.0), (1, 0, 0.0, 0.2)]
    assert_rows(
        daily_df,
        [
            (date(2025, 3, day), *metrics)
            for day, metrics in enumerate(expected_metrics, start=1)
        ],
    )


def test_duplicate_request_is_counted_once_in_each_of_five_sliding_windows(spark):
    request = {
        "request_id": 1,
        "ts": at(600),
        "http_method": "POST",
        "endpoint": "/predict",
        "status_code": 503,
    }
    windows = traffic.sliding_error_rates(
        frame(spark, "request_log", [request, request])
    )
    assert_rows(
        windows,
        [(at(start), 1, 1, 1 / 300, 1 / 300, False) for start in range(360, 601, 60)],
    )


def test_breaches_begin_above_90_and_turn_critical_at_95(spark):
    samples = [
        {"host_name": "h", "ts": at(n), "cpu_pct": pct}
        for n, pct in enumerate([90.0, 94.9, 95.0, 91.0, NAN])
    ]
    assert_rows(
        hosts.gauge_breaches(frame(spark, "host_samples", samples)),
        [
            ("h", "cpu", "critical", at(2), 95.0, at(2), 1),
            ("h", "cpu", "warning", at(1), 94.9, at(3), 2),
        ],
    )


def test_open_alert_suppresses_duplicates_until_resolved_with_matching_or_null_severity(
    spark,
):
    calls = [
        ("create", "info"),
        ("create", "info"),
        ("resolve", "error"),
        ("resolve", None),
        ("create", "info"),
    ]
    rows = [
        {
            "call_id": n,
            "ts": at(n),
            "host_name": "h",
            "title": "t",
            "call_type": call_type,
            "severity": severity,
        }
        for n, (call_type, severity) in enumerate(calls)
    ]
    episodes = alerts.build_alert_history(frame(spark, "alert_calls", rows)).select(
        "call_id", "resolved_at", "suppressed"
    )
    assert_rows(episodes, [(0, at(3), 1), (4, None, 0)])
