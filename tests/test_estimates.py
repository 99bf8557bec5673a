"""Test sketch, estimation and sampling queries against exact results and their documented error bounds."""

import math

import numpy as np
import pyarrow as pa
import pytest

from holdfast.customers import (
    KEY_COLUMN,
    LABEL_COLUMN,
    NUMERIC_FEATURES,
    SOURCE_COLUMNS,
)
from holdfast.queries import cleaning, exploration, monitoring, quality
from holdfast.queries.features_sql import INTERACTION_POWER_FEATURES
from holdfast.queries.shared_sql import CUSTOMERS, LABELLED_CUSTOMERS
from tests.support import assert_results_equal, run_sql, to_pandas


def _digamma(x: np.ndarray) -> np.ndarray:
    return (
        np.concatenate([[0], np.cumsum(1 / np.arange(1, np.max(x)))])[np.asarray(x) - 1]
        - np.euler_gamma
    )


def knn_mutual_information(values: np.ndarray, labels: np.ndarray) -> float:
    """Estimate mutual information using k-nearest neighbours with k=3 (Ross, 2014)."""
    values = values.astype(np.longdouble) / values.std() + 1e-9 * np.random.default_rng(
        0
    ).normal(size=len(values))
    sorted_values = np.sort(values)
    neighbour_counts = []
    for label in (0, 1):
        class_values = np.sort(values[labels == label])
        padded = np.pad(class_values, 3, constant_values=(-np.inf, np.inf))
        neighbours = np.stack(
            [padded[shift : shift + len(class_values)] for shift in (0, 1, 2, 4, 5, 6)],
            axis=1,
        )
        radius = np.sort(abs(neighbours - class_values[:, None]), axis=1)[:, 2]
        kth_neighbour = neighbours[
            np.arange(len(class_values)),
            (abs(neighbours - class_values[:, None]) == radius[:, None]).argmax(axis=1),
        ]
        low = np.minimum(kth_neighbour, 2 * class_values - kth_neighbour)
        high = np.maximum(kth_neighbour, 2 * class_values - kth_neighbour)
        neighbour_counts.append(
            np.maximum(
                sorted_values.searchsorted(high)
                - sorted_values.searchsorted(low, side="right"),
                1,
            )
        )
    mean_digamma_sum = (
        _digamma(np.bincount(labels)[labels]).mean()
        + _digamma(np.concatenate(neighbour_counts)).mean()
    )
    return max(0.0, _digamma(len(values)) + _digamma(3) - mean_digamma_sum)


def assert_mi_close_to_knn_estimate(result_pdf, data_dir: str) -> None:
    query = f"FROM {LABELLED_CUSTOMERS} JOIN ({INTERACTION_POWER_FEATURES}) USING ({KEY_COLUMN}) ORDER BY {KEY_COLUMN}"
    features_pdf = (
        run_sql(data_dir, query).to_pandas().dropna(subset=list(NUMERIC_FEATURES))
    )
    for row in result_pdf.itertuples():
        expected = knn_mutual_information(
            features_pdf[row.feature].to_numpy(float),
            features_pdf[LABEL_COLUMN].to_numpy(),
        )
        assert row.mi_nats == pytest.approx(
            expected, abs=0.005 + 2 / math.sqrt(len(features_pdf))
        )


def test_density_curves_are_close_to_exact_kde(spark, odd_dir):
    customers_pdf = run_sql(odd_dir, f"FROM {CUSTOMERS}").to_pandas()
    cohorts = {
        "all": customers_pdf,
        "retained": customers_pdf[customers_pdf[LABEL_COLUMN] == 0],
        "churned": customers_pdf[customers_pdf[LABEL_COLUMN] == 1],
    }
    result_pdf = to_pandas(exploration.density_curves(spark, odd_dir), "point_no")
    assert len(result_pdf) == 5 * 3 * 200
    for (column, cohort), curve in result_pdf.groupby(["column_name", "cohort"]):
        values = cohorts[cohort][column].dropna().to_numpy()
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        np.testing.assert_allclose(curve.grid_value, grid, atol=1e-9)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(
            curve.density, kernels.mean(axis=1), atol=0.001 * kernels.mean(axis=1).max()
        )


def test_approximate_profile_is_within_error_bounds(spark, medium_dir):
    customers_pdf = run_sql(medium_dir, f"FROM {CUSTOMERS}").to_pandas()
    for row in quality.profile_approximate(spark, medium_dir).collect():
        values = np.sort(customers_pdf[row.column_name].dropna())
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.distinct_values == pytest.approx(len(set(values)), rel=0.05, abs=1)
        for q, estimate in zip((0.25, 0.5, 0.75), (row.q25, row.median_value, row.q75)):
            min_rank = math.floor((q - 0.001) * len(values)) - 2
            max_rank = math.ceil((q + 0.001) * len(values))
            assert values[min_rank] <= estimate <= values[max_rank]


def test_column_profile_counts_are_exact(spark, odd_dir):
    customers_pdf = run_sql(odd_dir, "FROM bank_customers").to_pandas()
    profile_rows = quality.profile_columns(spark, odd_dir).collect()
    assert {row.column_name for row in profile_rows} == set(SOURCE_COLUMNS)
    for row in profile_rows:
        values = customers_pdf[row.column_name]
        assert (row.total_rows, row.null_count) == (
            len(customers_pdf),
            values.isna().sum(),
        )
        assert row.distinct_values == values.nunique()
        examples = set(
            row.examples if row.data_type == "string" else map(float, row.examples)
        )
        assert len(examples) == min(3, row.distinct_values) and examples <= set(values)


def test_p95_latency_is_within_rank_error_bounds(spark, odd_dir):
    windows = run_sql(
        odd_dir,
        """SELECT epoch_us(ts) // 300000000 AS number, list(duration_ms ORDER BY duration_ms) AS durations
        FROM (SELECT DISTINCT * FROM request_log)
        WHERE http_method = 'POST' AND endpoint IN ('/predict', '/predict/batch') AND isfinite(duration_ms)
        GROUP BY 1 ORDER BY 1""",
    ).to_pylist()
    result_pdf = to_pandas(
        monitoring.latency_p95_stream(spark, odd_dir), "window_start"
    )
    for row, window in zip(result_pdf.itertuples(), windows, strict=True):
        durations = window["durations"]
        count = row.requests
        assert (row.window_start.timestamp(), count) == (
            window["number"] * 300,
            len(durations),
        )
        assert (
            durations[max(math.floor(0.94 * count), 1) - 1]
            <= row.p95_ms
            <= durations[math.ceil(0.96 * count) - 1]
        )
        assert row.severity == (
            "critical"
            if row.p95_ms > 5000
            else "warning" if row.p95_ms > 2000 else "ok"
        )


def test_sample_has_exact_size_and_is_uniform(spark, medium_dir):
    sample_df = exploration.sample_customers(spark, medium_dir)
    customers_pdf = run_sql(medium_dir, f"FROM {CUSTOMERS}").to_pandas()
    sample_pdf = to_pandas(sample_df, KEY_COLUMN)
    assert sample_pdf[KEY_COLUMN].nunique() == 1000
    expected_sql = f"SELECT {', '.join(sample_df.columns)} FROM {CUSTOMERS} WHERE {KEY_COLUMN} IN {sample_pdf[KEY_COLUMN].tolist()}"
    assert_results_equal(sample_df, run_sql(medium_dir, expected_sql))
    assert (sample_pdf[LABEL_COLUMN] == 1).mean() == pytest.approx(
        (customers_pdf[LABEL_COLUMN] == 1).mean(), abs=0.06
    )
    np.testing.assert_allclose(
        np.histogram(
            sample_pdf[KEY_COLUMN],
            customers_pdf[KEY_COLUMN].quantile([0, 0.25, 0.5, 0.75, 1]),
        )[0],
        250,
        atol=60,
    )


def test_tokens_depend_on_customer_id_and_salt(spark, odd_dir):
    ids = (
        run_sql(odd_dir, "FROM bank_customers ORDER BY record_id")
        .to_pandas()
        .customer_id
    )
    # Both salts are dummy test values.
    salts = ("pepper", "thyme")
    first_pdf, second_pdf = (
        to_pandas(cleaning.pseudonymize_customers(spark, odd_dir, salt), KEY_COLUMN)
        for salt in salts
    )
    tokens = first_pdf.customer_token
    assert not {"row_no", "customer_id", "surname"} & set(first_pdf.columns)
    assert tokens.factorize()[0].tolist() == ids.factorize()[0].tolist()
    assert set(tokens.dropna()).isdisjoint(second_pdf.customer_token)


def test_salt_is_required_and_not_exposed_in_query_plans(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.delenv(cleaning.SALT_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="A salt is required"):
        cleaning.pseudonymize_customers(spark, odd_dir)

    # The salt is a dummy test value.
    monkeypatch.setenv(cleaning.SALT_ENV_VAR, "rosemary")
    tokens_df = cleaning.pseudonymize_customers(spark, odd_dir).where(
        "customer_token > '8'"
    )
    assert tokens_df.collect()
    for mode in ("extended", "formatted"):
        tokens_df.explain(mode)
    plans = capsys.readouterr().out
    assert "sha2" in plans and "rosemary" not in plans
