"""Test Shapley values against exact enumeration of all feature coalitions and background rows."""

import math

import numpy as np
import pandas as pd
import pytest

from holdfast.customers import FEATURES, KEY_COLUMN, complete
from holdfast.models.linear import load_model
from holdfast.queries import explanation
from holdfast.queries.evaluation_sql import FAIRNESS_AUDIT
from holdfast.queries.shared_sql import (
    COMPLETE_CUSTOMERS,
    IS_COMPLETE,
    TERM_VALUE,
    nullify_non_finite,
)
from holdfast.sources.tables import read_table
from tests.support import run_sql, to_pandas


def read_term_values(
    data_dir: str, table: str, key_column: str, value_expr: str
) -> pd.DataFrame:
    statement = f"SELECT {key_column}, feature, {value_expr} AS x FROM {table} c, model_terms t WHERE model_version = '2.0.0'"
    return (
        run_sql(data_dir, statement)
        .to_pandas()
        .pivot(index=key_column, columns="feature", values="x")
    )


def exact_shap_values(data_dir: str, table: str, key_column: str) -> pd.DataFrame:
    log_odds_expr = f"weight * ({TERM_VALUE} - center) / spread"
    terms = read_term_values(data_dir, table, key_column, log_odds_expr)
    background = read_term_values(
        data_dir, "explainer_background", "background_id", log_odds_expr
    )[list(FEATURES)].to_numpy()
    instances = terms[list(FEATURES)].to_numpy()
    phi = np.zeros((len(terms), 10))
    for bitmask in range(1 << 10):
        coalition = np.array([bool(bitmask >> i & 1) for i in range(10)])
        log_odds = (
            terms.intercept.iloc[0]
            + instances[:, coalition].sum(axis=1)[:, None]
            + background[:, ~coalition].sum(axis=1)
        )
        coalition_value = (1 / (1 + np.exp(-log_odds))).mean(axis=1)
        for i in range(10):
            subset_size = int(coalition.sum() - coalition[i])
            weight = (
                math.factorial(subset_size)
                * math.factorial(9 - subset_size)
                / math.factorial(10)
            )
            phi[:, i] += (
                weight * coalition_value if coalition[i] else -weight * coalition_value
            )
    return pd.DataFrame(phi, terms.index, FEATURES)


class BlackBoxModel:
    """A model that exposes only its scoring function."""

    def __init__(self, score):
        self.score = score


@pytest.fixture(scope="module")
def exact(odd_dir):
    return exact_shap_values(odd_dir, COMPLETE_CUSTOMERS, KEY_COLUMN)


@pytest.fixture
def production(spark, odd_dir):
    return load_model(read_table(spark, odd_dir, "model_terms")), read_table(
        spark, odd_dir, "explainer_background"
    )


def test_logistic_shap_values_are_exact_and_additive(spark, odd_dir, exact):
    result = to_pandas(explanation.shapley_values(spark, odd_dir), KEY_COLUMN)
    phi = result.pivot(index=KEY_COLUMN, columns="feature", values="phi")
    np.testing.assert_allclose(phi[list(FEATURES)], exact, atol=0.0005)
    totals = result.groupby(KEY_COLUMN).agg(
        {"phi": "sum", "base_value": "first", "churn_probability": "first"}
    )
    np.testing.assert_allclose(
        totals.phi + totals.base_value, totals.churn_probability, atol=1e-9
    )


def test_dependence_pairs_top_feature_values_with_shap_values(spark, odd_dir, exact):
    result = to_pandas(explanation.attribution_dependence(spark, odd_dir), KEY_COLUMN)
    values = read_term_values(odd_dir, COMPLETE_CUSTOMERS, KEY_COLUMN, TERM_VALUE)
    top_features = exact.abs().mean().nlargest(4).index
    for (_, rows), feature in zip(
        result.groupby("importance_rank"), top_features, strict=True
    ):
        assert set(rows.feature) == {feature}
        np.testing.assert_array_equal(rows.feature_value, values[feature])
        np.testing.assert_allclose(rows.phi, exact[feature], atol=0.0005)


def test_waterfalls_accumulate_from_base_value_to_prediction(spark, odd_dir):
    expected = exact_shap_values(
        odd_dir,
        f"(FROM {nullify_non_finite('review_profiles')} WHERE {IS_COMPLETE})",
        "profile_id",
    )
    result = to_pandas(
        explanation.local_reasons(spark, odd_dir), "profile_id", "reason_rank"
    )
    assert set(result.profile_id) == set(expected.index)
    for profile_id, steps in result.groupby("profile_id"):
        assert (
            steps.reason_rank.tolist() == list(range(1, 11))
            and steps.phi.abs().is_monotonic_decreasing
        )
        np.testing.assert_allclose(
            steps.phi, expected.loc[profile_id, steps.feature], atol=0.0005
        )
        np.testing.assert_allclose(
            steps.running_total, steps.base_value + steps.phi.cumsum(), atol=1e-12
        )
        assert steps.running_total.iloc[-1] == pytest.approx(
            steps.churn_probability.iloc[-1], abs=1e-9
        )


def test_load_model_raises_for_unknown_version(spark, odd_dir):
    with pytest.raises(ValueError, match="No saved model has version 9.9.9"):
        load_model(read_table(spark, odd_dir, "model_terms"), "9.9.9")
