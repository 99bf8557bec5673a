"""Test distributed quantiles, running totals, lookups and splits against single-node reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, lit

from holdfast.customers import KEY_COLUMN, LABEL_COLUMN, CATEGORICAL_FEATURES
from holdfast.operators import joins, summary
from holdfast.operators.frames import collect_at_most, top_n_per_group
from holdfast.operators.lookup import MAX_INLINE_KEYS
from holdfast.operators.preprocessing import fit_preprocessor
from holdfast.operators.running import running
from holdfast.operators.sampling import sample_rows, stratified_split
from tests.support import (
    INF,
    NAN,
    assert_results_equal,
    make_customers,
    collect_sorted_rows,
    to_pandas,
)

QUANTILES = (0, 0.01, 0.25, 1 / 3, 0.5, 0.6, 0.999, 1)


@pytest.mark.parametrize("cells_per_scan", [summary.CELLS_PER_SCAN, 256])
def test_quantiles_are_exact_on_edge_case_distributions(
    spark, monkeypatch, cells_per_scan
):
    monkeypatch.setattr(summary, "CELLS_PER_SCAN", cells_per_scan)
    rng = np.random.default_rng(1)
    columns = {
        "signed": rng.normal(size=3001),
        "crowded": 4.2e9 + rng.random(3001) * 1e-3,
        "hot": np.where(rng.random(3001) < 0.4, 0.0, rng.lognormal(10, 2, 3001)),
        "vast": rng.choice([-1, 1], 3001) * 10.0 ** rng.uniform(-300, 100, 3001),
        "gappy": rng.choice([NAN, INF, -INF, -0.0, 0.0, 1.0, 2.5], 3001),
    }
    summaries = summary.summarize(
        spark.createDataFrame(pa.table(columns)), list(columns), QUANTILES
    )
    for name, values in columns.items():
        finite, stats = values[np.isfinite(values)], summaries[name]
        assert (stats.count, stats.missing) == (len(finite), len(values) - len(finite))
        assert all(
            value == np.sort(finite)[rank]
            for rank, value in stats.value_at_rank.items()
        )
        np.testing.assert_allclose(
            [stats.quantile(q) for q in QUANTILES],
            np.quantile(finite, QUANTILES),
            rtol=1e-9,
        )
        np.testing.assert_allclose(
            [stats.mean, stats.sample_std],
            [finite.mean(), finite.std(ddof=1)],
            rtol=1e-3,
        )


@pytest.mark.parametrize("quantiles", [(), QUANTILES])
def test_summarize_computes_skewness(spark, quantiles):
    samples = np.random.default_rng(2).exponential(size=3001)
    columns = {
        "right": samples,
        "left": -(samples**2),
        "crowded": 1e6 + samples,
        "minute": np.where(samples < 1, 1e-70, 1) * samples,
    }
    df = spark.createDataFrame(pa.table(columns)).withColumn("constant", lit(0.1))
    summaries = summary.summarize(df, df.columns, quantiles, skewness=True)
    for name, values in columns.items():
        assert summaries[name].skewness == pytest.approx(
            (((values - values.mean()) / values.std()) ** 3).mean()
        )
    assert summaries["constant"].skewness is None


def test_summarize_handles_constant_and_empty_columns(spark):
    df = spark.range(1000).selectExpr("0.1D AS constant", "double(NULL) AS absent")
    summaries = summary.summarize(df, df.columns, [0.5])
    assert (
        summaries["constant"].mean,
        summaries["constant"].population_std,
        summaries["constant"].median,
    ) == (0.1, 0, 0.1)
    assert (
        summaries["absent"].missing,
        summaries["absent"].median,
        summaries["absent"].sample_std,
    ) == (1000, None, None)
    assert (
        summary.summarize(df.limit(0), ["constant"], [0.5])["constant"]
        == summary.Summary()
    )


def test_running_totals_carry_across_range_partitions(spark, many_partitions):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "key": rng.choice(["hot"] * 6 + ["a", "b", None], 900),
            "step": rng.permutation(900),
        }
    )
    pdf["amount"] = rng.integers(-50, 50, 900)
    df = spark.createDataFrame(pa.table(pdf))
    sparse_step_expr = "IF(amount > 45, step, NULL)"
    window = "OVER (PARTITION BY key ORDER BY step DESC)"
    result_df = running(
        df,
        ["key"],
        [desc("step")],
        sums={"total": "amount"},
        minima={"low": sparse_step_expr},
    )
    assert_results_equal(
        result_df,
        df.selectExpr(
            "*",
            f"sum(amount) {window} AS total",
            f"min({sparse_step_expr}) {window} AS low",
        ),
    )


def test_top_n_per_group_matches_row_number_window(spark):
    df = spark.range(5000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 7) AS key", "id * 37 % 101 AS score"
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY key ORDER BY score DESC, id) AS place"
    )
    expected_df = df.selectExpr("*", row_number_expr).where("place <= 3").drop("place")
    assert_results_equal(
        top_n_per_group(df, ["key"], [desc("score"), "id"], 3), expected_df
    )


def test_collect_at_most_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")


@pytest.fixture
def many_countries(spark):
    rng = np.random.default_rng(3)
    names = [f"land {n}" for n in range(3 * MAX_INLINE_KEYS)]
    geography = rng.choice([*names, *["France"] * 200, *[None] * 20], 2500).tolist()
    scores = [
        None if rng.random() < 0.3 else int(rng.integers(300, 850)) for _ in geography
    ]
    return make_customers(spark, geography=geography, credit_score=scores)


def test_encodes_categories_above_inline_key_limit(many_countries, many_partitions):
    preprocessor = fit_preprocessor(many_countries, [], CATEGORICAL_FEATURES)
    encoded_pdf = to_pandas(
        preprocessor.encode(preprocessor.fill(many_countries)), KEY_COLUMN
    )
    assert (
        encoded_pdf.geography_code.tolist()
        == pd.Categorical(encoded_pdf.geography).codes.tolist()
    )


def test_one_hot_vector_format_is_independent_of_cardinality(spark, many_countries):
    low_cardinality_df = make_customers(spark, geography=["Spain", "France", "Germany"])
    for df in (low_cardinality_df, many_countries.dropna(subset="geography")):
        encoded_pdf = to_pandas(
            fit_preprocessor(df, [], CATEGORICAL_FEATURES).one_hot(df), KEY_COLUMN
        )
        size, codes = (
            encoded_pdf.geography.nunique() - 1,
            pd.Categorical(encoded_pdf.geography).codes,
        )
        vectors = [
            (vector["size"], vector["indices"].tolist())
            for vector in encoded_pdf.geography_one_hot
        ]
        assert vectors == [(size, [code - 1] if code else []) for code in codes]


def test_skips_broadcast_when_text_exceeds_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", 1000)
    short_text_df, long_text_df = (
        spark.range(3).selectExpr(f"repeat('x', {length}) AS client_id")
        for length in (10, 500)
    )
    assert (
        joins.broadcast_if_small(short_text_df) is not short_text_df
        and joins.broadcast_if_small(long_text_df) is long_text_df
    )


@pytest.mark.parametrize(("stayers", "churners"), [(1, 2), (13, 7), (4003, 998)])
def test_splits_have_exact_sizes(spark, stayers, churners):
    df = spark.range(stayers + churners).selectExpr(
        f"id AS {KEY_COLUMN}", f"bigint(id < {churners}) AS {LABEL_COLUMN}"
    )
    split_pdf = to_pandas(
        stratified_split(df, [KEY_COLUMN], LABEL_COLUMN, folds=(3, 5)), KEY_COLUMN
    )
    for _, stratum in split_pdf.groupby(LABEL_COLUMN):
        assert stratum.is_test.sum() == round(len(stratum) / 5)
        for num_folds in (3, 5):
            folds = stratum[f"fold_of_{num_folds}"]
            assert folds.isna().equals(stratum.is_test)
            assert (
                np.ptp(np.bincount(folds.dropna().astype(int), minlength=num_folds))
                <= 1
            )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(3000).selectExpr(
        f"id AS {KEY_COLUMN}", f"id % 2 AS {LABEL_COLUMN}"
    )
    shuffled_df = df.repartition(7).sortWithinPartitions(desc(KEY_COLUMN))
    assert_results_equal(
        stratified_split(df, [KEY_COLUMN], LABEL_COLUMN),
        stratified_split(shuffled_df, [KEY_COLUMN], LABEL_COLUMN),
    )
    assert_results_equal(
        sample_rows(df, [KEY_COLUMN], 50), sample_rows(shuffled_df, [KEY_COLUMN], 50)
    )
    assert collect_sorted_rows(
        sample_rows(df, [KEY_COLUMN], 50)
    ) != collect_sorted_rows(sample_rows(df, [KEY_COLUMN], 50, seed=7))
