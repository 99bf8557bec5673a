"""Test that the fairness audit computes exact per-group metrics with a single score sort for all attributes."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from holdfast.operators import evaluation
from holdfast.operators.frames import melt
from holdfast.operators.running import running
from tests.support import collect_sorted_rows

ATTRIBUTES = ["gender", "geography", "age_group"]
GROUP_COLUMNS = ["attribute", "group_name"]


@pytest.fixture
def scored(spark):
    """Synthetic predictions with duplicates, null groups, a single-class group, score skew and NaN or null scores."""
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "get(array('Female', 'Male'), int(id % 3)) AS gender",
        "IF(id = 6, 'Lone', get(array('France', 'Spain', ''), pmod(hash(id), 4))) AS geography",
        "nullif(id % 110, 7) AS age",
        "int(pmod(hash(id, 1), 4000) < id) AS exited",
        """CASE
            WHEN id % 5 = 0 THEN 0.25D
            WHEN id % 31 < 5 THEN get(array(0D, 0.5D, 1D, double('nan')), int(id % 31))
            ELSE floor(id / 4) / 750D
        END AS churn_probability""",
    )
    return df.union(df.filter("age < 20"))


@pytest.mark.parametrize("rows_per_band", [100, 100_000])
def test_banded_metrics_match_row_level_metrics(
    scored, many_partitions, monkeypatch, rows_per_band
):
    monkeypatch.setattr(evaluation, "ROWS_PER_BAND", rows_per_band)
    with_age_group = scored.withColumn("age_group", expr(evaluation.FAIRNESS_AGE_GROUP))
    melted_df = melt(
        with_age_group,
        ATTRIBUTES,
        ["exited", "churn_probability"],
        "string",
        *GROUP_COLUMNS,
    ).dropna(subset="group_name")
    common_columns = [
        *GROUP_COLUMNS,
        "accuracy",
        "precision_score",
        "recall_score",
        "roc_auc",
    ]
    expected = (
        evaluation.classification_metrics(melted_df, GROUP_COLUMNS)
        .fillna(0)
        .select(*common_columns, "cases")
    )
    assert collect_sorted_rows(
        evaluation.fairness_by_group(scored).select(*common_columns, "customers")
    ) == collect_sorted_rows(expected)


def test_empty_input_returns_no_groups(scored):
    assert evaluation.fairness_by_group(scored.filter("age < 0")).isEmpty()


def test_rows_with_null_scores_are_included(scored, monkeypatch):
    monkeypatch.setattr(evaluation, "ROWS_PER_BAND", 10)
    audit = evaluation.fairness_by_group(
        scored.withColumn("churn_probability", expr("double(NULL)"))
    )
    assert (
        collect_sorted_rows(
            audit.filter("attribute = 'gender'").select("prediction_rate", "roc_auc")
        )
        == [(0.0, 0.5)] * 2
    )


def test_band_partitions_stay_small_with_skewed_scores(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "ROWS_PER_BAND", 500)
    skewed_df = spark.range(8000).selectExpr(
        "id % 2 AS exited", "IF(id % 3 = 0, 0D, id * 1E-15) AS churn_probability"
    )
    partition_counts = (
        evaluation.count_labels_by_score_band(skewed_df, [])
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts.collect()) <= 650


def test_no_shuffle_between_attribute_explode_and_window(scored, monkeypatch, capsys):
    captured_dfs = []

    def running_spy(counts, *args, **kwargs):
        captured_dfs.append(counts)
        return running(counts, *args, **kwargs)

    monkeypatch.setattr(evaluation, "running", running_spy)
    group_count = evaluation.fairness_by_group(scored).count()
    # Each group has at most one row per band: below the threshold, above it, NaN and null.
    assert captured_dfs[0].count() <= 4 * group_count

    captured_dfs[0].explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan[plan.index("Window") : plan.index("Generate")]
