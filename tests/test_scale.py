"""Test query plan scalability and the code paths used only for large or skewed inputs."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.operators import joins
from holdfast.operators.running import running
from holdfast.queries import (
    evaluation,
    evaluation_sql,
    exploration,
    monitoring,
    monitoring_sql,
    predictions,
    scoring,
    scoring_sql,
)
from tests.support import assert_results_equal, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark, many_partitions, monkeypatch):
    """Simulate large inputs by disabling broadcast joins and lowering the hot key threshold."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(joins, "PROBED_SHARE", 1.0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def skewed(spark):
    """A DataFrame in which 90% of the rows have the same key."""
    return spark.range(0, 20_000, 1, 64).selectExpr(
        "id", "IF(id % 10 = 0, nullif(id % 700, 10), 1) AS key"
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(skewed, as_if_large, how):
    key_counts = (
        skewed.filter("key < 500").groupBy(col("key").cast("int").alias("key")).count()
    )
    joined = joins.salted_join(skewed, key_counts, ["key"], how)
    assert_results_equal(joined, skewed.join(key_counts, "key", how))
    assert (
        largest_task_share(joined)
        < 0.3
        < 0.8
        < largest_task_share(skewed.join(key_counts, "key", how))
    )


def test_running_totals_distribute_hot_key_across_partitions(skewed, as_if_large):
    assert (
        largest_task_share(running(skewed, ["key"], ["id"], sums={"place": "1"})) < 0.2
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (evaluation.roc_pr_curves, evaluation_sql.ROC_PR_CURVES),
        (evaluation.fairness_audit, evaluation_sql.FAIRNESS_AUDIT),
        (monitoring.host_alert_rules, monitoring_sql.HOST_ALERT_RULES),
        (monitoring.prediction_alert_rules, monitoring_sql.PREDICTION_ALERT_RULES),
        (monitoring.alert_episodes, monitoring_sql.ALERT_EPISODES),
        (monitoring.active_alerts_stream, monitoring_sql.ACTIVE_ALERTS_STREAM),
        (monitoring.endpoint_latency, monitoring_sql.ENDPOINT_LATENCY),
        (scoring.score_uploads_to_csv, scoring_sql.SCORE_UPLOADS_TO_CSV),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_large_input_code_paths_match_reference_sql(
    spark, medium_dir, as_if_large, query, statement
):
    assert_results_equal(query(spark, medium_dir), run_sql(medium_dir, statement))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(exploration.churn_rate_pivot(spark, small_dir))
    assert (
        "ReadSchema: struct<geography:string,gender:string,exited:bigint>" in plan
        and "In(exited, [0,1])" in plan
    )
    assert "GreaterThanOrEqual(ts," in plan_of(
        predictions.risk_distribution(spark, small_dir)
    )


def test_limits_apply_before_shuffle(spark, small_dir, plan_of):
    assert "1000, Partial" in plan_of(monitoring.endpoint_latency(spark, small_dir))
    for query in (
        predictions.page_scores,
        predictions.latest_predictions,
        scoring.campaign_targets,
    ):
        assert "TakeOrderedAndProject" in plan_of(query(spark, small_dir))
