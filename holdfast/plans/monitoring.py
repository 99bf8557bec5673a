"""Weekly monitoring report for the scoring service: volume, payload quality, drift, model performance and alerts."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from holdfast.customers import (
    FEATURES,
    BINARY_FEATURES,
    NON_BINARY_NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
)
from holdfast.functions.numeric import percent
from holdfast.functions.sql import to_column_map, to_aliased_columns, text
from holdfast.functions.time import utc_week_start
from holdfast.operators import alert_rules, drift, evaluation
from holdfast.plans import logs
from holdfast.session import run_concurrently
from holdfast.sources.payloads import parse_logged_payloads
from holdfast.sources.storage import checkpoint_table
from holdfast.sources.workspace import Workspace

WEEK = "week_start"
ALERT_SOURCES = ("api", "prediction", "host")

_VOLUMES = {
    "predictions": "sum(total_predictions)",
    "predicted_churners": "sum(total_churners)",
    "high_risk": "sum(high_risk)",
}
_ALERT_COUNTS = {
    f"{source}_alerts": f"count_if(source = {text(source)})" for source in ALERT_SOURCES
}


def weekly_payloads(predictions: DataFrame) -> DataFrame:
    """Parse the features from logged scoring payloads and add the week start to each row."""
    return parse_logged_payloads(predictions).select(
        *to_aliased_columns(**{WEEK: utc_week_start("ts")}), *FEATURES
    )


def weekly_drift(customers: DataFrame, payloads_df: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) for ``weekly_payloads`` against the customer table."""
    return drift.compute_psi(
        customers,
        payloads_df,
        WEEK,
        NON_BINARY_NUMERIC_FEATURES,
        BINARY_FEATURES + CATEGORICAL_FEATURES,
    )


def weekly_report(
    workspace: Workspace, customers: DataFrame, requests: DataFrame, samples: DataFrame
) -> DataFrame:
    """Write a monitoring report covering every week with logged predictions or fired alerts.

    Volumes are read from the daily rollup. Per-feature drift and fired alerts are also written as separate reports.
    """
    predictions = logs.prediction_log(workspace).read()
    metric_jobs = [
        partial(_weekly_payload_metrics, workspace, customers, predictions),
        partial(_weekly_model_metrics, customers, predictions),
        partial(_weekly_alert_counts, workspace, requests, predictions, samples),
    ]
    volumes_df = (
        logs.daily_metrics(workspace)
        .groupBy(*to_aliased_columns(**{WEEK: "trunc(log_date, 'week')"}))
        .agg(*to_aliased_columns(**_VOLUMES))
    )
    report_df = reduce(
        lambda left, right: left.join(right, WEEK, "full"),
        run_concurrently(workspace.spark, metric_jobs),
        volumes_df,
    )
    count_columns = [*_VOLUMES, "payloads", "cases", *_ALERT_COUNTS]
    return workspace.write_report(
        "weekly_monitoring", report_df.fillna(0, count_columns)
    )


def _weekly_payload_metrics(
    workspace: Workspace, customers: DataFrame, predictions: DataFrame
) -> DataFrame:
    payloads_df = checkpoint_table(weekly_payloads(predictions))
    null_count_expr = " + ".join(f"count_if({feature} IS NULL)" for feature in FEATURES)
    quality_aggs = to_aliased_columns(
        payloads="count(*)",
        missing_value_pct=percent(null_count_expr, f"{len(FEATURES)} * count(*)"),
    )
    max_drift_aggs = to_aliased_columns(
        drift_feature="min_by(feature, struct(-psi, feature))", max_psi="max(psi)"
    )
    drift_df = workspace.write_report(
        "weekly_drift", weekly_drift(customers, payloads_df)
    )
    return (
        payloads_df.groupBy(WEEK)
        .agg(*quality_aggs)
        .join(drift_df.groupBy(WEEK).agg(*max_drift_aggs), WEEK, "left")
    )


def _weekly_model_metrics(customers: DataFrame, predictions: DataFrame) -> DataFrame:
    # Exclude predictions that arrived without a version, since they cannot be attributed to a model.
    labelled_df = evaluation.join_latest_labels(
        predictions.filter("NOT version_assumed"), customers
    )
    weekly_df = labelled_df.withColumns(to_column_map(**{WEEK: utc_week_start("ts")}))
    return evaluation.classification_metrics(weekly_df, [WEEK]).select(
        WEEK, "cases", "roc_auc"
    )


def _weekly_alert_counts(
    workspace: Workspace,
    requests: DataFrame,
    predictions: DataFrame,
    samples: DataFrame,
) -> DataFrame:
    alert_jobs = [
        partial(alert_rules.api_alerts, requests),
        partial(alert_rules.prediction_alerts, predictions),
        partial(alert_rules.host_alerts, samples),
    ]
    alert_dfs = [
        df.withColumns(
            to_column_map(source=text(source), **{WEEK: utc_week_start("fired_at")})
        )
        for source, df in zip(
            ALERT_SOURCES, run_concurrently(workspace.spark, alert_jobs)
        )
    ]
    all_alerts_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), alert_dfs
    )
    return (
        workspace.write_report("fired_alerts", all_alerts_df)
        .groupBy(WEEK)
        .agg(*to_aliased_columns(**_ALERT_COUNTS))
    )
