"""Scoring jobs for customer tables, uploaded files and API requests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from holdfast.customers import (
    FEATURES,
    BINARY_FEATURES,
    SCORING_RULES,
    complete,
    filter_labelled_customers,
)
from holdfast.functions.numeric import matching_names
from holdfast.functions.scores import DECISION_THRESHOLD, customer_ref
from holdfast.functions.sql import to_column_map, to_aliased_columns
from holdfast.models.base import PROBABILITY_COLUMN, ChurnModel, VersionedModel
from holdfast.operators.cleaning import drop_identifiers
from holdfast.operators.evaluation import build_evaluation_report
from holdfast.operators.frames import create_literal_df
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.quality import split_valid
from holdfast.operators.scoring import batch_summaries, predict_churn, score_with_models
from holdfast.plans import logs
from holdfast.session import run_concurrently
from holdfast.sources import payloads
from holdfast.sources.storage import checkpoint_table
from holdfast.sources.stores import DatePartitionedTable, TimeSlots
from holdfast.sources.uploads import skipped_uploads, parse_uploads
from holdfast.sources.workspace import Workspace


def validate_and_publish_customers(
    customers: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Publish customers that pass the scoring rules, and quarantine the rest with their failed fields."""
    valid_df, invalid_df = split_valid(customers, SCORING_RULES)
    return tuple(
        workspace.write_tables(
            valid_customers=valid_df, quarantined_customers=invalid_df
        )
    )


def score_table(
    customers: DataFrame,
    workspace: Workspace,
    model: VersionedModel,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Publish churn predictions for valid customers and quarantine invalid ones."""
    valid_df, invalid_df = split_valid(customers, SCORING_RULES)
    scored_df = predict_churn(valid_df.drop("surname"), model, threshold)
    return workspace.write_tables(
        scored_customers=scored_df, quarantined_customers=invalid_df
    )[0]


def check_models(
    customers: DataFrame, workspace: Workspace, models: Mapping[str, ChurnModel]
) -> DataFrame:
    """Evaluate each model on complete, labelled customer records and publish the evaluation report."""
    if not models:
        raise ValueError("There are no saved models to check")
    scored_df = score_with_models(
        drop_identifiers(complete(filter_labelled_customers(customers))),
        models,
        "model_version",
    )
    # Unlabelled placeholder rows keep every model in the report when the input is empty, without affecting metrics.
    versions_df = create_literal_df(
        workspace.spark, [(version,) for version in models], "model_version string"
    )
    report_df = build_evaluation_report(
        scored_df.unionByName(versions_df, allowMissingColumns=True), ["model_version"]
    )
    return workspace.write_report("model_check", report_df)


def split_valid_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records from fully valid uploads, and the rejected uploads with their rejection reasons."""
    records_df = checkpoint_table(parse_uploads(uploads))
    failure_exprs = {
        rule.column: f"count_if({rule.holds()} IS NOT TRUE) > 0"
        for rule in SCORING_RULES
    }
    rejection_aggs = to_aliased_columns(
        reason="'invalid_records'",
        invalid_records="count(*)",
        first_invalid_line="min(line_no)",
        failed_fields=matching_names(failure_exprs),
    )
    invalid_df = checkpoint_table(
        split_valid(records_df, SCORING_RULES)[1]
        .groupBy("upload_id")
        .agg(*rejection_aggs)
    )
    rejected_df = skipped_uploads(uploads).unionByName(
        invalid_df, allowMissingColumns=True
    )
    return (
        records_df.join(
            broadcast_if_small(invalid_df.select("upload_id")), "upload_id", "left_anti"
        ),
        rejected_df,
    )


def score_uploads(
    uploads: DataFrame,
    workspace: Workspace,
    model: VersionedModel,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Export features and predictions for valid uploads as CSV, quarantine rejected uploads, and return the export."""
    valid_df, rejected_df = split_valid_uploads(uploads)
    yes_no_exprs = {
        feature: f"IF({feature} = 1, 'Yes', 'No')" for feature in BINARY_FEATURES
    }
    export_df = (
        predict_churn(valid_df, model, threshold)
        .withColumns(
            to_column_map(
                **yes_no_exprs, churn_prediction="IF(churn_prediction, 'Churn', 'Stay')"
            )
        )
        .selectExpr(
            "upload_id",
            "line_no",
            f"{customer_ref('line_no')} AS customer_ref",
            *FEATURES,
            PROBABILITY_COLUMN,
            "churn_prediction",
            "risk_level",
            "confidence",
        )
        .sortWithinPartitions("upload_id", "line_no")
    )
    write_jobs = [
        lambda: workspace.write_export("scored_uploads", export_df),
        lambda: workspace.write_table("quarantined_uploads", rejected_df),
    ]
    return run_concurrently(workspace.spark, write_jobs)[0]


def batch_log(workspace: Workspace) -> DatePartitionedTable:
    """Return the batch log table, which has one summary row per scored batch."""
    return DatePartitionedTable(workspace.spark, workspace.path("tables", "batch_log"))


def rejected_requests(workspace: Workspace) -> DatePartitionedTable:
    """Return the quarantine table of rejected requests and their rejection reasons."""
    return DatePartitionedTable(
        workspace.spark, workspace.path("tables", "rejected_requests")
    )


def _log_batches(
    scored_df: DataFrame, workspace: Workspace, slots: TimeSlots | None = None
) -> None:
    batch_predictions_df = scored_df.filter(
        "prediction_type = 'batch'"
    ).withColumnRenamed("request_id", "batch_id")
    batch_log(workspace).append(
        batch_summaries(batch_predictions_df, ["batch_id", "ts"]), ["batch_id"], slots
    )


def log_batch_requests(
    requests: DataFrame,
    workspace: Workspace,
    model: VersionedModel,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Score batch requests, append new summaries to the batch log, and return the log."""
    validated_df = checkpoint_table(
        payloads.validate_requests(
            requests.filter(f"endpoint = '{payloads.BATCH_ENDPOINT}'")
        )
    )
    _log_batches(
        predict_churn(
            payloads.explode_accepted_requests(validated_df), model, threshold
        ),
        workspace,
    )
    return batch_log(workspace).read()


def serve_requests(
    requests: DataFrame,
    workspace: Workspace,
    model: VersionedModel,
    threshold: float = DECISION_THRESHOLD,
) -> None:
    """Validate and score requests, then append new records to the prediction log, batch log and quarantine table.

    The prediction ID is the request ID for single requests and ``<batch id>_<position>`` for batch items.
    """
    validated_df = checkpoint_table(payloads.validate_requests(requests))
    slots = TimeSlots.covering(validated_df)
    scored_df = predict_churn(
        payloads.explode_accepted_requests(validated_df), model, threshold
    )
    log_columns = to_column_map(
        prediction_id="IF(prediction_type = 'batch', concat(request_id, '_', item_no), request_id)",
        batch_id="IF(prediction_type = 'batch', request_id, NULL)",
        customer_data=payloads.PAYLOAD_EXPR,
        created_at="current_timestamp()",
    )
    write_jobs = [
        lambda: logs.log_predictions(
            scored_df.withColumns(log_columns), workspace, slots
        ),
        lambda: _log_batches(scored_df, workspace, slots),
        lambda: rejected_requests(workspace).append(
            payloads.rejected_requests(validated_df), ["request_id"], slots
        ),
    ]
    run_concurrently(workspace.spark, write_jobs)
