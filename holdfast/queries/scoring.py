"""Queries that score customers, uploads and requests with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.customers import KEY_COLUMN, SCORING_RULES
from holdfast.functions.scores import DECISION_THRESHOLD
from holdfast.models.linear import PRODUCTION_VERSION, LinearModel, load_model
from holdfast.operators.listings import plan_campaign
from holdfast.operators.quality import split_valid
from holdfast.operators.scoring import batch_summaries, predict_churn
from holdfast.plans import logs, serving
from holdfast.sources.tables import read_customers, read_table, stream_table
from holdfast.sources.workspace import Workspace
from holdfast.streaming.serving import scoring_service

_PREDICTION_COLUMNS = (
    "churn_probability",
    "churn_prediction",
    "risk_level",
    "confidence",
)


def _load_model(
    spark: SparkSession, data_dir: str, version: str = PRODUCTION_VERSION
) -> LinearModel:
    return load_model(read_table(spark, data_dir, "model_terms"), version)


def score_customers(
    spark: SparkSession,
    data_dir: str,
    version: str = PRODUCTION_VERSION,
    threshold: float = DECISION_THRESHOLD,
    root: str | None = None,
) -> DataFrame:
    """Run batch scoring and return a churn prediction and risk level for each valid customer."""
    model = _load_model(spark, data_dir, version)
    workspace = Workspace.at(spark, root, "score")
    scored = serving.score_table(
        read_customers(spark, data_dir), workspace, model, threshold
    )
    return scored.select(
        KEY_COLUMN, *_PREDICTION_COLUMNS, "threshold_used", "model_version"
    )


def score_uploads_to_csv(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score the customers in valid uploads, export them to CSV and return the exported rows."""
    uploads = read_table(spark, data_dir, "score_uploads")
    return serving.score_uploads(
        uploads, Workspace.at(spark, root, "uploads"), _load_model(spark, data_dir)
    )


def upload_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, predicted churn and risk levels of each valid upload."""
    valid_records, _ = serving.split_valid_uploads(
        read_table(spark, data_dir, "score_uploads")
    )
    return batch_summaries(
        predict_churn(valid_records, _load_model(spark, data_dir)), ["upload_id"]
    )


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    version: str = PRODUCTION_VERSION,
    threshold: float = DECISION_THRESHOLD,
    root: str | None = None,
) -> DataFrame:
    """Run the streaming scoring job over all available requests and return their logged predictions."""
    requests = stream_table(spark, data_dir, "score_requests")
    model = _load_model(spark, data_dir, version)
    prediction_log = scoring_service(
        requests, Workspace.at(spark, root, "serve"), model, threshold
    ).catch_up()
    served_predictions = prediction_log.filter("request_id IS NOT NULL")
    return served_predictions.select(
        "request_id",
        "item_no",
        "ts",
        "prediction_type",
        *_PREDICTION_COLUMNS,
        "model_version"
    )


def score_and_roll_up_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load historical predictions, score the request stream into the same log and return the daily rollup."""
    workspace = Workspace.at(spark, root, "service")
    logs.load_predictions(
        read_table(spark, data_dir, "prediction_log"), workspace, load_id=1
    )
    scoring_service(
        stream_table(spark, data_dir, "score_requests"),
        workspace,
        _load_model(spark, data_dir),
    ).catch_up()
    return logs.daily_metrics(workspace).drop("last_load")


def log_scored_batches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score the stored batch requests and return the batch log."""
    requests = read_table(spark, data_dir, "score_requests")
    workspace = Workspace.at(spark, root, "batches")
    return serving.log_batch_requests(
        requests, workspace, _load_model(spark, data_dir)
    ).drop("log_date")


def campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 500 highest-risk customers and backtest the net value of a retention campaign targeting them."""
    valid_customers, _ = split_valid(read_customers(spark, data_dir), SCORING_RULES)
    return plan_campaign(_load_model(spark, data_dir).score(valid_customers))
