"""Queries that evaluate saved models and logged predictions against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.customers import complete, filter_labelled_customers
from holdfast.models.linear import load_model, load_models
from holdfast.operators import evaluation
from holdfast.operators.scoring import audit_expectations
from holdfast.plans.serving import check_models
from holdfast.sources.tables import read_customers, read_table
from holdfast.sources.workspace import Workspace


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.join_latest_labels(
        read_table(spark, data_dir, "prediction_log"), read_customers(spark, data_dir)
    )


def _score_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_model(read_table(spark, data_dir, "model_terms"))
    return model.score(
        complete(filter_labelled_customers(read_customers(spark, data_dir)))
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the model check job and return confusion counts, metrics, score ranges and grades per saved model."""
    models = load_models(read_table(spark, data_dir, "model_terms"))
    return check_models(
        read_customers(spark, data_dir), Workspace.at(spark, root, "check"), models
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged model versions by exact AUC."""
    return evaluation.rank_models_by_auc(
        _load_labelled_predictions(spark, data_dir), "model_version"
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each logged model version."""
    return evaluation.compute_roc_pr_curves(
        _load_labelled_predictions(spark, data_dir), ["model_version"]
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual churn rates in ten score bins for each logged model version."""
    return evaluation.calibration_bins(
        _load_labelled_predictions(spark, data_dir), ["model_version"]
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per logged model version, with each cell's share of its actual class."""
    return evaluation.compute_confusion_matrix(
        _load_labelled_predictions(spark, data_dir), ["model_version"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged customers, false positives and false negatives at each decision threshold."""
    return evaluation.sweep_thresholds(_score_labelled_customers(spark, data_dir))


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production model by gender, country and age group, and flag large accuracy gaps."""
    return evaluation.fairness_by_group(_score_labelled_customers(spark, data_dir))


def expectation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the production model scores analysts' test profiles within the expected risk band."""
    model = load_model(read_table(spark, data_dir, "model_terms"))
    return audit_expectations(read_table(spark, data_dir, "review_profiles"), model)
