"""Queries that ingest and validate customer export files and scoring uploads."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.customers import LABEL_COLUMN
from holdfast.functions.sql import to_aliased_columns
from holdfast.operators.deliveries import compute_daily_missing_rates
from holdfast.plans import preparation, workflows
from holdfast.sources.exports import RECORD_KEYS, Exports, exports_from_table
from holdfast.sources.tables import read_table, get_table_path
from holdfast.sources.uploads import skipped_uploads, parse_uploads
from holdfast.sources.workspace import Workspace


def _read_exports(spark: SparkSession, data_dir: str) -> Exports:
    return exports_from_table(read_table(spark, data_dir, "customer_files"))


def read_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of the export files into a typed record, regardless of file encoding and layout."""
    return _read_exports(spark, data_dir).records().drop("received_at")


def load_customer_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the load job and return validation results per export file. Only accepted files are published."""
    validation_results = preparation.load_exports(
        _read_exports(spark, data_dir), Workspace.at(spark, root, "load")
    ).rows
    column_counts = {
        f"{issue_type}_columns": f"bigint(cardinality({issue_type}))"
        for issue_type in ("missing", "extra", "mistyped")
    }
    return validation_results.select(
        "file_id",
        "records",
        *to_aliased_columns(**column_counts),
        "duplicate_ids",
        "range_errors",
        "category_errors",
        "negative_balances",
        "unusual_churn",
        "accepted",
    )


def daily_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the missing value rate per column in each day's exports against the 5% threshold."""
    return compute_daily_missing_rates(_read_exports(spark, data_dir))


def prepare_data_stages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the load, cleaning and feature jobs in sequence and return selected columns from their output tables."""
    workspace = Workspace.at(spark, root, "prepare")
    workflows.prepare_data(
        get_table_path(spark, data_dir, "customer_files"),
        lambda: _read_exports(spark, data_dir),
        workspace,
    )
    cleaned = workspace.read_table("cleaned").select(
        *RECORD_KEYS,
        LABEL_COLUMN,
        "credit_score_scaled",
        "balance_scaled",
        "geography_germany",
    )
    features = workspace.read_table("features").select(
        *RECORD_KEYS,
        "tenure_balance_ratio",
        "salary_group",
        "engagement_score",
        "is_high_value",
        "age_zscore",
    )
    return cleaned.join(features, list(RECORD_KEYS))


def coerce_uploads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse loosely formatted uploads into typed scoring records and write a report of skipped uploads."""
    uploads = read_table(spark, data_dir, "score_uploads")
    Workspace.at(spark, root, "uploads").write_report(
        "skipped_uploads", skipped_uploads(uploads)
    )
    return parse_uploads(uploads)
