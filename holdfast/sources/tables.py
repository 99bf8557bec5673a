"""Batch and streaming readers for the input tables, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.customers import FEATURES, NUMERIC_FEATURES, SOURCE_COLUMNS, COLUMN_TYPES
from holdfast.sources import storage

_FEATURE_FIELDS = ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in FEATURES)

SCHEMAS = {
    "bank_customers": "record_id bigint, "
    + ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in SOURCE_COLUMNS),
    "customer_files": "file_id bigint, file_name string, received_at timestamp, content binary",
    "score_uploads": "upload_id bigint, file_name string, uploaded_at timestamp, content string",
    "score_requests": "request_id string, ts timestamp, endpoint string, body string",
    "prediction_log": """
        prediction_id bigint, ts timestamp, customer_id bigint, batch_id string, prediction_type string,
        customer_data string, churn_probability double, churn_prediction boolean, risk_level string,
        confidence double, threshold_used double, model_version string, created_at timestamp""",
    "request_log": """
        request_id bigint, ts timestamp, http_method string, endpoint string, status_code int, duration_ms double,
        api_key string, forwarded_for string, client_host string, error_type string, batch_size int,
        model_version string""",
    "host_samples": "host_name string, ts timestamp, is_up boolean, cpu_pct double, memory_pct double, disk_pct double",
    "alert_calls": """
        call_id bigint, ts timestamp, host_name string, call_type string, title string, severity string,
        message string""",
    "review_profiles": f"profile_id bigint, expected_risk string, {_FEATURE_FIELDS}",
    "model_terms": """
        model_version string, feature string, term_no int, classes array<string>, center double, spread double,
        weight double""",
    "explainer_background": f"background_id bigint, {_FEATURE_FIELDS}",
    "segment_centers": "segment_id bigint, "
    + ", ".join(f"{column} double" for column in NUMERIC_FEATURES),
}


def get_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path, raising ``FileNotFoundError`` if it does not exist."""
    return storage.require_path(spark, f"{data_dir}/{name}.parquet", f"table {name}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        get_table_path(spark, data_dir, name)
    )


def read_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, so that missing columns are detectable instead of null."""
    return spark.read.parquet(get_table_path(spark, data_dir, name))


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw customer table, without validation or cleaning."""
    return read_table(spark, data_dir, "bank_customers")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream."""
    return stream_path(spark, get_table_path(spark, data_dir, name), name)


def stream_path(
    spark: SparkSession, path: str, name: str, max_batch_bytes: int = 1 << 38
) -> DataFrame:
    """Stream Parquet files from ``path`` in size-limited micro-batches, using the schema of table ``name``."""
    if not storage.is_directory(
        spark, storage.require_path(spark, path, f"table {name}")
    ):
        # The streaming file source rejects a single file path, but accepts a glob that matches it.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )
