"""Data quality checks and profiling queries for the customer table."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.customers import (
    DATA_DICTIONARY_RULES,
    KEY_COLUMN,
    LABEL_COLUMN,
    LOAD_RULES,
    NON_BINARY_NUMERIC_FEATURES,
    NUMERIC_FEATURES,
    SOURCE_COLUMNS,
    CATEGORICAL_FEATURES,
    COLUMN_TYPES,
)
from holdfast.operators import outliers, profiling, quality
from holdfast.plans.serving import validate_and_publish_customers
from holdfast.sources.tables import read_with_file_schema, read_customers
from holdfast.sources.workspace import Workspace


def _read_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_customers(spark, data_dir).select(*SOURCE_COLUMNS)


def check_customer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored table has each source column with a compatible type, and count missing values."""
    return quality.schema_report(
        read_with_file_schema(spark, data_dir, "bank_customers"), COLUMN_TYPES
    )


def check_customer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the load rules and the stricter data dictionary rules."""
    rule_sets = {"load": LOAD_RULES, "dictionary": DATA_DICTIONARY_RULES}
    return quality.rule_violations(read_customers(spark, data_dir), rule_sets)


def check_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for an empty table, duplicates, missing values, mixed types, infinite values and class imbalance."""
    return quality.check_table_quality(
        _read_source_columns(spark, data_dir), LABEL_COLUMN, "customer_id"
    )


def quarantine_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the customers that are valid for scoring and return the quarantined ones with their failed fields."""
    _, quarantined = validate_and_publish_customers(
        read_customers(spark, data_dir), Workspace.at(spark, root, "screening")
    )
    return quarantined.select(KEY_COLUMN, "failed_fields", "failures")


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and recommend how to handle them."""
    return quality.missing_values(_read_source_columns(spark, data_dir))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IQR and z-score outliers for each non-binary numeric feature."""
    return outliers.outlier_counts(
        read_customers(spark, data_dir), NON_BINARY_NUMERIC_FEATURES
    )


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers using narrow fences, 0.5 * IQR below Q1 and above Q3."""
    return outliers.find_iqr_outliers(
        read_customers(spark, data_dir), [KEY_COLUMN], NON_BINARY_NUMERIC_FEATURES
    )


def outliers_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers using the modified z-score, based on the median absolute deviation (MAD)."""
    return outliers.find_mad_outliers(
        read_customers(spark, data_dir), [KEY_COLUMN], NON_BINARY_NUMERIC_FEATURES
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric features and the label."""
    return profiling.numeric_profile(
        read_customers(spark, data_dir), [*NUMERIC_FEATURES, LABEL_COLUMN]
    )


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardinality, mode and first distinct values of each string column."""
    return profiling.categorical_profile(
        read_customers(spark, data_dir), ["surname", *CATEGORICAL_FEATURES]
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, missing value rate, exact distinct count and sample values of each source column."""
    return profiling.column_profile(_read_source_columns(spark, data_dir))


def profile_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single-pass profile with approximate quartiles and distinct counts."""
    return profiling.approximate_profile(
        read_customers(spark, data_dir), ["customer_id", *NON_BINARY_NUMERIC_FEATURES]
    )
