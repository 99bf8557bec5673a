"""Queries that de-identify, impute, scale and encode customer data."""

import os

from pyspark.sql import DataFrame, SparkSession

from holdfast.customers import (
    FEATURES,
    BINARY_FEATURES,
    KEY_COLUMN,
    LABEL_COLUMN,
    NON_BINARY_NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    filter_labelled_customers,
)
from holdfast.models.bundle import Encoder
from holdfast.models.linear import load_model
from holdfast.operators.cleaning import fill_customers, pseudonymize
from holdfast.operators.preprocessing import Preprocessor, fit_preprocessor
from holdfast.plans import preparation
from holdfast.sources.payloads import parse_logged_payloads
from holdfast.sources.tables import read_customers, read_table
from holdfast.sources.workspace import Workspace

# Fallback sources for the salt when no argument is passed. Spark redacts config keys containing "secret" from its logs.
SALT_CONF_KEY = "spark.holdfast.pseudonym.secret"
SALT_ENV_VAR = "HOLDFAST_PSEUDONYM_SECRET"

_SCALED_COLUMNS = [f"{feature}_scaled" for feature in NON_BINARY_NUMERIC_FEATURES]


def pseudonymize_customers(
    spark: SparkSession, data_dir: str, salt: str | None = None
) -> DataFrame:
    """The customers without names or row numbers, and with a salted hash in place of their id. A salt is required."""
    salt = salt or spark.conf.get(SALT_CONF_KEY, None) or os.environ.get(SALT_ENV_VAR)
    if not salt:
        raise ValueError(
            f"A salt is required: pass one, or set {SALT_CONF_KEY} or {SALT_ENV_VAR}"
        )
    return pseudonymize(read_customers(spark, data_dir), salt)


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that have IDs and a label, imputed using the bank's business rules and left unscaled."""
    return fill_customers(read_customers(spark, data_dir))[0]


def clean_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Impute, scale and encode customer data, and publish it if it passes the data quality checks."""
    cleaned_df = preparation.clean(
        read_customers(spark, data_dir), Workspace.at(spark, root, "clean")
    ).rows
    return cleaned_df.select(
        KEY_COLUMN,
        *_SCALED_COLUMNS,
        "geography_germany",
        "geography_spain",
        "gender_male",
        *BINARY_FEATURES,
        LABEL_COLUMN,
    )


def apply_saved_preprocessor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit a preprocessor on the customer table, save and reload it, and apply it to the logged payloads."""
    path = Workspace.at(spark, root, "preprocess").path("models", "preprocessor")
    fit_preprocessor(
        read_customers(spark, data_dir),
        NON_BINARY_NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        BINARY_FEATURES,
    ).save(spark, path)
    preprocessor = Preprocessor.load(spark, path)
    payloads_df = parse_logged_payloads(
        read_table(spark, data_dir, "prediction_log"), whole=BINARY_FEATURES
    )
    preprocessed_df = preprocessor.name_indicators(
        preprocessor.scale(preprocessor.fill(payloads_df))
    )
    return preprocessed_df.select(
        "prediction_id",
        *_SCALED_COLUMNS,
        *BINARY_FEATURES,
        *(f"{column}_indicator" for column in CATEGORICAL_FEATURES),
    )


def one_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode country and gender as sparse vectors, using the categories found in the customer table."""
    customers = read_customers(spark, data_dir)
    preprocessor = fit_preprocessor(customers, [], CATEGORICAL_FEATURES)
    return preprocessor.one_hot(preprocessor.fill(customers)).select(
        KEY_COLUMN, *(f"{c}_one_hot" for c in CATEGORICAL_FEATURES)
    )


def training_matrix(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build a numeric training matrix from labelled customers and save the fitted encoder for reuse."""
    customers = filter_labelled_customers(read_customers(spark, data_dir))
    encoder = Encoder.fit(customers, FEATURES)
    encoder.save(spark, Workspace.at(spark, root, "matrix").path("models", "encoder"))
    encoded_df = encoder.preprocessor.encode(encoder.preprocessor.fill(customers))
    return encoded_df.select(
        KEY_COLUMN,
        *(f"{c}_code" if c in CATEGORICAL_FEATURES else c for c in FEATURES),
        LABEL_COLUMN,
    )


def align_features(
    spark: SparkSession, data_dir: str, version: str = "2.1.0", root: str | None = None
) -> DataFrame:
    """Align customer features with a saved model's inputs, and report model features missing from the customer data."""
    model = load_model(read_table(spark, data_dir, "model_terms"), version)
    report = {"model_version": version, "absent_features": model.absent_features()}
    Workspace.at(spark, root, "align").write_summary("feature_alignment", report)
    return model.aligned_inputs(read_customers(spark, data_dir), [KEY_COLUMN])
