"""Exploratory data analysis (EDA) queries for customer churn."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from holdfast.customers import (
    BINARY_FEATURES,
    KEY_COLUMN,
    LABEL_COLUMN,
    NUMERIC_FEATURES,
    VALID_LABEL_EXPR,
    CATEGORICAL_FEATURES,
    filter_labelled_customers,
)
from holdfast.functions.numeric import replace_non_finite_with_null
from holdfast.functions.sql import to_column_map
from holdfast.operators import distributions, exploration
from holdfast.operators.cleaning import drop_identifiers
from holdfast.operators.correlation import build_correlation_table
from holdfast.operators.sampling import SEED, sample_rows
from holdfast.plans import analysis
from holdfast.sources.tables import read_customers
from holdfast.sources.workspace import Workspace

CATEGORICAL_COLUMNS = (*CATEGORICAL_FEATURES, "num_of_products", *BINARY_FEATURES)
PLOT_COLUMNS = ("credit_score", "age", "tenure", "balance", "estimated_salary")


def _outcome_cohorts() -> Column:
    return expr(
        f"decode({LABEL_COLUMN}, 0, array('all', 'retained'), 1, array('all', 'churned'), array('all'))"
    )


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and percentages for the label and the categorical columns."""
    return exploration.category_shares(
        read_customers(spark, data_dir),
        [LABEL_COLUMN, *CATEGORICAL_COLUMNS],
        of_known=[LABEL_COLUMN],
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of five numeric features, overall and by churn outcome."""
    return distributions.compute_histograms(
        read_customers(spark, data_dir), PLOT_COLUMNS, _outcome_cohorts()
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of five numeric features, overall and by churn outcome."""
    return distributions.estimate_kernel_densities(
        read_customers(spark, data_dir), PLOT_COLUMNS, _outcome_cohorts()
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of five numeric features for retained and churned customers."""
    stats = distributions.compute_box_plot_stats(
        filter_labelled_customers(read_customers(spark, data_dir)),
        PLOT_COLUMNS,
        array(LABEL_COLUMN),
    )
    return stats.withColumnRenamed("cohort", LABEL_COLUMN)


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn counts and rates by country, gender, product count, card ownership, activity and age band."""
    customers = filter_labelled_customers(read_customers(spark, data_dir)).withColumns(
        to_column_map(age_band=exploration.AGE_BAND)
    )
    return exploration.churn_by_dimension(customers, [*CATEGORICAL_COLUMNS, "age_band"])


def churn_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each country, pivoted by gender."""
    return exploration.churn_pivot(
        filter_labelled_customers(read_customers(spark, data_dir)),
        "geography",
        "gender",
        ("Female", "Male"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns and rank features by absolute correlation with churn."""
    customers = read_customers(spark, data_dir).withColumns(
        to_column_map(**{LABEL_COLUMN: VALID_LABEL_EXPR})
    )
    return build_correlation_table(
        customers, [*NUMERIC_FEATURES, LABEL_COLUMN], LABEL_COLUMN
    )


def geography_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's customer count, churn rate and feature means (raw and relative to the highest mean)."""
    measures = {
        "age": "age",
        "credit_score": "credit_score",
        "balance": "balance",
        "salary": "estimated_salary",
    }
    return exploration.group_profile(
        filter_labelled_customers(read_customers(spark, data_dir)),
        "geography",
        measures,
    )


def rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, churn rate and feature means of four overlapping rule-based cohorts."""
    return exploration.profile_rule_based_cohorts(
        filter_labelled_customers(read_customers(spark, data_dir))
    )


def eda_insights_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the exploration job and save the key churn rates as a report."""
    return analysis.explore(
        read_customers(spark, data_dir), Workspace.at(spark, root, "explore")
    )


def sample_customers(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform sample of customers for plots and spot checks."""
    return replace_non_finite_with_null(
        sample_rows(
            drop_identifiers(read_customers(spark, data_dir)), [KEY_COLUMN], size, seed
        )
    )
