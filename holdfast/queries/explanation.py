"""Explainability queries for the production model."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.customers import FEATURES, KEY_COLUMN, CATEGORICAL_FEATURES, complete
from holdfast.models.linear import LinearModel, load_model
from holdfast.operators import explanation, shapley
from holdfast.plans import analysis
from holdfast.sources.storage import checkpoint_table
from holdfast.sources.tables import read_customers, read_table
from holdfast.sources.workspace import Workspace

DEPENDENCE_RANGES = {
    "age": (18, 80),
    "balance": (0, 250_000),
    "credit_score": (300, 850),
}


def _load_model_and_background(
    spark: SparkSession, data_dir: str
) -> tuple[LinearModel, DataFrame]:
    return load_model(read_table(spark, data_dir, "model_terms")), read_table(
        spark, data_dir, "explainer_background"
    )


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the churn probability of each complete customer record into per-feature Shapley values."""
    customers = complete(read_customers(spark, data_dir))
    attributions = shapley.explain(
        customers, [KEY_COLUMN], FEATURES, *_load_model_and_background(spark, data_dir)
    )
    return explanation.contributions(attributions, [KEY_COLUMN], FEATURES)


def attribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values and attributions of the four most important features for each complete customer record."""
    model, background = _load_model_and_background(spark, data_dir)
    attributions = shapley.explain(
        complete(read_customers(spark, data_dir)),
        [KEY_COLUMN],
        FEATURES,
        model,
        background,
    )
    term_exprs = {term.feature: term.value for term in model.terms}
    value_exprs = {
        f: term_exprs.get(f, "0D") if f in CATEGORICAL_FEATURES else f"double({f})"
        for f in FEATURES
    }
    return explanation.dependence(
        checkpoint_table(attributions), [KEY_COLUMN], value_exprs
    )


def local_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an attribution waterfall from the base rate for each analyst profile, largest contribution first."""
    profiles = complete(read_table(spark, data_dir, "review_profiles"))
    attributions = shapley.explain(
        profiles, ["profile_id"], FEATURES, *_load_model_and_background(spark, data_dir)
    )
    return explanation.waterfalls(attributions, ["profile_id"], FEATURES)


def explain_model_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the explanation job: save a tagged feature importance ranking, attributions and a fairness audit."""
    customers = read_customers(spark, data_dir)
    workspace = Workspace.at(spark, root, "explain")
    return analysis.explain_model(
        customers, workspace, [KEY_COLUMN], *_load_model_and_background(spark, data_dir)
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of churn probability on age, balance and credit score."""
    customers = complete(read_customers(spark, data_dir)).select(*FEATURES)
    model = load_model(read_table(spark, data_dir, "model_terms"))
    return explanation.partial_dependence_curves(customers, model, DEPENDENCE_RANGES)
