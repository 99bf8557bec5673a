"""Model interfaces and shared helpers for scoring, tuning and explanation."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.sql import double, quoted

PROBABILITY_COLUMN = "churn_probability"
FEATURE_VECTOR_COLUMN = "_features"
WEIGHT_COLUMN = "_weight"


class ChurnModel(Protocol):
    def score(self, df: DataFrame, output: str = PROBABILITY_COLUMN) -> DataFrame:
        """Append each row's churn probability as ``output``."""


class VersionedModel(ChurnModel, Protocol):
    """A released model whose version is logged with its scores."""

    version: str


class Learner(Protocol):
    """A training algorithm and its hyperparameters."""

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> ChurnModel:
        """Fit a model on numeric features with no missing values and a 0/1 label."""


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the feature columns into an MLlib vector column."""
    feature_exprs = ", ".join(f"double({quoted(feature)})" for feature in features)
    return df.withColumn(
        FEATURE_VECTOR_COLUMN, array_to_vector(expr(f"array({feature_exprs})"))
    )


def balanced_class_weight(label: str, churn_rate: float | None) -> str:
    """Return a SQL expression for sample weights that balance the two classes and have a mean of 1."""
    if not churn_rate or churn_rate == 1:
        raise ValueError(f"Training needs rows with {label} 0 and rows with {label} 1")
    return f"IF({quoted(label)} = 1, {double(0.5 / churn_rate)}, {double(0.5 / (1 - churn_rate))})"
