"""Logistic regression models, fitted here or loaded from a table of terms, and scored with a single SQL expression."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Row

from holdfast.customers import FEATURES, CATEGORICAL_FEATURES
from holdfast.functions.numeric import replace_non_finite_with_null, sigmoid
from holdfast.functions.sql import (
    to_column_map,
    double,
    to_aliased_columns,
    quoted,
    text,
)
from holdfast.models.base import (
    PROBABILITY_COLUMN,
    FEATURE_VECTOR_COLUMN,
    WEIGHT_COLUMN,
    balanced_class_weight,
    assemble_features,
)
from holdfast.models.newton import minimize_logistic_loss
from holdfast.operators.frames import collect_at_most
from holdfast.operators.summary import summarize

INTERCEPT = "intercept"
PRODUCTION_VERSION = "2.0.0"
MAX_SAVED_TERMS = 100_000

# Minimum number of rows that justifies a task's overhead in each solver iteration.
_ROWS_PER_TASK = 25_000

# Multiple features may be nearly collinear, in which case the loss plateaus long before the coefficients converge.
_TOLERANCE, _COLLINEAR_TOLERANCE = 1e-6, 1e-8

# At the tighter tolerance MLlib needs hundreds of scans, so above this row count Newton's method finds the same minimum.
_MAX_SOLVER_ROWS = 100_000


@dataclass(frozen=True)
class Term:
    """``weight * (x - center) / spread``.

    ``x`` is ``constant`` if that is set, else the position of the feature's text in ``classes`` (0 if it is not
    listed), else the feature's value.
    """

    feature: str
    number: int
    weight: float
    center: float = 0.0
    spread: float = 1.0
    classes: Sequence[str] | None = None
    constant: float | None = None

    @property
    def value(self) -> str:
        """SQL expression for ``x``; evaluates to null if the feature value is null."""
        if self.constant is not None:
            return double(self.constant)
        column = quoted(self.feature)
        if self.classes is None:
            return f"double({column})"
        when_clauses = " ".join(
            f"WHEN {column} = {text(category)} THEN {index}D"
            for index, category in enumerate(self.classes)
        )
        return f"CASE {when_clauses} WHEN {column} IS NOT NULL THEN 0D END"

    @property
    def scaled(self) -> str:
        """SQL expression for the standardized value of ``x``."""
        return f"({self.value} - {double(self.center)}) / {double(self.spread)}"

    @property
    def log_odds(self) -> str:
        """SQL expression for the term's contribution to the log-odds of churn."""
        return f"{double(self.weight)} * {self.scaled}"


@dataclass(frozen=True)
class LinearModel:
    """A model whose log-odds are the sum of its terms. ``training_rows`` is set only on a newly fitted model."""

    terms: Sequence[Term]
    version: str = "unreleased"
    training_rows: int | None = None

    def score(self, df: DataFrame, output: str = PROBABILITY_COLUMN) -> DataFrame:
        return df.withColumns(
            to_column_map(
                **{output: sigmoid(" + ".join(term.log_odds for term in self.terms))}
            )
        )

    def line(self) -> tuple[float, float]:
        """Return the intercept and slope of a single-feature model in the feature's original units."""
        intercept, term = self.terms
        return (
            intercept.weight - term.weight * term.center / term.spread,
            term.weight / term.spread,
        )

    def absent_features(self) -> list[str]:
        """Return the model features that are missing from the customer schema and therefore default to 0."""
        return [
            term.feature
            for term in self.terms
            if term.constant is not None and term.feature != INTERCEPT
        ]

    def aligned_inputs(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Unpivot the standardized inputs into one row of ``feature``, ``term_no`` and ``scaled_value`` per term."""
        stack_args = [
            f"{text(t.feature)}, {t.number}, {t.scaled}"
            for t in self.terms
            if t.feature != INTERCEPT
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, term_no, scaled_value)"
        return replace_non_finite_with_null(df).selectExpr(*keys, stack_expr)

    def save(self, path: str) -> dict:
        """Return the model as a JSON-serializable dict; no files are written."""
        return {"kind": "logistic", "terms": [asdict(term) for term in self.terms]}

    @classmethod
    def load(cls, document: dict, path: str) -> Self:
        return cls([Term(**term) for term in document["terms"]])


def load_models(model_terms: DataFrame) -> dict[str, LinearModel]:
    """Load all models from a table of terms, keyed by version."""
    terms_by_version: dict[str, list[Term]] = {}
    rows = collect_at_most(model_terms, MAX_SAVED_TERMS, "model terms")
    for row in sorted(rows, key=lambda row: (row.model_version, row.term_no)):
        terms_by_version.setdefault(row.model_version, []).append(_row_to_term(row))
    return {
        version: LinearModel(terms, version)
        for version, terms in terms_by_version.items()
    }


def load_model(
    model_terms: DataFrame, version: str = PRODUCTION_VERSION
) -> LinearModel:
    """Load one model version from a table of terms. Raise ``ValueError`` if it is not found."""
    models = load_models(model_terms.filter(f"model_version = {text(version)}"))
    if version not in models:
        raise ValueError(f"No saved model has version {version}")
    return models[version]


def _row_to_term(row: Row) -> Term:
    classes = (row.classes or []) if row.feature in CATEGORICAL_FEATURES else None
    constant = None if row.feature in FEATURES else float(row.feature == INTERCEPT)
    return Term(
        row.feature, row.term_no, row.weight, row.center, row.spread, classes, constant
    )


@dataclass(frozen=True)
class LogisticLearner:
    """L2-regularized logistic regression on standardized features.

    Minimizes the weighted logistic loss plus ``penalty`` times half the sum of squared coefficients.
    """

    penalty: float = 1.0
    balanced: bool = True
    max_iterations: int = 1000

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        precomputed_stats: Mapping[str, Sequence[float]] | None = None,
    ) -> LinearModel:
        """Fit the model, reusing any feature means and population standard deviations in ``precomputed_stats`` for ``df``."""
        precomputed_stats = precomputed_stats or {}
        summaries = summarize(
            df,
            [
                *(feature for feature in features if feature not in precomputed_stats),
                label,
            ],
        )
        weight_expr = balanced_class_weight(label, summaries[label].mean)
        # MLlib would scale by the sample standard deviation, but the penalty assumes the population standard deviation.
        scaling = {
            f: precomputed_stats.get(f)
            or (summaries[f].mean, summaries[f].population_std or 1.0)
            for f in features
        }
        scaled_exprs = {
            f: f"({quoted(f)} - {double(mean)}) / {double(std)}"
            for f, (mean, std) in scaling.items()
        }
        inputs = df.select(
            label,
            *to_aliased_columns(
                **scaled_exprs,
                **{WEIGHT_COLUMN: weight_expr if self.balanced else "1D"},
            ),
        )
        num_rows = summaries[label].count
        intercept, *weights = self._coefficients(inputs, features, label, num_rows)
        terms = [
            Term(f, n, weight, *scaling[f])
            for n, (f, weight) in enumerate(zip(features, weights), start=1)
        ]
        return LinearModel(
            [Term(INTERCEPT, 0, intercept, constant=1.0), *terms],
            training_rows=num_rows,
        )

    def _coefficients(
        self, inputs: DataFrame, features: Sequence[str], label: str, num_rows: int
    ) -> list[float]:
        if num_rows > _MAX_SOLVER_ROWS and len(features) > 1:
            return minimize_logistic_loss(
                inputs, features, label, self.penalty, self.max_iterations
            )
        model = LogisticRegression(
            featuresCol=FEATURE_VECTOR_COLUMN,
            labelCol=label,
            weightCol=WEIGHT_COLUMN,
            regParam=self.penalty / num_rows,
            standardization=False,
            maxIter=self.max_iterations,
            tol=_COLLINEAR_TOLERANCE if len(features) > 1 else _TOLERANCE,
        ).fit(
            assemble_features(inputs.coalesce(num_rows // _ROWS_PER_TASK + 1), features)
        )
        return [model.intercept, *model.coefficients.toArray().tolist()]
