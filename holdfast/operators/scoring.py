"""Customer churn scoring and prediction summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.customers import SCORING_RULES
from holdfast.functions.scores import (
    DECISION_THRESHOLD,
    RISK_LEVELS,
    confidence,
    risk_level,
)
from holdfast.functions.sql import to_column_map, double, to_aliased_columns, text
from holdfast.models.base import PROBABILITY_COLUMN, ChurnModel, VersionedModel
from holdfast.operators.frames import aggregate_rows
from holdfast.operators.quality import with_failed_columns

RISK_COUNTS = {
    f"{level.lower()}_risk": f"count_if(risk_level = '{level}')"
    for level in reversed(RISK_LEVELS)
}

# Accepted probability range for each analyst-assigned risk band.
EXPECTED_RANGES = {"high": (0.6, 1.0), "medium": (0.3, 0.7), "low": (0.0, 0.4)}


def predict_churn(
    customers_df: DataFrame,
    model: VersionedModel,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Add the churn probability, prediction, risk level, confidence, decision threshold and model version."""
    if not 0 <= threshold <= 1:
        raise ValueError("The threshold must lie between 0 and 1")
    return model.score(customers_df).withColumns(
        to_column_map(
            churn_prediction=f"{PROBABILITY_COLUMN} >= {double(threshold)}",
            risk_level=risk_level(PROBABILITY_COLUMN),
            confidence=confidence(PROBABILITY_COLUMN),
            threshold_used=double(threshold),
            model_version=text(model.version),
        )
    )


def score_with_models(
    customers_df: DataFrame, models: dict[str, ChurnModel], model_column: str
) -> DataFrame:
    """Return one scored row per customer and model in a single scan. ``model_column`` holds the model's key."""
    scored_df = customers_df
    for i, model in enumerate(models.values()):
        scored_df = model.score(scored_df, f"_probability_{i}")
    stack_args = ", ".join(
        f"{text(key)}, _probability_{i}" for i, key in enumerate(models)
    )
    return scored_df.select(
        *customers_df.columns,
        expr(f"stack({len(models)}, {stack_args})").alias(
            model_column, PROBABILITY_COLUMN
        ),
    )


def batch_summaries(predictions_df: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Compute size, predicted churn count and rate, mean probability and risk counts per batch and model version."""
    agg_exprs = {
        "predicted_churners": "count_if(churn_prediction)",
        "churn_rate": "count_if(churn_prediction) / count(*)",
        "avg_churn_probability": f"avg({PROBABILITY_COLUMN})",
        **RISK_COUNTS,
    }
    summary_df = predictions_df.groupBy(*batch_keys, "model_version").agg(
        *to_aliased_columns(batch_size="count(*)", **agg_exprs)
    )
    return summary_df.select(*batch_keys, "batch_size", "model_version", *agg_exprs)


def audit_expectations(profiles_df: DataFrame, model: ChurnModel) -> DataFrame:
    """Report the model's agreement rate with the analyst-assigned ``expected_risk``, per band and overall (``all``).

    Profiles that fail the production scoring rules count as errors and are excluded from the rate.
    """
    band_expr = """CASE
        WHEN contains(expected_risk, 'High') OR contains(expected_risk, 'Very high') THEN 'high'
        WHEN contains(expected_risk, 'Low') OR contains(expected_risk, 'Very low') THEN 'low'
        ELSE 'medium'
    END"""
    in_expected_range = " OR ".join(
        f"band = '{name}' AND {PROBABILITY_COLUMN} BETWEEN {double(low)} AND {double(high)}"
        for name, (low, high) in EXPECTED_RANGES.items()
    )
    evaluated_df = (
        model.score(with_failed_columns(profiles_df, SCORING_RULES))
        .withColumns(to_column_map(band=band_expr, is_error="cardinality(failed) > 0"))
        .withColumns(
            to_column_map(is_correct=f"NOT is_error AND ({in_expected_range})")
        )
    )
    band_conditions = {
        **{name: f"band = '{name}'" for name in EXPECTED_RANGES},
        "all": "true",
    }
    row_exprs = [
        {
            "expected_band": text(name),
            "profiles": f"count_if({condition})",
            "errors": f"count_if({condition} AND is_error)",
            "correct": f"count_if({condition} AND is_correct)",
        }
        for name, condition in band_conditions.items()
    ]
    report_df = aggregate_rows(evaluated_df, row_exprs).filter(
        "profiles > 0 OR expected_band = 'all'"
    )
    return report_df.withColumns(
        to_column_map(correct_share="try_divide(correct, profiles - errors)")
    )
