"""Outlier detection using IQR fences, z-scores and modified z-scores. Outliers are reported, never removed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.numeric import (
    finite_or_null,
    replace_non_finite_with_null,
    percent,
)
from holdfast.functions.sql import (
    to_column_map,
    double,
    to_aliased_columns,
    quoted,
    text,
)
from holdfast.operators.frames import aggregate_rows, melt
from holdfast.operators.summary import QUARTILES, Summary, summarize

# Scales the median absolute deviation (MAD) to the standard deviation of normal data (Iglewicz and Hoaglin, 1993).
MAD_SCALE = 0.6745


def outlier_counts(
    df: DataFrame,
    columns: Sequence[str],
    iqr_multiplier: float = 1.5,
    max_z: float = 3.0,
) -> DataFrame:
    """Count rows outside the IQR fences, beyond ``max_z``, or either, per column and for any column (``*``)."""
    return aggregate_rows(
        df, outlier_agg_exprs(summarize(df, columns, QUARTILES), iqr_multiplier, max_z)
    )


def outlier_agg_exprs(
    summaries: Mapping[str, Summary], iqr_multiplier: float = 1.5, max_z: float = 3.0
) -> list[dict[str, str]]:
    """Build the aggregate expressions for ``outlier_counts`` from each column's moments and quartiles."""
    columns = list(summaries)
    value_exprs = {column: finite_or_null(quoted(column)) for column in summaries}
    fences = {
        column: tuple(map(double, summary.fences(iqr_multiplier)))
        for column, summary in summaries.items()
    }

    def build_row_exprs(name: str, checked_columns: Sequence[str]) -> dict[str, str]:
        is_iqr_outlier = " OR ".join(
            "{} NOT BETWEEN {} AND {}".format(value_exprs[c], *fences[c])
            for c in checked_columns
        )
        is_z_outlier = " OR ".join(
            f"abs(try_divide({value_exprs[c]} - {double(summaries[c].mean)}, {double(summaries[c].sample_std)})) > {max_z}"
            for c in checked_columns
        )
        lower, upper = fences.get(name, (double(None), double(None)))
        return {
            "column_name": text(name),
            "lower_fence": lower,
            "upper_fence": upper,
            "iqr_outliers": f"count_if({is_iqr_outlier})",
            "z_outliers": f"count_if({is_z_outlier})",
            "outlier_rows": f"count_if({is_iqr_outlier} OR {is_z_outlier})",
            "outlier_pct": percent(
                f"count_if({is_iqr_outlier} OR {is_z_outlier})", "count(*)"
            ),
        }

    return [
        *(build_row_exprs(column, [column]) for column in columns),
        build_row_exprs("*", columns),
    ]


def find_iqr_outliers(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    iqr_multiplier: float = 0.5,
) -> DataFrame:
    """Return values more than ``iqr_multiplier`` IQRs outside the quartiles, with ``side`` set to low or high."""
    fences = {
        column: summary.fences(iqr_multiplier)
        for column, summary in summarize(df, columns, (0.25, 0.75)).items()
    }
    lower, upper = (
        _case_by_column_expr({column: bounds[i] for column, bounds in fences.items()})
        for i in (0, 1)
    )
    side_expr = f"CASE WHEN outlier_value < {lower} THEN 'low' WHEN outlier_value > {upper} THEN 'high' END"
    return (
        _melt_finite_values(df, keys, columns)
        .withColumns(to_column_map(side=side_expr))
        .filter("side IS NOT NULL")
    )


def find_mad_outliers(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], threshold: float = 2.0
) -> DataFrame:
    """Return values whose absolute modified z-score exceeds ``threshold``.

    Scores are scaled by the MAD, or by the population standard deviation if the MAD is zero (over half the values
    are equal).
    """
    summaries = summarize(df, columns, [0.5])
    deviations_df = df.select(
        *to_aliased_columns(
            **{c: f"abs({quoted(c)} - {double(summaries[c].median)})" for c in columns}
        )
    )
    deviation_summaries = summarize(deviations_df, columns, [0.5])
    median_expr = _case_by_column_expr({c: summaries[c].median for c in columns})
    scale_expr = _case_by_column_expr(
        {
            c: deviation_summaries[c].median or summaries[c].population_std
            for c in columns
        }
    )
    robust_z = f"try_divide({double(MAD_SCALE)} * (outlier_value - {median_expr}), {scale_expr})"
    return (
        _melt_finite_values(df, keys, columns)
        .withColumns(to_column_map(robust_z=robust_z))
        .filter(f"abs(robust_z) > {threshold}")
    )


def _melt_finite_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return melt(replace_non_finite_with_null(df), columns, keys, value="outlier_value")


def _case_by_column_expr(values: Mapping[str, float | None]) -> str:
    return (
        "CASE column_name "
        + " ".join(f"WHEN {text(c)} THEN {double(v)}" for c, v in values.items())
        + " END"
    )
