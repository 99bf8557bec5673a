"""Data drift metrics comparing the customers sent for scoring with a baseline table."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from holdfast.functions.numeric import count_edges_below, replace_non_finite_with_null
from holdfast.functions.sql import to_column_map, double, to_aliased_columns, quoted
from holdfast.operators.correlation import compute_correlations
from holdfast.operators.features import QUINTILES
from holdfast.operators.frames import melt, with_group_totals
from holdfast.operators.summary import summarize

MIN_SHARE = 0.0001


def compute_psi(
    baseline: DataFrame,
    current: DataFrame,
    period_column: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> DataFrame:
    """Compute the population stability index (``psi``) for each feature and period in ``current``.

    Numeric columns are binned at the baseline's quintiles. Categorical columns get one bin per distinct value.
    """
    summaries = summarize(baseline, numeric_columns, QUINTILES)
    dtypes = dict(baseline.dtypes)
    edges = {
        column: sorted({summaries[column].quantile(q) for q in QUINTILES} - {None})
        for column in numeric_columns
    }
    bin_exprs = {
        **{
            column: count_edges_below(quoted(column), edges[column])
            for column in numeric_columns
        },
        **{
            c: quoted(c) if dtypes[c] == "string" else f"double({quoted(c)}) + 0D"
            for c in categorical_columns
        },
    }

    def compute_bin_proportions(
        df: DataFrame, group_columns: Sequence[str], output_column: str
    ) -> DataFrame:
        long_df = melt(
            replace_non_finite_with_null(df).withColumns(to_column_map(**bin_exprs)),
            list(bin_exprs),
            group_columns,
            "string",
            "feature",
            "bin",
        )
        counts = (
            long_df.filter("bin IS NOT NULL")
            .groupBy(*group_columns, "feature", "bin")
            .agg(*to_aliased_columns(size="count(*)"))
        )
        totals = with_group_totals(
            counts, [*group_columns, "feature"], total="sum(size)"
        )
        return totals.select(
            *counts.columns,
            *to_aliased_columns(
                **{output_column: f"greatest(size / total, {double(MIN_SHARE)})"}
            ),
        )

    def build_psi_term(actual: str, expected: str) -> str:
        return f"({actual} - {expected}) * ln({actual} / {expected})"

    # Start from the PSI of a period with all bins empty, then correct for the populated bins. This avoids a cross
    # join between periods and baseline bins.
    min_proportion = double(MIN_SHARE)
    baseline_proportions = compute_bin_proportions(baseline, [], "before").drop("size")
    empty_period_psi = baseline_proportions.groupBy("feature").agg(
        *to_aliased_columns(
            all_empty=f"sum({build_psi_term(min_proportion, 'before')})"
        )
    )
    return (
        compute_bin_proportions(current, [period_column], "now")
        .join(baseline_proportions, ["feature", "bin"], "left")
        .withColumns(to_column_map(before=f"coalesce(before, {min_proportion})"))
        .groupBy(period_column, "feature")
        .agg(
            *to_aliased_columns(
                value_count="sum(size)",
                correction=f"sum({build_psi_term('now', 'before')} - {build_psi_term(min_proportion, 'before')})",
            )
        )
        .join(empty_period_psi, "feature")
        .selectExpr(
            period_column,
            "feature",
            "value_count",
            "greatest(all_empty + correction, 0D) AS psi",
        )
    )


def compare_correlations(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the baseline and current correlations for each column pair, and the change between them."""
    pairs = list(combinations(sorted(columns), 2))
    baseline_correlations, current_correlations = (
        compute_correlations(df, pairs)
        .drop("pairs")
        .withColumnRenamed("correlation", f"{prefix}_correlation")
        for prefix, df in (("baseline", baseline), ("current", current))
    )
    change_column = to_column_map(
        correlation_change="current_correlation - baseline_correlation"
    )
    return baseline_correlations.join(
        current_correlations, ["column_a", "column_b"]
    ).withColumns(change_column)
