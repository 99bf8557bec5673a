"""Pearson correlations over pairwise complete rows."""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from holdfast.functions.numeric import replace_non_finite_with_null
from holdfast.functions.sql import to_column_map, to_aliased_columns, quoted, text
from holdfast.operators.frames import create_literal_df


def compute_correlations(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Return each column pair's ``correlation`` and the number of rows where both values are finite (``pairs``).

    The correlation is null if either column is constant, a case where Spark's built-in ``corr`` fails in ANSI mode.
    """
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    stack_args = ", ".join(
        f"{index}, double({quoted(a)}), double({quoted(b)})"
        for index, a, b in indexed_pairs
    )
    pearson_expr = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    pair_stats = (
        replace_non_finite_with_null(df)
        .selectExpr(f"stack({len(indexed_pairs)}, {stack_args}) AS (pair, x, y)")
        .dropna()
        .groupBy("pair")
        .agg(
            *to_aliased_columns(
                pairs="count(*)",
                r=f"IF(min(x) < max(x) AND min(y) < max(y), {pearson_expr}, NULL)",
            )
        )
    )
    return (
        create_literal_df(
            df.sparkSession, indexed_pairs, "pair int, column_a string, column_b string"
        )
        .join(broadcast(pair_stats), "pair", "left")
        .selectExpr(
            "column_a",
            "column_b",
            "coalesce(pairs, 0) AS pairs",
            "IF(abs(r) > 1, signum(r), r) AS correlation",
        )
    )


def build_correlation_table(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return the symmetric correlation matrix in long format.

    ``target_rank`` ranks the other columns by absolute correlation with ``target``.
    """
    upper_triangle = compute_correlations(df, combinations_with_replacement(columns, 2))
    symmetric_pairs_expr = (
        "array_distinct(array(array(column_a, column_b), array(column_b, column_a)))"
    )
    is_target_pair = f"(column_b = {text(target)} AND column_a <> {text(target)})"
    rank_expr = f"row_number() OVER (PARTITION BY {is_target_pair} ORDER BY abs(correlation) DESC NULLS LAST, column_a)"
    return (
        upper_triangle.selectExpr(
            f"explode({symmetric_pairs_expr}) AS sides", "pairs", "correlation"
        )
        .selectExpr(
            "sides[0] AS column_a", "sides[1] AS column_b", "pairs", "correlation"
        )
        .withColumns(
            to_column_map(target_rank=f"IF({is_target_pair}, {rank_expr}, NULL)")
        )
    )
