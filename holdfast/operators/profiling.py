"""Exact and single-scan approximate column profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.numeric import (
    replace_non_finite_with_null,
    get_float_columns,
    replace_nan_with_null,
    percent,
)
from holdfast.functions.sql import to_column_map, to_aliased_columns, quoted, text
from holdfast.operators.frames import aggregate_rows, melt, create_literal_df
from holdfast.operators.summary import QUARTILES, summarize

# Sketch sizes: a rank error of 0.02% for quantiles, and a standard error of 0.8% for distinct counts.
QUANTILE_ACCURACY = 5000
DISTINCT_SKETCH_BITS = 14


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    rows = [
        (
            column,
            s.count,
            s.mean,
            s.sample_std,
            s.minimum,
            *map(s.quantile, QUARTILES),
            s.maximum,
        )
        for column, s in summarize(df, columns, QUARTILES).items()
    ]
    schema = """column_name string, value_count bigint, mean_value double, std_value double, min_value double,
        q25 double, median_value double, q75 double, max_value double"""
    return create_literal_df(df.sparkSession, rows, schema)


def approximate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact count, min and max, plus sketch-based quartiles and distinct counts, in a single scan."""

    def build_row_exprs(column: str) -> dict[str, str]:
        quoted_name = quoted(column)
        hash_expr = f"IF({quoted_name} IS NULL, NULL, xxhash64({quoted_name}))"
        quartiles = f"percentile_approx(double({quoted_name}), array{QUARTILES}, {QUANTILE_ACCURACY})"
        return {
            "column_name": text(column),
            "value_count": f"count({quoted_name})",
            "distinct_values": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {DISTINCT_SKETCH_BITS}))",
            "min_value": f"double(min({quoted_name}))",
            "q25": f"{quartiles}[0]",
            "median_value": f"{quartiles}[1]",
            "q75": f"{quartiles}[2]",
            "max_value": f"double(max({quoted_name}))",
        }

    return aggregate_rows(
        replace_non_finite_with_null(df), map(build_row_exprs, columns)
    )


def _profile_as_strings(
    df: DataFrame, columns: Sequence[str], num_examples: int
) -> DataFrame:
    """Profile each column cast to string: original type, counts, mode and the ``num_examples`` smallest values."""
    counts_df = (
        melt(df, columns, data_type="string")
        .groupBy("column_name", "value")
        .agg(*to_aliased_columns(size="count(*)"))
    )
    totals_df = counts_df.groupBy("column_name").agg(
        *to_aliased_columns(
            total_rows="sum(size)",
            value_count="sum(size) FILTER (WHERE value IS NOT NULL)",
            distinct_values="count(value)",
            top="min(struct(-size AS rarity, value)) FILTER (WHERE value IS NOT NULL)",
        )
    )
    # Each task applies the limit locally before the shuffle. Also ordering by size lets both branches share a scan.
    examples_df = (
        counts_df.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY column_name ORDER BY value NULLS LAST, size) AS place",
        )
        .filter(f"place <= {num_examples}")
        .groupBy("column_name")
        .agg(*to_aliased_columns(smallest="sort_array(collect_list(value))"))
    )
    dtypes = dict(df.dtypes)
    schema_df = create_literal_df(
        df.sparkSession,
        [(c, dtypes[c]) for c in columns],
        "column_name string, data_type string",
    )
    return (
        schema_df.join(totals_df, "column_name", "left")
        .join(examples_df, "column_name", "left")
        .withColumns(
            to_column_map(
                top_value="top.value",
                top_count="-top.rarity",
                smallest="coalesce(smallest, array())",
            )
        )
        .fillna(0)
    )


def categorical_profile(
    df: DataFrame, columns: Sequence[str], num_examples: int = 10
) -> DataFrame:
    """Return each string column's non-null and distinct counts, mode (smallest on ties) and first sorted values."""
    return _profile_as_strings(df, columns, num_examples).selectExpr(
        "column_name",
        "value_count",
        "distinct_values",
        "top_value",
        "top_count",
        "smallest AS first_values",
    )


def column_profile(df: DataFrame, num_examples: int = 3) -> DataFrame:
    """Return each column's type, null/NaN percentage, exact distinct count and example values as strings."""
    # Adding zero normalizes -0.0 to 0.0; otherwise they would be distinct values once cast to string.
    normalized_df = replace_nan_with_null(df).withColumns(
        to_column_map(**{c: f"{quoted(c)} + 0F" for c in get_float_columns(df)})
    )
    return _profile_as_strings(normalized_df, df.columns, num_examples).selectExpr(
        "column_name",
        "data_type",
        "total_rows",
        "total_rows - value_count AS null_count",
        f"{percent('total_rows - value_count', 'total_rows')} AS null_pct",
        "distinct_values",
        "smallest AS examples",
    )
