"""Numeric expressions. Functions take and return SQL strings unless they operate on a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import to_column_map, double, quoted, text


def get_float_columns(df: DataFrame) -> list[str]:
    """Return the names of float and double columns, which can contain NaN or infinity."""
    return [name for name, data_type in df.dtypes if data_type in ("float", "double")]


def is_finite(value: str) -> str:
    """Check that the value is neither NaN nor infinite. Nulls propagate. Relies on Spark ordering NaN above infinity."""
    return f"abs(double({value})) < double('inf')"


def finite_or_null(value: str) -> str:
    """Return the value, or null if it is NaN or infinite."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns(
        to_column_map(
            **{name: finite_or_null(quoted(name)) for name in get_float_columns(df)}
        )
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Infinities are preserved because data quality checks count them separately."""
    return df.withColumns(
        to_column_map(
            **{name: f"nanvl({quoted(name)}, NULL)" for name in get_float_columns(df)}
        )
    )


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the ratio is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"1D / (1D + exp(-({log_odds})))"


def count_edges_below(value: str, edges: Sequence[float]) -> str:
    """Count the ``edges`` strictly below the value, giving its right-closed bin index. Nulls propagate."""
    branches = " ".join(
        f"WHEN {value} <= {double(edge)} THEN {count}"
        for count, edge in enumerate(sorted(edges))
    )
    return f"CASE WHEN {value} IS NULL THEN NULL {branches} ELSE {len(edges)} END"


def bin_index(value: str, edges: Sequence[float]) -> str:
    """Return the 0-based index of the value's right-closed bin, or null if it is out of range."""
    in_range = f"{value} > {double(edges[0])} AND {value} <= {double(edges[-1])}"
    return f"IF({in_range}, {count_edges_below(value, edges[1:-1])}, NULL)"


def index_to_label(index: str, labels: Sequence[str]) -> str:
    """Return the label at a 0-based index, or null if the index is out of range."""
    return f"get(array({', '.join(map(text, labels))}), {index})"


def matching_names(conditions: dict[str, str]) -> str:
    """Return an array of the names whose condition is true, preserving input order."""
    names = ", ".join(
        f"IF({condition}, array({text(name)}), array())"
        for name, condition in conditions.items()
    )
    return f"concat({names})"
