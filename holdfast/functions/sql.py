"""Safe pieces for formulas written as SQL text, which is how wide, generated projections stay readable."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """A column name as an identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """A double literal that keeps every bit; a bare ``0.7`` would be read as a decimal."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def sql_literal(value: str | int | float) -> str:
    """A string, bigint or double literal, after the value's type."""
    if isinstance(value, str):
        return text(value)
    return f"{value}L" if isinstance(value, int) else double(value)


def sql_struct(**formulas: str) -> str:
    """A struct with one field per formula."""
    return (
        "named_struct("
        + ", ".join(f"{text(name)}, {formula}" for name, formula in formulas.items())
        + ")"
    )


def to_aliased_columns(**formulas: str) -> list[Column]:
    """One aliased column per formula, for ``select`` and ``agg``."""
    return [expr(f"{formula} AS {quoted(name)}") for name, formula in formulas.items()]


def to_column_map(**formulas: str) -> dict[str, Column]:
    """One column per formula, for ``withColumns``."""
    return {name: expr(formula) for name, formula in formulas.items()}
