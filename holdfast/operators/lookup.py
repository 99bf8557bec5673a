"""Lookups that map categories to fitted values, such as codes or medians."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    when,
    xxhash64,
)

from holdfast.functions.sql import to_aliased_columns, quoted

MAX_INLINE_KEYS = 128
JOIN_SALT_BUCKETS = 65536


@dataclass(frozen=True)
class Categories:
    """A column's most frequent values, with ties in ascending order. ``complete`` is true if none were omitted."""

    frequent: list
    complete: bool

    @property
    def mode(self) -> Any:
        return self.frequent[0] if self.frequent else None


def frequent_categories(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_INLINE_KEYS
) -> dict[str, Categories]:
    """Find the ``limit`` most frequent non-null values of each column in a single scan."""
    quoted_names = list(map(quoted, columns))
    counts = df.groupingSets([[name] for name in quoted_names], *quoted_names).agg(
        *to_aliased_columns(_set="grouping_id()", _rows="count(*)")
    )
    rank_expr = f"row_number() OVER (PARTITION BY _set ORDER BY _rows DESC, {', '.join(quoted_names)})"
    rows = (
        counts.filter(" OR ".join(f"{name} IS NOT NULL" for name in quoted_names))
        .selectExpr(*quoted_names, f"{rank_expr} AS _place")
        .filter(f"_place <= {limit + 1}")
        .collect()
    )
    rows.sort(key=lambda row: row["_place"])
    values_by_column = {
        column: [row[column] for row in rows if row[column] is not None]
        for column in columns
    }
    return {
        column: Categories(values[:limit], len(values) <= limit)
        for column, values in values_by_column.items()
    }


@dataclass(frozen=True)
class Lookup:
    """A string-to-number mapping of arbitrary size.

    Up to ``MAX_INLINE_KEYS`` frequent keys are inlined as a map expression. Any others are stored in the ``rare``
    DataFrame, with columns ``key`` and ``value``. This avoids join skew from hot keys, and usually the join itself.
    """

    frequent: dict[str, float | None]
    rare: DataFrame | None = None

    def size(self) -> int:
        """Return the number of keys."""
        return len(self.frequent) + (0 if self.rare is None else self.rare.count())

    def attach(self, df: DataFrame, key_column: str, output_column: str) -> DataFrame:
        """Look up ``key_column`` and add its value as the double column ``output_column``; null if unmatched."""
        keys = lit(list(self.frequent)).cast("array<string>")
        values = lit(list(self.frequent.values())).cast("array<double>")
        inline_value = try_element_at(map_from_arrays(keys, values), col(key_column))
        if self.rare is None:
            return df.withColumn(output_column, inline_value)
        # To avoid skew, rows with frequent or null keys get salted join keys that match no lookup entry.
        salt = pmod(xxhash64(*df.columns), lit(JOIN_SALT_BUCKETS)).cast("string")
        join_key = when(
            ~array_contains(keys, col(key_column)), concat(lit("="), key_column)
        ).otherwise(salt)
        rare_df = self.rare.selectExpr(
            "concat('=', key) AS _probe", "double(value) AS _value"
        )
        joined_df = df.join(rare_df, join_key == col("_probe"), "left")
        return joined_df.withColumn(
            output_column, coalesce(inline_value, "_value")
        ).drop("_probe", "_value")

    def save(self, table_path: str) -> dict:
        """Write any rare entries under ``table_path`` and return the rest as JSON-serializable metadata."""
        if self.rare is not None:
            self.rare.write.mode("overwrite").parquet(f"{table_path}/rare")
        return {"frequent": self.frequent, "has_rare": self.rare is not None}

    @classmethod
    def load(cls, spark: SparkSession, metadata: dict, table_path: str) -> Self:
        """Load a lookup from the metadata returned by ``save`` and any rare entries under ``table_path``."""
        return cls(
            metadata["frequent"],
            spark.read.parquet(f"{table_path}/rare") if metadata["has_rare"] else None,
        )
