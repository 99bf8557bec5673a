"""Imputation, scaling and encoding, fitted once with aggregates and applied to any table or stream as a projection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    lit,
    when,
)

from holdfast.functions.numeric import replace_non_finite_with_null
from holdfast.functions.sql import to_column_map, double, quoted, sql_struct
from holdfast.operators.lookup import Categories, Lookup, frequent_categories
from holdfast.operators.running import running
from holdfast.operators.summary import (
    Summary,
    group_medians,
    summarize,
    summarize_cohorts,
)
from holdfast.session import run_concurrently
from holdfast.sources import storage


@dataclass(frozen=True)
class Preprocessor:
    """Fitted imputation, scaling and encoding parameters for each column.

    Missing values are imputed from ``group_fills`` for the row's ``group``, falling back to ``fills``. ``scaling``
    holds the mean and standard deviation, and ``codes`` the 0-based index of each category in sorted order.
    """

    fills: Mapping[str, Any]
    group: str | None = None
    group_fills: Mapping[str, Lookup] = field(default_factory=dict)
    scaling: Mapping[str, Sequence[float]] = field(default_factory=dict)
    codes: Mapping[str, Lookup] = field(default_factory=dict)

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls, NaNs and infinities in the existing columns, leaving other values unchanged."""
        dtypes = dict(df.dtypes)
        result_df = replace_non_finite_with_null(df)
        for column, lookup in self.group_fills.items():
            result_df = lookup.attach(result_df, self.group, f"_{column}_fill")

        def impute(column: str, value: Any) -> Column:
            group_fill_columns = (
                [f"_{column}_fill"] if column in self.group_fills else []
            )
            global_fill = (
                expr(double(None))
                if value is None and dtypes.get(column) != "string"
                else lit(value)
            )
            return coalesce(quoted(column), *group_fill_columns, global_fill)

        result_df = result_df.withColumns(
            {column: impute(column, value) for column, value in self.fills.items()}
        )
        return result_df.select(*map(quoted, df.columns))

    def scale(self, df: DataFrame) -> DataFrame:
        """Add standardized values as ``<column>_scaled``. Remaining missing values use the global fill value."""
        scaled_exprs = {
            f"{c}_scaled": f"(coalesce({quoted(c)}, {double(self.fills[c])}) - {double(mean)}) / {double(std)}"
            for c, (mean, std) in self.scaling.items()
        }
        return replace_non_finite_with_null(df).withColumns(
            to_column_map(**scaled_exprs)
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ordinal encoding ``<column>_code``, which is null for categories not seen during fitting."""
        for column, lookup in self.codes.items():
            code_column = f"{column}_code"
            df = lookup.attach(df, column, code_column).withColumn(
                code_column, col(code_column).cast("int")
            )
        return df

    def name_indicators(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_indicator``, the name of the active one-hot indicator.

        It is null for the first (baseline) category and for unseen categories.
        """
        indicators = {
            f"{column}_indicator": when(
                col(f"{column}_code") > 0, concat(lit(f"{column}_"), column)
            )
            for column in self.codes
        }
        return self.encode(df).withColumns(indicators)

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_one_hot``, a sparse one-hot vector stored as its ``size`` and nonzero ``indices``.

        The first category is dropped as the baseline. Both it and unseen categories are encoded as all zeros.
        """

        def build_vector_expr(code: str, num_categories: int) -> str:
            return sql_struct(
                size=f"{max(num_categories - 1, 0)}L",
                indices=f"IF({code} > 0, array({code} - 1), array())",
            )

        vector_exprs = {
            f"{c}_one_hot": build_vector_expr(quoted(f"{c}_code"), lookup.size())
            for c, lookup in self.codes.items()
        }
        return self.encode(df).withColumns(to_column_map(**vector_exprs))

    def with_scaling(self, summaries: Mapping[str, Summary]) -> Self:
        """Return a copy that standardizes by mean and population standard deviation. Constant columns scale to 0."""
        return replace(
            self,
            scaling={
                c: (s.mean or 0.0, s.population_std or 1.0)
                for c, s in summaries.items()
            },
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state to the directory ``path``."""
        state = {
            "fills": self.fills,
            "group": self.group,
            "scaling": self.scaling,
            "group_fills": {
                c: lookup.save(f"{path}/group_fills/{c}")
                for c, lookup in self.group_fills.items()
            },
            "codes": {
                c: lookup.save(f"{path}/codes/{c}") for c, lookup in self.codes.items()
            },
        }
        storage.write_json(spark, f"{path}/preprocessor.json", state)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the preprocessor saved in the directory ``path``, raising an error if none exists."""
        state = storage.read_json(
            spark, f"{path}/preprocessor.json", "saved preprocessor"
        )
        for key in ("group_fills", "codes"):
            state[key] = {
                c: Lookup.load(spark, saved, f"{path}/{key}/{c}")
                for c, saved in state[key].items()
            }
        return cls(**state)


def fit_preprocessor(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    flags: Sequence[str] = (),
) -> Preprocessor:
    """Fit medians and scaling for ``numeric`` columns, modes and codes for ``categorical``, and modes for ``flags``."""
    summaries, categories = run_concurrently(
        df.sparkSession,
        [
            lambda: summarize(df, numeric, [0.5]) if numeric else {},
            lambda: (
                frequent_categories(df, [*categorical, *flags])
                if categorical or flags
                else {}
            ),
        ],
    )
    fill_values = {
        **{column: summaries[column].median for column in numeric},
        **{column: categories[column].mode for column in categorical},
        **{column: categories[column].mode or 0 for column in flags},
    }
    codes = {
        column: _fit_ordinal_encoding(df, column, categories[column])
        for column in categorical
    }
    return Preprocessor(fill_values, codes=codes).with_scaling(
        {c: s.median_filled() for c, s in summaries.items()}
    )


def _fit_ordinal_encoding(df: DataFrame, column: str, categories: Categories) -> Lookup:
    if categories.complete:
        return Lookup(
            {
                value: float(code)
                for code, value in enumerate(sorted(categories.frequent))
            }
        )
    distinct_df = df.select(col(column).alias("key")).dropna().distinct()
    codes_df = running(distinct_df, [], ["key"], sums={"place": "1"}).selectExpr(
        "key", "double(place - 1) AS value"
    )
    is_frequent = col("key").isin(categories.frequent)
    return Lookup(
        dict(codes_df.filter(is_frequent).collect()), codes_df.filter(~is_frequent)
    )


@dataclass(frozen=True)
class FillRules:
    """Imputation strategy for each column: a constant, the global median, the median per ``group``, or the mode."""

    constants: Mapping[str, Any]
    medians: Sequence[str]
    group: str
    group_medians: Sequence[str]
    modes: Sequence[str]


def fit_fills(df: DataFrame, rules: FillRules) -> Preprocessor:
    """Fit imputation values for ``rules``. Null groups and groups without values fall back to the global median."""
    categories = frequent_categories(
        df, list(dict.fromkeys([rules.group, *rules.modes]))
    )
    groups = categories[rules.group]
    dtypes = dict(df.dtypes)

    # Cohort 0 is the whole table. It is summarized in the same scans as the frequent groups, numbered from 1.
    group_index = array_position(
        lit(groups.frequent).cast("array<string>"), col(rules.group)
    )
    cohorts = when(group_index > 0, array(lit(0), group_index)).otherwise(lit([0]))
    summaries = summarize_cohorts(
        df, [*rules.medians, *rules.group_medians], cohorts, [0.5]
    )
    rare_medians_df = (
        None
        if groups.complete
        else group_medians(
            df.filter(group_index == 0), rules.group, rules.group_medians
        )
    )

    def build_median_lookup(column: str) -> Lookup:
        frequent_medians = {
            group: summaries[column, cohort].median
            for cohort, group in enumerate(groups.frequent, start=1)
        }
        if rare_medians_df is None:
            return Lookup(frequent_medians)
        medians_df = rare_medians_df.filter(col("column_name") == column).select(
            rules.group, "median"
        )
        return Lookup(frequent_medians, medians_df.toDF("key", "value"))

    def get_mode_or_default(column: str) -> Any:
        if categories[column].frequent:
            return categories[column].mode
        return "Unknown" if dtypes[column] == "string" else 0

    fill_values = {
        **rules.constants,
        **{
            column: summaries[column, 0].median
            for column in (*rules.medians, *rules.group_medians)
        },
        **{column: get_mode_or_default(column) for column in rules.modes},
    }
    return Preprocessor(
        fill_values,
        rules.group,
        {column: build_median_lookup(column) for column in rules.group_medians},
    )
