"""Derived customer features.

A recipe maps each new column to a SQL expression. Data-dependent recipes embed their fitted statistics as literals,
so any combination of recipes can be applied as a single projection to a batch or streaming DataFrame.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from holdfast.customers import (
    AGE_BIN_EDGES,
    CREDIT_SCORE_BIN_EDGES,
    NON_BINARY_NUMERIC_FEATURES,
)
from holdfast.functions.numeric import (
    bin_index,
    count_edges_below,
    replace_non_finite_with_null,
    index_to_label,
)
from holdfast.functions.sql import to_column_map, double, text
from holdfast.operators.preprocessing import Preprocessor
from holdfast.operators.summary import QUARTILES, Summary, summarize
from holdfast.sources import storage

type Recipe = dict[str, str]

TERTILES = (1 / 3, 2 / 3)
QUINTILES = (0.2, 0.4, 0.6, 0.8)
HIGH_VALUE_QUANTILE = 0.75
MONETARY_COLUMNS = ("balance", "estimated_salary")
ZSCORE_COLUMNS = ("credit_score", "age", "tenure", "balance", "num_of_products")
POWER_COLUMNS = ("age", "credit_score", "balance", "estimated_salary", "tenure")
INTERACTIONS = (
    ("age", "tenure"),
    ("credit_score", "balance"),
    ("is_active_member", "num_of_products"),
    ("age", "balance"),
    ("estimated_salary", "has_cr_card"),
)

# Band labels in ascending order, mapped to their indicator column names.
AGE_BANDS = {
    "Young": "age_young",
    "Adult": "age_adult",
    "MiddleAge": "age_middle_age",
    "Senior": "age_senior",
    "Elder": "age_elder",
}
BALANCE_CATEGORIES = {
    "Zero": "balance_zero",
    "Low": "balance_low",
    "Medium": "balance_medium",
    "High": "balance_high",
    "VeryHigh": "balance_very_high",
}


def add_features(customers: DataFrame, recipe: Recipe) -> DataFrame:
    """Replace NaN and infinity with null, then add the recipe's columns."""
    return replace_non_finite_with_null(customers).withColumns(to_column_map(**recipe))


@dataclass(frozen=True)
class FeaturePipeline:
    """Fitted pipeline that imputes missing values in raw customer data and then applies a feature recipe."""

    fills: Preprocessor
    recipe: Recipe

    def apply(self, customers: DataFrame) -> DataFrame:
        """Impute missing raw features and add the derived features."""
        return add_features(self.fills.fill(customers), self.recipe)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the preprocessor and recipe to the directory ``path``."""
        self.fills.save(spark, path)
        storage.write_json(spark, f"{path}/recipe.json", self.recipe)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a pipeline from the directory ``path``, raising an error if none is saved there."""
        recipe = storage.read_json(spark, f"{path}/recipe.json", "saved feature recipe")
        return cls(Preprocessor.load(spark, path), recipe)


def feature_statistics(
    customers: DataFrame, columns: Sequence[str] = NON_BINARY_NUMERIC_FEATURES
) -> dict[str, Summary]:
    """Compute the moments and quantiles needed to fit recipes, using shared scans."""
    return summarize(
        customers, columns, (*TERTILES, *QUARTILES, *QUINTILES), skewness=True
    )


def build_ratio_recipe() -> Recipe:
    """Build ratio and difference features. Division by zero yields null."""
    return {
        "tenure_balance_ratio": "try_divide(balance, tenure + 1D)",
        "balance_to_salary": "try_divide(balance, estimated_salary + 1D)",
        "credit_score_to_age": "try_divide(credit_score, age)",
        "tenure_to_age": "try_divide(tenure, age)",
        "products_per_tenure": "try_divide(num_of_products, tenure + 1D)",
        "balance_per_product": "try_divide(balance, num_of_products)",
        "age_when_joined": "double(age) - tenure",
    }


def quantile_edges(summary: Summary, quantiles: Sequence[float]) -> list[float]:
    """Return the inner edges of equal-frequency bins, falling back to tertiles if ties create a zero-width bin."""
    if not summary.count:
        return []
    edges = [summary.quantile(quantile) for quantile in quantiles]
    has_distinct_edges = (
        len({summary.minimum, *edges, summary.maximum}) == len(edges) + 2
    )
    return (
        edges
        if has_distinct_edges
        else [summary.quantile(quantile) for quantile in TERTILES]
    )


def build_binning_recipe(statistics: Mapping[str, Summary]) -> Recipe:
    """Build bin indices, using fixed edges for age and credit score and quantile edges for balance and salary.

    Bins are right-closed and zero-indexed. Values with no bin get -1.
    """

    def bin_by_quantile(column: str, quantiles: Sequence[float]) -> str:
        summary = statistics[column]
        return count_edges_below(
            column, sorted(set(quantile_edges(summary, quantiles)) - {summary.minimum})
        )

    bin_exprs = {
        "age_group": bin_index("age", AGE_BIN_EDGES),
        "credit_score_group": bin_index("credit_score", CREDIT_SCORE_BIN_EDGES),
        "balance_group": bin_by_quantile("balance", QUINTILES),
        "salary_group": bin_by_quantile("estimated_salary", QUARTILES),
    }
    return {name: f"coalesce({expr}, -1)" for name, expr in bin_exprs.items()}


def build_behavior_recipe(statistics: Mapping[str, Summary]) -> Recipe:
    """Build engagement, loyalty, value and risk profile features. Comparisons with null are treated as false."""
    normalized_products = "(num_of_products - 1D) / 3"
    engagement_signals = (normalized_products, "is_active_member", "has_cr_card")
    signal_sum = " + ".join(
        f"coalesce(double({signal}), 0D)" for signal in engagement_signals
    )
    non_null_count = " + ".join(
        f"int({signal} IS NOT NULL)" for signal in engagement_signals
    )
    is_high_value = " OR ".join(
        f"{c} >= {double(statistics[c].quantile(HIGH_VALUE_QUANTILE))}"
        for c in MONETARY_COLUMNS
    )
    return {
        "num_of_products_norm": normalized_products,
        "engagement_score": f"try_divide({signal_sum}, {non_null_count})",
        "product_diversity": "double(num_of_products)",
        "is_zero_balance": "(balance = 0) IS TRUE",
        "is_high_value": f"({is_high_value}) IS TRUE",
        "has_multiple_products": "IF(num_of_products > 1, 1, 0)",
        "is_new_customer": "IF(tenure <= 1, 1, 0)",
        "is_loyal_customer": "IF(tenure >= 7, 1, 0)",
        "risk_profile": """CASE
            WHEN age < 35 AND credit_score < 650 THEN 1
            WHEN age > 60 OR credit_score > 750 THEN -1
            ELSE 0
        END""",
    }


def build_age_band_recipe() -> Recipe:
    """Build the age band label, ordinal code and one-hot indicators."""
    index_expr = bin_index("age", AGE_BIN_EDGES)
    indicators = {
        name: f"{index_expr} <=> {index}"
        for index, name in enumerate(AGE_BANDS.values())
    }
    return {
        "age_band": index_to_label(index_expr, list(AGE_BANDS)),
        "age_band_code": f"coalesce({index_expr}, -1)",
        **indicators,
    }


def build_balance_category_recipe(customers: DataFrame) -> Recipe:
    """Build the balance category label, code and one-hot indicators.

    Zero balances get their own category and the rest are binned by quartile. Codes follow the alphabetical order of
    the observed labels.
    """
    nonzero_summary = feature_statistics(customers.filter("balance <> 0"), ["balance"])[
        "balance"
    ]
    index_expr = f"IF(balance = 0, 0, 1 + {count_edges_below('balance', quantile_edges(nonzero_summary, QUARTILES))})"
    label_expr = index_to_label(index_expr, list(BALANCE_CATEGORIES))
    observed_labels = sorted(
        name
        for (name,) in replace_non_finite_with_null(customers)
        .selectExpr(label_expr)
        .distinct()
        .collect()
        if name
    )
    label_array = (
        f"CAST(array({', '.join(map(text, observed_labels))}) AS ARRAY<STRING>)"
    )
    return {
        "balance_category": label_expr,
        "balance_category_code": f"coalesce(int(array_position({label_array}, {label_expr})), 0) - 1",
        **{
            name: f"{index_expr} <=> {index}"
            for index, name in enumerate(BALANCE_CATEGORIES.values())
        },
    }


def build_interaction_recipe(pairs: Sequence[tuple[str, str]] = INTERACTIONS) -> Recipe:
    """Build interaction features by multiplying each pair of columns."""
    return {
        f"{first}_x_{second}": f"double({first}) * {second}" for first, second in pairs
    }


def build_polynomial_recipe(
    columns: Sequence[str] = POWER_COLUMNS, degree: int = 3
) -> Recipe:
    """Build polynomial features for each column, with powers from 2 through ``degree``."""
    suffixes = {2: "squared", 3: "cubed"}
    return {
        f"{column}_{suffixes.get(power, f'poly_{power}')}": " * ".join(
            [f"double({column})"] * power
        )
        for column in columns
        for power in range(2, degree + 1)
    }


def build_zscore_recipe(
    statistics: Mapping[str, Summary], columns: Sequence[str] = ZSCORE_COLUMNS
) -> Recipe:
    """Build z-score features using the sample standard deviation. Constant columns yield null."""
    return {
        f"{c}_zscore": f"try_divide({c} - {double(statistics[c].mean)}, {double(statistics[c].sample_std)})"
        for c in columns
    }


def build_log_transform_recipe(
    statistics: Mapping[str, Summary], max_skewness: float = 1.0
) -> Recipe:
    """Build ``log1p`` features for strictly positive columns whose absolute skewness exceeds ``max_skewness``."""
    return {
        f"{column}_log": f"log1p({column})"
        for column, summary in statistics.items()
        if summary.skewness
        and abs(summary.skewness) > max_skewness
        and summary.minimum > 0
    }


def build_standard_recipe(customers: DataFrame, full: bool = False) -> Recipe:
    """Build the feature job's recipe. If ``full``, also include indicators, interactions and all squares and cubes."""
    statistics = feature_statistics(customers)
    recipe = (
        build_ratio_recipe()
        | build_binning_recipe(statistics)
        | build_behavior_recipe(statistics)
        | build_zscore_recipe(statistics)
    )
    recipe |= build_polynomial_recipe(
        ("age", "credit_score"), degree=2
    ) | build_log_transform_recipe(statistics)
    if full:
        recipe |= (
            build_age_band_recipe()
            | build_balance_category_recipe(customers)
            | build_interaction_recipe()
            | build_polynomial_recipe()
        )
    return recipe
