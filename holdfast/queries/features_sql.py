"""The feature engineering queries in DuckDB SQL."""

from holdfast.queries.cleaning_sql import FILL_MISSING_VALUES
from holdfast.queries.shared_sql import (
    CUSTOMERS,
    LABELLED_CUSTOMERS,
    MEASURES,
    NUMERIC_FEATURES,
    render_per_column,
    unpivot,
    union,
)


def _quantile_edges(expr: str, num_bins: int) -> str:
    """Return SQL for quantile bin edges, including min and max, falling back to tertiles on duplicate edges."""
    quantiles, tertiles = (
        f"quantile_cont({expr}, {[i / n for i in range(n + 1)]}::DOUBLE[])"
        for n in (num_bins, 3)
    )
    return f"CASE WHEN list_unique({quantiles}) = {num_bins + 1} THEN {quantiles} ELSE {tertiles} END"


def _fixed_bin(expr: str, edges: list[int]) -> str:
    return f"coalesce(CASE WHEN {expr} <= {edges[-1]} THEN len([e FOR e IN {edges} IF e < {expr}]) - 1 END, -1)::INT"


def _quantile_bin(expr: str, edges: str) -> str:
    return f"if({expr} IS NULL, -1, list_unique([e FOR e IN {edges} IF e > {edges}[1] AND e < {expr}])::INT)"


def _with_statistics(table: str) -> str:
    return f"""{table}, (
        SELECT {_quantile_edges("balance", 5)} AS balance_edges, {_quantile_edges("estimated_salary", 4)} AS salary_edges,
            {_quantile_edges("nullif(balance, 0)", 4)} AS funded_edges,
            quantile_cont(balance, 0.75) AS top_balance, quantile_cont(estimated_salary, 0.75) AS top_salary
        FROM {table})"""


_AGE_BIN = _fixed_bin("age", [0, 30, 40, 50, 60, 100])
_RATIOS = """
    balance / nullif(tenure + 1, 0) AS tenure_balance_ratio, balance
        / nullif(estimated_salary + 1, 0) AS balance_to_salary,
    credit_score / nullif(age, 0) AS credit_score_to_age, tenure / nullif(age, 0) AS tenure_to_age,
    num_of_products / nullif(tenure + 1, 0) AS products_per_tenure,
    balance / nullif(num_of_products, 0) AS balance_per_product, age::DOUBLE - tenure AS age_when_joined"""
_BINS = f"""
    {_AGE_BIN} AS age_group, {_fixed_bin("credit_score", [0, 580, 670, 740, 850])} AS credit_score_group,
    {_quantile_bin("balance", "balance_edges")} AS balance_group,
    {_quantile_bin("estimated_salary", "salary_edges")} AS salary_group"""
_BEHAVIOR = """
    (num_of_products - 1) / 3 AS num_of_products_norm,
    list_avg([num_of_products_norm, is_active_member, has_cr_card]) AS engagement_score,
    num_of_products::DOUBLE AS product_diversity, coalesce(balance = 0, false) AS is_zero_balance,
    coalesce(balance >= top_balance OR estimated_salary >= top_salary, false) AS is_high_value,
    if(num_of_products > 1, 1, 0) AS has_multiple_products, if(tenure <= 1, 1, 0) AS is_new_customer,
    if(tenure >= 7, 1, 0) AS is_loyal_customer,
    if(age < 35 AND credit_score < 650, 1, if(age > 60 OR credit_score > 750, -1, 0)) AS risk_profile"""
_INTERACTION_NAMES = (
    "age_x_tenure",
    "credit_score_x_balance",
    "is_active_member_x_num_of_products",
    "age_x_balance",
    "estimated_salary_x_has_cr_card",
)
_INTERACTIONS = ", ".join(
    f"{name.replace('_x_', '::DOUBLE * ')} AS {name}" for name in _INTERACTION_NAMES
)
_ZSCORE = "(@ - avg(@) OVER ()) / nullif(stddev_samp(@) OVER (), 0)"


def derived_features(table: str, keys: str) -> str:
    """Return SQL that derives the feature job's columns from an imputed table."""
    return f"""
        SELECT {keys}, exited, {_RATIOS}, {_BINS}, {_BEHAVIOR}, {render_per_column(_ZSCORE + " AS @_zscore", MEASURES[:5])},
            age * age AS age_squared, credit_score * credit_score AS credit_score_squared
        FROM {_with_statistics(table)}"""


RATIO_FEATURES = f"SELECT record_id, {_RATIOS} FROM {CUSTOMERS}"

BINNED_FEATURES = f"SELECT record_id, {_BINS} FROM {_with_statistics(CUSTOMERS)}"

BEHAVIOR_FEATURES = f"SELECT record_id, {_BEHAVIOR} FROM {_with_statistics(CUSTOMERS)}"

BUILD_FEATURES = (
    f"WITH filled AS ({FILL_MISSING_VALUES}) {derived_features('filled', 'record_id')}"
)

CATEGORY_INDICATORS = f"""
    WITH named AS (
        SELECT record_id, {_AGE_BIN} AS code, CASE WHEN balance = 0 THEN 'Zero' WHEN balance IS NOT NULL THEN
            ['Low', 'Medium', 'High', 'VeryHigh'][1 + len([e FOR e IN funded_edges[2:-2] IF e < balance])]
                END AS category
        FROM {_with_statistics(CUSTOMERS)})
    SELECT record_id, ['Young', 'Adult', 'MiddleAge', 'Senior', 'Elder'][code + 1] AS age_band, code AS age_band_code,
        code = 0 AS age_young, code = 1 AS age_adult, code = 2 AS age_middle_age, code = 3 AS age_senior,
        code = 4 AS age_elder, category AS balance_category,
        if(category IS NULL, -1, dense_rank() OVER (ORDER BY category NULLS LAST) - 1)::INT AS balance_category_code,
        (category = 'Zero') IS TRUE AS balance_zero, (category = 'Low') IS TRUE AS balance_low,
        (category = 'Medium') IS TRUE AS balance_medium, (category = 'High') IS TRUE AS balance_high,
        (category = 'VeryHigh') IS TRUE AS balance_very_high
    FROM named"""

_POWER_COLUMNS = ("age", "credit_score", "balance", "estimated_salary", "tenure")

INTERACTION_POWER_FEATURES = f"""
    SELECT record_id, {_INTERACTIONS}, {render_per_column("pow(@, 2) AS @_squared, pow(@, 3) AS @_cubed", _POWER_COLUMNS)} FROM {CUSTOMERS}"""

_ZSCORE_ROWS = f"""
    SELECT record_id, '@_zscore' AS feature, {_ZSCORE} AS feature_value FROM c QUALIFY stddev_samp(@) OVER () > 0"""
_LOG_ROWS = """
    SELECT record_id, '@_log', ln(1 + abs(@)) FROM c WHERE (
        SELECT min(@) > 0 AND abs(avg(pow(@ - mean, 3)) / pow(nullif(stddev_pop(@), 0), 3)) > 1
        FROM c, (SELECT avg(@) AS mean FROM c))"""

STATISTICAL_FEATURES = f"""
    WITH c AS {CUSTOMERS} {union(_ZSCORE_ROWS, MEASURES[:5])} UNION ALL {union(_LOG_ROWS, MEASURES)}"""

SELECT_K_BEST = f"""
    WITH c AS (SELECT *, {_INTERACTIONS} FROM {LABELLED_CUSTOMERS} WHERE {render_per_column("@ IS NOT NULL", NUMERIC_FEATURES, " AND ")}),
    centred AS (
        SELECT column_name AS feature, exited, x, avg(x) OVER (PARTITION BY column_name) AS overall,
            avg(x) OVER (PARTITION BY column_name, exited) AS own
        FROM {unpivot("c", NUMERIC_FEATURES + _INTERACTION_NAMES)}),
    scores AS (
        SELECT feature, CASE WHEN count(DISTINCT exited) = 2
            THEN sum(pow(own - overall, 2)) / nullif(sum(pow(x - own, 2)), 0) * (count(*) - 2) END AS f_score
        FROM centred GROUP BY feature)
    SELECT *, row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature)::INT AS f_rank, f_rank <= 10 AS selected
    FROM scores"""
