"""The exploration queries in DuckDB SQL."""

from holdfast.queries.shared_sql import (
    CUSTOMERS,
    LABELLED_CUSTOMERS,
    NUMERIC_FEATURES,
    render_per_column,
    unpivot,
    pearson,
    union,
)

_CATEGORICAL_COLUMNS = (
    "geography",
    "gender",
    "num_of_products",
    "has_cr_card",
    "is_active_member",
)
_PLOT_COLUMNS = ("credit_score", "age", "tenure", "balance", "estimated_salary")


def histograms(table: str, num_bins: int) -> str:
    """Return SQL for equal-width histograms of ``x`` by ``column_name`` and ``cohort``."""
    return f"""
        WITH v AS (FROM {table} WHERE x IS NOT NULL), ranges AS (
            SELECT column_name, cohort, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo,
                max(x) + margin AS hi, count(*) AS n, avg(x) AS mean_value, median(x) AS median_value
            FROM v GROUP BY 1, 2),
        counts AS (
            SELECT column_name, cohort, least(floor({num_bins} * (x - lo) / (hi - lo)), {num_bins - 1})::INT AS bin_no,
                count(*) AS k
            FROM v JOIN ranges USING (column_name, cohort) GROUP BY ALL)
        SELECT column_name, cohort, bin_no, lo AS range_min, (hi - lo) / {num_bins} AS bin_width,
            coalesce(k, 0) AS customers,
            customers / (n * bin_width) AS density, mean_value, median_value
        FROM (SELECT *, unnest(range({num_bins}))::INT AS bin_no FROM ranges)
        LEFT JOIN counts USING (column_name, cohort, bin_no)"""


def box_plots(table: str, group_column: str) -> str:
    """Return SQL for box plot statistics of ``x`` by ``column_name`` and the given group column."""
    return f"""
        WITH v AS (FROM {table} WHERE x IS NOT NULL), boxes AS (
            SELECT column_name, {group_column}, count(*) AS value_count, quantile_cont(x, 0.25) AS q1,
                median(x) AS median_value,
                quantile_cont(x, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
            FROM v GROUP BY 1, 2)
        SELECT column_name, {group_column}, value_count, q1, median_value, q3,
            least(min(x) FILTER (x >= low), q1) AS whisker_low, greatest(max(x) FILTER (x <= high), q3) AS whisker_high,
            count(*) FILTER (x < low) AS low_outliers, count(*) FILTER (x > high) AS high_outliers
        FROM v JOIN boxes USING (column_name, {group_column}) GROUP BY 1, 2, 3, 4, 5, 6"""


VALUE_SHARES = union(
    """
    SELECT '@' AS column_name, @::VARCHAR AS category, count(*) AS customers,
        100 * count(*) / (SELECT if('@' = 'exited', count(exited), count(*)) FROM bank_customers) AS share_pct
    FROM bank_customers WHERE @ IS NOT NULL GROUP BY @""",
    ("exited", *_CATEGORICAL_COLUMNS),
)

NUMERIC_HISTOGRAMS = histograms(
    f"""(
        FROM {unpivot(CUSTOMERS, _PLOT_COLUMNS)},
            (VALUES ('all', NULL), ('retained', 0), ('churned', 1)) k(cohort, outcome)
        WHERE outcome IS NULL OR outcome = exited)""",
    30,
)

BOX_STATS = box_plots(unpivot(LABELLED_CUSTOMERS, _PLOT_COLUMNS), "exited")

_CHURN_ROWS = """
    SELECT '@' AS dimension, @::VARCHAR AS category, count(*) AS customers, count(*) FILTER (exited = 0) AS retained,
        count(*) FILTER (exited = 1) AS churners, 100 * churners / customers AS churn_pct
    FROM c WHERE @ IS NOT NULL GROUP BY @"""

CHURN_RATE_BY_CATEGORY = f"""
    WITH c AS (
        SELECT *, CASE WHEN age <= 0 THEN NULL WHEN age <= 30 THEN '18-30' WHEN age <= 40 THEN '31-40'
            WHEN age <= 50 THEN '41-50' WHEN age <= 60 THEN '51-60' WHEN age <= 100 THEN '60+' END AS age_band
        FROM {LABELLED_CUSTOMERS})
    {union(_CHURN_ROWS, (*_CATEGORICAL_COLUMNS, "age_band"))}"""

CHURN_RATE_PIVOT = f"""
    SELECT geography, 100 * avg(exited) FILTER (gender = 'Female') AS female_churn_pct,
        100 * avg(exited) FILTER (gender = 'Male') AS male_churn_pct
    FROM {LABELLED_CUSTOMERS} WHERE geography IS NOT NULL GROUP BY geography"""

CORRELATION_MATRIX = f"""
    WITH c AS (SELECT * REPLACE (if(exited IN (0, 1), exited, NULL) AS exited) FROM {CUSTOMERS}),
    v AS {unpivot("c", (*NUMERIC_FEATURES, "exited"))},
    matrix AS (
        SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pairs,
            {pearson("a.x", "b.x")} AS correlation
        FROM v a JOIN v b USING (record_id) GROUP BY 1, 2)
    FROM matrix LEFT JOIN (
        SELECT column_a, column_b,
            row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, column_a)::INT AS target_rank
        FROM matrix WHERE column_b = 'exited' AND column_a <> 'exited') USING (column_a, column_b)"""

GEOGRAPHY_PROFILE = f"""
    SELECT *,
        {render_per_column("avg_@ / nullif(max(avg_@) OVER (), 0) AS relative_@", ("age", "credit_score", "balance", "salary"))}
    FROM (
        SELECT geography, count(*) AS customers, sum(exited)::BIGINT AS churners, 100 * avg(exited) AS churn_pct,
            {render_per_column("avg(@) AS avg_@", ("age", "credit_score", "balance"))}, avg(estimated_salary) AS avg_salary
        FROM {LABELLED_CUSTOMERS} WHERE geography IS NOT NULL GROUP BY geography)"""

_IS_TOP_QUARTILE = "@ > (SELECT quantile_cont(@, 0.75) FROM c)"

RULE_SEGMENTS = f"WITH c AS {LABELLED_CUSTOMERS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS cohort, count(*) AS customers, 100 * count(*) / (SELECT count(*) FROM c) AS share_pct,
        100 * avg(exited) AS churn_pct, {render_per_column("avg(@) AS avg_@", ("age", "balance", "tenure"))} FROM c
            WHERE {condition}"""
    for name, condition in {
        "HighValue": render_per_column(
            _IS_TOP_QUARTILE, ("balance", "estimated_salary"), " OR "
        ),
        "HighlyActive": "is_active_member = 1 AND has_cr_card = 1 AND num_of_products >= 2",
        "YoungCustomer": "age <= 35",
        "SeniorCustomer": "age >= 55",
    }.items()
)

EDA_INSIGHTS_REPORT = f"WITH c AS {LABELLED_CUSTOMERS} " + " UNION ALL ".join(
    f"""SELECT {name_expr} AS cohort, count(*) AS customers, count(*) FILTER (exited = 1) AS churners,
        100 * avg(exited) AS churn_pct FROM c WHERE {condition}"""
    for name_expr, condition in {
        "'all'": "true",
        "'senior'": "age >= 55",
        "'young'": "age <= 35",
        "'active'": "is_active_member = 1",
        "'inactive'": "is_active_member = 0",
        "'zero_balance'": "balance = 0",
        "'high_balance'": render_per_column(_IS_TOP_QUARTILE, ["balance"]),
        "'geography=' || geography": "geography IS NOT NULL GROUP BY 1",
        "'products=' || num_of_products": "num_of_products IS NOT NULL GROUP BY 1",
    }.items()
)
