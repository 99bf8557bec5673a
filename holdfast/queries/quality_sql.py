"""The data quality and profiling queries in DuckDB SQL."""

from holdfast.queries.shared_sql import (
    AMOUNT_COLUMNS,
    CUSTOMERS,
    MEASURES,
    NUMBER_PATTERN,
    NUMERIC_FEATURES,
    SOURCE_COLUMNS,
    TEXT_COLUMNS,
    VALIDATION_RULES,
    render_per_column,
    unpivot,
    union,
)

_SHARED_RULES = {
    column: VALIDATION_RULES[column] for column in ("balance", "geography", "gender")
}
_RULES = {
    "load": {
        **_SHARED_RULES,
        "credit_score": "credit_score BETWEEN 300 AND 900",
        "age": "age BETWEEN 18 AND 100",
    },
    "dictionary": {
        **VALIDATION_RULES,
        "credit_score": "credit_score BETWEEN 350 AND 850",
        "age": "age BETWEEN 18 AND 95",
        "exited": "exited IN (0, 1)",
        "row_no": "row_no > 0",
        "customer_id": "customer_id > 0",
        "surname": "length(surname) BETWEEN 2 AND 50",
    },
}

CHECK_CUSTOMER_RULES = " UNION ALL ".join(
    f"""SELECT '{rule_set}' AS rule_set, '{column}' AS column_name,
        if(rule_set = 'load' AND column_name = 'balance', 'warning', 'error') AS severity, count({column}) AS checked,
        count({column}) FILTER (NOT ({condition})) AS violations, violations = 0 AS passed FROM {CUSTOMERS}"""
    for rule_set, rules in _RULES.items()
    for column, condition in rules.items()
)

_CUSTOMERS_NAN_AS_NULL = f"""
    (SELECT * EXCLUDE (record_id) REPLACE ({render_per_column('if(isnan(@), NULL, @) AS @', AMOUNT_COLUMNS)}) FROM bank_customers)"""
_ROW_NULL_COUNT = render_per_column("(@ IS NULL)::INT", SOURCE_COLUMNS, " + ")
_HIGH_MISSING_TEMPLATE = """
    SELECT 'high_missing', '@', 100 * count(*) FILTER (@ IS NULL) / nullif(count(*), 0) AS m, m > 10 FROM c"""
_MIXED_TYPES_TEMPLATE = f"""
    SELECT 'mixed_types', '@', count(*) FILTER (regexp_full_match(@, {NUMBER_PATTERN})) AS m, m > 0 AND m < count(@) FROM c"""

CHECK_DATA_QUALITY = f"""
    WITH c AS {_CUSTOMERS_NAN_AS_NULL}, checks(check_name, column_name, measure, failed) AS (
        SELECT 'empty_table', '*', count(*) AS m, m = 0 FROM c
        UNION ALL SELECT 'duplicate_rows', '*', count(*) - d, count(*) > d
            FROM (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM c)), c GROUP BY d
        UNION ALL SELECT 'duplicate_ids', '*', count(customer_id) - count(DISTINCT customer_id) AS m, m > 0 FROM c
        UNION ALL SELECT 'missing_values', '*', sum({_ROW_NULL_COUNT}) AS m, m > 0 FROM c
        UNION ALL SELECT 'class_balance', '*', min(n) / sum(n) AS m, m < 0.1
            FROM (SELECT count(*) AS n FROM c WHERE exited IN (0, 1) GROUP BY exited)
        UNION ALL {union(_HIGH_MISSING_TEMPLATE, SOURCE_COLUMNS)}
        UNION ALL {union("SELECT 'infinite_values', '@', count(*) FILTER (isinf(@)) AS m, m > 0 FROM c", AMOUNT_COLUMNS)}
        UNION ALL {union(_MIXED_TYPES_TEMPLATE, TEXT_COLUMNS)})
    SELECT * REPLACE (coalesce(failed, false) AS failed) FROM checks"""

QUARANTINE_CUSTOMERS = f"""
    SELECT record_id, concat_ws(',', {", ".join(f"if({condition}, NULL, '{column}')" for column, condition in VALIDATION_RULES.items())}) AS failed_fields,
        len(string_split(failed_fields, ','))::INT AS failures
    FROM bank_customers WHERE failed_fields <> ''"""

_MISSING_VALUES_TEMPLATE = """
    SELECT '@' AS column_name, count(*) - count(@) AS missing_rows, missing_rows AS missing_cells,
        100 * missing_rows / count(*) AS missing_pct,
        if(missing_pct > 50, 'drop', if(missing_pct > 20, 'investigate', 'impute')) AS advice
    FROM c HAVING missing_rows > 0"""

MISSING_VALUE_REPORT = f"""
    WITH c AS {_CUSTOMERS_NAN_AS_NULL} {union(_MISSING_VALUES_TEMPLATE, SOURCE_COLUMNS)}
    UNION ALL SELECT '*', count(*) FILTER (gaps > 0), coalesce(sum(gaps), 0)::BIGINT,
        coalesce(100 * avg(sign(gaps)), 0), NULL
    FROM (SELECT {_ROW_NULL_COUNT} AS gaps FROM c)"""

_OUTLIER_STATS_CTE = f"""
    WITH measured AS {unpivot(CUSTOMERS, MEASURES)}, v AS (
        FROM measured JOIN (
            SELECT column_name, quantile_cont(x, 0.25) AS q1, median(x) AS q2, quantile_cont(x, 0.75) AS q3,
                avg(x) AS mean, stddev_samp(x) AS deviation, coalesce(nullif(mad(x), 0), stddev_pop(x)) AS unit
            FROM measured GROUP BY column_name) USING (column_name))"""
_OUTLIER_COUNTS = """count(*) FILTER (by_fence) AS iqr_outliers, count(*) FILTER (by_z) AS z_outliers,
    count(*) FILTER (by_fence OR by_z) AS outlier_rows, 100 * outlier_rows / count(*) AS outlier_pct"""

OUTLIER_REPORT = f"""{_OUTLIER_STATS_CTE}, flags AS (
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
            x < lower_fence OR x > upper_fence AS by_fence, deviation > 0 AND abs(x - mean) > 3 * deviation AS by_z
        FROM v)
    SELECT column_name, lower_fence, upper_fence, {_OUTLIER_COUNTS} FROM flags GROUP BY 1, 2, 3
    UNION ALL SELECT '*', NULL, NULL, {_OUTLIER_COUNTS}
    FROM (SELECT bool_or(by_fence) AS by_fence, bool_or(by_z) AS by_z FROM flags GROUP BY record_id)"""

OUTLIERS_IQR = f"""{_OUTLIER_STATS_CTE}
    SELECT record_id, column_name, x AS outlier_value, if(x < q1, 'low', 'high') AS side
    FROM v WHERE x < q1 - 0.5 * (q3 - q1) OR x > q3 + 0.5 * (q3 - q1)"""

OUTLIERS_MAD = f"""{_OUTLIER_STATS_CTE}
    SELECT record_id, column_name, x AS outlier_value, 0.6745 * (x - q2) / nullif(unit, 0) AS robust_z
    FROM v WHERE abs(robust_z) > 2"""

PROFILE_NUMERIC = f"""
    SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q25, median(x) AS median_value, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM {unpivot(CUSTOMERS, (*NUMERIC_FEATURES, "exited"))} GROUP BY column_name"""

PROFILE_CATEGORICAL = union(
    """
    SELECT '@' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(*) AS distinct_values,
        first(@ ORDER BY n DESC, @) AS top_value, coalesce(max(n), 0) AS top_count,
        coalesce(list(@ ORDER BY @)[:10], []) AS first_values
    FROM (SELECT @, count(*) AS n FROM bank_customers WHERE @ IS NOT NULL GROUP BY @)""",
    TEXT_COLUMNS,
)
