"""Shared DuckDB SQL fragments. The library's constants are duplicated here so the queries verify them independently."""

from collections.abc import Iterable

MEASURES = (
    "credit_score",
    "age",
    "tenure",
    "balance",
    "num_of_products",
    "estimated_salary",
)
NUMERIC_FEATURES = (
    *MEASURES[:5],
    "has_cr_card",
    "is_active_member",
    "estimated_salary",
)
FEATURES = ("credit_score", "geography", "gender", *NUMERIC_FEATURES[1:])
SOURCE_COLUMNS = ("row_no", "customer_id", "surname", *FEATURES, "exited")
TEXT_COLUMNS = ("surname", "geography", "gender")
AMOUNT_COLUMNS = ("balance", "estimated_salary")

NUMBER_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
VALIDATION_RULES = {
    "credit_score": "credit_score BETWEEN 300 AND 850",
    "geography": "geography IN ('France', 'Germany', 'Spain')",
    "gender": "gender IN ('Female', 'Male')",
    "age": "age BETWEEN 18 AND 100",
    "tenure": "tenure BETWEEN 0 AND 10",
    "balance": "balance >= 0 AND isfinite(balance)",
    "num_of_products": "num_of_products BETWEEN 1 AND 4",
    "has_cr_card": "has_cr_card IN (0, 1)",
    "is_active_member": "is_active_member IN (0, 1)",
    "estimated_salary": "estimated_salary > 0 AND isfinite(estimated_salary)",
}
IS_VALID = f"coalesce({' AND '.join(VALIDATION_RULES.values())}, false)"
IS_COMPLETE = " AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES)
RISK_LEVEL = "CASE WHEN p < 0.3 THEN 'Low' WHEN p < 0.7 THEN 'Medium' ELSE 'High' END"


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def union(template: str, columns: Iterable[str]) -> str:
    """Render one statement per column and combine them with ``UNION ALL``."""
    return render_per_column(template, columns, " UNION ALL ")


def external_name(column: str) -> str:
    """Return the column name used in source files and JSON payloads."""
    return "RowNumber" if column == "row_no" else column.title().replace("_", "")


def nullify_non_finite(table: str) -> str:
    """Build a subquery that replaces NaN and infinite amounts in a customer table with null."""
    return f"(SELECT * REPLACE ({render_per_column('CASE WHEN isfinite(@) THEN @ END AS @', AMOUNT_COLUMNS)}) FROM {table})"


def number(expr: str) -> str:
    """Build an expression that parses a string as a finite double, or yields null."""
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {NUMBER_PATTERN}) AND isfinite({value}) THEN {value} END"


def json_features(json_expr: str) -> str:
    """Build a select list that extracts the ten features from a JSON object, casting numbers to double."""
    fields = {
        f: f"(CASE WHEN json_valid({json_expr}) THEN {json_expr} END ->> '$.{external_name(f)}')"
        for f in FEATURES
    }
    return ", ".join(
        f"{field if f in TEXT_COLUMNS else number(field)} AS {f}"
        for f, field in fields.items()
    )


def unpivot(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and value ``x``, keeping the original columns."""
    return (
        "("
        + union(f"SELECT *, '@' AS column_name, @::DOUBLE AS x FROM {table}", columns)
        + ")"
    )


def pearson(a: str, b: str) -> str:
    """Build the Pearson correlation over rows where both values are non-null; null if either is constant in those rows."""
    both_vary = f"count(DISTINCT {a}) FILTER ({b} IS NOT NULL) > 1 AND count(DISTINCT {b}) FILTER ({a} IS NOT NULL) > 1"
    return f"CASE WHEN {both_vary} THEN corr({a}, {b}) END"


TERM_VALUE = f"""CASE t.feature WHEN 'intercept' THEN 1
    {render_per_column("WHEN '@' THEN c.@", NUMERIC_FEATURES, " ")}
    {render_per_column("WHEN '@' THEN if(c.@ IS NULL, NULL, coalesce(list_position(t.classes, c.@), 1) - 1)", TEXT_COLUMNS[1:], " ")}
    ELSE 0 END"""


def with_scores(table: str, version_filter: str = "t.model_version = '2.0.0'") -> str:
    """Build a subquery that scores distinct customers with each selected model, adding its version and probability ``p``."""
    return f"""(
        SELECT c.*, t.model_version, 1
            / (1 + exp(-sum(weight * ({TERM_VALUE} - center) / spread ORDER BY term_no))) AS p
        FROM {table} c, model_terms t WHERE {version_filter} GROUP BY ALL)"""


def metrics(table: str, group_by: str) -> str:
    """Build a subquery for the confusion matrix and rates at threshold 0.5, and the rank-sum AUC of ``p`` vs. ``exited``."""
    return f"""(
        SELECT {group_by}, count(*) AS cases, count(*) FILTER (exited = 1) AS churners,
            count(*) FILTER (exited = 1 AND p > 0.5) AS tp, count(*) FILTER (exited = 0 AND p > 0.5) AS fp,
            churners - tp AS fn, cases - churners - fp AS tn, (tp + tn) / cases AS accuracy,
            coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
                coalesce(tp / nullif(churners, 0), 0) AS recall_score,
            coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
            (sum(mid_rank * exited) - churners * (churners + 1) / 2)
                / nullif(churners * (cases - churners), 0) AS roc_auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY p)
                + (count(*) OVER (PARTITION BY {group_by}, p) - 1) / 2 AS mid_rank
            FROM {table})
        GROUP BY {group_by})"""


CUSTOMERS = nullify_non_finite("bank_customers")
LABELLED_CUSTOMERS = f"(FROM {CUSTOMERS} WHERE exited IN (0, 1))"
COMPLETE_CUSTOMERS = f"(FROM {CUSTOMERS} WHERE {IS_COMPLETE})"
PARSED_PAYLOADS = f"(SELECT *, {json_features('customer_data')} FROM prediction_log)"
LOG_DATE = "(ts AT TIME ZONE 'UTC')::DATE"
