"""Validation of delivered CSV exports, per file and per day."""

from pyspark.sql import DataFrame

from holdfast.customers import (
    LABEL_COLUMN,
    LOAD_RULES,
    SOURCE_COLUMNS,
    SOURCE_HEADERS,
    COLUMN_TYPES,
)
from holdfast.functions.numeric import matching_names, percent
from holdfast.functions.parsing import is_number, cast_csv_field, to_whole_number
from holdfast.functions.sql import to_column_map, to_aliased_columns, text
from holdfast.functions.time import utc_date
from holdfast.sources.exports import Exports

# A file with a churn rate outside this range is flagged with a warning.
EXPECTED_CHURN_RATE_RANGE = (0.05, 0.5)
MAX_DAILY_MISSING_PCT = 5.0

_NUMERIC_COLUMNS = [
    column for column in SOURCE_COLUMNS if COLUMN_TYPES[column] != "string"
]
_RULE_GROUPS = {
    "range_errors": ("credit_score", "age"),
    "category_errors": ("geography", "gender"),
    "negative_balances": ("balance",),
}


def validate_exports(exports: Exports) -> DataFrame:
    """Validate each file, reporting its ``missing``, ``extra`` and ``mistyped`` columns and rule violation counts.

    A file is ``accepted`` if it has records and all source columns, with no non-numeric values in numeric columns,
    duplicate customer IDs or error-level load rule violations. Negative balances and unusual churn are only warnings.
    """
    expected_headers = f"array({', '.join(map(text, SOURCE_HEADERS.values()))})"
    count_columns = ("records", "duplicate_ids", *_RULE_GROUPS)
    error_count_expr = "cardinality(missing) + cardinality(mistyped) + duplicate_ids + range_errors + category_errors"
    return (
        exports.files.join(_compute_quality_metrics(exports.cells), "file_id", "left")
        .select(
            "file_id",
            "file_name",
            *to_aliased_columns(
                missing=f"array_except({expected_headers}, header)",
                extra=f"array_except(header, {expected_headers})",
                mistyped="coalesce(mistyped, array())",
                **{column: f"coalesce({column}, 0L)" for column in count_columns},
                churn_rate="churn_rate",
                unusual_churn="(churn_rate NOT BETWEEN {}D AND {}D) IS TRUE".format(
                    *EXPECTED_CHURN_RATE_RANGE
                ),
            ),
        )
        .withColumns(to_column_map(accepted=f"records > 0 AND {error_count_expr} = 0"))
    )


def _compute_quality_metrics(raw_df: DataFrame) -> DataFrame:
    parsed_df = raw_df.withColumns(
        to_column_map(
            **{
                f"{c}_number": f"IF({is_number(c)}, double({c}), NULL)"
                for c in _NUMERIC_COLUMNS
            }
        )
    )
    value_exprs = {
        c: f"{c}_number" if c in _NUMERIC_COLUMNS else cast_csv_field(c, "string")
        for c in SOURCE_COLUMNS
    }
    agg_exprs = {
        "records": "count(*)",
        "labels": f"count({value_exprs[LABEL_COLUMN]})",
        "churners": f"sum({value_exprs[LABEL_COLUMN]})",
        **{
            f"{c}_words": f"count_if({c} <> '' AND {value_exprs[c]} IS NULL)"
            for c in _NUMERIC_COLUMNS
        },
    }
    for name, columns in _RULE_GROUPS.items():
        rules = [rule for rule in LOAD_RULES if rule.column in columns]
        agg_exprs[name] = " + ".join(
            f"count_if(NOT {rule.holds(value_exprs[rule.column])})" for rule in rules
        )

    # Pre-aggregate by customer to detect duplicate IDs in the same pass and distribute large files across tasks.
    per_customer = parsed_df.groupBy(
        "file_id",
        "customer_id_number",
        *to_aliased_columns(exact_id=to_whole_number("customer_id")),
    )
    return (
        per_customer.agg(*to_aliased_columns(**agg_exprs))
        .groupBy("file_id")
        .agg(
            *to_aliased_columns(
                **{name: f"sum({name})" for name in ("records", *_RULE_GROUPS)},
                duplicate_ids="sum(IF(customer_id_number IS NULL, 0, records - 1))",
                mistyped=matching_names(
                    {SOURCE_HEADERS[c]: f"sum({c}_words) > 0" for c in _NUMERIC_COLUMNS}
                ),
                churn_rate="try_divide(sum(churners), sum(labels))",
            )
        )
    )


def compute_daily_missing_rates(
    exports: Exports, threshold_pct: float = MAX_DAILY_MISSING_PCT
) -> DataFrame:
    """Check the percentage of missing or unparseable values per delivery date and source column against a threshold."""
    daily_counts = (
        exports.records()
        .groupBy(*to_aliased_columns(received_date=utc_date("received_at")))
        .agg(
            *to_aliased_columns(
                files="count_if(line_no = 1)",
                records="count(*)",
                **{column: f"count(*) - count({column})" for column in SOURCE_COLUMNS},
            )
        )
    )
    return (
        daily_counts.unpivot(
            ["received_date", "files", "records"],
            list(SOURCE_COLUMNS),
            "column_name",
            "missing",
        )
        .select("received_date", "column_name", "files", "records", "missing")
        .withColumns(to_column_map(missing_pct=percent("missing", "records")))
        .withColumns(to_column_map(acceptable=f"missing_pct < {threshold_pct}"))
    )
