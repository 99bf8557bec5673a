"""Data quality checks for typed tables: schema validation, rule violations, missing values and model readiness."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from holdfast.functions.numeric import (
    replace_non_finite_with_null,
    get_float_columns,
    is_finite,
    replace_nan_with_null,
    percent,
)
from holdfast.functions.parsing import is_number
from holdfast.functions.rules import ValidationRule, failed_columns
from holdfast.functions.sql import to_column_map, to_aliased_columns, quoted, text
from holdfast.operators.frames import aggregate_rows

MAX_MISSING_PCT = 10
MIN_CLASS_SHARE = 0.1
DROP_ABOVE_PCT = 50
INVESTIGATE_ABOVE_PCT = 20

# Accepted types for each expected type. Integer columns with missing values often arrive as doubles.
COMPATIBLE_TYPES = {
    "bigint": ("bigint", "int", "smallint", "tinyint", "double"),
    "double": ("double", "float"),
}


def schema_report(df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """Validate the schema against the ``expected`` types. Missing and mistyped columns fail; extra columns do not."""
    actual = dict(df.dtypes)

    def get_status(column: str) -> str:
        if column not in actual:
            return "missing"
        if column not in expected:
            return "extra"
        return (
            "ok"
            if actual[column]
            in COMPATIBLE_TYPES.get(expected[column], (expected[column],))
            else "mistyped"
        )

    row_exprs = [
        {
            "column_name": text(column),
            "expected_type": (
                text(expected[column]) if column in expected else "string(NULL)"
            ),
            "actual_type": text(actual[column]) if column in actual else "string(NULL)",
            "status": text(get_status(column)),
            "null_count": (
                f"count_if({quoted(column)} IS NULL)"
                if column in actual
                else "bigint(NULL)"
            ),
        }
        for column in {**expected, **actual}
    ]
    return aggregate_rows(replace_nan_with_null(df), row_exprs).withColumns(
        to_column_map(failed="status IN ('missing', 'mistyped')")
    )


def rule_violations(
    df: DataFrame, rule_sets: Mapping[str, Sequence[ValidationRule]]
) -> DataFrame:
    """Count the non-null, finite values ``checked`` by each rule and the ``violations`` among them."""
    row_exprs = [
        {
            "rule_set": text(name),
            "column_name": text(rule.column),
            "severity": text(rule.severity),
            "checked": f"count({quoted(rule.column)})",
            "violations": f"count_if(NOT {rule.holds()})",
        }
        for name, rules in rule_sets.items()
        for rule in rules
    ]
    return aggregate_rows(replace_non_finite_with_null(df), row_exprs).withColumns(
        to_column_map(passed="violations = 0")
    )


def with_failed_columns(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add ``failed``, listing the columns that violate a rule or are null, NaN or infinite. Values are unchanged."""
    return df.withColumns(
        to_column_map(failed=failed_columns(_with_finite_rules(df, rules)))
    )


def split_valid(
    df: DataFrame, rules: Sequence[ValidationRule]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows, adding ``failed_fields`` and a ``failures`` count to the invalid rows."""
    is_valid = " AND ".join(rule.holds() for rule in _with_finite_rules(df, rules))
    invalid_df = with_failed_columns(df.filter(f"({is_valid}) IS NOT TRUE"), rules)
    failure_details = to_column_map(
        failed_fields="array_join(failed, ',')", failures="size(failed)"
    )
    return df.filter(is_valid), invalid_df.withColumns(failure_details).drop("failed")


def _with_finite_rules(
    df: DataFrame, rules: Sequence[ValidationRule]
) -> list[ValidationRule]:
    float_columns = get_float_columns(df)
    return [
        *rules,
        *(
            ValidationRule(rule.column, is_finite("{}"))
            for rule in rules
            if rule.column in float_columns
        ),
    ]


def missing_values(df: DataFrame) -> DataFrame:
    """Report null/NaN counts and a recommendation for each affected column, with table totals under ``*``."""
    return with_recommendations(
        aggregate_rows(replace_nan_with_null(df), missing_value_agg_exprs(df.columns))
    )


def missing_value_agg_exprs(columns: Sequence[str]) -> list[dict[str, str]]:
    """Build the aggregate expressions for ``missing_values``. NaNs must already have been replaced with nulls."""
    null_conditions = {column: f"{quoted(column)} IS NULL" for column in columns}

    def build_row_exprs(name: str, conditions: Sequence[str]) -> dict[str, str]:
        missing_row_count = f"count_if({' OR '.join(conditions)})"
        return {
            "column_name": text(name),
            "missing_rows": missing_row_count,
            "missing_cells": " + ".join(
                f"count_if({condition})" for condition in conditions
            ),
            "missing_pct": f"coalesce({percent(missing_row_count, 'count(*)')}, 0D)",
        }

    return [
        *(
            build_row_exprs(column, [is_null])
            for column, is_null in null_conditions.items()
        ),
        build_row_exprs("*", list(null_conditions.values())),
    ]


def with_recommendations(report_df: DataFrame) -> DataFrame:
    """Filter a ``missing_value_agg_exprs`` report to the total and affected columns, and add recommended actions."""
    advice_expr = f"""CASE
        WHEN column_name = '*' THEN NULL
        WHEN missing_pct > {DROP_ABOVE_PCT} THEN 'drop'
        WHEN missing_pct > {INVESTIGATE_ABOVE_PCT} THEN 'investigate'
        ELSE 'impute'
    END"""
    return report_df.filter("missing_rows > 0 OR column_name = '*'").withColumns(
        to_column_map(advice=advice_expr)
    )


def _build_check(
    name: str, column: str, measure: str, fail_condition: str
) -> dict[str, str]:
    """Build the expressions for one report row. ``fail_condition`` is appended to ``measure``, e.g. ``> 0``."""
    return {
        "check_name": text(name),
        "column_name": text(column),
        "measure": f"double({measure})",
        "failed": f"(({measure}) {fail_condition}) IS TRUE",
    }


def _readiness_checks(df: DataFrame, label: str) -> list[dict[str, str]]:
    null_count = " + ".join(
        f"count_if({quoted(column)} IS NULL)" for column in df.columns
    )
    negatives, positives = (f"count_if({quoted(label)} = {value})" for value in (0, 1))
    minority_fraction = f"try_divide(least(nullif({negatives}, 0), nullif({positives}, 0)), {negatives} + {positives})"
    return [
        _build_check("empty_table", "*", "count(*)", "= 0"),
        _build_check("missing_values", "*", null_count, "> 0"),
        _build_check("class_balance", "*", minority_fraction, f"< {MIN_CLASS_SHARE}D"),
        *(
            _build_check(
                "infinite_values",
                column,
                f"count_if(abs({quoted(column)}) = double('inf'))",
                "> 0",
            )
            for column in get_float_columns(df)
        ),
    ]


def check_model_readiness(df: DataFrame, label: str) -> DataFrame:
    """Check for an empty table, missing values, infinities and class imbalance before modelling."""
    return aggregate_rows(replace_nan_with_null(df), _readiness_checks(df, label))


def check_table_quality(df: DataFrame, label: str, id_column: str) -> DataFrame:
    """Run the readiness checks, plus checks for duplicate rows and IDs, high null rates and mixed numbers and text."""
    normalized_df = replace_nan_with_null(df)
    checks = _readiness_checks(df, label)
    for column, data_type in df.dtypes:
        quoted_name = quoted(column)
        missing_pct = percent(f"count_if({quoted_name} IS NULL)", "count(*)")
        checks.append(
            _build_check("high_missing", column, missing_pct, f"> {MAX_MISSING_PCT}")
        )
        if data_type == "string":
            checks.append(
                _build_check(
                    "mixed_types",
                    column,
                    f"count_if({is_number(quoted_name)})",
                    f"NOT IN (0, count({quoted_name}))",
                )
            )

    def check_duplicates(check_name: str, input_df: DataFrame) -> DataFrame:
        counts_df = (
            input_df.selectExpr("struct(*) AS row")
            .groupBy("row")
            .agg(*to_aliased_columns(copies="count(*)"))
        )
        return aggregate_rows(
            counts_df,
            [_build_check(check_name, "*", "coalesce(sum(copies - 1), 0)", "> 0")],
        )

    reports = [
        aggregate_rows(normalized_df, checks),
        check_duplicates("duplicate_rows", normalized_df),
        check_duplicates("duplicate_ids", normalized_df.select(id_column).dropna()),
    ]
    return reduce(DataFrame.unionByName, reports)
