"""Schema, column roles and validation rules for the bank's customer table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.numeric import get_float_columns, is_finite
from holdfast.functions.rules import ValidationRule
from holdfast.functions.sql import quoted

KEY_COLUMN = "record_id"
LABEL_COLUMN = "exited"

# Maps each source column to its data type and its name in CSV headers and JSON payloads.
_SOURCE_COLUMN_SPECS = {
    "row_no": ("bigint", "RowNumber"),
    "customer_id": ("bigint", "CustomerId"),
    "surname": ("string", "Surname"),
    "credit_score": ("bigint", "CreditScore"),
    "geography": ("string", "Geography"),
    "gender": ("string", "Gender"),
    "age": ("bigint", "Age"),
    "tenure": ("bigint", "Tenure"),
    "balance": ("double", "Balance"),
    "num_of_products": ("bigint", "NumOfProducts"),
    "has_cr_card": ("bigint", "HasCrCard"),
    "is_active_member": ("bigint", "IsActiveMember"),
    "estimated_salary": ("double", "EstimatedSalary"),
    "exited": ("bigint", "Exited"),
}
SOURCE_COLUMNS = tuple(_SOURCE_COLUMN_SPECS)
COLUMN_TYPES = {
    column: data_type for column, (data_type, _) in _SOURCE_COLUMN_SPECS.items()
}
SOURCE_HEADERS = {
    column: header for column, (_, header) in _SOURCE_COLUMN_SPECS.items()
}

IDENTIFIER_COLUMNS = ("row_no", "customer_id", "surname")
FEATURES = tuple(
    column
    for column in SOURCE_COLUMNS
    if column not in (*IDENTIFIER_COLUMNS, LABEL_COLUMN)
)
CATEGORICAL_FEATURES = ("geography", "gender")
BINARY_FEATURES = ("has_cr_card", "is_active_member")
NUMERIC_FEATURES = tuple(
    column for column in FEATURES if column not in CATEGORICAL_FEATURES
)
NON_BINARY_NUMERIC_FEATURES = tuple(
    column for column in NUMERIC_FEATURES if column not in BINARY_FEATURES
)

# Edges of the right-closed age and credit score bins.
AGE_BIN_EDGES = (0, 30, 40, 50, 60, 100)
CREDIT_SCORE_BIN_EDGES = (0, 580, 670, 740, 850)

_VALID_COUNTRY_RULE = ValidationRule(
    "geography", "{} IN ('France', 'Germany', 'Spain')"
)
_VALID_GENDER_RULE = ValidationRule("gender", "{} IN ('Female', 'Male')")

# Validation rules applied when loading an export.
LOAD_RULES = (
    ValidationRule("credit_score", "{} BETWEEN 300 AND 900"),
    _VALID_COUNTRY_RULE,
    _VALID_GENDER_RULE,
    ValidationRule("age", "{} BETWEEN 18 AND 100"),
    ValidationRule("balance", "{} >= 0", severity="warning"),
)

# Validation rules a customer record must pass before scoring.
SCORING_RULES = (
    ValidationRule("credit_score", "{} BETWEEN 300 AND 850"),
    _VALID_COUNTRY_RULE,
    _VALID_GENDER_RULE,
    ValidationRule("age", "{} BETWEEN 18 AND 100"),
    ValidationRule("tenure", "{} BETWEEN 0 AND 10"),
    ValidationRule("balance", "{} >= 0"),
    ValidationRule("num_of_products", "{} BETWEEN 1 AND 4"),
    ValidationRule("has_cr_card", "{} IN (0, 1)"),
    ValidationRule("is_active_member", "{} IN (0, 1)"),
    ValidationRule("estimated_salary", "{} > 0"),
)

# Stricter ranges from the bank's data dictionary.
DATA_DICTIONARY_RULES = (
    ValidationRule("row_no", "{} > 0"),
    ValidationRule("customer_id", "{} > 0"),
    ValidationRule("surname", "char_length({}) BETWEEN 2 AND 50"),
    ValidationRule("credit_score", "{} BETWEEN 350 AND 850"),
    _VALID_COUNTRY_RULE,
    _VALID_GENDER_RULE,
    ValidationRule("age", "{} BETWEEN 18 AND 95"),
    ValidationRule("tenure", "{} BETWEEN 0 AND 10"),
    ValidationRule("balance", "{} >= 0"),
    ValidationRule("num_of_products", "{} BETWEEN 1 AND 4"),
    ValidationRule("has_cr_card", "{} IN (0, 1)"),
    ValidationRule("is_active_member", "{} IN (0, 1)"),
    ValidationRule("estimated_salary", "{} > 0"),
    ValidationRule("exited", "{} IN (0, 1)"),
)

# SQL expression that returns the label if it is 0 or 1, and null otherwise.
VALID_LABEL_EXPR = f"IF({LABEL_COLUMN} IN (0, 1), {LABEL_COLUMN}, NULL)"


def filter_labelled_customers(customers: DataFrame) -> DataFrame:
    """Return customers with a valid churn label (0 or 1)."""
    if LABEL_COLUMN not in customers.columns:
        raise ValueError(f"The input lacks the label column {LABEL_COLUMN!r}")
    return customers.filter(f"{LABEL_COLUMN} IN (0, 1)")


def filter_identified_customers(customers: DataFrame) -> DataFrame:
    """Return labelled customers whose non-null ``row_no`` and ``customer_id`` link them to the source export."""
    return filter_labelled_customers(customers).filter(
        "row_no IS NOT NULL AND customer_id IS NOT NULL"
    )


def complete(customers: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Drop customers with a null, NaN or infinite value in any of ``columns``."""
    float_cols = get_float_columns(customers)
    conditions = [
        is_finite(quoted(name)) if name in float_cols else f"{quoted(name)} IS NOT NULL"
        for name in columns
    ]
    return customers.filter(" AND ".join(conditions) or "true")
