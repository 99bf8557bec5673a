"""DuckDB SQL reference implementations of the cleaning queries."""

from holdfast.queries.shared_sql import (
    CUSTOMERS,
    LABELLED_CUSTOMERS,
    MEASURES,
    NUMERIC_FEATURES,
    PARSED_PAYLOADS,
    TERM_VALUE,
    render_per_column,
)


def _mode(table: str) -> str:
    return f"(SELECT @ FROM {table} WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"


def _median(table: str) -> str:
    return f"(SELECT median(@::DOUBLE) FROM {table})"


def filled(table: str, key_columns: str) -> str:
    """Build a query that selects customers with IDs and a valid label and imputes their missing values."""
    country_median_expr = "CASE WHEN geography IS NOT NULL THEN median(@::DOUBLE) OVER (PARTITION BY geography) END"
    country_impute_expr = f"coalesce(@, {country_median_expr}, {_median('kept')}) AS @"
    global_impute_expr = f"coalesce(@, {_median('kept')}) AS @"
    return f"""
        WITH kept AS (FROM {table} WHERE row_no IS NOT NULL AND customer_id IS NOT NULL AND exited IN (0, 1))
        SELECT {key_columns}, {render_per_column(country_impute_expr, ["credit_score"])},
            {render_per_column(f"coalesce(@, {_mode('kept')}, 'Unknown') AS @", ["geography", "gender"])},
            {render_per_column(global_impute_expr, ["age", "tenure"])}, coalesce(balance, 0) AS balance, {render_per_column(global_impute_expr, ["num_of_products"])},
            {render_per_column(f"coalesce(@, {_mode('kept')}, 0) AS @", ["has_cr_card"])},
            coalesce(is_active_member, 0) AS is_active_member, {render_per_column(country_impute_expr, ["estimated_salary"])}, exited
        FROM kept"""


def cleaned(table: str, key_columns: str) -> str:
    """Build a query that scales and encodes an imputed customer table."""
    return f"""
        SELECT {key_columns},
            {render_per_column("coalesce((@ - avg(@) OVER ()) / nullif(stddev_pop(@) OVER (), 0), 0) AS @_scaled", MEASURES)},
            (geography = 'Germany')::INT AS geography_germany, (geography = 'Spain')::INT AS geography_spain,
            (gender = 'Male')::INT AS gender_male, has_cr_card, is_active_member, exited
        FROM {table}"""


FILL_MISSING_VALUES = filled(CUSTOMERS, "record_id")

CLEAN_CUSTOMERS = cleaned(f"({FILL_MISSING_VALUES})", "record_id")

_CATEGORICAL_COLUMNS = ("has_cr_card", "is_active_member", "geography", "gender")
_FILLS = f"""
    {render_per_column(f"coalesce(@, {_median('c')}) AS @", MEASURES)}, {render_per_column(f"coalesce(@, {_mode('c')}) AS @", _CATEGORICAL_COLUMNS)}"""
_SCALED = "(@ - (SELECT avg(@) FROM fitted)) / (SELECT coalesce(nullif(stddev_pop(@), 0), 1) FROM fitted) AS @_scaled"
_INDICATOR = """
    CASE WHEN @ IN (SELECT @ FROM fitted) AND @ > (SELECT min(@) FROM fitted) THEN '@_' || @ END AS @_indicator"""

APPLY_SAVED_PREPROCESSOR = f"""
    WITH c AS {CUSTOMERS}, fitted AS (SELECT {_FILLS} FROM c)
    SELECT prediction_id, {render_per_column(_SCALED, MEASURES)}, {render_per_column("@::BIGINT AS @", _CATEGORICAL_COLUMNS[:2])},
        {render_per_column(_INDICATOR, _CATEGORICAL_COLUMNS[2:])}
    FROM (SELECT prediction_id, {_FILLS} FROM {PARSED_PAYLOADS} WHERE customer_data IS NOT NULL)"""

_CLASSES = render_per_column(
    "list(DISTINCT @ ORDER BY @) FILTER (@ IS NOT NULL) AS @_classes",
    _CATEGORICAL_COLUMNS[2:],
)
_SPARSE_VECTOR = """struct_pack(
    size := len(@_classes) - 1, indices := [n FOR n IN range(len(@_classes) - 1) IF @_classes[n + 2] = @]
) AS @_one_hot"""

ONE_HOT_CUSTOMERS = f"""
    WITH c AS {CUSTOMERS}
    SELECT record_id, {render_per_column(_SPARSE_VECTOR, _CATEGORICAL_COLUMNS[2:])}
    FROM (SELECT record_id, {_FILLS} FROM c), (SELECT {_CLASSES} FROM c)"""

TRAINING_MATRIX = f"""
    WITH c AS {LABELLED_CUSTOMERS}
    SELECT record_id, {render_per_column(f"coalesce(@, {_median('c')}) AS @", NUMERIC_FEATURES[:1])},
        {render_per_column(f"list_position(@_classes, coalesce(@, {_mode('c')})) - 1 AS @_code", _CATEGORICAL_COLUMNS[2:])},
        {render_per_column(f"coalesce(@, {_median('c')}) AS @", NUMERIC_FEATURES[1:])}, exited
    FROM c, (SELECT {_CLASSES} FROM c)"""

ALIGN_FEATURES = f"""
    SELECT record_id, feature, term_no, ({TERM_VALUE} - center) / spread AS scaled_value
    FROM {CUSTOMERS} c, model_terms t WHERE model_version = '2.1.0' AND feature <> 'intercept'"""
