"""The ingestion queries in DuckDB SQL."""

from holdfast.queries.cleaning_sql import cleaned, filled
from holdfast.queries.features_sql import derived_features
from holdfast.queries.shared_sql import (
    AMOUNT_COLUMNS,
    FEATURES,
    NUMBER_PATTERN,
    SOURCE_COLUMNS,
    TEXT_COLUMNS,
    render_per_column,
    number,
    external_name,
    union,
)


def _cast_column(column: str) -> str:
    if column in TEXT_COLUMNS:
        return column
    if column in AMOUNT_COLUMNS:
        return f"{number(column)} AS {column}"
    integer_part = f"TRY_CAST(regexp_extract({column}, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1) AS BIGINT)"
    return f"coalesce({integer_part}, TRY_CAST(trunc({number(column)}) AS BIGINT)) AS {column}"


_LATIN_1 = "array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '')"
_CELLS = """[
    if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
    FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""
_HEADER_NAMES = [external_name(column) for column in SOURCE_COLUMNS]
_FILES = f"""
    files AS (
        SELECT file_id, received_at,
            [{_CELLS} FOR line IN regexp_split_to_array(body, '\\r?\\n') IF line <> ''] AS lines
        FROM (
            SELECT *, coalesce(regexp_replace(try(decode(content)), '^' || chr(65279), ''), {_LATIN_1}, '') AS body
            FROM customer_files)),
    cells AS (
        SELECT file_id, received_at, line_no,
            {", ".join(f"nullif(line[list_position(header, '{external_name(c)}')], '') AS {c}" for c in SOURCE_COLUMNS)}
        FROM (
            SELECT file_id, received_at, lines[1] AS header, unnest(lines) AS line,
                generate_subscripts(lines, 1) - 1 AS line_no
            FROM files)
        WHERE line_no > 0),
    records AS (SELECT file_id, received_at, line_no, {", ".join(map(_cast_column, SOURCE_COLUMNS))} FROM cells)"""
_IS_MISTYPED = (
    f"coalesce(bool_or(NOT regexp_full_match(c.@, {NUMBER_PATTERN})), false)::BIGINT"
)
_FILE_VALIDATION_RESULTS = f"""
    SELECT file_id, count(line_no) AS records,
        any_value(missing) AS missing_columns, any_value(extra) AS extra_columns,
        {render_per_column(_IS_MISTYPED, [c for c in SOURCE_COLUMNS if c not in TEXT_COLUMNS], " + ")} AS mistyped_columns,
        count(r.customer_id) - count(DISTINCT r.customer_id) AS duplicate_ids,
        count(*) FILTER ({number("c.credit_score")} NOT BETWEEN 300 AND 900)
            + count(*) FILTER ({number("c.age")} NOT BETWEEN 18 AND 100) AS range_errors,
        count(*) FILTER (c.geography NOT IN ('France', 'Germany', 'Spain'))
            + count(*) FILTER (c.gender NOT IN ('Female', 'Male')) AS category_errors,
        count(*) FILTER (r.balance < 0) AS negative_balances,
        coalesce(avg({number("c.exited")}) NOT BETWEEN 0.05 AND 0.5, false) AS unusual_churn,
        records > 0
            AND missing_columns + mistyped_columns + duplicate_ids + range_errors + category_errors = 0 AS accepted
    FROM (
        SELECT file_id, len([name FOR name IN {_HEADER_NAMES} IF name NOT IN coalesce(lines[1], [])]) AS missing,
            list_unique([name FOR name IN coalesce(lines[1], []) IF name NOT IN {_HEADER_NAMES}])::BIGINT AS extra
        FROM files)
    LEFT JOIN (cells c JOIN records r USING (file_id, line_no)) USING (file_id)
    GROUP BY file_id"""

READ_CUSTOMER_FILES = f"WITH {_FILES} SELECT * EXCLUDE (received_at) FROM records"

LOAD_CUSTOMER_FILES = f"WITH {_FILES} {_FILE_VALIDATION_RESULTS}"

_DAY_ROWS = """
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_date, '@' AS column_name,
        count(DISTINCT file_id) AS files,
        count(*) AS records, count(*) - count(@) AS missing, 100 * missing / count(*) AS missing_pct,
        missing_pct < 5 AS acceptable
    FROM records GROUP BY received_date"""

DAILY_DELIVERY_QUALITY = f"WITH {_FILES} {union(_DAY_ROWS, SOURCE_COLUMNS)}"

PREPARE_DATA_STAGES = f"""
    WITH {_FILES},
    loaded AS (FROM records WHERE file_id IN (SELECT file_id FROM ({_FILE_VALIDATION_RESULTS}) WHERE accepted)),
    filled AS ({filled("loaded", "file_id, line_no")})
    SELECT file_id, line_no, exited, credit_score_scaled, balance_scaled, geography_germany, tenure_balance_ratio,
        salary_group, engagement_score, is_high_value, age_zscore
    FROM ({cleaned("filled", "file_id, line_no")})
    JOIN ({derived_features("filled", "file_id, line_no")}) USING (file_id, line_no, exited)"""

_UPLOADS = f"""
    uploads AS (
        SELECT upload_id, lower(file_name) LIKE '%.csv' AS is_csv,
            [[trim(cell, e' \\t\\r') FOR cell IN string_split(line, ',')]
                FOR line IN string_split(content, e'\\n') IF regexp_matches(line, '\\S')] AS lines,
            [lower(name) FOR name IN lines[1]] AS header,
            [name FOR name IN {[external_name(f) for f in FEATURES]} IF lower(name) NOT IN header] AS missing
        FROM score_uploads)"""
_LAST_CELL = "nullif(line[len(header) + 1 - list_position(list_reverse(header), replace('@', '_', ''))], '') AS @"

COERCE_UPLOADS = f"""
    WITH {_UPLOADS}
    SELECT upload_id, line_no, {", ".join(map(_cast_column, FEATURES))}
    FROM (
        SELECT upload_id, line_no, {render_per_column(_LAST_CELL, FEATURES)}
        FROM (
            SELECT upload_id, header, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
            FROM uploads WHERE is_csv AND len(missing) = 0)
        WHERE line_no > 0)"""
