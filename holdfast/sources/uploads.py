"""Lenient parsing of CSV files uploaded for scoring."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from holdfast.customers import FEATURES, SOURCE_HEADERS, COLUMN_TYPES
from holdfast.functions.numeric import matching_names
from holdfast.functions.parsing import cast_csv_field
from holdfast.functions.sql import to_column_map, to_aliased_columns, text
from holdfast.operators.frames import explode_data_lines

_IS_CSV = "file_name RLIKE " + text(r"(?i)\.csv\z")
_NON_BLANK_PATTERN = text(r"(?U)\S")
_TRIM_CHARS = text(" \t\r")


def _with_lines_and_positions(uploads: DataFrame) -> DataFrame:
    """Add the non-blank ``lines`` and the ``positions`` of the features in the header (-1 for a missing feature)."""
    header_line = f"translate(get(lines, 0), '{ascii_uppercase}', '{ascii_lowercase}')"
    positions = [
        f"coalesce(size(header) - nullif(int(array_position(header, {text(SOURCE_HEADERS[column].lower())})), 0), -1)"
        for column in FEATURES
    ]
    return (
        uploads.withColumns(
            to_column_map(
                lines=f"filter(split(content, '\\n'), line -> line RLIKE {_NON_BLANK_PATTERN})"
            )
        )
        # Reverse the header, so that a duplicate column name resolves to its last occurrence.
        .withColumns(
            to_column_map(
                header=f"reverse(transform(split({header_line}, ','), name -> btrim(name, {_TRIM_CHARS})))"
            )
        ).withColumns(to_column_map(positions=f"array({', '.join(positions)})"))
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each data line into typed features, keyed by ``upload_id`` and ``line_no``. Ranges are not validated.

    Headers match case-insensitively in any order, fields are trimmed, and fractions in integer columns are truncated.
    """
    lines_expr = "IF(array_contains(positions, -1), NULL, lines)"
    lines_df = explode_data_lines(
        _with_lines_and_positions(uploads.filter(_IS_CSV)),
        lines_expr,
        keep=["upload_id", "positions"],
    )
    field_exprs = {
        column: f"btrim(get(cells, positions[{index}]), {_TRIM_CHARS})"
        for index, column in enumerate(FEATURES)
    }
    return (
        lines_df.withColumns(to_column_map(cells="split(line, ',')"))
        .select("upload_id", "line_no", *to_aliased_columns(**field_exprs))
        .withColumns(
            to_column_map(
                **{
                    column: cast_csv_field(column, COLUMN_TYPES[column])
                    for column in FEATURES
                }
            )
        )
    )


def skipped_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that yield no records, with the ``reason`` and any ``missing_columns``."""
    missing_columns = matching_names(
        {
            SOURCE_HEADERS[column]: f"positions[{index}] < 0"
            for index, column in enumerate(FEATURES)
        }
    )
    reason_expr = f"""CASE
        WHEN NOT {_IS_CSV} THEN array(struct('not_csv', array()))
        WHEN header IS NULL THEN array(struct('empty', array()))
        WHEN array_contains(positions, -1) THEN array(struct('missing_columns', {missing_columns}))
        WHEN size(lines) = 1 THEN array(struct('no_records', array()))
    END"""
    return _with_lines_and_positions(uploads).selectExpr(
        "upload_id", f"inline({reason_expr}) AS (reason, missing_columns)"
    )
