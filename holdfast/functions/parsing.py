"""Expressions for parsing numbers, CSV fields and JSON. Functions take and return SQL strings."""

from holdfast.functions.numeric import finite_or_null
from holdfast.functions.sql import text

_NUMBER_PATTERN = text(r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z")
_CSV_FIELD_PATTERN = text(r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),')
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"


def is_number(cell: str) -> str:
    """Check whether the string is numeric: digits with an optional sign, fractional part and exponent."""
    return f"({cell} RLIKE {_NUMBER_PATTERN})"


def to_double(cell: str) -> str:
    """Parse a double, returning null for non-numeric input or overflow."""
    return (
        f"IF({is_number(cell)}, {finite_or_null(f'try_cast({cell} AS DOUBLE)')}, NULL)"
    )


def to_bigint(cell: str) -> str:
    """Parse a bigint, truncating any fractional part.

    Only scientific notation is cast through double, so long IDs do not lose precision.
    """
    return f"""CASE
        WHEN NOT {is_number(cell)} THEN NULL
        WHEN contains({cell}, 'e') OR contains({cell}, 'E') THEN try_cast(try_cast({cell} AS DOUBLE) AS BIGINT)
        ELSE try_cast(substring_index({cell}, '.', 1) AS BIGINT)
    END"""


def to_whole_number(cell: str) -> str:
    """Parse a bigint only if the value is a whole number: ``640.0`` becomes 640 and ``35.7`` becomes null."""
    return f"IF(try_cast({cell} AS DOUBLE) % 1 = 0, {to_bigint(cell)}, NULL)"


def cast_csv_field(cell: str, data_type: str) -> str:
    """Cast a CSV field to ``bigint``, ``double`` or ``string``. Empty fields become null."""
    if data_type == "string":
        return f"IF({cell} = '', NULL, {cell})"
    return {"bigint": to_bigint, "double": to_double}[data_type](cell)


def split_csv_line(line: str) -> str:
    """Split a CSV line into fields. The slower quote-aware regex runs only on lines that contain a quote."""
    unquoted = """IF(
        length(cell) > 1 AND startswith(cell, '"') AND endswith(cell, '"'),
        replace(substr(cell, 2, length(cell) - 2), '""', '"'),
        cell
    )"""
    return f"""IF(
        contains({line}, '"'),
        transform(regexp_extract_all(concat({line}, ','), {_CSV_FIELD_PATTERN}, 1), cell -> {unquoted}),
        split({line}, ',')
    )"""


def parse_json_envelope(document: str, fields: str) -> str:
    """Strictly parse a JSON object. Use ``unwrap_json_envelope`` to extract the result.

    ``from_json`` ignores trailing content after the first value. To detect it, the document is wrapped in an
    envelope object whose final sentinel field is parsed only if the document terminates correctly.
    """
    wrapped = f"""concat('{{"content":', {document}, ',"closed":true}}')"""
    schema = text(f"content STRUCT<{fields}>, closed BOOLEAN, corrupt STRING")
    return f"from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS})"


def unwrap_json_envelope(envelope: str) -> str:
    """Extract the struct from a ``parse_json_envelope`` result, or null if the document was null or malformed."""
    return f"IF({envelope}.closed AND {envelope}.corrupt IS NULL, {envelope}.content, NULL)"
