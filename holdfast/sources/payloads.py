"""Parsing and validation of customer JSON in scoring requests and logged prediction payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.customers import FEATURES, SCORING_RULES, SOURCE_HEADERS, COLUMN_TYPES
from holdfast.functions.parsing import (
    unwrap_json_envelope,
    parse_json_envelope,
    to_double,
    to_whole_number,
)
from holdfast.functions.rules import failed_columns
from holdfast.functions.sql import to_column_map, sql_struct
from holdfast.operators.frames import spread

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"

# Serializes a row's ten features to the JSON payload stored in the prediction log.
PAYLOAD_EXPR = (
    f"to_json({sql_struct(**{SOURCE_HEADERS[column]: column for column in FEATURES})})"
)


def _string_fields_ddl(features: Sequence[str]) -> str:
    # Read every field as a string, so that quoted numbers are accepted and one malformed field does not affect the rest.
    return ", ".join(f"{SOURCE_HEADERS[column]}: STRING" for column in features)


def with_payload_features(
    log_df: DataFrame, features: Sequence[str] = FEATURES, whole: Sequence[str] = ()
) -> DataFrame:
    """Add feature columns parsed from the JSON in ``customer_data``. Missing, null and malformed values become null.

    Numeric features are parsed as doubles, except those listed in ``whole``, which must be integers.
    """

    def build_feature_expr(column: str) -> str:
        parser = (
            str
            if COLUMN_TYPES[column] == "string"
            else to_whole_number if column in whole else to_double
        )
        return parser(f"_payload.{SOURCE_HEADERS[column]}")

    return (
        log_df.withColumns(
            to_column_map(
                _payload=parse_json_envelope(
                    "customer_data", _string_fields_ddl(features)
                )
            )
        )
        # The explode blocks predicate pushdown, which would otherwise repeat the JSON parse for each field.
        .withColumns(
            to_column_map(
                _payload=f"explode(array({unwrap_json_envelope('_payload')}))"
            )
        )
        .withColumns(
            to_column_map(**{column: build_feature_expr(column) for column in features})
        )
        .drop("_payload")
    )


def parse_logged_payloads(
    log_df: DataFrame, features: Sequence[str] = FEATURES, whole: Sequence[str] = ()
) -> DataFrame:
    """Return the logged predictions that have a payload, with its features parsed into columns."""
    return with_payload_features(
        spread(log_df.filter("customer_data IS NOT NULL")), features, whole
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate, parse and validate scoring requests. One invalid record rejects the entire request.

    Adds typed ``records`` and ``prediction_type``, plus a ``reason`` and any ``failed_fields`` for rejected requests.
    Only rejected requests keep their ``body``.
    """
    fields_ddl = _string_fields_ddl(FEATURES)
    parsers = {"string": str, "double": to_double, "bigint": to_whole_number}
    record_expr = sql_struct(
        **{
            column: parsers[COLUMN_TYPES[column]](f"item.{SOURCE_HEADERS[column]}")
            for column in FEATURES
        }
    )
    reason_expr = """CASE
        WHEN prediction_type IS NULL THEN 'unknown_endpoint'
        WHEN NOT readable THEN 'unreadable_body'
        WHEN records IS NULL OR cardinality(records) = 0 THEN 'no_records'
        WHEN cardinality(failed_fields) > 0 THEN 'invalid_records'
    END"""
    return (
        requests.select("request_id", "ts", "endpoint", "body")
        .dropDuplicates(["request_id"])
        .withColumns(
            to_column_map(
                prediction_type=f"decode(endpoint, '{SINGLE_ENDPOINT}', 'single', '{BATCH_ENDPOINT}', 'batch')",
                single=parse_json_envelope(
                    f"IF(endpoint = '{SINGLE_ENDPOINT}', body, NULL)", fields_ddl
                ),
                batch=parse_json_envelope(
                    f"IF(endpoint = '{BATCH_ENDPOINT}', body, NULL)",
                    f"customers: ARRAY<STRUCT<{fields_ddl}>>",
                ),
            )
        )
        .withColumns(
            to_column_map(
                single=unwrap_json_envelope("single"),
                batch=unwrap_json_envelope("batch"),
            )
        )
        .withColumns(
            to_column_map(
                readable="single IS NOT NULL OR batch IS NOT NULL",
                records=f"transform(IF(single IS NULL, batch.customers, array(single)), item -> {record_expr})",
            )
        )
        .withColumns(
            to_column_map(
                failed_fields=f"array_distinct(flatten(transform(records, r -> {failed_columns(SCORING_RULES, 'r')})))"
            )
        )
        .withColumns(to_column_map(reason=reason_expr))
        .selectExpr(
            "request_id",
            "ts",
            "endpoint",
            "prediction_type",
            "records",
            "reason",
            "failed_fields",
            "IF(reason IS NULL, NULL, body) AS body",
        )
    )


def explode_accepted_requests(validated_df: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per customer; ``item_no`` is the 0-based position in the request."""
    return (
        validated_df.filter("reason IS NULL")
        .selectExpr(
            "request_id",
            "ts",
            "prediction_type",
            "posexplode(records) AS (item_no, customer)",
        )
        .select("request_id", "item_no", "ts", "prediction_type", "customer.*")
    )


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests to quarantine, with their body, rejection reason and failed fields."""
    return validated_df.filter("reason IS NOT NULL").select(
        "request_id", "ts", "endpoint", "body", "reason", "failed_fields"
    )
