"""Helpers for building tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf

# Synthetic customer record that passes all validation rules.
BASE_CUSTOMER = {
    "row_no": 1,
    "customer_id": 1,
    "surname": "Example",
    "credit_score": 650,
    "geography": "France",
    "gender": "Female",
    "age": 40,
    "tenure": 5,
    "balance": 1000.0,
    "num_of_products": 1,
    "has_cr_card": 1,
    "is_active_member": 1,
    "estimated_salary": 50000.0,
    "exited": 0,
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2025-03-01 00:00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_customers(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build customers from ``BASE_CUSTOMER`` with the given column overrides and ``record_id`` starting at 0."""
    row_overrides = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    return frame(
        spark,
        "bank_customers",
        [
            {**BASE_CUSTOMER, "record_id": n, **overrides}
            for n, overrides in enumerate(row_overrides)
        ],
    )


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorting on floats last so rounding errors don't affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    sort_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding errors."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )
