"""Test that every query with a DuckDB reference statement matches it on tables that include edge-case rows."""

import importlib
import inspect
import pkgutil

import pytest

import holdfast.queries
from tests.support import assert_results_equal, run_sql


def _queries_with_sql():
    module_names = {
        module.name for module in pkgutil.iter_modules(holdfast.queries.__path__)
    }
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        module, sql_module = (
            importlib.import_module(f"holdfast.queries.{submodule}")
            for submodule in (name, f"{name}_sql")
        )
        for query_name, query in inspect.getmembers(module, inspect.isfunction):
            is_query = (
                query.__module__ == module.__name__ and not query_name.startswith("_")
            )
            if is_query and hasattr(sql_module, query_name.upper()):
                yield pytest.param(
                    query, getattr(sql_module, query_name.upper()), id=query_name
                )


@pytest.mark.parametrize(("query", "statement"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, odd_dir, query, statement):
    expected = run_sql(odd_dir, statement)
    assert len(expected) > 0
    assert_results_equal(query(spark, odd_dir), expected)
