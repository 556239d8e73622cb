"""Test that every query with a reference SQL implementation returns the same result as that SQL."""

from __future__ import annotations

import importlib
import inspect
import json
from functools import partial
from pathlib import Path

import pytest

import planloom
from planloom.session import run_concurrently
from planloom.sql_forms import has_sql_query, build_sql_query
from tests.support import assert_same_rows, connect_duckdb

# These loads serialize nested values as JSON, so key order and whitespace may differ from the SQL.
JSON_RESERIALIZING_LOADS = {
    "load_plan_details",
    "load_plan_versions",
    "load_unit_programs",
    "reload_unit_programs",
}


def one_spelling(value):
    is_nested_json = isinstance(value, str) and value.startswith(("[", '{"'))
    return json.dumps(json.loads(value), sort_keys=True) if is_nested_json else value


def find_queries_with_sql():
    root = Path(planloom.__file__).parent
    for file in sorted(
        file
        for sql_dir in root.glob("*/sql")
        for file in sql_dir.parent.glob("[!_]*.py")
    ):
        module = importlib.import_module(f"planloom.{file.parent.name}.{file.stem}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_query = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_query
                and function.__module__ == module.__name__
                and has_sql_query(name)
            ):
                yield pytest.param(function, id=name)


def compare_with_sql(spark, query, data_dir: str) -> None:
    result = query(spark, data_dir)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_sql_query(query.__name__))
        assert result.columns == expected.columns
        actual_rows, expected_rows = result.collect(), expected.fetchall()
    if query.__name__ in JSON_RESERIALIZING_LOADS:
        actual_rows, expected_rows = (
            [map(one_spelling, row) for row in rows]
            for rows in (actual_rows, expected_rows)
        )
    assert_same_rows(actual_rows, expected_rows)


@pytest.mark.parametrize("query", list(find_queries_with_sql()))
def test_query_matches_reference_sql(spark, given_tables, odd_tables, query):
    compare = partial(compare_with_sql, spark, query)
    run_concurrently(spark, lambda: compare(given_tables), lambda: compare(odd_tables))
