"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import json
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from planloom import schemas
from planloom.schemas import TableSpec
from planloom.sources.files import Folder
from planloom.sources.inputs import get_input_name
from planloom.sources.warehouse import Warehouse
from planloom.sql_forms import build_sql_query

INPUT_TABLES = (
    schemas.API_PAGES,
    schemas.API_DOCUMENTS,
    *schemas.STAGING_TABLES,
    schemas.EDITORS,
    schemas.UNITS,
)

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(9,2)": pa.decimal128(9, 2),
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
}


def day(offset: float) -> datetime:
    """Return the naive timestamp ``offset`` days after 2023-01-01."""
    return datetime(2023, 1, 1) + timedelta(days=offset)


def night(day_of_month: int) -> date:
    """Return a run date in January 2024."""
    return date(2024, 1, day_of_month)


def page(response_id: int, endpoint: str, run_day: int, body, minute: int = 0) -> tuple:
    """Build an ``api_pages`` row. A list body is wrapped as page results; a string is unchanged."""
    if isinstance(body, list):
        body = json.dumps({"count": len(body), "results": body})
    return (
        response_id,
        endpoint,
        1,
        night(run_day),
        1,
        datetime(2024, 1, run_day, 1, minute),
        body,
    )


def document(
    response_id: int, endpoint: str, run_day: int, body, key=None, minute: int = 0
) -> tuple:
    """Build an ``api_documents`` row, serializing the body as JSON unless it is a string."""
    text = body if isinstance(body, str) else json.dumps(body)
    return (
        response_id,
        endpoint,
        night(run_day),
        key,
        datetime(2024, 1, run_day, 1, minute),
        text,
    )


def create_arrow_table(columns: dict[str, str], rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, schema: TableSpec | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with a table spec or a DDL schema like ``"id BIGINT, title STRING"``."""
    if isinstance(schema, str):
        columns = dict(column.split() for column in schema.split(", "))
    else:
        columns = dict(schema.columns)
    return spark.createDataFrame(
        create_arrow_table(columns, rows), schemas.to_ddl(columns)
    )


def store(warehouse: Warehouse, spec: TableSpec, rows: Iterable[tuple]) -> None:
    """Append rows to a warehouse table."""
    warehouse.table(spec).append(create_df(warehouse.spark, spec, rows))


def write_tables(directory: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table as Parquet. Tables without rows are written empty."""
    for spec in INPUT_TABLES:
        table = create_arrow_table(dict(spec.columns), rows_by_table.get(spec.name, []))
        pq.write_table(table, directory / get_input_name(spec))
    return str(directory)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the input directory."""
    connection = duckdb.connect(config={"threads": 2})
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def run_named_sql(data_dir: str, name: str, columns: str = "*") -> list[tuple]:
    """Run a named SQL query in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_sql_query(name)).project(columns).fetchall()


def rows_of(result: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    if isinstance(result, DataFrame):
        result = (result.selectExpr(*columns) if columns else result).collect()
    return sorted(map(tuple, result), key=lambda row: [(v is not None, v) for v in row])


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-12)
            if isinstance(value, float)
            else value
        )

    assert rows_of(actual) == [
        tuple(map(approx_if_float, row)) for row in rows_of(expected)
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def failing_commits(table_name: str, committed: bool = False):
    """Inject a failure just before each commit to a table, or just after it if ``committed``."""
    original_publish = Folder.publish_line

    def failing_publish(folder: Folder, name: str, line: str) -> None:
        is_target_table = name.startswith(f"{table_name}/")
        if committed or not is_target_table:
            original_publish(folder, name, line)
        if is_target_table:
            raise InjectedFailure(name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_line", failing_publish)
        yield
