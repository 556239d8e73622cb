"""Read input tables with explicit schemas from a directory with one ``NAME.parquet`` per table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import literal
from planloom.schemas import EDITORS, UNITS, TableSpec, to_ddl
from planloom.session import configure_session

# Run timestamp used when the caller provides none. It is fixed so that such runs are comparable.
DEFAULT_RUN_TS = datetime(2024, 1, 17, 4)

# These two dimensions are snapshots from a previous run and have their own file names.
_FILE_NAMES = {EDITORS.name: "stored_editors", UNITS.name: "stored_units"}


def get_input_name(spec: TableSpec) -> str:
    """Return a table's file name in the input directory."""
    return f"{_FILE_NAMES.get(spec.name, spec.name)}.parquet"


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read one table from the input directory."""
    return (
        configure_session(spark)
        .read.schema(to_ddl(spec.columns))
        .parquet(f"{data_dir}/{get_input_name(spec)}")
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several tables from the input directory, in the order given."""
    return [read_input(spark, data_dir, spec) for spec in specs]


def create_report_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame from SQL literals, avoiding Python workers."""
    row_literals = [
        ", ".join("NULL" if value is None else literal(value) for value in row)
        for row in rows
    ]
    values_sql = ", ".join(
        f"({row_sql})"
        for row_sql in row_literals or [", ".join(["NULL"] * len(columns))]
    )
    select_sql = ", ".join(
        f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in columns.items()
    )
    return spark.sql(
        f"SELECT {select_sql} FROM VALUES {values_sql} AS figures({', '.join(columns)}) LIMIT {len(row_literals)}"
    )
