"""Export the marts as CSV files for dashboard tools that cannot read the warehouse."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from planloom.functions.expressions import struct
from planloom.marts.build import build_scratch_marts
from planloom.operators.constraints import ConstraintError
from planloom.schemas import MART_TABLES, TableSpec, to_ddl
from planloom.session import run_concurrently, new_scratch_path
from planloom.sources.files import Folder
from planloom.sources.inputs import create_report_df
from planloom.sources.warehouse import Warehouse

# Quotes are doubled as in RFC 4180, whitespace is preserved, and null differs from an empty string.
# A string of one or more backslashes and N (like the null marker) is escaped with an extra backslash.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read an exported mart, unescaping strings that resemble the null marker."""
    df = spark.read.schema(to_ddl(spec.columns)).options(**CSV_OPTIONS).csv(path)
    return _replace_in_string_columns(df, spec, r"^\\(\\+N)\z", "$1")


def export_csv(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write each mart to a new ``<output_dir>/<mart>`` directory and return the row counts.

    Each mart is written to a hidden temporary path and renamed only after a round-trip check of
    its row count and checksum. On a mismatch the temporary output is left in place and
    :class:`ConstraintError` is raised.
    """
    spark = warehouse.spark
    output_folder = Folder(warehouse.spark, output_dir)

    def export_mart(spec: TableSpec) -> tuple:
        temp_path = f"_drafts/{uuid.uuid4().hex}"
        mart_df = warehouse.read(spec)
        escaped_df = _replace_in_string_columns(mart_df, spec, r"^(\\+N)\z", r"\\$1")
        escaped_df.write.options(**CSV_OPTIONS).csv(f"{output_folder.root}/{temp_path}")
        checksum_expr = (
            f"sum(CAST(xxhash64(to_json({struct(spec.columns)})) AS DECIMAL(28,0)))"
        )
        expected, actual = (
            df.selectExpr("count(*)", checksum_expr).first()
            for df in (
                mart_df,
                read_csv(spark, f"{output_folder.root}/{temp_path}", spec),
            )
        )
        if actual != expected:
            raise ConstraintError(f"{spec.name} does not read back as it was written")
        output_folder.rename(temp_path, spec.name)
        return spec.name, actual[0], True

    report_rows = run_concurrently(
        spark, *(partial(export_mart, spec) for spec in MART_TABLES)
    )
    columns = {"mart_name": "STRING", "n_rows": "BIGINT", "is_identical": "BOOLEAN"}
    return create_report_df(spark, columns, report_rows)


def _replace_in_string_columns(
    df: DataFrame, spec: TableSpec, pattern: str, replacement: str
) -> DataFrame:
    string_columns = (
        name for name, data_type in spec.columns.items() if data_type == "STRING"
    )
    return df.withColumns(
        {name: regexp_replace(name, pattern, replacement) for name in string_columns}
    )


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts as CSV and return each one's row count and round-trip check result."""
    warehouse = build_scratch_marts(spark, data_dir, *MART_TABLES)
    return export_csv(warehouse, new_scratch_path(spark, "marts"))
