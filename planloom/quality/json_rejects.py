"""Validate staging tables and quarantine rows whose JSON would fail strict parsing."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import aliased_columns
from planloom.operators.constraints import ConstraintError
from planloom.operators.joins import union_all
from planloom.operators.reuse import spread
from planloom.schemas import SU_WP, UP_DETAIL, WORK_PROGRAMS, TableSpec
from planloom.session import run_concurrently
from planloom.sources import staged
from planloom.sources.warehouse import Warehouse

PARSERS = {
    WORK_PROGRAMS: staged.parse_plans,
    SU_WP: staged.parse_units,
    UP_DETAIL: staged.parse_plan_details,
}

_IS_QUARANTINED = "outcome = 'quarantined'"


def screened(spec: TableSpec) -> TableSpec:
    """Return the spec of a validated copy, partitioned into ``passed`` and ``quarantined`` rows."""
    return replace(spec, layer="screened", partition_by=("outcome",)).with_columns(
        faults="ARRAY<STRUCT<location: STRING, reason: STRING, raw: STRING>>",
        outcome="STRING",
    )


def screen(warehouse: Warehouse, spec: TableSpec, strict: bool = False) -> DataFrame:
    """Split a staging table into passed and quarantined rows, and return the parse errors.

    Both partitions are written in a single pass, so no row can be lost between them. With
    ``strict``, any parse error raises :class:`ConstraintError` and nothing is published.
    """

    def raise_on_parse_error(df: DataFrame) -> None:
        error = (
            staged.extract_parse_errors(df.filter(_IS_QUARANTINED), spec)
            .drop("raw")
            .first()
        )
        if error:
            raise ConstraintError(f"faulty JSON text: {error.asDict()}")

    parsed_df = staged.with_parse_errors(
        PARSERS[spec](spread(warehouse.read(spec))), spec
    )
    table = warehouse.table(screened(spec))
    commit = table.replace(
        parsed_df.selectExpr(
            "*", "IF(size(faults) = 0, 'passed', 'quarantined') AS outcome"
        ),
        check=raise_on_parse_error if strict else None,
    )
    return staged.extract_parse_errors(table.read(commit).filter(_IS_QUARANTINED), spec)


def staging_json_rejects(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine staging rows with invalid JSON, and count them by location and reason.

    The reason is ``malformed``, ``wrong_shape`` or ``not_integer``.
    """
    warehouse = Warehouse.scratch(spark, data_dir, *PARSERS)
    error_dfs = run_concurrently(
        spark, *(partial(screen, warehouse, spec, strict) for spec in PARSERS)
    )
    return (
        union_all(*error_dfs)
        .groupBy(
            *aliased_columns(
                table_name="source", column_name="location", row_id="source_id"
            ),
            "reason",
        )
        .agg(*aliased_columns(n_rows="count(*)"))
    )
