"""Build the data marts and write them to the warehouse."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planloom.detail.build import build_scratch_detail
from planloom.functions.expressions import literal
from planloom.functions.labels import is_approved
from planloom.marts import tables
from planloom.operators.joins import union_all
from planloom.schemas import (
    MART_SU_WP,
    MART_TABLES,
    MART_UP_LAB,
    MART_UP_WP,
    MART_WP_STATUSES,
    STATES,
    UNITS,
    UP,
    WP,
    WP_EDITOR,
    WP_UP,
    WP_UP_COMPLETE,
    TableSpec,
)
from planloom.session import run_concurrently
from planloom.sources.warehouse import Warehouse

# Maps each mart to its builder function and input detail tables.
BUILDERS = {
    MART_UP_LAB: (tables.up_lab, (UP,)),
    MART_WP_STATUSES: (tables.wp_statuses, (WP, STATES)),
    MART_SU_WP: (tables.su_wp, (WP, STATES, UNITS, WP_EDITOR)),
    MART_UP_WP: (tables.up_wp, (UP, WP_UP, WP, STATES)),
}

# One control total per mart, used to reconcile two builds.
CONTROL_TOTALS = {
    MART_UP_LAB: "sum(laboriousness)",
    MART_WP_STATUSES: f"count_if({is_approved('cop_state')})",
    MART_SU_WP: "sum(number_of_editors)",
    MART_UP_WP: "sum(annotated)",
}


def rebuild_marts(
    warehouse: Warehouse, marts: Collection[TableSpec] = MART_TABLES
) -> None:
    """Rebuild the given marts (all four by default) from the stored detail tables."""

    def write_mart(spec: TableSpec) -> None:
        builder, inputs = BUILDERS[spec]
        warehouse.table(spec).replace(builder(*warehouse.read_all(*inputs)))

    run_concurrently(warehouse.spark, *(partial(write_mart, spec) for spec in marts))


def build_scratch_marts(
    spark: SparkSession, data_dir: str, *marts: TableSpec
) -> Warehouse:
    """Build a scratch warehouse with the given marts and their upstream detail tables."""
    detail_specs = dict.fromkeys(table for spec in marts for table in BUILDERS[spec][1])
    warehouse = build_scratch_detail(spark, data_dir, *detail_specs)
    rebuild_marts(warehouse, marts)
    return warehouse


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all marts and return their row counts, first-column cardinality and control totals."""
    warehouse = build_scratch_marts(spark, data_dir, *MART_TABLES)
    summaries = (
        warehouse.read(spec).selectExpr(
            f"{literal(spec.name)} AS mart_name",
            "count(*) AS n_rows",
            f"count(DISTINCT {next(iter(spec.columns))}) AS n_keys",
            f"coalesce({CONTROL_TOTALS[spec]}, 0) AS control_total",
        )
        for spec in MART_TABLES
    )
    return union_all(*summaries)


def mart_up_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan mart, with approval state, credit total, year and level."""
    return build_scratch_marts(spark, data_dir, MART_UP_LAB).read(MART_UP_LAB)


def mart_wp_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the discipline mart, with state code, annotation and load timestamp."""
    return build_scratch_marts(spark, data_dir, MART_WP_STATUSES).read(MART_WP_STATUSES)


def mart_su_wp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of disciplines by unit and state, with annotation flag and editor link count."""
    return build_scratch_marts(spark, data_dir, MART_SU_WP).read(MART_SU_WP)


def mart_up_wp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of discipline and annotation counts per registry entry and state."""
    return build_scratch_marts(spark, data_dir, MART_UP_WP).read(MART_UP_WP)


def mart_su_wp_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unit mart with distinct editor counts, ignoring duplicates from repeated loads."""
    inputs = BUILDERS[MART_SU_WP][1]
    warehouse = build_scratch_detail(spark, data_dir, *inputs)
    return tables.su_wp(*map(warehouse.read, inputs), count_repeats=False)


def mart_up_wp_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan mart from the complete bridge table, with distinct discipline counts."""
    inputs = (UP, WP_UP_COMPLETE, WP, STATES)
    warehouse = build_scratch_detail(spark, data_dir, *inputs)
    return tables.up_wp(*map(warehouse.read, inputs), count_repeats=False)
