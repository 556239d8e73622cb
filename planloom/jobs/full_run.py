"""End-to-end warehouse job, from landed responses through staging and detail tables to marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from planloom.detail.build import build_detail
from planloom.functions.expressions import aliased_columns
from planloom.marts.build import rebuild_marts
from planloom.quality.worklists import get_plans_to_fetch
from planloom.schemas import (
    API_DOCUMENTS,
    API_PAGES,
    DETAIL_TABLES,
    EDITORS,
    MART_TABLES,
    MART_UP_WP,
    STAGING_TABLES,
    SU_WP,
    UNITS,
    UP_DESCRIPTION,
    UP_DETAIL,
    WORK_PROGRAMS,
)
from planloom.session import run_concurrently
from planloom.sources.inputs import DEFAULT_RUN_TS
from planloom.sources.warehouse import Warehouse
from planloom.staging import loads

INPUTS = (
    API_PAGES,
    API_DOCUMENTS,
    WORK_PROGRAMS,
    SU_WP,
    UP_DETAIL,
    UP_DESCRIPTION,
    EDITORS,
    UNITS,
)


def run_warehouse(
    spark: SparkSession, warehouse_dir: str, run_ts: datetime
) -> Warehouse:
    """Load all landed run dates into staging, then rebuild the detail layer and marts.

    Each layer reads only the persisted upstream layer, and starts only if that layer succeeded.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for spec in (*STAGING_TABLES, *DETAIL_TABLES, *MART_TABLES):
        warehouse.table(spec).create()
    load_staging(warehouse)
    build_detail(warehouse, run_ts)
    rebuild_marts(warehouse)
    return warehouse


def load_staging(warehouse: Warehouse) -> None:
    """Load pending responses into the three staging tables that feed the detail layer."""
    # Details were requested for the plans known before these pages arrived.
    worklist_df = get_plans_to_fetch(warehouse.read(WORK_PROGRAMS))
    run_concurrently(
        warehouse.spark,
        lambda: loads.PLANS.catch_up(warehouse),
        lambda: loads.UNITS.catch_up(warehouse),
        lambda: loads.PLAN_DETAILS.catch_up(
            warehouse, worklist=lambda run_date: worklist_df
        ),
    )


def warehouse_full_run(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Run the warehouse end to end, and return the plan mart's totals per state."""
    warehouse = run_warehouse(
        spark, Warehouse.scratch(spark, data_dir, *INPUTS).root, run_ts
    )
    aggregations = aliased_columns(
        n_plans="count(*)", n_disciplines="sum(state_count)", annotated="sum(annotated)"
    )
    return warehouse.read(MART_UP_WP).groupBy("state_name").agg(*aggregations)
