"""The full nightly pipeline: all staging loads, the detail layer, all marts and the worklists.

Each step starts only if its upstream steps have succeeded. Loads checkpoint their own progress,
and appending the table sizes marks a run date as complete.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planloom.detail.build import build_detail, table_sizes
from planloom.functions.expressions import literal
from planloom.jobs import worklists
from planloom.marts.build import rebuild_marts
from planloom.marts.share_marts import compute_control_totals, rebuild_share_marts
from planloom.operators.constraints import require_unique
from planloom.operators.joins import union_all
from planloom.quality.worklists import MARKUP_INPUTS, get_plans_to_fetch
from planloom.schemas import (
    API_DOCUMENTS,
    API_PAGES,
    DETAIL_TABLES,
    EDITORS,
    EVALUATION_TOOLS,
    MART_TABLES,
    PRACTICE,
    STAGING_TABLES,
    SU_WP,
    UNITS,
    UP_DESCRIPTION,
    UP_DETAIL,
    WORK_PROGRAMS,
    WP_DETAIL,
    WP_MARKUP,
    TableSpec,
)
from planloom.session import run_concurrently
from planloom.sources.inputs import DEFAULT_RUN_TS
from planloom.sources.responses import list_run_dates
from planloom.sources.warehouse import Warehouse
from planloom.staging import disciplines, loads
from planloom.staging.intake import Batch, count_responses_by_run_date

# Times of day used to timestamp staged disciplines (LOAD_TIME) and detail and mart rows (RUN_TIME).
LOAD_TIME, RUN_TIME = time(1), time(4)

LOADED_TABLES = (
    PRACTICE,
    WORK_PROGRAMS,
    SU_WP,
    EVALUATION_TOOLS,
    UP_DETAIL,
    WP_DETAIL,
    WP_MARKUP,
)
LANDING_TABLES = (API_PAGES, API_DOCUMENTS)
SHARE_INPUTS = (
    *LANDING_TABLES,
    WORK_PROGRAMS,
    SU_WP,
    UP_DETAIL,
    UP_DESCRIPTION,
    WP_DETAIL,
)
INPUTS = (*SHARE_INPUTS, WP_MARKUP, EVALUATION_TOOLS, EDITORS, UNITS)

TABLE_SIZES = TableSpec(
    "reports",
    "table_sizes",
    {
        "run_date": "DATE",
        "table_name": "STRING",
        "n_rows": "BIGINT",
        "n_keys": "BIGINT",
    },
    rebalance=True,
)


def run_night(
    spark: SparkSession, warehouse_dir: str, run_date: date, with_shares: bool = True
) -> None:
    """Run the full pipeline for one landed run date, skipping it if it is already complete.

    If late responses have arrived for a completed run date, they are loaded and the downstream
    layers are rebuilt, timestamped with the latest completed run date. The share marts hold only
    current state, so a backfill can pass ``with_shares=False`` for all but its last run date.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_log = warehouse.table(TABLE_SIZES)
    run_dates = {run_date, *map(date.fromisoformat, run_log.head().nights)}
    batch = _batch(warehouse, run_dates)
    if run_log.finished(batch.step):
        return
    worklists.store_opening_lists(warehouse)
    run_concurrently(
        spark,
        lambda: loads.PRACTICES.catch_up(warehouse, run_dates),
        lambda: loads.TOOLS.catch_up(warehouse, run_dates),
        lambda: _load_markup(warehouse, run_dates),
        lambda: _load_share_inputs(warehouse, run_dates),
    )
    check_unique_keys(warehouse, STAGING_TABLES)
    build_detail(warehouse, datetime.combine(batch.night, RUN_TIME))
    check_unique_keys(warehouse, DETAIL_TABLES)
    run_concurrently(
        spark,
        lambda: rebuild_marts(warehouse),
        lambda: worklists.store_worklists(warehouse, batch.night),
        lambda: with_shares and rebuild_share_marts(warehouse, batch.night),
    )
    sizes_df = table_sizes(warehouse, (*LOADED_TABLES, *DETAIL_TABLES, *MART_TABLES))
    report_df = sizes_df.selectExpr("*", f"{literal(batch.night)} AS run_date")
    run_log.append(report_df, batch.step, batch.night)


def publish_share_marts(
    spark: SparkSession, warehouse_dir: str, run_date: date
) -> None:
    """Load the inputs of the dashboard's share marts for all landed run dates, then rebuild them."""
    warehouse = Warehouse(spark, warehouse_dir)
    _load_share_inputs(warehouse, _get_landed_nights(warehouse))
    check_unique_keys(warehouse, [UP_DESCRIPTION])
    rebuild_share_marts(warehouse, run_date)


def store_nightly_worklists(
    spark: SparkSession, warehouse_dir: str, run_date: date
) -> None:
    """Load the worklist inputs for one landed run date, then write the worklists."""
    warehouse = Warehouse(spark, warehouse_dir)
    worklists.store_opening_lists(warehouse)
    run_concurrently(
        spark,
        lambda: loads.PLANS.catch_up(warehouse, [run_date]),
        lambda: _load_markup(warehouse, [run_date]),
    )
    worklists.store_worklists(warehouse, run_date)


def check_unique_keys(warehouse: Warehouse, specs: Collection[TableSpec]) -> None:
    """Check each full table with a unique key, raising ``ConstraintError`` on duplicate keys."""
    checks = (
        partial(require_unique, warehouse.read(spec), spec.key)
        for spec in specs
        if spec.unique
    )
    run_concurrently(warehouse.spark, *checks)


def _get_landed_nights(warehouse: Warehouse) -> list[date]:
    return list_run_dates(*warehouse.read_all(*LANDING_TABLES))


def _batch(warehouse: Warehouse, run_dates: Collection[date]) -> Batch:
    """Return the latest run date's batch. Its step id changes when any of the dates gets new data."""
    response_counts = count_responses_by_run_date(
        union_all(*warehouse.read_all(*LANDING_TABLES))
    )
    return Batch(
        f"night-{max(run_dates)}-{sum(response_counts.get(run_date, 0) for run_date in run_dates)}",
        max(run_dates),
    )


def _load_markup(warehouse: Warehouse, run_dates: Collection[date]) -> None:
    loads.MARKUP.catch_up(
        warehouse, run_dates, partial(worklists.requested_codes, warehouse)
    )


def _load_share_inputs(warehouse: Warehouse, run_dates: Collection[date]) -> None:
    """Load plans and units, and then the two tables that depend on the plans."""
    plan_batches, _ = run_concurrently(
        warehouse.spark,
        lambda: loads.PLANS.catch_up(warehouse, run_dates),
        lambda: loads.UNITS.catch_up(warehouse, run_dates),
    )
    plans_table = warehouse.table(WORK_PROGRAMS)

    def get_plans_known_before(run_date: date) -> DataFrame:
        return get_plans_to_fetch(plans_table.read(plans_table.head().before(run_date)))

    def extract_disciplines() -> None:
        for run_date in sorted(run_dates):
            # The step id includes the latest plan step, so reloading plans also reloads disciplines.
            plan_steps = [
                batch.step for batch in plan_batches if batch.night <= run_date
            ]
            batch = Batch("-after-".join([str(run_date), *plan_steps[-1:]]), run_date)
            disciplines.append_new_disciplines(
                warehouse, datetime.combine(run_date, LOAD_TIME), batch
            )

    load_plan_details = partial(
        loads.PLAN_DETAILS.catch_up, warehouse, run_dates, get_plans_known_before
    )
    run_concurrently(warehouse.spark, load_plan_details, extract_disciplines)


def nightly_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every landed run date; return each table's row and distinct id counts per run."""
    warehouse = Warehouse.scratch(spark, data_dir, *INPUTS)
    run_dates = _get_landed_nights(warehouse)
    for run_date in run_dates:
        run_night(
            spark, warehouse.root, run_date, with_shares=run_date == run_dates[-1]
        )
    return warehouse.read(TABLE_SIZES)


def build_share_marts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_TS.date()
) -> DataFrame:
    """Load all run dates, publish the eight share marts, and return their control totals."""
    warehouse = Warehouse.scratch(spark, data_dir, *SHARE_INPUTS)
    publish_share_marts(spark, warehouse.root, run_date)
    return compute_control_totals(warehouse)


def publish_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the worklists for every run date, and return them with each key's listed-since date."""
    warehouse = Warehouse.scratch(
        spark, data_dir, *LANDING_TABLES, UP_DETAIL, *MARKUP_INPUTS
    )
    for run_date in _get_landed_nights(warehouse):
        store_nightly_worklists(spark, warehouse.root, run_date)
    return warehouse.read(worklists.WORKLISTS)
