"""Nightly snapshots of the discipline mart, for charting it over time.

The job keeps no in-memory state between steps. After a restart it determines its progress from the
tables alone and resumes from there.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from planloom.detail import tables
from planloom.functions.expressions import aliased_columns
from planloom.marts.charts import get_mart_observations, running_shares
from planloom.marts.tables import wp_statuses
from planloom.operators.reuse import cached, spread
from planloom.schemas import (
    API_PAGES,
    MART_WP_STATUSES,
    SU_WP,
    WORK_PROGRAMS,
    TableSpec,
)
from planloom.sources.responses import list_run_dates
from planloom.sources.staged import parse_plans, parse_units, unit_contents
from planloom.sources.warehouse import Warehouse
from planloom.staging.intake import read_as_of
from planloom.staging.loads import PLANS

SNAPSHOT_TIME = time(4)

# ``update_ts`` identifies the snapshot. ``staged_rows`` is the row count of its source plan table.
SNAPSHOTS = TableSpec(
    "cdm", "wp_status_snapshots", {**MART_WP_STATUSES.columns, "staged_rows": "BIGINT"}
)


def publish_snapshot(warehouse: Warehouse, run_date: date) -> None:
    """Rebuild the states, disciplines and discipline mart, and append the mart as a snapshot.

    Staging is read as of ``run_date``, even if later dates have been loaded. For the same reason,
    the persisted detail layer, which may be newer, is neither read nor modified.
    """
    plan_versions_df, su_wp = (
        read_as_of(warehouse, spec, run_date) for spec in (WORK_PROGRAMS, SU_WP)
    )
    parsed_df = parse_plans(
        spread(plan_versions_df), ("discipline_code", "description", "status")
    )
    units_df = parse_units(unit_contents(su_wp), ("title", "discipline_code"))
    with cached(parsed_df.select("disciplines")) as plans_df, cached(
        tables.states(plans_df)
    ) as states_df:
        disciplines_df = tables.wp(
            plans_df, units_df, states_df, datetime.combine(run_date, SNAPSHOT_TIME)
        )
        mart_df = wp_statuses(disciplines_df, states_df)
        snapshot_df = mart_df.selectExpr(
            "*", f"{plan_versions_df.count()} AS staged_rows"
        )
        warehouse.table(SNAPSHOTS).append(snapshot_df, night=run_date)


def catch_up(warehouse: Warehouse, hold_last: bool = False) -> None:
    """Stage and snapshot every landed run date that has no snapshot yet, oldest first.

    If ``hold_last`` is set, the latest run date is staged but its snapshot is not published.
    """
    run_dates = list_run_dates(PLANS.responses(warehouse))
    published_dates = warehouse.table(SNAPSHOTS).head().nights
    for run_date in run_dates:
        if str(run_date) in published_dates:
            continue
        PLANS.catch_up(warehouse, [run_date])
        if not (hold_last and run_date == run_dates[-1]):
            publish_snapshot(warehouse, run_date)


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interruption during the last run date, resume, and return snapshot counts."""
    interrupted_warehouse = Warehouse.scratch(
        spark, data_dir, API_PAGES, WORK_PROGRAMS, SU_WP
    )
    catch_up(interrupted_warehouse, hold_last=True)
    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root)
    catch_up(resumed_warehouse)
    aggregations = aliased_columns(
        n_rows="count(*)",
        n_disciplines="count(DISTINCT wp_id)",
        staged_rows="max(staged_rows)",
    )
    snapshots_df = resumed_warehouse.read(SNAPSHOTS).withColumnRenamed(
        "update_ts", "snapshot_ts"
    )
    return snapshots_df.groupBy("snapshot_ts", "cop_state").agg(*aggregations)


def chart_snapshot_shares(
    spark: SparkSession, data_dir: str, grain: str | None = None
) -> DataFrame:
    """Compute both running-share charts from the nightly mart snapshots instead of staging."""
    warehouse = Warehouse.scratch(spark, data_dir, API_PAGES, WORK_PROGRAMS, SU_WP)
    catch_up(warehouse)
    return running_shares(get_mart_observations(warehouse.read(SNAPSHOTS)), grain)
