"""The two nightly jobs that load the staging layer.

Each job processes one run date, runs its loads in order and stops at the first failure. Completed
loads are recorded with their target table, so a rerun only processes unfinished loads and newly
landed responses.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planloom.schemas import (
    API_DOCUMENTS,
    API_PAGES,
    EVALUATION_TOOLS,
    SU_WP,
    WORK_PROGRAMS,
)
from planloom.session import run_concurrently
from planloom.sources.inputs import create_report_df
from planloom.sources.responses import list_run_dates
from planloom.sources.warehouse import Warehouse
from planloom.staging.loads import (
    PLANS,
    PRACTICES,
    TOOLS,
    UNIT_RELOADS,
    UNITS,
    LoadSpec,
)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one table's load on one run date."""

    run_date: date
    table_name: str
    rows_written: int
    rows_before: int
    rows_after: int


SOURCE_LOADS = (PRACTICES, PLANS, UNITS)
TOOL_LOADS = (TOOLS, UNIT_RELOADS)

_REPORT_COLUMNS = {
    "run_date": "DATE",
    "table_name": "STRING",
    **dict.fromkeys(("rows_written", "rows_before", "rows_after"), "BIGINT"),
}


def load_sources(warehouse: Warehouse, run_date: date) -> list[LoadReport]:
    """Run the source load: refresh practices, then append new plan versions and changed units."""
    return _run_night(warehouse, run_date, SOURCE_LOADS)


def load_tools(warehouse: Warehouse, run_date: date) -> list[LoadReport]:
    """Run the tools load: upsert evaluation tools, then fully reload the units' disciplines.

    The reload discards the versions of ``su_wp`` that :func:`load_sources` keeps.
    """
    return _run_night(warehouse, run_date, TOOL_LOADS)


def reports_to_df(spark: SparkSession, reports: Sequence[LoadReport]) -> DataFrame:
    """Convert load reports to a DataFrame with one column per field."""
    return create_report_df(spark, _REPORT_COLUMNS, map(astuple, reports))


def _run_night(
    warehouse: Warehouse, run_date: date, loads: Sequence[LoadSpec]
) -> list[LoadReport]:
    rows_written, count_tasks = [], []
    for load in loads:
        table = warehouse.table(load.target)
        step = {
            batch.night: batch.step for batch in load.catch_up(warehouse, [run_date])
        }.get(run_date)
        previous_commit = table.commit_before(step)
        load_commit = table.finished(step)
        rows_written.append(load_commit.rows_written if load_commit else 0)
        count_tasks += [
            partial(table.count, previous_commit),
            partial(table.count, load_commit),
        ]

    row_counts = run_concurrently(warehouse.spark, *count_tasks)
    return [
        LoadReport(run_date, load.target.name, *metrics)
        for load, *metrics in zip(
            loads, rows_written, row_counts[::2], row_counts[1::2]
        )
    ]


def _run_all_nights(warehouse: Warehouse, loads: Sequence[LoadSpec]) -> DataFrame:
    run_dates = list_run_dates(*(load.responses(warehouse) for load in loads))
    reports = [
        report
        for run_date in run_dates
        for report in _run_night(warehouse, run_date, loads)
    ]
    return reports_to_df(warehouse.spark, reports)


def nightly_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the source load for each landed run date; return written and total rows per table."""
    warehouse = Warehouse.scratch(
        spark, data_dir, API_PAGES, API_DOCUMENTS, WORK_PROGRAMS, SU_WP
    )
    return _run_all_nights(warehouse, SOURCE_LOADS).drop("rows_before")


def nightly_tools_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tools load for each landed run date; return inserted and replaced row counts."""
    warehouse = Warehouse.scratch(
        spark, data_dir, API_PAGES, API_DOCUMENTS, EVALUATION_TOOLS, SU_WP
    )
    # A full reload counts every written row as an insert; an upsert counts only the net new rows.
    rows_inserted_expr = (
        f"IF(table_name = '{SU_WP.name}', rows_written, rows_after - rows_before)"
    )
    return _run_all_nights(warehouse, TOOL_LOADS).selectExpr(
        "run_date",
        "table_name",
        f"{rows_inserted_expr} AS rows_inserted",
        "rows_before + rows_written - rows_after AS rows_replaced",
        "rows_after",
    )
