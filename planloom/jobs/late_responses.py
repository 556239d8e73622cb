"""Land and load late-arriving responses so that staging ends up as if all had arrived on time.

The landing tables are the source of truth for what has landed. A late response belongs to its
original run date: that date and all later ones are reprocessed, and earlier ones are unchanged.
Parsed bodies are persisted, so reprocessing a run date parses only the late responses.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import literal, aliased_columns
from planloom.jobs import worklists
from planloom.jobs.whole_night import LANDING_TABLES, RUN_TIME
from planloom.operators.joins import union_all
from planloom.operators.reuse import cached
from planloom.schemas import (
    EVALUATION_TOOLS,
    SU_WP,
    UP_DESCRIPTION,
    UP_DETAIL,
    WORK_PROGRAMS,
    WP_MARKUP,
    TableSpec,
)
from planloom.session import run_concurrently
from planloom.sources.inputs import read_input, read_inputs
from planloom.sources.responses import ARRIVAL_ORDER, list_run_dates
from planloom.sources.warehouse import Warehouse
from planloom.staging.loads import MARKUP, PLAN_DETAILS, PLANS, PRACTICES, TOOLS, UNITS

PREEXISTING_TABLES = (
    WORK_PROGRAMS,
    SU_WP,
    UP_DETAIL,
    UP_DESCRIPTION,
    WP_MARKUP,
    EVALUATION_TOOLS,
)


def land_unseen(warehouse: Warehouse, spec: TableSpec, responses: DataFrame) -> None:
    """Append responses whose id is not in the landing table, skipping the write if there are none."""
    table = warehouse.table(spec)
    # Anti-join on ids first, so that only the bodies of new responses are moved.
    incoming_ids_df, existing_ids_df = (
        df.select("response_id") for df in (responses, table.read())
    )
    with cached(
        incoming_ids_df.join(existing_ids_df, "response_id", "left_anti")
    ) as new_ids_df:
        if new_ids_df.count():
            table.append(responses.join(new_ids_df, "response_id", "left_semi"))


def land_and_load(
    warehouse: Warehouse, source_dir: str, cutoff_ts: datetime = datetime.max
) -> None:
    """Land and load new responses from ``source_dir``, up to and including ``cutoff_ts``.

    If a tool or a discipline's markup has multiple responses, the most recently fetched is kept.
    """
    spark = warehouse.spark
    cutoff_condition = f"run_date <= {literal(cutoff_ts.date())} AND fetched_at <= {literal(cutoff_ts)}"
    run_concurrently(
        spark,
        partial(worklists.store_opening_lists, warehouse, keep_parsed=False),
        *(
            partial(
                land_unseen,
                warehouse,
                spec,
                read_input(spark, source_dir, spec).filter(cutoff_condition),
            )
            for spec in LANDING_TABLES
        ),
    )
    get_requested_plans = partial(worklists.requested_plans, warehouse)
    get_requested_codes = partial(worklists.requested_codes, warehouse)
    loaders = (
        *(load.catch_up for load in (PRACTICES, PLANS, UNITS)),
        partial(TOOLS.catch_up, order=ARRIVAL_ORDER),
        partial(PLAN_DETAILS.catch_up, worklist=get_requested_plans),
        partial(MARKUP.catch_up, worklist=get_requested_codes, order=ARRIVAL_ORDER),
    )
    run_concurrently(
        spark, *(partial(loader, warehouse, keep_parsed=True) for loader in loaders)
    )


def build_response_lineage(warehouse: Warehouse) -> DataFrame:
    """Return a metadata row per landed response and an ``n = 1`` row per derived staging row."""
    landed_dfs = (
        warehouse.read(spec).selectExpr(
            f"{literal(spec.name)} AS source_table", "* EXCEPT (body)"
        )
        for spec in LANDING_TABLES
    )
    staged_dfs = (
        warehouse.read(load.target.with_columns(response_id="BIGINT"))
        .filter("response_id IS NOT NULL")
        .selectExpr(
            f"{literal(load.landing.name)} AS source_table", "response_id", "1 AS n"
        )
        for load in (PRACTICES, PLANS, UNITS, TOOLS, PLAN_DETAILS, MARKUP)
    )
    return union_all(*landed_dfs, *staged_dfs)


def late_response_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load at each nightly cutoff plus a final catch-up, and return each response's outcome.

    The outcome includes the run that landed the response, whether it was late, and the number of
    staging rows derived from it, both right after that run and after the final run.
    """
    warehouse = Warehouse.scratch(spark, data_dir, *PREEXISTING_TABLES)
    run_dates = list_run_dates(*read_inputs(spark, data_dir, *LANDING_TABLES))
    cutoffs = [
        *(datetime.combine(run_date, RUN_TIME) for run_date in run_dates),
        datetime.max,
    ]
    lineage_dfs = []
    for run_no, cutoff_ts in enumerate(cutoffs, 1):
        land_and_load(warehouse, data_dir, cutoff_ts)
        lineage_dfs.append(
            build_response_lineage(warehouse).selectExpr("*", f"{run_no} AS run_no")
        )

    key_columns = ["source_table", "response_id"]
    late_condition = f"fetched_at > CAST(run_date AS TIMESTAMP_NTZ) + INTERVAL '{RUN_TIME}' HOUR TO SECOND"
    run_aggregations = aliased_columns(
        endpoint="max(endpoint)", is_late=f"max({late_condition})", n="count(n)"
    )
    response_aggregations = aliased_columns(
        endpoint="max(endpoint)",
        run_no="min(run_no)",
        is_late="max(is_late)",
        rows_loaded="min_by(n, run_no)",
        rows_kept="max_by(n, run_no)",
    )
    return (
        union_all(*lineage_dfs)
        .groupBy(*key_columns, "run_no")
        .agg(*run_aggregations)
        .groupBy(*key_columns)
        .agg(*response_aggregations)
    )
