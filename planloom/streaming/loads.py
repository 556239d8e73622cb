"""Streaming loads into the staging tables.

Each loaded row carries its arrival metadata. A micro-batch writes only rows that take precedence
over the stored ones by arrival order, so a late response can correct an earlier write but never
overwrites a row with higher precedence.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from planloom.operators.joins import semi_join
from planloom.operators.load_modes import filter_earlier_than_stored
from planloom.operators.reuse import cached
from planloom.quality.worklists import PLAN_ID_CUTOFF, get_plans_to_fetch
from planloom.schemas import (
    API_DOCUMENTS,
    API_PAGES,
    EVALUATION_TOOLS,
    UP_DETAIL,
    WORK_PROGRAMS,
)
from planloom.sources.inputs import read_input
from planloom.sources.responses import ARRIVAL_ORDER, PLAN_DETAILS, PLANS, TOOLS
from planloom.sources.warehouse import Warehouse
from planloom.staging import plans, tools
from planloom.staging.intake import Batch, ingest_responses
from planloom.staging.plan_details import PLAN_DETAIL_TABLE, N_FIELDS
from planloom.streaming.runner import replay, start_stream

# Rows written by other systems have no arrival metadata, so they sort before all fetched rows.
_FETCHED_AT_EXPR = "IF(response_id IS NULL, NULL, update_ts) AS fetched_at"


def add_plan_versions(warehouse: Warehouse, pages: DataFrame, step: str) -> None:
    """Upsert the earliest record of each distinct plan version. Null lists compare equal here."""
    table = warehouse.table(plans.PLAN_VERSIONS)

    def write_records(plan_records: DataFrame) -> None:
        stored_versions = plans.read_stored_versions(warehouse).selectExpr(
            "*", _FETCHED_AT_EXPR
        )
        with cached(plans.to_plan_versions(plan_records)) as versions:
            table.upsert(
                filter_earlier_than_stored(
                    versions, stored_versions, plans.CONTENT_KEY, ARRIVAL_ORDER
                ),
                step,
            )

    ingest_responses(
        pages, PLANS, warehouse.quarantine("plans"), Batch(step), write_records
    )


def upsert_tools(warehouse: Warehouse, pages: DataFrame, step: str) -> None:
    """Upsert the latest record for each tool by arrival order."""
    tools.upsert(warehouse, pages, Batch(step), ARRIVAL_ORDER)


def add_plan_details(
    warehouse: Warehouse, documents: DataFrame, step: str, cutoff: int = PLAN_ID_CUTOFF
) -> None:
    """Upsert the earliest document for each staged plan above ``cutoff`` that had no details."""
    table = warehouse.table(PLAN_DETAIL_TABLE)
    eligible_ids = get_plans_to_fetch(warehouse.read(WORK_PROGRAMS), cutoff).toDF("id")

    def write_records(details: DataFrame) -> None:
        stored_details = table.read().selectExpr("*", _FETCHED_AT_EXPR)
        eligible_details = semi_join(details, eligible_ids, ["id"]).selectExpr(
            "*", "fetched_at AS update_ts"
        )
        table.upsert(
            filter_earlier_than_stored(
                eligible_details, stored_details, ["id"], ARRIVAL_ORDER[:2]
            ),
            step,
        )

    ingest_responses(
        documents,
        PLAN_DETAILS,
        warehouse.quarantine("plan_details"),
        Batch(step),
        write_records,
    )


def start_plan_versions(
    warehouse: Warehouse, pages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Run :func:`add_plan_versions` on a stream of pages."""
    return start_stream(
        PLANS.of(pages), warehouse, "plan_versions", add_plan_versions, interval
    )


def start_tool_upserts(
    warehouse: Warehouse, pages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Run :func:`upsert_tools` on a stream of pages."""
    return start_stream(
        TOOLS.of(pages), warehouse, "tool_upserts", upsert_tools, interval
    )


def start_plan_details(
    warehouse: Warehouse,
    documents: DataFrame,
    interval: str | None = None,
    cutoff: int = PLAN_ID_CUTOFF,
) -> StreamingQuery:
    """Run :func:`add_plan_details` on a stream of documents."""
    process_batch = partial(add_plan_details, cutoff=cutoff)
    return start_stream(
        PLAN_DETAILS.of(documents), warehouse, "plan_details", process_batch, interval
    )


def stream_plan_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the plan pages into staging and return the inserted versions."""
    warehouse = Warehouse.scratch(spark, data_dir, WORK_PROGRAMS)
    pages = PLANS.of(read_input(spark, data_dir, API_PAGES))
    replay(warehouse, start_plan_versions, {API_PAGES: pages})
    inserted = warehouse.read(plans.PLAN_VERSIONS).filter("response_id IS NOT NULL")
    return inserted.selectExpr(
        "response_id", "pos", "id", plans.N_DISCIPLINES, "update_ts"
    )


def stream_tool_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tool pages into staging and return the table with each row's source response."""
    warehouse = Warehouse.scratch(spark, data_dir, EVALUATION_TOOLS)
    pages = TOOLS.of(read_input(spark, data_dir, API_PAGES))
    replay(warehouse, start_tool_upserts, {API_PAGES: pages})
    return warehouse.read(tools.TOOL_ROWS).selectExpr(
        *EVALUATION_TOOLS.columns,
        "response_id AS source_response_id",
        "fetched_at AS source_ts",
    )


def stream_plan_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the detail documents into staging and return the inserted plan details."""
    warehouse = Warehouse.scratch(spark, data_dir, WORK_PROGRAMS, UP_DETAIL)
    documents = PLAN_DETAILS.of(read_input(spark, data_dir, API_DOCUMENTS))
    replay(warehouse, start_plan_details, {API_DOCUMENTS: documents})
    inserted = warehouse.read(PLAN_DETAIL_TABLE).filter("response_id IS NOT NULL")
    return inserted.selectExpr(
        "id",
        "response_id",
        "on_check",
        "ap_isu_id",
        "laboriousness",
        N_FIELDS,
        "update_ts",
    )
