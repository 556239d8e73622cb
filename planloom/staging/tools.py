"""Upsert evaluation tools (assessment tasks) into ``stg.evaluation_tools``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from planloom.operators.load_modes import filter_later_than_stored, with_upsert_action
from planloom.schemas import API_PAGES, EVALUATION_TOOLS
from planloom.sources.inputs import read_input
from planloom.sources.responses import (
    ARRIVAL_ORDER,
    ARRIVAL_COLUMNS,
    RUN_DATE_ORDER,
    TOOLS,
)
from planloom.sources.warehouse import Commit, Warehouse
from planloom.staging.intake import Batch, ingest_responses

# Target schema for the loads, with metadata on when and from where each row was fetched.
TOOL_ROWS = EVALUATION_TOOLS.with_columns(**ARRIVAL_COLUMNS)

# Source fields that have a different column name in the target table.
FIELD_TO_COLUMN = {
    "type": "tool_type",
    "name": "tool_name",
    "min": "min_points",
    "max": "max_points",
}


def to_tool_rows(tool_records: DataFrame) -> DataFrame:
    """Map tool records to the target table's schema."""
    return tool_records.withColumnsRenamed(FIELD_TO_COLUMN).selectExpr(
        *TOOL_ROWS.columns
    )


def upsert(
    warehouse: Warehouse,
    pages: DataFrame,
    batch: Batch = Batch(),
    order: Sequence[str] = RUN_DATE_ORDER,
) -> Commit:
    """Upsert each id's latest record by ``order``, replacing the entire stored row unless newer."""
    table = warehouse.table(TOOL_ROWS)

    def write_records(tool_records: DataFrame) -> Commit:
        updates = filter_later_than_stored(
            to_tool_rows(tool_records), table.read(), ["id"], order
        )
        return table.upsert(updates, batch.step, check=table.require_unique)

    return ingest_responses(
        pages, TOOLS, warehouse.quarantine("tools"), batch, write_records
    )


def upsert_evaluation_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the tool pages for all run dates and return the table with each row's action."""
    warehouse = Warehouse.scratch(spark, data_dir, EVALUATION_TOOLS)
    table = warehouse.table(EVALUATION_TOOLS)
    existing_rows = table.read()
    commit = upsert(
        warehouse, read_input(spark, data_dir, API_PAGES), order=ARRIVAL_ORDER
    )
    return with_upsert_action(
        existing_rows, table.written_by(commit), ["id"], commit.rows_written
    )
