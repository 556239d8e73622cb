"""Upsert newly fetched prerequisites and outcomes into ``stg.wp_markup``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from planloom.detail.build import rebuild_detail_tables
from planloom.functions.json_text import list_length
from planloom.functions.text import parse_integer
from planloom.operators.joins import semi_join
from planloom.operators.load_modes import filter_later_than_stored, with_upsert_action
from planloom.quality.worklists import get_codes_to_refresh
from planloom.schemas import (
    API_DOCUMENTS,
    UP_DESCRIPTION,
    WORK_PROGRAMS,
    WP,
    WP_MARKUP,
    WP_UP,
)
from planloom.sources.inputs import DEFAULT_RUN_TS, read_input
from planloom.sources.responses import (
    ARRIVAL_ORDER,
    ARRIVAL_COLUMNS,
    MARKUP,
    RUN_DATE_ORDER,
)
from planloom.sources.warehouse import Commit, Warehouse
from planloom.staging.intake import Batch, ingest_responses

# The write schema, which adds arrival metadata to each fetched row.
MARKUP_TABLE = WP_MARKUP.with_columns(**ARRIVAL_COLUMNS)


def upsert(
    warehouse: Warehouse,
    worklist: DataFrame,
    documents: DataFrame,
    batch: Batch = Batch(),
    order: Sequence[str] = RUN_DATE_ORDER,
) -> Commit:
    """Upsert the documents whose requested ``discipline_code`` is in the worklist.

    For each id, the latest document by ``order`` is written unless the stored row is newer.
    """
    table = warehouse.table(MARKUP_TABLE)
    codes_df = worklist.selectExpr("discipline_code AS requested_code")

    def write_records(markup_df: DataFrame) -> Commit:
        keyed_df = markup_df.selectExpr(
            "*", f"{parse_integer('request_key')} AS requested_code"
        )
        requested_df = semi_join(keyed_df, codes_df, ["requested_code"])
        updates_df = filter_later_than_stored(requested_df, table.read(), ["id"], order)
        return table.upsert(updates_df, batch.step, check=table.require_unique)

    return ingest_responses(
        documents, MARKUP, warehouse.quarantine("markup"), batch, write_records
    )


def refresh_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh disciplines that lack markup and return the table with each row's upsert action."""
    warehouse = Warehouse.scratch(
        spark, data_dir, WP_MARKUP, WORK_PROGRAMS, UP_DESCRIPTION
    )
    rebuild_detail_tables(warehouse, DEFAULT_RUN_TS, [WP, WP_UP])
    table = warehouse.table(WP_MARKUP)
    existing_df = table.read()
    documents = read_input(spark, data_dir, API_DOCUMENTS)
    commit = upsert(
        warehouse, get_codes_to_refresh(warehouse), documents, order=ARRIVAL_ORDER
    )
    return with_upsert_action(
        existing_df, table.written_by(commit), ["id"], commit.rows_written
    ).selectExpr(
        *WP_MARKUP.columns,
        f"{list_length('prerequisites')} AS n_prerequisites",
        f"{list_length('outcomes')} AS n_outcomes",
        "action",
    )
