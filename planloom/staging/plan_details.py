"""Insert-only load of plan detail documents into ``stg.up_detail``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.text import parse_integer
from planloom.operators.joins import semi_join
from planloom.operators.load_modes import filter_new_rows
from planloom.quality.worklists import PLAN_ID_CUTOFF, get_plans_to_fetch
from planloom.schemas import API_DOCUMENTS, STUDY_FIELDS, UP_DETAIL, WORK_PROGRAMS
from planloom.sources.inputs import read_input
from planloom.sources.responses import PLAN_DETAILS
from planloom.sources.warehouse import Commit, Warehouse
from planloom.staging.intake import Batch, ingest_responses

PLAN_DETAIL_TABLE = UP_DETAIL.with_columns(response_id="BIGINT")

N_FIELDS = f"json_array_length({STUDY_FIELDS}) AS n_fields"


def insert_absent(
    warehouse: Warehouse,
    worklist: DataFrame,
    documents: DataFrame,
    batch: Batch = Batch(),
) -> Commit:
    """Insert the documents whose requested ``op_id`` is in the worklist, skipping existing plans.

    Stored plans are never overwritten, so only documents from a plan's first run date are kept.
    """
    table = warehouse.table(PLAN_DETAIL_TABLE)

    def write_records(details_df: DataFrame) -> Commit:
        keyed_df = details_df.selectExpr(
            "*", f"{parse_integer('request_key')} AS op_id", "fetched_at AS update_ts"
        )
        requested_df = semi_join(keyed_df, worklist, ["op_id"])
        existing_df = table.read(table.head().before(batch.night))
        new_df = filter_new_rows(requested_df, existing_df, ["id"], "run_date")
        return table.append(new_df, batch.step, batch.night)

    return ingest_responses(
        documents,
        PLAN_DETAILS,
        warehouse.quarantine("plan_details"),
        batch,
        write_records,
    )


def load_plan_details(
    spark: SparkSession, data_dir: str, cutoff: int = PLAN_ID_CUTOFF
) -> DataFrame:
    """Load details for plans with an id above ``cutoff`` and return the appended rows."""
    warehouse = Warehouse.scratch(spark, data_dir, UP_DETAIL)
    worklist = get_plans_to_fetch(read_input(spark, data_dir, WORK_PROGRAMS), cutoff)
    commit = insert_absent(
        warehouse, worklist, read_input(spark, data_dir, API_DOCUMENTS)
    )
    return (
        warehouse.table(PLAN_DETAIL_TABLE)
        .written_by(commit)
        .selectExpr("response_id", *PLAN_DETAILS.fields, N_FIELDS, "update_ts")
    )
