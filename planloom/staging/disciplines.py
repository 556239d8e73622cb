"""Extract discipline contents from plan versions into ``stg.wp_detail``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import literal
from planloom.functions.text import parse_integer
from planloom.operators.joins import anti_join
from planloom.schemas import (
    DISCIPLINE_ATTRIBUTES,
    DISCIPLINES,
    WORK_PROGRAMS,
    WP_DETAIL,
)
from planloom.session import run_concurrently
from planloom.sources.inputs import DEFAULT_RUN_TS
from planloom.sources.parsed import quarantined, read_plans
from planloom.sources.staged import build_quarantine_rows
from planloom.sources.warehouse import Commit, Warehouse
from planloom.staging.intake import Batch, get_commit_as_of

# Codes and statuses are truncated to this many characters.
MAX_CODE_LENGTH = 20

# Staging is loaded three hours before the detail layer is built.
DEFAULT_LOAD_TS = DEFAULT_RUN_TS.replace(hour=1)


def extract_discipline_contents(parsed_plans_df: DataFrame) -> DataFrame:
    """Return the distinct disciplines in all plan versions with an integer id and no null fields."""
    return (
        parsed_plans_df.selectExpr("inline(disciplines)")
        .selectExpr(
            f"{parse_integer('id')} AS id",
            f"left(discipline_code, {MAX_CODE_LENGTH}) AS discipline_code",
            "title",
            "description",
            f"left(status, {MAX_CODE_LENGTH}) AS status",
        )
        .dropna()
        .distinct()
    )


def append_new_disciplines(
    warehouse: Warehouse, run_ts: datetime, batch: Batch = Batch()
) -> Commit:
    """Append the discipline contents not yet stored, with ``run_ts`` as their ``update_ts``.

    A nightly batch compares plans up to and including its run date with rows stored before it.
    """
    table = warehouse.table(WP_DETAIL)
    quarantine = warehouse.quarantine("disciplines")
    if (step_commit := table.finished(batch.step)) and quarantine.finished(batch.step):
        return step_commit
    plans_commit = get_commit_as_of(warehouse, WORK_PROGRAMS, batch.night)
    plans_df = read_plans(warehouse, DISCIPLINE_ATTRIBUTES, plans_commit)
    existing_df = table.read(table.head().before(batch.night))
    new_df = anti_join(
        extract_discipline_contents(plans_df),
        existing_df,
        ["id", *DISCIPLINE_ATTRIBUTES],
    )
    timestamped_df = new_df.selectExpr("*", f"{literal(run_ts)} AS update_ts")
    errors_df = build_quarantine_rows(
        quarantined(plans_df, WORK_PROGRAMS), WORK_PROGRAMS
    )
    commit, _ = run_concurrently(
        warehouse.spark,
        lambda: table.append(timestamped_df, batch.step, batch.night),
        lambda: quarantine.replace(
            errors_df.filter(f"location LIKE '{DISCIPLINES}%'"), batch.step
        ),
    )
    return commit


def load_discipline_details(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Load the discipline contents of all plan versions and return the appended rows."""
    warehouse = Warehouse.scratch(spark, data_dir, WORK_PROGRAMS, WP_DETAIL)
    return warehouse.table(WP_DETAIL).written_by(
        append_new_disciplines(warehouse, run_ts)
    )
