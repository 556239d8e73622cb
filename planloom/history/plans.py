"""SCD2 history and version diffs of plans, built from their stored versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.json_text import list_length, object_list_shape, parse_fields
from planloom.functions.text import digest
from planloom.history.disciplines import DEFAULT_INSTANT
from planloom.operators.history import VALIDITY_COLUMNS, as_of, build_scd2_history
from planloom.operators.picks import last_per_key
from planloom.operators.reuse import evaluate_once
from planloom.operators.timelines import find_change_points
from planloom.schemas import (
    DISCIPLINES,
    PLAN_LIST_COLUMNS,
    WORK_PROGRAMS,
    TableSpec,
    strings,
)
from planloom.sources.inputs import read_input
from planloom.sources.relations import distinct_disciplines_expr
from planloom.sources.warehouse import Warehouse

PLAN_HISTORY = TableSpec(
    "history",
    "plans",
    {
        "id": "BIGINT",
        "version_no": "INT",
        **strings(*PLAN_LIST_COLUMNS),
        **VALIDITY_COLUMNS,
    },
)


def build_plan_history(work_programs: DataFrame) -> DataFrame:
    """Build the SCD2 plan history, with a new numbered version when either list's text changes.

    Validity intervals are computed on hashes, so the long text columns are shuffled only once.
    """
    # Spark infers this filter for one join branch only. Applying it to both enables exchange reuse.
    valid_df = work_programs.filter("id IS NOT NULL AND update_ts IS NOT NULL")
    deduped_df = last_per_key(
        valid_df.select(*WORK_PROGRAMS.columns), ["id", "update_ts"], PLAN_LIST_COLUMNS
    )
    hashes_df = deduped_df.selectExpr(
        "id", "update_ts", f"{digest(*PLAN_LIST_COLUMNS)} AS content"
    )
    versions_df = build_scd2_history(
        hashes_df, ["id"], "update_ts", ["content"], number="version_no"
    )
    return deduped_df.withColumnRenamed("update_ts", "valid_from").join(
        versions_df, ["id", "valid_from"]
    )


def get_plan_versions_as_of(history_df: DataFrame, instant: datetime) -> DataFrame:
    """Return the version of each plan that is valid at ``instant`` in the given history."""
    return as_of(history_df, instant).selectExpr(
        "id",
        "version_no",
        "valid_from",
        "valid_to",
        f"{list_length(DISCIPLINES)} AS n_disciplines",
    )


def diff_plan_versions(work_programs: DataFrame) -> DataFrame:
    """Return discipline additions, removals and status changes between consecutive plan versions.

    Versions whose discipline list cannot be parsed are skipped.
    """
    parsed_df = evaluate_once(
        work_programs,
        listed=parse_fields(DISCIPLINES, object_list_shape("id", "status")),
    )
    entries_expr = f"transform({distinct_disciplines_expr('listed', 'status')}, d -> (d.wp_id, array(d.status)))"
    valid_df = parsed_df.filter("listed IS NOT NULL").selectExpr(
        "id", "update_ts", DISCIPLINES, f"{entries_expr} AS statuses"
    )
    versions_df = last_per_key(valid_df, ["id", "update_ts"], [DISCIPLINES]).drop(
        DISCIPLINES
    )
    version_pairs_df = find_change_points(
        versions_df, ["id"], ["update_ts"], ["update_ts"], ["update_ts", "statuses"]
    )

    # Each status is wrapped in an array to distinguish a null status from a missing discipline.
    status_pairs_expr = (
        "map_zip_with(map_from_entries(statuses), map_from_entries(next_statuses),"
        " (wp_id, old, new) -> struct(old, new))"
    )
    return (
        version_pairs_df.selectExpr(
            "id", "next_update_ts", f"explode({status_pairs_expr}) AS (wp_id, side)"
        )
        .filter("NOT side.old <=> side.new")
        .selectExpr(
            "id AS plan_id",
            "next_update_ts AS update_ts",
            "wp_id",
            """CASE WHEN side.old IS NULL THEN 'added'
                    WHEN side.new IS NULL THEN 'removed'
                    ELSE 'status_changed' END AS change_type""",
            "side.old[0] AS old_status",
            "side.new[0] AS new_status",
        )
    )


def scd2_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plan versions as an SCD2 history with validity intervals, and return it."""
    table = Warehouse.scratch(spark).table(PLAN_HISTORY)
    return table.read(
        table.replace(build_plan_history(read_input(spark, data_dir, WORK_PROGRAMS)))
    )


def plans_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = DEFAULT_INSTANT
) -> DataFrame:
    """Build the plan history and return the version of each plan that was valid at ``instant``."""
    return get_plan_versions_as_of(scd2_plan_history(spark, data_dir), instant)


def plan_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to the discipline list in each plan version, ignoring reordering."""
    return diff_plan_versions(read_input(spark, data_dir, WORK_PROGRAMS))
