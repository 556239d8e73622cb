"""Queries for the four dashboard charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.functions import periods
from planloom.functions.expressions import literal, lookup, aliased_columns
from planloom.functions.labels import LEVEL_CREDITS, LEVEL_NAMES, is_approved
from planloom.functions.text import digest, is_non_empty
from planloom.marts.build import mart_up_lab, mart_up_wp
from planloom.marts.shares import OBSERVATION_COUNTS, compute_running_shares
from planloom.schemas import WORK_PROGRAMS
from planloom.sources.inputs import read_input
from planloom.sources.relations import explode_plan_disciplines

# The intake year that the dashboard reports on.
REPORT_YEAR = 2023

# Maps each time grain in the dashboard's selector to the function that labels its timestamps.
GRAIN_LABELERS = {
    "Минута": periods.minute_label,
    "Час": periods.hour_label,
    "День": periods.day_label,
    "Неделя": periods.week_label,
}

# Chart labels for correct and incorrect credit totals.
CORRECT = "Корректно"
INCORRECT = "Некорректно"


def count_plans_by_state(up_wp: DataFrame) -> DataFrame:
    """Count the registry entries that have a discipline in each state, ordered by state name."""
    return (
        up_wp.groupBy("state_name")
        .agg(*aliased_columns(n_plans="count(*)"))
        .orderBy("state_name")
    )


def count_plans_by_credit_check(up_lab: DataFrame, year: int) -> DataFrame:
    """Count a year's plans by whether their credit total matches the requirement for their level."""
    required_credits = {
        LEVEL_NAMES[level]: total for level, total in LEVEL_CREDITS.items()
    }
    is_correct = f"laboriousness = {lookup('qualification', required_credits)}"
    status_expr = f"IF({is_correct}, {literal(CORRECT)}, {literal(INCORRECT)})"
    return (
        up_lab.filter(f"year = {literal(year)}")
        .groupBy(*aliased_columns(laboriousness_status=status_expr))
        .agg(*aliased_columns(n_plans="count(*)"))
    )


def get_plan_observations(work_programs: DataFrame) -> DataFrame:
    """Return the distinct discipline states in plan versions, with each version's timestamp."""
    return (
        explode_plan_disciplines(work_programs, "description", "status")
        .filter("wp_id IS NOT NULL AND status IS NOT NULL")
        .selectExpr(
            "wp_id",
            "status",
            "update_ts",
            f"{digest('description')} AS description_digest",
            f"{is_non_empty('description')} AS filled",
            f"{is_approved('status')} AS approved",
        )
        .distinct()
    )


def get_mart_observations(wp_statuses: DataFrame) -> DataFrame:
    """Convert rows of the discipline mart, or of its nightly snapshots, to chart observations."""
    return wp_statuses.selectExpr(
        "update_ts",
        f"{is_non_empty('wp_description')} AS filled",
        f"{is_approved('cop_state')} AS approved",
    )


def running_shares(observations: DataFrame, grain: str | None = None) -> DataFrame:
    """Compute running shares of filled and approved observations at one grain (default: all).

    An unknown grain returns a single row with a null ``time_interval``.
    """
    labelers = (
        GRAIN_LABELERS
        if grain is None
        else {grain: GRAIN_LABELERS.get(grain, lambda ts: "STRING(NULL)")}
    )
    stack_args = ", ".join(
        f"{literal(name)}, {labeler('update_ts')}" for name, labeler in labelers.items()
    )
    counts_df = (
        observations.groupBy("update_ts")
        .agg(*aliased_columns(**OBSERVATION_COUNTS))
        .selectExpr(
            "*", f"stack({len(labelers)}, {stack_args}) AS (grain, time_interval)"
        )
    )
    return compute_running_shares(counts_df, ["grain"], "time_interval").orderBy(
        "grain", "time_interval"
    )


def build_annotation_chart(
    observations: DataFrame, grain: str | None = None
) -> DataFrame:
    """Compute the running share of observations with a non-empty annotation."""
    chart_df = running_shares(observations, grain).drop(
        "running_approved", "approved_share"
    )
    return chart_df.withColumnRenamed("filled_share", "share")


def build_approval_chart(
    observations: DataFrame, grain: str | None = None
) -> DataFrame:
    """Compute the running share of observations with the approved status."""
    chart_df = running_shares(observations, grain).drop(
        "running_filled", "filled_share"
    )
    return chart_df.withColumnRenamed("approved_share", "share")


def chart_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plans with a discipline in each state. A plan can count towards several states."""
    return count_plans_by_state(mart_up_wp(spark, data_dir))


def chart_laboriousness(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count a year's plans with correct and incorrect credit totals."""
    return count_plans_by_credit_check(mart_up_lab(spark, data_dir), year)


def chart_annotations(
    spark: SparkSession, data_dir: str, grain: str | None = None
) -> DataFrame:
    """Return the running share of non-empty annotations by minute, hour, day and ISO week."""
    return build_annotation_chart(
        get_plan_observations(read_input(spark, data_dir, WORK_PROGRAMS)), grain
    )


def chart_approved(
    spark: SparkSession, data_dir: str, grain: str | None = None
) -> DataFrame:
    """Return the running share of approved disciplines by minute, hour, day and ISO week."""
    return build_approval_chart(
        get_plan_observations(read_input(spark, data_dir, WORK_PROGRAMS)), grain
    )
