"""Editor backlogs and student assessment workload per discipline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import literal, aliased_columns
from planloom.functions.labels import APPROVED, ARCHIVED
from planloom.operators.joins import skew_join
from planloom.operators.picks import top_per_key
from planloom.schemas import EVALUATION_TOOLS, SU_WP, WORK_PROGRAMS, WP_DETAIL
from planloom.sources.inputs import read_input, read_inputs
from planloom.sources.relations import (
    get_discipline_editors,
    get_latest_statuses,
    explode_plan_disciplines,
)

BACKLOG_LENGTH = 5


def editor_backlog(
    spark: SparkSession, data_dir: str, length: int = BACKLOG_LENGTH
) -> DataFrame:
    """Return each editor's top unfinished disciplines, ranked by how many plans include them.

    A discipline is unfinished until its latest status is approved or archived.
    """
    wp_detail, su_wp, work_programs = read_inputs(
        spark, data_dir, WP_DETAIL, SU_WP, WORK_PROGRAMS
    )
    plans_by_discipline = explode_plan_disciplines(work_programs).groupBy("wp_id")
    unfinished = (
        get_latest_statuses(wp_detail)
        .filter(
            f"status IS NULL OR status NOT IN ({literal(APPROVED)}, {literal(ARCHIVED)})"
        )
        .join(
            plans_by_discipline.agg(
                *aliased_columns(n_plans="count(DISTINCT plan_id)")
            ),
            "wp_id",
            "left",
        )
        .selectExpr("wp_id", "status", "coalesce(n_plans, 0) AS n_plans")
    )
    assignments = skew_join(get_discipline_editors(su_wp), unfinished, ["wp_id"])
    backlog = top_per_key(
        assignments, ["editor_id"], "n_plans DESC, wp_id", length, "priority"
    )
    return backlog.select("editor_id", "priority", "wp_id", "status", "n_plans")


def assessment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point totals, checkpoint counts and the busiest week per discipline and semester."""
    weekly_aggs = aliased_columns(
        n_tools="count(*)",
        n_check_points="count_if(check_point)",
        min_total="sum(min_points)",
        max_total="sum(max_points)",
        n_inverted="count_if(min_points > max_points)",
    )
    semester_aggs = aliased_columns(
        n_tools="sum(n_tools)",
        n_check_points="sum(n_check_points)",
        min_total="CAST(sum(min_total) AS DECIMAL(19,2))",
        max_total="CAST(sum(max_total) AS DECIMAL(19,2))",
        n_inverted="sum(n_inverted)",
        busiest_week="min_by(deadline, (-n_tools, deadline)) FILTER (WHERE deadline IS NOT NULL)",
    )
    return (
        read_input(spark, data_dir, EVALUATION_TOOLS)
        .groupBy("wp_id", "semester", "deadline")
        .agg(*weekly_aggs)
        .groupBy("wp_id", "semester")
        .agg(*semester_aggs)
    )
