"""Count each plan's approved disciplines, both currently and as of its intake date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.functions import labels
from planloom.functions.expressions import literal, aliased_columns
from planloom.functions.json_text import object_list_shape, parse_fields
from planloom.functions.periods import ACADEMIC_YEAR_START_MONTH, next_intake_year
from planloom.functions.text import parse_integer, is_non_empty
from planloom.operators.joins import skew_join
from planloom.operators.reuse import evaluate_once
from planloom.operators.timelines import last_per_key_and_period
from planloom.schemas import DISCIPLINES, UP_DESCRIPTION, WORK_PROGRAMS, WP_DETAIL
from planloom.sources import relations
from planloom.sources.inputs import read_input, read_inputs

# Intake years outside this range are treated as data entry errors.
FIRST_YEAR, LAST_YEAR = 1900, 2100

_STATE_COUNTS = {
    "n_approved": labels.APPROVED,
    "n_archived": labels.ARCHIVED,
    "n_review": labels.IN_REVIEW,
    "n_returned": labels.RETURNED,
}


def compute_readiness(plans: DataFrame) -> DataFrame:
    """Count distinct disciplines by state, given one row per plan. Counting needs no shuffle."""
    parsed_expr = parse_fields(
        DISCIPLINES, object_list_shape("id", "status", "description")
    )
    disciplines_expr = f"coalesce({relations.distinct_disciplines_expr(parsed_expr, 'status', 'description')}, array())"
    state_count_exprs = (
        f"size(filter(disciplines, d -> d.status = {literal(status)})) AS {name}"
        for name, status in _STATE_COUNTS.items()
    )
    return (
        evaluate_once(plans, disciplines=disciplines_expr)
        .selectExpr("*", "size(disciplines) AS n_disciplines", *state_count_exprs)
        .selectExpr(
            "id AS plan_id",
            "n_disciplines",
            *_STATE_COUNTS,
            f"n_disciplines - ({' + '.join(_STATE_COUNTS)}) AS n_in_work",
            f"size(filter(disciplines, d -> {is_non_empty('d.description')})) AS n_annotated",
            "try_divide(n_approved, n_disciplines) AS approved_share",
            "n_disciplines > 0 AND n_approved = n_disciplines AS is_ready",
        )
    )


def plan_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plan's distinct current disciplines by state and flag fully approved plans."""
    return compute_readiness(
        relations.get_latest_plans(read_input(spark, data_dir, WORK_PROGRAMS))
    )


def readiness_at_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the disciplines of each registry entry that were approved as of its intake date.

    Plans and disciplines are both evaluated as of that date. Intake always falls on the same day of
    the year, so each history is reduced to one row per academic year before the as-of joins.
    """
    up_description, work_programs, wp_detail = read_inputs(
        spark, data_dir, UP_DESCRIPTION, WORK_PROGRAMS, WP_DETAIL
    )
    entries = up_description.selectExpr(
        "id AS up_id", f"{parse_integer('selection_year', 'INT')} AS year"
    ).filter(f"year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}")
    period_expr = f"{next_intake_year('update_ts')} AS period"
    valid_at_intake = "period <= year AND (until IS NULL OR until > year)"

    plans = last_per_key_and_period(
        work_programs.selectExpr("*", period_expr), ["id"], relations.PLAN_ORDER
    )
    intake_disciplines = (
        skew_join(relations.get_entry_contents(plans), entries, ["up_id"])
        .filter(valid_at_intake)
        .selectExpr("up_id", "year", "explode(wp_ids) AS wp_id")
        .distinct()
    )
    status_history = last_per_key_and_period(
        relations.standings(wp_detail).selectExpr("* EXCEPT (filled)", period_expr),
        ["wp_id"],
        ["update_ts", "status"],
    )
    # After the left join, each discipline has exactly one open-ended row, even if never observed.
    agg_exprs = aliased_columns(
        n_disciplines="count_if(until IS NULL)",
        n_approved=f"count_if({valid_at_intake} AND approved)",
        n_known=f"count_if({valid_at_intake})",
    )
    counts = (
        skew_join(intake_disciplines, status_history, ["wp_id"], "left")
        .groupBy("up_id")
        .agg(*agg_exprs)
    )
    return (
        entries.join(counts, "up_id", "left")
        .fillna(0)
        .selectExpr(
            "up_id",
            f"make_date(year, {ACADEMIC_YEAR_START_MONTH}, 1) AS intake_date",
            "n_disciplines",
            "n_approved",
            "n_disciplines - n_known AS n_unknown",
        )
    )
