"""Plan-level shares for one intake year, based on each plan's latest detail document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import literal, lookup, aliased_columns
from planloom.functions.labels import LEVEL_CREDITS, is_approved
from planloom.functions.text import parse_integer
from planloom.marts.charts import REPORT_YEAR
from planloom.operators.joins import skew_join, union_all
from planloom.schemas import UP_DESCRIPTION, UP_DETAIL
from planloom.sources.inputs import read_input, read_inputs, create_report_df
from planloom.sources.relations import get_latest_plan_details, registry_entries
from planloom.sources.staged import parse_plan_details


def plan_intakes(up_detail: DataFrame) -> DataFrame:
    """Return each plan's latest detail document with its typed ``intakes``."""
    intake_struct = f"struct({parse_integer('e.year', 'INT')} AS year, e.qualification AS qualification)"
    return parse_plan_details(get_latest_plan_details(up_detail)).selectExpr(
        "id",
        "ap_isu_id AS up_id",
        "on_check",
        "laboriousness",
        f"transform(intakes, e -> {intake_struct}) AS intakes",
    )


def approved_plan_shares(plans: DataFrame, year: int) -> DataFrame:
    """Compute the approved share of a year's :func:`plan_intakes`, by level and in total.

    The total row is always present, even if no plans match.
    """
    # Index 0 is the total group, so a plan counts once in the total however many levels it has.
    memberships = (
        _filter_by_intake_year(plans, year)
        .selectExpr(
            "*", "posexplode(concat(array(NULL), levels)) AS (index, qualification)"
        )
        .selectExpr("id", "on_check", "qualification", "index = 0 AS is_total")
    )
    total_placeholder = create_report_df(
        plans.sparkSession, {"is_total": "BOOLEAN"}, [(True,)]
    )
    return (
        union_all(memberships, total_placeholder)
        .groupBy("is_total", "qualification")
        .agg(
            *aliased_columns(
                n_plans="count(id)", n_approved=f"count_if({is_approved('on_check')})"
            )
        )
        .selectExpr("*", "try_divide(n_approved, n_plans) AS share")
    )


def wrong_load_shares(plans: DataFrame, entries: DataFrame, year: int) -> DataFrame:
    """Compute the share of a year's :func:`plan_intakes` with an incorrect credit total.

    Results are grouped by faculty and level.
    """
    plan_levels = _filter_by_intake_year(plans, year).selectExpr(
        "*", "explode(levels) AS qualification"
    )
    credits_match = f"laboriousness = {lookup('qualification', LEVEL_CREDITS)}"
    return (
        skew_join(plan_levels, entries, ["up_id"], "left")
        .groupBy("faculty_name", "qualification")
        .agg(
            *aliased_columns(
                n_plans="count(*)", n_wrong=f"count(*) - count_if({credits_match})"
            )
        )
        .selectExpr("*", "n_wrong / n_plans AS share")
    )


def share_plans_approved(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the approved share of a year's plans by level, always including a total row."""
    return approved_plan_shares(
        plan_intakes(read_input(spark, data_dir, UP_DETAIL)), year
    )


def share_plans_wrong_load(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the count and share of a year's plans with an incorrect credit total.

    Results are grouped by faculty and level.
    """
    up_detail, up_description = read_inputs(spark, data_dir, UP_DETAIL, UP_DESCRIPTION)
    return wrong_load_shares(
        plan_intakes(up_detail), registry_entries(up_description), year
    )


def _filter_by_intake_year(plans: DataFrame, year: int) -> DataFrame:
    """Keep plans with an intake in ``year`` and add that intake's distinct ``levels``."""
    levels_expr = (
        f"array_distinct(filter(intakes, e -> e.year = {literal(year)}).qualification)"
    )
    return plans.selectExpr("*", f"{levels_expr} AS levels").filter(
        "array_size(levels) > 0"
    )
