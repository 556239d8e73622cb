"""Build the work lists for fetching plan details and discipline markup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc_nulls_first

from planloom.detail.tables import (
    pair_disciplines_by_position,
    explode_plan_entries,
    join_states,
)
from planloom.functions.expressions import literal, aliased_columns
from planloom.functions.labels import APPROVED
from planloom.functions.text import parse_integer
from planloom.operators.joins import semi_join, repeat_rows, union_all
from planloom.operators.reuse import materialise, spread
from planloom.operators.running import with_cumulative_offset
from planloom.schemas import (
    STATES,
    UP_DESCRIPTION,
    UP_DETAIL,
    WORK_PROGRAMS,
    WP,
    WP_MARKUP,
    WP_UP,
)
from planloom.sources.inputs import read_inputs
from planloom.sources.staged import parse_plans
from planloom.sources.warehouse import Warehouse

# Details are fetched only for plans with an id above this cutoff.
PLAN_ID_CUTOFF = 7220

# Markup is audited for AUDITED_YEAR and refetched for intake years after REFRESH_AFTER_YEAR.
# The registry stores years as strings, so they are compared lexicographically.
AUDITED_YEAR = "2022"
REFRESH_AFTER_YEAR = "2021"

MARKUP_INPUTS = (WP_MARKUP, WORK_PROGRAMS, UP_DESCRIPTION)


def get_plans_to_fetch(
    work_programs: DataFrame, cutoff: int = PLAN_ID_CUTOFF
) -> DataFrame:
    """Return one ``op_id`` row per stored version of each plan with an id above ``cutoff``."""
    return work_programs.filter(f"id > {literal(cutoff)}").selectExpr("id AS op_id")


def find_unmarked_codes(
    wp_markup: DataFrame, linked_df: DataFrame, excluded_df: DataFrame
) -> DataFrame:
    """Return the distinct codes of unmarked disciplines in ``linked_df`` but not ``excluded_df``.

    A discipline is unmarked if its prerequisites or outcomes list is empty.
    """
    flagged_df = union_all(
        linked_df.selectExpr("wp_id", "true AS is_wanted"),
        excluded_df.selectExpr("wp_id", "false AS is_wanted"),
    )
    eligible_df = (
        flagged_df.groupBy("wp_id")
        .agg(*aliased_columns(is_wanted="every(is_wanted)"))
        .filter("is_wanted")
    )
    unmarked_df = wp_markup.filter(
        "'[]' IN (prerequisites, outcomes)"
    ).withColumnRenamed("id", "wp_id")
    # The join key is unique on both sides, so a plain join is safe. It reuses the groupBy shuffle.
    return unmarked_df.join(eligible_df, "wp_id").select("discipline_code").distinct()


def get_codes_to_refresh(
    warehouse: Warehouse,
    after_year: str = REFRESH_AFTER_YEAR,
    excluded_status: str = APPROVED,
) -> DataFrame:
    """Build the markup work list from the stored detail layer."""
    entries_df = _filter_entries_by_year(
        warehouse.read(UP_DESCRIPTION), f"> {literal(after_year)}"
    )
    linked_df = semi_join(warehouse.read(WP_UP), entries_df, ["up_id"])
    disciplines_df = join_states(*warehouse.read_all(WP, STATES))
    excluded_df = disciplines_df.filter(f"cop_state = {literal(excluded_status)}")
    return find_unmarked_codes(warehouse.read(WP_MARKUP), linked_df, excluded_df)


def _filter_entries_by_year(
    up_description: DataFrame, year_condition: str
) -> DataFrame:
    return up_description.filter(f"selection_year {year_condition}").selectExpr(
        "id AS up_id"
    )


def _get_linked_disciplines(
    parsed_plans: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Return the disciplines linked to ``entries_df`` without building the positional bridge."""
    plans_df = semi_join(explode_plan_entries(parsed_plans), entries_df, ["up_id"])
    return semi_join(pair_disciplines_by_position(parsed_plans), plans_df, ["plan_id"])


def _audit_markup(
    wp_markup: DataFrame,
    work_programs: DataFrame,
    up_description: DataFrame,
    year_condition: str,
    excluded_status: str | None = APPROVED,
) -> DataFrame:
    """Run :func:`find_unmarked_codes` on raw or parsed plans that match ``year_condition``."""
    if "disciplines" not in work_programs.columns:
        work_programs = parse_plans(spread(work_programs), ["status"])
    is_excluded = (
        f"e.status = {literal(excluded_status)}" if excluded_status else "false"
    )
    plans_df = materialise(
        work_programs.selectExpr(
            "id",
            "entries",
            "slice(disciplines, 1, array_size(entries)) AS disciplines",
            f"filter(disciplines, e -> {is_excluded}).id AS excluded",
        )
    )
    excluded_df = plans_df.selectExpr("explode(excluded) AS id").selectExpr(
        f"{parse_integer('id')} AS wp_id"
    )
    linked_df = _get_linked_disciplines(
        plans_df, _filter_entries_by_year(up_description, year_condition)
    )
    return find_unmarked_codes(wp_markup, linked_df, excluded_df)


def build_markup_requests(
    wp_markup: DataFrame,
    work_programs: DataFrame,
    up_description: DataFrame,
    after_year: str = REFRESH_AFTER_YEAR,
) -> DataFrame:
    """Rank the unmarked, unapproved codes of plans after ``after_year`` in descending order."""
    codes_df = _audit_markup(
        wp_markup, work_programs, up_description, f"> {literal(after_year)}"
    )
    return with_cumulative_offset(
        codes_df, desc_nulls_first("discipline_code")
    ).selectExpr("discipline_code", "offset + 1 AS fetch_order")


def build_detail_requests(
    work_programs: DataFrame, up_detail: DataFrame, cutoff: int = PLAN_ID_CUTOFF
) -> DataFrame:
    """Add ``fetch_order``, ``already_stored`` and ``is_repeat`` to :func:`get_plans_to_fetch`."""
    stored_df = (
        get_plans_to_fetch(up_detail, cutoff)
        .distinct()
        .selectExpr("*", "true AS stored")
    )
    plans_df = (
        get_plans_to_fetch(work_programs, cutoff)
        .groupBy("op_id")
        .agg(*aliased_columns(n_requests="count(*)"))
        .join(stored_df, "op_id", "left")
    )
    return repeat_rows(
        with_cumulative_offset(plans_df, asc("op_id"), "n_requests"), "n_requests"
    ).selectExpr(
        "offset + copy_no AS fetch_order",
        "op_id",
        "stored IS NOT NULL AS already_stored",
        "copy_no > 1 AS is_repeat",
    )


def dq_unmarked_count(
    spark: SparkSession, data_dir: str, year: str = AUDITED_YEAR
) -> DataFrame:
    """Count the discipline codes in a year's plans that lack prerequisites or outcomes."""
    codes_df = dq_unmarked_list(spark, data_dir, year, excluded_status=None)
    return codes_df.selectExpr("count(discipline_code) AS n_disciplines")


def dq_unmarked_list(
    spark: SparkSession,
    data_dir: str,
    year: str = AUDITED_YEAR,
    excluded_status: str | None = APPROVED,
) -> DataFrame:
    """List a year's unmarked codes, skipping disciplines that ever had ``excluded_status``."""
    input_dfs = read_inputs(spark, data_dir, *MARKUP_INPUTS)
    return _audit_markup(*input_dfs, f"= {literal(year)}", excluded_status)


def markup_worklist(
    spark: SparkSession, data_dir: str, after_year: str = REFRESH_AFTER_YEAR
) -> DataFrame:
    """List the unapproved codes whose markup needs refetching, ranked in descending order."""
    return build_markup_requests(
        *read_inputs(spark, data_dir, *MARKUP_INPUTS), after_year
    )


def plan_detail_worklist(
    spark: SparkSession, data_dir: str, cutoff: int = PLAN_ID_CUTOFF
) -> DataFrame:
    """List the plan detail requests with their fetch order, flagging redundant ones.

    A request is redundant if the plan is already stored or it duplicates the previous request.
    """
    return build_detail_requests(
        *read_inputs(spark, data_dir, WORK_PROGRAMS, UP_DETAIL), cutoff
    )
