"""Shares of filled annotations and approved disciplines over time, for each slice.

Observations are pre-aggregated by discipline and period before the join to slices, so a discipline
that is in every slice contributes one row per period to each, rather than its full history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import aliased_columns
from planloom.functions.labels import is_approved
from planloom.functions.periods import (
    academic_year,
    month_number,
    month_start,
    week_label,
)
from planloom.functions.text import digest, is_non_empty
from planloom.marts.shares import OBSERVATION_COUNTS, compute_running_shares
from planloom.operators.joins import fan_out_join, skew_join
from planloom.operators.running import forward_fill, running_totals
from planloom.operators.timelines import last_per_key_and_period
from planloom.schemas import SU_WP, UP_DESCRIPTION, UP_DETAIL, WORK_PROGRAMS, WP_DETAIL
from planloom.sources import relations
from planloom.sources.inputs import DEFAULT_RUN_TS, read_inputs

_REGISTRY_INPUTS = (WP_DETAIL, WORK_PROGRAMS, UP_DESCRIPTION)
_PERIODS = {"iso_week": week_label("update_ts"), "obs_date": "DATE(update_ts)"}


def compact_observations(wp_detail: DataFrame) -> DataFrame:
    """Replace the long text columns of observations with a hash. Distinct rows stay distinct."""
    return wp_detail.selectExpr(
        "id AS wp_id",
        "discipline_code",
        "update_ts",
        f"{digest('title', 'description', 'status')} AS content",
        f"{is_non_empty('description')} AS filled",
        f"{is_approved('status')} AS approved",
    )


def distinct_observations(wp_detail: DataFrame) -> DataFrame:
    """Return the deduplicated output of :func:`compact_observations`."""
    return compact_observations(wp_detail).distinct()


def unit_progress(observations: DataFrame, unit_codes: DataFrame) -> DataFrame:
    """Compute weekly running shares per unit, joined on discipline code, and for unmatched codes."""
    counts = _count_observations(observations, "discipline_code", "iso_week")
    unit_counts = fan_out_join(counts, unit_codes, ["discipline_code"])
    return compute_running_shares(unit_counts, ["unit_id"], "iso_week")


def editor_progress(observations: DataFrame, editors: DataFrame) -> DataFrame:
    """Compute weekly running shares per ``editor_id``, over that editor's disciplines."""
    return _compute_progress(observations, editors, "iso_week")


def programme_progress(
    observations: DataFrame, links: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compute weekly running shares per programme and intake year of linked registry entries."""
    slices = entries.select("up_id", "edu_program_id", "selection_year")
    return _compute_progress(
        observations, relations.get_slice_disciplines(links, slices), "iso_week"
    )


def current_years_progress(
    observations: DataFrame, links: DataFrame, intakes: DataFrame, today: date
) -> DataFrame:
    """Compute daily running shares by level for the academic year of ``today`` and the next."""
    year = academic_year(today)
    slices = intakes.filter(f"year IN ({year}, {year + 1})")
    return _compute_progress(
        observations, relations.get_slice_disciplines(links, slices), "obs_date"
    )


def faculty_progress(
    standings: DataFrame, links: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compute month-end shares for each faculty of the linked registry entries."""
    status_history = standings.selectExpr("*", f"{month_number('update_ts')} AS period")
    deltas = (
        last_per_key_and_period(status_history, ["wp_id"], relations.STATUS_ORDER)
        .selectExpr(
            "* EXCEPT (period)", "stack(2, period, 1, until, -1) AS (period, change)"
        )
        .filter("period IS NOT NULL")
    )
    faculty_disciplines = relations.get_slice_disciplines(
        links, entries.select("up_id", "faculty_name")
    )
    totals = running_totals(
        skew_join(faculty_disciplines, deltas, ["wp_id"]),
        ["faculty_name"],
        "period",
        n_disciplines="sum(change)",
        n_filled="sum(IF(filled, change, 0))",
        n_approved="sum(IF(approved, change, 0))",
    )
    last_month = status_history.selectExpr("max(period)").scalar()
    return forward_fill(totals, ["faculty_name"], last_month).selectExpr(
        "faculty_name",
        f"{month_start('period')} AS month_start",
        "n_disciplines",
        "n_filled / n_disciplines AS filled_share",
        "n_approved / n_disciplines AS approved_share",
    )


def progress_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly running shares per unit that ever listed a discipline's code.

    Codes that no unit listed form their own group.
    """
    wp_detail, su_wp = read_inputs(spark, data_dir, WP_DETAIL, SU_WP)
    return unit_progress(distinct_observations(wp_detail), relations.unit_codes(su_wp))


def progress_by_editor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly running shares per editor, over all disciplines ever assigned to them."""
    wp_detail, su_wp = read_inputs(spark, data_dir, WP_DETAIL, SU_WP)
    return editor_progress(
        distinct_observations(wp_detail), relations.get_discipline_editors(su_wp)
    )


def progress_by_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly running shares per programme and intake year."""
    wp_detail, plans, registry = read_inputs(spark, data_dir, *_REGISTRY_INPUTS)
    links = relations.get_entry_disciplines(plans)
    entries = relations.registry_entries(registry)
    return programme_progress(distinct_observations(wp_detail), links, entries)


def progress_current_years(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_TS.date()
) -> DataFrame:
    """Return daily running shares by level for the current and next academic years."""
    wp_detail, plans, up_detail = read_inputs(
        spark, data_dir, WP_DETAIL, WORK_PROGRAMS, UP_DETAIL
    )
    links = relations.get_entry_disciplines(plans)
    intakes = relations.entry_intakes(up_detail)
    return current_years_progress(
        distinct_observations(wp_detail), links, intakes, today
    )


def progress_by_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shares per faculty that runs programmes, using each discipline's month-end state."""
    wp_detail, plans, registry = read_inputs(spark, data_dir, *_REGISTRY_INPUTS)
    links = relations.get_entry_disciplines(plans)
    entries = relations.registry_entries(registry)
    return faculty_progress(relations.standings(wp_detail), links, entries)


def _count_observations(
    observations: DataFrame, group_col: str, period_col: str
) -> DataFrame:
    """Count observations by ``group_col`` and ``period_col`` (``iso_week`` or ``obs_date``)."""
    period_exprs = aliased_columns(**{period_col: _PERIODS[period_col]})
    return observations.groupBy(group_col, *period_exprs).agg(
        *aliased_columns(**OBSERVATION_COUNTS)
    )


def _compute_progress(
    observations: DataFrame, memberships: DataFrame, period_col: str
) -> DataFrame:
    """Compute running shares per slice, given distinct rows of slice columns and ``wp_id``."""
    slice_columns = [name for name in memberships.columns if name != "wp_id"]
    counts = _count_observations(observations, "wp_id", period_col)
    return compute_running_shares(
        skew_join(memberships, counts, ["wp_id"]), slice_columns, period_col
    )
