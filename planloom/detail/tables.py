"""Transformations that build the detail tables from staging data parsed by ``sources.staged``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from planloom.functions.expressions import literal, aliased_columns
from planloom.functions.labels import state_name
from planloom.functions.text import parse_integer
from planloom.operators.joins import blocked_join, fan_out_join, repeat_rows, skew_join
from planloom.operators.picks import last_per_key
from planloom.schemas import EDITOR_ATTRIBUTES
from planloom.sources.relations import editor_links, intakes


def explode_editors(parsed_units: DataFrame) -> DataFrame:
    """Return one row per unit record and editor. Non-integer ids become null."""
    return parsed_units.selectExpr(
        "update_ts", "copies", "inline(discipline.editors)"
    ).selectExpr(
        f"{parse_integer('id')} AS id", "update_ts", "copies", *EDITOR_ATTRIBUTES
    )


def editors(parsed_units: DataFrame) -> DataFrame:
    """Return the latest record for each editor."""
    editors_df = explode_editors(parsed_units).filter("id IS NOT NULL").drop("copies")
    return last_per_key(editors_df, ["id"], ["update_ts", *EDITOR_ATTRIBUTES])


def count_statuses(parsed_plans: DataFrame) -> DataFrame:
    """Count the occurrences of each ``status``, including null, and add its ``state_name``."""
    return (
        parsed_plans.selectExpr("explode(disciplines.status) AS status")
        .groupBy("status")
        .agg(*aliased_columns(n="count(*)"))
        .selectExpr("*", f"{state_name('status')} AS state_name")
    )


def states(parsed_plans: DataFrame) -> DataFrame:
    """Return the observed states (at most five) with their most frequent code and a surrogate key."""
    most_frequent_status = (
        "(min(struct(-n AS rank, status)) FILTER (WHERE status IS NOT NULL)).status"
    )
    return (
        count_statuses(parsed_plans)
        .groupBy("state_name")
        .agg(*aliased_columns(cop_state=most_frequent_status))
        .coalesce(1)
        .selectExpr("row_number() OVER (ORDER BY cop_state NULLS LAST) AS id", "*")
    )


def units(su_wp: DataFrame, up_description: DataFrame) -> DataFrame:
    """Return each unit's latest title and the lowest faculty id whose name matches it exactly."""
    titles_df = su_wp.selectExpr("fak_id AS id", "update_ts", "fak_title AS unit_title")
    faculties_df = up_description.groupBy(
        *aliased_columns(unit_title="faculty_name")
    ).agg(*aliased_columns(faculty_id=f"min({parse_integer('faculty_id')})"))
    return skew_join(
        last_per_key(titles_df, ["id"], ["update_ts"]),
        faculties_df,
        ["unit_title"],
        "left",
    )


def find_invalid_faculty_ids(up_description: DataFrame) -> DataFrame:
    """Return quarantine rows for non-integer faculty ids."""
    invalid_df = up_description.filter(
        f"faculty_id IS NOT NULL AND {parse_integer('faculty_id')} IS NULL"
    )
    return invalid_df.selectExpr(
        "'up_description' AS source",
        "id AS source_id",
        "'faculty_id' AS location",
        "'not_integer' AS reason",
        "faculty_id AS raw",
    )


def up(parsed_details: DataFrame, run_ts: datetime) -> DataFrame:
    """Return one row per plan detail and field of study, keeping duplicates."""
    return intakes(parsed_details).selectExpr(
        "ap_isu_id AS app_isu_id",
        "on_check",
        "laboriousness",
        "year",
        "qualification",
        f"{literal(run_ts)} AS update_ts",
    )


def wp(
    parsed_plans: DataFrame,
    parsed_units: DataFrame,
    states_df: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """Return distinct disciplines joined to every title and unit with the same discipline code.

    Both sides are deduplicated first, so the join produces no duplicates and avoids a row explosion
    between a frequently listed discipline and repeated loads of its unit.
    """
    state_ids_df = states_df.selectExpr("cop_state AS status", "id AS wp_status")
    plan_disciplines_df = (
        parsed_plans.selectExpr("inline(disciplines)")
        .join(broadcast(state_ids_df), "status", "left")
        .selectExpr(
            f"{parse_integer('id')} AS wp_id",
            "discipline_code",
            "wp_status",
            "description AS wp_description",
        )
        .filter("wp_id IS NOT NULL")
        .distinct()
    )
    unit_disciplines_df = parsed_units.selectExpr(
        "discipline.discipline_code",
        "discipline.title AS wp_title",
        "fak_id AS unit_id",
    ).distinct()
    return fan_out_join(
        plan_disciplines_df, unit_disciplines_df, ["discipline_code"]
    ).selectExpr("*", f"{literal(run_ts)} AS update_ts")


def join_states(
    wp_df: DataFrame, states_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the state code and name to disciplines, broadcasting the lookup (at most five rows)."""
    return wp_df.join(
        broadcast(states_df.withColumnRenamed("id", "wp_status")), "wp_status", how
    )


def wp_editor(parsed_units: DataFrame) -> DataFrame:
    """Return one discipline-editor pair per occurrence in the unit rows, keeping duplicates."""
    return repeat_rows(editor_links(parsed_units), "copies").select(
        "wp_id", "editor_id"
    )


def pair_disciplines_by_position(parsed_plans: DataFrame) -> DataFrame:
    """Return ``plan_id`` and ``wp_id`` for disciplines with a registry entry at the same index."""
    return (
        parsed_plans.selectExpr(
            "id AS plan_id", "inline(arrays_zip(disciplines, entries))"
        )
        .filter("entries.ap_isu_id IS NOT NULL")
        .selectExpr("plan_id", f"{parse_integer('disciplines.id')} AS wp_id")
        .filter("wp_id IS NOT NULL")
    )


def explode_plan_entries(parsed_plans: DataFrame) -> DataFrame:
    """Return ``plan_id`` and ``up_id`` per registry entry. A non-integer ``up_id`` becomes null."""
    return parsed_plans.selectExpr(
        "id", "explode(entries.ap_isu_id) AS entry"
    ).selectExpr("id AS plan_id", f"{parse_integer('entry')} AS up_id")


def wp_up(parsed_plans: DataFrame) -> DataFrame:
    """Build the positional bridge: join paired disciplines to all entries of all plan versions.

    Versions create duplicates on both sides. Each side is pre-aggregated to counts and expanded
    after the join, which keeps the join small and distributes a skewed plan's rows across tasks.
    """
    grouped_disciplines = pair_disciplines_by_position(parsed_plans).groupBy(
        "plan_id", "wp_id"
    )
    grouped_entries = explode_plan_entries(parsed_plans).groupBy("plan_id", "up_id")
    link_counts_df = blocked_join(
        grouped_disciplines.agg(*aliased_columns(n_paired="count(*)")),
        grouped_entries.agg(*aliased_columns(n_entries="count(*)")),
        ["plan_id"],
    ).selectExpr("plan_id", "wp_id", "up_id", "n_paired * n_entries AS n_links")
    return repeat_rows(link_counts_df, "n_links").select("wp_id", "up_id")


def wp_up_complete(parsed_plans: DataFrame) -> DataFrame:
    """Return discipline-entry pairs that share a plan version, with first and last seen times."""
    return (
        parsed_plans.selectExpr(
            "update_ts",
            "disciplines.id AS wp_ids",
            "explode(entries.ap_isu_id) AS entry",
        )
        .selectExpr(
            "update_ts", f"{parse_integer('entry')} AS up_id", "explode(wp_ids) AS wp"
        )
        .selectExpr("update_ts", "up_id", f"{parse_integer('wp')} AS wp_id")
        .filter("wp_id IS NOT NULL AND up_id IS NOT NULL")
        .groupBy("wp_id", "up_id")
        .agg(*aliased_columns(first_ts="min(update_ts)", last_ts="max(update_ts)"))
    )
