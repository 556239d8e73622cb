"""Base relations extracted from the staging tables and shared by many jobs.

Malformed JSON and non-integer ids are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from planloom.functions.expressions import let, aliased_columns, struct
from planloom.functions.json_text import LeafType, object_list_shape, parse_fields
from planloom.functions.labels import is_approved
from planloom.functions.text import parse_integer, is_non_empty
from planloom.operators.joins import skew_join
from planloom.operators.picks import last_per_key
from planloom.operators.reuse import evaluate_once
from planloom.schemas import (
    DISCIPLINES,
    PLAN_LIST_COLUMNS,
    STUDY_FIELDS,
    UP_DETAIL,
    WORK_PROGRAMS,
)
from planloom.sources.staged import parse_plan_details, parse_units, unit_contents

# Sort keys for selecting the latest row of a plan or discipline. The `filled` flag sorts
# consistently with the description, so ties can be broken without shuffling the text.
PLAN_ORDER = ("update_ts", *PLAN_LIST_COLUMNS)
STATUS_ORDER = ("update_ts", "status", "filled")


def distinct_ids_expr(json_expr: str, field: str = "id") -> str:
    """Build an expression for the sorted, distinct integer ``field`` values in a JSON array."""
    ids_expr = f"transform({parse_fields(json_expr, object_list_shape(field))}, e -> {parse_integer(f'e.{field}')})"
    return f"coalesce(sort_array(array_distinct(filter({ids_expr}, i -> i IS NOT NULL))), array())"


def distinct_disciplines_expr(disciplines_expr: str, *fields: str) -> str:
    """Build an expression that deduplicates parsed disciplines by ``wp_id``, keeping the first."""
    columns = [
        f"{parse_integer('e.id')} AS wp_id",
        "i AS index",
        *(f"e.{f} AS {f}" for f in fields),
    ]
    return let(
        "by_id",
        f"sort_array(transform({disciplines_expr}, (e, i) -> {struct(columns)}))",
        "filter(by_id, (e, i) -> NOT e.wp_id <=> get(by_id, i - 1).wp_id)",
    )


def get_latest_plans(work_programs: DataFrame) -> DataFrame:
    """Return the latest stored version of each plan."""
    return last_per_key(
        work_programs.select(*WORK_PROGRAMS.columns), ["id"], PLAN_ORDER
    )


def get_latest_plan_details(up_detail: DataFrame) -> DataFrame:
    """Return the latest stored detail document of each plan."""
    return last_per_key(up_detail.select(*UP_DETAIL.columns), ["id"], ["update_ts"])


def get_plan_contents(work_programs: DataFrame) -> DataFrame:
    """Return each ``plan_id`` with the ``wp_ids`` of its latest version."""
    contents_df = evaluate_once(
        get_latest_plans(work_programs), wp_ids=distinct_ids_expr(DISCIPLINES)
    )
    return contents_df.selectExpr("id AS plan_id", "wp_ids")


def explode_plan_disciplines(work_programs: DataFrame, *fields: str) -> DataFrame:
    """Explode each plan version's disciplines into rows of ``pos``, ``wp_id`` and ``fields``.

    Unlike the other relations, this keeps elements without an integer id.
    """
    disciplines_expr = parse_fields(DISCIPLINES, object_list_shape("id", *fields))
    return work_programs.selectExpr(
        "id AS plan_id", "update_ts", f"posexplode({disciplines_expr}) AS (index, e)"
    ).selectExpr(
        "plan_id",
        "update_ts",
        "index + 1 AS pos",
        f"{parse_integer('e.id')} AS wp_id",
        *(f"e.{name}" for name in fields),
    )


def get_entry_contents(work_programs: DataFrame) -> DataFrame:
    """Return one row per plan version and registry entry (``up_id``), with its ``wp_ids``."""
    return evaluate_once(
        work_programs, wp_ids=distinct_ids_expr(DISCIPLINES)
    ).selectExpr(
        f"* EXCEPT ({', '.join(PLAN_LIST_COLUMNS)})",
        f"explode({distinct_ids_expr(STUDY_FIELDS, 'ap_isu_id')}) AS up_id",
    )


def get_entry_disciplines(work_programs: DataFrame) -> DataFrame:
    """Return the distinct ``(up_id, wp_id)`` pairs that appear together in any plan version."""
    return (
        get_entry_contents(work_programs)
        .selectExpr("up_id", "explode(wp_ids) AS wp_id")
        .distinct()
    )


def get_slice_disciplines(links_df: DataFrame, entry_slices_df: DataFrame) -> DataFrame:
    """Return the distinct ``wp_id`` values per slice, keyed by the columns other than ``up_id``."""
    return skew_join(links_df, entry_slices_df, ["up_id"]).drop("up_id").distinct()


def registry_entries(up_description: DataFrame) -> DataFrame:
    """Return each ``up_id`` with the attributes used as dashboard dimensions."""
    attributes = "edu_program_id", "selection_year", "faculty_name"
    return up_description.selectExpr("id AS up_id", *attributes)


def intakes(parsed_details: DataFrame) -> DataFrame:
    """Explode parsed plan details into one row per intake, with ``year`` and ``qualification``."""
    return parsed_details.selectExpr(
        "* EXCEPT (intakes)", "explode(intakes) AS e"
    ).selectExpr(
        "* EXCEPT (e)", f"{parse_integer('e.year', 'INT')} AS year", "e.qualification"
    )


def entry_intakes(up_detail: DataFrame) -> DataFrame:
    """Return the distinct ``(up_id, year, qualification)`` rows across all detail documents."""
    intakes_df = intakes(parse_plan_details(up_detail))
    return intakes_df.selectExpr(
        "ap_isu_id AS up_id", "year", "qualification"
    ).distinct()


def extract_unit_field(su_wp: DataFrame, field: str) -> DataFrame:
    """Return each unit row's ``unit_id``, ``update_ts`` and one discipline field as a string."""
    parsed_df = evaluate_once(
        su_wp, discipline=parse_fields("wp_list", {field: LeafType.TEXT})
    )
    return parsed_df.selectExpr("fak_id AS unit_id", "update_ts", f"discipline.{field}")


def unit_disciplines(su_wp: DataFrame) -> DataFrame:
    """Return the distinct ``(unit_id, wp_id)`` pairs across all unit loads."""
    return (
        extract_unit_field(unit_contents(su_wp), "id")
        .selectExpr("unit_id", f"{parse_integer('id')} AS wp_id")
        .filter("wp_id IS NOT NULL")
        .distinct()
    )


def unit_codes(su_wp: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(unit_id, discipline_code)`` pairs across all unit loads."""
    return (
        extract_unit_field(unit_contents(su_wp), "discipline_code")
        .drop("update_ts")
        .dropna()
        .distinct()
    )


def parsed_unit_codes(parsed_units: DataFrame) -> DataFrame:
    """Compute :func:`unit_codes` from already parsed unit contents."""
    codes_df = parsed_units.selectExpr(
        "fak_id AS unit_id", "discipline.discipline_code"
    )
    return codes_df.dropna().distinct()


def editor_links(parsed_units: DataFrame) -> DataFrame:
    """Return ``wp_id``, ``editor_id`` and ``copies`` for each editor in parsed unit contents."""
    return (
        parsed_units.selectExpr(
            "copies", "discipline.id", "explode(discipline.editors.id) AS e"
        )
        .selectExpr(
            f"{parse_integer('id')} AS wp_id",
            f"{parse_integer('e')} AS editor_id",
            "copies",
        )
        .filter("wp_id IS NOT NULL AND editor_id IS NOT NULL")
    )


def get_discipline_editors(su_wp: DataFrame) -> DataFrame:
    """Return the distinct ``(wp_id, editor_id)`` pairs across all unit loads."""
    return parsed_discipline_editors(parse_units(unit_contents(su_wp)))


def parsed_discipline_editors(parsed_units: DataFrame) -> DataFrame:
    """Compute :func:`get_discipline_editors` from already parsed unit contents."""
    return editor_links(parsed_units).drop("copies").distinct()


def get_discipline_topics(wp_markup: DataFrame) -> DataFrame:
    """Return each ``wp_id`` with its prerequisite (``needs``) and outcome (``teaches``) topics."""
    topics_df = evaluate_once(
        wp_markup,
        needs=distinct_ids_expr("prerequisites"),
        teaches=distinct_ids_expr("outcomes"),
    )
    return topics_df.selectExpr("id AS wp_id", "needs", "teaches")


def standings(wp_detail: DataFrame) -> DataFrame:
    """Return each discipline observation's status, with ``filled`` and ``approved`` flags."""
    return wp_detail.selectExpr(
        "id AS wp_id",
        "update_ts",
        "status",
        f"{is_non_empty('description')} AS filled",
        f"{is_approved('status')} AS approved",
    )


def get_latest_statuses(wp_detail: DataFrame) -> DataFrame:
    """Return the latest :func:`standings` row for each discipline."""
    return last_per_key(standings(wp_detail), ["wp_id"], STATUS_ORDER)


def get_first_milestones(wp_detail: DataFrame) -> DataFrame:
    """Return when each ``wp_id`` was first seen (``seen_ts``) and approved (``approved_ts``)."""
    agg_exprs = aliased_columns(
        seen_ts="min(update_ts)", approved_ts="min(update_ts) FILTER (WHERE approved)"
    )
    return standings(wp_detail).groupBy("wp_id").agg(*agg_exprs)
