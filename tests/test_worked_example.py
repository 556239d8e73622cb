"""Check queries against hand-computed results for a dataset of two plans and three disciplines."""

from __future__ import annotations

import json
from datetime import date

import pytest

from planloom.marts import build, charts, plan_star, practices
from planloom.progress import over_time, plans, slices
from planloom.quality import constraints, worklists
from planloom.schemas import UP_DESCRIPTION
from planloom.session import run_concurrently
from planloom.sources.inputs import DEFAULT_RUN_TS
from tests.support import assert_same_rows, day, page, rows_of, write_tables

IN_WORK = "в работе"
APPROVED = "одобрено"

# Timestamps in ISO weeks 1, 2 and 6 of 2023.
FIRST, SECOND, THIRD = day(1), day(8), day(40)


def version(plan_id: int, timestamp, *discipline_rows: tuple) -> tuple:
    fields = "id", "discipline_code", "status", "description"
    disciplines = json.dumps([dict(zip(fields, values)) for values in discipline_rows])
    return plan_id, json.dumps([{"ap_isu_id": 10 * plan_id}]), disciplines, timestamp


def make_discipline_json(wp_id: int, code: str, title: str, *editor_ids: int) -> str:
    editors = [{"id": editor_id} for editor_id in editor_ids]
    return json.dumps(
        {"id": wp_id, "discipline_code": code, "title": title, "editors": editors}
    )


def make_intake_json(level: str) -> str:
    return json.dumps([{"year": 2023, "qualification": level}])


def entry(**values) -> tuple:
    return tuple(map(values.get, UP_DESCRIPTION.columns))


def so_far(total: int, approved: int) -> tuple:
    """Return cumulative counts and shares, assuming equal approved and annotated counts."""
    return total, approved, approved, approved / total, approved / total


PRACTICES = [
    {"id": 1, "structural_unit": 8, "year": 2022},
    {
        "id": 1,
        "structural_unit": "7",
        "year": 2023,
        "editors": [50, "50", 99, 5.0],
        "outcomes": [],
    },
    {"id": 2, "structural_unit": 7, "year": "2023", "editors": [{"id": 51}]},
]

TABLES = {
    "work_programs": [
        version(10, FIRST, (1, "A", "WK", None), (2, "B", "AC", "text")),
        version(10, SECOND, (1, "A", "AC", "")),
        version(20, FIRST, (3, "C", "WK", None), (1, "A", "WK", None)),
    ],
    "su_wp": [
        (7, "Physics", make_discipline_json(1, "A", "Optics", 50, 51), FIRST),
        (7, "Physics", make_discipline_json(1, "A", "Optics", 50, 51), SECOND),
        (8, "Law", make_discipline_json(2, "B", "Ethics", 50), FIRST),
    ],
    "up_detail": [
        (10, 100, "in_work", 200, make_intake_json("bachelor"), FIRST),
        (10, 100, "AC", 240, make_intake_json("bachelor"), SECOND),
        (20, 200, "in_work", 240, make_intake_json("master"), FIRST),
    ],
    "up_description": [
        entry(
            id=100, edu_program_id="P", faculty_name="Physics", selection_year="2022"
        ),
        entry(id=200, edu_program_id="Q", selection_year="2023"),
    ],
    "wp_detail": [
        (1, "A", "Optics", None, "WK", FIRST),
        (1, "A", "Optics", None, "WK", FIRST),
        (1, "A", "Optics", "text", "AC", THIRD),
        (2, "B", "Ethics", "text", "AC", FIRST),
        (3, "C", "Logic", "", "WK", SECOND),
    ],
    "wp_markup": [
        (1, "", 11, "[]", "[ ]"),
        (2, "", 22, "[]", "[]"),
        (3, "", 33, None, "[]"),
    ],
    "api_pages": [page(1, "practice", 15, PRACTICES)],
}

RUNNING_SHARE_TYPES = "bigint bigint bigint double double"

# Expected column types and rows for each query.
EXPECTED_RESULTS = {
    build.mart_up_lab: (
        "bigint string int int string timestamp_ntz",
        (100, "in_work", 200, 2023, "бакалавриат", DEFAULT_RUN_TS),
        (100, "AC", 240, 2023, "бакалавриат", DEFAULT_RUN_TS),
        (200, "in_work", 240, 2023, "магистратура", DEFAULT_RUN_TS),
    ),
    build.mart_su_wp: (
        "bigint string string string string smallint bigint",
        (1, "A", "Optics", IN_WORK, "Physics", 0, 4),
        (1, "A", "Optics", APPROVED, "Physics", 1, 4),
        (2, "B", "Ethics", APPROVED, "Law", 1, 1),
        (3, "C", None, IN_WORK, None, 0, 0),
    ),
    # Entry 100 has two detail rows, and its two versions give four links to discipline 1.
    build.mart_up_wp: (
        "bigint string bigint bigint",
        (100, IN_WORK, 1, 0),
        (100, APPROVED, 1, 8),
        (200, IN_WORK, 1, 0),
    ),
    charts.chart_states: ("string bigint", (IN_WORK, 2), (APPROVED, 1)),
    charts.chart_laboriousness: ("string bigint", ("Корректно", 1), ("Некорректно", 2)),
    plans.share_plans_approved: (
        "boolean string bigint bigint double",
        (False, "bachelor", 1, 1, 1.0),
        (False, "master", 1, 0, 0.0),
        (True, None, 2, 1, 0.5),
    ),
    plans.share_plans_wrong_load: (
        "string string bigint bigint double",
        ("Physics", "bachelor", 1, 0, 0.0),
        (None, "master", 1, 1, 1.0),
    ),
    over_time.progress_by_unit: (
        f"bigint string {RUNNING_SHARE_TYPES}",
        (7, "2023-01", *so_far(1, 0)),
        (7, "2023-06", *so_far(2, 1)),
        (8, "2023-01", *so_far(1, 1)),
        (None, "2023-02", *so_far(1, 0)),
    ),
    over_time.progress_by_editor: (
        f"bigint string {RUNNING_SHARE_TYPES}",
        (50, "2023-01", *so_far(2, 1)),
        (50, "2023-06", *so_far(3, 2)),
        (51, "2023-01", *so_far(1, 0)),
        (51, "2023-06", *so_far(2, 1)),
    ),
    over_time.progress_by_programme: (
        f"string string string {RUNNING_SHARE_TYPES}",
        ("P", "2022", "2023-01", *so_far(2, 1)),
        ("P", "2022", "2023-06", *so_far(3, 2)),
        ("Q", "2023", "2023-01", *so_far(1, 0)),
        ("Q", "2023", "2023-02", *so_far(2, 0)),
        ("Q", "2023", "2023-06", *so_far(3, 1)),
    ),
    over_time.progress_current_years: (
        f"int string date {RUNNING_SHARE_TYPES}",
        (2023, "bachelor", FIRST.date(), *so_far(2, 1)),
        (2023, "bachelor", THIRD.date(), *so_far(3, 2)),
        (2023, "master", FIRST.date(), *so_far(1, 0)),
        (2023, "master", SECOND.date(), *so_far(2, 0)),
        (2023, "master", THIRD.date(), *so_far(3, 1)),
    ),
    over_time.progress_by_faculty: (
        "string date bigint double double",
        ("Physics", date(2023, 1, 1), 2, 0.5, 0.5),
        ("Physics", date(2023, 2, 1), 2, 1.0, 1.0),
        (None, date(2023, 1, 1), 2, 0.0, 0.0),
        (None, date(2023, 2, 1), 2, 0.5, 0.5),
    ),
    slices.share_all_slices: (
        "string string bigint double double",
        ("all", None, 3, 2 / 3, 2 / 3),
        ("unit", "7", 1, 1.0, 1.0),
        ("unit", "8", 1, 1.0, 1.0),
        ("editor", "50", 2, 1.0, 1.0),
        ("editor", "51", 1, 1.0, 1.0),
        ("level", "bachelor", 2, 1.0, 1.0),
        ("level", "master", 2, 0.5, 0.5),
        ("faculty", "Physics", 2, 1.0, 1.0),
        ("year", "2022", 2, 1.0, 1.0),
        ("year", "2023", 2, 0.5, 0.5),
        ("programme", "P:2022", 2, 1.0, 1.0),
        ("programme", "Q:2023", 2, 0.5, 0.5),
    ),
    worklists.dq_unmarked_count: ("bigint", (1,)),
    worklists.dq_unmarked_list: ("bigint",),
    worklists.markup_worklist: ("bigint bigint", (33, 1)),
    constraints.orphan_references: (
        "string string bigint",
        ("discipline_without_unit", "C", 1),
    ),
    plan_star.build_plan_star: (
        "bigint int bigint timestamp_ntz timestamp_ntz timestamp_ntz string boolean",
        (10, 1, 1, FIRST, SECOND, FIRST, "WK", False),
        (10, 1, 2, FIRST, SECOND, FIRST, "AC", True),
        (10, 2, 1, SECOND, THIRD, FIRST, "WK", False),
        (10, 2, 1, THIRD, None, THIRD, "AC", True),
        (20, 1, 1, FIRST, THIRD, FIRST, "WK", False),
        (20, 1, 1, THIRD, None, THIRD, "AC", True),
        (20, 1, 3, FIRST, SECOND, None, None, None),
        (20, 1, 3, SECOND, None, SECOND, "WK", False),
    ),
    practices.build_practice_mart: (
        "bigint int string string bigint bigint bigint bigint bigint",
        (7, 2023, None, "Physics", 2, 1, 1, 2, 1),
    ),
}

# All other queries return no rows when the input tables are empty.
EXPECTED_EMPTY_INPUT_RESULTS = {
    plans.share_plans_approved: [(True, None, 0, 0, None)],
    worklists.dq_unmarked_count: [(0,)],
}


@pytest.fixture(scope="module")
def university(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("university"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_types_and_rows(spark, university, tmp_path, query):
    result_df, empty_input_rows = run_concurrently(
        spark,
        lambda: query(spark, university),
        lambda: rows_of(query(spark, write_tables(tmp_path))),
    )
    expected_types, *expected_rows = EXPECTED_RESULTS[query]
    assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
    assert_same_rows(result_df, expected_rows)
    assert empty_input_rows == EXPECTED_EMPTY_INPUT_RESULTS.get(query, [])


def test_charts_deduplicate_state_shared_by_two_plans(spark, university):
    approved = rows_of(charts.chart_approved(spark, university, "Неделя").drop("grain"))
    annotated = rows_of(
        charts.chart_annotations(spark, university, "День").drop("grain")
    )
    assert approved == [("2023-01", 3, 1, 1 / 3), ("2023-02", 4, 2, 0.5)]
    assert annotated == [("2023-01-02", 3, 1, 1 / 3), ("2023-01-09", 4, 1, 0.25)]
