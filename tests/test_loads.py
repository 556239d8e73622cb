"""Tests for staging load output, quarantining and idempotency. Corrupt bodies are synthetic."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from planloom.detail.build import rebuild_detail_tables
from planloom.operators.constraints import ConstraintError
from planloom.quality.json_rejects import screen, screened
from planloom.quality.worklists import get_plans_to_fetch
from planloom.schemas import (
    API_DOCUMENTS,
    API_PAGES,
    DISCIPLINES,
    EDITORS,
    EVALUATION_TOOLS,
    PRACTICE,
    STUDY_FIELDS,
    SU_WP,
    UP_DETAIL,
    WORK_PROGRAMS,
    WP,
    WP_DETAIL,
)
from planloom.staging import disciplines, plan_details, plans, practice, tools, units
from planloom.staging.intake import Batch
from tests.support import day, document, create_df, night, page, rows_of, store

STORED_PLANS = [
    (1, "[]", '[{"status": "WK", "id": 5}]', day(1)),
    (1, "[]", '[{"id": 6}]', day(2)),
]


def plan(plan_id, discipline_list):
    return {"id": plan_id, STUDY_FIELDS: [], DISCIPLINES: discipline_list}


def quarantined(warehouse, job):
    return rows_of(
        warehouse.quarantine(job).read(), "source_id", "location", "reason", "raw"
    )


@pytest.fixture
def plan_pages(spark):
    reverted_plan = plan(1, [{"id": 5, "status": "WK"}])
    string_id_plan = plan(1, [{"id": "6"}])
    rows = [
        page(
            1,
            "plans",
            15,
            [reverted_plan, string_id_plan, string_id_plan, plan(2, None)],
        ),
        page(2, "plans", 16, [string_id_plan, plan(2, None), {"id": "x"}]),
        page(3, "plans", 16, '{"results": [{"id": 3}'),
        page(4, "plans", 16, '{"detail": "Not found"}'),
        page(5, "plans", 16, None),
    ]
    return create_df(spark, API_PAGES, rows)


def test_append_unseen_skips_reverts_and_duplicates_plans_with_null_lists(
    warehouse, plan_pages
):
    store(warehouse, WORK_PROGRAMS, STORED_PLANS)
    commit = plans.append_unseen(warehouse, plan_pages)
    appended_df = warehouse.table(plans.PLAN_VERSIONS).written_by(commit)
    assert rows_of(appended_df, "response_id", "pos") == [
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 2),
    ]
    existing_df = warehouse.read(WORK_PROGRAMS).filter("year(update_ts) = 2023")
    assert rows_of(existing_df) == rows_of(STORED_PLANS)
    assert quarantined(warehouse, "plans") == [
        (2, "element 3", "no_integer_id", '{"id":"x"}'),
        (3, "body", "malformed", '{"results": [{"id": 3}'),
        (4, "body", "wrong_shape", '{"detail": "Not found"}'),
        (5, "body", "empty", None),
    ]


def test_loads_preserve_existing_files_and_compute_digests_once(
    spark, warehouse, plan_pages
):
    store(warehouse, WORK_PROGRAMS, STORED_PLANS)
    store(warehouse, SU_WP, [(1, "A", '{"id": 1}', None)])
    units.compact(warehouse)
    existing_files = {
        spec: set(warehouse.read(spec).inputFiles()) for spec in (WORK_PROGRAMS, SU_WP)
    }
    listing = [document(1, "units", 15, [{"id": 1, "work_programs": [{"id": 2}]}])]
    for batch in (Batch(night=night(15)), Batch(night=night(16))):
        plans.append_unseen(warehouse, plan_pages, batch)
        units.append_changed_units(
            warehouse, create_df(spark, API_DOCUMENTS, listing), batch
        )
    for spec, files in existing_files.items():
        assert files < set(warehouse.read(spec).inputFiles())
        assert (
            warehouse.table(replace(spec, name=f"{spec.name}_digests")).head().version
            == 1
        )


def test_append_changed_records_reverts_without_duplicates(warehouse, plan_pages):
    store(warehouse, WORK_PROGRAMS, STORED_PLANS)
    commit = plans.append_changed(warehouse, plan_pages)
    appended_df = warehouse.table(plans.PLAN_VERSIONS).written_by(commit)
    assert rows_of(appended_df, "pos", "reason") == [
        (1, "changed"),
        (2, "changed"),
        (4, "new"),
    ]


def test_unit_change_detection_uses_first_discipline_unless_loaded_by_row(
    spark, warehouse
):
    store(warehouse, SU_WP, [(1, "A", '{"title": "t", "id": 1}', None)])
    listing = [
        {"id": 1, "work_programs": [{"id": 1, "title": "t"}, {"id": 2}]},
        {"id": 2, "work_programs": [{"id": 3}, {"id": 4}]},
        {"id": 3, "work_programs": []},
    ]
    documents_df = create_df(spark, API_DOCUMENTS, [document(1, "units", 15, listing)])
    loads = [units.append_changed_units] * 2 + [units.append_unseen_rows] * 2
    assert [load(warehouse, documents_df).rows_written for load in loads] == [
        2,
        0,
        1,
        0,
    ]

    units.reload(warehouse, documents_df)
    assert rows_of(warehouse.read(SU_WP), "update_ts") == [(None,)] * 4


def test_compaction_is_rerunnable_and_compacted_rows_are_not_reloaded(spark, warehouse):
    row = (1, "A", '{"id": 1}')
    store(warehouse, SU_WP, [(*row, None), (*row, day(1)), (*row, day(1))])
    units.compact(warehouse)
    store(warehouse, SU_WP, [(*row, day(2))])
    units.compact(warehouse)
    assert rows_of(warehouse.read(units.COMPACTED_ROWS)) == [
        (*row, day(2), day(1), 4, 3)
    ]

    listing = [document(1, "units", 15, [{"id": 1, "work_programs": [{"id": 1}]}])]
    commit = units.append_unseen_rows(
        warehouse, create_df(spark, API_DOCUMENTS, listing)
    )
    assert commit.rows_written == 0


def test_compaction_that_loses_rows_is_not_published(warehouse, monkeypatch):
    store(warehouse, SU_WP, [(1, "A", "{}", None), (2, "B", "{}", None)])
    original_compacted = units.compacted
    monkeypatch.setattr(
        units, "compacted", lambda df: original_compacted(df).filter("fak_id = 1")
    )
    with pytest.raises(ConstraintError):
        units.compact(warehouse)
    assert warehouse.table(SU_WP).count() == 2


def test_tool_values_that_fail_to_cast_are_null_and_quarantined(spark, warehouse):
    body = '{"results": [{"id": "7", "deadline": 3.0, "check_point": "true", "max": 1.005}]}'
    tools.upsert(warehouse, create_df(spark, API_PAGES, [page(1, "tools", 15, body)]))
    stored_rows = rows_of(
        warehouse.read(EVALUATION_TOOLS), "deadline", "check_point", "max_points"
    )
    assert stored_rows == [(None, None, Decimal("1.01"))]
    assert quarantined(warehouse, "tools") == [
        (1, "element 1, check_point", "not_convertible", "true"),
        (1, "element 1, deadline", "not_convertible", "3.0"),
    ]


def test_practice_load_preserves_number_formatting(spark, warehouse):
    body = '{"results": [{"id": 1, "year": 2023.50, "editors": [1.0, "1.0"], "outcomes": null}]}'
    practice.reload(
        warehouse, create_df(spark, API_PAGES, [page(1, "practice", 15, body)])
    )
    stored_rows = rows_of(warehouse.read(PRACTICE), "year", "editors", "outcomes")
    assert stored_rows == [("2023.50", '[1.0,"1.0"]', None)]


def test_plan_details_are_never_overwritten(spark, warehouse):
    plans_df = create_df(
        spark,
        WORK_PROGRAMS,
        [(plan_id, None, None, day(1)) for plan_id in (10, 11, 11)],
    )
    for run_day in (15, 16):
        bodies = [
            {"id": plan_id, "on_check": f"night {run_day}"} for plan_id in (10, 11, 12)
        ]
        rows = [
            document(b["id"], "plan_detail", run_day, b, key=str(b["id"]))
            for b in bodies
        ]
        worklist = get_plans_to_fetch(plans_df, cutoff=10)
        plan_details.insert_absent(
            warehouse, worklist, create_df(spark, API_DOCUMENTS, rows)
        )
    assert rows_of(warehouse.read(UP_DETAIL), "id", "on_check") == [(11, "night 15")]


def test_append_new_disciplines_is_idempotent(warehouse):
    disciplines_json = '[{"id": 1, "discipline_code": 5, "title": "", "description": "", "status": "WK"}]'
    store(
        warehouse,
        WORK_PROGRAMS,
        [(1, "NaN", disciplines_json, day(1)), (2, None, "NaN", day(1))],
    )
    assert [
        disciplines.append_new_disciplines(warehouse, day(n)).rows_written
        for n in (5, 6)
    ] == [1, 0]
    assert rows_of(warehouse.read(WP_DETAIL)) == [(1, "5", "", "", "WK", day(5))]
    assert quarantined(warehouse, "disciplines") == [
        (2, DISCIPLINES, "malformed", "NaN")
    ]


def test_rejected_elements_are_quarantined_with_their_position(warehouse):
    elements = '[{"id": 1}, {"id": null}, {"title": "no id"}, 5, {"id": "x"}]'
    store(warehouse, WORK_PROGRAMS, [(7, "[]", elements, day(1))])
    store(warehouse, SU_WP, [(8, "A", f'{{"id": 1, "editors": {elements}}}', None)])
    rebuild_detail_tables(warehouse, day(2), [WP, EDITORS])
    disciplines.append_new_disciplines(warehouse, day(2))

    def get_rejects(job: str) -> list[tuple]:
        return [
            row[:2] for row in quarantined(warehouse, job) if row[2] == "no_integer_id"
        ]

    plan_rejects = [(7, f"{DISCIPLINES}, element {n}") for n in (2, 3, 4, 5)]
    unit_rejects = [(8, f"wp_list.editors, element {n}") for n in (2, 3, 4, 5)]
    assert (
        get_rejects("disciplines") == plan_rejects
        and get_rejects("detail") == plan_rejects + unit_rejects
    )


def test_json_validation_keeps_all_rows_and_raises_in_strict_mode(warehouse):
    rows = [
        (1, "A", None, None),
        (2, "B", '{"editors": {}}', None),
        (3, "C", '{"id": "x"}', None),
    ]
    store(warehouse, SU_WP, rows)
    with pytest.raises(ConstraintError):
        screen(warehouse, SU_WP, strict=True)
    assert warehouse.table(screened(SU_WP)).count() == 0

    assert rows_of(screen(warehouse, SU_WP), "reason") == [
        ("not_integer",),
        ("wrong_shape",),
    ]
    outcomes = ["passed", "quarantined", "quarantined"]
    stored_df = warehouse.read(screened(SU_WP)).drop("faults")
    assert rows_of(stored_df) == [
        (*row, outcome) for row, outcome in zip(rows, outcomes)
    ]
