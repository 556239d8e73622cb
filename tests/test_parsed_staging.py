"""Test that the parsed staging cache is built once per directory and matches a full reparse."""

from __future__ import annotations

import json

from planloom.jobs import whole_night
from planloom.schemas import (
    API_DOCUMENTS,
    API_PAGES,
    EDITOR_ATTRIBUTES,
    SU_WP,
    WORK_PROGRAMS,
)
from planloom.sources import parsed, staged
from planloom.staging.plans import PLAN_VERSIONS
from tests.support import day, document, create_df, night, page, rows_of, store


def test_staged_rows_are_parsed_once_across_steps_and_runs(
    spark, warehouse, monkeypatch
):
    parsed_ids = []

    def spy_on_parser(name: str) -> None:
        original_parse = getattr(staged, name)

        def parse_spy(df, *fields, **kwargs):
            parsed_ids.extend(row[0] for row in df.collect())
            return original_parse(df, *fields, **kwargs)

        monkeypatch.setattr(staged, name, parse_spy)

    spy_on_parser("parse_plans")
    spy_on_parser("parse_units")
    for run_day in (15, 16):
        listing = [{"id": run_day, "work_programs": [{"id": 1}]}]
        store(
            warehouse,
            API_PAGES,
            [page(run_day, "plans", run_day, [{"id": 8000 + run_day}])],
        )
        store(warehouse, API_DOCUMENTS, [document(run_day, "units", run_day, listing)])
        whole_night.run_night(
            spark, warehouse.root, night(run_day), with_shares=run_day == 16
        )
    assert sorted(parsed_ids) == [15, 16, 8015, 8016]


def test_parsed_cache_yields_same_quarantine_rows_as_full_reparse(
    warehouse, odd_tables
):
    warehouse.start_from(odd_tables, WORK_PROGRAMS, SU_WP)
    for spec in (WORK_PROGRAMS, SU_WP):
        warehouse.table(spec).append(warehouse.read(spec))
    versions_df, su_wp_df = warehouse.read_all(WORK_PROGRAMS, SU_WP)
    plans_df = staged.parse_plans(versions_df, ["status"])
    units_df = staged.parse_units(staged.unit_contents(su_wp_df), (), EDITOR_ATTRIBUTES)
    for spec, cached_df, reparsed_df in [
        (WORK_PROGRAMS, parsed.read_plans(warehouse, ["status"]), plans_df),
        (SU_WP, parsed.read_units(warehouse), units_df),
    ]:
        expected = rows_of(
            staged.build_quarantine_rows(
                staged.with_parse_errors(reparsed_df, spec), spec
            )
        )
        assert expected
        assert (
            rows_of(
                staged.build_quarantine_rows(parsed.quarantined(cached_df, spec), spec)
            )
            == expected
        )


def test_parsed_cache_reflects_reloaded_run_date_and_upsert(spark, warehouse):
    table = warehouse.table(PLAN_VERSIONS)

    def make_plan_version(plan_id: int, wp_id: int):
        return create_df(
            spark, WORK_PROGRAMS, [(plan_id, "[]", json.dumps([{"id": wp_id}]), day(1))]
        )

    def read_plan_disciplines() -> list[tuple]:
        return rows_of(parsed.read_plans(warehouse), "id", "disciplines[0].id")

    table.append(make_plan_version(1, 10))
    for wp_id in (20, 21):
        table.append(make_plan_version(2, wp_id), night=night(15))
        assert read_plan_disciplines() == [(1, "10"), (2, str(wp_id))]
    assert table.upsert(make_plan_version(1, 11)).overlay
    assert read_plan_disciplines() == [(1, "11"), (2, "21")]
