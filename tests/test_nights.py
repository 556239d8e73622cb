"""Test nightly runs and late-arriving responses against the reference SQL, run in date order."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, time
from types import SimpleNamespace

import pytest

from planloom import cli
from planloom.jobs import late_responses, nightly, whole_night, worklists
from planloom.marts import share_marts
from planloom.operators.constraints import ConstraintError
from planloom.schemas import (
    API_DOCUMENTS,
    API_PAGES,
    DETAIL_TABLES,
    DISCIPLINES,
    EVALUATION_TOOLS,
    PRACTICE,
    STUDY_FIELDS,
    SU_WP,
    UP_DESCRIPTION,
    WORK_PROGRAMS,
)
from planloom.sql_forms import build_sql_query
from planloom.staging import intake
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    document,
    night,
    page,
    rows_of,
    store,
    write_tables,
)

APPEND_LOADS = {
    "work_programs": "load_plan_versions",
    "su_wp": "load_unit_programs",
    "up_detail": "load_plan_details",
}
UPSERT_LOADS = {
    "evaluation_tools": "upsert_evaluation_tools",
    "wp_markup": "refresh_markup",
}


class SqlWarehouse:
    """DuckDB warehouse over an input directory, updated by running each load's reference SQL."""

    def __init__(self, data_dir: str):
        self.connection = connect_duckdb(data_dir)
        for name in ("api_pages", "api_documents"):
            self.connection.execute(f"CREATE TABLE all_{name} AS FROM {name}")
        run_dates_sql = (
            "SELECT run_date FROM api_pages UNION SELECT run_date FROM api_documents"
        )
        self.nights = sorted(
            run_date for (run_date,) in self.connection.sql(run_dates_sql).fetchall()
        )

    def rows(self, query_name: str, columns: str = "*") -> list[tuple]:
        return self.connection.sql(
            f"SELECT {columns} FROM ({build_sql_query(query_name)})"
        ).fetchall()

    def show_responses(self, condition: str) -> None:
        for name in ("api_pages", "api_documents"):
            self.connection.sql(f"FROM all_{name} WHERE {condition}").create_view(name)

    def load(
        self, appends: dict[str, str], upserts: dict[str, str], load_ts: str = ""
    ) -> None:
        """Apply the loads, evaluating all of them against the same pre-load snapshot."""
        results = {}
        for table, query_name in (appends | upserts).items():
            sql = (
                build_sql_query(query_name).replace("2024-01-17 01:00:00", load_ts)
                if load_ts
                else build_sql_query(query_name)
            )
            sql = (
                f"SELECT {', '.join(self.connection.view(table).columns)} FROM ({sql})"
            )
            sql = f"FROM {table} UNION ALL {sql}" if table in appends else sql
            results[table] = self.connection.sql(sql).to_arrow_table()
        for table, arrow_table in results.items():
            self.connection.from_arrow(arrow_table).create_view(table)


@pytest.fixture(scope="module")
def expected(odd_tables) -> SimpleNamespace:
    """Compute the expected table sizes and worklists for each run, and the final share marts."""
    db, sizes, worklist_rows, pending_since, practice_counts = (
        SqlWarehouse(odd_tables),
        [],
        [],
        {},
        (0, 0),
    )
    for run_date in db.nights:
        db.show_responses(f"run_date = '{run_date}'")
        if (run_date, "practice") in db.rows("answered_nights"):
            (practice_counts,) = db.rows(
                "reload_practice", "count(*), count(DISTINCT id)"
            )
        db.load(APPEND_LOADS, UPSERT_LOADS)
        dimensions = {"stored_editors": "dds_editors", "stored_units": "dds_units"}
        db.load(
            {"wp_detail": "load_discipline_details"}, dimensions, f"{run_date} 01:00:00"
        )

        counts = [("practice", *practice_counts), *db.rows("build_detail_layer")]
        counts += db.rows("build_marts", "mart_name, n_rows, n_keys")
        for name in (*APPEND_LOADS, *UPSERT_LOADS, "wp_detail"):
            select_list = f"'{name}', count(*), count(DISTINCT #1)"
            counts += db.connection.sql(f"SELECT {select_list} FROM {name}").fetchall()
        sizes += [(run_date, *row) for row in counts]

        requests = db.rows("plan_detail_worklist", "'plan_detail', fetch_order, op_id")
        requests += db.rows("markup_worklist", "'markup', fetch_order, discipline_code")
        pending_since = {
            (name, key): pending_since.get((name, key), run_date)
            for name, _, key in requests
        }
        worklist_rows += [
            (run_date, name, order, key, pending_since[name, key])
            for name, order, key in requests
        ]
    shares = {
        spec: db.rows(spec.name, ", ".join(spec.columns))
        for spec in share_marts.SHARE_MARTS
    }
    return SimpleNamespace(
        data_dir=odd_tables, sizes=sizes, lists=worklist_rows, shares=shares
    )


def test_nightly_run_table_sizes_match_reference_sql(spark, expected):
    assert_same_rows(
        whole_night.nightly_warehouse_run(spark, expected.data_dir), expected.sizes
    )


def test_each_run_publishes_its_worklists(spark, expected):
    assert_same_rows(
        whole_night.publish_worklists(spark, expected.data_dir), expected.lists
    )


def test_published_share_marts_match_reference_sql(spark, warehouse, expected):
    warehouse.start_from(expected.data_dir, *whole_night.SHARE_INPUTS)
    whole_night.publish_share_marts(spark, warehouse.root, night(17))
    for spec, rows in expected.shares.items():
        assert_same_rows(warehouse.read(spec), rows)
    control_totals = {
        row.mart_name: row[1:]
        for row in share_marts.compute_control_totals(warehouse).collect()
    }
    _, _, counts, filled, approved = zip(*expected.shares[share_marts.ALL_SLICES])
    expected_totals = len(counts), sum(counts), sum(approved), sum(filled)
    assert control_totals["share_all_slices"] == pytest.approx(expected_totals)
    assert len(control_totals) == 8 and control_totals["share_plans_approved"][3] == 0


def test_each_catchup_run_matches_full_reload_of_landed_responses(spark, data_dir):
    db, landed, loaded_counts = SqlWarehouse(data_dir), {}, Counter()
    markup_sql = f"""
        SELECT response_id FROM ({build_sql_query("document_records")})
        WHERE endpoint = 'markup'
            AND requested IN (SELECT discipline_code FROM ({build_sql_query("markup_worklist")}))
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
    """
    for run_no, cutoff in enumerate(
        [*(f"{run_date} 04:00:00" for run_date in db.nights), "9999-01-01"], 1
    ):
        db.show_responses(f"greatest(run_date, fetched_at) <= TIMESTAMP '{cutoff}'")
        ids_by_source = {
            "api_pages": db.rows("last_tools", "source_response_id"),
            "api_documents": db.connection.sql(markup_sql).fetchall(),
        }
        for query_name in ("reload_practice", *APPEND_LOADS.values()):
            is_paged = query_name in ("reload_practice", "load_plan_versions")
            source = "api_pages" if is_paged else "api_documents"
            ids_by_source[source] += db.rows(query_name, "response_id")
        loaded_counts = Counter(
            (name, row_id) for name, rows in ids_by_source.items() for (row_id,) in rows
        )
        for name in ids_by_source:
            columns = "response_id, endpoint, run_date, fetched_at"
            responses = db.connection.view(name).project(columns)
            for row_id, endpoint, run_date, fetched_at in responses.fetchall():
                is_late = fetched_at > datetime.combine(run_date, time(4))
                landed.setdefault(
                    (name, row_id),
                    (endpoint, run_no, is_late, loaded_counts[name, row_id]),
                )
    expected_rows = [
        (*key, *outcome, loaded_counts[key]) for key, outcome in landed.items()
    ]
    assert_same_rows(
        late_responses.late_response_catchup(spark, data_dir), expected_rows
    )


def plan(status: str) -> dict:
    discipline = {
        "id": 5,
        "discipline_code": "5",
        "title": "t",
        "description": "d",
        "status": status,
    }
    return {"id": 8000, STUDY_FIELDS: [{"ap_isu_id": 1}], DISCIPLINES: [discipline]}


def make_unit_listing(*wp_ids: int) -> list:
    return [{"id": 1, "work_programs": [{"id": wp_id} for wp_id in wp_ids]}]


def list_files(directory) -> set:
    return set(directory.rglob("*"))


def test_landing_a_run_date_in_two_batches_matches_a_single_batch(warehouse, tmp_path):
    pages = [
        page(1, "plans", 16, [plan("WK")]),
        page(2, "tools", 16, [{"id": 1, "name": "newer"}]),
        page(3, "practice", 16, [{"id": 1}]),
    ]
    documents = [
        document(1, "units", 16, make_unit_listing(1, 2)),
        document(2, "units", 17, make_unit_listing(2, 3)),
    ]
    late_pages = [
        page(4, "plans", 15, [plan("WK"), {"id": None}]),
        page(5, "tools", 15, [{"id": 1, "name": "older"}, {"id": 2, "name": "only"}]),
        page(6, "practice", 15, [{"id": 9}]),
        page(7, "practice", 16, [{"id": 2}]),
    ]

    def land_and_load(*run_days: int) -> None:
        source = write_tables(tmp_path, api_pages=pages, api_documents=documents)
        for run_day in run_days:
            cli.land(warehouse, source, night(run_day))
            nightly.load_sources(warehouse, night(run_day))
            nightly.TOOLS.catch_up(warehouse, [night(run_day)])

    land_and_load(16, 17)
    pages += late_pages
    documents.append(document(3, "units", 15, make_unit_listing(1)))
    land_and_load(16, 15)

    assert rows_of(warehouse.read(WORK_PROGRAMS), "day(update_ts)") == [(15,)]
    assert rows_of(warehouse.read(EVALUATION_TOOLS), "tool_name") == [
        ("newer",),
        ("only",),
    ]
    assert rows_of(warehouse.read(PRACTICE), "id") == [(1,), (2,)]
    # After the late listing, the 16th's is skipped as a duplicate, so the 17th's counts as new.
    unit_rows = rows_of(warehouse.read(SU_WP), "day(update_ts)", "wp_list")
    assert unit_rows == [(15, '{"id":1}'), (17, '{"id":2}'), (17, '{"id":3}')]
    assert warehouse.quarantine("plans").count() == 1
    assert [warehouse.table(spec).count() for spec in (API_PAGES, API_DOCUMENTS)] == [
        7,
        3,
    ]

    files_before = list_files(tmp_path / "warehouse")
    land_and_load(15, 16, 17)
    assert list_files(tmp_path / "warehouse") == files_before


def test_late_response_does_not_reparse_other_responses(
    warehouse, tmp_path, monkeypatch
):
    original_parse = intake.with_verdict
    parsed_ids = []

    def parse_spy(responses, endpoint):
        parsed_ids.extend(row.response_id for row in responses.collect())
        return original_parse(responses, endpoint)

    monkeypatch.setattr(intake, "with_verdict", parse_spy)
    pages = [page(1, "plans", 15, [plan("WK")]), page(2, "plans", 16, [plan("AC")])]
    for late_pages in ([], [page(3, "plans", 15, [plan("AC"), {"id": None}])]):
        source = write_tables(tmp_path, api_pages=pages + late_pages)
        late_responses.land_and_load(warehouse, source)
    assert sorted(parsed_ids) == [1, 2, 3]
    assert rows_of(warehouse.read(WORK_PROGRAMS), "day(update_ts)") == [(15,), (15,)]
    assert warehouse.quarantine("plans").count() == 1

    files_before = list_files(tmp_path / "warehouse")
    late_responses.land_and_load(warehouse, source)
    assert list_files(tmp_path / "warehouse") == files_before


def test_new_approval_updates_share_mart_and_rerun_is_noop(spark, warehouse, tmp_path):
    for run_day, status, share in [(15, "WK", 0.0), (16, "AC", 1.0)]:
        store(warehouse, API_PAGES, [page(run_day, "plans", run_day, [plan(status)])])
        whole_night.run_night(spark, warehouse.root, night(run_day))
        assert rows_of(warehouse.read(share_marts.ALL_SLICES)) == [
            ("all", None, 1, 1.0, share)
        ]
    requests_df = worklists.read_worklist(warehouse, night(16), "plan_detail")
    assert [row[2:] for row in requests_df.collect()] == [
        (1, 8000, night(15)),
        (2, 8000, night(15)),
    ]

    files_before = list_files(tmp_path / "warehouse")
    for run_day in (15, 16):
        whole_night.run_night(spark, warehouse.root, night(run_day))
    assert list_files(tmp_path / "warehouse") == files_before


def test_duplicate_registry_id_fails_the_run_before_publishing(spark, warehouse):
    store(warehouse, UP_DESCRIPTION, [(1,), (1,)])
    with pytest.raises(ConstraintError, match="not unique"):
        whole_night.run_night(spark, warehouse.root, night(15))
    output_specs = (*DETAIL_TABLES, worklists.WORKLISTS, whole_night.TABLE_SIZES)
    assert not any(warehouse.table(spec).head().version for spec in output_specs)
