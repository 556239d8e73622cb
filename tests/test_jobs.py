"""Test multi-step jobs: results, idempotency, failure handling and restarts."""

from __future__ import annotations

from datetime import datetime, time

import pytest

from planloom import cli
from planloom.detail.build import OVERLONG_VALUES, build_detail, rebuild_detail_tables
from planloom.history import disciplines as history
from planloom.jobs import landing, nightly, snapshots
from planloom.jobs.full_run import (
    INPUTS,
    load_staging,
    run_warehouse,
    warehouse_full_run,
)
from planloom.marts import export
from planloom.marts.build import rebuild_marts
from planloom.marts.charts import chart_annotations, chart_approved
from planloom.operators.constraints import ConstraintError
from planloom.schemas import (
    API_DOCUMENTS,
    API_PAGES,
    DETAIL_TABLES,
    DISCIPLINES,
    EVALUATION_TOOLS,
    MART_TABLES,
    MART_WP_STATUSES,
    PRACTICE,
    STAGING_TABLES,
    SU_WP,
    WORK_PROGRAMS,
    WP,
    WP_DETAIL,
)
from planloom.sources.responses import TOOLS
from planloom.sql_forms import build_sql_query
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    run_named_sql,
    connect_duckdb,
    day,
    failing_commits,
    create_df,
    night,
    page,
    rows_of,
    store,
)


def append_to_staging(
    connection, load_queries: dict[str, str], condition: str = "true"
) -> None:
    """Run all load queries against the original tables, then append the results to staging."""
    for table, query_name in load_queries.items():
        columns = ", ".join(connection.view(table).columns)
        connection.execute(
            f"CREATE TABLE enlarged_{table} AS FROM {table}"
            f" UNION ALL SELECT {columns} FROM ({build_sql_query(query_name)}) WHERE {condition}"
        )
    for table in load_queries:
        connection.table(f"enlarged_{table}").create_view(table)


def compute_expected_snapshots(data_dir: str, aggregates: str) -> list[tuple]:
    """Aggregate the discipline mart in SQL after each nightly plan load, by snapshot timestamp."""
    runs = run_named_sql(data_dir, "answered_nights")
    rows = []
    for load_date in sorted(
        run_date for run_date, endpoint in runs if endpoint == "plans"
    ):
        landed_filter = f"response_id IN (SELECT response_id FROM api_pages WHERE run_date <= '{load_date}')"
        with connect_duckdb(data_dir) as connection:
            append_to_staging(
                connection, {"work_programs": "load_plan_versions"}, landed_filter
            )
            query = f"SELECT {aggregates} FROM ({build_sql_query('mart_wp_statuses')}) GROUP BY ALL"
            snapshot_ts = datetime.combine(load_date, time(4))
            rows += [(snapshot_ts, *row) for row in connection.sql(query).fetchall()]
    return rows


def get_table_versions(warehouse, specs) -> list[int]:
    return [warehouse.table(spec).head().version for spec in specs]


def test_full_run_matches_sql_mart_after_staging_loads(spark, data_dir):
    load_queries = {
        "work_programs": "load_plan_versions",
        "su_wp": "load_unit_programs",
        "up_detail": "load_plan_details",
    }
    with connect_duckdb(data_dir) as connection:
        append_to_staging(connection, load_queries)
        mart = connection.sql(build_sql_query("mart_up_wp"))
        expected = mart.aggregate(
            "state_name, count(*), sum(state_count), sum(annotated)"
        )
        assert_same_rows(warehouse_full_run(spark, data_dir), expected.fetchall())


def test_restart_produces_same_snapshots_as_uninterrupted_run(spark, data_dir):
    aggregates = "cop_state, count(*), count(DISTINCT wp_id), (SELECT count(*) FROM work_programs)"
    expected = compute_expected_snapshots(data_dir, aggregates)
    assert_same_rows(snapshots.warehouse_restart(spark, data_dir), expected)


def test_snapshot_chart_computes_running_totals(spark, odd_tables):
    aggregates = "count(*), count_if(wp_description <> ''), count_if(cop_state = 'AC')"
    expected, totals = [], (0, 0, 0)
    for snapshot_ts, *counts in compute_expected_snapshots(odd_tables, aggregates):
        total, annotated, approved = totals = tuple(map(sum, zip(totals, counts)))
        expected.append(
            ("День", f"{snapshot_ts:%F}", *totals, annotated / total, approved / total)
        )
    assert_same_rows(
        snapshots.chart_snapshot_shares(spark, odd_tables, "День"), expected
    )


def test_chart_is_sorted_and_unknown_grain_returns_single_row(spark, odd_tables):
    weeks = chart_approved(spark, odd_tables, "Неделя").collect()
    assert [row.time_interval for row in weeks] == sorted(
        {row.time_interval for row in weeks}
    )
    (total_row,) = chart_annotations(spark, odd_tables, "fortnight").collect()
    assert (total_row.time_interval, total_row.running_total) == (
        None,
        weeks[-1].running_total,
    )


def test_failed_load_stops_later_loads_and_rerun_skips_completed_ones(
    warehouse, odd_tables
):
    warehouse.start_from(odd_tables, API_PAGES, API_DOCUMENTS)
    tables = (PRACTICE, WORK_PROGRAMS, SU_WP)
    with failing_commits("stg/work_programs"), pytest.raises(InjectedFailure):
        nightly.load_sources(warehouse, night(15))
    assert get_table_versions(warehouse, tables) == [1, 0, 0]

    reports = nightly.load_sources(warehouse, night(15))
    assert nightly.load_sources(warehouse, night(15)) == reports
    assert get_table_versions(warehouse, tables) == [1, 1, 1]
    assert warehouse.quarantine("plans").head().version == 1


def test_rerunning_earlier_date_does_not_revert_tools(warehouse, odd_tables):
    warehouse.start_from(odd_tables, API_PAGES, API_DOCUMENTS)
    for run_day in (16, 18, 16):
        nightly.load_tools(warehouse, night(run_day))
    assert get_table_versions(warehouse, (EVALUATION_TOOLS, SU_WP)) == [2, 2]


def test_detail_and_mart_builds_are_idempotent(warehouse, odd_tables):
    def build_and_collect() -> list:
        build_detail(warehouse, day(400))
        rebuild_marts(warehouse)
        return [
            rows_of(warehouse.read(spec)) for spec in (*DETAIL_TABLES, *MART_TABLES)
        ]

    warehouse.start_from(odd_tables, *INPUTS)
    assert build_and_collect() == build_and_collect()

    rejects_df = (
        warehouse.quarantine("detail").read().filter("reason <> 'no_integer_id'")
    )
    locations_df = rejects_df.select(
        "source", "location", "source_id", "reason"
    ).distinct()
    expected = run_named_sql(odd_tables, "staging_json_rejects", "* EXCLUDE (n_rows)")
    assert_same_rows(locations_df.filter("source <> 'up_description'"), expected)
    assert set(rows_of(rejects_df.filter("source = 'up_description'"), "raw")) == {
        ("n/a",)
    }
    overlong = rows_of(warehouse.read(OVERLONG_VALUES), "column_name", "bad_value")
    assert ("editors.isu_number", "1234567") in overlong


def test_failed_step_blocks_downstream_steps(spark, warehouse, odd_tables):
    warehouse.start_from(odd_tables, WORK_PROGRAMS, SU_WP)
    for spec in DETAIL_TABLES:
        warehouse.table(spec).create()
    with failing_commits("dds/states"), pytest.raises(InjectedFailure):
        run_warehouse(spark, warehouse.root, day(400))
    assert not any(warehouse.table(spec).head().folders for spec in (WP, *MART_TABLES))


def test_failed_discipline_write_preserves_previous_states(warehouse):
    store(warehouse, WORK_PROGRAMS, [(1, None, '[{"id": 1, "status": "WK"}]', day(1))])
    rebuild_detail_tables(warehouse, day(2), [WP])
    store(warehouse, WORK_PROGRAMS, [(2, None, '[{"id": 2, "status": "AC"}]', day(3))])
    with failing_commits("dds/wp"), pytest.raises(InjectedFailure):
        rebuild_detail_tables(warehouse, day(4), [WP])
    rebuild_marts(warehouse, [MART_WP_STATUSES])
    assert rows_of(warehouse.read(MART_WP_STATUSES), "wp_id", "cop_state") == [
        (1, "WK")
    ]


def test_backfilled_snapshot_excludes_later_loads(warehouse):
    records = {
        run_day: [{"id": run_day, DISCIPLINES: [{"id": run_day, "status": "WK"}]}]
        for run_day in (15, 16)
    }
    store(
        warehouse,
        API_PAGES,
        [page(run_day, "plans", run_day, body) for run_day, body in records.items()],
    )
    load_staging(warehouse)
    snapshots.catch_up(warehouse)
    actual = rows_of(
        warehouse.read(snapshots.SNAPSHOTS), "day(update_ts)", "wp_id", "staged_rows"
    )
    assert actual == [(15, 15, 1), (16, 15, 2), (16, 16, 2)]


def test_csv_export_round_trips_text_resembling_null_marker(spark, warehouse, tmp_path):
    texts = [None, "", "N", r"\N", r"\\N", r"a\N", "\\N\n"]
    rows = [(n, day(1), "WK", text) for n, text in enumerate(texts)]
    store(warehouse, MART_WP_STATUSES, rows)
    export.export_csv(warehouse, str(tmp_path))
    actual_df = export.read_csv(
        spark, str(tmp_path / MART_WP_STATUSES.name), MART_WP_STATUSES
    )
    assert rows_of(actual_df) == rows


def test_export_is_not_published_when_round_trip_check_fails(
    warehouse, tmp_path, monkeypatch
):
    store(warehouse, MART_WP_STATUSES, [(1, day(1), "WK", "none")])
    monkeypatch.setitem(export.CSV_OPTIONS, "nullValue", "none")
    with pytest.raises(ConstraintError):
        export.export_csv(warehouse, str(tmp_path))
    assert not (tmp_path / MART_WP_STATUSES.name).exists()


def test_responses_round_trip_through_landing_files(
    spark, warehouse, odd_tables, tmp_path
):
    warehouse.start_from(odd_tables, API_PAGES, API_DOCUMENTS)
    landing_dir = str(tmp_path / "files")
    for spec in (API_PAGES, API_DOCUMENTS):
        landing.land(warehouse.read(spec), landing_dir, spec)
        assert rows_of(
            landing.read_landed_responses(spark, landing_dir, spec)
        ) == rows_of(warehouse.read(spec))
    assert (tmp_path / "files/api_pages/endpoint=tools/run_date=2024-01-16").is_dir()

    landing.ingest_landed_files(warehouse, landing_dir)
    fetched = run_named_sql(
        odd_tables, "page_records", "endpoint, response_id, pos, id"
    )
    accepted = rows_of(
        warehouse.read(landing.accepted(TOOLS)), "response_id", "pos", "id"
    )
    assert accepted == sorted(row[1:] for row in fetched if row[0] == "tools")
    rejected_bodies_df = (
        warehouse.quarantine("landing").read().filter("location = 'body'")
    )
    assert (
        rejected_bodies_df.count()
        == warehouse.read(landing.LANDING_RESULTS).filter("verdict <> 'ok'").count()
    )


def test_late_arriving_observation_splits_history_version(spark, warehouse):
    def merge(*rows):
        batch = [(wp_id, None, None, None, status, day(n)) for wp_id, status, n in rows]
        history.merge_batch(warehouse, create_df(spark, WP_DETAIL, batch))

    table = warehouse.table(history.DISCIPLINE_HISTORY)
    merge((1, "WK", 1), (1, "WK", 5), (2, "WK", 1))
    for _ in range(2):
        merge((1, "EX", 3))
        assert rows_of(table.read(), "id", "valid_from", "valid_to", "status") == [
            (1, day(1), day(3), "WK"),
            (1, day(3), day(5), "EX"),
            (1, day(5), None, "WK"),
            (2, day(1), None, "WK"),
        ]
        assert set(rows_of(table.written_by(table.head()), "id")) == {(1,)}


def test_overwrite_daily_snapshot_leaves_other_dates_unchanged(warehouse):
    store(warehouse, WP_DETAIL, [(1, None, None, None, "AC", day(n)) for n in (0, 2)])
    table = warehouse.table(history.DAILY_STATUSES)
    table.replace(history.daily_statuses(warehouse.read(WP_DETAIL)))
    store(warehouse, WP_DETAIL, [(1, None, None, None, "AR", day(0.5))])
    history.overwrite_daily_snapshot(warehouse, day(1).date())
    states = rows_of(table.read(), "day(snapshot_date)", "state_name")
    assert states == [(1, "одобрено"), (2, "архив"), (3, "одобрено")]


def test_cli_runs_nightly_pipeline_end_to_end(warehouse, odd_tables, capsys):
    run_ts_arg = "--run-ts 2024-01-16T04:00"
    night_arg = "--night 2024-01-16"
    for command in (
        f"init --source {odd_tables}",
        f"land --source {odd_tables} {night_arg}",
        f"load-sources {night_arg}",
        f"load-details {night_arg}",
        f"load-disciplines {run_ts_arg}",
        f"detail {run_ts_arg}",
        f"load-markup {night_arg}",
        "marts",
        "chart-states",
        "chart-credits",
    ):
        cli.main([*command.split(), "--warehouse", warehouse.root])
    output_dirs = [line.split()[-1] for line in capsys.readouterr().out.splitlines()]
    _, states_df, credits_df = map(warehouse.spark.read.parquet, output_dirs)
    assert "одобрено" in dict(states_df.collect()) and "Некорректно" in dict(
        credits_df.collect()
    )
    assert all(
        get_table_versions(warehouse, (*STAGING_TABLES, *DETAIL_TABLES, *MART_TABLES))
    )


def test_invalid_source_dir_or_future_run_date_commits_nothing(warehouse, odd_tables):
    with pytest.raises(SystemExit, match="no tables"):
        cli.init(warehouse, f"{odd_tables}/mistyped")
    cli.land(warehouse, odd_tables, night(31))
    assert get_table_versions(warehouse, (API_PAGES, API_DOCUMENTS)) == [0, 0]
