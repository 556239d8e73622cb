"""Tests for streaming jobs: late data, duplicates across batches, and mid-batch failures."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from planloom.schemas import (
    API_DOCUMENTS,
    API_PAGES,
    SU_WP,
    UP_DETAIL,
    WORK_PROGRAMS,
    WP_DETAIL,
)
from planloom.sources.replay import read_inbox_stream
from planloom.staging.plans import PLAN_VERSIONS
from planloom.staging.tools import TOOL_ROWS
from planloom.streaming import dashboards, loads, monitors, replica
from tests.support import (
    day,
    document,
    failing_commits,
    create_df,
    night,
    page,
    rows_of,
    store,
)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Append rows to a job's inboxes, then run it from its checkpoint until it catches up."""

    def run_stream(start, *deliveries):
        streams = []
        for spec, rows in deliveries:
            inbox_dir = str(tmp_path / spec.name)
            create_df(spark, spec, rows).coalesce(1).write.mode("append").parquet(
                inbox_dir
            )
            streams.append(read_inbox_stream(spark, inbox_dir, spec))
        start(warehouse, *streams).awaitTermination()

    return run_stream


def make_observations(*rows):
    return WP_DETAIL, [
        (wp_id, None, None, "text", status, day(n)) for wp_id, status, n in rows
    ]


def test_plan_versions_keep_earliest_response_for_duplicate_content(warehouse, feed):
    for i, fetch_day in enumerate([16, 15, 17]):
        pages = [
            page(i, "plans", fetch_day, [{"id": 1}]),
            page(10 + i, "plans", fetch_day, None),
        ]
        feed(loads.start_plan_versions, (API_PAGES, pages))
    assert rows_of(warehouse.read(PLAN_VERSIONS), "id", "response_id") == [(1, 1)]
    assert rows_of(warehouse.quarantine("plans").read(), "source_id") == [
        (10,),
        (11,),
        (12,),
    ]


def test_late_page_does_not_overwrite_newer_tool(warehouse, feed):
    for fetch_day in (17, 15):
        records = [
            {"id": tool_id, "name": f"night {fetch_day}"} for tool_id in (1, fetch_day)
        ]
        feed(
            loads.start_tool_upserts,
            (API_PAGES, [page(fetch_day, "tools", fetch_day, records)]),
        )
    actual = rows_of(warehouse.read(TOOL_ROWS), "id", "tool_name")
    assert actual == [(1, "night 17"), (15, "night 15"), (17, "night 17")]


def test_plan_details_keep_earliest_document_and_preserve_inherited_rows(
    warehouse, feed
):
    store(
        warehouse,
        WORK_PROGRAMS,
        [(plan_id, None, None, day(0)) for plan_id in (8000, 8001)],
    )
    store(warehouse, UP_DETAIL, [(8001, None, "inherited", None, None, day(999))])
    for fetch_day in (17, 15):
        bodies = [
            {"id": plan_id, "on_check": f"night {fetch_day}"}
            for plan_id in (8000, 8001)
        ]
        rows = [
            document(fetch_day * body["id"], "plan_detail", fetch_day, body)
            for body in bodies
        ]
        feed(loads.start_plan_details, (API_DOCUMENTS, rows))
    assert rows_of(warehouse.read(UP_DETAIL), "on_check") == [
        ("inherited",),
        ("night 15",),
    ]


def test_late_upsert_does_not_restore_deleted_practice(warehouse, feed):
    upsert = (1, night(15), False, "t", "l", "q")
    delete = (1, night(16), True, None, None, None)
    for events in ([delete], [upsert, delete, upsert]):
        feed(replica.start_replica, (replica.CHANGE_EVENTS, events))
    actual = rows_of(warehouse.read(replica.PRACTICE_REPLICA))
    assert actual == [(1, True, night(16), 2, None, None, None)]


def test_late_response_is_counted_in_all_three_sliding_windows(warehouse, feed):
    first_batch = [
        page(1, "tools", 15, [{"id": 1}], minute=10),
        page(2, "tools", 17, []),
    ]
    for pages in (first_batch, [page(3, "tools", 15, None, minute=19)]):
        feed(monitors.start_fetch_health, (API_PAGES, pages))
    windows_df = warehouse.read(monitors.FETCH_HEALTH).filter("day(window_start) = 15")
    starts = [
        datetime(2024, 1, 15, *hour_minute)
        for hour_minute in [(0, 50), (1, 0), (1, 10)]
    ]
    assert rows_of(windows_df) == [("tools", start, 2, 1, 1, 0.5) for start in starts]


def test_detail_wait_joins_document_from_later_batch(warehouse, feed):
    plan_pages = [
        page(minute, "plans", 15, [{"id": 8000}], minute) for minute in (4, 5)
    ]
    feed(monitors.start_detail_wait, (API_PAGES, plan_pages), (API_DOCUMENTS, []))
    assert (
        rows_of(warehouse.read(monitors.DETAIL_WAITS), "detail_response_id")
        == [(None,)] * 2
    )

    details = [document(9, "plan_detail", 16, {"id": 8000}, minute=5)]
    feed(monitors.start_detail_wait, (API_PAGES, []), (API_DOCUMENTS, details))
    waits_df = warehouse.read(monitors.DETAIL_WAITS)
    assert rows_of(waits_df, "minute(seen_ts)", "detail_response_id") == [
        (4, None),
        (5, 9),
    ]


def test_running_shares_deduplicate_and_recompute_days_after_late_row(warehouse, feed):
    feed(dashboards.start_running_shares, make_observations((1, None, 5)))
    feed(dashboards.start_running_shares, make_observations((1, None, 5), (2, "AC", 1)))
    assert rows_of(warehouse.read(dashboards.DAILY_SHARES)) == [
        (day(1).date(), 1, 1, 1, 1, 1.0, 1.0),
        (day(5).date(), 1, 2, 2, 1, 1.0, 0.5),
    ]


@pytest.mark.parametrize("failing", ["live/unit_counts", "live/standings"])
def test_batch_is_applied_exactly_once_after_crash_between_table_commits(
    warehouse, feed, failing
):
    store(warehouse, SU_WP, [(7, "A", '{"id": 1}', None)])
    feed(dashboards.start_unit_dashboard, make_observations((1, "AC", 2)))
    with failing_commits(failing), pytest.raises(StreamingQueryException):
        feed(
            dashboards.start_unit_dashboard,
            make_observations((1, "RE", 3), (2, "AC", 3)),
        )
    feed(dashboards.start_unit_dashboard, make_observations((1, "AC", 1)))
    counts = rows_of(warehouse.read(dashboards.UNIT_COUNTS))
    assert counts == [(None, 1, 1, 1, day(3)), (7, 1, 0, 1, day(3))]


def make_single_page_input(endpoint: str):
    return API_PAGES, [page(1, endpoint, 15, [{"id": 8000}])]


DETAIL_INPUT = API_DOCUMENTS, [document(2, "plan_detail", 15, {"id": 8000})]
CHANGE_EVENT_INPUT = replica.CHANGE_EVENTS, [(1, night(15), False, "t", "l", "q")]
LONG_REVIEW_INPUT = make_observations((1, "EX", 0), (1, "AC", 40))


@pytest.mark.parametrize(
    ("start", "deliveries", "spec", "n_rows"),
    [
        (
            loads.start_plan_versions,
            [make_single_page_input("plans")],
            WORK_PROGRAMS,
            2,
        ),
        (loads.start_tool_upserts, [make_single_page_input("tools")], TOOL_ROWS, 1),
        (loads.start_plan_details, [DETAIL_INPUT], UP_DETAIL, 1),
        (replica.start_replica, [CHANGE_EVENT_INPUT], replica.PRACTICE_REPLICA, 1),
        (
            monitors.start_fetch_health,
            [make_single_page_input("tools")],
            monitors.FETCH_HEALTH,
            3,
        ),
        (
            monitors.start_detail_wait,
            [make_single_page_input("plans"), DETAIL_INPUT],
            monitors.DETAIL_WAITS,
            1,
        ),
        (
            dashboards.start_running_shares,
            [LONG_REVIEW_INPUT],
            dashboards.DAILY_SHARES,
            2,
        ),
        (
            dashboards.start_unit_dashboard,
            [LONG_REVIEW_INPUT],
            dashboards.UNIT_COUNTS,
            1,
        ),
        (
            dashboards.start_overdue_reviews,
            [LONG_REVIEW_INPUT],
            dashboards.OVERDUE_REVIEWS,
            1,
        ),
    ],
)
def test_immediate_restart_is_idempotent_after_post_commit_crash(
    warehouse, feed, start, deliveries, spec, n_rows
):
    store(warehouse, WORK_PROGRAMS, [(8000, "[]", "[]", day(0))])
    post_commit_failure = failing_commits(f"{spec.layer}/{spec.name}", committed=True)
    with post_commit_failure, pytest.raises(StreamingQueryException):
        feed(start, *deliveries)
    committed_rows = rows_of(warehouse.read(spec))
    feed(start, *((source, []) for source, _ in deliveries))
    assert (
        rows_of(warehouse.read(spec)) == committed_rows
        and len(committed_rows) == n_rows
    )


def test_overdue_alert_is_raised_by_event_time_and_retracted_by_late_row(
    warehouse, feed
):
    def run_and_read_alerts(*rows):
        feed(dashboards.start_overdue_reviews, make_observations(*rows))
        return rows_of(warehouse.read(dashboards.OVERDUE_REVIEWS))

    assert run_and_read_alerts((1, "EX", 0), (2, "WK", 30)) == []
    assert run_and_read_alerts((2, "WK", 30.5)) == [(1, day(0), day(30), None, None)]
    assert run_and_read_alerts((1, "AC", 30)) == []


def test_stream_with_trigger_interval_stays_active(spark, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    stream = read_inbox_stream(spark, str(inbox), API_PAGES)
    query = loads.start_tool_upserts(warehouse, stream, interval="1 second")
    try:
        for fetch_day in (15, 16):
            pages = create_df(
                spark,
                API_PAGES,
                [page(fetch_day, "tools", fetch_day, [{"id": fetch_day}])],
            )
            pages.coalesce(1).write.mode("append").parquet(str(inbox))
            query.processAllAvailable()
        assert query.isActive and warehouse.table(TOOL_ROWS).count() > 0
    finally:
        query.stop()
    loads.start_tool_upserts(warehouse, stream).awaitTermination()
    assert rows_of(warehouse.read(TOOL_ROWS), "id") == [(15,), (16,)]
