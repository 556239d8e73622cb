"""Streaming monitors for the nightly API fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from planloom.functions.expressions import literal, aliased_columns
from planloom.operators.joins import semi_join, union_all
from planloom.operators.reuse import cached
from planloom.operators.timelines import join_next_event
from planloom.quality.worklists import PLAN_ID_CUTOFF
from planloom.schemas import API_DOCUMENTS, API_PAGES, TableSpec
from planloom.session import run_concurrently
from planloom.sources.inputs import read_input, read_inputs
from planloom.sources.responses import (
    GENERIC_PAGE,
    PLAN_DETAILS,
    PLANS,
    read_records,
    with_verdict,
)
from planloom.sources.warehouse import Warehouse
from planloom.streaming.runner import replay, start_stream

WINDOW_LENGTH = "30 minutes"
WINDOW_STEP = "10 minutes"

# Maximum delay between a listing event (a plan appearing on a page) and a matching detail document.
DETAIL_TIMEOUT = "INTERVAL 24 HOURS"

FETCH_HEALTH = TableSpec(
    "live",
    "fetch_health",
    {
        "endpoint": "STRING",
        "window_start": "TIMESTAMP_NTZ",
        **dict.fromkeys(("n_responses", "n_failed", "n_records"), "BIGINT"),
        "failed_share": "DOUBLE",
    },
    key=("endpoint", "window_start"),
    unique=True,
)

DETAIL_WAITS = TableSpec(
    "live",
    "detail_waits",
    {
        "plan_id": "BIGINT",
        "seen_ts": "TIMESTAMP_NTZ",
        "detail_response_id": "BIGINT",
        "detail_ts": "TIMESTAMP_NTZ",
        "on_check": "STRING",
    },
    key=("plan_id",),
)

# Log of all listing and detail events. Columns that belong to the other event type are null.
PLAN_EVENTS = TableSpec("live", "plan_events", DETAIL_WAITS.columns)


def fetch_health(pages: DataFrame) -> DataFrame:
    """Count responses, failures and records per endpoint and sliding window (batch or stream)."""
    metrics = aliased_columns(
        n_responses="count(*)",
        n_failed="count_if(verdict <> 'ok')",
        n_records="sum(n_records)",
    )
    return (
        with_verdict(pages, GENERIC_PAGE)
        .groupBy("endpoint", window("fetched_at", WINDOW_LENGTH, WINDOW_STEP))
        .agg(*metrics)
        .selectExpr(
            "*",
            "window.start AS window_start",
            "n_failed / n_responses AS failed_share",
        )
        .drop("window")
    )


def start_fetch_health(
    warehouse: Warehouse, pages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the fetch health table, upserting the windows that each micro-batch affects."""
    return start_stream(
        fetch_health(pages),
        warehouse,
        "fetch_health",
        _upsert_fetch_health,
        interval,
        "update",
        small_state=True,
        stateful_into=FETCH_HEALTH,
    )


def _upsert_fetch_health(warehouse: Warehouse, changed: DataFrame, step: str) -> None:
    warehouse.table(FETCH_HEALTH).upsert(changed, step)


def plan_events(
    pages: DataFrame, documents: DataFrame, cutoff: int = PLAN_ID_CUTOFF
) -> DataFrame:
    """Union the listing and detail events of plans with an id above ``cutoff`` into one stream."""
    listing_events = read_records(pages, PLANS.only()).selectExpr(
        "id AS plan_id", "fetched_at AS seen_ts"
    )
    detail_events = read_records(documents, PLAN_DETAILS.only("on_check")).selectExpr(
        "id AS plan_id",
        "response_id AS detail_response_id",
        "fetched_at AS detail_ts",
        "on_check",
    )
    return union_all(listing_events, detail_events).filter(
        f"plan_id > {literal(cutoff)}"
    )


def detail_waits(events: DataFrame) -> DataFrame:
    """Join each distinct listing event to the next detail event within the timeout, if any."""
    listing_events = (
        events.filter("seen_ts IS NOT NULL").select("plan_id", "seen_ts").distinct()
    )
    detail_events = events.filter("seen_ts IS NULL").drop("seen_ts")
    within_timeout_expr = (
        f"IF(event.detail_ts <= seen_ts + {DETAIL_TIMEOUT}, event, NULL) AS timely"
    )
    return (
        join_next_event(
            listing_events,
            detail_events,
            ["plan_id"],
            "seen_ts",
            ["detail_ts", "detail_response_id"],
        )
        .selectExpr("plan_id", "seen_ts", within_timeout_expr)
        .select("plan_id", "seen_ts", "timely.*")
    )


def match_batch(warehouse: Warehouse, events: DataFrame, step: str) -> None:
    """Recompute the matches for every plan in the micro-batch and append its events to the log."""
    log_table = warehouse.table(PLAN_EVENTS)
    with cached(events):
        affected_events = union_all(
            semi_join(log_table.read(), events, ["plan_id"]), events
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(DETAIL_WAITS).upsert(
                detail_waits(affected_events), step
            ),
            lambda: log_table.append(events, step),
        )


def start_detail_wait(
    warehouse: Warehouse,
    pages: DataFrame,
    documents: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Match the page and document streams with :func:`match_batch`.

    A stream-stream outer join would require a watermark and drop late rows.
    """
    events = plan_events(pages, documents)
    return start_stream(events, warehouse, "detail_wait", match_batch, interval)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pages through the fetch monitor and return the windowed metrics."""
    warehouse = Warehouse.scratch(spark)
    replay(
        warehouse,
        start_fetch_health,
        {API_PAGES: read_input(spark, data_dir, API_PAGES)},
    )
    return warehouse.read(FETCH_HEALTH)


def stream_detail_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream plan pages and detail documents and return matched and unmatched listing events."""
    pages, documents = read_inputs(spark, data_dir, API_PAGES, API_DOCUMENTS)
    warehouse = Warehouse.scratch(spark)
    tables = {API_PAGES: PLANS.of(pages), API_DOCUMENTS: PLAN_DETAILS.of(documents)}
    replay(warehouse, start_detail_wait, tables)
    return warehouse.read(DETAIL_WAITS)
