"""Dashboards and alerts updated incrementally from a stream of discipline observations."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from planloom.functions.expressions import literal, aliased_columns, struct
from planloom.functions.labels import IN_REVIEW
from planloom.history.spells import status_spells
from planloom.marts.shares import (
    OBSERVATION_COUNTS,
    RUNNING_COUNTS,
    compute_running_shares,
)
from planloom.operators.joins import fan_out_join, semi_join, union_all
from planloom.operators.reuse import cached
from planloom.progress.over_time import compact_observations
from planloom.schemas import SU_WP, WP_DETAIL, TableSpec
from planloom.session import run_concurrently
from planloom.sources.inputs import read_input, create_report_df
from planloom.sources.relations import (
    STATUS_ORDER,
    get_latest_statuses,
    unit_disciplines,
)
from planloom.sources.warehouse import Warehouse
from planloom.streaming.runner import replay, start_stream

# A review is overdue once it has lasted longer than this.
OVERDUE_REVIEW_THRESHOLD = timedelta(days=30)

DAILY_SHARES = TableSpec(
    "live",
    "daily_shares",
    {
        "obs_date": "DATE",
        **dict.fromkeys(
            ("n_new", "running_total", "running_filled", "running_approved"), "BIGINT"
        ),
        **dict.fromkeys(("filled_share", "approved_share"), "DOUBLE"),
    },
)

UNIT_COUNTS = TableSpec(
    "live",
    "unit_counts",
    {
        **dict.fromkeys(
            ("unit_id", "n_disciplines", "n_approved", "n_annotated"), "BIGINT"
        ),
        "last_ts": "TIMESTAMP_NTZ",
    },
    key=("unit_id",),
    unique=True,
)

# Each discipline's current contribution to the unit counts, and the unit-to-discipline mapping.
DISCIPLINE_STATE = TableSpec(
    "live",
    "standings",
    {
        "wp_id": "BIGINT",
        "update_ts": "TIMESTAMP_NTZ",
        "status": "STRING",
        "filled": "BOOLEAN",
        "approved": "BOOLEAN",
    },
    key=("wp_id",),
    unique=True,
)
UNIT_MEMBERS = TableSpec(
    "live", "unit_members", {"unit_id": "BIGINT", "wp_id": "BIGINT"}
)

# Reviews that are still open or ended late. Which are overdue depends only on the max event time.
LONG_REVIEWS = TableSpec(
    "live",
    "long_reviews",
    {
        "wp_id": "BIGINT",
        **dict.fromkeys(("review_from", "overdue_at", "review_to"), "TIMESTAMP_NTZ"),
        "next_status": "STRING",
    },
    key=("wp_id",),
)
OVERDUE_REVIEWS = replace(LONG_REVIEWS, name="overdue_reviews")
REVIEW_WATERMARK = TableSpec("live", "review_clock", {"known_ts": "TIMESTAMP_NTZ"})
STATUS_LOG = TableSpec(
    "live",
    "status_log",
    {"id": "BIGINT", "update_ts": "TIMESTAMP_NTZ", "status": "STRING"},
)


def redraw_shares(warehouse: Warehouse, unseen: DataFrame, step: str) -> None:
    """Merge new observations into the shares table (one row per day) and overwrite it in full."""
    table = warehouse.table(DAILY_SHARES)
    new_counts = unseen.groupBy(*aliased_columns(obs_date="DATE(update_ts)")).agg(
        *aliased_columns(**OBSERVATION_COUNTS)
    )
    existing_counts = _with_daily_counts(table.read().drop("n_new"))
    table.replace(
        _with_daily_counts(
            compute_running_shares(
                union_all(new_counts, existing_counts), [], "obs_date"
            )
        ),
        step,
    )


def start_running_shares(
    warehouse: Warehouse, observations: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the observation stream and run :func:`redraw_shares` on each micro-batch."""
    unseen = compact_observations(observations).dropDuplicates()
    return start_stream(
        unseen,
        warehouse,
        "running_shares",
        redraw_shares,
        interval,
        stateful_into=DAILY_SHARES,
    )


def _with_daily_counts(running_totals: DataFrame) -> DataFrame:
    daily_count_exprs = (
        f"{total_col} - lag({total_col}, 1, 0) OVER (ORDER BY obs_date) AS {count_col}"
        for total_col, count_col in RUNNING_COUNTS.items()
    )
    return running_totals.selectExpr("*", *daily_count_exprs)


def update_unit_counts(
    warehouse: Warehouse, observations: DataFrame, step: str
) -> None:
    """Apply the delta between each discipline's newer and previous state to its units' counts."""
    state_table = warehouse.table(DISCIPLINE_STATE)
    counts_table = warehouse.table(UNIT_COUNTS)
    state_expr = struct([*STATUS_ORDER, "approved"])
    previous_state = state_table.read(state_table.commit_before(step)).selectExpr(
        "wp_id", f"{state_expr} AS old"
    )
    latest_statuses = get_latest_statuses(observations).join(
        previous_state, "wp_id", "left"
    )

    with cached(
        latest_statuses.filter(f"old IS NULL OR {state_expr} > old")
    ) as state_updates:
        deltas = state_updates.selectExpr(
            "wp_id",
            "BIGINT(old IS NULL) AS n_disciplines",
            "BIGINT(approved) - BIGINT(old.approved <=> true) AS n_approved",
            "BIGINT(filled) - BIGINT(old.filled <=> true) AS n_annotated",
            "update_ts AS last_ts",
        )
        aggregations = aliased_columns(
            n_disciplines="sum(n_disciplines)",
            n_approved="sum(n_approved)",
            n_annotated="sum(n_annotated)",
            last_ts="max(last_ts)",
            n_changes="count(wp_id)",
        )
        unit_deltas = fan_out_join(deltas, warehouse.read(UNIT_MEMBERS), ["wp_id"])
        updated_counts = (
            union_all(unit_deltas, counts_table.read())
            .groupBy("unit_id")
            .agg(*aggregations)
        )
        run_concurrently(
            warehouse.spark,
            lambda: counts_table.upsert(updated_counts.filter("n_changes > 0"), step),
            lambda: state_table.upsert(state_updates, step),
        )


def start_unit_dashboard(
    warehouse: Warehouse, observations: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Run :func:`update_unit_counts` on a stream, snapshotting unit membership on first start."""
    warehouse.table(UNIT_MEMBERS).replace(
        unit_disciplines(warehouse.read(SU_WP)), "first-start"
    )
    return start_stream(
        observations, warehouse, "unit_dashboard", update_unit_counts, interval
    )


def long_reviews(observations: DataFrame) -> DataFrame:
    """Return the review intervals that exceeded the overdue threshold or are still open."""
    threshold_expr = (
        f"INTERVAL {OVERDUE_REVIEW_THRESHOLD // timedelta(seconds=1)} SECONDS"
    )
    return (
        status_spells(observations)
        .filter(f"status = {literal(IN_REVIEW)}")
        .selectExpr(
            "id AS wp_id",
            "update_ts AS review_from",
            f"update_ts + {threshold_expr} AS overdue_at",
            "next_update_ts AS review_to",
            "next_status",
        )
        .filter("review_to IS NULL OR review_to > overdue_at")
    )


def update_alerts(warehouse: Warehouse, observations: DataFrame, step: str) -> None:
    """Recompute alerts for the batch's disciplines and add any other newly overdue reviews.

    A late-arriving row can split any historical status interval, so the status log is read once,
    filtered to the disciplines in the batch.
    """
    log_table, reviews_table, watermark_table = map(
        warehouse.table, (STATUS_LOG, LONG_REVIEWS, REVIEW_WATERMARK)
    )
    with cached(observations):
        timestamps = union_all(
            watermark_table.read(watermark_table.commit_before(step)), observations
        )
        previous_max_ts, max_ts = timestamps.selectExpr(
            "max(known_ts)", "max(coalesce(update_ts, known_ts))"
        ).first()
        if max_ts is None:
            return
        affected_ids = observations.selectExpr("id AS wp_id").distinct()
        history = union_all(
            semi_join(log_table.read(), observations, ["id"]), observations
        )
        run_concurrently(
            warehouse.spark,
            lambda: reviews_table.upsert(
                long_reviews(history), step, cleared=affected_ids
            ),
            lambda: log_table.append(observations, step),
            lambda: watermark_table.replace(
                create_report_df(
                    watermark_table.spark, REVIEW_WATERMARK.columns, [(max_ts,)]
                ),
                step,
            ),
        )
        overdue = reviews_table.read().filter(f"overdue_at < {literal(max_ts)}")
        newly_overdue_ids = overdue.filter(
            f"overdue_at >= {literal(previous_max_ts or max_ts)}"
        ).select("wp_id")
        alerts = semi_join(
            overdue, union_all(affected_ids, newly_overdue_ids), ["wp_id"]
        )
        warehouse.table(OVERDUE_REVIEWS).upsert(alerts, step, cleared=affected_ids)


def start_overdue_reviews(
    warehouse: Warehouse, observations: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Run :func:`update_alerts` on a stream, using the max event time seen as the current time."""
    statuses = observations.select(*STATUS_LOG.columns)
    return start_stream(statuses, warehouse, "overdue_reviews", update_alerts, interval)


def _replay_observations(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *static_tables: TableSpec,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir, *static_tables)
    replay(warehouse, start_query, {WP_DETAIL: read_input(spark, data_dir, WP_DETAIL)})
    return warehouse


def stream_running_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations and return the running annotated and approved shares per day."""
    return _replay_observations(spark, data_dir, start_running_shares).read(
        DAILY_SHARES
    )


def stream_unit_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations and return approved and annotated discipline counts per unit."""
    return _replay_observations(spark, data_dir, start_unit_dashboard, SU_WP).read(
        UNIT_COUNTS
    )


def stream_overdue_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations and return an alert for each review lasting more than 30 days."""
    return _replay_observations(spark, data_dir, start_overdue_reviews).read(
        OVERDUE_REVIEWS
    )
