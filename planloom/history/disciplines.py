"""SCD2 history and daily status snapshots of disciplines, built from stored observations."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from planloom.functions.expressions import literal, aliased_columns, struct
from planloom.functions.labels import state_name
from planloom.functions.periods import day_number
from planloom.operators.history import VALIDITY_COLUMNS, build_scd2_history
from planloom.operators.joins import semi_join, union_all
from planloom.operators.picks import last_per_key
from planloom.operators.running import forward_fill, running_totals
from planloom.operators.timelines import last_per_key_and_period
from planloom.schemas import DISCIPLINE_ATTRIBUTES, WP_DETAIL, TableSpec, strings
from planloom.session import run_concurrently
from planloom.sources.inputs import read_input, create_report_df
from planloom.sources.relations import STATUS_ORDER, standings
from planloom.sources.replay import deliveries
from planloom.sources.warehouse import Commit, Warehouse

# The start of the academic year 2023/2024.
DEFAULT_INSTANT = datetime(2023, 9, 1)

# When observations share an id and timestamp, keep the one that sorts last by these columns.
TIE_BREAK_COLUMNS = ("status", "description", "title", "discipline_code")

DISCIPLINE_HISTORY = TableSpec(
    "history",
    "disciplines",
    {"id": "BIGINT", **strings(*DISCIPLINE_ATTRIBUTES), **VALIDITY_COLUMNS},
    key=("id",),
)

# A late-arriving row can split a version. The history omits unchanged observations, but they are
# needed to tell whether the old values reappeared afterwards, so all observations are stored too.
MERGED_OBSERVATIONS = TableSpec("history", "merged_observations", WP_DETAIL.columns)

DAILY_STATUSES = TableSpec(
    "history",
    "daily_statuses",
    {
        "snapshot_date": "DATE",
        "state_name": "STRING",
        "n_disciplines": "BIGINT",
        "n_annotated": "BIGINT",
        "share": "DOUBLE",
    },
    key=("snapshot_date",),
)


def build_discipline_history(observations: DataFrame) -> DataFrame:
    """Build the SCD2 discipline history, with a new version when any tracked attribute changes."""
    deduped_df = last_per_key(observations, ["id", "update_ts"], TIE_BREAK_COLUMNS)
    return build_scd2_history(deduped_df, ["id"], "update_ts", DISCIPLINE_ATTRIBUTES)


def merge_batch(
    warehouse: Warehouse, batch_df: DataFrame, step: str | None = None
) -> None:
    """Merge possibly late observations into the history, rewriting only the batch's ids."""
    observations_table = warehouse.table(MERGED_OBSERVATIONS)
    versions_df = build_discipline_history(
        union_all(semi_join(observations_table.read(), batch_df, ["id"]), batch_df)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(DISCIPLINE_HISTORY).upsert(versions_df, step),
        lambda: observations_table.append(batch_df, step),
    )


def daily_statuses(wp_detail: DataFrame) -> DataFrame:
    """Count the disciplines in each state at the end of each calendar day.

    Each status interval emits +1 on its first day and -1 when the next interval begins. A running
    sum of these deltas avoids exploding the data to one row per discipline and day.
    """
    statuses_df = standings(wp_detail).selectExpr(
        "*", f"{day_number('update_ts')} AS period"
    )
    deltas_df = last_per_key_and_period(
        statuses_df, ["wp_id"], STATUS_ORDER
    ).selectExpr(
        f"{state_name('status')} AS state_name",
        "filled",
        "stack(2, period, 1, until, -1) AS (period, change)",
    )
    totals_df = running_totals(
        deltas_df.filter("period IS NOT NULL"),
        ["state_name"],
        "period",
        n_disciplines="sum(change)",
        n_annotated="sum(IF(filled, change, 0))",
    )
    # From here on there are at most five rows per day.
    return (
        forward_fill(totals_df, ["state_name"], expr("max(period) OVER ()"))
        .filter("n_disciplines > 0")
        .selectExpr(
            "date_from_unix_date(period) AS snapshot_date",
            "state_name",
            "n_disciplines",
            "n_annotated",
            "n_disciplines / sum(n_disciplines) OVER (PARTITION BY period) AS share",
        )
    )


def overwrite_daily_snapshot(warehouse: Warehouse, snapshot_date: date) -> Commit:
    """Recompute one day's snapshot from staging, leaving all other days unchanged."""
    snapshot_df = daily_statuses(warehouse.read(WP_DETAIL)).filter(
        f"snapshot_date = {literal(snapshot_date)}"
    )
    delete_keys_df = create_report_df(
        warehouse.spark, {"snapshot_date": "DATE"}, [(snapshot_date,)]
    )
    return warehouse.table(DAILY_STATUSES).upsert(snapshot_df, cleared=delete_keys_df)


def scd2_discipline_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD2 discipline history from out-of-order batches."""
    warehouse = Warehouse.scratch(spark)
    for batch_no, batch_df in enumerate(
        deliveries(read_input(spark, data_dir, WP_DETAIL))
    ):
        merge_batch(warehouse, batch_df, f"batch-{batch_no}")
    return warehouse.read(DISCIPLINE_HISTORY)


def disciplines_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = DEFAULT_INSTANT
) -> DataFrame:
    """Return each discipline as of ``instant``, with the timestamp of its next observation."""
    as_of_condition = f"update_ts <= {literal(instant)}"
    aggregations = aliased_columns(
        known=f"max({struct(['update_ts', *TIE_BREAK_COLUMNS])}) FILTER (WHERE {as_of_condition})",
        next_ts=f"min(update_ts) FILTER (WHERE NOT {as_of_condition})",
    )
    return (
        read_input(spark, data_dir, WP_DETAIL)
        .groupBy("id")
        .agg(*aggregations)
        .filter("known IS NOT NULL")
        .select("id", "known.*", "next_ts")
        .selectExpr("id", *DISCIPLINE_ATTRIBUTES, "update_ts AS observed_ts", "next_ts")
    )


def daily_status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the daily snapshots of discipline counts per state."""
    table = Warehouse.scratch(spark).table(DAILY_STATUSES)
    return table.read(
        table.replace(daily_statuses(read_input(spark, data_dir, WP_DETAIL)))
    )
