"""Status durations, status transitions and approval lead times of disciplines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import aliased_columns
from planloom.functions.periods import days_between
from planloom.operators.joins import fan_out_join, skew_join
from planloom.operators.picks import last_per_key
from planloom.operators.reuse import materialise
from planloom.operators.running import exact_percentiles
from planloom.operators.timelines import find_change_points
from planloom.schemas import SU_WP, WP_DETAIL
from planloom.sources.inputs import read_input, read_inputs
from planloom.sources.relations import get_first_milestones, unit_disciplines

# The rank error of the approximate percentiles is at most the interval count divided by this value.
PERCENTILE_ACCURACY = 10_000


def status_spells(observations: DataFrame) -> DataFrame:
    """Return one row per ``id`` and continuous ``status`` interval, starting at ``update_ts``.

    Closed intervals also have ``next_update_ts``, ``next_status`` and a duration in ``days``.
    """
    deduped_df = last_per_key(
        observations.select("id", "update_ts", "status"), ["id", "update_ts"], []
    )
    intervals_df = find_change_points(
        deduped_df, ["id"], ["update_ts"], ["status"], ["update_ts", "status"]
    )
    return intervals_df.selectExpr(
        "*", f"{days_between('update_ts', 'next_update_ts')} AS days"
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each status transition, with the mean and maximum days spent in the prior status."""
    aggregations = aliased_columns(
        n_moves="count(*)",
        n_disciplines="count(DISTINCT id)",
        mean_days="avg(days)",
        max_days="max(days)",
    )
    closed_intervals_df = status_spells(read_input(spark, data_dir, WP_DETAIL)).filter(
        "days IS NOT NULL"
    )
    return closed_intervals_df.groupBy(
        *aliased_columns(from_status="status", to_status="next_status")
    ).agg(*aggregations)


def approx_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of the days spent in each status, using bounded-size sketches."""
    percentiles_expr = (
        f"percentile_approx(days, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    )
    return (
        status_spells(read_input(spark, data_dir, WP_DETAIL))
        .filter("days IS NOT NULL")
        .groupBy("status")
        .agg(*aliased_columns(n_spells="count(*)", p=percentiles_expr))
        .selectExpr(
            "* EXCEPT (p)", "p[0] AS p50_days", "p[1] AS p90_days", "p[2] AS p99_days"
        )
    )


def approval_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and p90 of days from first observation to first approval, per unit.

    Disciplines that belong to no unit are grouped under a null ``unit_id``.
    """
    wp_detail, su_wp = read_inputs(spark, data_dir, WP_DETAIL, SU_WP)
    disciplines_df = get_first_milestones(wp_detail).selectExpr(
        "wp_id", f"{days_between('seen_ts', 'approved_ts')} AS days"
    )
    lead_times_df = materialise(
        fan_out_join(disciplines_df, unit_disciplines(su_wp), ["wp_id"]).drop("wp_id")
    )
    counts_df = lead_times_df.groupBy("unit_id").agg(
        *aliased_columns(n_approved="count(days)", n_pending="count_if(days IS NULL)")
    )
    percentiles_df = exact_percentiles(
        lead_times_df,
        ["unit_id"],
        "days",
        {"median_days": 0.5, "p90_days": 0.9},
        bin_width=1 / 1440,
    )
    return skew_join(counts_df, percentiles_df, ["unit_id"], "left", nulls_match=True)
