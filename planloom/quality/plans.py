"""Completeness and freshness checks for plan data in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.detail.build import build_scratch_detail
from planloom.functions.expressions import literal, aliased_columns, struct
from planloom.functions.json_text import object_list_shape, parse_fields
from planloom.history.disciplines import TIE_BREAK_COLUMNS
from planloom.operators.joins import skew_join
from planloom.operators.picks import last_per_key
from planloom.schemas import (
    DISCIPLINE_ATTRIBUTES,
    DISCIPLINES,
    WORK_PROGRAMS,
    WP_DETAIL,
    WP_UP,
    WP_UP_COMPLETE,
)
from planloom.sources.inputs import read_inputs
from planloom.sources.relations import get_latest_plans, distinct_disciplines_expr


def bridge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many disciplines of each registry entry the positional bridge table covers.

    Disciplines missing from the bridge are excluded from the plan mart and the markup work lists.
    """
    warehouse = build_scratch_detail(spark, data_dir, WP_UP, WP_UP_COMPLETE)
    bridge_df = warehouse.read(WP_UP).distinct().selectExpr("*", "true AS is_bridged")
    return (
        warehouse.read(WP_UP_COMPLETE)
        .join(bridge_df, ["wp_id", "up_id"], "left")
        .groupBy("up_id")
        .agg(*aliased_columns(n_disciplines="count(*)", n_bridged="count(is_bridged)"))
        .selectExpr("*", "(n_disciplines - n_bridged) / n_disciplines AS lost_share")
    )


def stale_plan_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disciplines that changed after a plan's latest version copied them.

    Each row lists the stale fields. The affected plans are candidates for refetching.
    """
    work_programs, wp_detail = read_inputs(spark, data_dir, WORK_PROGRAMS, WP_DETAIL)
    disciplines_expr = parse_fields(
        DISCIPLINES, object_list_shape("id", *DISCIPLINE_ATTRIBUTES)
    )
    plan_disciplines_df = get_latest_plans(work_programs).selectExpr(
        "id AS plan_id",
        "update_ts AS copied_ts",
        f"inline({distinct_disciplines_expr(disciplines_expr, *DISCIPLINE_ATTRIBUTES)})",
    )
    latest_df = last_per_key(
        wp_detail, ["id"], ["update_ts", *TIE_BREAK_COLUMNS]
    ).selectExpr(
        "id AS wp_id",
        "update_ts AS observed_ts",
        f"{struct(DISCIPLINE_ATTRIBUTES)} AS latest",
    )
    changed_fields_sql = ", ".join(
        f"IF({name} <=> latest.{name}, NULL, {literal(name)})"
        for name in DISCIPLINE_ATTRIBUTES
    )
    return (
        skew_join(plan_disciplines_df, latest_df, ["wp_id"])
        .selectExpr("*", f"concat_ws(',', {changed_fields_sql}) AS stale_fields")
        .filter("observed_ts > copied_ts AND stale_fields <> ''")
        .select("plan_id", "wp_id", "copied_ts", "observed_ts", "stale_fields")
    )
