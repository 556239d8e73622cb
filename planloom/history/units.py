"""Unit membership history of disciplines, inferred from each unit's successive loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import aliased_columns
from planloom.functions.text import parse_integer
from planloom.operators.joins import skew_join
from planloom.operators.timelines import find_change_points
from planloom.schemas import SU_WP
from planloom.sources.inputs import read_input
from planloom.sources.relations import extract_unit_field

# Number of consecutive loads of a unit processed by one task.
LOADS_PER_CHUNK = 100_000


def build_membership_intervals(su_wp: DataFrame) -> DataFrame:
    """Return intervals of consecutive unit loads listing a discipline. Null timestamps sort first."""
    timestamps_df = su_wp.selectExpr("fak_id AS unit_id", "update_ts").distinct()
    loads_df = find_change_points(
        timestamps_df,
        ["unit_id"],
        ["update_ts"],
        ["update_ts"],
        ["update_ts"],
        "load_no",
    )
    members_df = extract_unit_field(su_wp, "id").selectExpr(
        "unit_id", "update_ts", f"{parse_integer('id')} AS wp_id"
    )

    # Each row also emits present=false for the next load, overridden if that load lists it too.
    presence_df = (
        skew_join(
            members_df.filter("wp_id IS NOT NULL"),
            loads_df,
            ["unit_id", "update_ts"],
            nulls_match=True,
        )
        .selectExpr(
            "unit_id",
            "wp_id",
            "stack(2, load_no, update_ts, true, load_no + 1, next_update_ts, false)"
            " AS (load_no, load_ts, present)",
        )
        .groupBy("unit_id", "wp_id", "load_no", "load_ts")
        .agg(*aliased_columns(present="max(present)"))
    )
    intervals_df = find_change_points(
        presence_df,
        key=["unit_id", "wp_id"],
        order=["load_no"],
        value=["present"],
        following=["load_no", "load_ts"],
        number="run_no",
        stretch=f"load_no DIV {LOADS_PER_CHUNK}",
    )
    return intervals_df.filter("present").selectExpr(
        "unit_id AS fak_id",
        "wp_id",
        "INT((run_no + 1) DIV 2) AS spell_no",
        "load_ts AS joined_ts",
        "next_load_ts AS left_ts",
        "next_load_no - load_no AS n_loads",
        "next_load_ts IS NULL AS is_current",
    )


def unit_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discipline's unit membership intervals, with start, end and load count."""
    return build_membership_intervals(read_input(spark, data_dir, SU_WP))
