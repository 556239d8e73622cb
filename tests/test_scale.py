"""Tests for the physical plan properties that jobs need in order to scale on a large cluster."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import pytest

from planloom.detail import tables
from planloom.history.plans import build_plan_history
from planloom.history.spells import status_transitions
from planloom.history.units import unit_membership_history
from planloom.marts.charts import chart_approved
from planloom.operators import reachability
from planloom.operators.joins import fan_out_join, skew_join
from planloom.operators.picks import top_per_key
from planloom.operators.reuse import cached, materialise, spread
from planloom.operators.timelines import find_change_points
from planloom.plans.contents import plan_disciplines_flat
from planloom.plans.readiness import plan_readiness, readiness_at_intake
from planloom.progress.over_time import progress_by_programme, progress_by_unit
from planloom.progress.slices import staged_slice_shares
from planloom.progress.workload import editor_backlog
from planloom.quality.worklists import dq_unmarked_list
from planloom.schemas import API_PAGES, STATES, WORK_PROGRAMS
from planloom.session import run_concurrently, get_checkpoint_dir, temporary_settings
from planloom.sources.inputs import read_input
from planloom.sources.responses import (
    PLANS,
    read_records,
    extract_records,
    with_verdict,
)
from tests.support import day, get_executed_plan, create_df

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"

# Make a few thousand rows behave like a large table with a hot key.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def skewed(spark):
    with temporary_settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 60_000, numPartitions=8).selectExpr(
            "IF(id % 3 = 0, 7, id) AS k", "id"
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_joining_an_aggregate(skewed, how):
    assert "skew=true" in get_executed_plan(
        skew_join(skewed, skewed.groupBy("k").count(), ["k"], how)
    )


def test_skew_join_splits_hot_key_when_joining_another_join_result(skewed):
    counts_df = skewed.groupBy("k").count()
    lookup_df = skew_join(counts_df, counts_df.toDF("k", "again"), ["k"], "left")
    assert "skew=true" in get_executed_plan(skew_join(skewed, lookup_df, ["k"], "left"))


def test_fan_out_join_splits_hot_key_on_right_side_of_left_join(skewed):
    assert "skew=true" in get_executed_plan(
        fan_out_join(skewed.groupBy("k").count(), skewed, ["k"])
    )


def test_hot_key_history_is_distributed_across_partitions(skewed):
    history_df = skewed.filter("k = 7").selectExpr("k", "id", "id DIV 6 AS v")
    with temporary_settings(skewed.sparkSession, {COALESCE_PARTITIONS_KEY: "false"}):
        changes_df = find_change_points(
            history_df, ["k"], ["id"], ["v"], ["id"], "n", stretch="id DIV 300"
        )
        rows = changes_df.selectExpr(
            "spark_partition_id() AS task", "n", "next_id"
        ).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 8


def test_wp_join_splits_skewed_discipline_code(spark, skewed):
    discipline_fields = "STRING(id) AS id, STRING(id) AS discipline_code, '' AS description, 'AC' AS status"
    plans_df = skewed.selectExpr(f"array(struct({discipline_fields})) AS disciplines")
    discipline_expr = "struct(STRING(k) AS discipline_code, '' AS title) AS discipline"
    units_df = skewed.selectExpr("id AS fak_id", discipline_expr)
    assert "skew=true" in get_executed_plan(
        tables.wp(plans_df, units_df, create_df(spark, STATES, []), day(0))
    )


def test_paths_through_high_degree_node_are_distributed_across_partitions(
    spark, skewed
):
    incoming_df = spark.range(1, 20).selectExpr(
        "id AS source", "id % 1 AS target", "1 AS distance"
    )
    outgoing_df = skewed.filter("k = 7").selectExpr(
        "id % 1 AS source", "id AS target", "1 AS distance"
    )
    paths_df = reachability._extend_paths(incoming_df, outgoing_df).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        row["count"] for row in paths_df.groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 19 * outgoing_df.count()
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_large_inputs_are_scanned_once_without_extra_shuffles(spark, given_tables):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        history_plan = get_executed_plan(
            build_plan_history(read_input(spark, given_tables, WORK_PROGRAMS))
        )
        shares_plan = get_executed_plan(staged_slice_shares(spark, given_tables))
        unmarked_plan = get_executed_plan(dq_unmarked_list(spark, given_tables))
    assert (history_plan.count("FileScan"), shares_plan.count("FileScan")) == (1, 5)
    assert (shares_plan.count("- Exchange "), unmarked_plan.count("- Exchange ")) == (
        11,
        9,
    )


def test_top_per_key_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_per_key(skewed, ["k"], "id", 5, "rank"))
    assert "row_number(), 5, Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize(
    "query, n_lists",
    [
        (chart_approved, 1),
        (editor_backlog, 2),
        (plan_disciplines_flat, 1),
        (plan_readiness, 1),
        (progress_by_programme, 2),
        (progress_by_unit, 1),
        (readiness_at_intake, 2),
        (status_transitions, 0),
        (unit_membership_history, 1),
    ],
)
def test_query_parses_json_once_and_avoids_unscalable_operators(
    spark, given_tables, query, n_lists
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(query(spark, given_tables))
    assert plan.count("from_json(") == n_lists
    for operator in ("SinglePartition", "Cartesian", "NestedLoop", "EvalPython"):
        assert operator not in plan


def test_endpoint_filter_is_pushed_down_to_scan(spark, given_tables):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        ids_df = read_records(
            read_input(spark, given_tables, API_PAGES), PLANS.only()
        ).select("id")
        plan = get_executed_plan(ids_df)
    assert "EqualTo(endpoint,plans)" in plan
    assert "ReadSchema: struct<endpoint:string,body:string>" in plan


def test_concurrent_writers_reuse_cached_parse_result(spark, given_tables):
    def get_plan() -> str:
        return get_executed_plan(extract_records(parsed_df, PLANS).select("id"))

    pages_df = PLANS.of(read_input(spark, given_tables, API_PAGES))
    with cached(with_verdict(pages_df, PLANS)) as parsed_df:
        run_concurrently(spark, lambda: parsed_df.storageLevel)
        assert all(
            "InMemoryTableScan" in plan
            for plan in run_concurrently(spark, get_plan, get_plan)
        )


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 10, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(df) is df


def test_materialise_writes_to_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
