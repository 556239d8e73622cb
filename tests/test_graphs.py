"""Test graph queries of unbounded depth against brute-force reference implementations."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from planloom.graphs.chains import (
    discipline_identity_groups,
    editor_teams,
    prerequisite_closure,
)
from planloom.plans.prerequisites import earliest_stages, study_stages
from tests import brute_force
from tests.support import assert_same_rows, run_named_sql, connect_duckdb

TOPIC_SETS = st.sets(st.integers(0, 8), max_size=3)


def read_topics_by_role(data_dir: str) -> dict[tuple[str, int], set[int]]:
    topics = defaultdict(set)
    for wp_id, role, topic_id in run_named_sql(data_dir, "listed_topics"):
        topics[role, wp_id].add(topic_id)
    return topics


def test_prerequisite_closure(spark, data_dir):
    topics = read_topics_by_role(data_dir)
    with connect_duckdb(data_dir) as connection:
        ids = connection.sql("SELECT id FROM wp_markup").fetchall()
    nodes = [
        (wp_id, topics["needs", wp_id], topics["teaches", wp_id]) for (wp_id,) in ids
    ]
    assert_same_rows(
        prerequisite_closure(spark, data_dir), brute_force.summarize_dependencies(nodes)
    )


def test_discipline_identity_groups(spark, data_dir):
    pairs = run_named_sql(data_dir, "observations", "id, nullif(discipline_code, '')")
    assert_same_rows(
        discipline_identity_groups(spark, data_dir),
        brute_force.find_connected_components(pairs),
    )


def test_editor_teams(spark, data_dir):
    pairs = run_named_sql(data_dir, "dds_wp_editor", "editor_id, wp_id")
    assert_same_rows(
        editor_teams(spark, data_dir), brute_force.find_connected_components(pairs)
    )


def test_study_stages(spark, data_dir):
    topics = read_topics_by_role(data_dir)
    plans = defaultdict(list)
    expected = []
    for plan_id, wp_id in run_named_sql(
        data_dir, "current_disciplines", "plan_id, wp_id"
    ):
        plans[plan_id].append(wp_id)
    for plan_id, wp_ids in plans.items():
        topic_maps = (
            {wp_id: topics[role, wp_id] for wp_id in wp_ids}
            for role in ("needs", "teaches")
        )
        expected += [
            (plan_id, *wp_stage)
            for wp_stage in brute_force.compute_study_stages(*topic_maps).items()
        ]
    assert_same_rows(study_stages(spark, data_dir), expected)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.tuples(TOPIC_SETS, TOPIC_SETS), min_size=1, max_size=10))
def test_earliest_stages_matches_brute_force(disciplines):
    prerequisites, outcomes = zip(*disciplines)
    expected = brute_force.compute_study_stages(
        dict(enumerate(prerequisites)), dict(enumerate(outcomes))
    )
    assert earliest_stages(prerequisites, outcomes) == list(expected.values())


def test_earliest_stages_handles_long_dependency_chains():
    prerequisites = [[n] for n in range(20_000)]
    outcomes = [[n + 1] for n in range(20_000)]
    assert earliest_stages(prerequisites, outcomes) == list(range(1, 20_001))
