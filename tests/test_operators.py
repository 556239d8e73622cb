"""Test the generic operators against brute-force results on random data with a skewed key."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc_nulls_first

from planloom.operators import joins, load_modes
from planloom.operators.components import find_local_components, group_by_shared_links
from planloom.operators.history import as_of, build_scd2_history
from planloom.operators.picks import first_per_key, last_per_key
from planloom.operators.reachability import summarise_upstream
from planloom.operators.running import (
    exact_percentiles,
    running_totals,
    with_cumulative_offset,
)
from planloom.operators.set_similarity import find_similar_sets
from planloom.operators.timelines import join_next_event, find_change_points
from planloom.session import temporary_settings
from tests import brute_force
from tests.support import assert_same_rows, day, create_df, rows_of

ONE_SECOND_IN_DAYS = 1 / 86400


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones would."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


def test_first_and_last_per_key_sort_nulls_first_and_break_ties_on_other_columns(spark):
    df = create_df(
        spark, "k INT, t INT, v STRING", [(1, None, "z"), (1, 2, None), (1, 2, "")] * 2
    )
    assert rows_of(last_per_key(df, ["k"], ["t"])) == [(1, 2, "")]
    assert rows_of(first_per_key(df, ["k"], ["t"])) == [(1, None, "z")]


def test_change_points_are_detected_and_numbered_across_time_buckets(spark, rng):
    rows = [
        (key, day(second * ONE_SECOND_IN_DAYS), rng.choice(values))
        for key, count, values in [
            (1, 900, ["a"] * 6 + ["b", None]),
            (2, 90, "ab"),
            (3, 40, "a"),
        ]
        for second in sorted(rng.sample(range(3600), count))
    ]
    run_starts = [next(run) for _, run in groupby(rows, lambda row: (row[0], row[2]))]
    expected = []
    for _, group in groupby(run_starts, lambda row: row[0]):
        key_starts = list(group)
        for run_no, (start, next_start) in enumerate(
            zip(key_starts, [*key_starts[1:], (None,) * 3]), 1
        ):
            expected.append((*start, *next_start[1:], run_no))

    df = create_df(
        spark, "k INT, ts TIMESTAMP_NTZ, v STRING", rng.sample(rows, len(rows))
    )
    assert_same_rows(
        find_change_points(df, ["k"], ["ts"], ["v"], ["ts", "v"], "n"), expected
    )


def test_scd2_history_has_one_valid_version_at_a_time(spark):
    rows = [(1, day(1), "a"), (1, day(2), "a"), (1, day(3), "b"), (1, day(4), "a")]
    df = create_df(spark, "k INT, ts TIMESTAMP_NTZ, v STRING", rows)
    history_df = build_scd2_history(df, ["k"], "ts", ["v"])
    actual = [
        rows_of(as_of(history_df, day(n)), "v", "valid_from") for n in (0, 2.5, 3, 9)
    ]
    assert actual == [[], [("a", day(1))], [("b", day(3))], [("a", day(4))]]


def test_join_next_event_matches_first_event_at_or_after_probe_time(spark, rng):
    def random_key_and_ts():
        return rng.choice([1, 1, 1, 2, 3]), day(
            rng.randrange(0, 1800, 10) * ONE_SECOND_IN_DAYS
        )

    probes = [random_key_and_ts() for _ in range(300)] + [(4, day(0))]
    events = [(*random_key_and_ts(), event_no) for event_no in range(60)]
    result = join_next_event(
        create_df(spark, "k INT, at TIMESTAMP_NTZ", probes),
        create_df(spark, "k INT, ts TIMESTAMP_NTZ, n INT", events),
        ["k"],
        "at",
        ["ts", "n"],
    )
    expected = [
        (
            key,
            probe_ts,
            min(
                (e[1:] for e in events if e[0] == key and e[1] >= probe_ts),
                default=None,
            ),
        )
        for key, probe_ts in probes
    ]
    assert_same_rows(result, expected)


def test_running_totals_group_ties_and_sort_null_period_last(spark):
    df = create_df(spark, "p INT", [(2,), (None,), (1,), (2,)])
    assert rows_of(running_totals(df, [], "p", n="count(*)")) == [
        (None, 4),
        (1, 1),
        (2, 3),
    ]


def test_cumulative_offsets_follow_global_sort_order(spark, rng):
    keys = [None, *sorted(rng.sample(range(-(2**40), 2**40), 500), reverse=True)]
    weights = [rng.randint(1, 5) for _ in keys]
    df = create_df(spark, "k BIGINT, w INT", zip(keys, weights)).repartition(3)
    expected = zip(keys, weights, accumulate(weights, initial=0))
    assert_same_rows(with_cumulative_offset(df, desc_nulls_first("k"), "w"), expected)


def test_exact_percentiles_match_numpy(spark, rng):
    values = {
        1: [rng.choice([0.0, rng.random() * 9, 4.0]) for _ in range(1000)],
        2: [3.5],
        3: [0.25, 70.0],
        None: [-1.5, 2.0, 2.5, 8.0],
    }
    rows = [(key, value) for key in values for value in [*values[key], None]] + [
        (9, None)
    ]
    quantiles = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    result = exact_percentiles(
        create_df(spark, "k INT, v DOUBLE", rows), ["k"], "v", quantiles, 1
    )
    expected = [
        (key, *np.quantile(values[key], list(quantiles.values()))) for key in values
    ]
    assert_same_rows(result, expected)


def test_null_join_keys_do_not_match_by_default_or_drop_unmatched_rows(spark):
    left = create_df(spark, "k INT", [(1,), (2,), (None,)])
    right = create_df(spark, "k INT, v INT", [(1, 10), (1, 11), (None, 12)])
    assert rows_of(joins.semi_join(left, right, ["k"])) == [(1,)]
    assert rows_of(joins.anti_join(left, right, ["k"])) == [(None,), (2,)]
    assert rows_of(joins.fan_out_join(left, right, ["k"])) == rows_of(
        left.join(right, "k", "left")
    )
    assert (None, 12) in rows_of(joins.skew_join(left, right, ["k"], nulls_match=True))


@pytest.mark.parametrize("size", ["n", None])
def test_blocked_join_splits_hot_key_across_partitions(spark, size):
    left = create_df(spark, "k INT, n INT, a INT", [(1, 200, a) for a in range(5)])
    right = create_df(spark, "k INT, n INT, b INT", [(1, 200, b) for b in range(200)])
    joined_df = joins.blocked_join(left, right, ["k"], size, block=10)
    assert rows_of(joined_df, "a", "b") == [
        (a, b) for a in range(5) for b in range(200)
    ]
    assert len(set(rows_of(joined_df, "spark_partition_id()"))) > 1


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = joins.repeat_rows(
        create_df(spark, "n INT", [(1,), (95,)]), "n", block=10
    )
    assert rows_of(repeated_df) == [
        (1, 1),
        *((95, copy_no) for copy_no in range(1, 96)),
    ]
    assert len(set(rows_of(repeated_df.filter("n = 95"), "spark_partition_id()"))) > 1


def test_filter_new_rows_matches_sequential_batch_loads(spark, rng):
    incoming = [(rng.choice([None, *range(30)]), rng.randrange(4)) for _ in range(100)]
    existing_keys, expected = {None, 1, 2, 3}, []
    result = load_modes.filter_new_rows(
        create_df(spark, "k INT, b INT", incoming),
        create_df(spark, "k INT", zip(existing_keys)),
        ["k"],
        "b",
    )
    for batch in range(4):
        expected += [
            (k, b)
            for k, b in incoming
            if b == batch and (k is None or k not in existing_keys)
        ]
        existing_keys |= {k for k, _ in expected}
    assert_same_rows(result, expected)


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15)), min_size=1))
def test_local_components_are_labelled_with_their_min_node_id(edges):
    node_ids, component_ids = find_local_components(*np.array(edges).T)
    pairs = [(node, edge_id) for edge_id, edge in enumerate(edges) for node in edge]
    assert sorted(zip(node_ids, component_ids)) == sorted(
        row[:2] for row in brute_force.find_connected_components(pairs)
    )


def test_connected_components_handle_long_chains_and_high_degree_links(spark, rng):
    members = rng.sample(range(-5000, 5000), 900)
    chain_pairs = [
        (member, link + step)
        for link, member in enumerate(members[:400])
        for step in (0, 1)
    ]
    hub_pairs = [(member, -1) for member in members[400:800]]
    random_pairs = [
        (member, rng.choice([None, *range(1000, 1060)])) for member in members[800:] * 2
    ]
    pairs = chain_pairs + hub_pairs + random_pairs
    result = group_by_shared_links(create_df(spark, "m BIGINT, l INT", pairs), "m", "l")
    assert_same_rows(result, brute_force.find_connected_components(pairs))


@pytest.mark.parametrize("hub_size", [1000, 2])
def test_upstream_summary_is_independent_of_hub_threshold(spark, rng, hub_size):
    def random_topics():
        return sorted({int(90 * rng.random() ** 2) for _ in range(rng.randrange(3))})

    nodes = [(node, random_topics(), random_topics()) for node in range(100)]
    nodes += [(node, [node], [node + 1]) for node in range(1000, 1040)]
    # Self-dependent nodes: isolated, sharing a topic with provider-only nodes, and in a cycle.
    nodes += [(2000, [200], [200]), (2001, [201], [201])]
    nodes += [(node, [], [201]) for node in range(2002, 2005)]
    nodes += [(node, [202], [202]) for node in range(2005, 2008)]
    df = create_df(
        spark, "node BIGINT, needs ARRAY<BIGINT>, offers ARRAY<BIGINT>", nodes
    )
    assert_same_rows(
        summarise_upstream(df, hub_size), brute_force.summarize_dependencies(nodes)
    )


@pytest.mark.parametrize(
    "threshold, min_shared", [(Fraction(4, 5), 5), (Fraction(1, 2), 1)]
)
def test_similar_sets_finds_every_pair(spark, rng, threshold, min_shared):
    templates = [{0, 1, *rng.sample(range(80), rng.randrange(20))} for _ in range(12)]
    changes = [set(rng.sample(range(80), rng.randrange(4))) for _ in range(250)]
    sets = [rng.choice(templates) ^ change for change in changes] + [set(), set()]
    df = create_df(
        spark, "id BIGINT, items ARRAY<BIGINT>", enumerate(map(sorted, sets))
    )
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= max(min_shared, threshold * len(a | b))
    ]
    assert_same_rows(find_similar_sets(df, threshold, min_shared), expected)
