"""Test approximate aggregates against exact results, and models against held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from planloom.history.spells import approx_status_durations
from planloom.models import approval, suggestions
from planloom.operators.reuse import materialise
from planloom.progress.slices import approx_distinct_disciplines
from planloom.schemas import (
    EVALUATION_TOOLS,
    SU_WP,
    UP_DESCRIPTION,
    WORK_PROGRAMS,
    WP_DETAIL,
    WP_MARKUP,
)
from planloom.sources.inputs import read_inputs
from planloom.sql_forms import build_sql_query
from tests.support import (
    run_named_sql,
    connect_duckdb,
    day,
    create_df,
    rows_of,
    write_tables,
)


def test_approx_distinct_disciplines_within_tolerance(spark, data_dir):
    exact_query = f"""
        SELECT
            ['faculty_year', 'faculty', 'year', 'all'][grouping(faculty_name, selection_year) + 1],
            faculty_name, selection_year, count(DISTINCT up_id), count(DISTINCT wp_id)
        FROM ({build_sql_query("dds_wp_up_cross")}) JOIN up_description ON id = up_id
        GROUP BY CUBE (faculty_name, selection_year)"""
    with connect_duckdb(data_dir) as connection:
        expected = rows_of(connection.sql(exact_query).fetchall())
    actual = rows_of(approx_distinct_disciplines(spark, data_dir))
    assert actual == [
        (*row[:4], pytest.approx(row[4], rel=0.05, abs=2)) for row in expected
    ]


def test_status_duration_rank_error_within_half_percent(spark, data_dir):
    durations = defaultdict(list)
    for status, days in rows_of(
        run_named_sql(data_dir, "status_spells", "status, days")
    ):
        if days is not None:
            durations[status].append(days)
    actual = approx_status_durations(spark, data_dir).collect()
    assert {row.status: row.n_spells for row in actual} == {
        s: len(v) for s, v in durations.items()
    }
    for status, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = math.floor((quantile - 0.005) * n)
            high = math.ceil((quantile + 0.005) * n)
            assert (
                durations[status][max(low, 1) - 1]
                <= estimate
                <= durations[status][high - 1]
            )


def test_approval_model_beats_constant_baseline_on_held_out_data(
    warehouse, given_tables
):
    specs = (WP_DETAIL, SU_WP, WP_MARKUP, EVALUATION_TOOLS)
    examples_df = approval.build_examples(
        *read_inputs(warehouse.spark, given_tables, *specs)
    )
    held_out = (
        approval.fit_and_score(warehouse, examples_df, "v1").filter("is_test").collect()
    )
    positives, negatives = (
        [r.probability for r in held_out if r.label == y] for y in (1, 0)
    )
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    auc = concordant_pairs / (len(positives) * len(negatives))
    assert auc > 0.7

    baseline, model = (
        warehouse.read(approval.MODEL_QUALITY).orderBy("predictor").collect()
    )
    assert model.area_under_roc == pytest.approx(auc, abs=0.001)
    assert model.brier < baseline.brier


def test_approval_model_scores_every_discipline(spark, odd_tables):
    scored = approval.approval_model(spark, odd_tables).collect()
    observations = run_named_sql(
        odd_tables, "observations", "id, approved::INT, id % 5 = 0, recency"
    )
    assert sorted(row[:3] for row in scored) == sorted(
        row[:3] for row in observations if row[3] == 1
    )
    assert all(0 <= row.probability <= 1 for row in scored)


def test_single_class_training_set_gives_constant_probability(spark, tmp_path):
    rows = [
        (n, None, None, "x" * n, "WK" if n % 5 else "AC", day(0)) for n in range(1, 7)
    ]
    scored_df = approval.approval_model(spark, write_tables(tmp_path, wp_detail=rows))
    assert rows_of(scored_df, "probability") == [(0.0,)] * 6


def test_suggestions_beat_popularity_baseline_on_held_out_disciplines(
    spark, given_tables
):
    work_programs, up_description = read_inputs(
        spark, given_tables, WORK_PROGRAMS, UP_DESCRIPTION
    )
    plans = rows_of(suggestions.get_current_plans(work_programs))
    rng = random.Random(3)
    held_out = {
        plan_id: rng.choice(wp_ids) for plan_id, wp_ids, _ in plans if len(wp_ids) > 2
    }
    train = [
        (p, [i for i in wp_ids if i != held_out.get(p)], up_ids)
        for p, wp_ids, up_ids in plans
    ]

    train_df = create_df(
        spark, "plan_id BIGINT, wp_ids ARRAY<BIGINT>, up_ids ARRAY<BIGINT>", train
    )
    suggested = rows_of(
        suggestions.suggest_disciplines(train_df, up_description), "plan_id", "wp_id"
    )
    hits = len(set(suggested) & set(held_out.items()))

    popular = [
        i for i, _ in Counter(i for _, wp_ids, _ in train for i in wp_ids).most_common()
    ]
    baseline_hits = sum(
        held_out.get(plan_id)
        in [i for i in popular if i not in wp_ids][: suggestions.N_SUGGESTIONS]
        for plan_id, wp_ids, _ in train
    )
    assert hits > 0.6 * len(held_out) and hits > 2 * baseline_hits


def test_suggestions_match_full_ranking_of_candidates(spark, given_tables):
    work_programs, up_description = read_inputs(
        spark, given_tables, WORK_PROGRAMS, UP_DESCRIPTION
    )
    plans_df = suggestions.get_current_plans(work_programs)
    members_df = materialise(suggestions.build_peer_groups(plans_df, up_description))
    candidates = defaultdict(dict)
    scores = defaultdict(dict)
    for row in suggestions.estimate_scores(
        suggestions.group_support(members_df)
    ).collect():
        candidates[row.basis, row.group_key][row.wp_id] = row.score
    for plan_id, wp_ids, *group in members_df.collect():
        assert set(wp_ids) <= candidates[*group].keys()
        for wp_id in candidates[*group].keys() - wp_ids:
            scores[plan_id][wp_id] = max(
                candidates[*group][wp_id], scores[plan_id].get(wp_id, 0)
            )
    expected = [
        (plan_id, rank, wp_id)
        for plan_id, max_scores in scores.items()
        for rank, wp_id in enumerate(
            sorted(max_scores, key=lambda i: (-max_scores[i], i))[:5], 1
        )
    ]
    actual_df = suggestions.suggest_disciplines(plans_df, up_description)
    assert rows_of(actual_df, "plan_id", "rank", "wp_id") == sorted(expected)


def test_partition_size_stays_bounded_as_discipline_count_grows(spark, monkeypatch):
    rows = [(plan_id, list(range(plan_id, plan_id + 10)), []) for plan_id in range(200)]
    plans_df = create_df(
        spark, "plan_id BIGINT, wp_ids ARRAY<BIGINT>, up_ids ARRAY<BIGINT>", rows
    )
    registry_df = create_df(spark, UP_DESCRIPTION, [])
    expected = rows_of(suggestions.suggest_disciplines(plans_df, registry_df))
    original_group_support = suggestions.group_support
    pairs_per_partition = Counter()

    def spy_group_support(members):
        for partition_id, n_pairs in members.selectExpr(
            "spark_partition_id()", "size(wp_ids)"
        ).collect():
            pairs_per_partition[partition_id] += n_pairs
        return original_group_support(members)

    monkeypatch.setattr(suggestions, "group_support", spy_group_support)
    monkeypatch.setattr(suggestions, "PAIRS_PER_TASK", 1000, raising=False)
    assert rows_of(suggestions.suggest_disciplines(plans_df, registry_df)) == expected
    assert max(pairs_per_partition.values()) < 1500
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_suggestions_are_ranked_and_exclude_existing_disciplines(spark, odd_tables):
    existing_pairs = set(
        run_named_sql(odd_tables, "current_disciplines", "plan_id, wp_id")
    )
    by_plan = defaultdict(list)
    for row in sorted(suggestions.discipline_suggestions(spark, odd_tables).collect()):
        assert (row.plan_id, row.wp_id) not in existing_pairs and 0 <= row.score <= 1
        by_plan[row.plan_id].append(row)
    assert by_plan.keys() == {
        plan_id for (plan_id,) in run_named_sql(odd_tables, "parsed_plans", "id")
    }
    for rows in by_plan.values():
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.wp_id))
