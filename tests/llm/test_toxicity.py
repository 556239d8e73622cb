"""Tests for maximal segment search against brute force and the toxicity model on held-out texts."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from planloom.llm.toxicity import (
    Segment,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    corpus,
    labels,
    generate_text,
    with_conflicting_columns,
    insert_words,
)

# Made-up words that stand in for toxic terms.
TOXIC_WORDS = ["blorp", "snarg", "grimwad", "grimlet", "grimsy", "grimmock"]


def brute_force_max_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    before = brute_force_max_segments(scores[:start], offset)
    after = brute_force_max_segments(scores[end:], offset + end)
    return [*before, (offset + start, offset + end - 1, sum(scores[start:end])), *after]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    scores_with_totals = enumerate(zip(scores, accumulate(scores)))
    positive_segments = [
        Segment(i, i, total - score, total)
        for i, (score, total) in scores_with_totals
        if score > 0
    ]
    actual = [
        (segment.first, segment.last, segment.score)
        for segment in maximal_segments(positive_segments)
    ]
    assert actual == brute_force_max_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    clean = [generate_text(rng, rng.randint(5, 200)) for _ in range(400)]
    toxic = [
        insert_words(rng, generate_text(rng, 100), rng.choices(TOXIC_WORDS, k=3))
        for _ in range(50)
    ]
    near_duplicates = [
        insert_words(rng, f"{toxic[0]} innocent bystander", [str(n)]) for n in range(30)
    ]
    labels_df = labels(spark, [0] * 400 + [1] * 80 + [0, 1, None, 7])
    return fit_toxicity(
        corpus(spark, clean + toxic + near_duplicates + EDGE_CASE_TEXTS), labels_df
    )


def test_classifies_unseen_texts_and_toxic_word_variants(spark, model):
    rng = random.Random(2)
    clean = [generate_text(rng, n) for n in (3, 50, 20_000)] + [
        "innocent bystander " * 5
    ]
    toxic_variants = (
        ["Blorp!", "SNARG,", "blorp"],
        ["grimble", "grimness", "grimthorpe"],
    )
    toxic = [
        insert_words(rng, generate_text(rng, 100), words) for words in toxic_variants
    ]
    rows = by_id(score_toxicity(corpus(spark, clean + toxic), model))
    assert [row.predicted for row in rows] == [0, 0, 0, 0, 1, 1]


def test_finds_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(3)
    passages = ["blorp ka snarg", "snarg, grimwad mé blorp"]
    text = f"{generate_text(rng, 30_000, 'south')} {passages[0]} {generate_text(rng, 30_000)} {passages[1]}"
    (row,) = score_toxicity(corpus(spark, [text]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.predicted == 1


def test_edge_case_texts_with_conflicting_columns_get_minimum_score(spark, model):
    docs = with_conflicting_columns(
        corpus(spark, EDGE_CASE_TEXTS * 2), "score", "label", "passages"
    )
    rows = score_toxicity(docs, model).collect()
    assert (
        len(rows) == 2 * len(EDGE_CASE_TEXTS) and len({row.score for row in rows}) == 1
    )
    assert all(
        0 < row.score < 0.1 and not row.passages and row.label == "label"
        for row in rows
    )


def test_predicts_non_toxic_without_training_labels(spark):
    docs = corpus(spark, ["blorp snarg", None])
    rows = score_toxicity(docs, fit_toxicity(docs, labels(spark, []))).collect()
    assert [(row.score, row.predicted) for row in rows] == [(0.5, 0)] * 2
