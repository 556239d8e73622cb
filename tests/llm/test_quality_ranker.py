"""Tests for the pairwise quality ranking model on held-out texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from planloom.llm.logistic import fit_logistic
from planloom.llm.quality_ranker import (
    fit_preference_model,
    fit_quality_model,
    score_quality,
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
from tests.support import create_df


def generate_mixed_quality_texts(seed: int, n_texts: int) -> list[str]:
    """Generate clean texts and corrupt every fourth one in one of three ways."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:12] * 30,
    ]
    texts = (generate_text(rng, rng.randint(20, 200)) for _ in range(n_texts))
    return [text if i % 4 else corruptions[i % 3](text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark):
    label_values = [int(i % 4 > 0) for i in range(200)] + [None, 5]
    label_values[:2] = 1, 0
    return fit_quality_model(
        corpus(spark, generate_mixed_quality_texts(1, 400)), labels(spark, label_values)
    )


def test_logistic_fit_recovers_log_odds_of_three_to_one():
    differences = np.array([[1.0], [1.0], [1.0], [-1.0]])
    assert fit_logistic(differences, np.ones(4), 1e-9) == pytest.approx(
        [math.log(3)], abs=1e-3
    )


def test_low_quality_texts_score_below_threshold_despite_label_noise(spark, model):
    assert model.quantile == 0.25
    rows = by_id(
        score_quality(corpus(spark, generate_mixed_quality_texts(2, 100)), model)
    )
    assert [row.predicted for row in rows] == [int(i % 4 > 0) for i in range(100)]


def test_preference_model_ranks_documents_and_thresholds_at_given_quantile(spark):
    rng = random.Random(3)
    docs = corpus(
        spark,
        [insert_words(rng, generate_text(rng, 200), ["###"] * i) for i in range(100)],
    )
    pairs = [tuple(sorted(rng.sample(range(0, 100, 2), 2))) for _ in range(500)]
    pairs = create_df(
        spark,
        "better_id BIGINT, worse_id BIGINT",
        [*pairs, (None, 1), (1, 999), (2, 2)],
    )
    rows = by_id(score_quality(docs, fit_preference_model(docs, pairs, quantile=0.3)))
    assert np.corrcoef([row.strength for row in rows], range(100))[0, 1] < -0.9
    assert 29 <= sum(1 - row.predicted for row in rows) <= 30


def test_edge_case_and_duplicate_texts_get_consistent_valid_scores(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(4), 50_000)] * 2
    rows = by_id(
        score_quality(
            with_conflicting_columns(corpus(spark, texts), "score", "features"), model
        )
    )
    scores = [row.score for row in rows]
    assert scores[0] == scores[1] and scores == scores[: len(texts) // 2] * 2
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


@pytest.mark.parametrize("judgements", [[], [1, 1], [0, 0]])
def test_all_documents_tie_and_pass_without_preference_pairs(spark, judgements):
    docs = corpus(spark, generate_mixed_quality_texts(5, 4))
    rows = score_quality(
        docs, fit_quality_model(docs, labels(spark, judgements))
    ).collect()
    assert {(row.strength, row.predicted) for row in rows} == {(0, 1)}
