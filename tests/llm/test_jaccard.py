"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from planloom.llm import jaccard
from planloom.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from planloom.llm.pigeonhole import partitions
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
    insert_words,
)
from tests.support import rows_of


def build_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def all_links(shingle_sets: dict[int, frozenset], percent: int) -> list[tuple]:
    overlaps = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
    )
    return [pair for pair in overlaps if pair[2] and 100 * pair[2] >= percent * pair[3]]


def brute_force_clusters(texts, width: int, percent: int) -> list[tuple]:
    shingle_sets = {
        doc_id: build_shingles(text, width) for doc_id, text in enumerate(texts)
    }
    component_ids = list(shingle_sets)
    for a, b, *_ in all_links(shingle_sets, percent):
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [
            low if component == high else component for component in component_ids
        ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate clusters of edited copies with varied lengths, above and below the similarity threshold."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One Two", "one\ttwo", "É", "é"]
    footer = generate_text(rng, 20)
    for size in (3, 8, 15, 25, 40, 57, 85, 130, 200, 900):
        variants = [
            (
                f"{generate_text(rng, size)} {footer}"
                if size % 2
                else generate_text(rng, size)
            )
        ]
        for _ in range(25):
            edits = generate_text(rng, rng.randint(0, 1 + size // 35)).split()
            edited = insert_words(rng, rng.choice(variants), edits)
            variants.append(f"{edited} {generate_text(rng, rng.randrange(3))}")
        texts += variants
    rng.shuffle(texts)
    return texts


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 400), st.integers(30, 100), st.floats(0, 1))
def test_sets_at_threshold_share_band_with_sufficient_max_diff(
    n_shared, percent, left_fraction
):
    n_diff = n_shared * 100 // percent - n_shared
    tokens = np.random.default_rng(0).integers(0, 2**64, n_shared + n_diff, np.uint64)
    n_left = round(left_fraction * n_diff)
    left, right = (
        {
            (p.band, len(p.signatures))
            for p in partitions(token_set, percent)
            if p.max_diff >= n_diff
        }
        for token_set in (tokens[: n_left + n_shared], tokens[n_left:])
    )
    assert left & right


@pytest.mark.parametrize(
    ("width", "percent", "block_tokens"), [(4, 85, 2**17), (5, 80, 1000)]
)
def test_clusters_match_brute_force(spark, width, percent, block_tokens):
    texts = generate_near_duplicates(percent)
    expected = brute_force_clusters(texts, width, percent)
    assert 30 < len({component for *_, component in expected}) < len(texts) - 100
    result = group_near_duplicates(corpus(spark, texts), width, percent, block_tokens)
    assert rows_of(result, "doc_id", "n_shingles", "component_id") == expected


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 50)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, width, percent):
    texts = generate_near_duplicates(width)
    first_ids = {
        build_shingles(text, width): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    expected = all_links(
        dict(sorted((doc_id, shingles) for shingles, doc_id in first_ids.items())),
        percent,
    )
    assert (
        rows_of(find_similar_pairs(corpus(spark, texts), width, percent, 2000))
        == expected
    )


def test_link_counts_include_exact_duplicates(spark):
    texts = generate_near_duplicates(6) + ["many copies"] * 40
    shingle_sets = {
        doc_id: build_shingles(text, 4) for doc_id, text in enumerate(texts)
    }
    n_links = Counter(
        doc_id for link in all_links(shingle_sets, 85) for doc_id in link[:2]
    )
    first_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    expected = [
        (doc_id, n_links[doc_id], first_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]
    assert rows_of(jaccard.count_links(corpus(spark, texts), 4, 85)) == expected


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(4)
    original = generate_text(rng, 200)
    long_text = generate_text(rng, 40_000)
    texts = [insert_words(rng, original, [f"edit{n}"]) for n in range(600)] + [
        original
    ] * 300

    def fail_on_pairwise_comparison(tokens, offsets):
        raise AssertionError(f"{len(offsets) - 1} sets were compared with each other")

    monkeypatch.setattr(jaccard, "_intersections", fail_on_pairwise_comparison)
    result = group_near_duplicates(
        corpus(spark, [*texts, long_text, f"{long_text} more"])
    )
    assert rows_of(result.groupBy("component_id").count()) == [(0, 900), (900, 2)]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids_and_conflicting_columns(
    spark,
):
    ids = [None, 7, 3, 3, 3, None, 8, 9]
    texts = ["a b", "A B", "a  b", "a  b", "c", "d", "", None]
    docs = with_conflicting_columns(
        corpus(spark, texts, ids), "row_key", "component_id", "tokens"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, "d"), (3, "a  b"), (3, "c"), (8, ""), (9, None)]
    assert rows_of(deduplicated_df, "doc_id", "text", "row_key") == [
        (*row, "row_key") for row in expected
    ]
