"""Tests for suffix array construction and substring deduplication against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from planloom.llm import repeats
from planloom.llm.repeats import remove_repeats
from planloom.llm.suffix_array import build_suffix_array
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)


def brute_force_remove_repeats(texts, length: int) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting all byte windows."""
    contents = [(text or "").encode() for text in texts]
    starts = [range(len(content) - length + 1) for content in contents]
    counts = Counter(
        content[i : i + length]
        for content, offsets in zip(contents, starts)
        for i in offsets
    )
    results = []
    for content, offsets in zip(contents, starts):
        repeated = [i for i in offsets if counts[content[i : i + length]] > 1]
        covered = {pos for i in repeated for pos in range(i, i + length)}
        groups = groupby(range(len(content)), covered.__contains__)
        runs = [list(run) for is_covered, run in groups if is_covered]
        kept_bytes = bytes(
            byte for pos, byte in enumerate(content) if pos not in covered
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def brute_force_repeated_passages(texts, n_words: int) -> list[list]:
    """Return the word spans of each text's repeated passages by counting all word n-grams."""
    word_lists = [(text or "").encode().split() for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + n_words]) for i in range(len(words) - n_words + 1)]
        for words in word_lists
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for ngrams in ngrams_by_doc:
        covered = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(n_words)
        }
        starts = sorted(pos for pos in covered if pos - 1 not in covered)
        ends = sorted(pos + 1 for pos in covered if pos + 1 not in covered)
        results.append(list(zip(starts, ends)))
    return results


def passages(result) -> list[list]:
    return [list(map(tuple, row.passage_spans)) for row in by_id(result)]


def outcome(result) -> list[tuple[list, bytes]]:
    return [
        (list(map(tuple, row.removed_spans)), row.kept_bytes) for row in by_id(result)
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 4))
def test_suffix_array_matches_naive_sort(symbols, n_repeats):
    symbols = symbols * n_repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_removal_matches_hand_computed_example(spark):
    texts = ["<abcdef>", "abcd|cdef", "xxxxx", "yyyy", "ab", "cd", "é123ü", "©123ö"]
    rows = by_id(remove_repeats(corpus(spark, texts), 4))
    assert [row.kept_text for row in rows] == [
        "<>",
        "|",
        "",
        "yyyy",
        "ab",
        "cd",
        "",
        "",
    ]
    assert [list(map(tuple, row.removed_spans)) for row in rows[:2]] == [
        [(1, 7)],
        [(0, 4), (5, 9)],
    ]
    # The last two texts share the trailing UTF-8 byte of their first character and the lead byte of their last.
    assert [row.kept_bytes for row in rows[-2:]] == [b"\xc3\xbc", b"\xc2\xb6"]


def test_repeats_near_length_threshold_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 300)
    long_text = generate_text(rng, 25_000)
    texts = [
        f"{generate_text(rng, 30)}{n % 7}{passage[n : 2 * n]}{n % 5}"
        for n in (399, 400, 401, 700)
    ]
    texts += [
        passage,
        long_text,
        long_text[65_300:65_900],
        "ab" * 201,
        "é" * 200,
        *EDGE_CASE_TEXTS,
    ]
    assert outcome(
        remove_repeats(corpus(spark, texts), 400)
    ) == brute_force_remove_repeats(texts, 400)


def test_random_repeats_in_binary_alphabet_match_brute_force(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(80)]
    assert outcome(
        remove_repeats(corpus(spark, texts), 17)
    ) == brute_force_remove_repeats(texts, 17)


def test_frequent_passage_is_split_into_small_shards(spark, monkeypatch):
    rng = random.Random(3)
    passage = generate_text(rng, 25)
    texts = [
        generate_text(rng, 8) + passage + generate_text(rng, 8) for _ in range(300)
    ] + [passage * 2] * 100
    original_shard_spans = repeats._shard_spans

    def shard_spans_with_size_check(pieces, length):
        assert (
            max(Counter(piece["anchor"] for piece in pieces).values()) * length <= 500
        )
        return original_shard_spans(pieces, length)

    monkeypatch.setattr(repeats, "_shard_spans", shard_spans_with_size_check)
    result = remove_repeats(corpus(spark, texts), 90, crowded_bytes=500)
    assert outcome(result) == brute_force_remove_repeats(texts, 90)


def test_frequent_passage_does_not_cause_join_fanout(spark, monkeypatch):
    rng = random.Random(4)
    passage = generate_text(rng, 40)
    texts = [generate_text(rng, 8) + passage + generate_text(rng, 8) for _ in range(60)]
    original_join = repeats.skew_join
    row_count_deltas = []

    def skew_join_spy(left, *args):
        joined = original_join(left, *args)
        row_count_deltas.append(joined.count() - left.count())
        return joined

    monkeypatch.setattr(repeats, "skew_join", skew_join_spy)
    result = remove_repeats(corpus(spark, texts), 48, crowded_bytes=100)
    assert outcome(result) == brute_force_remove_repeats(texts, 48)
    assert max(row_count_deltas) <= 0


def test_word_passages_match_brute_force_and_do_not_affect_removal(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 66_000)
    shared_words = long_text.split()[65_500:65_600]
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    texts += [
        long_text,
        " \t\x0b\r\n".join(shared_words),
        "\u00a0".join(shared_words),
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{n} {' '.join(EDGE_CASE_TEXTS[1:])} {n}" for n in range(2)] + [
        "ha " * 13,
        "ho " * 12,
    ]
    result = remove_repeats(corpus(spark, texts), 400, passage_words=12)
    assert passages(result) == brute_force_repeated_passages(texts, 12)
    assert outcome(result) == brute_force_remove_repeats(texts, 400)


def test_detects_frequent_word_passage_regardless_of_whitespace(spark):
    rng = random.Random(6)
    passage = generate_text(rng, 20)
    texts = [
        f"{generate_text(rng, 4)} {passage} {generate_text(rng, 4)}".replace(
            " ", "\n", n
        )
        for n in range(30)
    ]
    result = remove_repeats(
        corpus(spark, texts), 400, crowded_bytes=30, passage_words=12
    )
    assert passages(result) == brute_force_repeated_passages(texts, 12)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = corpus(
        spark, ["same text", "same text", "one of a kind", "different"], [1, 1, 1, None]
    )
    result = remove_repeats(
        with_conflicting_columns(docs, "content", "text_id", "start", "kept_text"), 5
    )
    kept_texts = sorted(row.kept_text for row in result.collect())
    assert kept_texts == ["", "", "different", "one of a kind"]
    assert result.select("content", "`odd.name`").first() == ("content", "odd.name")


def test_rejects_length_below_two(spark):
    with pytest.raises(ValueError):
        remove_repeats(corpus(spark, []), 1)
