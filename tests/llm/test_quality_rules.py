"""Tests for quality rule metrics, filter policies and ablations."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from planloom.llm import quality_rules
from planloom.llm.quality_rules import (
    FilterPolicy,
    QualityRule,
    compute_ablations,
    apply_policy,
    build_ledger,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows_of

CLEAN_TEXT = " ".join(f"word{n}" for n in range(60))

FAILING_TEXT_BY_RULE = {
    "too_few_words": "just three words",
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "short_words": " ".join("abcdefghijkl"),
    "long_words": CLEAN_TEXT.replace("word", "word" * 5),
    "many_symbols": CLEAN_TEXT.replace("w", "#w"),
    "few_alphabetic_words": CLEAN_TEXT.replace("word", "100"),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_lines": "- " + CLEAN_TEXT.replace("0 ", "0\n- "),
    "ellipsis_lines": CLEAN_TEXT.replace("0 ", "0...\n"),
}


def test_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n\x0b": (0, 0, 0, 0, 0),
        "a b 😀é\x0cc": (3, 6, 0, 0, 0),
        "<b>#1</b> & 5% $*|!": (4, 16, 10, 0, 0),
        "a\n\na\n\na \na\r\na": (5, 5, 0, 2, 0),
        "x x x x x": (5, 5, 0, 0, 0),
        "x x x x x x": (6, 6, 0, 0, 6),
        "a b c d e f 1 a b c d e f 2 A b c d e": (19, 19, 0, 0, 12),
    }
    ledger = build_ledger(corpus(spark, list(expected)))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert [row[1:] for row in rows_of(ledger, *columns)] == list(expected.values())


def test_repeated_ngram_word_counts_match_brute_force(spark):
    def count_repeated_words(words: list[str]) -> int:
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
        return len({start + offset for start in starts for offset in range(5)})

    rng = random.Random(1)
    texts = [rng.choices("abc", k=n) for n in range(80)] + [
        rng.choices("abcdefghijk", k=60_000)
    ]
    rows = by_id(build_ledger(corpus(spark, list(map(" ".join, texts)))))
    assert [row.n_repeat_words for row in rows] == list(
        map(count_repeated_words, texts)
    )


def test_each_standard_rule_flags_only_its_failing_text(spark):
    texts = [
        CLEAN_TEXT,
        CLEAN_TEXT,
        generate_text(random.Random(2), 12, "east"),
        *FAILING_TEXT_BY_RULE.values(),
    ]
    docs = with_conflicting_columns(
        corpus(spark, texts), "n_words", "kept", "_words", "_text"
    )
    result = apply_policy(build_ledger(docs))
    expected = [(True, [])] * 3 + [(False, [name]) for name in FAILING_TEXT_BY_RULE]
    assert [(row.kept, row.failed_rules) for row in by_id(result)] == expected
    plan = get_executed_plan(result)
    assert plan.count(r"[^\x20\x09-\x0D]+") == 1 and "Python" not in plan


def test_ablations_match_applying_policy_without_each_rule(spark):
    ledger = build_ledger(
        corpus(spark, [CLEAN_TEXT, *FAILING_TEXT_BY_RULE.values(), *EDGE_CASE_TEXTS])
    )
    rows = ledger.collect()
    policy = quality_rules.STRICT_POLICY

    def get_passing_rows(rules) -> list:
        return [
            row for row in rows if not row.failed_bits & FilterPolicy("", rules).mask
        ]

    ablations = {row.rule: row for row in compute_ablations(ledger, [policy]).collect()}
    for rule in policy.rules:
        passing_without_rule = get_passing_rows(
            [other for other in policy.rules if other != rule]
        )
        assert ablations[rule.name].n_kept + ablations[rule.name].n_regained == len(
            passing_without_rule
        )
        assert ablations[rule.name].n_failing == len(rows) - len(
            get_passing_rows([rule])
        )
    assert ablations["too_few_words"].implied_bits == 1 << 10


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError):
        build_ledger(
            corpus(spark, []),
            [QualityRule(1, "a", "true"), QualityRule(1, "b", "true")],
        )
