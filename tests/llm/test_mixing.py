"""Tests that data mixing meets expected token targets within the sampling rate bounds."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from planloom.llm import mixing
from planloom.llm.mixing import (
    MixtureConfig,
    apply_mixture,
    fit_domain_model,
    plan_mixture,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, create_df, rows_of

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 200, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    rows += [(None, "a"), ("b", None)]
    return fit_domain_model(create_df(spark, "text STRING, domain STRING", rows))


@pytest.fixture(scope="module")
def docs(spark):
    """Create documents in one or two languages each, skewed towards one language and source."""
    rng = random.Random(2)

    def generate_document() -> str:
        languages = rng.choices(list(SYLLABLES), [6, 3, 1], k=rng.randint(1, 2))
        return " ".join(
            generate_text(rng, rng.randint(10, 30), language) for language in languages
        )

    sources = rng.choices(["web", "books", "it's", None], [7, 1, 1, 1], k=1500)
    return create_df(
        spark,
        DOCS_SCHEMA,
        [
            (doc_id, generate_document(), source)
            for doc_id, source in enumerate(sources)
        ],
    )


def shares(rows, weight_col: str) -> dict:
    """Return the sampled tokens per domain and source as fractions of total corpus tokens."""
    token_shares = Counter()
    total_tokens = sum(row.n_tokens for row in rows)
    for row in rows:
        for name, fraction in {**row.posteriors, row.source: 1}.items():
            token_shares[name] += (
                row[weight_col] * row.n_tokens * fraction / total_tokens
            )
    return token_shares


def test_meets_domain_and_source_weights_jointly(docs, model):
    config = MixtureConfig(
        {"north": 2, "south": 1, "east": 1}, {"web": 3, "it's": 1}, budget=0.4
    )
    planned_df = plan_mixture(docs, model, config)
    rows = planned_df.collect()
    expected = {"north": 0.2, "south": 0.1, "east": 0.1}
    expected |= {"web": 0.3, "it's": 0.1, "books": 0, None: 0}
    assert shares(rows, "rate") == pytest.approx(expected, abs=0.002)
    assert shares(rows, "copies") == pytest.approx(expected, abs=0.03)
    assert any(0.1 < max(row.posteriors.values()) < 0.9 for row in rows)
    assert Counter(row.doc_id for row in apply_mixture(planned_df).collect()) == {
        row.doc_id: row.copies for row in rows if row.copies
    }
    assert "Python" not in get_executed_plan(planned_df)


def test_rates_equal_budget_without_flattening_regardless_of_partitioning(docs, model):
    config = MixtureConfig(flattening=1, budget=1.5)
    first, second = (
        by_id(plan_mixture(docs.repartition(n), model, config)) for n in (1, 5)
    )
    assert [row.rate for row in first] == pytest.approx([1.5] * 1500)
    assert [row.copies for row in first] == [row.copies for row in second]


def test_clamps_rates_when_target_is_infeasible(docs, model):
    rows = plan_mixture(
        docs, model, MixtureConfig({"east": 1}, flattening=1, max_rate=2)
    ).collect()
    assert all(0 <= row.rate <= 2 for row in rows)
    assert {row.rate for row in rows if row.posteriors["east"] > 0.99} == {2}


def test_meets_per_source_targets_with_high_source_cardinality(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 10)
    sizes = {f"site{n}": 1 + n % 9 for n in range(600)} | {"hot": 1500}
    docs = create_df(
        spark, DOCS_SCHEMA, [(None, "ka " * n, source) for source, n in sizes.items()]
    )
    model = fit_domain_model(docs.selectExpr("text", "'north' AS domain"))
    rows = plan_mixture(
        docs, model, MixtureConfig(flattening=0.5, budget=0.5)
    ).collect()
    tokens_per_weight = 0.5 * sum(sizes.values()) / sum(n**0.5 for n in sizes.values())
    expected = {source: tokens_per_weight * n**0.5 for source, n in sizes.items()}
    assert {row.source: row.rate * row.n_tokens for row in rows} == pytest.approx(
        expected, rel=0.01
    )


def test_handles_edge_cases_duplicate_rows_and_conflicting_columns(spark, model):
    long_text = generate_text(random.Random(3), 50_000, "south")
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS]
    rows += [(1, "ka ko", "a"), (1, "ka ko", "a"), (2, long_text, "b")]
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, rows), "rate", "word", "key", "row_key"
    )
    planned_df = plan_mixture(docs, model)
    actual = rows_of(planned_df, "n_tokens", "rate > 0", "key")
    assert actual == [(n, n > 0, "key") for n in (0, 0, 0, 1, 1, 2, 2, 3, 3, 5, 50_000)]
    assert all(
        sum(row.posteriors.values()) == pytest.approx(1) for row in planned_df.collect()
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixtureConfig({"north": -1})
