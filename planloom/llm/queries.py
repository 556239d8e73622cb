"""Queries that run each operator on the full tables of a corpus directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.llm import bpe, mixing, pivot_search, quality_rules
from planloom.llm.corpus import in_fold, read_documents, read_embeddings, read_labels
from planloom.llm.jaccard import group_near_duplicates
from planloom.llm.quality_ranker import fit_quality_model, score_quality
from planloom.llm.repeats import remove_repeats
from planloom.llm.scratch import stored
from planloom.llm.token_counts import count_tokens
from planloom.llm.toxicity import fit_toxicity, score_toxicity
from planloom.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from planloom.operators.reuse import spread

# Held-out folds, excluded from each model's training data so they can be used for evaluation.
TOXICITY_HELD_OUT = in_fold(1, 3)
LANGUAGE_HELD_OUT = in_fold(2, 4)
QUALITY_HELD_OUT = in_fold(0, 5)

MIN_REPEAT_BYTES = 400
PASSAGE_WORDS = 51
SHINGLE_WORDS, SIMILAR_PERCENT = 4, 85
QUERY_EVERY, NEIGHBOURS = 50, 5
ENCODING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of significant passages."""
    docs = _read_repartitioned_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, "toxic").filter(f"NOT {TOXICITY_HELD_OUT}")
    return score_toxicity(docs, fit_toxicity(docs, labels)).selectExpr(
        "doc_id",
        f"{TOXICITY_HELD_OUT} AS held_out",
        "score",
        "predicted",
        "size(passages) AS n_passages",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in long duplicate substrings and a hash of the remainder.

    ``n_passage_words`` counts the words in repeated passages of over 50 words, whether or not they
    were removed.
    """
    docs = _read_repartitioned_documents(spark, data_dir)
    n_bytes = "coalesce(octet_length(text), 0L)"
    return remove_repeats(
        docs, MIN_REPEAT_BYTES, passage_words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        f"{n_bytes} AS n_bytes",
        f"{n_bytes} - length(kept_bytes) AS n_removed",
        "BIGINT(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "aggregate(passage_spans, 0L, (n, span) -> n + span.end - span.start) AS n_passage_words",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate group."""
    docs = _read_repartitioned_documents(spark, data_dir)
    groups = group_near_duplicates(docs, SHINGLE_WORDS, SIMILAR_PERCENT)
    return groups.select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every fiftieth vector."""
    vectors = pivot_search.quantise(read_embeddings(spark, data_dir))
    queries = vectors.filter(f"vec_id % {QUERY_EVERY} = 0")
    return pivot_search.top_k(pivot_search.build_index(vectors), queries, NEIGHBOURS)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count for rebalancing sources and languages."""
    docs = read_documents(spark, data_dir)
    model = mixing.fit_domain_model(docs.selectExpr("text", "lang AS domain"))
    top_domain = "array_max(transform(map_entries(posteriors), entry -> (entry.value, entry.key)))"
    return mixing.plan_mixture(docs, model).selectExpr(
        "doc_id",
        "source",
        f"{top_domain}.key AS domain",
        f"{top_domain}.value AS posterior",
        "n_tokens",
        "rate",
        "copies",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask and whether it passes the standard policy."""
    return quality_rules.apply_policy(_build_rule_ledger(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{quality_rules.BASE_POLICY.rejects} AS base_failed",
        "kept",
        "failed_bits",
        "policy",
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each policy and quality rule, how much of the corpus only that rule removes."""
    return quality_rules.compute_ablations(_build_rule_ledger(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    vocabulary = Vocabulary(resolve_tokenizer_path(ENCODING_VOCABULARY, tokenizer_dir))
    return bpe.round_trip(
        _read_repartitioned_documents(spark, data_dir), vocabulary
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    vocabulary = Vocabulary(resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir))
    return count_tokens(
        _read_repartitioned_documents(spark, data_dir), vocabulary
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0L) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it meets the model's cutoff."""
    docs = _read_repartitioned_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, "quality").filter(f"NOT {QUALITY_HELD_OUT}")
    return score_quality(docs, fit_quality_model(docs, labels)).selectExpr(
        "doc_id", f"{QUALITY_HELD_OUT} AS held_out", "score", "predicted", "strength"
    )


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_documents(spark, data_dir))


def _build_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return stored(quality_rules.build_ledger(docs))
