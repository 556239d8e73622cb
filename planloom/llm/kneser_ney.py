"""Interpolated Kneser-Ney character models for multiple languages, stored in sorted hash arrays.

A model predicts each word's lowercase letters and its end-of-word marker from up to four preceding
characters. Contexts do not cross word boundaries, so a task scores each distinct word only once.

N-grams are counted in Spark over all training texts, without pruning. Every task keeps the weights
of the most frequent n-grams in memory. The rest stay in a table that is joined only with the words
that need them. The in-memory limit therefore affects performance, but not the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from planloom.functions.expressions import literal, aliased_columns
from planloom.llm.arrays import (
    WordCache,
    to_list_array,
    find_sorted,
    lengths_to_offsets,
    to_ragged,
    row_indices,
    row_sums,
    split_words,
)
from planloom.llm.frames import (
    limit_arrow_batch_size,
    with_arrow_columns,
    with_lookup_columns,
)
from planloom.llm.scratch import ScratchDir, stored
from planloom.operators.joins import skew_join
from planloom.operators.running import with_cumulative_offset

ORDER = 5
DISCOUNT = 0.75

# Unigrams back off to a uniform distribution over all Unicode code points.
_BASE_PROBABILITY = 1 / 0x110000

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_TEXT_KEY = "unhex(md5(coalesce(text, '')))"


@dataclass(frozen=True)
class NgramWeights:
    """Kneser-Ney weights, with one row per string (in ``keys`` order) and one column per language.

    ``own`` is the string's discounted n-gram probability, and ``backoff`` is the probability mass it
    leaves to shorter contexts. Both end with a row for unknown strings. The empty string's key is 0.
    """

    keys: np.ndarray
    own: np.ndarray
    backoff: np.ndarray

    @classmethod
    def empty(cls, n_languages: int) -> NgramWeights:
        """Create weights that treat every string as unknown."""
        own = np.zeros((1, n_languages), np.float32)
        return cls(np.zeros(0, np.uint64), own, np.ones_like(own))

    @property
    def n_languages(self) -> int:
        """The number of language models."""
        return self.own.shape[1]

    def adding(self, strings: pa.StructArray) -> NgramWeights:
        """Return a copy extended with ``strings`` (``key``, ``cells``), which may have duplicates."""
        hashes = strings.field("key").to_numpy().view(np.uint64)
        keys, rows = np.unique(hashes, return_inverse=True)
        cells, offsets = to_ragged(strings.field("cells"))
        cell_indices = rows[row_indices(offsets)], cells.field("number").to_numpy()
        own = np.zeros((len(keys), self.n_languages), np.float32)
        backoff = np.ones_like(own)
        own[cell_indices] = cells.field("own").to_numpy()
        backoff[cell_indices] = cells.field("backoff").to_numpy()
        insert_positions = self.keys.searchsorted(keys)
        return NgramWeights(
            np.insert(self.keys, insert_positions, keys),
            np.insert(self.own, insert_positions, own, axis=0),
            np.insert(self.backoff, insert_positions, backoff, axis=0),
        )

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row index of each hash, or -1 if it is unknown.

        A few n-grams make up most of a text, so hashes are deduplicated before the lookup.
        """
        encoded = pa.array(hashes).dictionary_encode()
        return find_sorted(self.keys, encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]


@dataclass(frozen=True)
class CharacterModels:
    """Each task's in-memory weights (``held``) and an optional table of the rest (``rare``)."""

    held: NgramWeights
    rare: DataFrame | None


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Count occurrences per ``lang`` of each ``gram``: a character with its longest context.

    ``n`` covers every ``text``, while ``n_rest`` excludes held-out texts, marked ``is_spare``.
    """
    count_aggs = aliased_columns(n="sum(n)", n_rest="sum(n_rest)")
    words = (
        limit_arrow_batch_size(texts)
        .mapInArrow(_count_words, "lang STRING, word STRING, n BIGINT, n_rest BIGINT")
        .filter("word <> ''")
        .groupBy("lang", expr("concat(' ', word, ' ') AS word"))
        .agg(*count_aggs)
    )
    prefixes = ", ".join(
        f"IF(length(word) >= {n}, left(word, {n}), NULL)" for n in range(2, ORDER)
    )
    ngrams_expr = (
        f"concat(array({prefixes}), regexp_extract_all(word, '(?=(.{{{ORDER}}}))', 1))"
    )
    ngrams = words.selectExpr("lang", "n", "n_rest", f"explode({ngrams_expr}) AS gram")
    return ngrams.filter("gram IS NOT NULL").groupBy("lang", "gram").agg(*count_aggs)


def fit_character_models(
    ngram_counts: DataFrame,
    language_sizes: Mapping[str, int],
    max_in_memory_cells: int,
    scratch: ScratchDir,
) -> tuple[CharacterModels, CharacterModels]:
    """Fit one set of models on all texts and another that excludes the held-out texts.

    The second is valid only for the lifetime of ``scratch``. ``language_sizes`` maps the languages,
    in order, to their total n-gram counts. Each task keeps at most ``max_in_memory_cells`` entries
    (strings times languages), ranked by relative frequency so that small languages get their share.
    """
    weights_df, metrics = scratch.store_with(
        _compute_weights(_compute_adjusted_counts(ngram_counts), language_sizes),
        n="count(*)",
    )
    limit = max(max_in_memory_cells // len(language_sizes), 1)
    rare_dfs = (None, None)
    if metrics["n"] > limit:
        # Every word needs the empty string, which sorts first in this ordering.
        ranked = with_cumulative_offset(
            weights_df, expr("struct(-frequency, length, key)")
        )
        ranked = scratch.store(ranked.select("key", "whole", "rest", "offset"))
        weights_df, overflow_df = ranked.filter(f"offset < {limit}"), ranked.filter(
            f"offset >= {limit}"
        )
        rare_whole, rare_rest = (
            overflow_df.selectExpr("key", f"{name} AS cells")
            for name in ("whole", "rest")
        )
        rare_dfs = stored(rare_whole), rare_rest

    def collect_weights(column: str) -> NgramWeights:
        table = weights_df.selectExpr(f"struct(key, {column} AS cells)").toArrow()
        return NgramWeights.empty(len(language_sizes)).adding(table[0].combine_chunks())

    return CharacterModels(collect_weights("whole"), rare_dfs[0]), CharacterModels(
        collect_weights("rest"), rare_dfs[1]
    )


def with_entropies(
    docs: DataFrame,
    models: CharacterModels,
    score_fn: Callable[[np.ndarray, np.ndarray], Mapping[str, Sequence]],
    schema: str,
) -> DataFrame:
    """Add the ``schema`` columns, computed by ``score_fn`` from each full ``text``'s cross-entropy.

    For each batch, ``score_fn`` receives the number of predicted characters per text (zero if it has
    no letters) and the bits per character in each language. The text itself is never shuffled.
    """

    def score_costs(costs: np.ndarray) -> Mapping[str, Sequence]:
        return score_fn(costs[:, 0], costs[:, 1:] / np.maximum(costs[:, :1], 1))

    if models.rare is None:
        word_costs = WordCache(partial(_compute_word_costs, models.held))

        def score_texts(texts: pa.Array) -> Mapping[str, Sequence]:
            words, offsets = split_words(texts)
            return score_costs(
                row_sums(_to_matrix(word_costs(words).field("costs")), offsets)
            )

        return with_arrow_columns(docs, score_texts, schema)

    def score_cost_lists(costs: pa.Array) -> Mapping[str, Sequence]:
        return score_costs(costs.flatten().to_numpy().reshape(len(costs), -1))

    with ScratchDir(docs.sparkSession) as scratch:
        costs = _compute_costs_by_join(docs, models.held, models.rare, scratch)
        scores = stored(
            with_arrow_columns(costs, score_cost_lists, schema, ["costs"]).drop("costs")
        )
    return with_lookup_columns(docs, _TEXT_KEY, scores)


def _compute_costs_by_join(
    docs: DataFrame,
    in_memory_weights: NgramWeights,
    rare_df: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Compute the ``costs`` of each distinct text, using a join only for words with rare n-grams."""
    word_costs = WordCache(partial(_compute_word_costs, in_memory_weights))

    def compute_partial_costs(texts: pa.Array) -> dict:
        words, offsets = split_words(texts)
        costs, is_unresolved = word_costs(words).flatten()
        is_unresolved = is_unresolved.to_numpy(zero_copy_only=False)
        return {
            "costs": list(
                row_sums(_to_matrix(costs) * ~is_unresolved[:, None], offsets)
            ),
            "words": to_list_array(
                _extract_letters(words.filter(is_unresolved)),
                lengths_to_offsets(is_unresolved)[offsets],
            ),
        }

    texts = docs.selectExpr(f"{_TEXT_KEY} AS text_key", "text")
    partial_costs = with_arrow_columns(
        texts, compute_partial_costs, "costs ARRAY<DOUBLE>, words ARRAY<STRING>"
    )
    partial_costs = scratch.store(
        partial_costs.drop("text").dropDuplicates(["text_key"])
    )
    occurrences = partial_costs.selectExpr("text_key", "explode(words) AS word")
    occurrences = occurrences.withColumn("word_key", expr("unhex(md5(word))"))
    words = scratch.store(occurrences.select("word_key", "word").distinct())
    rare_costs = skew_join(
        occurrences.drop("word"),
        _compute_rare_word_costs(words, in_memory_weights, rare_df),
        ["word_key"],
    )
    sum_exprs = ", ".join(
        f"sum(costs[{i}])" for i in range(1 + in_memory_weights.n_languages)
    )
    return (
        rare_costs.select("text_key", "costs")
        .union(partial_costs.select("text_key", "costs"))
        .groupBy("text_key")
        .agg(*aliased_columns(costs=f"array({sum_exprs})"))
    )


def _compute_rare_word_costs(
    words: DataFrame, in_memory_weights: NgramWeights, rare_df: DataFrame
) -> DataFrame:
    """Compute the ``costs`` of distinct words, joining in the weights that are not in memory."""

    def find_missing_keys(batch: pa.Array) -> dict:
        code_points, offsets, context_lengths = _encode_padded_words(batch)
        positions, keys = [], []
        for context_length, hashes in enumerate(_suffix_hashes(code_points)):
            positions.append(
                np.flatnonzero(
                    (context_lengths >= context_length)
                    & (in_memory_weights.rows_of(hashes) < 0)
                )
            )
            keys.append(hashes[positions[-1]].view(np.int64))
        order = np.argsort(positions := np.concatenate(positions))
        return {
            "keys": to_list_array(
                np.concatenate(keys)[order], positions[order].searchsorted(offsets)
            )
        }

    def compute_costs(batch: pa.Array, strings: pa.Array) -> dict:
        return {
            "costs": _compute_word_costs(
                in_memory_weights.adding(strings.flatten()), batch
            ).field("costs")
        }

    missing_keys = with_arrow_columns(
        words, find_missing_keys, "keys ARRAY<BIGINT>", ["word"]
    )
    missing_keys = missing_keys.selectExpr(
        "word_key", "explode(array_distinct(keys)) AS key"
    )
    fetched_weights = (
        skew_join(missing_keys, rare_df, ["key"])
        .groupBy("word_key")
        .agg(*aliased_columns(strings="collect_list(struct(key, cells))"))
    )
    words = words.join(fetched_weights, "word_key", "left")
    costs = with_arrow_columns(
        words, compute_costs, "costs ARRAY<DOUBLE>", ["word", "strings"]
    )
    return costs.select("word_key", "costs")


def _compute_word_costs(weights: NgramWeights, words: pa.Array) -> pa.StructArray:
    """Compute each word's ``costs``: its predicted character count, then its bits per language.

    ``is_open`` flags words with at least one n-gram missing from ``weights``.
    """
    encoded = _extract_letters(words).dictionary_encode()
    code_points, offsets, context_lengths = _encode_padded_words(encoded.dictionary)
    word_indices = row_indices(offsets)
    width = 1 + weights.n_languages
    costs = np.zeros((len(encoded.dictionary), width), np.float32)
    costs[:, 0] = np.maximum(np.diff(offsets) - 1, 0)
    is_unresolved = np.zeros(len(costs), bool)
    # Process in chunks to bound memory. Each chunk overlaps the previous one to preserve context.
    chunk_size = 2**18 // width
    for start in range(0, len(code_points), chunk_size):
        overlap = min(start, ORDER - 1)
        chunk = slice(start - overlap, start + chunk_size)
        rows = word_indices[start : start + chunk_size]
        bits, is_unknown = _compute_character_bits(
            weights, code_points[chunk], context_lengths[chunk]
        )
        word_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        costs[rows[word_starts], 1:] += np.add.reduceat(bits[overlap:], word_starts)
        is_unresolved[rows[is_unknown[overlap:]]] = True
    codes = encoded.indices.to_numpy()
    cost_lists = pa.FixedSizeListArray.from_arrays(costs[codes].ravel(), width)
    return pa.StructArray.from_arrays(
        [cost_lists, pa.array(is_unresolved[codes])], ["costs", "is_open"]
    )


def _compute_character_bits(
    weights: NgramWeights, code_points: np.ndarray, context_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's cost in bits per language, and whether it ends an unknown n-gram."""
    context_rows = weights.rows_of(np.zeros(1, np.uint64))
    probs = _BASE_PROBABILITY
    is_unknown = np.zeros(len(code_points), bool)
    for context_length, hashes in enumerate(_suffix_hashes(code_points)):
        ngram_rows = np.where(
            context_lengths >= context_length, weights.rows_of(hashes), -1
        )
        is_unknown |= (context_lengths >= context_length) & (ngram_rows < 0)
        probs = (
            weights.own.take(ngram_rows, axis=0)
            + weights.backoff.take(context_rows, axis=0) * probs
        )
        context_rows = np.roll(ngram_rows, 1)
    return (
        -np.log2(np.maximum(probs, 1e-37)) * (context_lengths > 0)[:, None],
        is_unknown,
    )


def _to_matrix(lists: pa.FixedSizeListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, lists.type.list_size)


def _extract_letters(words: pa.Array) -> pa.Array:
    """Lowercase each word, keeping only letters and the combining marks after its first letter."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"^\PL+|[^\pL\pM]+", "")


def _encode_padded_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode space-padded words as a ragged array, with each character's position in its word."""
    code_points, offsets = _to_code_points(
        [f" {word} " if word else "" for word in words.to_numpy(False)]
    )
    return (
        code_points,
        offsets,
        np.arange(len(code_points)) - np.repeat(offsets[:-1], np.diff(offsets)),
    )


def _to_code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return code_points.astype(np.uint64), lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64)
    )


def _suffix_hashes(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the rolling hash of the n-gram ending at each character."""
    hashes = np.zeros(len(code_points), np.uint64)
    for _ in range(ORDER):
        hashes = (np.roll(hashes, 1) + code_points) * _HASH_BASE
        yield hashes


def _hash_strings(strings: pa.Array) -> dict:
    code_points, offsets = _to_code_points(strings.to_pylist())
    hashes = np.zeros(len(strings), np.uint64)
    for length, ngram_hashes in enumerate(_suffix_hashes(code_points), 1):
        matches_length = np.diff(offsets) == length
        hashes[matches_length] = ngram_hashes[offsets[1:][matches_length] - 1]
    return {"key": hashes.view(np.int64)}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word per batch and language, both with and without the held-out texts."""
    for batch in batches:
        for lang in batch["lang"].unique():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            words, offsets = split_words(rows["text"])
            encoded = words.dictionary_encode()
            normalized = _extract_letters(encoded.dictionary).dictionary_encode()
            codes, vocab_size = normalized.indices.take(
                encoded.indices
            ).to_numpy(), len(normalized.dictionary)
            is_holdout = np.repeat(rows["is_spare"].to_numpy(False), np.diff(offsets))
            counts = (
                np.bincount(subset, minlength=vocab_size)
                for subset in (codes, codes[~is_holdout])
            )
            columns = [pa.repeat(lang, vocab_size), normalized.dictionary, *counts]
            yield pa.record_batch(columns, ["lang", "word", "n", "n_rest"])


def _compute_adjusted_counts(ngram_counts: DataFrame) -> DataFrame:
    """Compute Kneser-Ney counts ``n`` and raw counts, with (``is_whole``) and without held-out texts.

    Lower-order n-grams use continuation counts: the number of distinct characters preceding them.
    """
    unpivot_expr = "stack(2, true, n, false, n_rest) AS (is_whole, n_uses)"
    ngram_counts = ngram_counts.selectExpr("lang", "gram", unpivot_expr).filter(
        "n_uses > 0"
    )
    suffixes = "transform(sequence(2, length(gram)), size -> right(gram, size))"
    continuation_counts = (
        ngram_counts.selectExpr(
            "lang", f"explode({suffixes}) AS gram", "is_whole", "n_uses"
        )
        .groupBy("lang", "gram", "is_whole")
        .agg(*aliased_columns(n_uses="sum(n_uses)"))
        .groupBy("lang", expr("substring(gram, 2) AS gram"), "is_whole")
        .agg(*aliased_columns(n_uses="sum(n_uses)", n="count(*)"))
    )
    return ngram_counts.selectExpr("*", "n_uses AS n").union(continuation_counts)


def _compute_weights(counts: DataFrame, language_sizes: Mapping[str, int]) -> DataFrame:
    """Compute the ``key`` and per-language weights (``whole``, ``rest``) of each n-gram or context."""
    lang_index = f"INT(array_position(array({', '.join(map(literal, language_sizes))}), lang) - 1)"
    lang_size = f"array({', '.join(f'{n}D' for n in language_sizes.values())})[number]"
    # Window partitions stay small: however frequent a context is, it has at most one row per letter.
    context_window = "OVER (PARTITION BY context, number, is_whole)"
    ngram_fields = f"gram, (n - {DISCOUNT}D) / total, 1D"
    context_fields = f"context, 0D, {DISCOUNT}D * kinds / total"
    cell = "struct(number, FLOAT(own) AS own, FLOAT(backoff) AS backoff)"
    weights_df = (
        counts.selectExpr(
            "*", f"{lang_index} AS number", "left(gram, length(gram) - 1) AS context"
        )
        .selectExpr(
            "*",
            f"sum(n) {context_window} AS total",
            f"count(*) {context_window} AS kinds",
        )
        .selectExpr(
            "*", f"stack(2, {ngram_fields}, {context_fields}) AS (string, own, backoff)"
        )
        .groupBy("string", "number", "is_whole")
        .agg(
            *aliased_columns(
                own="max(own)", backoff="min(backoff)", n_uses="max(n_uses)"
            )
        )
        .groupBy("string")
        .agg(
            *aliased_columns(
                whole=f"collect_list({cell}) FILTER (WHERE is_whole)",
                rest=f"collect_list({cell}) FILTER (WHERE NOT is_whole)",
                frequency=f"max(n_uses / {lang_size})",
            )
        )
    )
    keyed_df = with_arrow_columns(weights_df, _hash_strings, "key BIGINT", ["string"])
    return keyed_df.selectExpr(
        "key", "whole", "rest", "frequency", "length(string) AS length"
    )
