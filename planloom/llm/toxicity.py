"""Toxicity scoring by maximal-scoring segments, so that long texts do not dilute toxic passages.

Each word is scored by its log-odds of appearing in toxic versus clean text, smoothed with a
Dirichlet prior. A linear-time scan (Ruzzo and Tompa, 1999) finds all maximal-scoring segments. In
clean text of ``n`` words, the expected number of segments scoring at least ``S`` (the E-value) is
``K n exp(-S)`` (Karlin and Altschul, 1990 and 1993). These statistics determine which passages are
significant and combine segment scores into a document-level evidence score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from planloom.functions.expressions import aliased_columns
from planloom.llm.arrays import WordCache, row_indices, is_run_start, split_words
from planloom.llm.corpus import sample_labelled_examples
from planloom.llm.frames import TEXT, with_arrow_columns
from planloom.llm.logistic import fit_logistic, sigmoid
from planloom.llm.scratch import ScratchDir
from planloom.llm.shingles import shingle_sets

MAX_EXAMPLES = 20_000
MAX_TOKENS = 100_000
THRESHOLD = 0.7

# A token is either a whole word or a stem: a prefix of longer words, followed by this marker.
STEM_MARKER = "*"
STEM_LENGTHS = range(3, 9)

# Dirichlet prior pseudocount per token, split between the classes in proportion to their size.
PRIOR_COUNT = 1.0

# A token gets its own score if its log-odds reach this value and its counts are statistically
# significant. All other words are pooled into one token with a slightly negative score.
MIN_LOG_ODDS = 3.0

# A passage is significant if its E-value in clean text of the same length is below this threshold.
MAX_EXPECTED = 0.01

N_FOLDS = 5

_COUNT_COLUMNS = [f"n{fold}_{label}" for fold in range(N_FOLDS) for label in (0, 1)]
_PASSAGES_SCHEMA = (
    "ARRAY<STRUCT<start: INT, end: INT, log_odds: DOUBLE, expected: DOUBLE>>"
)


class Segment(NamedTuple):
    """Words ``first`` to ``last`` inclusive, with the cumulative score before and after them."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        """The sum of the word scores in the segment."""
        return self.after - self.before


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of the informative ``tokens``, and the ``neutral`` default for all other words."""

    tokens: pa.Array
    log_odds: np.ndarray
    neutral: float


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the Karlin-Altschul ``log K``, and a logistic map from evidence to probability."""

    lexicon: Lexicon
    log_k: float
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents that ``labels`` marks toxic (1) or clean (0).

    Most near-duplicates are dropped. Calibration uses out-of-fold scores: each example is scored
    with a lexicon fitted on the other folds. The lexicon is empty unless both classes are present.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        examples = scratch.store(
            _deduplicate_and_assign_folds(
                sample_labelled_examples(docs, labels, max_examples)
            )
        )
        tokens, counts, totals = _count_informative_tokens(examples, scratch)
        train_counts = (
            (counts.sum(1) - counts[:, fold], totals.sum(0) - totals[fold])
            for fold in range(N_FOLDS)
        )
        scanners = [
            _SegmentScanner(_lexicon(tokens, *split_counts))
            for split_counts in train_counts
        ]
        oof_rows = _scan_out_of_fold(examples, scanners)

    clean_scores = [score for row in oof_rows if not row.label for score in row.scores]
    median_score = np.median(clean_scores) if clean_scores else MIN_LOG_ODDS
    n_clean_words = sum(row.n_words for row in oof_rows if not row.label)
    log_k = math.log((len(clean_scores) / 2 + 1) / (n_clean_words + 1)) + median_score
    evidence = np.array(
        [_compute_evidence(row.scores, row.n_words, log_k) for row in oof_rows]
    )
    features = np.column_stack([np.ones(len(oof_rows)), np.sqrt(evidence)])
    intercept, slope = fit_logistic(
        features, np.array([row.label for row in oof_rows]), ridge=0.01
    )
    lexicon = _lexicon(tokens, counts.sum(1), totals.sum(0))
    return ToxicityModel(lexicon, log_k, intercept, max(slope, 0))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score the full ``text`` of each document for toxicity. Does not shuffle.

    Adds ``score`` (the probability that the text is toxic), ``predicted`` (1 if the score is at
    least ``threshold``) and all significant ``passages`` with their character offsets. Null or
    empty text gets no passages and the minimum score. A model fitted on no examples scores
    everything 0.5.
    """
    scanner = _SegmentScanner(model.lexicon)

    def score_batch(texts: pa.Array) -> dict:
        evidence, passages = [], []
        for text, (n_words, segments) in zip(texts, scanner(texts)):
            evidence.append(
                _compute_evidence(
                    [segment.score for segment in segments], n_words, model.log_k
                )
            )
            passages.append(
                _extract_significant_passages(text.as_py(), segments, model.log_k)
                if segments
                else []
            )
        scores = sigmoid(model.intercept + model.slope * np.sqrt(evidence))
        predicted = (scores >= threshold).astype(int)
        return {"score": scores, "predicted": predicted, "passages": passages}

    return with_arrow_columns(
        docs, score_batch, f"score DOUBLE, predicted INT, passages {_PASSAGES_SCHEMA}"
    )


def maximal_segments(positive_segments: Iterable[Segment]) -> list[Segment]:
    """Merge positive-scoring single-word segments into all maximal-scoring segments (Ruzzo-Tompa).

    Each segment on the stack links to the nearest earlier one with a lower starting cumulative
    score. Following these links keeps the scan linear.
    """
    stack: list[Segment] = []
    back_links: list[int] = []
    for segment in positive_segments:
        prev_index = len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index].before >= segment.before:
                prev_index = back_links[prev_index]
            if prev_index < 0 or stack[prev_index].after >= segment.after:
                break
            segment = segment._replace(
                first=stack[prev_index].first, before=stack[prev_index].before
            )
            merge_start = prev_index
            prev_index = back_links[prev_index]
            del stack[merge_start:], back_links[merge_start:]
        stack.append(segment)
        back_links.append(prev_index)
    return stack


class _SegmentScanner:
    """Yields the word count and maximal-scoring segments of each text in a batch."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._word_scores = WordCache(self._score_words)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        words, offsets = split_words(texts)
        for scores in np.split(self._word_scores(words).to_numpy(), offsets[1:])[:-1]:
            positions = np.flatnonzero(scores > 0)
            cumulative = np.cumsum(scores)[positions]
            positive_words = zip(
                positions.tolist(),
                (cumulative - scores[positions]).tolist(),
                cumulative.tolist(),
            )
            yield len(scores), maximal_segments(
                Segment(i, i, before, after) for i, before, after in positive_words
            )

    def _score_words(self, words: pa.Array) -> pa.Array:
        """Score each word by exact lexicon match, falling back to its longest matching stem."""
        words = _normalise_words(words)
        lengths = pc.utf8_length(words).to_numpy()
        best_indices = np.full(len(words), -1)
        for length in STEM_LENGTHS:
            indices = self._find(
                pc.utf8_replace_slice(words, length, 2**31, STEM_MARKER)
            )
            best_indices = np.where(
                (lengths > length) & (indices >= 0), indices, best_indices
            )
        indices = self._find(words)
        best_indices = np.where(indices >= 0, indices, best_indices)
        return pa.array(
            np.append(self._lexicon.log_odds, self._lexicon.neutral)[best_indices]
        )

    def _find(self, tokens: pa.Array) -> np.ndarray:
        return pc.index_in(tokens, self._lexicon.tokens).fill_null(-1).to_numpy()


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


def _prefix_stems(word: str) -> list[str]:
    return [
        word[:length] + STEM_MARKER for length in STEM_LENGTHS if length < len(word)
    ]


def _compute_evidence(scores: Sequence[float], n_words: int, log_k: float) -> float:
    """Return the negative log-probability that the top segments of a clean text sum this high."""
    normalised_scores = sorted(
        (score - log_k - math.log(n_words) for score in scores), reverse=True
    )
    top_n_evidence = (
        total - (n - 1) * math.log(max(total, n)) + math.lgamma(n + 1) + math.lgamma(n)
        for n, total in enumerate(accumulate(s for s in normalised_scores if s > 0), 1)
    )
    return max(top_n_evidence, default=0.0)


def _extract_significant_passages(
    text: str, segments: Sequence[Segment], log_k: float
) -> list[tuple]:
    spans = [word.span() for word in re.finditer(r"\S+", text, re.ASCII)]
    return [
        (spans[segment.first][0], spans[segment.last][1], segment.score, e_value)
        for segment in segments
        if (e_value := len(spans) * math.exp(min(log_k - segment.score, 0)))
        < MAX_EXPECTED
    ]


def _deduplicate_and_assign_folds(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates and assign the remaining examples to cross-validation folds.

    Words shared by near-duplicates would otherwise appear informative. Near-duplicates usually
    have the same minimum or maximum shingle hash, so both are used as deduplication keys.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        hash_sets = [
            s.view(np.int64) if len(s) else [0] for s in shingle_sets(texts, 5)
        ]
        return {
            "least": [s[0] for s in hash_sets],
            "greatest": [s[-1] for s in hash_sets],
        }

    df = with_arrow_columns(
        examples, compute_fingerprints, "least BIGINT, greatest BIGINT"
    )
    for fingerprint_col in ("least", "greatest"):
        row_number_expr = f"row_number() OVER (PARTITION BY {fingerprint_col}, label ORDER BY xxhash64(text))"
        df = df.withColumn("copy_no", expr(row_number_expr)).filter("copy_no = 1")
    return df.selectExpr(
        f"{TEXT} AS text", "INT(label)", f"INT(pmod(least, {N_FOLDS})) AS fold"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each word in a batch, by fold and label."""
    for batch in batches:
        words, offsets = split_words(batch["text"])
        encoded = words.dictionary_encode()
        normalised = _normalise_words(encoded.dictionary).dictionary_encode()
        word_ids = normalised.indices.to_numpy()[encoded.indices.to_numpy()].astype(
            np.int64
        )
        word_row_keys = np.sort(word_ids * len(batch) + row_indices(offsets))
        word_ids, row_ids = np.divmod(
            word_row_keys[is_run_start(word_row_keys)], len(batch)
        )
        counts = np.zeros((N_FOLDS, 2, len(normalised.dictionary)), np.int32)
        folds, labels = (batch[name].to_numpy()[row_ids] for name in ("fold", "label"))
        np.add.at(counts, (folds, labels, word_ids), 1)
        columns = counts.reshape(2 * N_FOLDS, len(normalised.dictionary))
        yield pa.record_batch(
            [normalised.dictionary, *columns], ["word", *_COUNT_COLUMNS]
        )


def _count_informative_tokens(
    examples: DataFrame, scratch: ScratchDir
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return tokens overrepresented in toxic text, their counts by fold and label, and totals."""
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS}
    schema = ", ".join(["word STRING", *(f"{name} INT" for name in _COUNT_COLUMNS)])
    word_counts = (
        examples.mapInArrow(_count_words, schema)
        .groupBy("word")
        .agg(*aliased_columns(**sum_exprs))
    )
    word_counts, totals = scratch.store_with(word_counts, **sum_exprs)
    totals = np.array([totals[name] for name in _COUNT_COLUMNS]).reshape(N_FOLDS, 2)

    stem_template = "IF(length(word) > {0}, left(word, {0}) || '{1}', NULL)"
    stem_exprs = (stem_template.format(length, STEM_MARKER) for length in STEM_LENGTHS)
    clean_expr, toxic_expr = (" + ".join(_COUNT_COLUMNS[label::2]) for label in (0, 1))
    n_clean, n_toxic = totals.sum(0)
    table = (
        word_counts.selectExpr(
            f"explode(array(word, {', '.join(stem_exprs)})) AS token", *_COUNT_COLUMNS
        )
        .filter("token <> ''")
        .groupBy("token")
        .agg(*aliased_columns(**sum_exprs))
        .filter(
            f"{toxic_expr} > 2 AND ({toxic_expr}) * {n_clean}D > 4 * ({clean_expr}) * {n_toxic}D"
        )
        .orderBy(expr(toxic_expr).desc(), "token")
        .limit(MAX_TOKENS)
        .toArrow()
    )
    counts = np.column_stack([table[name].to_numpy() for name in _COUNT_COLUMNS])
    return table["token"].combine_chunks(), counts.reshape(-1, N_FOLDS, 2), totals


def _lexicon(tokens: pa.Array, counts: np.ndarray, totals: np.ndarray) -> Lexicon:
    """Build a log-odds lexicon from per-token clean and toxic counts and the class totals.

    A stem applies only to words that no longer token matches, so it is scored on its residual
    counts. Each longer token still adds one toxic pseudocount to the stem, as evidence that other
    forms of the word may also be toxic.
    """
    totals = np.maximum(totals, 1)
    class_priors = totals / totals.sum()
    expected_counts = np.maximum(counts.sum(1, keepdims=True), 1) * class_priors
    log_likelihood_ratio = (
        counts * np.log(np.maximum(counts, 1) / expected_counts)
    ).sum(1)
    is_significant = log_likelihood_ratio >= math.log(totals.sum())
    significant_counts = dict(
        zip(tokens.filter(is_significant).to_pylist(), counts[is_significant])
    )

    log_odds, pooled_counts = {}, totals.copy()
    assigned_counts = defaultdict(lambda: np.zeros(2, int))
    n_forms = Counter()
    for token in sorted(
        significant_counts, key=lambda token: -len(token.removesuffix(STEM_MARKER))
    ):
        residual_counts = significant_counts[token] - assigned_counts[token]
        p_clean, p_toxic = (
            residual_counts + [0, n_forms[token]] + PRIOR_COUNT * class_priors
        ) / totals
        if math.log(p_toxic / p_clean) >= MIN_LOG_ODDS:
            log_odds[token] = math.log(p_toxic / p_clean)
            pooled_counts -= residual_counts
            for stem in _prefix_stems(token.removesuffix(STEM_MARKER)):
                assigned_counts[stem] += residual_counts
                n_forms[stem] += 1
    p_clean, p_toxic = np.maximum(pooled_counts, 1) / totals
    neutral = min(math.log(p_toxic / p_clean), -1e-3)
    return Lexicon(
        pa.array(list(log_odds), pa.string()), np.array([*log_odds.values()]), neutral
    )


def _scan_out_of_fold(examples: DataFrame, scanners: Sequence[_SegmentScanner]) -> list:
    """Collect each example's ``label``, ``n_words`` and out-of-fold segment ``scores``."""

    def scan_batch(texts: pa.Array, folds: pa.Array) -> dict:
        n_words = [0] * len(texts)
        scores = [[]] * len(texts)
        for fold, scanner in enumerate(scanners):
            row_ids = np.flatnonzero(folds.to_numpy() == fold)
            for row_id, (n_words[row_id], segments) in zip(
                row_ids, scanner(texts.take(row_ids))
            ):
                scores[row_id] = [segment.score for segment in segments]
        return {"n_words": n_words, "scores": scores}

    schema = "n_words BIGINT, scores ARRAY<DOUBLE>"
    scored_examples = with_arrow_columns(examples, scan_batch, schema, ["text", "fold"])
    return sorted(scored_examples.select("label", "n_words", "scores").collect())
