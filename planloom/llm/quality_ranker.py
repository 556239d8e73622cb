"""A quality classifier trained on pairwise preferences and thresholded at a corpus quantile.

In the Bradley-Terry model, the probability that one document is preferred to another is the
sigmoid of the difference of their *strengths*. Strength is linear in a few dozen document-level
features, so fitting is logistic regression on feature differences. The features describe form
rather than topic, and apply to any language with space-delimited words.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from planloom.llm.arrays import to_ragged_bytes, is_run_start
from planloom.llm.corpus import hash_sample, sample_labelled_examples
from planloom.llm.frames import with_arrow_columns
from planloom.llm.logistic import fit_logistic, sigmoid
from planloom.llm.shingles import distinct_shingles, hash_words

MAX_EXAMPLES = 20_000
MAX_PAIRS = 100_000
THRESHOLD = 0.3

# L2 penalty on the weights of standardised features. It is set high because a single mislabelled
# document corrupts many pairs.
RIDGE_PENALTY = 30.0

# Corpus quantiles are estimated from a histogram of all strengths, with this many bins per unit.
BINS_PER_UNIT = 64
MAX_STRENGTH = 500

_BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.digits.encode(),
    string.punctuation.encode(),
    b" ",
    b"\n",
    bytes([*range(0x09), *range(0x0E, 0x20)]),
    *(
        group.encode()
        for group in (".", ",", "!", "?", ":;", "'\"", "-_", "()[]{}", "<>", "/\\")
    ),
    *(group.encode() for group in ("|", "#*$%&", "@", "+=^~`")),
]
_CLASS_OF_BYTE = np.array(
    [[b in group for group in _BYTE_CLASSES] for b in range(256)], float
)
_LENGTH_THRESHOLDS = np.array([1, 3, 10, 30, 100])
N_FEATURES = 2 * (len(_BYTE_CLASSES) + 5) + len(_LENGTH_THRESHOLDS) + 2


@dataclass(frozen=True)
class QualityModel:
    """Feature ``weights`` and the strength cutoff ``cut`` at the given corpus ``quantile``."""

    weights: np.ndarray
    cut: float
    quantile: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a model that ranks good (1) above bad (0) on at most ``max_examples`` labelled documents.

    The cutoff is the given ``quantile`` of the strengths of all ``docs``. By default it minimises
    the number of misclassified examples, with ties broken by the widest margin. If either class
    has no examples, all documents get the same strength and pass.
    """
    features, examples = _collect_features(
        sample_labelled_examples(docs, labels, max_examples)
    )
    is_positive = examples["label"].to_numpy() == 1
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    n_pairs = len(positives) * len(negatives)
    pair_indices = np.random.default_rng(0).choice(
        n_pairs, min(n_pairs, MAX_PAIRS), replace=False
    )
    positive_indices, negative_indices = np.divmod(pair_indices, max(len(negatives), 1))
    weights = _fit_weights(
        features, positives[positive_indices], negatives[negative_indices]
    )

    cutoffs, quantiles = _compute_corpus_quantiles(docs, weights)
    if quantile is None:
        strengths = _compute_strengths(features, weights)
        false_negatives, true_negatives = (
            np.sort(strengths[rows]).searchsorted(cutoffs)
            for rows in (positives, negatives)
        )
        min_error_indices = np.flatnonzero(
            false_negatives - true_negatives == (false_negatives - true_negatives).min()
        )
        max_margin_index = max(
            min_error_indices,
            key=lambda i: np.abs(strengths - cutoffs[i]).min(initial=np.inf),
        )
        quantile = quantiles[max_margin_index]
    return _build_model_at_quantile(weights, cutoffs, quantiles, quantile)


def fit_preference_model(
    docs: DataFrame, preferences: DataFrame, quantile: float, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Fit a model on at most ``max_pairs`` preference pairs of ``better_id`` and ``worse_id``.

    Pairs with a null or unknown id are ignored. Pairs are deduplicated and may contradict each
    other. See :func:`fit_quality_model` for the meaning of ``quantile``.
    """
    pairs_df = preferences.select("better_id", "worse_id").dropna()
    pairs_df = hash_sample(pairs_df.distinct(), "better_id, worse_id", max_pairs)
    ids_df = pairs_df.selectExpr("explode(array(better_id, worse_id)) AS doc_id")
    examples_df = docs.select("doc_id", "text").join(
        broadcast(ids_df), "doc_id", "left_semi"
    )
    features, examples = _collect_features(
        examples_df.groupBy("doc_id").agg(F.min("text").alias("text"))
    )
    row_by_id = {
        doc_id: row for row, doc_id in enumerate(examples["doc_id"].to_pylist())
    }
    valid_pairs = [
        (row_by_id[a], row_by_id[b])
        for a, b in pairs_df.collect()
        if a in row_by_id and b in row_by_id
    ]
    weights = _fit_weights(features, *np.array(valid_pairs, int).reshape(-1, 2).T)
    return _build_model_at_quantile(
        weights, *_compute_corpus_quantiles(docs, weights), quantile
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each document's full ``text`` without a shuffle. Null text is treated as empty.

    Adds ``strength``; a ``score`` from 0 to 1 that increases with strength and equals ``threshold``
    at the model's cutoff; and ``predicted``, which is 1 when ``score >= threshold``. Identical
    texts get identical results.
    """

    def score_batch(texts: pa.Array) -> dict:
        strengths = _compute_strengths(extract_text_features(texts), model.weights)
        scores = sigmoid(strengths - model.cut + math.log(threshold / (1 - threshold)))
        predicted = (scores >= threshold).astype(int)
        return {"strength": strengths, "score": scores, "predicted": predicted}

    return with_arrow_columns(
        docs, score_batch, "strength DOUBLE, score DOUBLE, predicted INT"
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return each text's byte class and repetition ratios, their square roots, and length features."""
    data, offsets = to_ragged_bytes(texts)
    features = np.zeros((len(texts), N_FEATURES))
    for row, (content, words) in enumerate(
        zip(np.split(data, offsets[1:-1]), hash_words(texts))
    ):
        class_ratios = (
            np.bincount(content, minlength=256) @ _CLASS_OF_BYTE / max(len(content), 1)
        )
        ratios = np.concatenate(
            [class_ratios, _repetition_features(content.tobytes(), words)]
        )
        log_lengths = math.log1p(len(words)), math.log1p(
            len(content) / max(len(words), 1)
        )
        shortness = _LENGTH_THRESHOLDS / (_LENGTH_THRESHOLDS + len(words))
        features[row] = np.concatenate(
            [ratios, np.sqrt(ratios), shortness, log_lengths]
        )
    return features


def _repetition_features(content: bytes, words: np.ndarray) -> list[float]:
    """Return repetition ratios for words, the most frequent word, adjacent words, trigrams and lines."""
    if not len(words):
        return [0.0] * 5
    word_counts = np.diff(
        np.flatnonzero(is_run_start(np.sort(words))), append=len(words)
    )
    lines = [line for line in content.split(b"\n") if line]
    return [
        1 - len(word_counts) / len(words),
        (word_counts.max() - 1) / len(words),
        np.count_nonzero(words[1:] == words[:-1]) / len(words),
        1 - len(distinct_shingles(words, 3)) / max(len(words) - 2, 1),
        1 - len(set(lines)) / len(lines),
    ]


def _compute_strengths(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip((features * weights).sum(axis=1), -MAX_STRENGTH, MAX_STRENGTH)


def _collect_features(examples: DataFrame) -> tuple[np.ndarray, pa.Table]:
    """Collect the features and non-text columns of a bounded sample, in deterministic hash order."""
    features_df = with_arrow_columns(
        examples,
        lambda texts: {"features": list(extract_text_features(texts))},
        "features ARRAY<DOUBLE>",
    )
    features_df = features_df.withColumn("pick", xxhash64(*examples.columns)).drop(
        "text"
    )
    table = features_df.toArrow().sort_by("pick")
    return (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES),
        table,
    )


def _fit_weights(
    features: np.ndarray, better_rows: np.ndarray, worse_rows: np.ndarray
) -> np.ndarray:
    """Fit Bradley-Terry weights from pairs of row indices into ``features``."""
    if not len(better_rows):
        return np.zeros(N_FEATURES)
    # Clamp the standard deviation so that a near-constant feature does not get a huge weight.
    scales = np.maximum(features.std(axis=0), 0.01)
    differences = (features[better_rows] - features[worse_rows]) / scales
    # Scale the penalty by pairs per document: pairs that share documents are not independent.
    penalty = RIDGE_PENALTY * max(len(better_rows) / len(features), 1)
    return fit_logistic(differences, np.ones(len(better_rows)), penalty) / scales


def _compute_corpus_quantiles(
    docs: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return cutoffs midway between non-empty strength bins, and the corpus fraction below each."""

    def assign_bins(texts: pa.Array) -> dict:
        strengths = _compute_strengths(extract_text_features(texts), weights)
        return {"bin": np.floor(strengths * BINS_PER_UNIT).astype(int)}

    histogram = (
        with_arrow_columns(docs.select("text"), assign_bins, "bin INT")
        .groupBy("bin")
        .count()
        .collect()
    )
    bins, counts = np.array(sorted(histogram) or [(0, 1)]).T
    cutoffs = (bins[:-1] + 1 + bins[1:]) / 2 / BINS_PER_UNIT
    min_cutoff = bins[0] / BINS_PER_UNIT - 1
    return np.append(min_cutoff, cutoffs), (np.cumsum(counts) - counts) / counts.sum()


def _build_model_at_quantile(
    weights: np.ndarray,
    cutoffs: np.ndarray,
    cutoff_quantiles: np.ndarray,
    quantile: float,
) -> QualityModel:
    """Build the model with the highest cutoff that rejects at most ``quantile`` of the corpus."""
    if not 0 <= quantile <= 1:
        raise ValueError("the quantile must be from 0 to 1")
    index = cutoff_quantiles.searchsorted(quantile, "right") - 1
    return QualityModel(weights, cutoffs[index], cutoff_quantiles[index])
