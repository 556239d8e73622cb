"""Exact BPE token counts, with merges vectorised across pre-tokens.

The uncached pre-tokens in a batch form one ragged array of symbols. In each pass, every sequence
applies its lowest-ranked merge to all occurrences of that pair. A sequence with no applicable merge
is dropped from the array, and its final length is its token count.

A sequence needs one pass per distinct merge. Pre-tokens are therefore first split at boundaries
that no merge in the vocabulary can cross, which keeps sequences short even in text without spaces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from planloom.llm.arrays import (
    WordCache,
    find_sorted,
    lengths_to_offsets,
    row_sums,
    is_run_start,
)
from planloom.llm.frames import with_arrow_columns
from planloom.llm.vocabulary import (
    UNICODE_TO_BYTE,
    SPECIAL_TOKEN_MARKER,
    Vocabulary,
    split_chunks,
)

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``. Does not shuffle.

    Null or empty text has zero tokens. No special tokens are added, but one that appears literally
    in the text counts as a single token.
    """
    return with_arrow_columns(docs, TokenCounter(vocabulary), "n_tokens BIGINT")


class TokenCounter:
    """Counts the tokens in each text of a batch."""

    def __init__(self, vocabulary: Vocabulary):
        self._pre_tokeniser = vocabulary.pre_tokeniser
        left, right, self._results = vocabulary.merges.T
        pairs = _pair_keys(left, right)
        self._pairs = np.sort(pairs)
        self._ranks = np.append(np.argsort(pairs), _NO_MERGE).astype(np.int32)
        # Lookup tables from code point to symbol ID, for non-final and final pre-token characters.
        self._inner, self._final = np.zeros(
            (2, ord(max(UNICODE_TO_BYTE)) + 1), np.int32
        )
        for char in UNICODE_TO_BYTE:
            self._inner[ord(char)] = vocabulary.ids[char]
            self._final[ord(char)] = vocabulary.ids[char + vocabulary.word_end]
        self._seams = _mergeable_boundary_keys(vocabulary)
        self._chunk_counts = WordCache(self._count_chunks)

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        chunks, offsets = split_chunks(texts)
        return {"n_tokens": row_sums(self._chunk_counts(chunks).to_numpy(), offsets)}

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        pre_tokens, offsets = self._pre_tokeniser(chunks)
        encoded = pre_tokens.dictionary_encode()
        distinct_pre_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
        is_regular = np.array(
            [pre_token[0] != SPECIAL_TOKEN_MARKER for pre_token in distinct_pre_tokens],
            bool,
        )
        counts = np.ones(len(distinct_pre_tokens), np.int64)
        counts[is_regular] = self._count_survivors(
            distinct_pre_tokens[is_regular].tolist()
        )
        return pa.array(row_sums(counts[encoded.indices.to_numpy()], offsets))

    def _count_survivors(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of symbols in each pre-token after all merges are applied."""
        offsets = lengths_to_offsets(
            np.array([len(pre_token) for pre_token in pre_tokens], np.int64)
        )
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        is_last = np.zeros(len(code_points), bool)
        is_last[offsets[1:] - 1] = True
        symbols = np.where(is_last, self._final[code_points], self._inner[code_points])
        is_last[:-1] |= (
            find_sorted(self._seams, _pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        sequence_offsets = lengths_to_offsets(is_last)[offsets]
        return row_sums(self._merge_in_step(symbols, is_last), sequence_offsets)

    def _merge_in_step(self, symbols: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Apply merges to all sequences, delimited by ``is_last``, and return their final lengths."""
        lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
        # ranks[i] is the merge rank of the pair starting at symbol i.
        ranks = np.empty(len(symbols), np.int32)
        changed = np.arange(len(symbols))

        counts = lengths.copy()
        active_ids = np.arange(len(lengths))
        while len(active_ids):
            ranks[changed] = _NO_MERGE
            changed = changed[~is_last[changed]]
            pairs = _pair_keys(symbols[changed], symbols[changed + 1])
            ranks[changed] = self._ranks[find_sorted(self._pairs, pairs)]

            min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1])
            counts[active_ids], active_ids = lengths, active_ids[min_ranks != _NO_MERGE]
            min_ranks = np.repeat(min_ranks, lengths)
            keep_mask = min_ranks != _NO_MERGE
            merged = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks))
            )
            symbols[merged], is_last[merged] = (
                self._results[ranks[merged]],
                is_last[merged + 1],
            )
            keep_mask[merged + 1] = False

            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
            merged = np.cumsum(keep_mask)[merged] - 1
            changed = np.concatenate([merged, merged[merged > 0] - 1])
        return counts


def _mergeable_boundary_keys(vocabulary: Vocabulary) -> np.ndarray:
    """Return the sorted keys of the character pairs that lie at the boundary of some merge."""
    first_symbol = list(range(vocabulary.size))
    last_symbol = list(range(vocabulary.size))
    for left, right, token in vocabulary.merges.tolist():
        first_symbol[token], last_symbol[token] = first_symbol[left], last_symbol[right]
    left_ids, right_ids, _ = vocabulary.merges.T
    return np.unique(
        _pair_keys(np.take(last_symbol, left_ids), np.take(first_symbol, right_ids))
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaa``, by keeping every other one from the left."""
    is_start = is_run_start(positions - np.arange(len(positions)))
    return positions[(positions - np.maximum.accumulate(positions * is_start)) % 2 == 0]
