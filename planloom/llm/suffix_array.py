"""Suffix array construction for one corpus shard, using DC3 (difference cover modulo 3).

Implements Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction"
(2006), with every step vectorised in NumPy.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from planloom.llm.arrays import is_run_start

# Three symbols or ranks are packed into one 63-bit sort key, which limits the shard length.
_KEY_BITS = 21
MAX_SYMBOLS = 2**_KEY_BITS - 1

# Adjacent prefixes are compared in batches of this many bytes.
_COMPARE_BATCH_BYTES = 2**20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be 1 to ``MAX_SYMBOLS``."""
    n = len(symbols)
    if n > MAX_SYMBOLS:
        raise ValueError(f"a shard may hold at most {MAX_SYMBOLS} symbols")
    if n < 3:
        return np.array(
            sorted(range(n), key=lambda start: symbols[start:].tolist()), np.int64
        )
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    return _merge_nonsample_suffixes(padded, _sort_sample_suffixes(padded, n), n)


def find_repeated_starts(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the ``is_start`` positions that share a ``length``-byte prefix with another.

    Suffixes with equal prefixes are contiguous in the suffix array, so only adjacent entries need
    to be compared.
    """
    order = build_suffix_array(data.astype(np.int64) + 1)
    order = order[is_start[order]]
    prefixes = sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    batch_size = _COMPARE_BATCH_BYTES // length + 1
    for batch_start in range(0, len(order), batch_size):
        starts = order[batch_start : batch_start + batch_size + 1]
        batch_prefixes = prefixes[starts]
        matches_next = (batch_prefixes[1:] == batch_prefixes[:-1]).all(axis=1)
        is_repeated[starts[1:][matches_next]] = is_repeated[
            starts[:-1][matches_next]
        ] = True
    return is_repeated


def _sort_sample_suffixes(padded: np.ndarray, n: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 mod 3 by their first triple, recursing on ties."""
    # Where needed, an empty sentinel suffix ends the first half so comparisons stay within it.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = _pack_sort_key(padded[sample], padded[sample + 1], padded[sample + 2])
    order = np.argsort(triples)
    is_new_triple = is_run_start(triples[order])
    if not is_new_triple.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_new_triple)
        order = build_suffix_array(triple_ranks)
    return sample[order[1:] if n % 3 == 1 else order]


def _merge_nonsample_suffixes(
    padded: np.ndarray, sample: np.ndarray, n: int
) -> np.ndarray:
    """Sort the suffixes at positions 0 mod 3 and merge them into the sorted sample.

    Advancing a non-sample and a sample suffix by one or two symbols puts both at sample positions,
    so their sample ranks break any tie.
    """
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    pair_keys = _pack_sort_key(padded[:-1], rank[1:])
    triple_keys = _pack_sort_key(padded[:-2], padded[1:-1], rank[2:])

    nonsample = 3 * np.argsort(pair_keys[:n:3])
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(nonsample))
    positions += np.searchsorted(
        pair_keys[sample.compress(is_mod1)], pair_keys[nonsample]
    )
    positions += np.searchsorted(
        triple_keys[sample.compress(~is_mod1)], triple_keys[nonsample]
    )
    merged = np.full(n, -1)
    merged[positions] = nonsample
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def _pack_sort_key(key: np.ndarray, *components: np.ndarray) -> np.ndarray:
    for component in components:
        key = key << _KEY_BITS | component
    return key
