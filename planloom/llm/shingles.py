"""64-bit hashing of words and shingles (word n-grams)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from planloom.llm.arrays import is_run_start, splitmix64, split_words


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's word hashes in order, after lowercasing ASCII letters."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return np.split(hashes[encoded.indices.to_numpy()], offsets[1:])[:-1]


def distinct_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return sorted, distinct hashes of ``width``-word shingles. Shorter input is one shingle."""
    width = min(width, len(word_hashes))
    n_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:n_shingles]
    for shift in range(1, width):
        hashes = splitmix64(hashes) + word_hashes[shift : shift + n_shingles]
    hashes = np.sort(splitmix64(hashes))
    return hashes[is_run_start(hashes)]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's set of shingle hashes, which is empty if the text has no words."""
    return [distinct_shingles(word_hashes, width) for word_hashes in hash_words(texts)]
