"""Byte-level BPE vocabulary loading from ``tokenizer.json``, text chunking and pre-tokenisation.

The file's normaliser and pre-tokeniser are run by the ``tokenizers`` library, so that character
classes match the library's for every code point. Merging and decoding are done in this package.
"""

from __future__ import annotations

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from planloom.llm.arrays import to_binary_array, to_ragged_bytes

# Vocabularies map these bytes to the same code point, and the others to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
UNICODE_TO_BYTE = {chr(b): b for b in _PRINTABLE_BYTES} | {
    chr(0x100 + n): b for n, b in enumerate(_NON_PRINTABLE_BYTES)
}

# No byte maps to a space, so a pre-token of a space followed by an id encodes a special token.
SPECIAL_TOKEN_MARKER = " "

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

# Lookup tables indexed by byte: ASCII letters, and punctuation that often ends a word.
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,:;!?#$%&*"))

# Pre-tokeniser test input: each character class before each kind of whitespace and punctuation.
_WHITESPACE_SAMPLE = "".join(
    word + suffix
    for word in ("Ab", "12", "?!", "é's")
    for suffix in (" ", "\n", " \t ", ".\r\n", ",#")
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a ragged array of frequently repeated, independently tokenisable chunks.

    This is safe because no pre-token extends into following whitespace, or from a letter into
    punctuation.
    """
    data, offsets = to_ragged_bytes(texts)
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 4)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    # The previous character may be non-ASCII whitespace, which always has one of these lead bytes.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_boundary[1:-1] |= _IS_PUNCTUATION.take(data[1:]) & _IS_LETTER.take(data[:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


class Vocabulary:
    """Tokens and merges loaded from a tokenizer file. Only the driver reads the file.

    ``merges`` has one row of (left, right, result) ids per merge, ordered by rank. Files with
    unsupported options raise ``ValueError`` rather than silently producing different ids.
    """

    def __init__(self, path: str):
        text = Path(path).read_text(encoding="utf-8")
        config = json.loads(text)
        tokenizer = Tokenizer.from_str(text)
        model = config["model"]
        _require_supported(model["type"] == "BPE", "its model is not BPE")
        self.decoder: str | None = (config["decoder"] or {}).get("type")
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.pre_tokeniser = PreTokeniser(tokenizer, self.special_ids)
        self._check_options(config)

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self.merges = np.array(merges, np.int32).reshape(-1, 3)
        self.size: int = max([*self.ids.values(), *self.special_ids.values()]) + 1
        self.ranks = np.full(self.size, -1, np.int32)
        self.ranks[self.merges[:, 2]] = merge_ranks = np.arange(len(merges))
        left, right, result = self.ranks[self.merges].T
        in_order = (
            (result == merge_ranks) & (left < merge_ranks) & (right < merge_ranks)
        )
        _require_supported(
            in_order.all(), "a token is made twice, or used before it is made"
        )

    def _check_options(self, config: dict) -> None:
        _require_supported(
            self.decoder in (None, "ByteLevel"), f"its decoder is {self.decoder}"
        )
        for option in _UNSUPPORTED_MODEL_OPTIONS:
            _require_supported(not config["model"].get(option), f"it sets {option}")
        for token in config["added_tokens"]:
            is_literal = not any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
            is_literal &= not (token["normalized"] and config["normalizer"])
            is_literal &= len(split_chunks(pa.array([f" {token['content']}"]))[0]) == 1
            _require_supported(
                is_literal, f"{token['content']!r} is not matched as one literal word"
            )
        byte_tokens = {
            char + suffix for char in UNICODE_TO_BYTE for suffix in ("", self.word_end)
        }
        _require_supported(byte_tokens <= self.ids.keys(), "some bytes have no token")
        sample = pa.array([_WHITESPACE_SAMPLE])
        unchunked, chunked = (
            self.pre_tokeniser(texts)[0] for texts in (sample, split_chunks(sample)[0])
        )
        _require_supported(unchunked == chunked, "pre-tokens cross chunks")


class PreTokeniser:
    """Splits texts into a ragged array of special tokens and pre-tokens (one character per byte)."""

    def __init__(self, tokenizer: Tokenizer, special_ids: dict[str, int]):
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_ids = special_ids
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalise = str if self._normaliser is None else self._normaliser.normalize_str
        split = self._splitter.pre_tokenize_str
        pre_tokens, offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for segment in self._special.split(text):
                if segment in self._special_ids:
                    pre_tokens.append(
                        f"{SPECIAL_TOKEN_MARKER}{self._special_ids[segment]}"
                    )
                else:
                    pre_tokens += [
                        pre_token for pre_token, _ in split(normalise(segment))
                    ]
            offsets.append(len(pre_tokens))
        return pa.array(pre_tokens, pa.large_string()), np.array(offsets)


def _require_supported(condition: bool, reason: str) -> None:
    if not condition:
        raise ValueError(f"unsupported tokenizer file: {reason}")
