"""Backtracking BPE encoder and offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's concatenated text yields the same two tokens. Instead of replaying merges, the
encoder therefore picks the longest token compatible with the previous one and backtracks at dead
ends. Dead ends are never revisited, so it runs in linear time even on a million-character word.

None of these operators shuffle. Each task receives lookup tables proportional to the vocabulary.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from planloom.llm.arrays import (
    WordCache,
    to_binary_array,
    to_list_array,
    to_ragged_bytes,
    to_ragged,
)
from planloom.llm.frames import with_arrow_columns
from planloom.llm.vocabulary import (
    UNICODE_TO_BYTE,
    SPECIAL_TOKEN_MARKER,
    Vocabulary,
    split_chunks,
)

# The pair compatibility cache is populated lazily and cleared when it reaches this size.
MAX_CACHED_PAIRS = 2**19

# Word-final characters are distinct symbols, shifted this far from the byte-level alphabet.
_WORD_END_SHIFT = 0x200


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into ``token_ids`` without extra tokens, truncation or padding.

    Null or empty text yields no ids. Special tokens that appear in the text map to their ids.
    """
    encoder = Encoder(vocabulary)
    return with_arrow_columns(
        docs,
        lambda texts: {"token_ids": to_list_array(*encoder(texts))},
        "token_ids ARRAY<INT>",
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    Null lists count as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decoder = Decoder(vocabulary)

    def decode_batch(id_lists: pa.Array) -> dict:
        ids, offsets = to_ragged(id_lists)
        return {"decoded": decoder(ids.fill_null(-1).to_numpy(), offsets)}

    return with_arrow_columns(df, decode_batch, "decoded STRING", ["token_ids"])


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, adding ``n_tokens`` and ``decoded``.

    ``packed_ids`` holds the ids as little-endian 32-bit integers, the format that trainers read.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def round_trip_batch(texts: pa.Array) -> dict:
        ids, offsets = encoder(texts)
        return {
            "n_tokens": np.diff(offsets),
            "packed_ids": to_binary_array(
                ids.astype("<u4").view(np.uint8), 4 * offsets
            ),
            "decoded": decoder(ids, offsets),
        }

    return with_arrow_columns(
        docs, round_trip_batch, "n_tokens BIGINT, packed_ids BINARY, decoded STRING"
    )


class Encoder:
    """Encodes a batch of texts as a ragged array of token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._pre_tokeniser = vocabulary.pre_tokeniser
        self._size = vocabulary.size
        self._shift = _WORD_END_SHIFT if vocabulary.word_end else 0
        self._ranks = vocabulary.ranks.tolist()
        self._lefts, self._rights, _ = vocabulary.merges.T.tolist()
        pair_keys = (
            left * self._size + right for left, right in zip(self._lefts, self._rights)
        )
        self._pair_ranks = {pair_key: rank for rank, pair_key in enumerate(pair_keys)}
        self._compatible: dict[int, bool] = {}
        self._chunk_ids = WordCache(self._encode_chunks)
        self._piece_ids = WordCache(self._encode_pieces)

        # Match in reverse so that the automaton reports the tokens that *start* at each position.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._lengths, self._shorter = [0] * self._size, [-1] * self._size
        token_to_id = self._reachable_tokens(vocabulary)
        for token, token_id in token_to_id.items():
            self._automaton.add_word(token[::-1], token_id)
            self._lengths[token_id] = len(token)
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._shorter[token_id] = next(
                (token_to_id[p] for p in prefixes if p in token_to_id), -1
            )
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks, chunk_offsets = split_chunks(texts)
        ids, offsets = to_ragged(self._chunk_ids(chunks))
        return ids.to_numpy(), offsets[chunk_offsets]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        pieces, piece_offsets = self._pre_tokeniser(chunks)
        ids, offsets = to_ragged(self._piece_ids(pieces))
        return to_list_array(ids, offsets[piece_offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for piece in pieces.to_numpy(zero_copy_only=False):
            ids += (
                [int(piece)]
                if piece[0] == SPECIAL_TOKEN_MARKER
                else self._encode_word(piece)
            )
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def _encode_word(self, word: str) -> list[int]:
        reversed_word = chr(ord(word[-1]) + self._shift) + word[-2::-1]
        # Positions count the remaining characters. At each one, the longest match is reported first.
        longest_match = [-1]
        for end, token in self._automaton.iter(reversed_word):
            if end + 1 == len(longest_match):
                longest_match.append(token)

        lengths = self._lengths
        next_prefix = self._shorter
        are_compatible = self._are_compatible
        tokens: list[int] = []
        dead_ends = set()
        pos, token = len(word), longest_match[-1]
        while pos:
            if token < 0:
                dead_ends.add(pos)
                pos += lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
            elif (
                pos - lengths[token] in dead_ends
                or tokens
                and not are_compatible(tokens[-1], token)
            ):
                token = next_prefix[token]
            else:
                tokens.append(token)
                pos -= lengths[token]
                token = longest_match[pos]
        return tokens

    def _are_compatible(self, left: int, right: int) -> bool:
        pair_key = left * self._size + right
        is_compatible = self._compatible.get(pair_key)
        if is_compatible is None:
            if len(self._compatible) >= MAX_CACHED_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[pair_key] = self._stay_apart(
                left, right, self._size
            )
        return is_compatible

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoes the tokens' own merges in reverse order to visit every pair formed at the boundary.
        """
        ranks = self._ranks
        while self._pair_ranks.get(left * self._size + right, rank_limit) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self._rights[ranks[left]]
            elif ranks[right] >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie here.
                rank_limit = ranks[right] + 1
                right = self._lefts[ranks[right]]
            else:
                return True
        return False

    def _reachable_tokens(self, vocabulary: Vocabulary) -> dict[str, int]:
        """Return a string-to-id mapping of the tokens that BPE merging can produce."""
        id_to_token = {}
        for char in UNICODE_TO_BYTE:
            id_to_token[vocabulary.ids[char]] = char
            id_to_token[vocabulary.ids[char + vocabulary.word_end]] = chr(
                ord(char) + self._shift
            )
        for rank, (left, right, token_id) in enumerate(vocabulary.merges.tolist()):
            if (
                left in id_to_token
                and right in id_to_token
                and self._stay_apart(left, right, rank)
            ):
                id_to_token[token_id] = id_to_token[left] + id_to_token[right]
        return {token: token_id for token_id, token in id_to_token.items()}


class Decoder:
    """Decodes a ragged array of ids into texts by gathering from a single buffer of token bytes.

    If the vocabulary has no decoder, the raw token strings are joined with spaces.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._separator = b"" if vocabulary.decoder else b" "
        # All unknown ids map to an extra, empty entry at the end.
        entries = [b""] * (vocabulary.size + 1)
        for token, token_id in (vocabulary.ids | vocabulary.special_ids).items():
            is_byte_level = vocabulary.decoder and set(token) <= UNICODE_TO_BYTE.keys()
            token_bytes = (
                bytes(map(UNICODE_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )
            entries[token_id] = token_bytes + self._separator
        self._buffer, self._offsets = to_ragged_bytes(pa.array(entries))

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        table = to_binary_array(self._buffer, self._offsets)
        unknown_id = len(table) - 1
        data, byte_offsets = to_ragged_bytes(
            table.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
        )
        texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return [
            text.removesuffix(self._separator).decode(errors="replace")
            for text in texts
        ]
