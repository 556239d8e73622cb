"""Tests for BPE encoding, decoding and token counting against the ``tokenizers`` library."""

from __future__ import annotations

import json
import random
from pathlib import Path
from string import ascii_letters
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from planloom.llm.bpe import Decoder, Encoder, decode, encode, round_trip
from planloom.llm.token_counts import TokenCounter, count_tokens
from planloom.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

FRAGMENTS = [
    *"ab e'sl1é\u0301Σ.,!#=",
    *" \n\t\r\x0b\x1c\u0085\u00a0\u1680\u2003\u2028\u3000",
    *("the", "ing", "  ", "'ll", "日本", "の", "😀"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tools(request) -> SimpleNamespace:
    vocabulary = Vocabulary(resolve_tokenizer_path(request.param))
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return SimpleNamespace(
        vocabulary=vocabulary,
        encoder=Encoder(vocabulary),
        decoder=Decoder(vocabulary),
        counter=TokenCounter(vocabulary),
        ids=lambda text: reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids,
        text=lambda ids: reference_tokenizer.decode(ids, skip_special_tokens=False),
    )


def assert_matches_reference_tokenizer(tools, texts: list[str]) -> None:
    expected = list(map(tools.ids, texts))
    batch = pa.array(texts, pa.string())
    ids, offsets = tools.encoder(batch)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert tools.decoder(ids, offsets) == list(map(tools.text, expected))
    assert tools.counter(batch)["n_tokens"].tolist() == list(map(len, expected))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5)
)
def test_arbitrary_batches_match_reference_tokenizer(tools, texts):
    assert_matches_reference_tokenizer(tools, texts)


def test_repeated_characters_and_long_words_match_reference_tokenizer(tools):
    rng = random.Random(1)
    runs = [
        unit * n
        for unit in ("a", "ha", "-", "0", " ", "\n", "😀")
        for n in range(1, 70)
    ]
    assert_matches_reference_tokenizer(
        tools, [*runs, "=" * 50_000, "".join(rng.choices("etaoinsh", k=50_000))]
    )


def test_counts_for_long_texts_without_spaces_match_reference_tokenizer(tools):
    rng = random.Random(5)
    ideographs = list(map(chr, range(0x4E00, 0x5E00)))
    texts = [
        "".join(rng.choices(alphabet, k=100_000))
        for alphabet in (ascii_letters, ideographs)
    ]
    counts = tools.counter(pa.array(texts))["n_tokens"].tolist()
    assert counts == [len(tools.ids(text)) for text in texts]


def test_handles_edge_cases_and_conflicting_columns_without_shuffle(spark, tools):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_text(random.Random(2), 30_000),
    ]
    docs = with_conflicting_columns(corpus(spark, texts), "n_tokens", "decoded")
    vocabulary = tools.vocabulary
    expected = list(map(tools.ids, texts))
    result = count_tokens(decode(encode(docs, vocabulary), vocabulary), vocabulary)
    actual = [
        (row.token_ids, row.n_tokens, row.decoded, row["odd.name"])
        for row in by_id(result)
    ]
    assert actual == [(ids, len(ids), tools.text(ids), "odd.name") for ids in expected]
    assert "hashpartitioning" not in get_executed_plan(result)
    packed = [row.packed_ids for row in by_id(round_trip(docs, tools.vocabulary))]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == expected


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, tools):
    token_ids_df = spark.sql(
        "SELECT explode(array(array(64, NULL, -3, 99999, 127, 65), NULL)) token_ids"
    )
    decoded = [row.decoded for row in decode(token_ids_df, tools.vocabulary).collect()]
    assert decoded == [tools.text([64, 127, 65]), ""]


def test_invalid_utf8_bytes_are_read_as_replacement_characters(spark, tools):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    counts_df = count_tokens(docs, tools.vocabulary).select("n_tokens")
    assert counts_df.first().n_tokens == len(tools.ids("a\ufffdb"))


@pytest.mark.parametrize(
    ("part", "change"),
    [("model", {"dropout": 0.1}), ("pre_tokenizer", {"add_prefix_space": True})],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, part, change):
    spec = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    spec[part] |= change
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="unsupported"):
        Vocabulary(str(tmp_path / "other.json"))
