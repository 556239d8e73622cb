"""Tests for the full-table queries against reference SQL, held-out labels and empty tables."""

from __future__ import annotations

import hashlib
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from planloom.llm import queries, sql_forms
from planloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.samples import read_table, write_corpus
from tests.support import assert_same_rows, connect_duckdb, rows_of

PREDICTIONS_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.repeated_bytes, sql_forms.REPEATED_BYTES_SQL, id="repeated_bytes"
        ),
        pytest.param(
            queries.near_duplicates, sql_forms.NEAR_DUPLICATES_SQL, id="near_duplicates"
        ),
        pytest.param(
            queries.nearest_vectors, sql_forms.NEAREST_VECTORS_SQL, id="nearest_vectors"
        ),
        pytest.param(
            queries.rule_verdicts, sql_forms.RULE_VERDICTS_SQL, id="rule_verdicts"
        ),
    ],
)
def test_query_matches_reference_sql(spark, given_tables, query, sql):
    result = query(spark, given_tables)
    with connect_duckdb(given_tables) as connection:
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_repeated_passage_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    # Synthetic passages of 51 and 50 words, both well under 400 bytes.
    long_passage, short_passage = (
        " ".join(f"{prefix}{i}" for i in range(n)) for prefix, n in zip("ab", (51, 50))
    )
    texts = [
        f"one {long_passage} two",
        long_passage.replace(" ", "\n"),
        f"x {short_passage}",
        f"{short_passage} y",
        None,
    ]
    data_dir = write_corpus(tmp_path, list(enumerate(texts)))
    contents = [(text or "").encode() for text in texts]
    expected = [
        (
            doc_id,
            len(content),
            0,
            0,
            hashlib.sha256(content).hexdigest(),
            n_passage_words,
        )
        for doc_id, (content, n_passage_words) in enumerate(
            zip(contents, [51, 51, 0, 0, 0])
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, data_dir), expected)


def test_token_queries_match_reference_tokenizer(spark, given_tables):
    encoding_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.ENCODING_VOCABULARY)
    )
    counting_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    )
    expected_round_trips, expected_counts = [], []
    for doc_id, row in read_table(given_tables, "documents").items():
        ids = encoding_tokenizer.encode(row["text"]).ids
        n_tokens = len(counting_tokenizer.encode(row["text"]))
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            encoding_tokenizer.decode(ids, False).encode(),
        )
        expected_round_trips.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        expected_counts.append(
            (doc_id, len(row["text"].encode()), n_tokens, n_tokens > 1024)
        )
    assert_same_rows(queries.bpe_round_trip(spark, given_tables), expected_round_trips)
    assert_same_rows(queries.token_counts(spark, given_tables), expected_counts)
