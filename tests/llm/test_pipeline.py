"""End-to-end pipeline tests on a synthetic corpus with known cases and made-up toxic words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from planloom.llm.corpus import read_documents
from planloom.llm.queries import ENCODING_VOCABULARY
from planloom.llm.scratch import ScratchDir, stored
from planloom.llm.vocabulary import resolve_tokenizer_path
from planloom.sources.files import Folder
from tests.llm.samples import (
    generate_text,
    with_conflicting_columns,
    insert_words,
    write_corpus,
)
from tests.support import rows_of

RNG = random.Random(1)
PASSAGE = generate_text(RNG, 51)
ORIGINAL = generate_text(RNG, 300)
CLEAN_TEXTS = {
    n: generate_text(RNG, 80, "north" if n % 5 else "south") for n in range(300)
} | {300: ORIGINAL}
TOXIC_TEXTS = {
    n: insert_words(RNG, generate_text(RNG, 80), ["blorp", "snarg", "blorp"])
    for n in range(400, 440)
}
DUPLICATE_TEXTS = {500: ORIGINAL, 501: insert_words(RNG, ORIGINAL, ["edit", "edit"])}
SHARED_PASSAGE_TEXTS = {
    600: f"{generate_text(RNG, 60)} «{PASSAGE}»",
    601: f"[{PASSAGE}] {generate_text(RNG, 60)}",
    602: PASSAGE,
}
EMPTY_TEXTS = {700: None, 701: ""}
ALL_TEXTS = (
    CLEAN_TEXTS | TOXIC_TEXTS | DUPLICATE_TEXTS | SHARED_PASSAGE_TEXTS | EMPTY_TEXTS
)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, dict]:
    """Return each stage's output rows keyed by ``doc_id``, using input with conflicting column names."""
    documents = [
        (
            doc_id,
            text,
            "north" if doc_id % 5 else "south",
            "web" if doc_id % 4 else None,
            len(text or "") or None,
        )
        for doc_id, text in ALL_TEXTS.items()
    ]
    label_rows = [
        (doc_id, None, int(doc_id in TOXIC_TEXTS)) for doc_id in ALL_TEXTS if doc_id % 2
    ]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), documents, label_rows)
    docs = with_conflicting_columns(
        read_documents(spark, data_dir), "score", "kept_text", "copies", "row_key"
    )
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        assert set(rows_of(docs, "score", "copies")) == {("score", "copies")}
        docs = stored(stage(spark, docs, data_dir))
        stage_outputs[name] = {row.doc_id: row for row in docs.collect()}
    return stage_outputs


def test_drops_labelled_and_unlabelled_toxic_documents(outputs):
    assert outputs["toxicity"].keys() == ALL_TEXTS.keys() - TOXIC_TEXTS.keys()


def test_keeps_one_document_per_duplicate_cluster(outputs):
    assert (
        outputs["jaccard_join"].keys()
        == outputs["toxicity"].keys() - DUPLICATE_TEXTS.keys()
    )


def test_removes_repeated_passage_and_leaves_other_texts_unchanged(outputs):
    before = outputs["jaccard_join"]
    after = outputs["suffix_array_dedup"]
    assert after.keys() == before.keys() - {602}
    assert all(after[doc_id] == before[doc_id] for doc_id in CLEAN_TEXTS | EMPTY_TEXTS)
    for doc_id in (600, 601):
        assert after[doc_id].text == ALL_TEXTS[doc_id].replace(PASSAGE, "")
        assert after[doc_id].n_chars == len(after[doc_id].text)


def test_mixing_upweights_minority_language_and_source(outputs):
    before = outputs["suffix_array_dedup"]
    after = outputs["mixing"]
    assert after.items() <= before.items() and 0.55 < len(after) / len(before) < 0.8
    for is_minority in (
        lambda row: row.lang == "south",
        lambda row: row.source is None,
    ):
        share_before, share_after = (
            np.mean(list(map(is_minority, rows.values()))) for rows in (before, after)
        )
        assert share_after > 1.1 * share_before


def test_encodes_all_sampled_documents(outputs):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(ENCODING_VOCABULARY)
    )
    encoded = outputs["bpe_encoding"]
    actual = {
        doc_id: np.frombuffer(row.packed_ids, "<u4").tolist()
        for doc_id, row in encoded.items()
    }
    assert actual == {
        doc_id: reference_tokenizer.encode(row.text).ids
        for doc_id, row in outputs["mixing"].items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows_of(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []


def test_cleans_up_intermediate_tables_and_keeps_results(spark):
    with ScratchDir(spark) as scratch:
        intermediate = scratch.store(spark.range(3))
        result = stored(intermediate)
    assert not any(
        Folder(spark, file).exists(".") for file in intermediate.inputFiles()
    )
    assert rows_of(result) == [(0,), (1,), (2,)]
