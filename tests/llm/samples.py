"""Test corpus helpers. All texts, including toxic and low-quality samples, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

SYLLABLES = {
    "north": ["ka", "ko", "tuk", "ski", "vot", "ryk"],
    "south": ["la", "mé", "no", "ía", "lu", "mi"],
    "east": ["ша", "жи", "ды", "ло", "не", "ру"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12345 67 !!",
    "no\u00a0break \u2003em\u3000wide\u0085next \x1c\x00",
    "ΣΊΣΥΦΟΣ İstanbul e\u0301 日本語のテキスト 😀👩\u200d👩\u200d👧",
    "a" * 3000,
]


def words(rng: random.Random, n_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    return " ".join(words(rng, n_words, language))


def insert_words(rng: random.Random, text: str, new_words: Iterable[str]) -> str:
    """Return the text with ``new_words`` inserted at random positions."""
    parts = text.split(" ")
    for word in new_words:
        parts.insert(rng.randint(0, len(parts)), word)
    return " ".join(parts)


def corpus(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """Create a two-partition documents DataFrame. IDs start at 0 unless ``ids`` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return create_df(spark, "doc_id BIGINT, text STRING", rows).repartition(2)


def labels(spark: SparkSession, values: Sequence[int | None]) -> DataFrame:
    return create_df(spark, "doc_id BIGINT, label INT", enumerate(values))


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named string columns plus one with a dotted name, each set to its own name."""
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*names, "odd.name"))
    )


def by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def write_corpus(data_dir: Path, documents=(), label_rows=(), embeddings=()) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet, including any empty tables."""
    int_type, string_type = pa.int64(), pa.string()
    document_schema = dict(
        doc_id=int_type,
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=int_type,
    )
    tables = {
        "documents": (document_schema, documents),
        "labels": (
            dict(doc_id=int_type, quality=pa.int32(), toxic=pa.int32()),
            label_rows,
        ),
        "embeddings": (
            dict(vec_id=int_type, embedding=pa.list_(pa.float32())),
            embeddings,
        ),
    }
    for name, (columns, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table(data_dir: str, name: str) -> dict[int, dict]:
    """Read a Parquet table and return its rows keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    }
