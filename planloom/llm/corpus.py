"""Readers for the tables in a corpus directory, and sampling of labelled training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from planloom.session import configure_session

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table using ``DOCUMENTS_SCHEMA``."""
    return (
        configure_session(spark)
        .read.schema(DOCUMENTS_SCHEMA)
        .parquet(f"{data_dir}/documents.parquet")
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id`` and ``embedding``, preserving the stored precision."""
    return configure_session(spark).read.parquet(f"{data_dir}/embeddings.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label``, taking the label from ``quality`` or ``toxic``."""
    labels = spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", col(label_col).alias("label"))


def in_fold(fold: int, n_folds: int) -> str:
    """Return a SQL predicate for whether ``doc_id`` hashes to ``fold``. Folds are deterministic."""
    return f"(crc32(CAST(doc_id AS STRING)) % {n_folds} <=> {fold})"


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing the ``key`` columns. Smaller inputs are kept whole.

    The input is counted and prefiltered first. Otherwise every partition would send ``max_rows``
    rows to the single task that applies the limit.
    """
    uniform_hash = expr(f"shiftrightunsigned(xxhash64({key}), 11) / pow(2, 53)")
    prefiltered = df.filter(uniform_hash < (2 * max_rows + 20) / max(df.count(), 1))
    return prefiltered.orderBy(uniform_hash, *df.columns).limit(max_rows)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` (0 or 1) for a hash sample of up to ``max_examples`` ids.

    Other label values and ids with conflicting labels are ignored. Duplicate ids keep their
    minimum text. The bounded sample can be broadcast, so the corpus is scanned without a shuffle.
    """
    consistent_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other")
    )
    sampled_labels = hash_sample(consistent_labels, "doc_id", max_examples)
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )
