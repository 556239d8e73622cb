"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from planloom.llm import bpe, jaccard, mixing, repeats, toxicity
from planloom.llm.corpus import read_documents, read_labels
from planloom.llm.frames import apply_with_passthrough
from planloom.llm.queries import ENCODING_VOCABULARY
from planloom.llm.scratch import ScratchDir, stored
from planloom.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from planloom.operators.reuse import spread

# Approximate minimum size of a 50-word passage, even with short words.
MIN_REPEAT_BYTES = 240

# Boost small sources and languages by downsampling the large ones. Upsampling would reintroduce
# the duplicates that earlier stages removed.
MIXTURE = mixing.MixtureConfig(flattening=0.7, budget=2 / 3, max_rate=1.0)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the corpus labels and drop toxic documents. Empty texts are kept."""

    def transform(df: DataFrame) -> DataFrame:
        model = toxicity.fit_toxicity(df, read_labels(spark, sf_dir, "toxic"))
        return toxicity.score_toxicity(df, model).filter("predicted = 0")

    return apply_with_passthrough(spread(docs), ["doc_id", "text"], transform)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per connected component at 80% Jaccard similarity on 5-word shingles."""
    return jaccard.drop_near_duplicates(spread(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all long repeated passages and drop documents left with no words as a result.

    ``n_chars`` is recomputed for modified texts. Other rows, including null texts, are unchanged.
    """

    def transform(df: DataFrame) -> DataFrame:
        is_unchanged = "size(removed_spans) = 0"
        updated_columns = {
            "text": expr(f"IF({is_unchanged}, text, kept_text)"),
            "n_chars": expr(f"IF({is_unchanged}, n_chars, length(kept_text))"),
        }
        deduped_df = repeats.remove_repeats(df, MIN_REPEAT_BYTES)
        return deduped_df.filter(
            rf"{is_unchanged} OR kept_text RLIKE r'\S'"
        ).withColumns(updated_columns)

    return apply_with_passthrough(
        spread(docs), ["doc_id", "text", "n_chars"], transform
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to rebalance sources and predicted languages. Texts with no words are dropped."""

    def transform(df: DataFrame) -> DataFrame:
        model = mixing.fit_domain_model(df.selectExpr("text", "lang AS domain"))
        return mixing.apply_mixture(mixing.plan_mixture(df, model, MIXTURE))

    return apply_with_passthrough(docs, ["doc_id", "text", "lang", "source"], transform)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token ids, with SHA-256 hashes of the ids and the decoded text."""
    vocabulary = Vocabulary(resolve_tokenizer_path(ENCODING_VOCABULARY))
    return bpe.round_trip(spread(docs), vocabulary).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "lang",
        "source",
        "packed_ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with ScratchDir(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
