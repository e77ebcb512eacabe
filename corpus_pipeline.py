"""Pipeline that turns raw documents into the token ids of a training mix. Part of ``millcast.llm``.

Each stage consumes the previous stage's output. Results are written to shared storage and read back, so no stage
depends on the executors that ran an earlier one. Every stage except the last preserves its input schema,
including extra columns, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millcast.llm import bpe
from millcast.llm.exact_dedup import drop_exact_duplicates
from millcast.llm.language import filter_by_language_score, train_language_model
from millcast.llm.mixing import plan_mix
from millcast.llm.near_dedup import drop_near_duplicates
from millcast.llm.queries import DEFAULT_MIX_CONFIG
from millcast.llm.tables import read_table, store


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on the labelled documents and keep all documents written mostly in those languages.

    Texts that are null or contain no letters are dropped. If no text is labelled, the result is empty.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times to match the mix. Null counts as a source; rows with no words are dropped."""
    return plan_mix(docs, **DEFAULT_MIX_CONFIG).take(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` for every row, including duplicates. Null text has no tokens."""
    return bpe.encode(docs, bpe.Vocabulary.load()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
