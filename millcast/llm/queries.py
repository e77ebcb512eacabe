"""Queries that run each operator on a full table with default settings: ``query(spark, source_dir)`` returns a DataFrame.

``source_dir`` contains ``documents.parquet`` (doc_id, text, lang, source) and ``pages.parquet`` (page_id, url, html).
Large outputs, such as texts and token ids, are reported as digests so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millcast.llm import bpe
from millcast.llm.exact_dedup import find_exact_duplicates
from millcast.llm.html_extraction import extract_main_text
from millcast.llm.language import train_language_model
from millcast.llm.mixing import plan_mix, round_robin_weights
from millcast.llm.near_dedup import find_near_duplicates
from millcast.llm.secret_scan import (
    NOVEL_KIND,
    SECRET_PATTERNS,
    collect_common_identifiers,
    find_secrets,
)
from millcast.llm.substring_dedup import remove_repeated_passages
from millcast.llm.tables import read_table, new_scratch_path
from millcast.llm.warc import read_warc, write_warc
from millcast.operators.joins import join_lookup
from millcast.session import materialize

# Sample 1.5x the corpus size, with round-robin source weights of 5, 2, 1 and at most two copies of each document.
DEFAULT_MIX_CONFIG = {
    "weights": round_robin_weights(5, 2, 1),
    "volume": 1.5,
    "max_epochs": 2,
}


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(read_table(spark, source_dir, "documents"))


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds; ``held_out`` marks the other.

    A document with a null id belongs to no fold: it is excluded from training and is not marked as held out.
    """
    docs = read_table(spark, source_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = train_language_model(docs.filter(fold != 0))
    predictions_df = docs.select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        model.identify("text").alias("found"),
    )
    mixture_json = F.to_json("found.mixture").alias("mixture")
    return predictions_df.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        mixture_json,
    )


def warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the pages as WARC files to the shared scratch directory and read back each payload's length and digest.

    A revisit record gets the length and digest of the response that it ``refers_to``.
    """
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, source_dir, "pages"), warc_dir)
    records_df = read_warc(spark, warc_dir).select(
        F.col("fields")["page-id"].cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        F.coalesce("refers_to", "record_id").alias("response_id"),
    )
    records_df = materialize(records_df)
    responses_df = (
        records_df.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "original")
    )
    resolved_df = join_lookup(
        records_df.select("page_id", "record_type", "response_id"),
        responses_df.distinct(),
        ["response_id"],
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original"))
    return resolved_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's sampled word count under the default mix, with its source's size and target."""
    plan = plan_mix(read_table(spark, source_dir, "documents"), **DEFAULT_MIX_CONFIG)
    joined_df = join_lookup(
        plan.documents,
        plan.sources.withColumn("pattern", F.array("source")),
        ["pattern"],
    )
    sampled_words = F.col("copies") * F.col("size")
    return joined_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def token_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(folder=tokenizer_dir)
    return bpe.encode(read_table(spark, source_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(vocabulary.decode("ids"), 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return find_exact_duplicates(read_table(spark, source_dir, "documents"))


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern, a digest of those spans, and all spans as kind:start:end."""
    docs = read_table(spark, source_dir, "documents")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    known_pattern_spans = F.filter("spans", lambda span: span["kind"] != NOVEL_KIND)
    secret_spans = find_secrets(
        "text", collect_common_identifiers(docs), whole_matches=True
    )
    return docs.select("doc_id", secret_spans.alias("spans")).select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        F.sha2(format_spans(known_pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's count of words duplicated from earlier documents and a digest of the deduplicated text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, source_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = read_table(spark, source_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))
