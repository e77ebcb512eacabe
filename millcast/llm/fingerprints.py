"""Document fingerprints as threshold-scaled sketches (FracMinHash; Irber et al., 2022).

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range, so its size grows with the text and
all texts sample the same shingles. Unlike a fixed-length signature, it supports containment queries such as finding
a paragraph inside a book. Two sketches can also be merged into the sketch of the union of their shingles. Only
compare sketches computed with the same settings.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millcast.llm.batches import to_list_array, map_texts
from millcast.llm.words import SHINGLE_WORDS, compute_shingle_sets
from millcast.operators.joins import join_lookup

DEFAULT_SCALE = 8


def compute_sketch(
    text: Column | str, scale: int = DEFAULT_SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sampled word shingle hashes of the full text in ascending order, ignoring ASCII case.

    A text with fewer than ``shingle_words`` words is a single shingle. A short text may have no hash below the
    threshold, in which case its minimum hash is kept so that such texts don't all match. The sketch is therefore
    empty only if the text is null or has no words. It is deterministic and depends on no other column.
    """
    if min(scale, shingle_words) < 1:
        raise ValueError("scale and shingle_words must be at least 1")

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes, sizes = compute_shingle_sets(
            texts, shingle_words, ceiling=2 * _max_hash_for_scale(scale) + 1
        )
        return to_list_array((hashes >> 1).view(np.int64), sizes)

    return map_texts(sketch_batch, "array<long>", text)


def merge(
    left: Column | str, right: Column | str, scale: int = DEFAULT_SCALE
) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.filter(
        F.sort_array(F.array_union(left, right)),
        lambda value, idx: (value <= _max_hash_for_scale(scale)) | (idx == 0),
    )


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of the ``query`` text's shingles that occur in the ``reference`` text, from their sketches.

    A query with no hash below the threshold only matches a reference with the same minimum hash. An empty query
    scores 1 against an empty reference, and 0 otherwise.
    """
    containment = F.try_divide(
        F.size(F.array_intersect(query, reference)), F.size(query)
    )
    return F.coalesce(containment, (F.size(query) == F.size(reference)).cast("double"))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles from their sketches. Two empty sketches score 1."""
    return estimate_containment(
        F.array_union(left, right), F.array_intersect(left, right)
    )


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string of 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def estimate_corpus_containment(
    docs: DataFrame, corpus: DataFrame, scale: int = DEFAULT_SCALE
) -> DataFrame:
    """Estimate the fraction of each document's shingles that occur in ``corpus``.

    Returns ``doc_id``, ``n_hashes`` and ``containment``. The merged corpus sketch stays a DataFrame, so either side
    can be arbitrarily large. Rows with the same id, including null, are aggregated together. ``containment`` is null
    for a document with no hash below the threshold.
    """
    corpus_hashes_df = (
        corpus.select(compute_sketch("text", scale).alias("sketch"))
        .select(F.explode("sketch").alias("hash"))
        .distinct()
    )
    sketches_df = docs.select("doc_id", compute_sketch("text", scale).alias("sketch"))
    sampled_hashes = F.filter(
        "sketch", lambda value: value <= _max_hash_for_scale(scale)
    )
    doc_hashes_df = sketches_df.select(
        "doc_id", F.explode_outer(sampled_hashes).alias("hash")
    )
    joined_df = join_lookup(
        doc_hashes_df, corpus_hashes_df.withColumn("found", F.lit(True)), ["hash"]
    )
    return joined_df.groupBy("doc_id").agg(
        F.count("hash").alias("n_hashes"),
        F.try_divide(F.count("found"), F.count("hash")).alias("containment"),
    )


def _max_hash_for_scale(scale: int) -> int:
    """Return the largest hash below the threshold. Hashes have 63 bits so that they sort correctly as Spark longs."""
    return 2**63 // scale - 1
