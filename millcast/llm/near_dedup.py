"""Near-duplicate detection using circulant MinHash (Li and Li, 2022), LSH banding and exact Jaccard verification.

Documents whose signatures match in a band share a bucket. Buckets are never expanded into all pairs:

1. Texts with identical words are deduplicated to a single representative.
2. Each member of a bucket is verified against the bucket's most central member. This resolves a cluster of
   near-duplicates in time linear in its size.
3. If a bucket still spans several connected components, an edge between them may be missing. Prefix
   filtering (Xiao et al., 2008) prunes the pairs that can't reach the threshold.
4. The remaining pairs are verified in passes, with a growing quota per text. One edge merges two components, so the
   other pairs between them are never generated. Only a text with no such edge is compared with all its candidates.

The resulting components are at least as complete as those from verifying every pair in every bucket.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millcast.llm.batches import (
    iter_chunks,
    to_list_array,
    map_texts,
    counts_to_offsets,
    configure_udf_execution,
)
from millcast.llm.components import connected_components
from millcast.llm.tables import materialize_and_release, pack_as_struct, store
from millcast.llm.words import SHINGLE_WORDS, combine_hashes, compute_shingle_sets
from millcast.operators.joins import join_lookup

# Sized so that the MinHash values of one batch of shingles fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 512
# Approximate number of candidate pairs per text in the first pass, and its growth factor for each later pass.
_FIRST_QUOTA, _QUOTA_GROWTH = 8, 8


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Documents match if their shingle Jaccard similarity is at least ``threshold_percent``.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``: by default one in
    four million at the threshold, and one in a billion at 80%. Shingles are hashed into ``universe`` slots for the
    signatures only. Texts with nearly that many shingles produce extra candidates, but no false matches.
    """

    shingle_words: int = SHINGLE_WORDS
    threshold_percent: int = 75
    bands: int = 40
    band_rows: int = 4
    universe: int = 1 << 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.threshold_percent <= 100:
            raise ValueError("threshold_percent must be above 0 and at most 100")
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or self.universe < self.coordinates
        ):
            raise ValueError(
                "shingle_words, bands and band_rows must be positive, and fit into the universe"
            )

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_rows

    def links(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ) -> Column | bool:
        """Return whether two sets of the given sizes with ``overlap`` common shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.threshold_percent * (size + other_size - overlap)


class CirculantMinHasher:
    """Compute MinHash signatures from two permutations: value k of a set is the minimum ``second[first[x] + k]``."""

    def __init__(self, settings: MinHashConfig):
        rng = np.random.default_rng(settings.seed)
        self.first = rng.permutation(settings.universe).astype(np.uint32)
        self.second = rng.permutation(settings.universe).astype(np.uint32)
        # Row i holds the value of slot i under each circular shift. Rows are overlapping views and use no extra memory.
        wrapped = np.concatenate([self.second, self.second[: settings.coordinates - 1]])
        self._shifts = sliding_window_view(wrapped, settings.coordinates)

    def sign(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one signature row per set, given the sets' concatenated ``hashes`` and their ``sizes``."""
        slots = self.first[hashes % len(self.first)]
        signatures = np.full(
            (len(sizes), self._shifts.shape[1]), len(self.first), dtype=np.uint32
        )
        for signature, (start, stop) in zip(
            signatures, pairwise(counts_to_offsets(sizes).tolist()), strict=True
        ):
            for batch_start in range(start, stop, _SHINGLE_BATCH_SIZE):
                batch_slots = slots[
                    batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, stop)
                ]
                np.minimum(
                    signature, self._shifts[batch_slots].min(axis=0), out=signature
                )
        return signatures


def find_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster documents that are near-duplicates of each other, directly or transitively.

    Documents are compared by their distinct word shingles after ASCII lowercasing; a text with too few words is a
    single shingle. Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in the cluster) and ``kept`` (whether the document has that id).

    Null texts and texts without words match nothing. Rows with the same id are treated as one document, with the
    matches of all their texts. A row with a null id is kept, with a null component. Empty input gives no rows.
    """
    configure_udf_execution()
    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    signatures_df = materialize_and_release(_compute_signatures(texts_df, settings))
    representatives_df = signatures_df.groupBy("digest").agg(
        F.min("doc_id").alias("original")
    )
    signatures_df = materialize_and_release(
        join_lookup(signatures_df, representatives_df, ["digest"])
    )

    members_df = materialize_and_release(
        _shared_bucket_members(
            signatures_df.filter(F.col("doc_id") == F.col("original"))
        )
    )
    candidates_df = materialize_and_release(
        texts_df.join(members_df.select("doc_id").distinct(), "doc_id").distinct()
    )
    edges_df = _verify_candidate_pairs(
        _pairs_with_centres(members_df), candidates_df, settings
    )
    components_df = connected_components(
        edges_df.union(signatures_df.select("doc_id", "original"))
    )

    unresolved_df = materialize_and_release(
        candidates_df.join(
            _find_unresolved_members(members_df, components_df), "doc_id"
        )
    )
    labelled_df = _with_component_id(
        signatures_df.select("doc_id", "n_shingles"), components_df
    )
    for merges_df in _iter_component_merges(unresolved_df, settings):
        labelled_df = _with_component_id(labelled_df, merges_df, node="component_id")
    return labelled_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all their columns."""
    duplicate_ids_df = (
        find_near_duplicates(docs, settings).filter(~F.col("kept")).select("doc_id")
    )
    return (
        pack_as_struct(docs, doc_id=F.col("doc_id"))
        .join(store(duplicate_ids_df, "dropped"), "doc_id", "left_anti")
        .select("row.*")
    )


def _compute_signatures(texts_df: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Compute each row's shingle count, a ``digest`` of its words (null if it has none), and one hash per band."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHasher(settings)
        for rows in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            texts = rows["text"].fill_null("")
            hashes, sizes = compute_shingle_sets(texts, settings.shingle_words)
            bands = (
                hasher.sign(hashes, sizes)
                .astype(np.uint64)
                .reshape(-1, settings.band_rows)
            )
            buckets = combine_hashes(
                np.tile(np.arange(settings.bands), len(rows)), *bands.T
            ).view(np.int64)
            normalized_texts = (
                b" ".join(text.lower().split())
                for text in texts.cast(pa.binary()).to_pylist()
            )
            digests = pa.array(
                [
                    hashlib.sha256(text).digest() if text else None
                    for text in normalized_texts
                ],
                pa.binary(),
            )
            columns = [
                rows["doc_id"],
                pa.array(sizes),
                digests,
                to_list_array(buckets, np.full(len(rows), settings.bands)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "buckets"]
            )

    return texts_df.mapInArrow(
        hash_batches, "doc_id long, n_shingles long, digest binary, buckets array<long>"
    )


def _shared_bucket_members(signatures_df: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``n_members`` for buckets that contain more than one document."""
    members_df = signatures_df.select(F.explode("buckets").alias("bucket"), "doc_id")
    shared_buckets_df = (
        members_df.groupBy("bucket")
        .agg(F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    return join_lookup(members_df, shared_buckets_df, ["bucket"], "inner")


def _pairs_with_centres(members_df: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre: the member with the largest total size across all its buckets."""
    centrality_df = members_df.withColumn(
        "meetings", F.sum("n_members").over(Window.partitionBy("doc_id"))
    )
    centres_df = centrality_df.groupBy("bucket").agg(
        F.min(F.struct(-F.col("meetings"), "doc_id"))["doc_id"].alias("centre")
    )
    non_centres_df = join_lookup(members_df, centres_df, ["bucket"]).filter(
        F.col("doc_id") != F.col("centre")
    )
    return non_centres_df.select(_ordered_pair("doc_id", "centre")).distinct()


def _find_unresolved_members(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for members of buckets that may have an unverified cross-component edge."""
    labelled_df = _with_component_id(members_df.filter("n_members > 2"), components_df)
    bucket_flags_df = labelled_df.groupBy("bucket").agg(_spans_multiple_components())
    return (
        join_lookup(labelled_df, bucket_flags_df.filter("divided"), ["bucket"], "inner")
        .select("doc_id", "component_id")
        .distinct()
    )


def _iter_component_merges(
    unresolved_df: DataFrame, settings: MinHashConfig
) -> Iterator[DataFrame]:
    """Yield the component merges found in each verification pass, as ``node`` and ``root``.

    A shingle is dropped once all texts that contain it are in one component, or a pass has verified all its pairs.
    """
    prefixes_df = _build_prefix_index(unresolved_df, settings)
    quota = _FIRST_QUOTA
    while not prefixes_df.isEmpty():
        cross_component_df = store(
            _filter_cross_component_shingles(prefixes_df), "prefixes"
        )
        edges_df = _verify_candidate_pairs(
            _pairs_by_prefix(cross_component_df, quota, settings),
            unresolved_df,
            settings,
        )
        merges_df = connected_components(edges_df.select("components.*"))
        yield merges_df
        pending_df = cross_component_df.filter(F.col("crowd") > quota).select(
            prefixes_df.columns
        )
        prefixes_df = _with_component_id(pending_df, merges_df, node="component_id")
        quota = quota * _QUOTA_GROWTH


def _build_prefix_index(unresolved_df: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Index the shingles of each text that could be the rarest it shares with a similar text in another component.

    With shingles sorted by ascending frequency, ``rest`` is the text's suffix length starting at this shingle.
    ``smaller`` flags whether that suffix is long enough to match a text of equal or greater ``size``.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, sizes = compute_shingle_sets(texts, settings.shingle_words)
        return to_list_array(hashes.view(np.int64), sizes)

    shingle_sets_df = unresolved_df.select(
        "doc_id",
        "component_id",
        map_texts(hash_shingles, "array<long>", "text").alias("shingles"),
    )
    sized_sets_df = shingle_sets_df.withColumns(
        {"size": F.size("shingles").cast("long"), "variant": F.xxhash64("shingles")}
    )
    postings_df = (
        materialize_and_release(sized_sets_df)
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    frequencies_df = postings_df.groupBy("shingle").agg(
        F.count("*").alias("frequency"), _spans_multiple_components()
    )
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        F.desc("frequency"), "shingle"
    )
    shared_shingles_df = join_lookup(
        postings_df, frequencies_df.filter("frequency > 1"), ["shingle"], "inner"
    )
    ranked_df = shared_shingles_df.withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )

    suffix_len, size = F.col("rest"), F.col("size")
    prefixes_df = ranked_df.filter(
        F.col("divided") & (100 * suffix_len >= settings.threshold_percent * size)
    ).select(
        "shingle",
        "doc_id",
        "component_id",
        "size",
        "rest",
        settings.links(suffix_len, size, size).alias("smaller"),
    )
    prefixes_df = store(prefixes_df, "prefixes")
    # Prune texts that share a template but have too much unique content to match, so they are never paired.
    min_sizes_df = (
        prefixes_df.filter("smaller")
        .groupBy("shingle")
        .agg(F.min("size").alias("smallest"))
    )
    pruned_df = join_lookup(prefixes_df, min_sizes_df, ["shingle"], "inner").filter(
        settings.links(suffix_len, size, F.col("smallest"))
    )
    return store(pruned_df.drop("smallest"), "prefixes")


def _filter_cross_component_shingles(prefixes_df: DataFrame) -> DataFrame:
    """Keep the rows whose shingle occurs in more than one component.

    ``outsider`` flags texts outside the component in which the shingle is most frequent. A shingle generates at
    most ``2 * crowd`` pairs per text that contains it.
    """
    component_counts_df = prefixes_df.groupBy("shingle", "component_id").agg(
        F.count("*").alias("n"), F.count_if("smaller").alias("m")
    )
    shingle_stats_df = component_counts_df.groupBy("shingle").agg(
        F.least(F.sum("n") - F.max("n"), F.sum("m")).alias("crowd"),
        F.max(F.struct("n", "component_id"))["component_id"].alias("main_component"),
    )
    cross_component_df = join_lookup(
        prefixes_df, shingle_stats_df.filter("crowd > 0"), ["shingle"], "inner"
    )
    return cross_component_df.withColumn(
        "outsider", F.col("component_id") != F.col("main_component")
    ).drop("main_component")


def _pairs_by_prefix(
    cross_component_df: DataFrame, quota: int, settings: MinHashConfig
) -> DataFrame:
    """Generate pairs from different ``components`` whose suffixes from a shared shingle are long enough to match.

    A shingle yields all such pairs if its ``crowd`` is within the quota, and a proportional sample otherwise.
    """
    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), "doc_id"), 1) / 2.0**63
    )
    sampled_df = cross_component_df.filter(
        F.col("smaller") & (sample_key * F.col("crowd") <= quota)
    )
    # Rows outside the main component join all rows; rows inside it join only those outside.
    # This avoids a self-join of a large component.
    join_sides = F.when(F.col("outsider"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    probe_df = sampled_df.withColumn("outsider", F.explode(join_sides))
    candidates_df = (
        probe_df.alias("x")
        .join(cross_component_df.alias("y"), ["shingle", "outsider"])
        .filter(
            (F.col("x.component_id") != F.col("y.component_id"))
            & (F.col("x.size") <= F.col("y.size"))
            & settings.links(
                F.least("x.rest", "y.rest"), F.col("x.size"), F.col("y.size")
            )
        )
    )
    component_pair = F.struct(*_ordered_pair("x.component_id", "y.component_id")).alias(
        "components"
    )
    return candidates_df.select(
        *_ordered_pair("x.doc_id", "y.doc_id"), component_pair
    ).distinct()


def _verify_candidate_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Keep the pairs whose full shingle sets meet the Jaccard threshold, comparing words rather than hashes."""
    schema = pairs_df.schema
    text_columns = ["text_a", "text_b"]

    def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(settings.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    def meets_threshold(text_a: bytes, text_b: bytes) -> bool:
        shingles_a = build_shingles(text_a)
        shingles_b = build_shingles(text_b)
        return bool(shingles_a) and settings.links(
            len(shingles_a & shingles_b), len(shingles_a), len(shingles_b)
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_iters = (
                (text.as_py() for text in batch[column]) for column in text_columns
            )
            yield batch.drop_columns(text_columns).filter(
                pa.array(map(meets_threshold, *text_iters), pa.bool_())
            )

    for side in ("a", "b"):
        side_texts_df = texts_df.select(
            F.col("doc_id").alias(side),
            F.col("text").cast("binary").alias(f"text_{side}"),
        )
        pairs_df = join_lookup(pairs_df, side_texts_df.dropna(), [side], "inner")
    return pairs_df.mapInArrow(verify_batches, schema)


def _spans_multiple_components() -> Column:
    return (F.min("component_id") < F.max("component_id")).alias("divided")


def _ordered_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        F.least(left_col, right_col).alias("a"),
        F.greatest(left_col, right_col).alias("b"),
    ]


def _with_component_id(
    df: DataFrame, components_df: DataFrame, node: str = "doc_id"
) -> DataFrame:
    joined_df = join_lookup(df, components_df.withColumnRenamed("node", node), [node])
    return joined_df.withColumn("component_id", F.coalesce("root", node)).drop("root")
