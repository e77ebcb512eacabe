"""Deduplicate passages across documents using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

Documents are split into overlapping blocks, so that every window of ``min_words`` words fits entirely in one block.

1. An index of all windows gives each block its references: for each of its windows, a block from an earlier
   document containing a window with the same hash. No other block could contribute an additional long factor.
2. Each block is greedily factorized against its references: each factor is the longest prefix of the remaining
   words found in a reference. This compares the actual words, so a hash collision never causes a removal.
3. Factors of at least ``min_words`` are duplicate spans. A greedy factor may end inside a repeated window, with
   the next factor covering the remainder, so windows that cross a factor boundary are checked as well.

A passage shared by millions of documents costs only one reference per document. Tasks resolve duplicates locally
before the shuffle, so a hot window reaches the index once per input chunk rather than once per document.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millcast.llm.batches import (
    BATCH_BYTES,
    iter_chunks,
    run_start_mask,
    configure_udf_execution,
)
from millcast.llm.tables import materialize_and_release, text_or_empty
from millcast.llm.words import combine_hashes, build_shingles, split_words
from millcast.operators.joins import join_lookup
from millcast.session import get_cpu_bound_partition_count

# Approximate upper bound on the text indexed per shard. Each shard is searched in memory.
_SHARD_TEXT_BYTES = 8 << 20
# Every shard containing one of a block's windows emits its reference. With more shards than windows per block, that
# is about one row per repeated window, which keeps the per-word cost constant at any input size.
_MIN_SHARDS = 512

_BLOCK_SCHEMA = pa.schema(
    {"source_id": pa.int64(), "source_block": pa.int64(), "words": pa.binary()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.string(),
    }
)

Span = tuple[int, int]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, block_words: int = 256
) -> DataFrame:
    """Remove every word in a window of ``min_words`` words that also occurs in a document with a smaller id.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (zero-based
    word positions, end exclusive) and ``text``, the remaining words joined by single spaces. Windows are matched
    against the original input, and repeats within one document are kept. ``block_words`` only affects performance.

    Null text has no words. Rows with the same id are processed independently and are not deduplicated against each
    other. Rows with a null id neither lose words nor cause removals elsewhere. Empty input yields no rows.
    """
    if min(min_words, block_words) < 1:
        raise ValueError("min_words and block_words must be at least 1")
    configure_udf_execution()
    size_kwargs = {"min_words": min_words, "block_words": block_words}
    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    block_pairs_df = materialize_and_release(
        _find_reference_blocks(texts_df.dropna(), **size_kwargs)
    )

    required_blocks_df = block_pairs_df.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("source_block").alias("blocks")
    )
    source_docs_df = join_lookup(texts_df, required_blocks_df, ["doc_id"], "inner")
    source_blocks_df = source_docs_df.mapInArrow(
        partial(_extract_blocks, **size_kwargs), from_arrow_schema(_BLOCK_SCHEMA)
    ).distinct()
    joined_df = join_lookup(
        block_pairs_df, source_blocks_df, ["source_id", "source_block"], "inner"
    )
    references_df = joined_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("block", "words")).alias("references")
    )
    return join_lookup(texts_df, references_df, ["doc_id"]).mapInArrow(
        partial(_remove_duplicate_spans, **size_kwargs),
        from_arrow_schema(_RESULT_SCHEMA),
    )


class RelativeParse:
    """Relative Lempel-Ziv parse of a word sequence against ``references``, whose words are joined by single spaces."""

    def __init__(self, words: Sequence[bytes], references: Iterable[bytes]):
        self._length = len(words)
        self._spaced = b" %b " % b" ".join(words)
        self._gaps = list(accumulate((len(word) + 1 for word in words), initial=0))
        self._reference = b" %b " % b" \n ".join(references)

    def occurs(self, start: int, end: int) -> bool:
        """Return whether ``words[start:end]`` appears contiguously in a reference."""
        return self._spaced[self._gaps[start] : self._gaps[end] + 1] in self._reference

    def factors(self) -> Iterator[Span]:
        """Yield the factors of the greedy parse, skipping words that appear in no reference."""
        start = 0
        while start < self._length:
            end = self._longest_from(start)
            if end > start:
                yield start, end
            start = max(end, start + 1)

    def repeats(self, min_words: int) -> Iterator[Span]:
        """Yield spans whose union covers exactly the windows of ``min_words`` words found in a reference."""
        factors = list(self.factors())
        yield from ((start, end) for start, end in factors if end - start >= min_words)
        for (left_start, left_end), (right_start, right_end) in pairwise(factors):
            if left_end == right_start and right_end - left_start > min_words:
                crossing_starts = range(
                    max(left_start, left_end - min_words) + 1,
                    min(left_end, right_end - min_words + 1),
                )
                yield from (
                    (start, start + min_words)
                    for start in crossing_starts
                    if self.occurs(start, start + min_words)
                )

    def _longest_from(self, start: int) -> int:
        """Return the end of the longest match at ``start``, using exponential search followed by binary search."""
        match_end, probe_end = start, start + 1
        while probe_end <= self._length and self.occurs(start, probe_end):
            match_end = probe_end
            probe_end = 2 * probe_end - start
        if probe_end == match_end + 1:
            return match_end
        candidate_ends = range(match_end + 1, min(probe_end, self._length + 1))
        return match_end + bisect_left(
            candidate_ends, True, key=lambda end: not self.occurs(start, end)
        )


class _Entries(NamedTuple):
    """Index entries as parallel arrays: a hash key, and the document id and block in which it occurs."""

    keys: np.ndarray
    ids: np.ndarray
    blocks: np.ndarray

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of entries whose key occurs in an earlier document, and of each key's earliest entry."""
        order = np.argsort(self.keys)
        is_run_start = run_start_mask(self.keys[order])
        shared_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
        shared_idx = shared_idx[
            np.lexsort(
                (self.blocks[shared_idx], self.ids[shared_idx], self.keys[shared_idx])
            )
        ]
        is_run_start = run_start_mask(self.keys[shared_idx])
        source_idx = shared_idx[is_run_start][np.cumsum(is_run_start) - 1]
        is_duplicate = self.ids[shared_idx] > self.ids[source_idx]
        return shared_idx[is_duplicate], source_idx[is_duplicate]

    def distinct_routes(
        self, duplicate_idx: np.ndarray, source_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate entry pairs by block pair, returning each pair's hash key, duplicate index and source index."""
        pair_keys = combine_hashes(
            self.ids[duplicate_idx],
            self.blocks[duplicate_idx],
            self.ids[source_idx],
            self.blocks[source_idx],
        )
        pair_keys, first_idx = np.unique(pair_keys, return_index=True)
        return pair_keys, duplicate_idx[first_idx], source_idx[first_idx]

    def resolved(self) -> "_Entries":
        """Compact the entries, preserving each block's references by giving a duplicate and its source a pair key."""
        duplicate_idx, source_idx = self.repeats()
        unresolved_idx = np.delete(np.arange(len(self.keys)), duplicate_idx)
        pair_keys, duplicate_idx, source_idx = self.distinct_routes(
            duplicate_idx, source_idx
        )
        output_idx = np.concatenate([unresolved_idx, duplicate_idx, source_idx])
        return _Entries(
            np.concatenate([self.keys[unresolved_idx], pair_keys, pair_keys]),
            self.ids[output_idx],
            self.blocks[output_idx],
        )

    def pack(self, num_shards: int) -> pa.RecordBatch:
        """Serialize to one row per shard, storing entries as records with the narrowest ``layout`` that fits."""
        base_id = self.ids.min()
        fields = [self.keys, (self.ids - base_id).view(np.uint64), self.blocks]
        layout = ",".join(np.min_scalar_type(field.max()).str for field in fields)
        shard_ids = (self.keys % num_shards).astype(np.min_scalar_type(num_shards))
        order = np.argsort(shard_ids, kind="stable")
        records = np.rec.fromarrays([field[order] for field in fields], dtype=layout)
        shard_starts = np.flatnonzero(run_start_mask(shard_ids[order]))
        byte_offsets = (
            np.append(shard_starts, len(records)) * records.itemsize
        ).astype(np.int32)
        blobs = pa.Array.from_buffers(
            pa.binary(),
            len(shard_starts),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(records)],
        )
        return pa.record_batch(
            {
                "shard": shard_ids[order[shard_starts]].astype(np.int32),
                "base": np.full(len(shard_starts), base_id),
                "layout": pa.repeat(layout, len(shard_starts)),
                "entries": blobs,
            }
        )

    @classmethod
    def unpack(cls, packed: pa.Table) -> "_Entries":
        parts = []
        for layout in packed["layout"].unique().to_pylist():
            rows = packed.filter(pc.equal(packed["layout"], layout))
            records = np.frombuffer(b"".join(rows["entries"].to_numpy()), dtype=layout)
            keys, id_offsets, blocks = (
                records[name].astype(np.int64) for name in records.dtype.names
            )
            base_ids = np.repeat(
                rows["base"],
                pc.binary_length(rows["entries"]).to_numpy() // records.itemsize,
            )
            parts.append((keys, base_ids + id_offsets, blocks))
        return cls(*map(np.concatenate, zip(*parts, strict=True)))


def _find_reference_blocks(
    texts_df: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Pair each (``doc_id``, ``block``) with each of its references, a (``source_id``, ``source_block``)."""
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = get_cpu_bound_partition_count(texts_df.sparkSession)
    num_shards = num_partitions * math.ceil(
        max(text_bytes / _SHARD_TEXT_BYTES, _MIN_SHARDS) / num_partitions
    )

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every chunk emits a row per shard, so use batch-sized chunks to limit the row count.
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"], BATCH_BYTES)
        ):
            hashes, text_indices, positions = build_shingles(
                split_words(rows["text"]), min_words, whole_if_short=False
            )
            if len(hashes):
                entries = _Entries(
                    hashes,
                    rows["doc_id"].to_numpy()[text_indices],
                    positions // block_words,
                )
                yield entries.resolved().pack(num_shards)

    def search_shard(shard: pa.Table) -> pa.Table:
        entries = _Entries.unpack(shard)
        _, duplicate_idx, source_idx = entries.distinct_routes(*entries.repeats())
        columns = [
            entries.ids[duplicate_idx],
            entries.blocks[duplicate_idx],
            entries.ids[source_idx],
            entries.blocks[source_idx],
        ]
        return pa.table(columns, ["doc_id", "block", "source_id", "source_block"])

    index_df = texts_df.mapInArrow(
        build_index, "shard int, base long, layout string, entries binary"
    )
    # Shards are equal in size, so partition by id. Hash partitioning would skew the number of shards per partition.
    grouped_by_shard = index_df.repartitionById(num_partitions, "shard").groupBy(
        "shard"
    )
    return grouped_by_shard.applyInArrow(
        search_shard, "doc_id long, block long, source_id long, source_block long"
    ).distinct()


def _slice_block(
    words: Sequence[bytes], block: int, min_words: int, block_words: int
) -> Sequence[bytes]:
    return words[block * block_words : (block + 1) * block_words + min_words - 1]


def _iter_document_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[tuple]]:
    """Yield chunks of rows, each row as a tuple of its id, its words and the joined list column."""
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
    ):
        words = map(bytes.split, rows["text"].cast(pa.binary()).to_pylist())
        yield zip(
            rows["doc_id"].to_pylist(), words, rows.columns[-1].to_pylist(), strict=True
        )


def _extract_blocks(
    batches: Iterator[pa.RecordBatch], min_words: int, block_words: int
) -> Iterator[pa.RecordBatch]:
    for documents in _iter_document_chunks(batches):
        block_rows = [
            (
                doc_id,
                block,
                b" ".join(_slice_block(words, block, min_words, block_words)),
            )
            for doc_id, words, blocks in documents
            for block in blocks
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(block_rows, pa.struct(_BLOCK_SCHEMA))
        )


def _find_duplicate_spans(
    words: Sequence[bytes], references: list[dict], min_words: int, block_words: int
) -> list[Span]:
    """Return the sorted duplicate spans of all blocks, merging overlapping and adjacent spans."""
    references_by_block = defaultdict(list)
    for reference in references:
        references_by_block[reference["block"]].append(reference["words"])
    duplicate_spans = (
        (block * block_words + start, block * block_words + end)
        for block, texts in references_by_block.items()
        for start, end in RelativeParse(
            _slice_block(words, block, min_words, block_words), texts
        ).repeats(min_words)
    )
    merged_spans = []
    for start, end in sorted(duplicate_spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(merged_spans[-1][1], end)
        else:
            merged_spans.append((start, end))
    return merged_spans


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_words: int, block_words: int
) -> Iterator[pa.RecordBatch]:
    for documents in _iter_document_chunks(batches):
        results = []
        for doc_id, words, references in documents:
            spans = _find_duplicate_spans(
                words, references or [], min_words, block_words
            )
            span_pairs = pairwise([(0, 0), *spans, (len(words), 0)])
            deduplicated_text = b" ".join(
                b" ".join(words[start:end])
                for (_, start), (end, _) in span_pairs
                if end > start
            )
            results.append(
                (
                    doc_id,
                    len(words),
                    sum(end - start for start, end in spans),
                    spans,
                    deduplicated_text,
                )
            )
        yield pa.RecordBatch.from_struct_array(
            pa.array(results, pa.struct(_RESULT_SCHEMA))
        )
