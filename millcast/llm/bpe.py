"""Byte-level BPE encoding and decoding as Spark higher-order functions.

Each word starts as a sequence of byte tokens. An ``aggregate`` expression repeatedly applies the lowest-ranked merge
of adjacent tokens, reading ranks from a literal map, until no merge applies. The most frequent words in the corpus
are encoded once into a size-bounded lookup table that is distributed to every task; rarer words are encoded inline.
This avoids exploding, shuffling and reassembling texts: only word counts are shuffled. Python handles
pretokenization and table lookups, while all merging runs in Spark.

During merging, each token is represented by one four-byte character. Pairs therefore have fixed offsets, and
``replace`` merges all occurrences of a pair from left to right. Spark map lookups are linear scans, so the rank map
is split into hash buckets.
"""

import base64
import json
import math
import os
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millcast.functions.arrays import bind_once
from millcast.llm.batches import (
    iter_chunks,
    to_list_array,
    map_texts,
    run_start_mask,
    configure_udf_execution,
)
from millcast.llm.pretokenizer import Pretokenizer
from millcast.llm.tables import materialize_and_release, store, text_or_empty
from millcast.llm.words import TokenizedTexts, hash_words
from millcast.sources.folder import create_local_df

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The code points that take four bytes in UTF-8.
_SYMBOLS = range(0x10000, 0x110000)
_SYMBOL_BYTES = 4
_MERGE_BUCKETS = 1 << 16
_MAX_LOOKUP_WORD_BYTES = 64
# Number of chunks whose word counts a task pre-aggregates before returning them to Spark.
_CHUNKS_PER_AGGREGATION = 16


class Vocabulary:
    """A mapping from tokens to ranks, which also serve as token ids.

    Every byte must be a token, and merging by rank must produce every longer token from two lower-ranked tokens,
    as is the case for any BPE-trained vocabulary.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every byte must be a token")
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= rank < len(_SYMBOLS) for rank in ranks.values()
        ):
            raise ValueError(
                f"ranks must be distinct, at least 0 and below {len(_SYMBOLS)}"
            )
        self.ranks = dict(ranks)
        self.merges = {self._halves(token): token for token in ranks if len(token) > 1}

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS_FILE, folder: str | None = None
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. ``folder`` defaults to ``TOKENIZER_DIR``."""
        lines = (
            (Path(folder or os.environ["TOKENIZER_DIR"]) / name)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def rank_map(self, spark: SparkSession) -> Column:
        """Build the bucketed map from each symbol pair to its merge.

        A merge is the merged symbol followed by the pair, so that merges sort by rank.

        The literal is wrapped in a scalar subquery; otherwise Spark would print and retain megabytes with every
        plan. Lambdas can't contain subqueries, so select it as a column first and let the optimizer inline it.
        """
        buckets = [[] for _ in range(_MERGE_BUCKETS)]
        for token_pair, token in self.merges.items():
            pair_key = self._spell(*token_pair).encode()
            buckets[zlib.crc32(pair_key) % _MERGE_BUCKETS].append(
                (pair_key, self._spell(token, *token_pair))
            )
        schema = StructType.fromDDL("buckets array<map<binary, string>>")
        return create_local_df(spark, [{"buckets": buckets}], schema).scalar()

    def encode_word(self, word: Column, rank_map: Column) -> Column:
        """Encode a non-empty word as token ids, in O(word length * distinct merges applied) time."""
        all_bytes = bytes(range(256))
        symbols = F.translate(
            F.decode(word.cast("binary"), "ISO-8859-1"),
            all_bytes.decode("latin-1"),
            self._spell(*(bytes([byte]) for byte in all_bytes)),
        )
        # Each step shortens the word and no merge is applied twice, which bounds the number of iterations.
        return F.aggregate(
            F.array_repeat(
                F.lit(0), F.least(F.octet_length(word), F.lit(len(self.merges) + 1))
            ),
            F.struct(symbols.alias("symbols"), F.lit("").alias("merge")),
            lambda state, _: F.when(state["merge"].isNull(), state).otherwise(
                _apply_merge_step(state, rank_map)
            ),
            lambda state: F.transform(
                F.split(state["symbols"], ""),
                lambda symbol: F.ascii(symbol) - _SYMBOLS.start,
            ),
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array returns null, and an invalid token id fails the job."""
        tokens_by_id = {
            rank: base64.b64encode(token).decode() for token, rank in self.ranks.items()
        }
        tokens_json = json.dumps(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)]
        )
        # Casting between binary and string preserves the bytes, and only strings can be joined in one step.
        tokens = F.from_json(F.lit(tokens_json), "array<binary>").cast("array<string>")

        def lookup_token(token_id: Column) -> Column:
            return F.coalesce(
                F.get(tokens, token_id),
                F.raise_error(F.format_string("no token has the id %s", token_id)),
            )

        return F.array_join(F.transform(ids, lookup_token), "").cast("binary")

    def _spell(self, *tokens: bytes) -> str:
        return "".join(chr(_SYMBOLS[self.ranks[token]]) for token in tokens)

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            rank, idx = min(
                (self.ranks.get(b"".join(pair), math.inf), idx)
                for idx, pair in enumerate(pairwise(parts))
            )
            if rank > self.ranks[token]:
                raise ValueError(
                    f"token {token!r} can't be merged from tokens of lower rank"
                )
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts[0], parts[1]


def _apply_merge_step(state: Column, rank_map: Column) -> Column:
    """Apply the pending ``merge`` to ``symbols`` and select the next merge."""

    def lookup_merge(pair: Column) -> Column:
        return rank_map[F.crc32(pair).bitwiseAND(_MERGE_BUCKETS - 1)][pair]

    def with_best_merge(symbols: Column) -> Column:
        last_start = F.greatest(
            F.octet_length(symbols) - (2 * _SYMBOL_BYTES - 1), F.lit(1)
        )
        starts = F.sequence(F.lit(1), last_start, F.lit(_SYMBOL_BYTES))
        merges = F.transform(
            starts,
            lambda start: lookup_merge(F.substring(symbols, start, 2 * _SYMBOL_BYTES)),
        )
        return F.struct(
            symbols.cast("string").alias("symbols"), F.array_min(merges).alias("merge")
        )

    merged_symbol = F.substring(state["merge"], 1, 1)
    pair = F.substring(state["merge"], 2, 2)
    return bind_once(
        F.replace(state["symbols"], pair, merged_symbol).cast("binary"), with_best_merge
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, table_words: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each row. Special tokens are not recognised.

    Null or empty text yields no ids. ``doc_id`` is passed through unchanged, even if null or duplicated. Empty input
    returns no rows. At most ``table_words`` words are pre-encoded, using about 50 bytes each in every task; this
    setting does not affect the output.
    """
    configure_udf_execution()
    pretokenizer = Pretokenizer()
    rank_map = vocabulary.rank_map(docs.sparkSession)
    encode_word = partial(vocabulary.encode_word, rank_map=F.col("rank_map"))
    frequent_df = _top_frequent_words(_count_words(docs, pretokenizer), table_words)
    word_table = _distribute_word_table(
        frequent_df.withColumn("rank_map", rank_map).select(
            "word", encode_word(F.col("word")).alias("ids")
        )
    )

    def segment_texts(texts: pa.Array) -> pa.Array:
        return _segment_by_lookup(pretokenizer.split(texts), word_table.rows)

    segments = map_texts(
        segment_texts, "array<struct<ids: array<int>, word: string>>", "text"
    )
    encoded_segments = F.transform(
        "stretches", lambda segment: F.coalesce(segment.ids, encode_word(segment.word))
    )
    segmented_df = docs.select("doc_id", segments.alias("stretches"))
    return segmented_df.withColumn("rank_map", rank_map).select(
        "doc_id", F.flatten(encoded_segments).alias("ids")
    )


def _count_words(docs: DataFrame, pretokenizer: Pretokenizer) -> DataFrame:
    def count_chunk(texts: pa.Array) -> pa.Table:
        words = pretokenizer.split(texts)
        return pa.table({"word": words.vocabulary, "n": np.bincount(words.codes)})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = (
            count_chunk(batch["text"][chunk])
            for batch in batches
            for chunk in iter_chunks(batch["text"])
        )
        for tables in batched(chunk_counts, _CHUNKS_PER_AGGREGATION):
            yield from pa.concat_tables(tables).group_by(
                "word", use_threads=False
            ).aggregate([("n", "sum")]).to_batches()

    partial_counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "word string, n_sum long"
    )
    return (
        partial_counts_df.filter(F.octet_length("word") <= _MAX_LOOKUP_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n_sum").alias("n"))
    )


def _top_frequent_words(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent repeated words. A histogram finds the cutoff to avoid a sort."""
    binned_df = materialize_and_release(
        counts_df.filter("n > 1").select(
            "word", F.floor(8 * F.log2("n")).alias("grade")
        )
    )
    histogram = sorted(binned_df.groupBy("grade").count().collect(), reverse=True)
    running_totals = accumulate(row["count"] for row in histogram)
    selected_bins = [
        row["grade"]
        for row, total in zip(histogram, running_totals, strict=True)
        if total <= limit
    ]
    return binned_df.filter(F.col("grade").isin(selected_bins)).select("word")


def _signed_hashes(words: pa.Array) -> pa.Array:
    return pa.array(hash_words(words).view(np.int64))


def _distribute_word_table(words: DataFrame) -> "_WordTable":
    """Write the size-bounded table of words and ids to a single file and distribute it to every executor.

    A broadcast would also hold several copies of the table in driver memory.
    """
    hashed_df = words.repartition(1).withColumn(
        "hash", map_texts(_signed_hashes, "long", "word")
    )
    (path,) = store(hashed_df.sortWithinPartitions("hash"), "words").inputFiles()
    words.sparkSession.sparkContext.addFile(path)
    return _WordTable(path.rpartition("/")[2])


@dataclass
class _WordTable:
    """Lookup table from ``word`` to token ``ids``, sorted by ``hash`` and loaded lazily by each task."""

    file_name: str

    @cached_property
    def rows(self) -> pa.Table:
        return (
            pq.ParquetFile(SparkFiles.get(self.file_name))
            .read(use_threads=False)
            .combine_chunks()
        )


def _segment_by_lookup(words: TokenizedTexts, table: pa.Table) -> pa.Array:
    """Split each text into segments: the ``ids`` of a run of words found in the table, or one unmatched ``word``."""
    indices = np.searchsorted(
        table["hash"].to_numpy(), _signed_hashes(words.vocabulary)
    )
    candidates = table.take(pa.array(indices, mask=indices == len(table)))
    is_known = (
        pc.equal(candidates["word"], words.vocabulary)
        .fill_null(False)
        .to_numpy()[words.codes]
    )
    ids = candidates["ids"].combine_chunks().take(pa.array(words.codes, mask=~is_known))

    starts = np.flatnonzero(run_start_mask(words.owners, is_known) | ~is_known)
    offsets = ids.offsets.take(np.append(starts, len(ids)))
    segment_ids = pa.ListArray.from_arrays(
        offsets, ids.values, mask=pa.array(~is_known[starts])
    )
    unmatched_words = words.vocabulary.take(
        pa.array(words.codes[starts], mask=is_known[starts])
    )
    segments_per_text = np.bincount(words.owners[starts], minlength=len(words.per_text))
    return to_list_array(
        pa.StructArray.from_arrays([segment_ids, unmatched_words], ["ids", "word"]),
        segments_per_text,
    )
