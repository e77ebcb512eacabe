"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972), in DataFrame operations.

Texts are split into fixed-length blocks, which are sorted so that identical blocks get the same integer id (the
``name`` column). Adjacent ids are then paired and each distinct pair gets a new id, halving every document until it
is reduced to a single content id. Ids come from comparing contents rather than hashing, so they can't collide.

The text is shuffled once. Each later pass shuffles a few integers per block, half as many as the previous pass.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millcast.llm.tables import pack_as_struct, store, text_or_empty
from millcast.operators.joins import join_lookup
from millcast.session import get_cpu_bound_partition_count, materialize

BLOCK_CHARS = 1024

# The digest only distinguishes rows that share a doc_id. It is never used to match different doc_ids as duplicates.
_DOCUMENT_KEY = ["doc_id", "text_sha256"]
# A block is salted if its copies would fill more than this fraction of an average partition.
_HOT_KEY_SHARE = 0.25


def normalize_whitespace(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one space; empty for null."""
    # The pattern skips single spaces, which avoids most replacements.
    return F.regexp_replace(text_or_empty(text), r"\s(?:\s+|(?<! ))", " ")


def find_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group the documents whose normalized texts are identical.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest id in the group), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalized text). Exactly one row per group is kept, even if that row is
    duplicated. Null text is treated as empty. Rows that share an id are each grouped by their own text, and a row
    with a null id is kept only if all ids in its group are null. Empty input returns no rows.
    """
    content_ids_df = _compute_content_ids(docs, block_chars)
    group_stats_df = content_ids_df.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")
    )
    joined_df = join_lookup(content_ids_df, group_stats_df, ["level", "name"])
    exploded_df = joined_df.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return exploded_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns and their original text."""
    kept_keys_df = (
        find_exact_duplicates(docs, block_chars)
        .filter("kept")
        .select(F.struct(*_DOCUMENT_KEY).alias("document"))
    )
    document_key = F.struct(
        "doc_id", F.sha2(normalize_whitespace("text"), 256).alias("text_sha256")
    )
    candidates_df = pack_as_struct(docs, document=document_key).join(
        kept_keys_df, "document", "left_semi"
    )
    # Break ties on id and text with a hash of the whole row, so that the result is deterministic.
    dedup_window = Window.partitionBy("document").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        candidates_df.withColumn("turn", F.row_number().over(dedup_window))
        .filter("turn = 1")
        .select("row.*")
    )


def _compute_content_ids(docs: DataFrame, block_chars: int) -> DataFrame:
    """Return each document's content id (``name``), the ``level`` that assigned it and its row count (``repeats``)."""
    pairs_df = store(
        _pair_adjacent_ids(_assign_block_ids(_split_into_blocks(docs, block_chars))),
        "pairs",
    )
    max_length = pairs_df.agg(F.max("length")).first()[0] or 1
    level_dfs = [pairs_df]
    for _ in range((max_length - 1).bit_length()):
        pairs_df = store(
            _pair_adjacent_ids(_assign_pair_ids(pairs_df.filter("length > 1"))), "pairs"
        )
        level_dfs.append(pairs_df)
    completed_dfs = (
        df.filter("length = 1").withColumn("level", F.lit(level))
        for level, df in enumerate(level_dfs)
    )
    return reduce(DataFrame.unionByName, completed_dfs).select(
        *_DOCUMENT_KEY, "repeats", "level", F.col("left").alias("name")
    )


def _split_into_blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """Return one row per ``block``, with its ``position`` and the document's block count (``length``).

    An empty text yields one empty block.
    """
    if block_chars < 1:
        raise ValueError("block_chars must be at least 1")
    split_df = docs.select("doc_id", normalize_whitespace("text").alias("text")).select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{block_chars}}}+"), 0).alias(
            "blocks"
        ),
    )
    with_length_df = split_df.withColumn(
        "length", F.greatest(F.size("blocks"), F.lit(1))
    )
    return with_length_df.select(
        *_DOCUMENT_KEY,
        "length",
        F.lit(1).alias("repeats"),
        F.posexplode_outer("blocks").alias("position", "block"),
    ).fillna({"position": 0, "block": ""})


def _assign_block_ids(blocks_df: DataFrame) -> DataFrame:
    """Assign each block the row id of its first occurrence in sorted order.

    To limit skew, the n copies of a hot block are salted into sqrt(n) separately sorted runs. The first rows of
    those runs are then reconciled to one canonical id.
    """
    partition_keys = ["block", "salt"]
    sorted_df = (
        _salt_hot_blocks(blocks_df)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
    )
    runs_df = sorted_df.withColumn("place", F.monotonically_increasing_id()).withColumn(
        "name", F.min("place").over(Window.partitionBy(*partition_keys))
    )
    salted_run_head = F.when(
        F.col("salt").isNotNull() & (F.col("place") == F.col("name")), F.col("block")
    )
    runs_df = store(
        runs_df.select(
            *_DOCUMENT_KEY,
            "length",
            "repeats",
            "position",
            "name",
            salted_run_head.alias("head"),
        ),
        "blocks",
    )
    canonical_ids_df = runs_df.filter(F.col("head").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("head")).alias("agreed")
    )
    return join_lookup(runs_df, canonical_ids_df, ["name"]).withColumn(
        "name", F.coalesce("agreed", "name")
    )


def _salt_hot_blocks(blocks_df: DataFrame) -> DataFrame:
    """Add a ``salt`` to hot blocks. They are detected by hash, so collisions affect partitioning but not grouping."""
    hashed_df = blocks_df.withColumn("hash", F.xxhash64("block"))
    counts_df = materialize(hashed_df.groupBy("hash").count())
    avg_partition_rows = counts_df.select(
        F.sum("count") / get_cpu_bound_partition_count(blocks_df.sparkSession)
    ).scalar()
    # Fewer than 1 / _HOT_KEY_SHARE blocks per partition can be this frequent, which bounds the broadcast size.
    hot_keys_df = counts_df.filter(F.col("count") > _HOT_KEY_SHARE * avg_partition_rows)
    salt = F.pmod(F.xxhash64(*_DOCUMENT_KEY, "position"), F.ceil(F.sqrt("count")))
    return hashed_df.join(F.broadcast(hot_keys_df), "hash", "left").withColumn(
        "salt", salt
    )


def _pair_adjacent_ids(block_ids_df: DataFrame) -> DataFrame:
    """Pair adjacent ids as ``left`` and ``right``. An unpaired last id is padded with -1, which is never a valid id."""
    is_left = F.col("position") % 2 == 0
    return block_ids_df.groupBy(
        *_DOCUMENT_KEY, "length", F.shiftright("position", 1).alias("pair")
    ).agg(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(is_left, -1).otherwise(F.col("name"))).alias("right"),
        F.sum(F.when(is_left, F.col("repeats"))).alias("repeats"),
    )


def _assign_pair_ids(pairs_df: DataFrame) -> DataFrame:
    """Assign each pair its row id among the sorted distinct pairs. The pairs become the next level's blocks."""
    join_keys = ["left", "right"]
    pair_ids_df = (
        pairs_df.select(join_keys)
        .distinct()
        .sortWithinPartitions(join_keys)
        .withColumn("name", F.monotonically_increasing_id())
    )
    next_length = F.shiftright(F.col("length") + 1, 1)
    return join_lookup(pairs_df, pair_ids_df, join_keys).select(
        *_DOCUMENT_KEY,
        next_length.alias("length"),
        "repeats",
        F.col("pair").alias("position"),
        "name",
    )
