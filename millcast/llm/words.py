"""Vectorized word tokenization and shingling. Words are delimited by ASCII whitespace."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from millcast.llm.batches import counts_to_offsets, run_start_mask

SHINGLE_WORDS = 5

# The odd 64-bit constants of the SplitMix64 generator: its increment and the two multipliers of its finalizer.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order: word ``i`` is ``vocabulary[codes[i]]``, in text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray


class Shingles(NamedTuple):
    """Hashed word n-grams: shingle ``i`` starts at word ``positions[i]`` of text ``owners[i]``."""

    hashes: np.ndarray
    owners: np.ndarray
    positions: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """Combine 64-bit columns into one uniformly distributed 64-bit hash per row. Column order matters."""
    mixed = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        mixed *= _INCREMENT
        mixed += column.view(np.uint64)
    mixed = (mixed ^ mixed >> 30) * _FIRST_MULTIPLIER
    mixed = (mixed ^ mixed >> 27) * _SECOND_MULTIPLIER
    return mixed ^ mixed >> 31


def build_shingles(
    words: TokenizedTexts, width: int, whole_if_short: bool = True
) -> Shingles:
    """Hash every ``width``-word shingle. With ``whole_if_short``, a shorter non-empty text counts as one shingle."""
    indices = np.arange(len(words.codes))
    positions = indices - counts_to_offsets(words.per_text)[words.owners]

    # Zero-pad after each text so that shingles never cross into the next one.
    padded_indices = indices + width * words.owners
    padded_length = len(indices) + width * len(words.per_text)
    padded_hashes = np.zeros(padded_length + width, dtype=np.uint64)
    padded_hashes[padded_indices] = hash_words(words.vocabulary)[words.codes]
    hashes = combine_hashes(
        *(padded_hashes[shift : shift + padded_length] for shift in range(width))
    )

    last_starts = words.per_text - width
    is_valid_start = (
        positions
        <= (np.maximum(last_starts, 0) if whole_if_short else last_starts)[words.owners]
    )
    return Shingles(
        hashes[padded_indices[is_valid_start]],
        words.owners[is_valid_start],
        positions[is_valid_start],
    )


def compute_shingle_sets(
    texts: pa.Array, width: int, ceiling: int = 2**64 - 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes up to ``ceiling``, concatenated, and the count per text.

    If all of a text's hashes exceed ``ceiling``, its minimum hash is kept. Hashing is ASCII case-insensitive.
    """
    hashes, text_indices, _ = build_shingles(split_words(pc.ascii_lower(texts)), width)
    min_hashes = np.full(len(texts), 2**64 - 1, dtype=np.uint64)
    np.minimum.at(min_hashes, text_indices, hashes)
    keep_mask = hashes <= np.maximum(min_hashes, ceiling)[text_indices]
    hashes = hashes[keep_mask]
    text_indices = text_indices[keep_mask]
    for start, stop in pairwise(counts_to_offsets(np.bincount(text_indices)).tolist()):
        hashes[start:stop].sort()
    distinct_mask = run_start_mask(text_indices, hashes)
    return hashes[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(texts)
    )
