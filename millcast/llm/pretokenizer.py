"""BPE pre-tokenization: split texts into the matches of ``SPLIT_PATTERN``, the words within which merges apply.

Whether a match starts at a character depends only on nearby characters. All word boundaries in a chunk of texts can
therefore be found with a few vectorized comparisons, several times faster than with a regex engine.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from millcast.llm.batches import counts_to_offsets, run_start_mask
from millcast.llm.words import TokenizedTexts

# The split pattern used by byte-level BPE vocabularies, and the English contractions that it matches first.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class Pretokenizer:
    """Split texts using a character class table, run-length encoded so it is small enough to serialize with a task."""

    def __init__(self) -> None:
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        classes = np.full(len(all_chars), _OTHER, dtype=np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_SPACE, r"\p{White_Space}+"),
        ):
            for match in regex.finditer(pattern, all_chars):
                classes[match.start() : match.end()] = char_class
        run_starts = np.flatnonzero(run_start_mask(classes))
        self._classes = classes[run_starts]
        self._lengths = np.diff(run_starts, append=len(classes))

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split non-null texts into words. Concatenating a text's words reproduces the text."""
        utf8_bytes = b"".join(texts.cast(pa.binary()).to_pylist())
        text_starts = counts_to_offsets(pc.utf8_length(texts).to_numpy())
        word_starts = np.flatnonzero(
            self._cuts(
                np.frombuffer(utf8_bytes.decode().encode("utf-32-le"), "<u4"),
                text_starts,
            )
        )

        char_byte_offsets = np.flatnonzero(
            np.frombuffer(utf8_bytes + b" ", np.uint8) & 0xC0 != 0x80
        )
        word_offsets = pa.py_buffer(char_byte_offsets[word_starts].astype(np.int32))
        encoded = pa.StringArray.from_buffers(
            len(word_starts) - 1, word_offsets, pa.py_buffer(utf8_bytes)
        ).dictionary_encode()
        word_counts = np.diff(np.searchsorted(word_starts, text_starts))
        return TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.arange(len(texts)).repeat(word_counts),
            word_counts,
        )

    def _cuts(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a word, with a trailing True for the end of the input."""
        classes = self._classes.repeat(self._lengths).take(code_points)
        is_text_start = np.zeros(len(code_points) + 1, dtype=bool)
        is_text_start[text_starts] = True
        is_boundary = is_text_start | np.append(run_start_mask(classes), True)

        # Split the last whitespace character before a word from its run. A plain space becomes that word's prefix.
        is_space = classes == _SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
        )
        is_boundary[last_spaces] = True
        is_boundary[last_spaces + 1] = code_points[last_spaces] != ord(" ")

        apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
        for contraction in _CONTRACTIONS:
            match_starts = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                match_starts = match_starts[~is_text_start[match_starts + offset]]
                match_starts = match_starts[
                    code_points[match_starts + offset] == ord(letter)
                ]
            (
                is_boundary[match_starts + 1],
                is_boundary[match_starts + len(contraction)],
            ) = (False, True)
        return is_boundary
