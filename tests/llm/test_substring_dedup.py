import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millcast.llm.queries import repeated_passages
from millcast.llm.substring_dedup import RelativeParse, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    read_source_rows,
    generate_text,
    split_words,
)

SMALL_VOCAB_WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"ab"]), max_size=40)


def windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def brute_force_dedup(rows, width):
    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: row[0],
        reverse=True,
    ):
        min_doc_id_by_window.update(
            dict.fromkeys(windows(split_words(text), width), doc_id)
        )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            pos
            for pos, window in enumerate(windows(words, width))
            if doc_id is not None and min_doc_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        cleaned_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), cleaned_text.decode()


@given(
    SMALL_VOCAB_WORD_LISTS,
    st.lists(SMALL_VOCAB_WORD_LISTS, max_size=3),
    st.integers(1, 6),
)
def test_repeat_spans_cover_exactly_the_repeated_windows(words, references, width):
    reference_windows = {
        window for reference in references for window in windows(reference, width)
    }
    starts = [
        start
        for start, window in enumerate(windows(words, width))
        if window in reference_windows
    ]
    spans = RelativeParse(words, map(b" ".join, references)).repeats(width)
    assert {pos for span in spans for pos in range(*span)} == {
        start + offset for start in starts for offset in range(width)
    }


def test_finds_window_spanning_greedy_factor_boundary():
    parse = RelativeParse(b"a b c d e".split(), [b"a b c", b"b c d e"])
    assert list(parse.factors()) == [(0, 3), (3, 5)] and list(parse.repeats(4)) == [
        (1, 5)
    ]


def test_edge_case_rows_match_brute_force(spark):
    cleaned_df = remove_repeated_passages(documents(spark, EDGE_CASE_DOCUMENTS)).drop(
        "spans"
    )
    assert to_multiset(cleaned_df) == to_multiset(
        brute_force_dedup(EDGE_CASE_DOCUMENTS, 13)
    )


@pytest.mark.parametrize("block_words", [1, 7, 256])
def test_result_is_independent_of_block_size(spark, block_words):
    rows = [
        (doc_id * 7919 % 101, generate_text(60, doc_id, vocabulary=4))
        for doc_id in range(80)
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows), 6, block_words).drop(
        "spans"
    )
    assert to_multiset(cleaned_df) == to_multiset(brute_force_dedup(rows, 6))


def test_keeps_all_occurrences_of_shared_passage_in_first_document_only(spark):
    passage = generate_text(55, -1)
    rows = [
        (doc_id, f"own{doc_id} {passage} mine{doc_id} {passage}")
        for doc_id in range(300)
    ]
    spans = {
        row.doc_id: row.spans
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert spans == {
        doc_id: [(1, 56), (57, 112)] if doc_id else [] for doc_id in range(300)
    }


def test_repeated_passages_query_matches_brute_force(spark, larger_sources):
    expected = brute_force_dedup(
        read_source_rows(larger_sources, "documents", "doc_id", "text"), 13
    )
    expected_hashed = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in expected
    ]
    assert to_multiset(repeated_passages(spark, larger_sources)) == to_multiset(
        expected_hashed
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
