import hashlib
import re
from collections import defaultdict

import pytest

from millcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_edge_cases_match_brute_force(spark):
    assert to_multiset(
        find_exact_duplicates(documents(spark, EDGE_CASE_DOCUMENTS), 1 << 16)
    ) == to_multiset(brute_force_dedup(EDGE_CASE_DOCUMENTS))


def test_texts_with_reordered_or_repeated_blocks_are_not_duplicates(spark):
    texts = [
        "ab",
        "abab",
        "ababab",
        "abababab",
        "ababababab",
        "abcd",
        "cdab",
        "abcdab",
        "ababcd",
        "aba",
        " ab",
        "ab ",
    ]
    rows = list(enumerate(texts * 2))
    assert to_multiset(
        find_exact_duplicates(documents(spark, rows), block_chars=2)
    ) == to_multiset(brute_force_dedup(rows))


def test_skewed_group_gets_single_id_despite_salting(spark):
    rows = [
        (doc_id, generate_text(300, doc_id if doc_id % 10 == 0 else -1))
        for doc_id in range(600)
    ]
    assert to_multiset(find_exact_duplicates(documents(spark, rows))) == to_multiset(
        brute_force_dedup(rows)
    )


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (3, "a  b"),
        (4, "a b"),
        (5, "c"),
        (5, "c"),
        (5, "d"),
        (None, "c"),
        (None, "e"),
        (7, None),
        (8, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(3, "a  b"), (5, "c"), (5, "d"), (None, "e"), (7, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_rejects_zero_block_chars(spark):
    with pytest.raises(ValueError, match="block_chars"):
        find_exact_duplicates(documents(spark, []), block_chars=0)
