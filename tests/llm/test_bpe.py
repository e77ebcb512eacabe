import hashlib
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from millcast.llm import bpe
from millcast.llm.pretokenizer import SPLIT_PATTERN, Pretokenizer
from millcast.llm.queries import token_round_trip
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    read_source_rows,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
PRETOKENIZER = Pretokenizer()
EDGE_CASE_TEXTS = [
    "It's they'RE we'll 'd  two  spaces \n\n x\t\n  ",
    "a b   c  d\x85e\x1c\x1df​ g﻿",
    '<|endoftext|> 12345678 ٣٤٥ ½ é 👩‍👩‍👧 \U0010ffff \\ "',
    "Привет, мир! こんにちは世界 नमस्ते दुनिया",
    "".join(map(chr, range(0x250))),
    "a" * 20_001 + " " * 3001 + "=" * 777 + "ab" * 500,
    "".join(random.Random(0).choices("etaoinshrdlu", k=3000)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*" 'stmdl1.\n\xa0é", "'re", "ve", "'l"])).map("".join)
        | st.text()
    )
)
def test_pretokenizer_matches_split_pattern(texts):
    words = PRETOKENIZER.split(pa.array(texts, pa.string()))
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in regex.findall(SPLIT_PATTERN, text)
    ]
    assert (
        list(
            zip(
                words.owners,
                words.vocabulary.take(words.codes).to_pylist(),
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.parametrize("table_words", [0, 2000])
def test_encode_matches_tiktoken_and_round_trips(
    spark, vocabulary, expected_ids, table_words
):
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(EDGE_CASE_TEXTS, 100)]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, table_words)
    results = encoded_df.withColumn("decoded", vocabulary.decode("ids")).collect()
    assert to_multiset(
        (doc_id, tuple(ids), bytes(decoded)) for doc_id, ids, decoded in results
    ) == to_multiset(
        (doc_id, tuple(expected_ids(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_sample_document_digests_match_tiktoken(spark, given_sources, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        joined_ids = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in (joined_ids, text)),
        )

    expected = [
        build_expected_row(*row)
        for row in read_source_rows(given_sources, "documents", "doc_id", "text")
    ]
    assert to_multiset(token_round_trip(spark, given_sources)) == to_multiset(expected)


def test_decode_preserves_partial_utf8_and_rejects_unknown_ids(spark):
    def decode(*id_lists):
        df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
        return [
            row[0]
            for row in df.select(bpe.Vocabulary(BYTE_VOCAB).decode("ids")).collect()
        ]

    assert decode([0xC3], [], None) == [b"\xc3", b"", None]
    for unknown_id in (256, -1, None):
        with pytest.raises(SparkRuntimeException, match="no token has the id"):
            decode([65, unknown_id])


def test_encode_plan_has_no_shuffle_and_does_not_print_or_project_rank_map(
    spark, vocabulary, capsys
):
    bpe.encode(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"), vocabulary
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "aggregate(" in plan
        and "Exchange" not in plan
        and "rank_map" not in plan
        and len(plan) < 20_000
    )


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode(
        documents(spark, []), bpe.Vocabulary(BYTE_VOCAB), table_words=16
    ).isEmpty()


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, BYTE_VOCAB | {b"ab": 7}, BYTE_VOCAB | {b"abc": 256, b"ab": 257}],
)
def test_vocabulary_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        bpe.Vocabulary(ranks)
