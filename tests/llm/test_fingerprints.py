import pytest
from pyspark.sql import functions as F

from millcast.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    estimate_corpus_containment,
    merge,
    estimate_jaccard,
    compute_sketch,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text
from tests.llm.test_near_dedup import shingle_set


def compare_sketches(spark, left_text, right_text, *expressions):
    texts = documents(spark, [(1, left_text, right_text)], ("doc_id", "one", "other"))
    sketches = texts.select(
        compute_sketch("one").alias("one"), compute_sketch("other").alias("other")
    )
    return sketches.select(*expressions).first()


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_min_hash(spark):
    rows = (
        documents(spark, EDGE_CASE_DOCUMENTS)
        .select("text", compute_sketch("text", scale=1), compute_sketch("text"))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for text, all_hashes, sketch in rows:
        assert len(all_hashes) == len(shingle_set(text)) and all_hashes == sorted(
            all_hashes
        )
        assert sketch == (
            [value for value in all_hashes if value < 2**63 // 8] or all_hashes[:1]
        )


def test_containment_detects_partial_overlap_despite_low_jaccard(spark):
    short_text = f"{generate_text(1000, 1)} {generate_text(1000, 2)}"
    long_text = f"{generate_text(100_000, 3)} {generate_text(1000, 1).upper()}"
    metrics = (
        estimate_containment("one", "other"),
        estimate_containment("other", "one"),
        estimate_jaccard("one", "other"),
    )
    assert compare_sketches(spark, short_text, long_text, *metrics) == pytest.approx(
        (0.5, 0.01, 0.01), rel=0.2
    )


def test_merged_sketches_of_overlapping_halves_equal_full_sketch(spark):
    words = generate_text(2000, 4).split()
    (merged,) = compare_sketches(
        spark, " ".join(words[:1004]), " ".join(words[1000:]), merge("one", "other")
    )
    full_sketch, hex_sketch = compare_sketches(
        spark, " ".join(words), None, "one", sketch_to_hex("one")
    )
    assert merged == full_sketch and hex_sketch == "".join(
        f"{value:016x}" for value in full_sketch
    )


def test_short_texts_match_only_themselves(spark):
    texts = documents(
        spark,
        [(n, generate_text(6, n), generate_text(3, 100 + n)) for n in range(100)],
        ("doc_id", "one", "other"),
    )
    sketches = texts.select(
        compute_sketch("one").alias("one"), compute_sketch("other").alias("other")
    )
    rows = sketches.select(
        sketch_to_hex("one"),
        estimate_containment("one", "one"),
        estimate_jaccard("one", "other"),
    ).collect()
    assert len({row[0] for row in rows}) == 100 and {row[1:] for row in rows} == {
        (1, 0)
    }


def test_short_text_sketches_merge_exactly(spark):
    word_lists = [generate_text(7, seed).split() for seed in range(100)]
    rows = [
        (n, " ".join(words[:6]), " ".join(words[2:]), " ".join(words))
        for n, words in enumerate(word_lists)
    ]
    text_columns = ("one", "other", "whole")
    sketches = documents(spark, rows, ("doc_id", *text_columns)).select(
        *(compute_sketch(name).alias(name) for name in text_columns)
    )
    assert all(
        merged == full_sketch
        for merged, full_sketch in sketches.select(
            merge("one", "other"), "whole"
        ).collect()
    )


def test_empty_sketches_match_only_each_other(spark):
    expressions = (
        estimate_containment("one", "other"),
        estimate_containment("other", "one"),
        estimate_jaccard("one", "other"),
        sketch_to_hex("one"),
    )
    assert compare_sketches(spark, None, " ", *expressions) == (1, 1, 1, "")
    assert compare_sketches(spark, None, generate_text(500, 1), *expressions) == (
        0,
        0,
        0,
        "",
    )


def test_corpus_containment_detects_text_split_across_documents(spark):
    corpus_df = documents(
        spark,
        [
            (1, generate_text(800, 1)),
            (2, generate_text(800, 2)),
            (2, generate_text(800, 2)),
            (3, None),
        ],
    )
    docs_df = documents(
        spark,
        [
            (1, f"{generate_text(800, 1)} {generate_text(800, 2)}"),
            (None, generate_text(800, 3)),
            (3, None),
        ],
    )
    containment_df = estimate_corpus_containment(docs_df, corpus_df).select(
        "doc_id", F.round("containment", 1)
    )
    assert to_multiset(containment_df) == to_multiset(
        [(1, 1.0), (None, 0.0), (3, None)]
    )
    assert estimate_corpus_containment(documents(spark, []), corpus_df).isEmpty()
