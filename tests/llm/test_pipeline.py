from collections import Counter

import corpus_pipeline
from millcast.llm import bpe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    generate_text,
)

COLUMNS = ("doc_id", "text", "lang", "source")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    valid_rows = [
        (
            100 + n,
            generate_text(50, 100 + n),
            "aa" if n % 7 else None,
            "a" if n < 10 else "b",
        )
        for n in range(40)
    ]
    duplicate_rows = [
        (200, valid_rows[0][1].replace(" ", "\n"), "aa", "a"),
        (201, replace_random_words(valid_rows[1][1], 1, 1), "aa", "a"),
    ]
    invalid_rows = [
        (202, "12 345", "aa", "a"),
        (203, None, None, None),
        (204, "мягких булок", None, "a"),
    ]
    documents(
        spark, [*valid_rows, valid_rows[2], *duplicate_rows, *invalid_rows], COLUMNS
    ).write.parquet(str(tmp_path / "documents.parquet"))

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    rows = tokens_df.select(
        "doc_id", bpe.Vocabulary.load().decode("ids").cast("string")
    ).collect()
    assert set(rows) == {(doc_id, text) for doc_id, text, *_ in valid_rows}
    # The mix totals 60 documents: source a is capped at 2x its 10 documents, and the rest are sampled from b's 30.
    assert Counter(doc_id < 110 for doc_id, _ in rows) == {True: 20, False: 40}


def test_stages_handle_edge_case_rows_and_all_but_last_preserve_schema(spark):
    docs = documents(
        spark, [(*row, "aa", None) for row in EDGE_CASE_DOCUMENTS], COLUMNS
    )
    results = {name: stage(spark, docs, "") for name, stage in corpus_pipeline.STAGES}
    counts = {name: len(result.collect()) for name, result in results.items()}
    assert all(result.dtypes == docs.dtypes for result in list(results.values())[:-1])
    assert 15 < counts.pop("source_mix") < 30
    # Five rows contain no letters, and the mixed-script documents 7 and 8 resemble nothing else in the corpus.
    assert (
        results["language_id"]
        .filter("doc_id IN (1, 2, 3, 4, 7, 8) OR text IS NULL")
        .isEmpty()
    )
    assert counts == {
        "language_id": 13,
        "exact_dedup": 12,
        "near_dedup": 15,
        "byte_bpe": 20,
    }


def test_empty_input_returns_no_tokens(spark, tmp_path):
    documents(spark, [], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
