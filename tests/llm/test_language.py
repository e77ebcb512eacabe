import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millcast.llm.language import (
    fit_mixture,
    filter_by_language_score,
    select_mixture,
    train_language_model,
)
from millcast.llm.queries import language_predictions
from millcast.llm.tables import read_table
from tests.llm.corpus import to_multiset, documents

SYLLABLES = {
    "aa": "ta ne si ro lu ka",
    "bb": "sch ung ein kei ber tan",
    "cc": "ció ado que ño mi ne",
}
LABELLED_COLUMNS = ("doc_id", "text", "lang")


def generate_language_text(language, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(language, 300, seed), language)
        for language in SYLLABLES
        for seed in range(1, 6)
    ]
    invalid_rows = [
        (None, None, "dd"),
        (7, "123 ...", "ee"),
        (8, "unlabelled words", None),
    ]
    return train_language_model(
        documents(spark, [*rows, *invalid_rows], LABELLED_COLUMNS)
    )


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.identify("text").alias("found")
    )
    return [row.found for row in sorted(predictions_df.collect())]


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_estimates_language_proportions_from_full_text(spark, model):
    pure, mixed = predict_languages(
        spark,
        model,
        [
            generate_language_text("cc", 200).upper(),
            f"{generate_language_text('aa', 60_000)}\n{generate_language_text('bb', 140_000)}",
        ],
    )
    assert pure == ("cc", 1.0, {"cc": 1.0})
    assert mixed.lang == "bb" and mixed.mixture == pytest.approx(
        {"aa": 0.3, "bb": 0.7}, abs=0.02
    )
    assert mixed.score == pytest.approx(mixed.mixture["bb"])


def test_detects_foreign_sentence_but_ignores_single_foreign_word(spark, model):
    with_word, with_sentence = predict_languages(
        spark,
        model,
        [
            f"{generate_language_text('aa', 200)} {suffix}"
            for suffix in ("schungber", generate_language_text("bb", 12))
        ],
    )
    assert set(with_word.mixture) == {"aa"} and set(with_sentence.mixture) == {
        "aa",
        "bb",
    }


def test_script_without_spaces_is_weighted_by_length(spark):
    def generate_chinese_text(n_letters, seed):
        # Synthetic test data: Chinese characters in random order.
        return "".join(
            random.Random(seed).choices("的一是不了人我在有他这中大来上国", k=n_letters)
        )

    training_rows = [
        (1, generate_language_text("aa", 900), "aa"),
        (2, generate_chinese_text(5000, 9), "zh"),
    ]
    model = train_language_model(documents(spark, training_rows, LABELLED_COLUMNS))
    paragraphs = "\n".join(
        [
            *(generate_chinese_text(1000, seed) for seed in range(3)),
            generate_language_text("aa", 12),
        ]
    )
    unspaced_text = (
        generate_chinese_text(600, 4)
        + generate_language_text("aa", 200).replace(" ", "")[:400]
    )
    mostly_chinese, no_letters, unspaced = predict_languages(
        spark, model, [paragraphs, "12 34", unspaced_text]
    )
    assert (
        mostly_chinese.lang == "zh"
        and mostly_chinese.score > 0.95
        and set(mostly_chinese.mixture) == {"aa", "zh"}
    )
    assert no_letters.lang == "und" and unspaced.mixture == pytest.approx(
        {"aa": 0.4, "zh": 0.6}, abs=0.02
    )


def test_text_without_letters_is_undetermined_and_unknown_script_scores_zero(
    spark, model
):
    *no_letters, unknown_script = predict_languages(
        spark, model, [None, "", " \n", "12 + 3 😀 \x00", "этих мягких булок"]
    )
    assert no_letters == [("und", 0.0, {})] * 4
    assert unknown_script.lang in SYLLABLES and unknown_script.score == 0


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(0).random((500, 2)) ** [3, 4]
    grid = np.linspace(0, 1, 1001)
    best_proportion = grid[np.log(likelihoods @ [grid, 1 - grid]).sum(axis=0).argmax()]
    assert fit_mixture(likelihoods, np.array([0.5, 0.5]))[0][0] == pytest.approx(
        best_proportion, abs=0.002
    )
    assert select_mixture(likelihoods, penalty=1)[0] == pytest.approx(
        best_proportion, abs=0.002
    )
    assert select_mixture(likelihoods, penalty=1e6).tolist() == [1, 0]


def test_filter_keeps_identified_rows_and_preserves_schema_and_duplicates(spark, model):
    valid_rows = [
        (1, generate_language_text("aa", 9)),
        (1, generate_language_text("aa", 9)),
        (
            None,
            f"{generate_language_text('bb', 40)} {generate_language_text('cc', 25)}",
        ),
    ]
    valid_rows.append(
        (5, " ".join(generate_language_text(language, 30) for language in SYLLABLES))
    )
    docs = documents(spark, [*valid_rows, (2, None), (3, "42"), (4, "мягких булок")])
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.dtypes == docs.dtypes and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(valid_rows)


def test_filter_sums_proportions_of_known_languages_only(spark, model):
    known_text = " ".join(
        generate_language_text(language, 30) for language in SYLLABLES
    )
    docs = documents(
        spark,
        [(n_unknown, known_text + " мягких" * n_unknown) for n_unknown in (0, 60, 120)],
    )
    assert to_multiset(
        filter_by_language_score(docs, model).select("doc_id")
    ) == to_multiset([(0,), (60,)])
    assert to_multiset(
        filter_by_language_score(docs, model, min_score=0.9).select("doc_id")
    ) == to_multiset([(0,)])


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(documents(spark, [], LABELLED_COLUMNS))
    assert (
        predict_languages(spark, model, ["some words"]) == [("und", 0.0, {})]
        and predict_languages(spark, model, []) == []
    )


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            documents(spark, [(1, "a", label) for label in "xyz"], LABELLED_COLUMNS),
            max_languages=2,
        )


def test_predicts_held_out_documents_without_label_leakage(
    spark, larger_sources, tmp_path
):
    docs = read_table(spark, larger_sources, "documents")
    predictions_df = language_predictions(spark, larger_sources)
    held_out = predictions_df.filter("held_out").join(docs, "doc_id").collect()
    assert (
        len(held_out) > 150
        and np.mean([row.lang == row.lang_pred for row in held_out]) >= 0.98
    )

    masked_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, "zz"
    ).otherwise(F.col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_multiset(language_predictions(spark, str(tmp_path))) == to_multiset(
        predictions_df
    )
