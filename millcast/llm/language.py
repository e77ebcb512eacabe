"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed character n-grams, which gives every word a likelihood. A
document is a mixture in which each word comes from one language. Expectation-maximisation (EM) estimates the mixture
weights, and a language is selected only if it improves the log-likelihood by more than a penalty. A uniform
background distribution absorbs words that no language explains, such as those in an unseen script.
Long runs of letters, common in scripts without spaces, are split into segments of typical word length.

Training pre-aggregates n-gram counts within each task and shuffles only the partial counts. Prediction needs no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millcast.llm.batches import (
    iter_chunks,
    map_texts,
    counts_to_offsets,
    configure_udf_execution,
)
from millcast.llm.tables import pack_as_struct
from millcast.llm.words import combine_hashes, split_words

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_N_HASH_BUCKETS = 1 << 18
# Fraction of each language's probability mass that is spread uniformly, to cover n-grams unseen in training.
_SMOOTHING_WEIGHT = 0.01
# Cap, in nats, on the evidence that a single word can contribute against a language.
_WORD_EVIDENCE = 12.0
# Runs with more than _LONGEST_WORD n-grams per order are split evenly into segments of at most _ORDINARY_WORD.
_LONGEST_WORD, _ORDINARY_WORD = 16, 6
# EM has converged when every mixture weight changes by less than this.
_TOLERANCE = 1e-4

_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "mixture": pa.map_(pa.string(), pa.float64()),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A hashed n-gram language identification model.

    ``log_likelihoods`` has one row per hash bucket and one column per language, plus a last column for the uniform
    background distribution.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray

    def identify(self, text: Column | str, penalty: float = 10.0) -> Column:
        """Predict the language from the full text and return a struct of ``lang``, ``score`` and ``mixture``.

        ``mixture`` maps each selected language to its proportion of the words. To be selected, a language must
        improve the log-likelihood by ``penalty`` nats plus half the log of the word count. ``lang`` is the language
        with the largest proportion; ties go to the first in order. ``score`` is that proportion times the
        probability that its words do not belong to another language.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        # The broadcast size is bounded by the number of hash buckets and the language limit enforced in training.
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.languages, self.log_likelihoods)
        )
        return map_texts(
            lambda texts: LanguageModel(*broadcast_model.value)._predict(
                texts, penalty
            ),
            "struct<lang: string, score: double, mixture: map<string, double>>",
            text,
        )

    def _predict(self, texts: pa.Array, penalty: float) -> pa.Array:
        words = split_words(pc.utf8_lower(texts))
        buckets, lengths = _hash_ngrams(words.vocabulary)
        segment_starts, segment_counts = _split_long_runs(lengths)
        log_ratios = np.empty((len(segment_starts), len(self.languages) + 1))
        for lang_idx, log_likelihoods in enumerate(self.log_likelihoods.T):
            log_ratios[:, lang_idx] = np.add.reduceat(
                log_likelihoods[buckets].mean(axis=0), segment_starts
            )
        log_ratios = np.maximum(
            log_ratios - log_ratios.max(axis=1, keepdims=True), -_WORD_EVIDENCE
        )
        likelihoods = np.exp(log_ratios)

        # Each occurrence of a word that contains letters contributes one observation per segment.
        counts = np.where(lengths > 1, segment_counts, 0)[words.codes]
        offsets = counts_to_offsets(counts)
        segment_ids = np.repeat(
            counts_to_offsets(segment_counts)[words.codes] - offsets[:-1], counts
        ) + np.arange(offsets[-1])
        segments_by_doc = np.split(
            segment_ids, offsets[counts_to_offsets(words.per_text)[1:-1]]
        )
        return pa.array(
            [
                self._judge(likelihoods.take(ids, 0), log_ratios.take(ids, 0), penalty)
                for ids in segments_by_doc
            ],
            _PREDICTION_TYPE,
        )

    def _judge(
        self, likelihoods: np.ndarray, log_ratios: np.ndarray, penalty: float
    ) -> tuple:
        if not len(likelihoods) or not self.languages:
            return UNDETERMINED, 0.0, []
        weights = select_mixture(likelihoods, penalty + math.log(len(likelihoods)) / 2)
        mixture = [
            (language, weight)
            for language, weight in zip(self.languages, weights.tolist(), strict=False)
            if weight
        ]
        if not mixture:
            return self.languages[log_ratios.sum(axis=0)[:-1].argmax()], 0.0, []
        top_idx = weights[:-1].argmax()
        logits = (
            likelihoods[:, top_idx] * weights[top_idx] / (likelihoods @ weights)
        ) @ log_ratios
        odds = np.exp(logits - logits.max())
        return (
            self.languages[top_idx],
            min(weights[top_idx] * odds[top_idx] / odds.sum(), 1.0),
            mixture,
        )


def fit_mixture(
    likelihoods: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit one mixture weight per column by EM, starting from ``weights``. Return the weights and log-likelihood."""
    while len(weights) > 1:
        prev_weights = weights
        weights = weights * (
            (1 / len(likelihoods) / (likelihoods @ weights)) @ likelihoods
        )
        if abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights, np.log(likelihoods @ weights).sum()


def select_mixture(likelihoods: np.ndarray, penalty: float) -> np.ndarray:
    """Return the mixture weights that maximise the log-likelihood minus ``penalty`` per component (column) used.

    The candidates are the top-k components for k = 1, 2, ..., ranked by their weight in the full mixture.
    """
    n_components = likelihoods.shape[1]
    full_weights, upper_bound = fit_mixture(
        likelihoods, np.full(n_components, 1 / n_components)
    )
    ranking = np.argsort(-full_weights, kind="stable")
    best_score = -math.inf
    best_weights = np.zeros(n_components)
    for k in range(1, n_components + 1):
        if upper_bound - k * penalty <= best_score:
            break
        top_k = ranking[:k]
        weights, log_likelihood = fit_mixture(
            likelihoods[:, top_k], full_weights[top_k] / full_weights[top_k].sum()
        )
        if log_likelihood - k * penalty > best_score:
            best_score, best_weights[top_k] = log_likelihood - k * penalty, weights
    return best_weights


def train_language_model(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``, ignoring rows with no label or no letters.

    The model needs one megabyte per language, so more than ``max_languages`` distinct labels raise ``ValueError``.
    """
    configure_udf_execution()
    train_df = labelled_df.select("lang", "text").dropna()
    if labelled_df.select("lang").dropna().distinct().count() > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    partial_counts_df = train_df.mapInArrow(
        _count_ngrams, "lang string, slot int, n double"
    )
    totals = (
        partial_counts_df.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros(
        (_N_HASH_BUCKETS, len(languages) + 1), dtype=np.float32, order="F"
    )
    counts[
        totals["slot"], pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    ] = totals["n"]
    counts[:, -1] = 1
    counts *= (1 - _SMOOTHING_WEIGHT) / counts.sum(axis=0)
    counts += _SMOOTHING_WEIGHT / _N_HASH_BUCKETS
    return LanguageModel(tuple(languages), np.log(counts, out=counts))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose detected languages have a combined proportion of at least ``min_score``, with all columns.

    The default requires a majority of the words to be in any combination of the model's languages. It drops texts
    that are null, contain no letters, or mostly match none of those languages.
    """
    predictions_df = pack_as_struct(docs, found=model.identify("text"))
    total_weight = F.aggregate(
        F.map_values("found.mixture"), F.lit(0.0), lambda acc, x: acc + x
    )
    return predictions_df.filter(
        (F.size("found.mixture") > 0) & (total_weight >= min_score)
    ).select("row.*")


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams that end at each letter and at the end of each word, skipping non-letter characters.

    Returns the bucket indices, with one row per n-gram order, and the number of columns that each word occupies.
    """
    padding = " " * (_MAX_NGRAM_ORDER - 1)
    chars = np.frombuffer(
        padding.join(["", *vocabulary.to_numpy(zero_copy_only=False), ""]).encode(
            "utf-32-le"
        ),
        "<U1",
    )
    code_points = chars[
        np.strings.isalpha(chars) | (chars.view(np.uint32) == ord(" "))
    ].view(np.uint32)
    word_idx, padding_offset = np.divmod(
        counts_to_offsets(code_points == ord(" "))[:-1], len(padding)
    )
    ngram_ends = np.flatnonzero((word_idx > 0) & (padding_offset == 0))

    buckets = np.empty((_MAX_NGRAM_ORDER, len(ngram_ends)), dtype=np.intp)
    hashes = np.zeros(len(ngram_ends), dtype=np.uint64)
    for lag in range(_MAX_NGRAM_ORDER):
        hashes = combine_hashes(hashes + code_points[ngram_ends - lag])
        buckets[lag] = hashes & (_N_HASH_BUCKETS - 1)
    return buckets, np.bincount(word_idx[ngram_ends] - 1, minlength=len(vocabulary))


def _split_long_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's start offset in the concatenated runs, and the number of segments per run."""
    segment_counts = np.where(lengths > _LONGEST_WORD, -(-lengths // _ORDINARY_WORD), 1)
    run_idx = np.repeat(np.arange(len(lengths)), segment_counts)
    segment_idx = np.arange(len(run_idx)) - counts_to_offsets(segment_counts)[run_idx]
    return (
        counts_to_offsets(lengths)[run_idx]
        + segment_idx * lengths[run_idx] // segment_counts[run_idx],
        segment_counts,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_N_HASH_BUCKETS))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunks(texts):
                words = split_words(pc.utf8_lower(texts[chunk]))
                buckets, lengths = _hash_ngrams(words.vocabulary)
                word_freqs = np.bincount(words.codes, minlength=len(lengths)) * (
                    lengths > 1
                )
                counts[language] += np.bincount(
                    buckets.ravel(),
                    np.tile(np.repeat(word_freqs, lengths), _MAX_NGRAM_ORDER),
                    _N_HASH_BUCKETS,
                )
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "slot": nonzero_buckets,
                "n": bucket_counts[nonzero_buckets],
            }
        )
