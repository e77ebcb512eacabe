import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from millcast.llm import near_dedup
from millcast.llm.components import connected_components
from millcast.llm.near_dedup import (
    CirculantMinHasher,
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from millcast.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    replace_random_words,
    read_source_rows,
    generate_text,
)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(rows):
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, shingles_a), (b, shingles_b) in combinations(
        [entry for entry in doc_shingles if entry[0] is not None and entry[1]], 2
    ):
        overlap = len(shingles_a & shingles_b)
        if 100 * overlap >= 75 * (len(shingles_a) + len(shingles_b) - overlap):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in doc_shingles
    ]


def make_edge_case_texts():
    """Yield pairs at the similarity threshold, a chain of overlapping texts, a large sparse group and templated texts."""
    base_words = generate_text(104, 20).split()
    chain_words = generate_text(400, 21).split()
    template = generate_text(80, 22)
    yield from (
        " ".join(base_words),
        " ".join(base_words[:79]).upper(),
        " ".join(base_words[26:]),
    )
    yield from (
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)
    )
    yield from (
        replace_random_words(generate_text(120, 23), seed % 4, seed)
        for seed in range(150)
    )
    yield from (
        f"{template} {generate_text(8 + seed % 25, 1000 + seed)}" for seed in range(100)
    )


def test_edge_case_groups_match_brute_force(spark):
    texts = list(make_edge_case_texts())
    random.Random(0).shuffle(texts)
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts, 100)]
    assert to_multiset(find_near_duplicates(documents(spark, rows))) == to_multiset(
        brute_force_dedup(rows)
    )


def test_groups_do_not_depend_on_centre_selection(spark, monkeypatch):
    monkeypatch.setattr(
        near_dedup,
        "_pairs_with_centres",
        lambda _: spark.createDataFrame([], "a long, b long"),
    )
    rows = [
        (seed, replace_random_words(generate_text(120, seed % 2), seed % 4, seed))
        for seed in range(40)
    ]
    assert to_multiset(find_near_duplicates(documents(spark, rows))) == to_multiset(
        brute_force_dedup(rows)
    )


def test_near_duplicate_groups_query_matches_brute_force(spark, given_sources):
    expected = brute_force_dedup(
        read_source_rows(given_sources, "documents", "doc_id", "text")
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert to_multiset(near_duplicate_groups(spark, given_sources)) == to_multiset(
        expected
    )


def test_prefix_filtering_pairs_only_near_duplicates_among_templated_texts(spark):
    rows = [
        (doc_id, f"{generate_text(80, 0)} {generate_text(20, doc_id)}")
        for doc_id in range(1, 200)
    ]
    rows.append((200, replace_random_words(rows[6][1], 1, 0)))
    unresolved_df = documents(spark, rows).withColumn("component_id", F.col("doc_id"))
    cross_component_df = near_dedup._filter_cross_component_shingles(
        near_dedup._build_prefix_index(unresolved_df, MinHashConfig())
    )
    assert to_multiset(
        near_dedup._pairs_by_prefix(cross_component_df, len(rows), MinHashConfig())
    ) == to_multiset([(7, 200, (7, 200))])


def test_group_near_threshold_is_resolved_in_multiple_passes_without_missing_edges(
    spark, monkeypatch
):
    original_pairs_by_prefix = near_dedup._pairs_by_prefix
    candidate_counts = []
    all_pairs_dfs = []

    def spy_pairs_by_prefix(cross_component_df, quota, config):
        pairs_df = original_pairs_by_prefix(cross_component_df, quota, config)
        candidate_counts.append(pairs_df.count())
        all_pairs_dfs.append(
            original_pairs_by_prefix(cross_component_df, len(rows), config)
        )
        return pairs_df

    monkeypatch.setattr(near_dedup, "_pairs_by_prefix", spy_pairs_by_prefix)
    monkeypatch.setattr(near_dedup, "_FIRST_QUOTA", 1)
    rows = [
        (seed, replace_random_words(generate_text(150, 1), 1 + seed % 5, seed))
        for seed in range(800)
    ]
    assert to_multiset(find_near_duplicates(documents(spark, rows))) == to_multiset(
        brute_force_dedup(rows)
    )
    assert (
        len(candidate_counts) > 1 and sum(candidate_counts) < all_pairs_dfs[0].count()
    )


def test_signature_uses_circular_shifts_of_second_permutation():
    config = MinHashConfig(bands=8, band_rows=2, universe=4096)
    hasher = CirculantMinHasher(config)
    hashes = np.arange(0, 2400, 3, dtype=np.uint64)
    expected = [
        np.roll(hasher.second, -shift)[hasher.first[hashes]].min()
        for shift in range(16)
    ]
    assert hasher.sign(hashes, np.array([len(hashes)]))[0].tolist() == expected


def test_band_collision_rate_at_threshold_matches_independent_hashes():
    config = MinHashConfig()
    elements = np.random.default_rng(1).integers(
        2**63, size=(3000, 40), dtype=np.uint64
    )
    signatures_a, signatures_b = (
        CirculantMinHasher(config).sign(subset.ravel(), np.full(3000, 35))
        for subset in (elements[:, :35], elements[:, 5:])
    )
    band_matches = (
        (signatures_a == signatures_b)
        .reshape(3000, config.bands, config.band_rows)
        .all(axis=2)
    )
    assert (signatures_a == signatures_b).mean() == pytest.approx(0.75, abs=0.005)
    assert (
        band_matches.mean() == pytest.approx(0.75**4, abs=0.005)
        and band_matches.any(axis=1).all()
    )


def test_connected_components_handles_long_shuffled_path(spark):
    path = random.Random(3).sample(range(1, 61), 60)
    edges_df = spark.createDataFrame(
        [*pairwise(path), (100, 101), (101, 100), (102, 102), (None, 5)],
        "a long, b long",
    )
    assert to_multiset(connected_components(edges_df)) == to_multiset(
        [*((node, 1) for node in range(2, 61)), (101, 100)]
    )


def test_drop_near_duplicates_keeps_lowest_id_per_group_and_preserves_schema(spark):
    docs = documents(
        spark,
        [
            (2, generate_text(99, 1)),
            (1, replace_random_words(generate_text(99, 1), 1, 1)),
            (3, None),
            (4, ""),
            (None, "a"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and to_multiset(
        deduplicated_df.select("doc_id")
    ) == to_multiset([(1,), (3,), (4,), (None,)])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
