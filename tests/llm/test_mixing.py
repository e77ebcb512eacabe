from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millcast.llm.mixing import plan_mix, round_robin_weights
from millcast.llm.queries import source_mix
from millcast.llm.token_flow import (
    STEPS_PER_EPOCH,
    allocate_capped_targets,
    solve_token_flow,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text

SOURCE_COLUMNS = ("doc_id", "text", "source")
PATTERNS = st.sampled_from([("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")])


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    targets = allocate_capped_targets(
        {"a": 10, "b": 50, "c": 500, None: 500, "d": 9},
        {"a": 5, "b": 3, "c": 1, None: 1},
        120,
    )
    assert targets == {"a": 10, "b": 50, "c": 30, None: 30, "d": 0}


@settings(deadline=None)
@given(
    st.dictionaries(PATTERNS, st.integers(1, 3), max_size=3),
    st.tuples(*[st.integers(0, 3)] * 3),
)
def test_token_flow_is_min_cost_max_flow(sizes, quota_values):
    quotas = dict(zip("abc", quota_values, strict=True))

    def score_flows(flows):
        pattern_tokens = Counter()
        source_tokens = Counter()
        for (pattern, source), tokens in flows.items():
            pattern_tokens[pattern] += tokens
            source_tokens[source] += tokens
        if any(
            pattern_tokens[pattern] > 2 * size for pattern, size in sizes.items()
        ) or not source_tokens <= Counter(quotas):
            return -1, 0
        negated_costs = (
            -token * STEPS_PER_EPOCH // sizes[pattern]
            for pattern in pattern_tokens
            for token in range(pattern_tokens[pattern] + 1)
        )
        return pattern_tokens.total(), sum(negated_costs)

    arcs = [(pattern, source) for pattern in sizes for source in pattern]
    candidate_flows = product(*(range(quotas[source] + 1) for _, source in arcs))
    assert score_flows(solve_token_flow(sizes, quotas, 2)) == max(
        score_flows(dict(zip(arcs, flow, strict=True))) for flow in candidate_flows
    )


def test_assigns_shared_documents_to_source_that_would_otherwise_be_upsampled(spark):
    rows = [
        (
            doc_id,
            generate_text(10, doc_id),
            ("web", "web", "web,wiki", "wiki")[doc_id % 4],
        )
        for doc_id in range(400)
    ]
    mix = plan_mix(
        documents(spark, rows, SOURCE_COLUMNS),
        {"web": 1, "wiki": 1},
        memberships=F.split("source", ","),
    )
    assert to_multiset(mix.sources) == to_multiset(
        [("web", 3000, 2000.0, 2000), ("wiki", 2000, 2000.0, 2000)]
    )
    assert {row.copies for row in mix.documents.collect()} == {1}


def test_skewed_source_is_close_to_target_regardless_of_partitioning(spark):
    rows = [
        (doc_id, generate_text(1 + doc_id % 23, doc_id), "hot" if doc_id % 9 else None)
        for doc_id in range(9000)
    ]
    docs = documents(spark, rows, SOURCE_COLUMNS)
    mix = plan_mix(docs, {"hot": 9, None: 1}, volume=1.4)
    sampled_tokens = dict(
        mix.documents.groupBy(F.col("pattern")[0])
        .agg(F.sum(F.col("size") * F.col("copies")))
        .collect()
    )
    assert sampled_tokens == pytest.approx(
        {row.source: row.target for row in mix.sources.collect()}, abs=2
    )
    assert {row.copies for row in mix.documents.collect()} == {1, 2}
    assert to_multiset(
        plan_mix(docs.repartition(7), {"hot": 9, None: 1}, 1.4).take(docs)
    ) == to_multiset(mix.take(docs))
    assert to_multiset(
        plan_mix(docs, {"hot": 9, None: 1}, 1.4, seed=1).take(docs)
    ) != to_multiset(mix.take(docs))


def test_samples_edge_case_rows_as_planned_and_preserves_schema(spark):
    rows = [
        (*row, (None, "é", "z")[len(row[1] or "") % 3]) for row in EDGE_CASE_DOCUMENTS
    ]
    docs = documents(spark, rows, SOURCE_COLUMNS)
    mix = plan_mix(docs, round_robin_weights(5, 2, 1), volume=5)
    assert [row.source for row in mix.sources.collect()] == ["z", "é", None]
    assert mix.documents.count() == len(rows) and mix.take(docs).dtypes == docs.dtypes
    assert to_multiset(mix.take(docs).select(*SOURCE_COLUMNS)) == to_multiset(
        [row for row in rows if (row[1] or "").strip()] * 2
    )


def test_source_mix_query_is_close_to_target_for_every_source(spark, larger_sources):
    mixed_df = source_mix(spark, larger_sources)
    source_totals = (
        mixed_df.groupBy("source", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert [row.taken for row in source_totals] == pytest.approx(
        [row.target for row in source_totals], rel=0.01
    )
    assert mixed_df.filter("taken > 2 * size").isEmpty()


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [], SOURCE_COLUMNS)
    mix = plan_mix(docs, {})
    assert (
        mix.documents.isEmpty() and mix.sources.isEmpty() and mix.take(docs).isEmpty()
    )


def test_raises_when_max_patterns_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 patterns"):
        plan_mix(
            documents(spark, [(1, "a", source) for source in "xyz"], SOURCE_COLUMNS),
            {},
            max_patterns=2,
        )
