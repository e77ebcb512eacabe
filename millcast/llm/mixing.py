"""Sample a corpus to match target source weights, where a document may belong to several sources.

Word counts are aggregated by membership pattern, the set of sources a document belongs to. A min-cost flow over
these totals allocates words to each pattern as a number of full epochs plus a remainder. The remainder is filled
with whole documents, ordered by a seeded hash (``draw``). The result is a compact sampling rule per pattern, which
is applied without shuffling the texts.

To find the cutoff for the remainder, a pattern's documents are aggregated by hash into about sqrt(n) bins, and only
the boundary bin is processed document by document. This avoids sorting a whole source in one task, whatever its size.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millcast.llm.batches import configure_udf_execution
from millcast.llm.tables import pack_as_struct, store
from millcast.llm.token_flow import (
    Pattern,
    Source,
    allocate_capped_targets,
    solve_token_flow,
)
from millcast.llm.words import word_count
from millcast.operators.joins import join_lookup
from millcast.session import materialize
from millcast.sources.folder import create_local_df

type Weights = Mapping[Source, float] | Callable[
    [Sequence[Source]], Mapping[Source, float]
]

_RANDOM_BITS = 63
# Keep at least several hundred documents per bin, if the pattern has that many, so the remainder can be matched closely.
_BIN_BITS = 10


def round_robin_weights(*weights: float) -> Weights:
    """Assign the weights round-robin to the sources, which are sorted by code point with the null source last."""
    return lambda sources: dict(zip(sources, cycle(weights), strict=False))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a source mix.

    ``documents`` has one row per corpus row, with ``doc_id``, ``pattern``, ``size`` and ``copies``.
    ``sources`` has ``source``, ``source_size``, ``target`` and ``routed``, the word count allocated by the flow.
    ``routed`` is below the target only when overlapping sources together request more than their documents can supply.
    """

    documents: DataFrame
    sources: DataFrame
    _measures: Mapping[str, Column]
    _rules: DataFrame

    def take(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the corpus it was built for, emitting each row ``copies`` times with all its columns."""
        copies_df = _with_copy_counts(
            pack_as_struct(docs, **self._measures), self._rules
        )
        return copies_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    memberships: Column | None = None,
    seed: int = 42,
    max_patterns: int = 200_000,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count, sampling each document at most ``max_epochs`` times.

    ``memberships`` is an array of each document's sources and defaults to just its ``source``. Each word counts
    towards one of them. The volume is split across sources by weight, capped at ``max_epochs`` times each source's
    size; a source without a weight gets nothing. The mix is deterministic for the same rows and seed, regardless
    of partitioning.

    Null is treated as a regular source and is used for documents with no source. Documents without words are never
    sampled. Rows with the same id and text get the same number of copies. Empty input gives an empty mix. The flow
    is solved in memory, so more than ``max_patterns`` patterns raise ``ValueError``.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError("volume must be at least 0 and max_epochs at least 1")
    sources = (F.array("source") if memberships is None else memberships).cast(
        "array<string>"
    )
    stat_columns = {
        "pattern": F.when(
            F.size(sources) > 0, F.array_sort(F.array_distinct(sources))
        ).otherwise(F.array(F.lit(None))),
        "size": word_count("text"),
        "draw": F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
        ),
    }
    doc_stats_df = materialize(
        docs.select(
            "doc_id", *(column.alias(name) for name, column in stat_columns.items())
        )
    )
    pattern_sizes, doc_counts = _collect_pattern_totals(doc_stats_df, max_patterns)

    source_sizes = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    limits = {
        source: max_epochs * source_sizes[source]
        for source in sorted(source_sizes, key=_source_sort_key)
    }
    source_weights = weights(list(limits)) if callable(weights) else weights
    targets = allocate_capped_targets(
        limits, source_weights, volume * sum(pattern_sizes.values())
    )
    quotas = {source: round(target) for source, target in targets.items()}
    pattern_flow, source_flow = Counter(), Counter()
    for (pattern, source), n_words in solve_token_flow(
        pattern_sizes, quotas, max_epochs
    ).items():
        pattern_flow[pattern] += n_words
        source_flow[source] += n_words

    rules_df = _rules(
        doc_stats_df,
        [
            _build_sampling_rule(
                pattern,
                pattern_sizes[pattern],
                doc_counts[pattern],
                pattern_flow[pattern],
            )
            for pattern in pattern_sizes
        ],
    )
    summary_rows = [
        {
            "source": source,
            "source_size": source_sizes[source],
            "target": target,
            "routed": source_flow[source],
        }
        for source, target in targets.items()
    ]
    schema = StructType.fromDDL(
        "source string, source_size long, target double, routed long"
    )
    documents_df = _with_copy_counts(doc_stats_df, rules_df).select(
        "doc_id", "pattern", "size", "copies"
    )
    return MixPlan(
        documents_df,
        create_local_df(docs.sparkSession, summary_rows, schema),
        stat_columns,
        rules_df,
    )


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _collect_pattern_totals(
    doc_stats_df: DataFrame, max_patterns: int
) -> tuple[dict[Pattern, int], dict[Pattern, int]]:
    """Collect the word count and document count of each pattern, in a deterministic order."""
    totals = (
        doc_stats_df.groupBy("pattern")
        .agg(F.sum("size"), F.count("*"))
        .limit(max_patterns + 1)
        .collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"the documents have more than {max_patterns} patterns of sources"
        )
    totals.sort(key=lambda row: [_source_sort_key(source) for source in row["pattern"]])
    return {tuple(pattern): size for pattern, size, _ in totals}, {
        tuple(pattern): n for pattern, _, n in totals
    }


def _build_sampling_rule(
    pattern: Pattern, size: int, n_docs: int, allocated_words: int
) -> dict:
    """Split a pattern's allocation into full ``epochs`` and a ``remainder``; ``shift`` maps a ``draw`` to its bin."""
    epochs, remainder = divmod(allocated_words, max(size, 1))
    bin_id_bits = min(max(n_docs.bit_length() - _BIN_BITS, 0), n_docs.bit_length() // 2)
    return {
        "pattern": list(pattern),
        "epochs": epochs,
        "remainder": remainder,
        "shift": _RANDOM_BITS - bin_id_bits,
    }


def _rules(doc_stats_df: DataFrame, allocations: Sequence[Mapping]) -> DataFrame:
    """Build the table of sampling rules, with one row per pattern.

    A document gets ``epochs`` copies, plus one if its ``draw`` is below ``cutoff``. That condition is inverted for
    the values listed in ``exceptions``.
    """
    configure_udf_execution()
    schema = StructType.fromDDL(
        "pattern array<string>, epochs int, remainder long, shift int"
    )
    allocations_df = create_local_df(doc_stats_df.sparkSession, allocations, schema)
    binned_df = join_lookup(
        doc_stats_df, allocations_df.filter("remainder > 0"), ["pattern"], "inner"
    ).select(
        "pattern",
        F.expr("shiftright(draw, shift)").alias("bin"),
        "remainder",
        "draw",
        "size",
    )
    bin_totals_df = binned_df.groupBy("pattern", "bin", "remainder").agg(
        F.sum("size").alias("words")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("pattern").orderBy("bin")
    ) - F.col("words")
    boundary_bins_df = bin_totals_df.withColumn(
        "room", F.col("remainder") - preceding_words
    ).filter("room > 0 AND room <= words")
    boundary_docs_df = join_lookup(
        binned_df,
        boundary_bins_df.select("pattern", "bin", "room"),
        ["pattern", "bin"],
        "inner",
    )
    draws_df = boundary_docs_df.groupBy("pattern", "room", "draw").agg(
        F.sum("size").alias("size")
    )
    cutoffs_df = draws_df.groupBy("pattern").applyInArrow(
        _fill_boundary_bin, "pattern array<string>, cutoff long, exceptions array<long>"
    )
    return store(
        allocations_df.select("pattern", "epochs")
        .join(cutoffs_df, "pattern", "left")
        .repartition(1),
        "mix",
    )


def _fill_boundary_bin(boundary_bin: pa.Table) -> pa.Table:
    """Fill a boundary bin's remaining capacity, with or without the document at the cutoff, whichever fits closer."""
    sorted_bin = boundary_bin.sort_by("draw")
    draws = sorted_bin["draw"].to_numpy()
    sizes = sorted_bin["size"].to_numpy()
    capacity = sorted_bin["room"][0].as_py()
    underfill_mask = _first_fit(sizes, capacity)
    overfill_mask = ~_first_fit(sizes[::-1], sizes.sum() - capacity)[::-1]
    selected = min(
        underfill_mask,
        overfill_mask,
        key=lambda mask: abs(sizes[mask].sum() - capacity),
    )
    cutoff = draws[np.searchsorted(np.cumsum(sizes), capacity)]
    exceptions = draws[selected != (draws < cutoff)]
    return pa.table(
        {
            "pattern": sorted_bin["pattern"][:1],
            "cutoff": [cutoff],
            "exceptions": [exceptions],
        }
    )


def _first_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    selected = np.zeros(len(sizes), dtype=bool)
    for i, size in enumerate(sizes.tolist()):
        if size <= capacity:
            selected[i], capacity = True, capacity - size
    return selected


def _with_copy_counts(doc_stats_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    has_extra_copy = (F.col("draw") < F.col("cutoff")) != F.array_contains(
        "exceptions", F.col("draw")
    )
    copies = F.when(
        F.col("size") > 0, F.col("epochs") + F.when(has_extra_copy, 1).otherwise(0)
    )
    return join_lookup(doc_stats_df, rules_df, ["pattern"]).withColumn(
        "copies", F.coalesce(copies, F.lit(0))
    )
