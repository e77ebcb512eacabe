"""Small synthetic corpora, and edge-case rows that every operator must handle."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate or output columns, plus one that isn't a plain identifier.
CONFLICTING_COLUMN_NAMES = "a b block bucket copies count document draw found hash ids kept name pattern row size spans table turn x.y".split()


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(
        "".join("tanesirolu"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (-(2**63), generate_text(40, 1)),
    (2**63 - 1, generate_text(40, 1)),
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "\n"),
    (5, "One"),
    (6, "one"),
    (7, "ÄB  cd\x0b\x0cef gh 😀 \x00 漢字 "),
    (8, "ÄB cd ef gh 😀 \x00 漢字 "),
    (9, generate_text(30, 2)),
    (9, generate_text(30, 2)),
    (10, generate_text(30, 3)),
    (10, generate_text(30, 4)),
    (11, generate_text(30, 4)),
    (None, generate_text(30, 3)),
    (None, generate_text(30, 5)),
    (None, None),
    (12, generate_text(60_000, 6)),
    (13, replace_random_words(generate_text(60_000, 6), 50, 6)),
]


def documents(
    spark: SparkSession,
    rows: Sequence[tuple],
    columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Create a multi-partition DataFrame with an ID column, text columns and extra columns with conflicting names."""
    schema = pa.schema(
        {
            name: pa.string() if position else pa.int64()
            for position, name in enumerate(columns)
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def read_source_rows(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{source_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count each distinct row, for comparisons that ignore order but preserve duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
