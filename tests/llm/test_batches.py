"""Tests that Python workers keep their memory overhead low and release unused memory."""

from unittest.mock import Mock

import pyarrow as pa
from pyspark.sql import functions as F

from millcast.llm.batches import iter_chunks, map_texts


def test_map_texts_processes_all_rows_in_chunks_under_one_megabyte(spark):
    def get_chunk_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    text = F.rpad(F.col("id").cast("string"), 1000, "x")
    sizes = (
        spark.range(5000, numPartitions=1)
        .select(map_texts(get_chunk_bytes, "long", text))
        .collect()
    )
    assert len(sizes) == 5000
    assert max(size for (size,) in sizes) < 1 << 20


def test_iter_chunks_releases_unused_memory_after_batch(monkeypatch):
    pools = {name: Mock() for name in ("default_memory_pool", "system_memory_pool")}
    for name, pool in pools.items():
        monkeypatch.setattr(pa, name, Mock(return_value=pool))
    assert list(iter_chunks(pa.array(["one", None, "two"]))) == [slice(0, 3)]
    assert [pool.release_unused.call_count for pool in pools.values()] == [1, 1]
