"""Helpers for running Python kernels on Arrow batches of text in size-bounded chunks."""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millcast.llm.tables import text_or_empty

# Keep chunks small: a kernel's arrays are tens of times larger than its input text, and each core runs its own worker.
CHUNK_BYTES = 512 << 10
BATCH_BYTES = 4 * CHUNK_BYTES
_BATCH_SIZE_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_udf_execution() -> None:
    """Pickle this package's kernels by value so that it doesn't need to be installed on the executors.

    Also limit the Arrow batch size unless the session already sets one, because both the executor and its Python
    worker hold each batch and its result in off-heap memory.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SIZE_CONF_KEY, None) is None:
        conf.set(_BATCH_SIZE_CONF_KEY, BATCH_BYTES)


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most ``max_bytes`` excluding its last text.

    Unused memory is released to the operating system after the last chunk is processed.
    """
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    byte_offsets = np.cumsum(byte_lengths) - byte_lengths
    boundaries = np.flatnonzero(np.diff(byte_offsets // max_bytes)) + 1
    yield from (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Release unused memory. Spark reuses workers, and the Arrow and NumPy allocators would keep them at peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF that returns one ``return_type`` value per text. Nulls are treated as empty."""
    configure_udf_execution()

    def by_chunk(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts[chunk]) for chunk in iter_chunks(texts)])

    # Mark the UDF as nondeterministic so that the optimizer doesn't copy it into a filter and evaluate it twice.
    return F.arrow_udf(by_chunk, return_type).asNondeterministic()(text_or_empty(text))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Split flat values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first entry and wherever any key differs from the previous entry."""
    mask = np.zeros(len(keys[0]), dtype=bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask
