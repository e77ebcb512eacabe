"""Run vectorized NumPy kernels over batches of series, for recursions that Spark SQL can't express."""

import sys
from collections import defaultdict
from collections.abc import Callable, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millcast.session import apply_conf_defaults

# Approximate number of values per kernel call, chosen so that the working set fits in the CPU cache.
_MAX_BLOCK_VALUES = 16_384
# Each row holds a full history and a Python worker keeps several copies of a batch, so limit batches by bytes.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches for kernels, unless the session already configures a size."""
    apply_conf_defaults(spark, _ARROW_BATCH_CONF)


def to_float32_array(values: Column) -> Column:
    """Cast an array to single precision so that Spark's summation order can't affect the fitted model."""
    return values.cast("array<float>")


def apply_blockwise(
    kernel: Callable[..., Mapping[str, np.ndarray]],
    return_type: str,
    **kernel_args: Column,
) -> Column:
    """Apply ``kernel(**kernel_args)`` as an Arrow UDF and return a struct column of type ``return_type``.

    Rows with the same scalar arguments and array lengths are batched together: each array argument is passed
    as a matrix with one row per series, and each scalar as a single value. The kernel must return one entry
    per series for each field, and must process each series independently.
    """
    # Pickle the kernels by value so the package doesn't have to be installed on the executors.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])

    def fit_or_forecast(batch: pa.Array) -> pa.Array:
        return _apply_kernel(kernel, pa.Table.from_struct_array(batch))

    args_struct = F.struct(
        *(column.alias(name) for name, column in kernel_args.items())
    )
    # Mark the UDF nondeterministic so the optimizer doesn't copy it into a filter and evaluate it twice.
    return F.arrow_udf(fit_or_forecast, return_type).asNondeterministic()(args_struct)


def _apply_kernel(
    kernel: Callable[..., Mapping[str, np.ndarray]], batch: pa.Table
) -> pa.Array:
    """Group the rows of an Arrow batch into blocks, run the kernel on each, and restore the input row order."""
    columns = {name: batch[name].combine_chunks() for name in batch.column_names}
    arrays = {
        name: column
        for name, column in columns.items()
        if pa.types.is_list(column.type)
    }
    scalars = {name: column for name, column in columns.items() if name not in arrays}
    key_columns = [
        *scalars.values(),
        *(column.value_lengths() for column in arrays.values()),
    ]
    indices_by_key = defaultdict(list)
    for row_index, group_key in enumerate(
        zip(*(column.to_pylist() for column in key_columns), strict=True)
    ):
        indices_by_key[group_key].append(row_index)

    row_order, results = [], []
    for group_key, row_indices in indices_by_key.items():
        scalar_values = group_key[: len(scalars)]
        lengths = group_key[len(scalars) :]
        for block in batched(row_indices, 1 + _MAX_BLOCK_VALUES // max(*lengths, 1)):
            matrices = {
                name: _to_numpy_matrix(column.take(list(block)))
                for name, column in arrays.items()
            }
            with np.errstate(all="ignore"):
                fields = kernel(
                    **matrices, **dict(zip(scalars, scalar_values, strict=True))
                )
            results.append(
                pa.StructArray.from_arrays(
                    [_to_arrow_array(field) for field in fields.values()], list(fields)
                )
            )
            row_order.extend(block)
    return pa.concat_arrays(results).take(np.argsort(row_order))


def _to_numpy_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = list_array.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(list_array), len(values) // len(list_array))


def _to_arrow_array(values: np.ndarray | list[np.ndarray]) -> pa.Array:
    """Convert a kernel output to an Arrow array with one scalar or list per series."""
    if isinstance(values, np.ndarray) and values.ndim > 1:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values[0].size
        return pa.ListArray.from_arrays(offsets, values.ravel())
    return pa.array(values)
