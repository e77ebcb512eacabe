"""An order-independent content hash for any number of rows, computed without sorting them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash(columns: Sequence[Column | str]) -> Column:
    """Aggregate rows into a hash of 16 hex digits that is sensitive to duplicates but not to row order.

    Row hashes are summed, which allows map-side partial aggregation; with XOR, duplicate pairs would cancel out.
    ``xxhash64`` skips nulls, so each column's null flag is hashed as well.
    """
    row_hash = F.xxhash64(*columns, *(F.isnull(column) for column in columns))
    summary = F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(38,0)")))
    return F.substring(F.sha2(summary, 256), 1, 16)
