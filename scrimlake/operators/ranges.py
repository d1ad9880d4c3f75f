"""Data skipping helpers that read only the part of a large table relevant to a small batch.

The batch's keys are summarized as a few ranges, which a Parquet scan can check against the min/max
statistics of each file, row group and page. This is effective when files are sorted by key.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.operators.partitions import largest_split_bytes

MAX_RANGES = 32
FILE_BYTES = 128 << 20

# Long enough to cover a match id or a timestamp with second precision.
_PREFIX_LENGTHS = range(21)


def build_range_filter(
    batch: DataFrame, start_col: str, end_col: str | None = None
) -> Column:
    """Build a range predicate that matches at least the batch's values of `start_col`.

    With `end_col`, rows are intervals, and it matches at least those overlapping one in the batch.
    Values are grouped by the longest prefix that yields few groups, so a late-arriving match gets
    its own range instead of pulling in all the history in between. Nulls never match.
    """
    end_col = end_col or start_col
    values = batch.select(
        F.col(start_col).alias("first"), F.col(end_col).alias("last")
    ).dropna()
    count_exprs = (
        f"approx_count_distinct(left(string(first), {n}), 0.2)" for n in _PREFIX_LENGTHS
    )
    prefix_len = (
        sum(count <= MAX_RANGES for count in values.selectExpr(*count_exprs).first())
        - 1
    )
    bounds = F.min("first").cast("string"), F.max("last").cast("string")
    ranges = (
        values.groupBy(F.expr(f"left(string(first), {prefix_len})"))
        .agg(*bounds)
        .collect()
    )
    dtype = batch.schema[start_col].dataType
    overlaps = (
        (F.col(end_col) >= F.lit(low).cast(dtype))
        & (F.col(start_col) <= F.lit(high).cast(dtype))
        for _, low, high in sorted(ranges)
    )
    return reduce(or_, overlaps, F.lit(False))


def sort_for_write(
    df: DataFrame, key: str, size: int = 0, salt: Column | None = None
) -> DataFrame:
    """Sort within partitions by `key`, range-partitioning first if `size` exceeds `FILE_BYTES`.

    `salt` distributes a hot key's rows across several files. It defaults to a hash of the row,
    which separates all but exact duplicates.
    """
    if size > FILE_BYTES:
        df = df.repartitionByRange(
            key, F.xxhash64(*df.columns) if salt is None else salt
        )
    return df.sortWithinPartitions(key)


def sort_scan_for_write(scan: DataFrame, key: str, max_file_bytes: int) -> DataFrame:
    """Sort a scan for writing, within its input partitions where possible.

    Large files are split across tasks by row group. Rows are shuffled only if a task would still
    read more than `FILE_BYTES`, since shuffle data is many times larger than the stored data.
    """
    size = largest_split_bytes(scan) if max_file_bytes > FILE_BYTES else max_file_bytes
    # A retried task reads its file in the same order, so the seeded salt is deterministic.
    return sort_for_write(scan, key, size, salt=F.rand(0))
