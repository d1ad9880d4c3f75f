"""Range-partition documents into shards of nearly equal byte size using histogram sort.

The method follows Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993).
Each pass counts the exact bytes below a set of probe keys across all partitions, and the next pass
probes only between the two keys that enclose a target boundary. The passes read only keys and
sizes. The documents themselves are shuffled once, after all splitters are known.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrimlake.llm.corpus import unique_column_name
from scrimlake.operators.partitions import get_num_shuffle_partitions
from scrimlake.sources import storage

# Per-document overhead on top of the text, accounting for its ID.
ROW_OVERHEAD_BYTES = 8

# The sort key is the group hash followed by the ID hash, both hex-encoded.
_HASH_DIGITS = 16
_MAX_KEY_SENTINEL = "G"
# Each pass extends the key prefix by as many digits as this probe budget allows, and at least one.
_PROBES_PER_PASS = 1 << 14


@dataclass(frozen=True)
class Splitter:
    """A partition boundary, with the exact byte and row counts of all smaller keys."""

    key: str
    bytes_below: int
    rows_below: int


@dataclass(frozen=True)
class _KeyRange:
    """The rows between two adjacent probes, with keys from `start.key` to `last_key` inclusive."""

    start: Splitter
    last_key: str
    size: int
    rows: int

    @property
    def end(self) -> Splitter:
        return Splitter(
            self.last_key + _MAX_KEY_SENTINEL,
            self.start.bytes_below + self.size,
            self.start.rows_below + self.rows,
        )

    @property
    def prefix(self) -> str:
        return commonprefix([self.start.key, self.last_key])


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    group_by: Sequence[str] = ("doc_id",),
    tolerance: float = 0.001,
) -> DataFrame:
    """Sort documents into shards, adding `size` and the zero-based `shard` and `slot` columns.

    The order is pseudo-random but deterministic. Rows with equal `group_by` values are adjacent,
    and are split across shards only when balancing requires it. Each boundary is within `tolerance`
    times the shard size of its ideal position, or else within half the largest document's size.
    A large shard is sorted by several tasks, each handling a range of its slots.

    `size` is the text's UTF-8 byte length plus 8, so 8 for null or empty text. Texts are never
    split, so some shards may be empty if documents are few or very long. Null is treated as a
    regular key. Rows with the same group and ID get adjacent slots in one shard. Empty input gives
    empty output. Other columns pass through; an existing `size`, `shard` or `slot` is replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key_col = unique_column_name(docs, "key")
    partition_col = unique_column_name(docs, "part")
    size = F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES
    keyed = docs.withColumns(
        {key_col: F.concat(_hex_hash(*group_by), _hex_hash("doc_id")), "size": size}
    )
    partitions_per_shard = math.ceil(get_num_shuffle_partitions(docs) / num_shards)
    num_partitions = num_shards * partitions_per_shard
    with storage.scratch_folder(docs.sparkSession) as scratch_dir:
        sizes = storage.save(
            keyed.select(F.col(key_col).alias("key"), "size"), scratch_dir
        )
        starts = [
            Splitter("", 0, 0),
            *find_splitters(sizes, num_partitions, tolerance * partitions_per_shard),
        ]

    slot_offsets = [
        start.rows_below - starts[index - index % partitions_per_shard].rows_below
        for index, start in enumerate(starts)
    ]
    slot_offset = _string_array_literal(slot_offsets).cast("array<bigint>")[
        F.col(partition_col)
    ]
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(key_col, "doc_id", "size")
    )
    return (
        _with_range_partition_id(
            keyed, key_col, partition_col, [start.key for start in starts]
        )
        .repartitionById(num_partitions, partition_col)
        .withColumn(
            "shard", F.floor(F.col(partition_col) / partitions_per_shard).cast("int")
        )
        .withColumn("slot", slot_offset + row_number - 1)
        .drop(key_col, partition_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with files in slot order when sorted by name."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def find_splitters(
    sizes: DataFrame, num_partitions: int, tolerance: float
) -> list[Splitter]:
    """Find the boundaries that split (`key`, `size`) rows into partitions of nearly equal size."""
    aggregates = F.min("key"), F.max("key"), F.sum("size"), F.count("*"), F.max("size")
    first_key, last_key, total_bytes, row_count, max_row_bytes = sizes.agg(
        *aggregates
    ).first()
    if not row_count:
        return [Splitter("", 0, 0)] * (num_partitions - 1)
    full_range = _KeyRange(Splitter(first_key, 0, 0), last_key, total_bytes, row_count)
    pending = {
        total_bytes * index / num_partitions: full_range
        for index in range(1, num_partitions)
    }
    splitters = []
    while pending:
        for target, key_range in list(pending.items()):
            nearest = min(
                key_range.start,
                key_range.end,
                key=lambda bound: abs(bound.bytes_below - target),
            )
            error = abs(nearest.bytes_below - target)
            prefix_length = len(key_range.prefix)
            avoids_group_split = (
                prefix_length >= _HASH_DIGITS and error <= max_row_bytes / 2
            )
            is_single_key = prefix_length == 2 * _HASH_DIGITS
            if (
                error <= tolerance * total_bytes / num_partitions
                or avoids_group_split
                or is_single_key
            ):
                splitters.append(nearest)
                del pending[target]
        if pending:
            subranges = _refine_key_ranges(sizes, set(pending.values()))
            byte_offsets = [key_range.start.bytes_below for key_range in subranges]
            pending = {
                target: subranges[bisect_right(byte_offsets, target) - 1]
                for target in pending
            }
    return sorted(splitters, key=lambda splitter: splitter.key)


def _refine_key_ranges(sizes: DataFrame, key_ranges: set[_KeyRange]) -> list[_KeyRange]:
    """Run one histogram pass, splitting each range on the digits after its common key prefix."""
    cursors = {key_range.prefix: key_range.start for key_range in key_ranges}
    extra_digits = max(1, int(math.log(_PROBES_PER_PASS / len(key_ranges), 16)))
    candidates = [F.substring("key", 1, length) for length in set(map(len, cursors))]
    prefix = F.coalesce(
        *(F.when(candidate.isin(*cursors), candidate) for candidate in candidates)
    )
    histogram = (
        sizes.withColumn("prefix", prefix)
        .filter(F.col("prefix").isNotNull())
        .groupBy(
            "prefix", F.left("key", F.length("prefix") + extra_digits).alias("probe")
        )
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    )
    subranges = []
    for parent, _, first_key, last_key, size, row_count in sorted(histogram.collect()):
        start = Splitter(
            first_key, cursors[parent].bytes_below, cursors[parent].rows_below
        )
        subranges.append(_KeyRange(start, last_key, size, row_count))
        cursors[parent] = subranges[-1].end
    return subranges


def _with_range_partition_id(
    df: DataFrame, key: str, partition_col: str, lower_bounds: list[str]
) -> DataFrame:
    """Add the index of the last bound <= the row's key, by binary search of sorted `lower_bounds`."""
    bounds = _string_array_literal(lower_bounds)
    df = df.withColumn(partition_col, F.lit(0))
    for bit in reversed(range((len(lower_bounds) - 1).bit_length())):
        candidate = F.col(partition_col) + (1 << bit)
        meets_bound = F.get(bounds, candidate) <= F.col(key)
        df = df.withColumn(
            partition_col,
            F.when(meets_bound, candidate).otherwise(F.col(partition_col)),
        )
    return df


def _hex_hash(*columns: str) -> Column:
    return F.lpad(F.hex(F.xxhash64(*columns)), _HASH_DIGITS, "0")


def _string_array_literal(values: Sequence) -> Column:
    """Build a string array that takes a single query plan node regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",")
