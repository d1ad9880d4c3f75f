"""Join helpers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table of this many short keys takes about 100 MB as a hash table.
MAX_BROADCAST_KEYS = 1_000_000

# At this many keys per 64-bit word, the Bloom filter's false positive rate is about 50%.
PREFILTER_KEYS_PER_WORD = 32


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe key equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split hot keys across tasks.

    AQE optimizes a skewed join only if both sides come directly from a shuffle and the next step
    does not reuse the join's partitioning. Aggregating by the join key just before or after the
    join silently disables the optimization. Rewriting the key as `greatest(key, key)` hides these
    partitionings from the planner. A small side is still broadcast.

    Inner joins can be split on either side, other join types only on the preserved side.
    """

    def hide_partitioning(df: DataFrame) -> DataFrame:
        return df.withColumn(keys[0], F.greatest(keys[0], keys[0]))

    return hide_partitioning(
        hide_partitioning(left).join(hide_partitioning(right), list(keys), how)
    )


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so neither side is broadcast. Use when both grow with the data.

    Spark estimates a side's size from its share of the file size. Names compress so well that
    10 MB of Parquet can expand to a hash table of almost 1 GB, which the driver would have to build.
    """
    return rows.hint("merge")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialized table of short keys and add a broadcast hint if it is small enough."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter `rows` with a Bloom filter of `keys`, keeping all matches and some false positives.

    This reduces a large table at scan time, ahead of an exact join. The filter is broadcast. Each
    key sets three bits in one of a fixed number of words, so more keys raise the false positive
    rate while the size stays bounded. The key columns must have the same types on both sides.

    With `how='left_anti'`, return the rows that the filter rejects instead.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(MAX_BROADCAST_KEYS))
    offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    one = F.lit(1).cast("long")
    bit1, bit2, bit3 = (F.call_function("shiftleft", one, offset) for offset in offsets)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def drop_duplicate_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop exact duplicate rows from a wide table in which most keys are unique.

    Key hashes identify candidate duplicates, and only those rows are compared on all columns.
    """
    hashed = rows.withColumn("_key", F.xxhash64(*key))
    duplicate_keys = hashed.groupBy("_key").count().filter("count > 1").select("_key")
    unique_rows = prefilter_by_keys(hashed, duplicate_keys, "left_anti")
    return (
        prefilter_by_keys(hashed, duplicate_keys)
        .distinct()
        .union(unique_rows)
        .drop("_key")
    )


def get_candidate_keys(
    stored: DataFrame, key: Sequence[str], batch: DataFrame
) -> DataFrame:
    """Return the stored keys whose first column occurs in the batch, plus a few false positives."""
    return prefilter_by_keys(stored.select(*key), batch.select(key[0])).distinct()


def filter_new_rows(
    rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not yet in `stored`.

    An anti join cannot broadcast its preserved side, so a plain one would shuffle all stored keys
    for every small batch. The stored keys are prefiltered at scan time to avoid that.
    """
    return rows.join(get_candidate_keys(stored, key, rows), list(key), "left_anti")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join rows that are expensive to shuffle against a materialized table of short `keys`.

    A small key table is broadcast. Otherwise, only rows that pass a Bloom filter are shuffled.
    """
    if keys.count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), keys.columns, "left_anti")
    false_positives = prefilter_by_keys(rows, keys).join(
        never_broadcast(keys), keys.columns, "left_anti"
    )
    return false_positives.unionByName(prefilter_by_keys(rows, keys, "left_anti"))
