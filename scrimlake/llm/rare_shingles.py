"""Split a large group of shingle sets into small buckets so that every similar pair shares one.

This is the prefix filter of Chaudhuri, Ganti and Kaushik (2006): under any global shingle ordering,
the prefixes of two similar sets overlap. Rare shingles sort first to keep boilerplate out of the
prefixes. A fixed-size table of approximate counts ranks definitely unique and very common shingles
locally, within each set's row. Only mid-frequency shingles are shuffled and counted exactly.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrimlake.operators.joins import broadcast_if_small, join_skewed

# Materialises a DataFrame to a shared table so that it is computed only once.
Store = Callable[[DataFrame], DataFrame]

_STRIPES, _STRIPE_CELLS = 64, 1 << 14
_NUM_CELLS = _STRIPES * _STRIPE_CELLS
# A cell is common if its count exceeds twice the mean plus this margin.
_COMMON_EXCESS = 100

_CELL_COUNTS_SCHEMA = "stripe bigint, cells array<bigint>, counts array<bigint>"
_PREFIX_SCHEMA = (
    "doc_id bigint, variant int, prefix bigint, uncommon bigint,"
    " doubtful array<bigint>, common array<bigint>"
)


def build_rare_shingle_buckets(
    shingle_sets: DataFrame, threshold_percent: int, store: Store
) -> DataFrame:
    """Return bucket memberships (`doc_id`, `centre`) for sets (`doc_id`, `variant`, `shingles`).

    The centre of a shingle's bucket is the member with the fewest shingles rarer than that shingle.
    """
    approx_counts = shingle_sets.sparkSession.sparkContext.broadcast(
        _approx_shingle_counts(shingle_sets)
    )
    split_shingles = partial(
        _split_shingles_by_frequency, approx_counts, threshold_percent
    )
    candidates = store(
        shingle_sets.select("doc_id", "variant", "shingles").mapInArrow(
            split_shingles, _PREFIX_SCHEMA
        )
    )

    mid_frequency = candidates.withColumn("key", F.explode("doubtful"))
    # A shingle found in only one set produces no pairs, but still counts towards its prefix length.
    shared_counts = mid_frequency.groupBy("key").count().filter("count > 1")
    set_window = Window.partitionBy("doc_id", "variant")
    num_unique = F.col("uncommon") - F.count("*").over(set_window)
    ranked = (
        join_skewed(mid_frequency, shared_counts, ["key"])
        .withColumn(
            "rarer",
            num_unique + F.row_number().over(set_window.orderBy("count", "key")) - 1,
        )
        .filter("rarer < prefix")
        .select("key", "doc_id", "rarer")
    )
    common = candidates.select(
        "doc_id", "uncommon", F.posexplode("common").alias("place", "key")
    )
    prefixes = store(
        ranked.union(common.selectExpr("key", "doc_id", "uncommon + place"))
    )

    centre = F.min(F.struct("rarer", "doc_id"))["doc_id"].alias("centre")
    centres = (
        prefixes.groupBy("key")
        .agg(centre, F.count("*").alias("size"))
        .filter("size > 1")
    )
    # Broadcast up front: switching to a broadcast join after the shuffle would leave hot keys unsplit.
    centres = broadcast_if_small(store(centres.drop("size")))
    return join_skewed(prefixes, centres, ["key"]).select("doc_id", "centre")


def _approx_shingle_counts(shingle_sets: DataFrame) -> np.ndarray:
    """Count the shingles that hash to each cell, across all sets."""
    partial_counts = shingle_sets.select("shingles").mapInArrow(
        _count_partition_shingles, _CELL_COUNTS_SCHEMA
    )
    merged_counts = (
        partial_counts.groupBy("stripe")
        .applyInArrow(_merge_stripe_counts, _CELL_COUNTS_SCHEMA)
        .toArrow()
    )
    cell_counts = np.zeros((_STRIPES, _STRIPE_CELLS), np.float32)
    for stripe, cells, counts in zip(
        *(column.to_numpy() for column in merged_counts.columns)
    ):
        cell_counts[stripe, cells] = counts
    return cell_counts.ravel()


def _count_partition_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CELLS, np.int64)
    for batch in batches:
        np.add.at(counts, batch["shingles"].flatten().to_numpy() % _NUM_CELLS, 1)
    if counts.any():
        yield _to_sparse_batch(range(_STRIPES), counts.reshape(_STRIPES, -1))


def _merge_stripe_counts(
    key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_STRIPE_CELLS, np.int64)
    for batch in batches:
        np.add.at(
            total,
            batch["cells"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    yield _to_sparse_batch([key[0].as_py()], [total])


def _to_sparse_batch(stripe_ids, stripes) -> pa.RecordBatch:
    cells = [np.flatnonzero(stripe) for stripe in stripes]
    counts = [stripe[nonzero] for stripe, nonzero in zip(stripes, cells)]
    return pa.record_batch({"stripe": stripe_ids, "cells": cells, "counts": counts})


def _split_shingles_by_frequency(
    rough: Broadcast, threshold_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's mid-frequency (`doubtful`) shingles and the `common` ones ending its prefix."""
    cell_counts = rough.value
    common_threshold = 2 * cell_counts.mean(dtype=np.float64) + _COMMON_EXCESS

    def split_shingles(shingles: np.ndarray) -> tuple:
        counts = cell_counts[shingles % _NUM_CELLS]
        prefix_length = len(shingles) * (100 - threshold_percent) // 100 + 1
        num_unique = np.count_nonzero(counts == 1)
        num_uncommon = np.count_nonzero(counts <= common_threshold)
        # A set whose prefix contains only unique shingles cannot be similar to any other set.
        ordered = (
            shingles[np.lexsort((shingles, counts))]
            if num_unique < prefix_length
            else shingles[:0]
        )
        return (
            prefix_length,
            num_uncommon,
            ordered[num_unique:num_uncommon],
            ordered[num_uncommon:prefix_length],
        )

    for batch in filter(len, batches):
        doc_ids, variants, shingle_sets = batch.columns
        columns = map(
            list, zip(*map(split_shingles, shingle_sets.to_numpy(zero_copy_only=False)))
        )
        names = ["doc_id", "variant", "prefix", "uncommon", "doubtful", "common"]
        yield pa.record_batch([doc_ids, variants, *columns], names)
