"""Skew-resistant window functions over ordered series of any length.

A standard window sends a whole series to one task, and one champion or shared account may have a
third of all games. These operators range-partition the rows into slices of similar size, regardless
of key boundaries. Windows run within each slice, and a series that crosses a slice boundary passes
one carry-over row to the next slice. The results match those of a standard window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrimlake.operators.joins import join_null_safe
from scrimlake.operators.partitions import get_num_shuffle_partitions
from scrimlake.operators.ranking import Order
from scrimlake.sources.storage import checkpoint

BLOCK_ROWS = 10_000


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum per key for each named expression in `amounts`.

    Amounts must not be null. Rows that tie in `order` get the same total, which includes them all.
    """
    sliced = _assign_range_slices(df.withColumns(dict(amounts)), keys, order)
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *keys,
            "_slice",
            F.struct(
                *(F.sum(name).over(preceding).alias(name) for name in amounts)
            ).alias("_carry"),
        )
        .filter(F.col("_carry")[next(iter(amounts))].isNotNull())
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    totals = {
        name: F.sum(name).over(window) + F.zeroifnull(F.col("_carry")[name])
        for name in amounts
    }
    return _with_carry(sliced, carry, keys).withColumns(totals).drop("_slice", "_carry")


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number per key as column `name`. `order` must have no ties."""
    return running_totals(df, keys, order, {name: F.lit(1)})


def with_lag(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the previous row's `value` as column `name`. `order` is ascending and must have no ties."""
    sliced = _assign_range_slices(df, keys, order)
    carry = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.max_by(value, F.struct(*order)).alias("_carry"))
        .withColumn(
            "_carry", F.lag("_carry").over(Window.partitionBy(*keys).orderBy("_slice"))
        )
        .filter(F.col("_carry").isNotNull())
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    is_first_in_slice = F.row_number().over(window) == 1
    previous = F.when(is_first_in_slice, F.col("_carry")).otherwise(
        F.lag(value).over(window)
    )
    return (
        _with_carry(sliced, carry, keys)
        .withColumn(name, previous)
        .drop("_slice", "_carry")
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the maximum `value` of all preceding rows as column `name`. `order` must have no ties."""
    sliced = _assign_range_slices(df, keys, order)
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.max(value).alias("_carry"))
        .withColumn(
            "_carry",
            F.max("_carry").over(preceding.partitionBy(*keys).orderBy("_slice")),
        )
        .filter(F.col("_carry").isNotNull())
    )
    slice_max = F.max(value).over(
        preceding.partitionBy(*keys, "_slice").orderBy(*order)
    )
    overall_max = F.greatest(slice_max, "_carry")
    return (
        _with_carry(sliced, carry, keys)
        .withColumn(name, overall_max)
        .drop("_slice", "_carry")
    )


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    window_size: int,
    aggregates: Mapping[str, Column],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the named `aggregates` over a rolling window of `window_size` rows ending at each row.

    `position_col` is the 1-based row number within each series. Each series is split into blocks,
    and every block gets a copy of the preceding rows that its first window frames need.
    """
    block_size = max(block_rows, window_size)
    own_block = F.expr(f"({position_col} - 1) div {block_size}")
    last_block = F.expr(f"({position_col} + {window_size} - 2) div {block_size}")
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        df.withColumn("_block", F.explode(F.sequence(own_block, last_block)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(F.col("_block") == own_block)
        .drop("_block")
    )


def _assign_range_slices(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add the range partition id as `_slice`, checkpointing to keep the sampled bounds stable."""
    partitioned = df.repartitionByRange(*keys, *order)
    return checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))


def _with_carry(sliced: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join `_carry` to each slice, partitioning directly by slice id to avoid hash collisions."""
    partitioned = sliced.repartitionById(get_num_shuffle_partitions(sliced), "_slice")
    # Safe to broadcast: only one series can cross each boundary, so there is at most one row per slice.
    return join_null_safe(partitioned, F.broadcast(carry), [*keys, "_slice"], "left")
