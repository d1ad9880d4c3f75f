"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]

_NUM_SALT_BUCKETS = 256


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_col`.

    Up to a threshold, Spark applies the per-group limit before the shuffle. Above it, the limit is
    first applied per salt bucket, so no single task has to process a whole skewed group.
    """
    require_positive(limit)
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALT_BUCKETS))
        df = _top_n_by_row_number(df, [*keys, salt], order, limit, rank_col).drop(
            rank_col
        )
    return _top_n_by_row_number(df, keys, order, limit, rank_col)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in `order`."""
    return top_per_group(df, keys, order, 1, "_place").drop("_place")


def require_positive(value: int) -> None:
    """Raise `ValueError` unless `value` is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"Expected a positive integer, got {value!r}.")


def _top_n_by_row_number(
    df: DataFrame, keys: Order, order: Order, limit: int, rank_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )
