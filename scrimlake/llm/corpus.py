"""Corpus readers and DataFrame helpers shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.sources import storage
from scrimlake.sources.inputs import DataDir, Inputs

# Spark's minimum input split size, even though this much text takes seconds to process.
MIN_SPLIT_BYTES = 4 << 20

_SAMPLE_HASH_BUCKETS = 1 << 52


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read `<name>.parquet`, either a single file or a directory, from a corpus directory."""
    return spark.read.parquet(_resolve_table_path(spark, data_dir, name))


def read_documents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for one split per core."""
    docs_df = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = storage.stored_bytes(
        spark, _resolve_table_path(spark, data_dir, "documents")
    )
    return (
        docs_df.repartition(num_cores, "doc_id")
        if size_bytes < num_cores * MIN_SPLIT_BYTES
        else docs_df
    )


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. A null ID belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def bounded_sample(
    df: DataFrame,
    max_rows: int,
    preprocess: Callable[[DataFrame], DataFrame] = lambda sample_df: sample_df,
    key: tuple[str, ...] = ("doc_id", "text"),
) -> DataFrame:
    """Deterministically sample up to `max_rows` rows, selected and ordered by a hash of `key`.

    `preprocess` adds columns before the limit, while the sampled rows are still distributed.
    """
    hash_col = unique_column_name(df, "lot")
    fraction = min(1.0, 1.1 * max_rows / max(df.count(), 1))
    hashed_df = df.withColumn(
        hash_col, F.pmod(F.xxhash64(*key), F.lit(_SAMPLE_HASH_BUCKETS))
    )
    return (
        preprocess(hashed_df.filter(F.col(hash_col) < fraction * _SAMPLE_HASH_BUCKETS))
        .orderBy(hash_col)
        .limit(max_rows)
        .drop(hash_col)
    )


def _resolve_table_path(spark: SparkSession, data_dir: DataDir, name: str) -> str:
    folders = Inputs(spark, data_dir).folders
    for path in (f"{folder}/{name}.parquet" for folder in folders):
        if storage.exists(spark, path):
            return path
    raise FileNotFoundError(f"No table {name} in {', '.join(folders)}")
