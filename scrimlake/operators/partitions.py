"""Partition tuning for stages that cost far more than their input size suggests."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.session import temporary_setting

_PARTITION_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SPLIT_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

# About half a million stored builds, which take 200 MB in memory.
SMALL_SPLIT_BYTES = 4 << 20
# About 60,000 parsed documents, which take 300 MB in memory, as do the builds derived from them.
DOCUMENT_SPLIT_BYTES = 32 << 20


def ensure_min_parallelism(scan: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan that has too few input splits to keep the cluster busy.

    Spark sizes splits by compressed bytes, so a few megabytes of JSON that take seconds to parse
    run as a single task. Large inputs already have enough splits and are not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores, *key)
        if 2 * scan.rdd.getNumPartitions() < cores
        else scan
    )


def partition_for_fan_out(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by key with an explicit partition count, which AQE will not coalesce.

    AQE sizes partitions by a stage's input, which makes them too large when the stage fans out.
    """
    return df.repartition(get_num_shuffle_partitions(df), *key)


def use_fan_out_partition_size(
    spark: SparkSession, factor: int
) -> AbstractContextManager:
    """Temporarily reduce the advisory partition size for joins that fan out by `factor`.

    Unlike a fixed partition count, this still allows AQE to split hot keys.
    """
    current_bytes = _get_bytes_conf(spark, _PARTITION_BYTES_CONF)
    return temporary_setting(
        spark, _PARTITION_BYTES_CONF, max(current_bytes // factor, 1)
    )


def use_small_splits(
    spark: SparkSession, size: int = SMALL_SPLIT_BYTES
) -> AbstractContextManager:
    """Temporarily cap the input split size so each task can sort or aggregate in memory.

    Spark sizes splits by compressed bytes, and warehouse rows are up to 50 times larger in memory.
    A row group is never split.
    """
    current_bytes = _get_bytes_conf(spark, _SPLIT_BYTES_CONF)
    return temporary_setting(spark, _SPLIT_BYTES_CONF, min(current_bytes, size))


def largest_split_bytes(scan: DataFrame) -> int:
    """Estimate the most bytes any task reads from one file, based on its share of the file's rows.

    The result can exceed the split size if a row group does. No data columns are read.
    """
    file_columns = ["file_path", "file_size"]
    (max_bytes,) = (
        scan.select(
            *(f"_metadata.{field}" for field in (*file_columns, "file_block_start"))
        )
        .groupBy(*file_columns, "file_block_start")
        .count()
        .groupBy(file_columns)
        .agg((F.max("count") / F.sum("count")).alias("share"))
        .agg(F.max(F.ceil(F.col("share") * F.col("file_size"))))
        .first()
    )
    return max_bytes or 0


def get_num_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, before any coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_bytes_conf(spark: SparkSession, name: str) -> int:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return parse_bytes(spark.conf.get(name))
