"""Compact the small files produced by daily loads."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.operators.joins import never_broadcast
from scrimlake.operators.partitions import SMALL_SPLIT_BYTES, use_small_splits
from scrimlake.operators.ranges import FILE_BYTES
from scrimlake.operators.ranking import require_positive
from scrimlake.plans import games
from scrimlake.session import run_concurrently
from scrimlake.sources import parts, storage
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import MATCHES, WAREHOUSE_TABLES, Table
from scrimlake.sources.warehouse import Warehouse, new_load_id

# Target rows per sort task. A full-size file can hold thirty times as many rows.
SORT_ROWS = 500_000


def compact_warehouse(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: str | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Compact each table's small files into files of about `file_bytes`, without changing the data.

    Each new file holds a range of match IDs, so later loads can skip most files. Directories whose
    files are already large enough are not read, and a rerun rewrites nothing. Returns each table's
    row counts by match date and its active file counts before and after compaction.
    """
    require_positive(file_bytes)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.import_stored(Inputs(spark, data_dir))
    actions = [
        partial(compact_table, warehouse, table, file_bytes)
        for table in WAREHOUSE_TABLES
    ]
    file_counts = zip(WAREHOUSE_TABLES, run_concurrently(spark, actions))
    summaries = (
        _summarize_by_day(warehouse, table, *counts) for table, counts in file_counts
    )
    with use_small_splits(spark):
        return storage.materialize(reduce(DataFrame.union, summaries))


def compact_table(
    warehouse: Warehouse, table: Table, file_bytes: int
) -> tuple[int, int]:
    """Compact one table and return its active file counts before and after."""
    spark = warehouse.spark
    path = warehouse.path(table)
    active_parts = parts.list_active_parts(spark, path)
    sizes_by_part = {
        part: storage.file_sizes(spark, f"{path}/{part}") for part in active_parts
    }
    small_parts = [
        part
        for part, sizes in sizes_by_part.items()
        if 2 * sum(sizes) < len(sizes) * file_bytes
    ]
    input_sizes = [size for part in small_parts for size in sizes_by_part[part]]
    files_before = sum(map(len, sizes_by_part.values()))
    num_output_files = math.ceil(sum(input_sizes) / file_bytes)
    if num_output_files >= len(input_sizes) or all(
        part.startswith(parts.COMPACTED) for part in small_parts
    ):
        return files_before, files_before

    df = spark.read.schema(table.ddl).parquet(parts.build_parts_glob(path, small_parts))
    target = parts.register_compaction(spark, path, new_load_id(), small_parts)
    _write_sorted(df, table, num_output_files, target)
    return files_before, files_before - len(input_sizes) + len(
        storage.file_sizes(spark, target)
    )


def _write_sorted(df: DataFrame, table: Table, num_files: int, target: str) -> None:
    """Write one key range per file. Large files are sorted in chunks and then concatenated."""
    spark = df.sparkSession
    partitions_per_file = max(math.ceil(df.count() / (num_files * SORT_ROWS)), 1)
    # Salt the key so that rows with the same key can span several partitions.
    partitioned = df.repartitionByRange(
        num_files * partitions_per_file, *table.key, F.rand(0)
    )
    sorted_df = partitioned.sortWithinPartitions(*table.key)
    with storage.scratch_folder(spark) as temp_dir:
        if partitions_per_file > 1:
            sorted_df.write.parquet(temp_dir)
            sorted_df = _read_in_file_order(spark, table, temp_dir, num_files)
        # Small row groups let multiple tasks read one large file in parallel.
        sorted_df.write.option("parquet.block.size", SMALL_SPLIT_BYTES).parquet(target)


def _read_in_file_order(
    spark: SparkSession, table: Table, folder: str, partitions: int
) -> DataFrame:
    """Read a directory in file order, coalescing consecutive files into each partition."""
    read_parquet = spark.read.schema(table.ddl).parquet
    names = sorted(
        storage.list_names(spark, folder, "part-*"), key=lambda name: (len(name), name)
    )
    file_dfs = [read_parquet(f"{folder}/{name}") for name in names]
    group_size = math.ceil(len(file_dfs) / partitions)
    groups = (
        reduce(DataFrame.union, file_dfs[i : i + group_size])
        for i in range(0, len(file_dfs), group_size)
    )
    # Spark collapses a union of single-partition inputs into one partition. An empty scan prevents it.
    return reduce(
        DataFrame.union, (group.coalesce(1) for group in groups), read_parquet()
    )


def _summarize_by_day(
    warehouse: Warehouse, table: Table, files_before: int, files_after: int
) -> DataFrame:
    match_dates = (
        warehouse.read(MATCHES)
        .selectExpr("match_id", "date(datetime) AS match_date")
        .distinct()
    )
    return (
        warehouse.read(table)
        .groupBy(table.columns)
        .count()
        .groupBy("match_id")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("variants"))
        .transform(games.join_on_match, never_broadcast(match_dates), "left")
        .groupBy(F.lit(f"stored_{table.name}").alias("table_name"), "match_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("variants").alias("distinct_rows"),
            F.count("*").alias("matches"),
            F.lit(files_before).cast("long").alias("files_before"),
            F.lit(files_after).cast("long").alias("files_after"),
        )
    )
