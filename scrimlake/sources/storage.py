"""File system helpers for the storage shared by all executors.

Intermediate results are written to the directory configured in `spark.checkpoint.dir`, so that
they survive executor loss.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from scrimlake.session import is_local

log = logging.getLogger(__name__)

# The marker file that Spark creates in a directory when a write is committed.
SUCCESS_MARKER = "_SUCCESS"

# The directory for this process's staging tables.
_STAGING_DIR = f"stages-{uuid.uuid4().hex}"


def shared_root(spark: SparkSession) -> str:
    """Return the shared working directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scrimlake-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared working directory."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output directory, defaulting to a new path on shared storage."""
    if output_dir:
        return output_dir.rstrip("/")
    default_dir = new_work_path(spark, "output")
    log.info("No output folder was named; writing to %s", default_dir)
    return default_dir


def claim_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Mark the directory of the table `name` as owned by scrimlake and return its path.

    Tables get overwritten, so an existing directory is rejected unless an earlier job created it.
    """
    root = output_root(spark, output_dir)
    path = f"{root}/{name}"
    marker_dir = f"{root}/_created"
    if not has_marker(spark, marker_dir, name):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by scrimlake, and is left alone."
            )
        set_marker(spark, marker_dir, name)
    return path


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory on shared storage and delete it on exit."""
    scratch_dir = new_work_path(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        _remove_owned_folder(spark, scratch_dir)


def new_staging_path(spark: SparkSession) -> str:
    """Generate a unique path for a staging table that a job's result may still read lazily."""
    return new_work_path(spark, f"{_STAGING_DIR}/stage")


def remove_staging_tables(spark: SparkSession) -> None:
    """Delete this process's staging tables. Call only after its results have been consumed."""
    _remove_owned_folder(spark, f"{shared_root(spark)}/{_STAGING_DIR}")


def save(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the entire Parquet table at `path` with `rows` and return the written table."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(**options or {}).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a staging table, giving later plans column pruning and size stats."""
    return save(rows, new_staging_path(rows.sparkSession))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, preserving the partitioning."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def same_place(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same fully qualified URI."""
    resolved = (_resolve_hadoop_path(spark, location) for location in (first, second))
    first_uri, second_uri = (
        fs.makeQualified(path).toString().rstrip("/") for fs, path in resolved
    )
    return first_uri == second_uri


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def largest_file_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of the largest file under a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    files, max_bytes = fs.listFiles(path, True), 0
    while files.hasNext():
        max_bytes = max(max_bytes, files.next().getLen())
    return max_bytes


def file_sizes(spark: SparkSession, directory: str) -> list[int]:
    """Return the size in bytes of each data file in a directory, non-recursively."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{directory}/[!_.]*")
    return [status.getLen() for status in fs.globStatus(glob_path) or []]


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """List the names of the directory entries that match a glob pattern."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{directory}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or []]


def read_file(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(content)


def set_marker(spark: SparkSession, directory: str, marker: str) -> None:
    """Create an empty marker file in a directory to record that a step is complete."""
    write_file(spark, f"{directory}/{marker}", b"")


def has_marker(
    spark: SparkSession, directory: str, marker: str = SUCCESS_MARKER
) -> bool:
    return exists(spark, f"{directory}/{marker}")


def list_committed_parts(spark: SparkSession, parent_dir: str) -> list[str]:
    """List the names of the subdirectories of `parent_dir` that Spark has committed."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{parent_dir}/*/{SUCCESS_MARKER}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(glob_path) or []
    ]


def _remove_owned_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on unique paths generated by this process."""
    fs, path = _resolve_hadoop_path(spark, directory)
    fs.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location with any URI scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
