"""Path resolution and readers for a job's input tables."""

from collections.abc import Iterator, Sequence
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from scrimlake.sources import parts, storage
from scrimlake.sources.schemas import WAREHOUSE_TABLES, Table

# One directory, or several searched in order, such as a warehouse and a landing directory.
DataDir = str | PathLike | Sequence[str | PathLike]


class Inputs:
    """Locates and reads the tables in a job's data directories.

    A landing table is `<name>.parquet` or `<name>.json` (JSON Lines). A warehouse table is `<name>`
    when written by the loaders, or `stored_<name>.parquet` in a dump of an earlier warehouse.
    Each may be a single file or a directory of files.
    """

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        self.spark = spark
        folders = [data_dir] if isinstance(data_dir, str | PathLike) else data_dir
        self.folders = [fspath(folder).rstrip("/") for folder in folders]
        self._row_counts: dict[Table, int] = {}

    def candidates(self, table: Table) -> Iterator[str]:
        """Return the table's existing paths in order of precedence."""
        if table in WAREHOUSE_TABLES:
            names = (table.name, f"stored_{table.name}.parquet")
        else:
            names = (f"{table.name}.parquet", f"{table.name}.json")
        paths = (f"{folder}/{name}" for folder in self.folders for name in names)
        return (path for path in paths if storage.exists(self.spark, path))

    def path(self, table: Table) -> str:
        """Resolve the path to read the table from."""
        path = next(self.candidates(table), None)
        if path is None:
            raise FileNotFoundError(
                f"No table {table.name} in {', '.join(self.folders)}"
            )
        return path

    def location(self, table: Table) -> str:
        """Return the table's path, or a glob of its active parts if it has been compacted."""
        path = self.path(table)
        return (
            parts.get_active_location(self.spark, path)
            if path.endswith(table.name)
            else path
        )

    def row_count(self, table: Table) -> int:
        """Return the table's row count, including duplicates. Cached after the first call."""
        if table not in self._row_counts:
            self._row_counts[table] = self.read(table).count()
        return self._row_counts[table]

    def read(self, table: Table) -> DataFrame:
        """Read all rows of the table, including duplicates."""
        path = self.location(table)
        df = self.spark.read.load(path, format=_infer_format(path), schema=table.ddl)
        return df.selectExpr(*table.columns)

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        path = self.path(table)
        parent_dir, name = path.rsplit("/", 1)
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        return self.spark.readStream.load(
            f"{parent_dir}/{{{name}}}",
            format=_infer_format(path),
            schema=table.ddl,
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
        )


def _infer_format(path: str) -> str:
    return "json" if path.endswith(".json") else "parquet"
