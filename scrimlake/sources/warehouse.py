"""The warehouse: a directory of Parquet tables, each partitioned by `load_id`.

Files are sorted by `match_id`, so that a load can skip data outside its own key range.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.operators.partitions import use_small_splits
from scrimlake.operators.ranges import sort_for_write, sort_scan_for_write
from scrimlake.session import run_concurrently
from scrimlake.sources import parts, storage
from scrimlake.sources.inputs import Inputs
from scrimlake.sources.schemas import WAREHOUSE_TABLES, Table

_IMPORT = "import"
_RELEASED = "_RELEASED"
_VIEWS = "views"


def new_load_id() -> str:
    """Generate a unique load ID that sorts by the load's start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Reads and writes the tables under `root`, which defaults to a new shared directory.

    Assumes a single writer: only one job may write to a warehouse at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = storage.output_root(spark, root)

    @classmethod
    def apart_from(cls, inputs: Inputs, root: str | None) -> "Warehouse":
        """Create a warehouse for rewritten tables, rejecting a root that would overwrite inputs."""
        warehouse = cls(inputs.spark, root)
        if any(
            storage.same_place(inputs.spark, warehouse.root, path)
            for path in inputs.folders
        ):
            raise ValueError(
                f"The output folder {root} must differ from the data folders."
            )
        return warehouse

    def path(self, table: Table, load_id: str | None = None) -> str:
        """Return the path of a table, or of one of its load partitions."""
        return f"{self.root}/{table.name}" + (f"/load_id={load_id}" if load_id else "")

    def has(self, table: Table) -> bool:
        return storage.exists(self.spark, self.path(table))

    def read(self, table: Table, load_id: str | None = None) -> DataFrame:
        """Read a table or one of its load partitions. A missing table is read as empty."""
        if not self.has(table):
            return self._empty(table)
        return self._read(table, self.path(table, load_id))

    def append(self, table: Table, df: DataFrame, load_id: str) -> int:
        """Append rows to a table, creating it if needed, and return the load's row count."""
        self._claim(table)
        sorted_df = sort_for_write(df.selectExpr(*table.columns), "match_id")
        sorted_df.write.mode("append").parquet(self.path(table, load_id))
        return self.read(table, load_id).count()

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with `df` and return the written table."""
        with_load_id_df = df.selectExpr(*table.columns).withColumn(
            "load_id", F.lit(new_load_id())
        )
        sorted_df = with_load_id_df.sortWithinPartitions("load_id", "match_id")
        storage.save(sorted_df, self._claim(table), partition_by="load_id")
        return self.read(table)

    def truncate(self, table: Table) -> None:
        self.replace(table, self._empty(table))

    def import_stored(self, inputs: Inputs) -> None:
        """Initialize each unwritten table from the matching input table, or as empty without one.

        Each task sorts and writes its own partition, which is enough for later scans to skip
        Parquet pages. A table is shuffled only to redistribute an oversized row group.
        """

        def initialize_table(table: Table) -> None:
            is_target_path = partial(storage.same_place, self.spark, self.path(table))
            source = next(filterfalse(is_target_path, inputs.candidates(table)), None)
            df = self._read(table, source) if source else self._empty(table)
            max_bytes = storage.largest_file_bytes(self.spark, source) if source else 0
            self._claim(table)
            storage.save(
                sort_scan_for_write(df, "match_id", max_bytes),
                self.path(table, _IMPORT),
            )

        unwritten = [
            table for table in WAREHOUSE_TABLES if not self._was_written(table)
        ]
        with use_small_splits(self.spark):
            run_concurrently(
                self.spark, [partial(initialize_table, table) for table in unwritten]
            )

    def publish_view(self, name: str, definition: str) -> None:
        """Create or replace a view by storing its SQL definition in the warehouse.

        The query references tables in braces, as in `SELECT * FROM {matches}`.
        """
        views_dir = storage.claim_output_path(self.spark, self.root, _VIEWS)
        storage.write_file(self.spark, f"{views_dir}/{name}.sql", definition.encode())

    def view(self, name: str) -> DataFrame:
        """Return a published view over the current tables. Requires no catalog or server."""
        location = f"{self.root}/{_VIEWS}/{name}.sql"
        if not storage.exists(self.spark, location):
            raise FileNotFoundError(f"No view {name} has been published in {self.root}")
        definition = storage.read_file(self.spark, location).decode()
        referenced = (
            table for table in WAREHOUSE_TABLES if f"{{{table.name}}}" in definition
        )
        return self.spark.sql(
            definition, **{table.name: self.read(table) for table in referenced}
        )

    @contextmanager
    def pinned(self, name: str, df: DataFrame, *sources: Table) -> Iterator[DataFrame]:
        """Pin a snapshot of `df` and reuse it across runs until the block completes successfully.

        A load modifies the same tables that its watermarks are derived from. After a partial
        failure, the next run gets the failed run's starting watermarks and completes the same work.

        Also writes a manifest of the current load partitions of `sources`, for `added_since_pin`.
        """
        snapshots_dir, version = self._pins(name)
        if version and not storage.has_marker(
            self.spark, f"{snapshots_dir}/{version}", _RELEASED
        ):
            path = f"{snapshots_dir}/{version}"
            yield self.spark.read.schema(df.schema).parquet(path)
        else:
            path = f"{snapshots_dir}/{version + 1}"
            manifest = {table.name: self._load_folders(table) for table in sources}
            storage.write_file(
                self.spark, f"{path}.json", json.dumps(manifest).encode()
            )
            yield storage.save(df, path)
        storage.set_marker(self.spark, path, _RELEASED)

    def last_pinned(self, name: str) -> DataFrame | None:
        """Return the latest snapshot pinned under `name`, or None if there is none."""
        snapshots_dir, version = self._pins(name)
        return (
            self.spark.read.parquet(f"{snapshots_dir}/{version}") if version else None
        )

    def added_since_pin(self, name: str, table: Table) -> DataFrame | None:
        """Return the rows appended to a source table since the latest snapshot pinned as `name`.

        Returns None if the delta is unknown, because no snapshot exists or the table was rewritten.
        """
        snapshots_dir, version = self._pins(name)
        manifest_path = f"{snapshots_dir}/{version}.json"
        if not storage.exists(self.spark, manifest_path):
            return None
        pinned_loads = set(
            json.loads(storage.read_file(self.spark, manifest_path))[table.name]
        )
        current_loads = set(self._load_folders(table))
        if not pinned_loads <= current_loads:
            return None
        if pinned_loads == current_loads:
            return self._empty(table)
        delta_glob = parts.build_parts_glob(
            self.path(table), sorted(current_loads - pinned_loads)
        )
        return self.spark.read.schema(table.ddl).parquet(delta_glob)

    def _load_folders(self, table: Table) -> list[str]:
        return storage.list_names(self.spark, self.path(table), "load_id=*")

    def _pins(self, name: str) -> tuple[str, int]:
        snapshots_dir = f"{self.root}/pinned/{name}"
        return snapshots_dir, max(
            map(int, storage.list_committed_parts(self.spark, snapshots_dir)), default=0
        )

    def _claim(self, table: Table) -> str:
        return storage.claim_output_path(self.spark, self.root, table.name)

    def _was_written(self, table: Table) -> bool:
        """Return whether the table has a committed overwrite or append."""
        path = self.path(table)
        return storage.has_marker(self.spark, path) or any(
            storage.list_committed_parts(self.spark, path)
        )

    def _read(self, table: Table, path: str) -> DataFrame:
        location = parts.get_active_location(self.spark, path)
        return self.spark.read.schema(table.ddl).parquet(location).drop("load_id")

    def _empty(self, table: Table) -> DataFrame:
        return self.spark.createDataFrame([], table.ddl).limit(0)
