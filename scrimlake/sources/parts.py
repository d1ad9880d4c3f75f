"""Resolution of a warehouse table's active parts (data directories).

Each load adds a partition directory. A compaction adds a directory under `_compacted`, next to a
manifest of the parts it supersedes. It takes effect when Spark commits the write and modifies no
other files, so a compaction-unaware reader that skips `_compacted` still reads every row once.
"""

import json

from pyspark.sql import SparkSession

from scrimlake.sources import storage

COMPACTED = "_compacted"


def list_active_parts(spark: SparkSession, table_path: str) -> list[str]:
    """List the directories, relative to `table_path`, that together hold each row exactly once."""
    compactions = _list_compactions(spark, table_path)
    parts = {*storage.list_names(spark, table_path, "load_id=*"), *compactions}
    for part in compactions:
        parts -= set(
            json.loads(storage.read_file(spark, _manifest_path(table_path, part)))
        )
    return sorted(parts)


def get_active_location(spark: SparkSession, table_path: str) -> str:
    """Return the table's path, or a glob of its active parts if it has been compacted."""
    if not _list_compactions(spark, table_path):
        return table_path
    return build_parts_glob(table_path, list_active_parts(spark, table_path))


def build_parts_glob(table_path: str, parts: list[str]) -> str:
    return f"{table_path}/{{{','.join(parts)}}}"


def register_compaction(
    spark: SparkSession, table_path: str, name: str, parts: list[str]
) -> str:
    """Write the manifest of parts a compaction supersedes on commit, and return its output path."""
    part = f"{COMPACTED}/{name}"
    storage.write_file(
        spark, _manifest_path(table_path, part), json.dumps(parts).encode()
    )
    return f"{table_path}/{part}"


def _list_compactions(spark: SparkSession, table_path: str) -> list[str]:
    committed = storage.list_committed_parts(spark, f"{table_path}/{COMPACTED}")
    return [f"{COMPACTED}/{name}" for name in committed]


def _manifest_path(table_path: str, part: str) -> str:
    return f"{table_path}/{part}.json"
