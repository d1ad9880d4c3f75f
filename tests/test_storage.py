"""Tests for shared storage directories and the upsert table."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from scrimlake.operators import ranges
from scrimlake.sources import storage
from scrimlake.sources.inputs import Inputs
from scrimlake.sources.schemas import MATCHES, Table
from scrimlake.sources.warehouse import Warehouse
from tests import builders as b
from tests.comparing import rows_of

SCORES = Table("scores", {"name": "string", "score": "int"}, key=("name",))


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_work_path_is_under_configured_checkpoint_dir():
    work_path = storage.new_work_path(mock_session("yarn", "hdfs:///shared/"), "stage")
    assert work_path.startswith("hdfs:///shared/stage-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(mock_session(master, None))


def test_scratch_folder_is_deleted_on_error(spark):
    with pytest.raises(KeyError), storage.scratch_folder(spark) as scratch_dir:
        storage.set_marker(spark, scratch_dir, "file")
        assert storage.exists(spark, scratch_dir)
        raise KeyError
    assert not storage.exists(spark, scratch_dir)


def test_remove_staging_tables_preserves_outputs(spark):
    staging_path = storage.new_staging_path(spark)
    output_path = storage.claim_output_path(spark, None, "result")
    for path in (staging_path, output_path):
        storage.set_marker(spark, path, "file")
    storage.remove_staging_tables(spark)
    assert not storage.exists(spark, staging_path) and storage.exists(
        spark, output_path
    )


def test_truncate_rejects_directory_not_created_by_a_job(spark, tmp_path):
    user_file = tmp_path / "matches" / "notes.txt"
    user_file.parent.mkdir()
    user_file.touch()
    with pytest.raises(FileExistsError, match="left alone"):
        Warehouse(spark, str(tmp_path)).truncate(MATCHES)
    assert user_file.exists()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table matches"):
        Inputs(spark, str(tmp_path)).read(MATCHES)


def max_rows_per_file(df) -> int:
    return max(
        count for _, count in df.groupBy("_metadata.file_path").count().collect()
    )


def test_sort_for_write_splits_skewed_key_across_tasks(spark, as_on_a_cluster):
    skewed_df = spark.range(3000).selectExpr("if(id % 3 = 0, id, 1500) AS key", "id")
    written_df = storage.materialize(
        ranges.sort_for_write(skewed_df, "key", ranges.FILE_BYTES + 1)
    )
    assert rows_of(written_df) == rows_of(skewed_df)
    assert max_rows_per_file(written_df) < 1000


def test_import_splits_duplicate_matches_across_files(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(ranges, "FILE_BYTES", 0)
    matches = [b.match("m500")] * 2000 + [b.match(f"m{i}") for i in range(1000)]
    inputs = Inputs(spark, b.write_tables(tmp_path, matches=matches))
    warehouse = Warehouse(spark)
    warehouse.import_stored(inputs)
    assert rows_of(warehouse.read(MATCHES)) == rows_of(inputs.read(MATCHES))
    assert max_rows_per_file(spark.read.parquet(warehouse.path(MATCHES))) < 1000
