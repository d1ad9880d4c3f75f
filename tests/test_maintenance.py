"""Tests for the tables written by the maintenance jobs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from scrimlake.loading.loads import append_missing_rows
from scrimlake.maintenance.compaction import compact_table, compact_warehouse
from scrimlake.maintenance.keys import enforce_keys, merge_usernames
from scrimlake.maintenance.repairs import (
    champ_stats_upsert,
    region_backfill,
    rune_repair_merge,
)
from scrimlake.sources import storage
from scrimlake.sources.inputs import Inputs
from scrimlake.sources.schemas import (
    CHAMP_STATS,
    ITEMS,
    MATCHES,
    PLAYER_INFO,
    RUNES,
    WAREHOUSE_TABLES,
)
from scrimlake.sources.warehouse import Warehouse
from tests import builders as b
from tests.comparing import read_warehouse_rows, rows_of


def read(spark, data_dir, table):
    return Inputs(spark, data_dir).read(table)


def test_enforce_keys_keeps_one_original_row_per_key_and_saves_dropped_rows(
    spark, awkward_dir, tmp_path
):
    enforce_keys(spark, awkward_dir, str(tmp_path))
    for table in WAREHOUSE_TABLES:
        before = set(rows_of(read(spark, awkward_dir, table)))
        deduped = rows_of(read(spark, tmp_path, table))
        dropped = rows_of(spark.read.parquet(str(tmp_path / "dropped" / table.name)))
        key_len = len(table.key)
        assert sorted(row[:key_len] for row in deduped) == sorted(
            {row[:key_len] for row in before}
        )
        assert Counter(deduped + dropped) == Counter(before)


def test_merge_usernames_keeps_one_row_per_match_and_normalized_name(
    spark, awkward_dir, tmp_path
):
    merge_usernames(spark, awkward_dir, str(tmp_path))
    before = rows_of(read(spark, awkward_dir, PLAYER_INFO))
    normalized = {
        (match_id, name.strip(" ").lower(), *rest) for match_id, name, *rest in before
    }
    merged = rows_of(read(spark, tmp_path, PLAYER_INFO))
    assert set(merged) <= normalized
    assert sorted(row[:2] for row in merged) == sorted({row[:2] for row in normalized})


def test_upsert_changes_only_reported_rows(spark, awkward_dir, tmp_path):
    changes = rows_of(
        champ_stats_upsert(spark, awkward_dir, str(tmp_path)).drop("action")
    )
    expected = {
        row[:2]: row for row in rows_of(read(spark, awkward_dir, CHAMP_STATS)) + changes
    }
    assert Counter(rows_of(read(spark, tmp_path, CHAMP_STATS))) == Counter(
        expected.values()
    )
    assert champ_stats_upsert(spark, [str(tmp_path), awkward_dir]).isEmpty()


def test_rune_repair_changes_only_reported_runes(spark, awkward_dir, tmp_path):
    changes_df = rune_repair_merge(spark, awkward_dir, str(tmp_path))
    before_df = read(spark, awkward_dir, ITEMS)
    after_df = read(spark, tmp_path, ITEMS)
    new_runes = {row[:4]: (*row[:2], *row[4:6]) for row in rows_of(changes_df)}
    expected = (new_runes.get(row[:4], row[:4]) + row[4:] for row in rows_of(before_df))
    assert after_df.columns[2:4] == list(RUNES)
    assert Counter(rows_of(after_df)) == Counter(expected)
    assert rune_repair_merge(spark, [str(tmp_path), awkward_dir]).isEmpty()


def test_backfill_changes_only_regions_and_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df = region_backfill(spark, awkward_dir, str(tmp_path))
    before_df = read(spark, awkward_dir, MATCHES)
    after_df = read(spark, tmp_path, MATCHES)
    assert rows_of(after_df.drop("region")) == rows_of(
        before_df.distinct().drop("region")
    )
    second_run_df = region_backfill(spark, str(tmp_path))
    assert rows_of(second_run_df) == rows_of(
        first_run_df.withColumn("backfilled", F.lit(False))
    )


@pytest.mark.parametrize(
    "job",
    [
        enforce_keys,
        merge_usernames,
        champ_stats_upsert,
        rune_repair_merge,
        region_backfill,
    ],
)
def test_rewrite_rejects_output_path_equal_to_input(spark, tmp_path, job):
    data = b.write_tables(tmp_path)
    with pytest.raises(ValueError, match="must differ"):
        job(spark, data, f"file:{data}/./")


def test_compaction_preserves_rows_and_allows_later_loads(spark, awkward_dir, tmp_path):
    compacted_dir = str(tmp_path / "compacted")
    baseline_dir = str(tmp_path / "plain")

    def compact_and_count_files() -> list[tuple]:
        report_df = compact_warehouse(spark, awkward_dir, compacted_dir)
        return rows_of(report_df.select("files_before", "files_after").distinct())

    for warehouse_dir in (compacted_dir, baseline_dir):
        for table in WAREHOUSE_TABLES:
            repartitioned_df = read(spark, awkward_dir, table).repartition(6)
            Warehouse(spark, warehouse_dir).append(table, repartitioned_df, "1")
    assert (compact_and_count_files(), compact_and_count_files()) == (
        [(6, 1)],
        [(1, 1)],
    )

    for warehouse_dir in (compacted_dir, baseline_dir):
        assert not append_missing_rows(spark, awkward_dir, warehouse_dir).isEmpty()
    assert {files_after for _, files_after in compact_and_count_files()} == {1}
    assert read_warehouse_rows(spark, compacted_dir) == read_warehouse_rows(
        spark, baseline_dir
    )
    assert len(read(spark, compacted_dir, ITEMS).inputFiles()) == 1
    direct_read_df = spark.read.parquet(f"{compacted_dir}/items").drop("load_id")
    assert rows_of(direct_read_df) == rows_of(read(spark, compacted_dir, ITEMS))


def test_compacted_files_are_range_partitioned_and_visible_only_after_commit(
    spark, tmp_path
):
    data = b.write_tables(
        tmp_path / "data", matches=[b.match(f"m{n:03}") for n in range(300)]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    matches_df = read(spark, data, MATCHES)
    warehouse.append(MATCHES, matches_df.repartition(30), "1")
    target_bytes = sum(storage.file_sizes(spark, warehouse.path(MATCHES, "1"))) // 3 + 1

    assert compact_table(warehouse, MATCHES, target_bytes) == (30, 3)
    next(tmp_path.glob(f"matches/_compacted/*/{storage.SUCCESS_MARKER}")).unlink()
    assert rows_of(warehouse.read(MATCHES)) == rows_of(matches_df)

    assert compact_table(warehouse, MATCHES, target_bytes) == (30, 3)
    file_dfs = [
        spark.read.parquet(path)
        for path in sorted(warehouse.read(MATCHES).inputFiles())
    ]
    assert [row for df in file_dfs for row in rows_of(df)] == rows_of(matches_df)
