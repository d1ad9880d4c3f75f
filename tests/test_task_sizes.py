"""Tests that per-task work and memory do not grow with table size."""

from scrimlake.analyses.item_sets import similar_champs
from scrimlake.maintenance import compaction
from scrimlake.sources import storage
from scrimlake.sources.inputs import Inputs
from scrimlake.sources.schemas import MATCHES
from scrimlake.sources.warehouse import Warehouse
from tests import builders as b
from tests.plans import capture_exchanges

ITEM_NAMES = ["Axe", "Bow", "Cap", "Dart", "Egg", "Fan"]


def test_compaction_sorts_large_file_across_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "SORT_ROWS", 50, raising=False)
    match_ids = [f"m{i // 2:03}" for i in range(400)]
    data_dir = b.write_tables(
        tmp_path / "data", matches=[b.match(match_id) for match_id in match_ids]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.append(
        MATCHES, Inputs(spark, data_dir).read(MATCHES).repartition(10), "1"
    )
    target_bytes = sum(storage.file_sizes(spark, warehouse.path(MATCHES, "1"))) // 2 + 1

    exchanges = capture_exchanges(
        spark, compaction.compact_warehouse, data_dir, warehouse.root, target_bytes
    )
    full_row_exchanges = [
        exchange for exchange in exchanges if exchange.columns >= set(MATCHES.columns)
    ]
    assert [
        exchange.partitions
        for exchange in full_row_exchanges
        if "count" not in exchange.columns
    ] == [8]
    files = sorted(warehouse.read(MATCHES).inputFiles())
    assert len(files) == 2
    assert [
        row.match_id for file in files for row in spark.read.parquet(file).collect()
    ] == match_ids


def test_item_profiles_shuffle_one_row_per_build_not_per_item(spark, tmp_path):
    builds = [
        b.build(f"m{n}", champ, ITEM_NAMES) for n in range(50) for champ in ("C0", "C1")
    ]
    exchanges = capture_exchanges(
        spark, similar_champs, b.write_tables(tmp_path, items=builds * 2)
    )
    assert max(exchange.rows for exchange in exchanges) == len(builds)
