"""Tests that loads shuffle each loaded document once and do not shuffle other documents or keys."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from scrimlake.loading import loads
from scrimlake.models.refresh import daily_refresh
from scrimlake.operators import joins, ranges
from scrimlake.sources.schemas import ITEMS, MATCH_DOCS
from tests import builders as b
from tests.comparing import read_warehouse_rows, rows_of
from tests.plans import Exchange, capture_exchanges

STORED_MATCH_IDS = [f"m{number:03}" for number in range(0, 400, 2)]
NEW_MATCH_IDS = ["m001", "m201", "m399"]


@pytest.fixture
def data(tmp_path, as_on_a_cluster, monkeypatch) -> str:
    """Write two fetches per match and store all but three matches. Landed data exceeds FILE_BYTES."""
    data_dir = b.write_tables(
        tmp_path,
        account_lookups=b.lookups(ana="Ana"),
        matches=[b.match(match_id) for match_id in STORED_MATCH_IDS],
        player_info=[b.player(match_id, "ana") for match_id in STORED_MATCH_IDS],
        items=[
            b.build(match_id, "C0", ["Axe"])
            for match_id in (*STORED_MATCH_IDS, NEW_MATCH_IDS[0])
        ],
    )
    starts = dict.fromkeys(STORED_MATCH_IDS, b.START) | dict.fromkeys(
        NEW_MATCH_IDS, b.START + timedelta(1)
    )
    bodies = {
        match_id: b.document(b.full_roster("ana"), start)
        for match_id, start in starts.items()
    }
    for first_id in (0, 1000):
        fetches = [
            b.fetch(fetch_id, match_id, bodies[match_id])
            for fetch_id, match_id in enumerate(bodies, first_id)
        ]
        b.append_file(data_dir, MATCH_DOCS, fetches)
    max_file_bytes = max(file.stat().st_size for file in tmp_path.glob("stored_*/*"))
    monkeypatch.setattr(ranges, "FILE_BYTES", max_file_bytes)
    return data_dir


def count_shuffled_rows(exchanges: list[Exchange], *columns: str) -> int:
    """Return the total row count of shuffles that include all the given columns."""
    return sum(
        ex.rows for ex in exchanges if ex.partitions and ex.columns.issuperset(columns)
    )


def test_per_account_load_shuffles_only_new_documents(spark, data):
    exchanges = capture_exchanges(spark, loads.incremental_load_per_account, data)
    assert count_shuffled_rows(exchanges, "participants") == len(NEW_MATCH_IDS)
    assert count_shuffled_rows(exchanges, "champ_name") == 1


def test_anti_join_above_broadcast_limit_avoids_full_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    df = spark.range(4000).selectExpr("id", "nullif(id div 2, 0) AS key")
    unmatched_df = joins.anti_join_keys(
        df, df.filter("id % 40 = 0").select("key")
    ).select("id")
    assert {row.id for row in unmatched_df.collect()} == {
        n for n in range(4000) if n % 40 > 1 or n < 2
    }
    assert unmatched_df.count() == 3802
    assert (
        count_shuffled_rows(capture_exchanges(spark, lambda _: unmatched_df), "id")
        < 800
    )


def test_duplicate_fetch_ids_do_not_duplicate_rows_or_mix_documents(spark, tmp_path):
    ana_doc, bo_doc = (
        b.document(b.full_roster(*puuids)) for puuids in (["ana"], ["other", "bo"])
    )
    data_dir = b.write_tables(
        tmp_path / "data",
        account_lookups=b.lookups(ana="Ana", bo="Bo"),
        match_docs=[b.fetch(1, "a", ana_doc)] * 2
        + [b.fetch(None, "b", doc) for doc in (ana_doc, bo_doc)],
    )
    loads.bulk_load(spark, data_dir, str(tmp_path / "lake"))
    first, second = (
        row[:4]
        for row in read_warehouse_rows(spark, str(tmp_path / "lake"))["player_info"]
    )
    assert first == ("a", "ana", "100", "C0")
    assert second in {("b", "ana", "100", "C0"), ("b", "bo", "100", "C1")}


def test_daily_refresh_shuffles_only_new_player_rows_to_count_new_games(spark, data):
    result_df = daily_refresh(spark, data)
    assert rows_of(result_df) == [
        ("C0", 100.0, len(STORED_MATCH_IDS) + len(NEW_MATCH_IDS), len(NEW_MATCH_IDS))
    ]
    # Expect two shuffles: one to count duplicates of each pick and one to join to matches.
    exchanges = capture_exchanges(spark, lambda _: result_df)
    assert count_shuffled_rows(exchanges, "match_id", "player_champ") == 2 * len(
        NEW_MATCH_IDS
    )


def test_incremental_load_shuffles_only_new_documents(spark, data):
    exchanges = capture_exchanges(spark, loads.incremental_load, data)
    assert count_shuffled_rows(exchanges, "participants") == len(NEW_MATCH_IDS)
    assert count_shuffled_rows(exchanges, "champ_name") == 1


def test_full_refresh_shuffles_one_document_per_match(spark, data):
    exchanges = capture_exchanges(spark, loads.full_refresh_rehearsal, data)
    assert count_shuffled_rows(exchanges, "participants") == len(
        STORED_MATCH_IDS
    ) + len(NEW_MATCH_IDS)
    assert count_shuffled_rows(exchanges, "champ_name") == 0


@pytest.fixture
def one_large_file(data, settings, monkeypatch) -> str:
    """Rewrite stored builds as one oversized file with small row groups, in descending key order."""
    (file,) = b.table_path(data, ITEMS).iterdir()
    builds = pq.read_table(file).sort_by([("match_id", "descending")])
    pq.write_table(builds, file, row_group_size=20)
    settings({"spark.sql.files.maxPartitionBytes": str(file.stat().st_size // 10)})
    monkeypatch.setattr(ranges, "FILE_BYTES", file.stat().st_size // 2)
    return data


def test_incremental_load_imports_large_file_without_shuffle(
    spark, one_large_file, tmp_path
):
    exchanges = capture_exchanges(
        spark, loads.incremental_load, one_large_file, str(tmp_path / "lake")
    )
    assert count_shuffled_rows(exchanges, "item1") == 0

    files = tmp_path.glob("lake/items/load_id=import/*.parquet")
    ids_per_file = [
        pq.ParquetFile(file).read()["match_id"].to_pylist() for file in files
    ]
    assert sorted(match_id for ids in ids_per_file for match_id in ids) == sorted(
        [*STORED_MATCH_IDS, NEW_MATCH_IDS[0]]
    )
    assert all(
        ids == sorted(ids) and len(ids) < len(STORED_MATCH_IDS) / 2
        for ids in ids_per_file
    )


def test_full_refresh_imports_large_file_without_shuffle(spark, one_large_file):
    assert (
        count_shuffled_rows(
            capture_exchanges(spark, loads.full_refresh_rehearsal, one_large_file),
            "item1",
        )
        == 0
    )


def test_full_refresh_prunes_puuids_and_unused_runes_before_shuffle(spark, tmp_path):
    # The PUUID and rune page are artificially large so they would be visible in the shuffle size.
    unused_runes = [9] * 1000
    participants = [
        b.participant(
            "ana",
            "Own",
            perks=b.perks([1, *unused_runes], [2, *unused_runes], unused_runes),
        ),
        b.participant("ana", "Twin", 200, perks=b.perks([], [None, 1])),
        b.participant(None, "Bot", 200),
        b.participant("x" * 20_000, "Foe", 200),
    ]
    data_dir = b.write_tables(
        tmp_path / "data",
        account_lookups=b.lookups(ana="Ana"),
        rune_catalogs=[b.rune_catalog([(1, "Tide"), (2, "Gale")])],
        match_docs=[b.fetch(1, "m", b.document(participants))],
    )
    exchanges = capture_exchanges(
        spark, loads.full_refresh_load, data_dir, str(tmp_path / "lake"), True
    )
    assert (
        0
        < sum(ex.size_bytes for ex in exchanges if "participants" in ex.columns)
        < 5000
    )

    written = read_warehouse_rows(spark, str(tmp_path / "lake"))
    assert written["player_info"] == [("m", "ana", "100", "Own", "Bot", True, "TOP")]
    assert [row[1:4] for row in written["items"]] == [
        ("Bot", None, None),
        ("Foe", None, None),
        ("Own", "Tide", "Gale"),
        ("Twin", None, None),
    ]
