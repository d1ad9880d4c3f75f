"""Tests that jobs shuffle only the rows they need from stored builds, the largest table."""

import pyarrow.parquet as pq
import pytest

from scrimlake.loading import loads
from scrimlake.maintenance import keys, repairs
from scrimlake.models.exports import wide_match_export
from scrimlake.models.refresh import daily_refresh
from scrimlake.models.reports import report_export
from scrimlake.operators import joins, ranges
from scrimlake.plans import games
from scrimlake.sources.inputs import Inputs
from scrimlake.sources.schemas import ITEMS
from tests import builders as b
from tests.comparing import rows_of
from tests.plans import capture_exchanges

MATCH_IDS = [f"m{number:02}" for number in range(40)]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write ten builds per match across four files, with one tracked player per match."""
    participant = b.participant("ana", "C0", perks=b.perks([1]))
    data_dir = b.write_tables(
        tmp_path_factory.mktemp("builds"),
        account_lookups=b.lookups(ana="Ana"),
        rune_catalogs=[b.rune_catalog([(1, "Tide")])],
        match_docs=[b.fetch(1, "m00", b.document([participant]))],
        player_info=[b.player(match_id, "ana") for match_id in MATCH_IDS],
    )
    for batch in (MATCH_IDS[start::4] for start in range(4)):
        b.append_file(
            data_dir,
            ITEMS,
            [
                b.build(match_id, f"C{n}", ["Axe"])
                for match_id in batch
                for n in range(10)
            ],
        )
    return data_dir


def max_shuffled_builds(spark, job, *args) -> int:
    """Run the job and return the maximum number of build rows in any single shuffle."""
    shuffles = (ex for ex in capture_exchanges(spark, job, *args) if ex.partitions)
    return max((ex.rows for ex in shuffles if "item1" in ex.columns), default=0)


def test_rune_repair_shuffles_builds_only_above_broadcast_limit(
    spark, data, tmp_path, as_on_a_cluster, monkeypatch
):
    broadcast_dir = str(tmp_path / "few")
    shuffle_dir = str(tmp_path / "many")
    assert (
        max_shuffled_builds(spark, repairs.rune_repair_merge, data, broadcast_dir) == 0
    )

    monkeypatch.setattr(repairs, "MAX_BROADCAST_KEYS", 0)
    changes_df = repairs.rune_repair_merge(spark, data, shuffle_dir)
    assert rows_of(changes_df) == [("m00", "C0", None, None, "Tide", None, 1)]
    assert rows_of(Inputs(spark, shuffle_dir).read(ITEMS)) == rows_of(
        Inputs(spark, broadcast_dir).read(ITEMS)
    )


@pytest.fixture
def large_dump(data, monkeypatch) -> str:
    """Set FILE_BYTES so that the builds exceed it in total but no single file does."""
    max_file_bytes = max(
        file.stat().st_size for file in b.table_path(data, ITEMS).iterdir()
    )
    monkeypatch.setattr(ranges, "FILE_BYTES", max_file_bytes)
    return data


def test_append_missing_rows_shuffles_only_incoming_build(spark, large_dump):
    assert max_shuffled_builds(spark, loads.append_missing_rows, large_dump) <= 1


def test_per_account_load_does_not_shuffle_stored_builds(spark, large_dump):
    assert (
        max_shuffled_builds(spark, loads.incremental_load_per_account, large_dump) == 0
    )


def test_daily_refresh_shuffles_only_incoming_build(spark, large_dump):
    assert max_shuffled_builds(spark, daily_refresh, large_dump) <= 1


def test_incremental_load_shuffles_only_incoming_build(spark, large_dump):
    assert max_shuffled_builds(spark, loads.incremental_load, large_dump) <= 1


def test_reports_above_broadcast_limit_shuffle_only_tracked_player_builds(
    spark, data, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(games, "MAX_BROADCAST_KEYS", len(MATCH_IDS) - 1)
    assert max_shuffled_builds(spark, report_export, data) == len(MATCH_IDS)


def test_prefilter_above_broadcast_limit_keeps_all_matching_rows_and_drops_most_others(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    df = spark.range(20_000).selectExpr("string(id div 2) AS key", "id")
    matching_df = df.filter("id % 20 < 2")
    filtered_rows = rows_of(joins.prefilter_by_keys(df, matching_df.select("key")))
    assert set(rows_of(matching_df)) <= set(filtered_rows)
    assert len(set(filtered_rows)) == len(filtered_rows) < 4000


def test_enforce_keys_shuffles_only_matches_with_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    builds = [b.build(match_id, "C0", ["Axe"]) for match_id in (*MATCH_IDS, None)]
    conflicting_builds = [
        b.build(match_id, "C0", ["Bow"]) for match_id in ("m00", None)
    ]
    data = b.write_tables(tmp_path / "data", items=builds + conflicting_builds)
    broadcast_dir = str(tmp_path / "few")
    shuffle_dir = str(tmp_path / "many")
    assert max_shuffled_builds(spark, keys.enforce_keys, data, broadcast_dir) == 4

    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 0)
    report_df = keys.enforce_keys(spark, data, shuffle_dir).select(
        "match_id", "copies", "variants"
    )
    assert set(rows_of(report_df)) == {("m00", 2, 2), (None, 2, 2)}
    written = rows_of(Inputs(spark, shuffle_dir).read(ITEMS))
    assert written == rows_of(Inputs(spark, broadcast_dir).read(ITEMS)) and len(
        written
    ) == len(builds)


def test_full_refresh_shuffles_only_incoming_build(spark, large_dump):
    assert max_shuffled_builds(spark, loads.full_refresh_rehearsal, large_dump) <= 1


def test_wide_export_compares_only_duplicate_builds_and_limits_statistics_to_match_columns(
    spark, tmp_path
):
    builds = [b.build(match_id, "C0", ["Axe"]) for match_id in MATCH_IDS]
    data = b.write_tables(
        tmp_path / "data",
        matches=[b.match(match_id) for match_id in MATCH_IDS],
        champs=[b.roster(match_id, ["C0"], ["C5"]) for match_id in MATCH_IDS],
        champ_stats=[b.figures(match_id, "C0") for match_id in MATCH_IDS],
        items=[
            *builds,
            builds[0],
            b.build("m00", "C0", ["Bow"]),
            *[b.build("m01", None, [])] * 2,
        ],
    )
    exchanges = capture_exchanges(spark, wide_match_export, data, str(tmp_path))
    assert (
        sum(ex.rows for ex in exchanges if "item1" in ex.columns)
        == len(MATCH_IDS) + 2 + 3
    )

    footers = [
        pq.read_metadata(file) for file in tmp_path.glob("wide_matches/*.parquet")
    ]
    assert sum(footer.num_rows for footer in footers) == len(MATCH_IDS) + 2
    columns = (
        max(footers, key=lambda footer: footer.num_rows)
        .row_group(0)
        .to_dict()["columns"]
    )
    columns_with_stats = {
        column["path_in_schema"] for column in columns if column["is_stats_set"]
    }
    assert {
        "match_id",
        "datetime",
    } <= columns_with_stats and "item1" not in columns_with_stats
