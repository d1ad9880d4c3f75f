"""Tests for published tables, views and exports."""

import csv
from datetime import datetime

import pytest

from scrimlake.loading.loads import incremental_load
from scrimlake.models.exports import match_scoreboard_export, wide_match_export
from scrimlake.models.player_view import player_match_stats
from scrimlake.models.refresh import daily_refresh
from scrimlake.models.reports import report_export
from scrimlake.models.win_rates import (
    champ_win_rates,
    win_rate_merge,
)
from scrimlake.sources.schemas import MATCH_DOCS, MATCHES, PLAYER_INFO, PURCHASE_TIMES
from scrimlake.sources.warehouse import Warehouse
from tests import builders as b
from tests.comparing import assert_matches_sql, rows_of


@pytest.fixture
def one_match(tmp_path) -> str:
    return b.write_tables(
        tmp_path / "one match",
        matches=[b.match("m")],
        player_info=[b.player("m", "ana")],
        champs=[b.roster("m", ["C0"], ["C5"])],
        items=[b.build("m", "C0", ["Axe"]), b.build("m", "C5", ["Bow"])],
        champ_stats=[b.figures("m", "C0", cs=210), b.figures("m", "C5")],
        account_lookups=b.lookups(ana="Ana"),
        match_docs=[
            b.fetch(1, "new", b.document(b.full_roster("ana"), datetime(2024, 7, 1)))
        ],
    )


@pytest.mark.parametrize(
    ("job", "name", "rows", "columns"),
    [
        (champ_win_rates, "champ_winrates", 1, {"win_rate%"}),
        (
            wide_match_export,
            "wide_matches",
            4,
            {"region", "item_champ", *PURCHASE_TIMES},
        ),
        (match_scoreboard_export, "scoreboards", 2, {"side", "seat"}),
    ],
)
def test_each_run_overwrites_output(
    spark, small_dir, one_match, tmp_path, job, name, rows, columns
):
    for data in (small_dir, one_match):
        job(spark, data, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / name))
    assert written_df.count() == rows
    assert columns <= set(written_df.columns)


@pytest.mark.parametrize("database", [None, "default"])
def test_view_reflects_source_table_changes(spark, one_match, database):
    player_match_stats(spark, one_match, database)
    b.append_file(one_match, PLAYER_INFO, [b.player("m", "bo")])
    view_df = spark.table(
        f"{database}.player_match_stats" if database else "player_match_stats"
    )
    assert rows_of(view_df.select("username", "CS/Min")) == [("ana", 7.0), ("bo", 7.0)]


def test_daily_refresh_publishes_from_loaded_tables(spark, one_match, tmp_path):
    assert rows_of(daily_refresh(spark, one_match, str(tmp_path / "out"))) == [
        ("C0", 100.0, 2, 1)
    ]
    assert rows_of(spark.read.parquet(str(tmp_path / "out/champ_winrates"))) == [
        ("C0", 100.0, 2)
    ]
    assert rows_of(spark.table("player_match_stats").select("match_id")) == [
        ("m",),
        ("new",),
    ]


def test_merge_includes_games_added_to_existing_month(spark, one_match, tmp_path):
    win_rate_merge(spark, one_match, str(tmp_path))
    b.append_file(one_match, PLAYER_INFO, [b.player("m", "bo", win=False)])
    merged_df = win_rate_merge(spark, one_match, str(tmp_path))
    assert rows_of(merged_df) == [("14.11", "C0", 2, 1, 50.0, b.START)]


def test_merge_of_recent_months_leaves_earlier_months_unchanged(
    spark, one_match, tmp_path
):
    win_rate_merge(spark, one_match, str(tmp_path))
    july = datetime(2024, 7, 1)
    b.append_file(one_match, MATCHES, [b.match("july", july)])
    b.append_file(
        one_match, PLAYER_INFO, [b.player("july", "bo", win=False), b.player("m", "bo")]
    )
    merged_df = win_rate_merge(spark, one_match, str(tmp_path), since="2024-07")
    assert rows_of(merged_df) == [("14.11", "C0", 2, 1, 50.0, july)]


def test_merge_removes_stale_rows_after_name_or_month_correction(
    spark, one_match, tmp_path
):
    july = datetime(2024, 7, 1)
    win_rate_merge(spark, one_match, str(tmp_path))
    for start in (b.START, july):
        rows = {
            "matches": [b.match("m", start)],
            "player_info": [b.player("m", "ana", "Right")],
        }
        corrected_dir = b.write_tables(tmp_path / f"{start:%b}", **rows)
        merged_df = win_rate_merge(spark, corrected_dir, str(tmp_path))
        assert rows_of(merged_df) == [("14.11", "Right", 1, 1, 100.0, start)]


def test_daily_refresh_view_persists_across_sessions(spark, one_match, tmp_path):
    warehouse_dir = str(tmp_path / "lake")
    daily_refresh(spark, one_match, warehouse_dir)
    newer_doc = b.document(b.full_roster("ana"), datetime(2024, 8, 1))
    b.append_file(one_match, MATCH_DOCS, [b.fetch(2, "newer", newer_doc)])
    incremental_load(spark, one_match, warehouse_dir)

    warehouse = Warehouse(spark.newSession(), warehouse_dir)
    view_df = warehouse.view("player_match_stats").select("match_id", "CS/Min")
    assert rows_of(view_df) == [("m", 7.0), ("new", 0.0), ("newer", 0.0)]
    with pytest.raises(FileNotFoundError, match="No view"):
        warehouse.view("unpublished")


def test_report_export_preserves_special_characters_and_overwrites_output(
    spark, small_dir, tmp_path, as_on_a_cluster
):
    names = sorted(
        ["", " a ", "#b", 'c,"d"', "e\nf", "g\r\nh", "i\rj", "k\\", "É𐌰", "null"]
    )
    data = b.write_tables(
        tmp_path / "data",
        matches=[b.match("m", b.START.replace(microsecond=7))],
        player_info=[
            b.player("m", name, name, opposing_champ=name or None) for name in names
        ],
        items=[b.build("m", name, [name, "Axe"]) for name in names],
        champ_stats=[b.figures("m", name) for name in names],
    )
    report_export(spark, small_dir, str(tmp_path))
    assert_matches_sql(report_export(spark, data, str(tmp_path)), report_export, data)

    records = []
    for path in sorted((tmp_path / "best_build").glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += [
                (row["player_champ"], row["item"]) for row in csv.DictReader(csv_file)
            ]
    assert records == [(name, item) for name in names for item in (name, "Axe")]
