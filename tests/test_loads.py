"""Tests for warehouse contents after loads, including reruns and recovery from failures."""

from datetime import timedelta
from pathlib import Path

import pytest

from scrimlake.loading import loads, tables
from scrimlake.loading.feed import latest_matches
from scrimlake.loading.loader import Loader
from scrimlake.models.refresh import daily_refresh
from scrimlake.sources.inputs import Inputs
from scrimlake.sources.schemas import (
    CHAMPS,
    ITEMS,
    MATCH_DOCS,
    MATCHES,
    PLAYER_INFO,
    PURCHASE_TIMES,
    WAREHOUSE_TABLES,
)
from scrimlake.sources.warehouse import Warehouse
from tests import builders as b
from tests.comparing import assert_matches_sql, read_warehouse_rows, rows_of
from tests.plans import executed_plans, find_scans
from tests.stopping import InjectedFailure, stop_at


def on_day(day: int):
    return b.START + timedelta(day)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Store Ana's games through day 5 and Bo's through day 1. Ana's day 9 row has no match row."""
    puuids_by_match = {
        "day2": ("bo",),
        "day3": ("ana", "bo"),
        "day5": ("ana", "bo"),
        "also5": ("ana",),
        "day7": ("ana",),
        "day9": ("ana", "bo"),
    }
    return b.write_tables(
        tmp_path_factory.mktemp("loads"),
        account_lookups=b.lookups(ana=" Ana ", bo="Bo"),
        match_docs=[
            b.fetch(0, "cut", "{"),
            *(
                b.fetch(
                    fetch_id,
                    match_id,
                    b.document(b.full_roster(*puuids), on_day(int(match_id[-1]))),
                )
                for fetch_id, (match_id, puuids) in enumerate(
                    puuids_by_match.items(), start=1
                )
            ),
        ],
        matches=[b.match("day1", on_day(1))] * 2 + [b.match("day5", on_day(5))],
        player_info=[
            b.player("day1", "Bo"),
            b.player("day5", "ANA"),
            b.player("day9", "ana"),
        ],
    )


def test_bulk_load_writes_all_tables_with_declared_schemas(
    spark, awkward_dir, tmp_path
):
    loads.bulk_load(spark, awkward_dir, str(tmp_path))
    for table in WAREHOUSE_TABLES:
        written_df = spark.read.parquet(str(tmp_path / table.name)).drop("load_id")
        assert written_df.dtypes == list(table.types.items())
        single_table_job = getattr(tables, f"load_{table.name}")
        assert_matches_sql(
            written_df.drop(*PURCHASE_TIMES), single_table_job, awkward_dir
        )


def test_load_reports_match_and_row_counts(spark, data):
    inputs = Inputs(spark, data)
    report = Loader(inputs, Warehouse(spark)).load(inputs.read(MATCH_DOCS))
    assert "7 matches seen, 6 inserted, 1 skipped; 1 fetches quarantined" in str(report)
    assert report.rows_added["items"] == 60


def test_bulk_load_can_be_limited_to_latest_games_per_account(spark, data):
    loaded_df = loads.bulk_load(spark, data, latest_games=2)
    assert rows_of(loaded_df.select("match_id")) == [("day5",), ("day7",), ("day9",)]


@pytest.mark.parametrize("count", [0, -1, 2.5, "3", True])
def test_game_count_must_be_positive_integer(spark, data, count):
    with pytest.raises(ValueError, match="positive integer"):
        loads.bulk_load(spark, data, latest_games=count)
    with pytest.raises(ValueError, match="positive integer"):
        latest_matches(spark, data, count)


def test_incremental_load_skips_matches_at_or_before_global_watermark(spark, data):
    appended_df = loads.incremental_load(spark, data).select("match_id", "mark")
    assert rows_of(appended_df) == [("day7", on_day(5)), ("day9", on_day(5))]


def test_per_account_watermark_lets_lagging_account_catch_up(spark, data):
    assert rows_of(
        loads.incremental_load_per_account(spark, data).drop("datetime")
    ) == [
        ("day2", "bo", on_day(1), True),
        ("day3", "bo", on_day(1), True),
        ("day5", "bo", on_day(1), True),
        ("day7", "ana", on_day(5), False),
        ("day9", "bo", on_day(1), False),
    ]


@pytest.mark.parametrize(
    ("load", "stopped_table", "survivor"),
    [
        (loads.bulk_load, ITEMS, "day3"),
        (loads.append_missing_rows, CHAMPS, "day2"),
        (loads.incremental_load, MATCHES, "day9"),
        (loads.incremental_load_per_account, PLAYER_INFO, "day9"),
        (daily_refresh, PLAYER_INFO, "day9"),
    ],
)
def test_rerun_recovers_from_partial_table_write(
    spark, data, tmp_path, load, stopped_table, survivor
):
    baseline_dir = str(tmp_path / "smooth")
    interrupted_dir = str(tmp_path / "stopped")
    load(spark, data, baseline_dir)

    def write_one_match_then_fail(append, warehouse, table, rows, load_id):
        if table is stopped_table:
            append(warehouse, table, rows.filter(rows.match_id == survivor), load_id)
            raise InjectedFailure

    with stop_at(Warehouse, "append", write_one_match_then_fail):
        load(spark, data, interrupted_dir)
    load(spark, data, interrupted_dir)
    assert read_warehouse_rows(spark, interrupted_dir) == read_warehouse_rows(
        spark, baseline_dir
    )


@pytest.mark.parametrize(
    "load",
    [
        loads.incremental_load,
        loads.incremental_load_per_account,
        loads.append_missing_rows,
    ],
)
def test_load_is_idempotent_and_does_not_modify_input(spark, data, tmp_path, load):
    input_files = {path: path.read_bytes() for path in Path(data).glob("*/*")}
    assert load(spark, data, str(tmp_path)).count() > 0
    first_run_rows = read_warehouse_rows(spark, str(tmp_path))

    assert load(spark, data, str(tmp_path)).count() == 0
    assert read_warehouse_rows(spark, str(tmp_path)) == first_run_rows
    assert [row[0] for row in first_run_rows["matches"]].count("day1") == 2
    assert {path: path.read_bytes() for path in Path(data).glob("*/*")} == input_files


def test_load_pushes_down_key_ranges_for_new_and_late_matches(spark, tmp_path):
    body = b.document(b.full_roster("ana"))
    data = b.write_tables(
        tmp_path / "data",
        account_lookups=b.lookups(ana="Ana"),
        matches=[b.match(f"NW1_{number}") for number in range(1000, 2000, 2)],
        match_docs=[
            b.fetch(number, f"NW1_{number}", body) for number in (1001, 1998, 2001)
        ],
    )
    with executed_plans(spark) as plans:
        appended_df = loads.append_missing_rows(spark, data, str(tmp_path / "lake"))

    new_matches_df = appended_df.filter("table_name = 'matches'").select("match_id")
    assert rows_of(new_matches_df) == [("NW1_1001",), ("NW1_2001",)]
    late_filter = (
        "And(GreaterThanOrEqual(match_id,NW1_1001),LessThanOrEqual(match_id,NW1_1001))"
    )
    for table in WAREHOUSE_TABLES:
        assert all(
            late_filter in scan for scan in find_scans(plans, f"lake/{table.name}]")
        )


def test_watermark_scan_starts_at_previous_watermark_unless_matches_were_deleted(
    spark, data, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    loads.incremental_load(spark, data, warehouse.root)
    with executed_plans(spark) as plans:
        loads.incremental_load(spark, data, warehouse.root)
    assert "GreaterThanOrEqual(datetime,2024-06-08" in find_scans(plans, "/matches]")[0]

    warehouse.replace(
        MATCHES, Inputs(spark, data).read(MATCHES).filter("match_id = 'day1'")
    )
    watermarks_df = (
        loads.incremental_load(spark, data, warehouse.root).select("mark").distinct()
    )
    assert rows_of(watermarks_df) == [(on_day(1),)]


def test_account_watermarks_reflect_later_loads_and_table_overwrites(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "lake"))

    def load_game_and_get_watermarks(day: int, *puuids: str) -> list[tuple]:
        data = b.write_tables(
            tmp_path / f"day{day}",
            account_lookups=b.lookups(ana="Ana", bo="Bo", cy="Cy", di="Di"),
            match_docs=[
                b.fetch(
                    day, f"day{day}", b.document(b.full_roster(*puuids), on_day(day))
                )
            ],
            matches=[b.match("day1", on_day(1)), b.match("day2", on_day(2))],
            player_info=[b.player("day1", "Ana"), b.player("day4", "bo")],
        )
        appended_df = loads.incremental_load_per_account(spark, data, warehouse.root)
        return rows_of(appended_df.select("username", "mark"))

    assert load_game_and_get_watermarks(3, "di") == [("di", None)]

    # Late-arriving data: the match for Bo's orphaned row, and Cy's row for an existing match.
    late_rows = {
        "matches": [b.match("day4", on_day(4))],
        "player_info": [b.player("day2", "cy")],
    }
    late_inputs = Inputs(spark, b.write_tables(tmp_path / "late", **late_rows))
    for table in (MATCHES, PLAYER_INFO):
        warehouse.append(table, late_inputs.read(table), "late")
    with executed_plans(spark) as plans:
        watermarks = load_game_and_get_watermarks(8, "ana", "bo", "cy", "di")
    assert watermarks == [
        ("ana", on_day(1)),
        ("bo", on_day(4)),
        ("cy", on_day(2)),
        ("di", on_day(3)),
    ]
    for scan in find_scans(plans, "lake/matches]") + find_scans(
        plans, "lake/player_info]"
    ):
        assert "GreaterThanOrEqual(match_id," in scan and "day1" not in scan

    warehouse.replace(MATCHES, late_inputs.read(MATCHES))
    assert load_game_and_get_watermarks(5, "ana", "bo") == [
        ("ana", None),
        ("bo", on_day(4)),
    ]


def test_full_refresh_requires_reset_flag_and_replaces_all_rows(spark, data, tmp_path):
    existing_dir = str(tmp_path / "used")
    fresh_dir = str(tmp_path / "fresh")
    Warehouse(spark, existing_dir).import_stored(Inputs(spark, data))
    for warehouse_dir in (existing_dir, None):
        with pytest.raises(ValueError, match="reset"):
            loads.full_refresh_load(spark, data, warehouse_dir)

    row_counts_df = loads.full_refresh_load(spark, data, existing_dir, reset=True)
    assert ("matches", 3, 6, 6) in rows_of(row_counts_df)
    loads.incremental_load(spark, data, existing_dir)
    loads.bulk_load(spark, data, fresh_dir)
    assert read_warehouse_rows(spark, existing_dir) == read_warehouse_rows(
        spark, fresh_dir
    )


def test_bulk_load_handles_roster_with_duplicate_and_missing_values(spark, tmp_path):
    participants = [
        b.participant(
            "foe", "Twin", 200, None, kills=9, item0=1, perks=b.perks([1], [8])
        ),
        b.participant("ana", "Twin", 100, None, kills=1),
        b.participant("bo", "", 200, "MIDDLE"),
        b.participant(None, None, 100, "MIDDLE"),
        b.participant("cy", "Solo", 100, "TOP", item0=0, item7=1, perks=b.perks([2])),
    ]
    data = b.write_tables(
        tmp_path / "data",
        match_docs=[
            b.fetch(
                1, "m", b.document(participants, gameVersion="14", queueId=None), "bo"
            )
        ],
        account_lookups=b.lookups(ana="Ana", bo="Bo", cy="Cy"),
        item_catalogs=[b.item_catalog(0, "14.1.1", {1: "Axe"})],
        rune_catalogs=[b.rune_catalog([(1, "Tide"), (2, "Gale")])],
    )
    loads.bulk_load(spark, data, str(tmp_path / "warehouse"))
    written = read_warehouse_rows(spark, str(tmp_path / "warehouse"))
    no_item = ("Unknown", None)

    assert written["matches"] == [("m", "14", b.START, 1800.0, "Norms", None)]
    assert written["player_info"] == [
        ("m", "ana", "100", "Twin", "Twin", True, None),
        ("m", "bo", "200", "", None, False, "MIDDLE"),
        ("m", "cy", "100", "Solo", "Unknown", True, "TOP"),
    ]
    assert written["champs"] == [
        ("m", "Twin", None, "Solo", None, None, "Twin", "", *[None] * 3)
    ]
    assert written["items"] == [
        ("m", "Solo", "Gale", None, *no_item * 7, "Axe", None),
        ("m", "Twin", "Tide", "Unknown (8)", "Axe", None, *no_item * 7),
    ]
    assert written["champ_stats"] == [
        ("m", "Solo", *[0] * 6),
        ("m", "Twin", 0, 9, 0, 0, 0, 0),
    ]

    items_df = tables.load_items(spark, data, first_runes_for_all=True)
    assert (
        rows_of(items_df.select("primary_rune", "secondary_rune"))
        == [("Tide", "Unknown (8)")] * 2
    )
