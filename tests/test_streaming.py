"""Tests that streaming results match batch results regardless of file order or restarts."""

import random
from datetime import timedelta

import pytest

from scrimlake.loading.loads import bulk_load
from scrimlake.sources import schemas
from scrimlake.sources.schemas import MATCH_DOCS, MATCHES
from scrimlake.sources.warehouse import Warehouse
from scrimlake.streaming.accounts import stream_daily_cs, stream_play_sessions
from scrimlake.streaming.ingest import stream_load
from tests import builders as b
from tests.comparing import read_warehouse_rows, rows_of
from tests.plans import executed_plans, find_scans
from tests.stopping import InjectedFailure, stop_at


def split_randomly(rows: list[dict], num_splits: int) -> list[list[dict]]:
    random.Random(1).shuffle(rows)
    return [rows[i::num_splits] for i in range(num_splits)]


def make_empty_landing_dir(source_dir: str, target_dir) -> str:
    """Create a data directory populated with only the source's account lookups and catalogs."""
    static_tables = (
        schemas.ACCOUNT_LOOKUPS,
        schemas.ITEM_CATALOGS,
        schemas.RUNE_CATALOGS,
    )
    return b.write_tables(
        target_dir,
        **{table.name: b.read_rows(source_dir, table) for table in static_tables},
    )


def fail_after_write(write, *args):
    write(*args)
    raise InjectedFailure


def fail_before_write(write, *args):
    raise InjectedFailure


def stop_before_matches(append, warehouse, table, rows, load_id):
    if table is MATCHES:
        raise InjectedFailure


def game(hour: int) -> dict:
    body = b.document(b.full_roster("ana"), b.START + timedelta(hours=hour))
    return b.fetch(hour, f"m{hour}", body)


def test_stream_load_matches_bulk_load(spark, awkward_dir, tmp_path):
    fetches = b.read_rows(awkward_dir, MATCH_DOCS)
    data_dir = make_empty_landing_dir(awkward_dir, tmp_path / "data")
    stream_dir = str(tmp_path / "streamed")
    bulk_dir = str(tmp_path / "bulk")

    b.append_file(data_dir, MATCH_DOCS, fetches[:100])
    with stop_at(Warehouse, "append", stop_before_matches):
        stream_load(spark, data_dir, stream_dir)
    b.append_file(data_dir, MATCH_DOCS, fetches[100:])
    stream_load(spark, data_dir, stream_dir)

    bulk_load(spark, data_dir, bulk_dir)
    assert read_warehouse_rows(spark, stream_dir) == read_warehouse_rows(
        spark, bulk_dir
    )


def test_late_arriving_game_merges_two_sessions(spark, tmp_path):
    data_dir = b.write_tables(tmp_path / "data", account_lookups=b.lookups(ana="Ana"))
    b.append_file(data_dir, MATCH_DOCS, [game(0), game(2)])
    assert stream_play_sessions(spark, data_dir, str(tmp_path)).count() == 2

    b.append_file(data_dir, MATCH_DOCS, [game(1)])
    assert rows_of(stream_play_sessions(spark, data_dir, str(tmp_path))) == [
        ("ana", b.START, b.START + timedelta(hours=2.5), 3, 3)
    ]


@pytest.mark.parametrize("border", [2, 4])
def test_stream_load_uses_first_valid_fetch_across_batches_and_replays(
    spark, tmp_path, border
):
    tracked_doc = b.document(b.full_roster("ana"))
    untracked_doc = b.document(b.full_roster())
    responses = [
        ("out", untracked_doc),
        ("in", tracked_doc),
        ("out", tracked_doc),
        ("in", untracked_doc),
    ]
    fetches = [
        b.fetch(fetch_id, *response) for fetch_id, response in enumerate(responses)
    ]
    data_dir = b.write_tables(tmp_path / "data", account_lookups=b.lookups(ana="Ana"))

    b.append_file(data_dir, MATCH_DOCS, fetches[:border])
    with stop_at(Warehouse, "append", stop_before_matches):
        stream_load(spark, data_dir, str(tmp_path))
    b.append_file(data_dir, MATCH_DOCS, fetches[border:])
    assert rows_of(stream_load(spark, data_dir, str(tmp_path))) == [
        ("in", b.START, 1, 1, 10, 10)
    ]


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (stream_daily_cs, "daily_cs", "play_date"),
        (stream_play_sessions, "live_sessions", "session_end"),
    ],
)
def test_incremental_batch_reads_and_writes_only_affected_range(
    spark, tmp_path, job, table, column
):
    history = [game(24 * day) for day in range(100)]
    data_dir = b.write_tables(
        tmp_path / "data", match_docs=history, account_lookups=b.lookups(ana="A")
    )
    job(spark, data_dir, str(tmp_path))

    b.append_file(data_dir, MATCH_DOCS, [game(24 * 99 + 1)])
    with executed_plans(spark) as plans:
        assert job(spark, data_dir, str(tmp_path)).count() == 100
    pushed_filter = f"GreaterThanOrEqual({column},2024-09-10"
    assert all(pushed_filter in scan for scan in find_scans(plans, "snapshot-0"))
    changes_df = spark.read.parquet(str(tmp_path / table / "changes-1"))
    assert changes_df.dropna(subset="games").count() == 1
