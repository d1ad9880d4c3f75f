"""Tests for parsing match documents and catalogues. The malformed payloads are synthetic."""

import json
from datetime import datetime

import pytest

from scrimlake.loading.feed import quarantine_invalid_fetches
from scrimlake.loading.tables import dim_items, dim_runes, parse_participants
from scrimlake.sources.schemas import QUARANTINE
from scrimlake.sources.warehouse import Warehouse
from tests import builders as b
from tests.comparing import rows_of

VALID_DOCUMENT = b.document(b.full_roster("ana"))


def test_invalid_fetches_are_quarantined_with_first_failure_reason_and_body(
    spark, tmp_path
):
    oversized_team = [b.participant("ana", "C0")] * 6
    three_teams = [b.participant("ana", "C0", team) for team in (1, 2, 3) * 3]
    cases = [
        (None, {"body": VALID_DOCUMENT}),
        (None, {"body": f" \n{json.dumps(json.loads(VALID_DOCUMENT), indent=1)}\n"}),
        (None, {"body": b.document([b.participant("ana", "𐌰" * 20, kills="many")])}),
        (None, {"body": VALID_DOCUMENT, "puuid": "stranger1"}),
        ("fetch_failed", {"body": VALID_DOCUMENT, "status": 429}),
        ("fetch_failed", {"body": None, "status": None}),
        ("bad_json", {"body": None}),
        ("bad_json", {"body": ""}),
        ("bad_json", {"body": VALID_DOCUMENT[:-1]}),
        ("bad_json", {"body": VALID_DOCUMENT + "}"}),
        ("bad_json", {"body": VALID_DOCUMENT + " trailing"}),
        ("bad_json", {"body": VALID_DOCUMENT + ',"more":1'}),
        ("bad_json", {"body": f"{VALID_DOCUMENT},{VALID_DOCUMENT}"}),
        ("bad_json", {"body": VALID_DOCUMENT + '],"x":[1'}),
        ("bad_json", {"body": VALID_DOCUMENT + '],"closed":true} junk'}),
        ("bad_json", {"body": VALID_DOCUMENT + "]}} junk"}),
        ("bad_json", {"body": VALID_DOCUMENT + ']},"x":{"y":[1'}),
        ("bad_json", {"body": '1]},"docs":{"y":[' + VALID_DOCUMENT}),
        ("bad_json", {"body": VALID_DOCUMENT.replace('"', "'")}),
        ("bad_json", {"body": VALID_DOCUMENT[:-2] + ",}}"}),
        ("missing_field", {"body": "null"}),
        ("missing_field", {"body": "12"}),
        ("missing_field", {"body": f"[{VALID_DOCUMENT}]"}),
        (
            "missing_field",
            {"body": b.document(b.full_roster("ana"), gameDuration="1800")},
        ),
        ("missing_field", {"body": b.document(None, gameMode="M" * 21)}),
        (
            "too_long",
            {"body": b.document([b.participant("nobody", "C0", lane="L" * 21)])},
        ),
        ("untracked", {"body": b.document([])}),
        ("untracked", {"body": b.document(b.full_roster("ANA", None))}),
        ("untracked", {"body": b.document(b.full_roster()), "puuid": "stranger0"}),
        ("roster_overflow", {"body": b.document(oversized_team)}),
        ("roster_overflow", {"body": b.document(three_teams)}),
    ]
    fetches = [
        b.fetch(fetch_id, "NW1_1", **columns)
        for fetch_id, (_, columns) in enumerate(cases)
    ]
    data = b.write_tables(
        tmp_path / "data", match_docs=fetches, account_lookups=b.lookups(ana="A")
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    for _ in range(2):
        quarantine_invalid_fetches(spark, data, warehouse.root)

    quarantine_df = warehouse.read(QUARANTINE).select("fetch_id", "reason", "body")
    assert sorted(rows_of(quarantine_df)) == [
        (fetch_id, reason, row["body"])
        for fetch_id, (reason, row) in enumerate(cases)
        if reason
    ]


def test_participants_are_parsed_from_first_valid_fetch_in_json_input(spark, tmp_path):
    # This time does not exist in the session's time zone.
    start = datetime(2024, 3, 10, 2, 30, 0, 123000)
    participants = [
        b.participant(
            "ana", "Éla", kills="7", deaths=2, totalMinionsKilled=2**31 - 1, extra=[{}]
        )
        | {"neutralMinionsKilled": 1, "totalDamageDealtToChampions": 900},
        None,
    ]
    fetches = [
        b.fetch(1, "NW1_1", "{"),
        b.fetch(3, "NW1_1", VALID_DOCUMENT),
        b.fetch(2, "NW1_1", b.document(participants, start)),
    ]
    lines = (json.dumps(row, default=datetime.isoformat) for row in fetches)
    (tmp_path / "match_docs.json").write_text("\n".join(lines))

    assert rows_of(parse_participants(spark, str(tmp_path))) == [
        (
            "NW1_1",
            1,
            2,
            start,
            "ana",
            "Éla",
            "TOP",
            100,
            True,
            0,
            0,
            2,
            0,
            2**31,
            0,
            900,
        ),
        ("NW1_1", 2, 2, start, None, None, None, None, None, 0, 0, 0, 0, 0, 0, None),
    ]


def test_out_of_range_start_time_is_parsed_as_null(spark, tmp_path):
    body = b.document([b.participant("ana", "C0")], gameCreation=2**62)
    data = b.write_tables(tmp_path, match_docs=[b.fetch(1, "NW1_1", body)])
    assert rows_of(parse_participants(spark, data).select("datetime")) == [(None,)]


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            '{"data": {"7": {"name": "A"}, "x": {"name": "B"}, "8": 5, "9": {"name": ""},'
            ' "07": {"name": "C"}, "1.5": {}, "9": {}}}',
            [(7, "C", "old"), (8, None, "old"), (9, None, "old")],
        ),
        ('{"data": {"7": {"name": "A"}}', []),
        ('{"items": {}}', []),
    ],
)
def test_dim_items_uses_first_listed_version(spark, tmp_path, body, expected):
    first_listed = {"list_position": 3, "version": "old", "body": body}
    data = b.write_tables(
        tmp_path, item_catalogs=[b.item_catalog(4, "99.1", {1: "Z"}), first_listed]
    )
    assert rows_of(dim_items(spark, data)) == expected


def test_dim_runes_keeps_last_entry_per_rune_even_if_name_is_null(spark, tmp_path):
    catalog = b.rune_catalog([(1, "A"), (2, "B"), (None, "C")], [(1, "D"), (2, None)])
    data = b.write_tables(tmp_path, rune_catalogs=[catalog])
    assert rows_of(dim_runes(spark, data)) == [(1, "D"), (2, None)]
    assert rows_of(dim_runes(spark, data, version="14.6")) == []
