"""A small random dataset made up mostly of edge cases.

Values are drawn from short lists, so ties, duplicates, nulls and boundary values are frequent.
Timestamps span a daylight saving time transition. All data is synthetic, including the
deliberately malformed response bodies.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from scrimlake.sources.schemas import STAT_COLUMNS, RUNES
from tests import builders as b

CHAMPIONS = [
    "Ash",
    "Ash",
    "Ash",
    "ash",
    "Bo",
    "Bo",
    "Éla",
    "ｚed",
    "𐌰x",
    "Unknown",
    "",
    None,
]
ITEM_NAMES = [
    "Axe",
    "axe",
    "Bow",
    "Cap",
    "Dirk",
    "Elm",
    "Fan",
    "ｚip",
    "𐌰rm",
    "",
    "Unknown",
    None,
]
USERNAMES = [
    "kiosk",
    "kiosk",
    "Kiosk",
    " kiosk ",
    "ana",
    "ANA",
    "Жук",
    "жук",
    "bo b",
    "",
    "\tbo",
]
PUUIDS = [
    "p0",
    "p0",
    "p1",
    "p2",
    "p3",
    "P3",
    "p4",
    "",
    None,
    *(f"s{n}" for n in range(40)),
]
LANES = ["TOP", "TOP", "JUNGLE", "MIDDLE", "BOTTOM", "NONE", None]
VERSIONS = [
    "14.9.1",
    "14.10.2.3",
    "14.10",
    "14.09",
    "13.24.1",
    "14",
    "",
    "x.1",
    "14.3x",
    "1.1",
]
DURATIONS_SECONDS = [1800, 1800, 1200, 900, 899, 2400, 5000, 601, 600, 0, -5]
RESULTS = [True, True, True, False, False, False, None]
FIRST_START = datetime(2024, 3, 10, 1, 30)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    match_ids = [
        f"{rng.choice(['NW1_', 'kx_', 'ｚ_', '𐌰_', '_', 'TOOLONG_', ''])}{n}"
        for n in range(260)
    ]
    return b.write_tables(
        data_dir,
        **_random_warehouse_rows(rng, match_ids[:200]),
        match_docs=[
            _random_fetch(rng, n, rng.choice([*match_ids[170:250], "L" * 21]))
            for n in range(260)
        ],
        history_polls=_random_polls(rng, match_ids[150:]),
        account_lookups=_random_lookups(rng),
        item_catalogs=[
            b.item_catalog(
                2, "14.10.1", {1: "Axe", 2: "Bow", 3: None, 4: "", 5: "Bow", "x": "No"}
            ),
            b.item_catalog(
                3, "14.9.2", {1: "Old Axe", 3: None, "02": "Hidden", 2: "Bow", 6: "Go"}
            ),
            {
                "list_position": 5,
                "version": "14.9.1",
                "body": '{"data": {"1": {"name": "Cut',
            },
            b.item_catalog(8, "13.24.1", {1: "Oldest Axe", 0: "Nothing"}),
            b.item_catalog(9, "legacy_3.7", {1: None}),
        ],
        rune_catalogs=[
            b.rune_catalog(
                [(1, "Old"), (2, "Gale"), (None, "No id")], [(1, "Tide"), (3, None)]
            ),
            b.rune_catalog([(4, "Too new")], version="14.7.1"),
        ],
    )


def _random_start(rng: random.Random) -> datetime:
    days = rng.choice([0, 0, 1, 30, 30, 31, 52, 60])
    half_hours = rng.randrange(14)
    jitter_ms = rng.choice([0, 0, 1])
    return FIRST_START + timedelta(
        days, minutes=30 * half_hours, milliseconds=jitter_ms
    )


def _random_warehouse_rows(
    rng: random.Random, match_ids: list[str]
) -> dict[str, list[dict]]:
    tables = {
        name: []
        for name in ("matches", "player_info", "champs", "items", "champ_stats")
    }

    def append_random_copies(table: str, row: dict) -> None:
        tables[table] += [row] * rng.choice([1, 1, 1, 1, 1, 1, 1, 2, 3, 0])

    for match_index, match_id in enumerate(match_ids):
        start = rng.choice([None, *[_random_start(rng)] * 15])
        duration = rng.choice([None, *DURATIONS_SECONDS])
        mode = rng.choice([*["Ranked"] * 6, "ranked", "Norms", None])
        patch = rng.choice([None, "14.9", *VERSIONS])
        region = rng.choice([None, None, "EZ", ""])
        append_random_copies(
            "matches",
            b.match(match_id, start, duration, mode, patch_id=patch, region=region),
        )

        champs = rng.choices(CHAMPIONS, k=10)
        append_random_copies("champs", b.roster(match_id, champs[:2], champs[5:]))
        if rng.random() < 0.2:
            append_random_copies("champs", b.roster(match_id, champs[5:8], champs[:5]))

        # Skew a few matches by giving them far more players than fit on a team.
        extra_usernames = [
            f"fan{n}" for n in range(45) if match_index < 3 and rng.random() < 0.7
        ]
        for username in dict.fromkeys(rng.choices(USERNAMES, k=3)):
            row = b.player(match_id, username, rng.choice(champs), rng.choice(RESULTS))
            row |= {
                "opposing_champ": rng.choice(champs),
                "lane_played": rng.choice(LANES),
            }
            append_random_copies(
                "player_info",
                row | {"team_id": rng.choice(["100", "100", "200", None])},
            )
        for username in extra_usernames:
            append_random_copies(
                "player_info", b.player(match_id, username, rng.choice(champs))
            )

        for champ in dict.fromkeys(name for name in champs if name is not None):
            stats = {
                name: rng.choice([0, 3, 60, 90, 120, 180] * 3 + [None])
                for name in STAT_COLUMNS
            }
            append_random_copies("champ_stats", b.figures(match_id, champ, **stats))
            for _ in range(rng.choice([1, 1, 1, 1, 2])):
                runes = {
                    name: rng.choice(["Tide"] * 9 + ["Unknown (9)", None])
                    for name in RUNES
                }
                full_build = rng.sample(ITEM_NAMES[:7], 6)
                mixed_build = rng.choices(ITEM_NAMES, k=6)
                items = rng.choice([full_build, mixed_build, []])
                append_random_copies(
                    "items", b.build(match_id, champ, items, item7="T" * 41, **runes)
                )
    return tables


def _random_participant(rng: random.Random, team_id: int | None) -> dict:
    numeric_fields = (
        *(f"item{slot}" for slot in range(8)),
        *("goldEarned", "kills", "deaths", "assists", "visionScore"),
        *("totalMinionsKilled", "neutralMinionsKilled", "totalDamageDealtToChampions"),
    )
    style_count = rng.choice([1, 2, 2])
    styles = (
        rng.choices([1, 2, 3, 4, None], k=rng.randrange(3)) for _ in range(style_count)
    )
    all_fields = {
        **b.participant(
            rng.choice(PUUIDS), rng.choice(CHAMPIONS), team_id, rng.choice(LANES)
        ),
        **{name: rng.choice([None, *range(8)]) for name in numeric_fields},
        "win": rng.choice(RESULTS),
        "perks": b.perks(*styles),
    }
    return {name: value for name, value in all_fields.items() if rng.random() > 0.03}


def _random_fetch(rng: random.Random, fetch_id: int, match_id: str) -> dict:
    team_ids = rng.choice(
        [[100, 200] * 5] * 5 + [[100] * 6, [None, 100, 100], [1, 2, 3] * 3, []]
    )
    participants = [_random_participant(rng, team_id) for team_id in team_ids]
    fields = {
        "gameDuration": rng.choice(DURATIONS_SECONDS),
        "gameVersion": rng.choice(VERSIONS),
        "gameMode": rng.choice(["CLASSIC"] * 7 + ["classic", "", None]),
        "queueId": rng.choice([420, 420, 440, 400, None]),
    }
    body = b.document(
        participants, _random_start(rng) + timedelta(rng.choice([0, 30])), **fields
    )
    malformed_bodies = [
        None,
        "",
        "<html>",
        "[]",
        body[:-9],
        body + "}",
        b.document(None),
        b.document(participants, gameCreation="noon"),
        b.document(participants, gameMode="M" * 21),
        b.document([b.participant("p0", "É" * 21)]),
    ]
    return b.fetch(
        fetch_id,
        match_id,
        rng.choice(malformed_bodies) if rng.random() < 0.2 else body,
        puuid=rng.choice(["p0", "p0", "p1", "s0"]),
        status=rng.choice([200] * 17 + [429, 500, None]),
        fetched_at=_random_start(rng) + timedelta(1),
    )


def _random_polls(rng: random.Random, match_ids: list[str]) -> list[dict]:
    polls = [
        {
            "poll_id": poll_id,
            "puuid": rng.choice(["p0", "p0", "p0", "p1", "p2"]),
            "polled_at": _random_start(rng),
            "requested": rng.choice([0, 2, 3]),
            "status": rng.choice([200] * 8 + [500, None]),
            "match_ids": rng.choice(
                [
                    None,
                    [],
                    rng.sample(match_ids, 3),
                    *[rng.choices([None, *match_ids[-5:]], k=3)] * 4,
                ]
            ),
        }
        for poll_id in range(150)
    ]
    return polls + rng.choices(polls, k=20)


def _random_lookups(rng: random.Random) -> list[dict]:
    return [
        {
            "lookup_id": lookup_id,
            "game_name": rng.choice([*USERNAMES, "Newcomer"]),
            "tag_line": rng.choice(["NW1", " nw1", ""]),
            "puuid": rng.choice([None, *PUUIDS[:9]]),
            "looked_up_at": FIRST_START,
        }
        for lookup_id in rng.sample(range(100), 30)
    ]
