"""Explicit schemas and keys for all input and warehouse tables. Schemas are never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, ordered column types and primary key columns."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())


FRIEND_SLOTS = tuple(f"friend_champ{slot}" for slot in range(1, 6))
ENEMY_SLOTS = tuple(f"enemy_champ{slot}" for slot in range(1, 6))
ITEM_SLOTS = tuple(f"item{slot}" for slot in range(1, 9))
BUILD_SLOTS = ITEM_SLOTS[:6]
PURCHASE_TIMES = tuple(f"purchase_time{slot}" for slot in range(1, 9))
RUNES = ("primary_rune", "secondary_rune")
STAT_COLUMNS = ("gold_earned", "kills", "deaths", "assists", "cs", "vision_score")

# Landing tables: raw responses from the game's API, as saved by the fetcher.

MATCH_DOCS = Table(
    "match_docs",
    {
        "fetch_id": "bigint",
        "match_id": "string",
        "puuid": "string",
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "body": "string",
    },
    key=("fetch_id",),
)
HISTORY_POLLS = Table(
    "history_polls",
    {
        "poll_id": "bigint",
        "puuid": "string",
        "polled_at": "timestamp_ntz",
        "requested": "int",
        "status": "int",
        "match_ids": "array<string>",
    },
    key=("poll_id",),
)
ACCOUNT_LOOKUPS = Table(
    "account_lookups",
    {
        "lookup_id": "bigint",
        "game_name": "string",
        "tag_line": "string",
        "puuid": "string",
        "looked_up_at": "timestamp_ntz",
    },
    key=("lookup_id",),
)
ITEM_CATALOGS = Table(
    "item_catalogs",
    {"list_position": "bigint", "version": "string", "body": "string"},
    key=("list_position",),
)
RUNE_CATALOGS = Table(
    "rune_catalogs", {"version": "string", "body": "string"}, key=("version",)
)

# Club tables: a club's own records of its members' accounts. They are read like landing tables.

CLUB_GAMES = Table(
    "club_games",
    {
        "entry_id": "bigint",
        "username": "string",
        "datetime": "timestamp_ntz",
        "game_duration": "double",
        "game_mode": "string",
        "player_champ": "string",
        "lane_played": "string",
        "win": "boolean",
        **dict.fromkeys(STAT_COLUMNS, "bigint"),
    },
    key=("entry_id",),
)
HOLDER_CHECKS = Table(
    "holder_checks",
    {
        "check_id": "bigint",
        "username": "string",
        "checked_at": "timestamp_ntz",
        "holder_id": "bigint",
    },
    key=("check_id",),
)

# Warehouse tables.

MATCHES = Table(
    "matches",
    {
        "match_id": "string",
        "patch_id": "string",
        "datetime": "timestamp_ntz",
        "game_duration": "double",
        "game_mode": "string",
        "region": "string",
    },
    key=("match_id",),
)
PLAYER_INFO = Table(
    "player_info",
    {
        "match_id": "string",
        "username": "string",
        "team_id": "string",
        "player_champ": "string",
        "opposing_champ": "string",
        "win": "boolean",
        "lane_played": "string",
    },
    key=("match_id", "username"),
)
CHAMPS = Table(
    "champs",
    dict.fromkeys(("match_id", *FRIEND_SLOTS, *ENEMY_SLOTS), "string"),
    key=("match_id",),
)
ITEMS = Table(
    "items",
    {
        **dict.fromkeys(("match_id", "champ_name", *RUNES), "string"),
        **{
            column: dtype
            for item_col, time_col in zip(ITEM_SLOTS, PURCHASE_TIMES)
            for column, dtype in ((item_col, "string"), (time_col, "double"))
        },
    },
    key=("match_id", "champ_name"),
)
CHAMP_STATS = Table(
    "champ_stats",
    {
        "match_id": "string",
        "champ_name": "string",
        **dict.fromkeys(STAT_COLUMNS, "bigint"),
    },
    key=("match_id", "champ_name"),
)
WAREHOUSE_TABLES = (MATCHES, PLAYER_INFO, CHAMPS, ITEMS, CHAMP_STATS)

QUARANTINE = Table(
    "quarantine", {**MATCH_DOCS.types, "reason": "string"}, key=MATCH_DOCS.key
)

# Declared maximum lengths, in characters, of the warehouse's string columns.
NAME_LENGTH = 20
_OTHER_LENGTHS = {"region": 5, "team_id": 15, **dict.fromkeys(ITEM_SLOTS, 40)}


def declared_length(column: str) -> int:
    return _OTHER_LENGTHS.get(column, NAME_LENGTH)
