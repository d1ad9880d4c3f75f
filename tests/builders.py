"""Builders for test rows and JSON documents. All names and ids are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scrimlake.sources import schemas
from scrimlake.sources.schemas import BUILD_SLOTS, ENEMY_SLOTS, FRIEND_SLOTS, Table

START = datetime(2024, 6, 3, 12)
LANE_ORDER = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "BOTTOM")

_LANDING_TABLES = (
    schemas.MATCH_DOCS,
    schemas.HISTORY_POLLS,
    schemas.ACCOUNT_LOOKUPS,
    schemas.ITEM_CATALOGS,
    schemas.RUNE_CATALOGS,
    schemas.CLUB_GAMES,
    schemas.HOLDER_CHECKS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty and omitted columns are null."""
    for table in (*_LANDING_TABLES, *schemas.WAREHOUSE_TABLES):
        append_file(data_dir, table, rows_by_table.pop(table.name, []))
    assert not rows_by_table, f"no such tables: {list(rows_by_table)}"
    return str(data_dir)


def append_file(data_dir: Path | str, table: Table, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = table_path(data_dir, table)
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part_number:03}.parquet"
    )


def read_rows(data_dir: Path | str, table: Table) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def table_path(data_dir: Path | str, table: Table) -> Path:
    return (
        Path(data_dir)
        / f"{'' if table in _LANDING_TABLES else 'stored_'}{table.name}.parquet"
    )


def perks(*styles: list) -> dict:
    return {
        "styles": [
            {"selections": [{"perk": perk} for perk in style]} for style in styles
        ]
    }


def participant(puuid, champ, team_id=100, lane="TOP", **fields) -> dict:
    base_fields = {
        "puuid": puuid,
        "championName": champ,
        "teamId": team_id,
        "lane": lane,
    }
    return {**base_fields, "win": team_id == 100, **fields}


def full_roster(*first_puuids: str) -> list[dict]:
    """Build the participants of a 5v5 match on champions C0 to C9. The first five win."""
    puuids = [
        *first_puuids,
        *(f"stranger{slot}" for slot in range(len(first_puuids), 10)),
    ]
    return [
        participant(puuid, f"C{slot}", 100 if slot < 5 else 200, LANE_ORDER[slot % 5])
        for slot, puuid in enumerate(puuids)
    ]


def document(participants: list | None, start: datetime = START, **fields) -> str:
    info = {
        "gameCreation": int(start.replace(tzinfo=UTC).timestamp() * 1000 + 0.5),
        "gameDuration": 1800,
        "gameVersion": "14.11.1.2",
        "gameMode": "CLASSIC",
        "queueId": 420,
        "participants": participants,
    }
    return json.dumps({"info": info | fields})


def fetch(
    fetch_id: int, match_id: str, body: str | None, puuid="ana", **columns
) -> dict:
    row = {"fetch_id": fetch_id, "match_id": match_id, "puuid": puuid, "body": body}
    return {**row, "fetched_at": START, "status": 200, **columns}


def lookups(**names_by_puuid: str) -> list[dict]:
    """Build one account lookup row per puuid, with the given game name."""
    return [
        {
            "lookup_id": n,
            "game_name": name,
            "tag_line": "T",
            "puuid": puuid,
            "looked_up_at": START,
        }
        for n, (puuid, name) in enumerate(names_by_puuid.items())
    ]


def item_catalog(position: int, version: str, names_by_id: dict) -> dict:
    data = {str(item_id): {"name": name} for item_id, name in names_by_id.items()}
    return {
        "list_position": position,
        "version": version,
        "body": json.dumps({"data": data}),
    }


def rune_catalog(*slots: list[tuple], version: str = "14.6.1") -> dict:
    tree = {
        "slots": [
            {"runes": [{"id": i, "name": name} for i, name in slot]} for slot in slots
        ]
    }
    return {
        "version": version,
        "body": json.dumps([{"id": 9000}, tree, {"slots": [{}]}]),
    }


def match(match_id: str, start=START, seconds=1800.0, mode="Ranked", **columns) -> dict:
    row = {
        "match_id": match_id,
        "datetime": start,
        "game_duration": seconds,
        "game_mode": mode,
    }
    return {**row, "patch_id": "14.11", **columns}


def player(match_id: str, username: str, champ="C0", win=True, **columns) -> dict:
    row = {
        "match_id": match_id,
        "username": username,
        "player_champ": champ,
        "win": win,
    }
    return {
        **row,
        "team_id": "100",
        "opposing_champ": "C5",
        "lane_played": "TOP",
        **columns,
    }


def roster(match_id: str, allies: list, enemies: list) -> dict:
    return dict(
        [*zip(FRIEND_SLOTS, allies), *zip(ENEMY_SLOTS, enemies)], match_id=match_id
    )


def build(match_id: str, champ: str, items: list, **columns) -> dict:
    return {
        "match_id": match_id,
        "champ_name": champ,
        **dict(zip(BUILD_SLOTS, items)),
        **columns,
    }


def figures(match_id: str, champ: str, **columns) -> dict:
    default_stats = dict.fromkeys(schemas.STAT_COLUMNS, 1)
    return {"match_id": match_id, "champ_name": champ, **default_stats, **columns}
