"""Games of tracked players, read from a warehouse that may contain duplicate keys.

Rows are deduplicated before any join using map-side partial aggregation, so a match that was
loaded a million times only costs a scan. Many distinct players under one match id still cause
skew, so jobs join through `join_on_match` and `join_on_pick`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.names import normalize_name, is_non_empty
from scrimlake.operators.joins import (
    MAX_BROADCAST_KEYS,
    PREFILTER_KEYS_PER_WORD,
    join_skewed,
    never_broadcast,
    prefilter_by_keys,
)
from scrimlake.sources.inputs import Inputs
from scrimlake.sources.schemas import (
    CHAMP_STATS,
    CHAMPS,
    ENEMY_SLOTS,
    FRIEND_SLOTS,
    MATCHES,
    PLAYER_INFO,
    Table,
)

# Matches that end within ten minutes were abandoned, so their stats are not meaningful.
SHORT_MATCH_SECONDS = 600

# Identifies a champion in a match: the join key from a player to their build and stats.
PICK_KEY = ["match_id", "player_champ"]


def is_ranked() -> Column:
    return F.col("game_mode") == "Ranked"


def is_full_length() -> Column:
    return F.col("game_duration") > SHORT_MATCH_SECONDS


def is_dated() -> Column:
    return F.col("datetime").isNotNull()


def is_decided() -> Column:
    return F.col("win").isNotNull()


def join_on_match(rows: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join `facts` on `match_id`, splitting skewed matches across tasks."""
    return join_skewed(rows, facts, ["match_id"], how)


def join_on_pick(rows: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join `facts` on match and player champion, splitting skewed picks across tasks."""
    return join_skewed(rows, facts, PICK_KEY, how)


def matches(inputs: Inputs, *columns: str, where: Column | None = None) -> DataFrame:
    """Return deduplicated matches, optionally filtered by `where`."""
    rows = inputs.read(MATCHES)
    if where is not None:
        rows = rows.filter(where)
    return rows.select("match_id", *columns).distinct()


def full_length_ranked_matches(inputs: Inputs) -> DataFrame:
    """Return full-length ranked matches with their `game_duration`."""
    return matches(inputs, "game_duration", where=is_ranked() & is_full_length())


def dated_full_length_matches(inputs: Inputs, *columns: str) -> DataFrame:
    """Return dated, full-length matches of all modes with their `datetime` and `game_duration`."""
    match_filter = is_dated() & is_full_length()
    return matches(inputs, "datetime", "game_duration", *columns, where=match_filter)


def players(inputs: Inputs, *columns: str) -> DataFrame:
    """Return one row per match and raw username."""
    return inputs.read(PLAYER_INFO).select(*PLAYER_INFO.key, *columns).distinct()


def normalized_players(inputs: Inputs, *columns: str) -> DataFrame:
    """Deduplicate by match and normalized username, keeping the row whose raw name sorts first."""
    return (
        inputs.read(PLAYER_INFO)
        .groupBy("match_id", normalize_name("username").alias("username"))
        .agg(F.min_by(F.struct(*columns), "username").alias("row"))
        .select("match_id", "username", "row.*")
    )


def read_champion_stats(inputs: Inputs, *columns: str) -> DataFrame:
    """Return one row of stats per match and `champ_name`, including untracked players."""
    return inputs.read(CHAMP_STATS).select(*CHAMP_STATS.key, *columns).distinct()


def read_player_stats(
    inputs: Inputs, *columns: str, role: str = "player_champ"
) -> DataFrame:
    """Return one row of stats per match and champion, for joining to players on `role`."""
    return (
        read_for_player_join(inputs, CHAMP_STATS, role)
        .select("match_id", role, *columns)
        .distinct()
    )


def read_for_player_join(
    inputs: Inputs, table: Table, role: str = "player_champ"
) -> DataFrame:
    """Read `items` or `champ_stats`, prepared for a join to players on `match_id` and `role`.

    Only about an eighth of these rows belong to a tracked player. If the player table is small
    enough, a broadcast semi join drops the rest at scan time. Otherwise a fixed-size Bloom filter
    drops most of them, provided it is still selective. The caller's join drops whatever remains.
    """
    rows = inputs.read(table).withColumnRenamed("champ_name", role)
    player_count = inputs.row_count(PLAYER_INFO)
    if player_count > PREFILTER_KEYS_PER_WORD * MAX_BROADCAST_KEYS:
        return rows
    player_keys = inputs.read(PLAYER_INFO).select("match_id", role)
    if player_count > MAX_BROADCAST_KEYS:
        return prefilter_by_keys(rows, player_keys)
    return rows.join(F.broadcast(player_keys), player_keys.columns, "left_semi")


def ranked_games(inputs: Inputs, *player_columns: str) -> DataFrame:
    """Return the players' decided games in ranked matches."""
    decided = players(inputs, "win", *player_columns).filter(is_decided())
    return join_on_match(decided, never_broadcast(matches(inputs, where=is_ranked())))


def with_teams(picks: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the sorted champion arrays `own_team` and `enemy_team`, once per matching roster row.

    A roster is stored from the perspective of whoever loaded it, so the player's champion
    determines their side. Rows with that champion on both sides or neither are dropped. Pass
    picks rather than games to bound the join fan-out when a match has several roster rows.
    """

    def build_team(slots: tuple[str, ...]) -> Column:
        return F.sort_array(
            F.array_except(F.array(*slots), F.array(F.lit(""), F.lit(None)))
        )

    rosters = inputs.read(CHAMPS).select(
        "match_id",
        build_team(FRIEND_SLOTS).alias("friends"),
        build_team(ENEMY_SLOTS).alias("enemies"),
    )
    friends = F.col("friends")
    enemies = F.col("enemies")
    is_friend = F.array_contains(friends, F.col("player_champ"))
    is_enemy = F.array_contains(enemies, F.col("player_champ"))
    return (
        picks.filter(is_non_empty("player_champ"))
        .transform(join_on_match, never_broadcast(rosters.distinct()))
        .filter(is_friend != is_enemy)
        .select(
            *picks.columns,
            F.when(is_friend, friends).otherwise(enemies).alias("own_team"),
            F.when(is_friend, enemies).otherwise(friends).alias("enemy_team"),
        )
    )
