"""Transform parsed match documents into rows for the five warehouse tables.

Apart from finding the tracked participants, each step operates on a single document row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.functions import rosters
from scrimlake.functions.names import is_non_empty
from scrimlake.operators.joins import join_skewed, never_broadcast, prefilter_by_keys
from scrimlake.operators.ranking import first_per_key
from scrimlake.sources import catalogs
from scrimlake.sources.documents import ITEM_FIELDS
from scrimlake.sources.inputs import Inputs
from scrimlake.sources.schemas import (
    CHAMP_STATS,
    CHAMPS,
    ENEMY_SLOTS,
    FRIEND_SLOTS,
    ITEM_SLOTS,
    ITEMS,
    MATCHES,
    PLAYER_INFO,
    PURCHASE_TIMES,
    RUNES,
)

# Participant fields read by `with_tracked_participants`, and the extra fields each table needs.
TRACKING_FIELDS = ("puuid", "teamId")
TABLE_FIELDS = {
    MATCHES: (),
    PLAYER_INFO: ("win",),
    CHAMPS: (),
    ITEMS: (*ITEM_FIELDS, "perks"),
    CHAMP_STATS: rosters.STAT_FIELDS,
}

_FETCH_KEY = ["match_id", "landing"]


def with_tracked_participants(
    documents: DataFrame, accounts: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Add `tracked` participants and `friend_team`, the first tracked participant's team.

    `key` identifies a document. `tracked` lists `seat` (zero-based), `puuid` and `username` in seat
    order. Documents with no tracked participants are dropped unless `how` is 'left'.
    """
    tracked = _find_tracked_participants(documents, accounts, [key])
    return _with_friend_team(documents.join(tracked, key, how))


def select_tracked_matches(
    valid_fetches: DataFrame, accounts: DataFrame, where: Column
) -> DataFrame:
    """Select matches whose earliest valid fetch satisfies `where` and has a tracked participant.

    Each row holds `match_id`, `datetime`, `tracked` (see `with_tracked_participants`) and the
    columns `with_documents` needs, so callers can filter matches without shuffling documents.
    """
    fetches = _with_landing_order(valid_fetches).filter(F.col("match_id").isNotNull())
    earliest_fetches = (
        _keep_earliest_fetch(fetches).filter(where).select(*_FETCH_KEY, "datetime")
    )
    tracked = _find_tracked_participants(fetches.filter(where), accounts, _FETCH_KEY)
    return earliest_fetches.join(never_broadcast(tracked), _FETCH_KEY)


def with_documents(matches: DataFrame, valid_fetches: DataFrame) -> DataFrame:
    """Add document columns and `friend_team` to materialized `select_tracked_matches` rows.

    Matching documents are pruned and shuffled once. Nearly all others are filtered out in the scan.
    """
    candidates = prefilter_by_keys(
        _with_landing_order(valid_fetches), matches.select(_FETCH_KEY)
    )
    documents = _keep_earliest_fetch(_prune_participants(candidates)).select(
        "match_id", "patch_id", "game_duration", "game_mode", "participants"
    )
    return _with_friend_team(
        documents.join(never_broadcast(matches.drop("landing")), "match_id")
    )


def match_rows(matches: DataFrame) -> DataFrame:
    """Build `matches` rows. `region` is null because documents do not include it."""
    return matches.withColumn("region", F.lit(None).cast("string")).select(
        *MATCHES.columns
    )


def player_rows(matches: DataFrame) -> DataFrame:
    """Build `player_info` rows, one per match and tracked username."""
    player = F.col("player")
    return (
        matches.withColumn(
            "account", F.explode(rosters.deduplicate_by_field("tracked", "username"))
        )
        .withColumn("player", F.get("participants", "account.seat"))
        .select(
            "match_id",
            "account.username",
            player["teamId"].cast("string").alias("team_id"),
            player["championName"].alias("player_champ"),
            rosters.find_lane_opponent(player).alias("opposing_champ"),
            player["win"].alias("win"),
            player["lane"].alias("lane_played"),
        )
    )


def roster_rows(matches: DataFrame) -> DataFrame:
    """Build `champs` rows with both teams of each match, each null-padded to five slots."""
    friends, enemies = rosters.split_champions_by_team(F.col("friend_team"))
    return (
        _filter_valid_rosters(matches)
        .select("match_id", friends.alias("friends"), enemies.alias("enemies"))
        .select(
            "match_id",
            *(
                F.get("friends", index).alias(slot)
                for index, slot in enumerate(FRIEND_SLOTS)
            ),
            *(
                F.get("enemies", index).alias(slot)
                for index, slot in enumerate(ENEMY_SLOTS)
            ),
        )
    )


def item_rows(
    matches: DataFrame, inputs: Inputs, first_runes_for_all: bool = False
) -> DataFrame:
    """Build `items` rows with each champion's rune and item names.

    Purchase times are null because documents do not include them. `first_runes_for_all` reproduces
    legacy loads by assigning the first participant's runes to every participant.
    """
    player = F.col("player")
    rune_source = F.get("participants", 0) if first_runes_for_all else player
    return (
        champions(_filter_valid_rosters(matches))
        .filter(is_non_empty("champ_name"))
        .withColumn("item_names", catalogs.item_lookup(inputs))
        .withColumn("rune_names", catalogs.rune_lookup(inputs))
        .select(
            "match_id",
            "champ_name",
            *first_rune_names(rune_source, "rune_names"),
            *(
                catalogs.item_name("item_names", player[field]).alias(slot)
                for field, slot in zip(ITEM_FIELDS, ITEM_SLOTS)
            ),
            *(F.lit(None).cast("double").alias(column) for column in PURCHASE_TIMES),
        )
    )


def stat_rows(matches: DataFrame) -> DataFrame:
    """Build `champ_stats` rows."""
    return extract_champion_stats(_filter_valid_rosters(matches))


def champions(documents: DataFrame) -> DataFrame:
    """Explode to one row per match and `champ_name`, keeping its first participant as `player`."""
    players = rosters.deduplicate_by_field("participants", "championName")
    return documents.withColumn("player", F.explode(players)).withColumn(
        "champ_name", F.col("player.championName")
    )


def extract_champion_stats(documents: DataFrame) -> DataFrame:
    """Extract the six stats per match and champion, skipping champions without a name."""
    return (
        champions(documents)
        .filter(is_non_empty("champ_name"))
        .select("match_id", "champ_name", *rosters.extract_stats(F.col("player")))
    )


def first_rune_names(player: Column, lookup: str) -> list[Column]:
    """Look up the name of the first rune in a participant's primary and secondary styles."""
    return [
        catalogs.rune_name(
            lookup, F.get(rosters.extract_style_perks(player, style), 0)
        ).alias(column)
        for style, column in enumerate(RUNES)
    ]


def _with_landing_order(valid_fetches: DataFrame) -> DataFrame:
    """Add the `landing` sort key: `fetch_id`, with a hash of datetime and roster as tiebreaker."""
    digest = F.xxhash64("datetime", F.col("participants.puuid").cast("string"))
    return valid_fetches.withColumn(
        "landing", F.struct("fetch_id", digest.alias("digest"))
    )


def _prune_participants(documents: DataFrame) -> DataFrame:
    """Prune participant structs to what the tables need once tracked participants are identified.

    From then on a `puuid` is only compared within its roster, so it is replaced with the position
    of its first occurrence. Rune pages keep only the runes that `first_rune_names` reads.
    """
    fields = documents.schema["participants"].dataType.elementType.names

    def keep_first_rune(style: Column) -> Column:
        return style.withField("selections", F.slice(style["selections"], 1, 1))

    def prune_player(player: Column) -> Column:
        pruned = player.withField(
            "puuid", F.array_position("participants.puuid", player["puuid"])
        )
        if "perks" not in fields:
            return pruned
        styles = F.slice(player["perks"]["styles"], 1, len(RUNES))
        return pruned.withField("perks.styles", F.transform(styles, keep_first_rune))

    return documents.withColumn(
        "participants", F.transform("participants", prune_player)
    )


def _keep_earliest_fetch(fetches: DataFrame) -> DataFrame:
    return first_per_key(fetches, ["match_id"], ["landing"])


def _find_tracked_participants(
    documents: DataFrame, accounts: DataFrame, key: list[str]
) -> DataFrame:
    participants = documents.select(
        *key, F.posexplode("participants.puuid").alias("seat", "puuid")
    )
    return (
        join_skewed(
            prefilter_by_keys(participants, accounts.select("puuid")),
            accounts,
            ["puuid"],
        )
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_set(F.struct("seat", "puuid", "username"))).alias(
                "tracked"
            ),
            F.min("seat").alias("friend_seat"),
        )
    )


def _with_friend_team(documents: DataFrame) -> DataFrame:
    first_tracked = F.get("participants", "friend_seat")
    return documents.withColumn("friend_team", first_tracked["teamId"]).drop(
        "friend_seat"
    )


def _filter_valid_rosters(matches: DataFrame) -> DataFrame:
    return matches.filter(rosters.fits_roster(F.col("friend_team")))
