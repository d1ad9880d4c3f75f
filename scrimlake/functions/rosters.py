"""Column expressions on the `participants` array of a match document.

Each document contains its full roster, so lookups such as the lane opponent run within the row,
without a join or a shuffle. If several participants match, the first in array order is used.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrimlake.functions.names import UNKNOWN

TEAM_SIZE = 5
LANES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM")

# Participant fields that are summed to produce each stat column.
STAT_SOURCE_FIELDS = {
    "gold_earned": ("goldEarned",),
    "kills": ("kills",),
    "deaths": ("deaths",),
    "assists": ("assists",),
    "cs": ("totalMinionsKilled", "neutralMinionsKilled"),
    "vision_score": ("visionScore",),
}
STAT_FIELDS = tuple(field for fields in STAT_SOURCE_FIELDS.values() for field in fields)


def figure(participant: Column, stat: str) -> Column:
    """Extract one stat for a participant, treating missing source fields as 0."""
    first, *rest = (
        F.zeroifnull(participant[f]).cast("long") for f in STAT_SOURCE_FIELDS[stat]
    )
    return sum(rest, first).alias(stat)


def extract_stats(participant: Column) -> list[Column]:
    """Extract all six stats for a participant, aliased to their warehouse column names."""
    return [figure(participant, stat) for stat in STAT_SOURCE_FIELDS]


def deduplicate_by_field(array_col: str, field: str) -> Column:
    """Deduplicate an array of structs, keeping the first element per non-null `field` value."""
    values = F.col(array_col)[field]
    return F.filter(
        array_col, lambda x, index: F.array_position(values, x[field]) == index + 1
    )


def find_participant(predicate: Callable[[Column], Column]) -> Column:
    """Return the first participant matching the predicate, or null if none matches."""
    return F.get(F.filter("participants", predicate), 0)


def find_lane_opponent(player: Column) -> Column:
    """Return the champion of the player's lane opponent, or 'Unknown' if there is none."""
    opponents = F.filter(
        "participants",
        lambda other: ~other["puuid"].eqNullSafe(player["puuid"])
        & other["lane"].eqNullSafe(player["lane"])
        & ~other["teamId"].eqNullSafe(player["teamId"]),
    )
    return F.get(F.array_append(opponents["championName"], UNKNOWN), 0)


def split_champions_by_team(team_id: Column) -> tuple[Column, Column]:
    """Split champions into those on the given team and all others, preserving array order."""
    allies = F.filter("participants", lambda p: p["teamId"].eqNullSafe(team_id))
    enemies = F.filter("participants", lambda p: ~p["teamId"].eqNullSafe(team_id))
    return allies["championName"], enemies["championName"]


def fits_roster(team_id: Column) -> Column:
    """Check that the given team and its opponents each have at most five players."""
    allies, enemies = split_champions_by_team(team_id)
    return (F.size(allies) <= TEAM_SIZE) & (F.size(enemies) <= TEAM_SIZE)


def extract_style_perks(participant: Column, style_index: int) -> Column:
    """Extract the rune ids of a participant's primary (0) or secondary (1) style."""
    return F.get(participant["perks"]["styles"], style_index)["selections"]["perk"]
