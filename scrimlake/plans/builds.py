"""Games joined to each player's final item build.

`items` is the largest table, so it is shuffled at most once. It is joined unaggregated to games
that are pre-aggregated into a `weight`. This avoids a many-to-many join between duplicates and
lets a skewed match be split across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.names import UNKNOWN
from scrimlake.operators.joins import join_skewed
from scrimlake.plans.games import PICK_KEY, read_for_player_join, is_decided
from scrimlake.sources.inputs import Inputs
from scrimlake.sources.schemas import BUILD_SLOTS, ITEMS

ITEM_SEPARATOR = " + "


def weighted_picks(games: DataFrame, *columns: str) -> DataFrame:
    """Count decided games as `weight`, grouped by match, champion, result and the given columns."""
    grouped = games.filter(is_decided()).groupBy(*PICK_KEY, "win", *columns)
    return grouped.agg(F.count("*").alias("weight"))


def with_builds(picks: DataFrame, inputs: Inputs) -> DataFrame:
    """Join each pick to every stored build row for the same match and champion."""
    return join_skewed(read_for_player_join(inputs, ITEMS), picks, PICK_KEY)


def unpivot_item_slots(builds: DataFrame, *columns: str) -> DataFrame:
    """Unpivot builds to one row per non-null `item`, with its `slot` from 1 to 6."""
    slots = ", ".join(
        f"{number}, {slot}" for number, slot in enumerate(BUILD_SLOTS, start=1)
    )
    stacked = F.expr(f"stack({len(BUILD_SLOTS)}, {slots}) AS (slot, item)")
    return builds.select(*columns, stacked).filter(F.col("item").isNotNull())


def non_empty_items() -> Column:
    """Return an array of a build row's distinct items, excluding empty slots."""
    return F.array_except(F.array(*BUILD_SLOTS), F.array(F.lit(UNKNOWN), F.lit(None)))


def with_held_items(picks: DataFrame, inputs: Inputs) -> DataFrame:
    """Add `items`, the sorted item set across a pick's build rows. Drop picks with no items."""
    return (
        with_builds(picks, inputs)
        .select(*picks.columns, F.explode(non_empty_items()).alias("item"))
        .groupBy(*picks.columns)
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
