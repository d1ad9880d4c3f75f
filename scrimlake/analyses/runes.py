"""Rune pick rates and win rates by champion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.names import is_non_empty
from scrimlake.functions.rates import (
    games_and_wins,
    sum_over_partition,
    weighted_games_and_wins,
    win_rate,
)
from scrimlake.functions.rosters import extract_style_perks
from scrimlake.operators.ranking import top_per_group
from scrimlake.plans import games
from scrimlake.plans.builds import weighted_picks, with_builds
from scrimlake.sources.catalogs import rune_lookup, rune_name
from scrimlake.sources.documents import read_match_documents
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import RUNES

_STYLES = ("primary", "secondary")


def rune_win_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute pick share and win rate for each champion's primary/secondary rune pairs.

    A game with conflicting duplicate records is counted once per distinct rune pair.
    """
    inputs = Inputs(spark, data_dir)
    picks = weighted_picks(games.players(inputs, "player_champ", "win"))
    pick_share = F.col("games") / sum_over_partition("games", "player_champ")
    return (
        with_builds(picks, inputs)
        .select(*picks.columns, *RUNES)
        .filter("primary_rune IS NOT NULL AND secondary_rune IS NOT NULL")
        .distinct()
        .groupBy("player_champ", *RUNES)
        .agg(*weighted_games_and_wins())
        .select(
            "player_champ", *RUNES, "games", win_rate(), pick_share.alias("pick_share")
        )
    )


def top_rune_pages(spark: SparkSession, data_dir: DataDir, count: int = 3) -> DataFrame:
    """Return each champion's most played rune pages, as ids (e.g. '6302,6306/6255') and names.

    The warehouse stores only the first rune of each style, so full pages are read from the match
    documents, for all participants.
    """
    inputs = Inputs(spark, data_dir)
    player = F.col("player")
    pages = (
        read_match_documents(inputs, ["win", "perks"])
        .select(F.explode("participants").alias("player"))
        .select(
            player["championName"].alias("champ_name"),
            player["win"].alias("win"),
            F.array_compact(extract_style_perks(player, 0)).alias("primary"),
            F.array_compact(extract_style_perks(player, 1)).alias("secondary"),
        )
        .filter(games.is_decided() & is_non_empty("champ_name"))
        .filter("size(primary) > 0 AND size(secondary) > 0")
        .groupBy("champ_name", *_STYLES)
        .agg(*games_and_wins())
        .withColumn(
            "page",
            _format_rune_page(
                *(F.col(style).cast("array<string>") for style in _STYLES)
            ),
        )
    )
    rune_name_cols = (
        F.transform(style, lambda perk: rune_name("names", perk)) for style in _STYLES
    )
    return (
        top_per_group(pages, ["champ_name"], [F.desc("games"), "page"], count)
        .withColumn("names", rune_lookup(inputs))
        .withColumn("rune_names", _format_rune_page(*rune_name_cols))
        .select("champ_name", "place", "page", "rune_names", "games", win_rate())
    )


def _format_rune_page(*styles: Column) -> Column:
    return F.concat_ws("/", *(F.array_join(style, ",") for style in styles))
