"""Champion matchup and synergy analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.names import is_known, is_non_empty
from scrimlake.functions.rates import (
    games_and_wins,
    sum_over_partition,
    weighted_games_and_wins,
    wilson_lower_bound,
    win_rate,
)
from scrimlake.functions.rosters import LANES, find_participant
from scrimlake.operators.joins import join_skewed
from scrimlake.operators.ranking import top_per_group
from scrimlake.plans import games
from scrimlake.plans.builds import weighted_picks
from scrimlake.sources.documents import read_match_documents
from scrimlake.sources.inputs import DataDir, Inputs


def matchup_win_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each lane matchup's ranked win rate and the champion's overall rate in that lane."""
    lane_keys = ("lane_played", "player_champ")
    lane_win_rate = sum_over_partition("wins", *lane_keys) / sum_over_partition(
        "games", *lane_keys
    )
    return (
        games.ranked_games(Inputs(spark, data_dir), *lane_keys, "opposing_champ")
        .filter(is_known("player_champ") & is_known("opposing_champ"))
        .groupBy(*lane_keys, "opposing_champ")
        .agg(*games_and_wins())
        .select("*", win_rate(), lane_win_rate.alias("lane_win_rate"))
    )


def counter_picks(spark: SparkSession, data_dir: DataDir, count: int = 3) -> DataFrame:
    """Return the top `count` counter picks for each champion and lane.

    Uses all participants in ranked match documents, and scores picks by the Wilson lower bound of
    their win rate.
    """
    player = F.col("player")
    opponent = find_participant(
        lambda other: (other["lane"] == player["lane"])
        & (other["teamId"] != player["teamId"])
    )
    pick_stats = (
        read_match_documents(Inputs(spark, data_dir), ["win", "teamId"])
        .filter(games.is_ranked())
        .withColumn("player", F.explode("participants"))
        .select(
            player["lane"].alias("lane"),
            opponent["championName"].alias("opposing_champ"),
            player["championName"].alias("champ_name"),
            player["win"].alias("win"),
        )
        .filter(games.is_decided() & F.col("lane").isin(*LANES))
        .filter(is_non_empty("champ_name") & is_non_empty("opposing_champ"))
        .groupBy("lane", "opposing_champ", "champ_name")
        .agg(*games_and_wins())
        .filter("wins > 0")
        .withColumn("score", wilson_lower_bound())
    )
    opponent_keys = ["lane", "opposing_champ"]
    top_picks = top_per_group(
        pick_stats, opponent_keys, [F.desc("score"), "champ_name"], count
    )
    return top_picks.select(
        *opponent_keys, "place", "champ_name", "games", "wins", "score"
    )


def roster_pair_win_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each champion's ranked win rate with every ally and against every enemy."""
    inputs = Inputs(spark, data_dir)
    picks = weighted_picks(games.ranked_games(inputs, "player_champ"))
    stack_expr = (
        "stack(2, 'ally', array_remove(own_team, player_champ), 'enemy', enemy_team)"
    )
    return (
        games.with_teams(picks, inputs)
        .selectExpr(*picks.columns, f"{stack_expr} AS (relation, team)")
        .select(*picks.columns, "relation", F.explode("team").alias("other_champ"))
        .distinct()
        .groupBy("player_champ", "relation", "other_champ")
        .agg(*weighted_games_and_wins())
        .select("*", win_rate())
    )


def lane_differences(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each champion's end-of-game gold and creep score lead over each lane opponent."""
    inputs = Inputs(spark, data_dir)
    full_matches = games.matches(inputs, "game_duration", where=games.is_full_length())
    player_stats = games.read_player_stats(inputs, "gold_earned", "cs")
    opp_stats = games.read_player_stats(
        inputs, "gold_earned", "cs", role="opposing_champ"
    )
    opp_stats = opp_stats.withColumnsRenamed(
        {"gold_earned": "opposing_gold", "cs": "opposing_cs"}
    )
    gold_lead = F.col("gold_earned") - F.col("opposing_gold")
    cs_lead = F.col("cs") - F.col("opposing_cs")
    return (
        games.players(inputs, "player_champ", "opposing_champ")
        .filter(is_known("player_champ") & is_known("opposing_champ"))
        .filter("player_champ != opposing_champ")
        .transform(games.join_on_match, full_matches)
        .transform(games.join_on_pick, player_stats.dropna())
        .transform(join_skewed, opp_stats.dropna(), ["match_id", "opposing_champ"])
        .groupBy("player_champ", "opposing_champ")
        .agg(
            F.count("*").alias("games"),
            F.avg(gold_lead).alias("gold_lead"),
            (F.sum(cs_lead) / F.sum(F.col("game_duration") / 60)).alias(
                "cs_lead_per_min"
            ),
            F.avg((gold_lead > 0).cast("int")).alias("ahead_share"),
        )
    )
