"""Career stats and play patterns of tracked players, grouped by normalized username."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.clock import add_seconds, week_start
from scrimlake.functions.rates import games_and_wins, win_rate
from scrimlake.operators.ranking import top_per_group
from scrimlake.operators.sequences import running_totals, with_preceding_max
from scrimlake.operators.sessions import (
    MAX_BREAK_SECONDS,
    to_game_intervals,
    merge_intervals,
)
from scrimlake.plans import games
from scrimlake.sources.inputs import DataDir, Inputs


def player_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize each player's full-length games: win rate, KDA, CS per minute and main champion."""
    inputs = Inputs(spark, data_dir)
    metrics = ("kills", "deaths", "assists", "cs")
    full_matches = games.matches(
        inputs, "datetime", "game_duration", where=games.is_full_length()
    )
    per_champion = (
        games.normalized_players(inputs, "player_champ", "win")
        .transform(games.join_on_match, full_matches)
        .transform(games.join_on_pick, games.read_player_stats(inputs, *metrics))
        .groupBy("username", "player_champ")
        .agg(
            *games_and_wins(),
            F.count("win").alias("decided"),
            *(
                F.sum(F.zeroifnull(name)).alias(name)
                for name in (*metrics, "game_duration")
            ),
            F.max("datetime").alias("last_played"),
        )
    )
    return per_champion.groupBy("username").agg(
        F.sum("games").alias("games"),
        F.try_divide(F.sum("wins"), F.sum("decided")).alias("win_rate"),
        (
            (F.sum("kills") + F.sum("assists")) / F.greatest(F.sum("deaths"), F.lit(1))
        ).alias("kda"),
        (F.sum("cs") / (F.sum("game_duration") / 60)).alias("cs_per_min"),
        F.count("*").alias("champs_played"),
        F.min_by("player_champ", F.struct(-F.col("games"), "player_champ")).alias(
            "main_champ"
        ),
        F.max("last_played").alias("last_played"),
    )


def win_streaks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each player's longest ranked streaks and current streak (negative for losses).

    Uses gaps and islands over running win and loss totals: all games in a streak are preceded by
    the same number of opposite results.
    """
    won = F.col("win")
    increments = {"wins": won.cast("int"), "losses": (~won).cast("int")}
    results = _get_ranked_results(Inputs(spark, data_dir))
    streaks = (
        running_totals(results, ["username"], ["datetime", "match_id"], increments)
        .groupBy(
            "username", "win", F.when(won, F.col("losses")).otherwise(F.col("wins"))
        )
        .agg(
            F.count("*").alias("length"),
            F.max(F.col("wins") + F.col("losses")).alias("ends_at"),
        )
        .withColumn(
            "signed_length", F.when(won, F.col("length")).otherwise(-F.col("length"))
        )
    )

    def max_streak_length(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("length")).otherwise(0))

    return streaks.groupBy("username").agg(
        F.sum("length").alias("games"),
        max_streak_length(won).alias("longest_wins"),
        max_streak_length(~won).alias("longest_losses"),
        F.max_by("signed_length", "ends_at").alias("current_streak"),
    )


def play_sessions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sessionize each player's games on gaps over 30 minutes, returning time spans and results."""
    inputs = Inputs(spark, data_dir)
    matches = games.matches(inputs, "datetime", "game_duration", where=games.is_dated())
    player_games = games.join_on_match(games.normalized_players(inputs, "win"), matches)
    return merge_intervals(to_game_intervals(player_games, "username"), "username")


def tilt_win_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each player's ranked win rate by the outcome of their previous game.

    The previous game is the earlier game, in any mode, with the latest end time. `situation` is
    'rested' if there is none or it ended over 30 minutes before; 'unclear' if it has no result or
    was still in progress (e.g. on a shared account); and otherwise 'after_win' or 'after_loss'.
    """
    inputs = Inputs(spark, data_dir)
    matches = games.matches(
        inputs, "datetime", "game_duration", "game_mode", where=games.is_dated()
    )
    player_games = games.join_on_match(games.normalized_players(inputs, "win"), matches)
    end = add_seconds("datetime", F.greatest("game_duration", F.lit(0)))
    outcome = F.struct(end.alias("end"), "datetime", "match_id", "win")
    start = F.col("datetime")
    won_previous = F.col("last.win")
    is_rested = F.isnull("last.end") | (
        start > add_seconds("last.end", MAX_BREAK_SECONDS)
    )
    situation = (
        F.when(is_rested, "rested")
        .when((start < F.col("last.end")) | won_previous.isNull(), "unclear")
        .when(won_previous, "after_win")
        .otherwise("after_loss")
    )
    return (
        with_preceding_max(
            player_games, ["username"], ["datetime", "match_id"], outcome, "last"
        )
        .filter(games.is_ranked() & games.is_decided())
        .groupBy("username", situation.alias("situation"))
        .agg(*games_and_wins())
        .select("*", win_rate())
    )


def weekly_leaderboard(
    spark: SparkSession, data_dir: DataDir, count: int = 10, min_games: int = 3
) -> DataFrame:
    """Return each week's top players by ranked win rate, among those with at least `min_games`."""
    weekly_stats = (
        _get_ranked_results(Inputs(spark, data_dir))
        .groupBy(week_start("datetime").alias("week_start"), "username")
        .agg(*games_and_wins())
        .filter(F.col("games") >= min_games)
        .select("*", win_rate())
    )
    sort_order = [F.desc("win_rate"), F.desc("games"), "username"]
    top_players = top_per_group(weekly_stats, ["week_start"], sort_order, count)
    return top_players.select(
        "week_start", "place", "username", "games", "wins", "win_rate"
    )


def _get_ranked_results(inputs: Inputs) -> DataFrame:
    ranked_matches = games.matches(
        inputs, "datetime", where=games.is_ranked() & games.is_dated()
    )
    results = games.normalized_players(inputs, "win").filter(games.is_decided())
    return games.join_on_match(results, ranked_matches)
