"""Farming performance analyses based on creep score (CS) per minute."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.functions.clock import SECONDS_PER_DAY, epoch_seconds, add_seconds
from scrimlake.functions.rates import per_minute
from scrimlake.operators.joins import join_null_safe
from scrimlake.operators.sequences import (
    number_rows,
    with_rolling_aggregates,
    running_totals,
)
from scrimlake.plans import games
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.storage import materialize

SERIES_KEYS = ("username", "player_champ")
ROLLING_WINDOW_GAMES = 10
ROLLING_WINDOW_DAYS = 30


def cs_per_min_over_time(
    spark: SparkSession, data_dir: DataDir, champion: str | None = None
) -> DataFrame:
    """Return a per-game time series of CS per minute for charting, optionally for one champion.

    `point` is the game's position in its champion's series; games without a timestamp sort last.
    """
    inputs = Inputs(spark, data_dir)
    player_cols = ("player_champ", "opposing_champ", "lane_played", "win")
    players = games.players(inputs, *player_cols)
    if champion is not None:
        players = players.filter(F.col("player_champ") == champion)
    stats = games.read_player_stats(inputs, "kills", "deaths", "cs", "vision_score")
    series = (
        players.transform(
            games.join_on_match, games.matches(inputs, "datetime", "game_duration")
        )
        .transform(games.join_on_pick, stats)
        .select(
            "match_id",
            "username",
            "datetime",
            *player_cols,
            "kills",
            "deaths",
            per_minute("cs").alias("cs_per_min"),
            "vision_score",
        )
    )
    sort_order = [F.asc_nulls_last("datetime"), "match_id", "username"]
    return number_rows(series, ["player_champ"], sort_order, "point")


def cs_rolling_average(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return per-game CS per minute with 10-game and 30-day averages by player and champion.

    A 30-day window on a shared account can be too large for one task. Instead, each game is added
    to a running total at its start time and subtracted just after 30 days have passed. The total
    is a decimal so that expired games cancel out exactly.
    """
    sign = F.when(F.col("leaves"), -1).otherwise(1)
    offset_seconds = F.when(
        F.col("leaves"), ROLLING_WINDOW_DAYS * SECONDS_PER_DAY
    ).otherwise(0)
    cs_games = _get_games_with_cs(Inputs(spark, data_dir))
    events = cs_games.withColumn("leaves", F.explode(F.lit([False, True])))
    events = events.withColumn("moment", add_seconds("datetime", offset_seconds))
    deltas = {
        "entered": (~F.col("leaves")).cast("int"),
        "present": sign,
        "total": (sign * F.col("cs_per_min")).cast("decimal(38,16)"),
    }
    # Games with the same start time share a running count; subtract a row number to break ties.
    tie_window = Window.partitionBy(*SERIES_KEYS, "datetime").orderBy(
        F.desc("match_id")
    )
    numbered = (
        running_totals(events, SERIES_KEYS, ["moment", "leaves"], deltas)
        .filter("NOT leaves")
        .select(
            *cs_games.columns,
            (F.col("total").cast("double") / F.col("present")).alias("avg_30_days"),
            (F.col("entered") - F.row_number().over(tie_window) + 1).alias("position"),
        )
    )
    return with_rolling_aggregates(
        numbered,
        SERIES_KEYS,
        "position",
        ROLLING_WINDOW_GAMES,
        {"avg_10_games": F.avg("cs_per_min")},
    ).select(*cs_games.columns, "avg_10_games", "avg_30_days")


def cs_trend(spark: SparkSession, data_dir: DataDir, min_games: int = 5) -> DataFrame:
    """Compute the linear trend in CS per minute by player and champion, as a slope per 30 days."""
    # Integer microseconds are exact as doubles, so close timestamps remain distinct.
    micros = (epoch_seconds("datetime") * 1_000_000).cast("double")
    slope = F.try_divide(F.covar_pop("cs_per_min", micros), F.var_pop(micros))
    return (
        _get_games_with_cs(Inputs(spark, data_dir))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("games"),
            F.avg("cs_per_min").alias("mean_cs_per_min"),
            (slope * (30 * SECONDS_PER_DAY * 1e6)).alias("slope_per_30_days"),
            F.min("datetime").alias("first_played"),
            F.max("datetime").alias("last_played"),
        )
        .filter(
            (F.col("games") >= min_games)
            & (F.col("first_played") < F.col("last_played"))
        )
    )


def cs_percentiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each tracked game's CS rate percentile among all games on that champion and mode.

    Percentiles are exact and are derived from cumulative counts over a histogram of the distinct
    rates.
    """
    inputs = Inputs(spark, data_dir)
    peer_keys = ["player_champ", "game_mode"]
    full_matches = games.matches(
        inputs, "game_mode", "game_duration", where=games.is_full_length()
    )
    # Use CS per second: one division maps equal fractions to the same double; per minute needs two.
    performances = materialize(
        games.read_champion_stats(inputs, "cs")
        .withColumnRenamed("champ_name", "player_champ")
        .filter(F.col("cs").isNotNull())
        .transform(games.join_on_match, full_matches)
    ).withColumn("rate", F.col("cs") / F.col("game_duration"))
    histogram = performances.groupBy(*peer_keys, "rate").count()
    cumulative_counts = join_null_safe(
        running_totals(histogram, peer_keys, ["rate"], {"at_most": F.col("count")}),
        performances.groupBy(peer_keys).agg(F.count("*").alias("peers")),
        peer_keys,
    )
    tracked_games = games.join_on_pick(
        games.players(inputs, "player_champ"), performances
    )
    return join_null_safe(
        tracked_games, cumulative_counts, [*peer_keys, "rate"]
    ).select(
        "match_id",
        "username",
        *peer_keys,
        per_minute("cs").alias("cs_per_min"),
        "peers",
        (100 * F.col("at_most") / F.col("peers")).alias("percentile"),
    )


def _get_games_with_cs(inputs: Inputs) -> DataFrame:
    """Return the players' full-length games that have a timestamp and a creep score."""
    return (
        games.normalized_players(inputs, "player_champ")
        .transform(games.join_on_match, games.dated_full_length_matches(inputs))
        .transform(games.join_on_pick, games.read_player_stats(inputs, "cs").dropna())
        .withColumn("cs_per_min", per_minute("cs"))
        .select("username", "match_id", "player_champ", "datetime", "cs_per_min")
    )
