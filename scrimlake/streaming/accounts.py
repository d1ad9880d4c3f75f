"""Streaming aggregates for each tracked account.

Each micro-batch reads only the existing rows for the dates and accounts it affects. Merges use
regular aggregations and rankings, so even a hot key, such as an account with a third of a batch,
is distributed across the cluster. A per-key stateful operator could not handle skew this way.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.clock import add_seconds
from scrimlake.functions.names import is_non_empty
from scrimlake.functions.rates import per_minute
from scrimlake.functions.rosters import STAT_SOURCE_FIELDS, figure, deduplicate_by_field
from scrimlake.operators.ranges import build_range_filter
from scrimlake.operators.ranking import top_per_group
from scrimlake.operators.sessions import (
    MAX_BREAK_SECONDS,
    to_game_intervals,
    merge_intervals,
)
from scrimlake.plans.games import is_decided, is_full_length
from scrimlake.sources.accounts import filter_tracked
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import Table
from scrimlake.sources.upsert_table import UpsertTable
from scrimlake.streaming.runner import FILES_PER_BATCH, arriving_matches, keep_current

FORM_GAMES = 10

DAILY_CS = Table(
    "daily_cs",
    {
        "puuid": "string",
        "champ_name": "string",
        "play_date": "date",
        "games": "bigint",
        "cs": "bigint",
        "seconds": "double",
        "cs_per_min": "double",
    },
    key=("play_date", "puuid", "champ_name"),
)
RECENT_FORM = Table(
    "recent_form",
    {
        "puuid": "string",
        "games": "int",
        "wins": "int",
        "form": "string",
        "last_match_id": "string",
        "last_played": "timestamp_ntz",
        "recent": "array<struct<place int, match_id string, datetime timestamp_ntz, win boolean>>",
    },
    key=("puuid",),
)
# The key includes both session bounds, so a micro-batch can filter for sessions near its games.
LIVE_SESSIONS = Table(
    "live_sessions",
    {
        "puuid": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "games": "bigint",
        "wins": "bigint",
    },
    key=("session_start", "session_end", "puuid"),
)


def stream_daily_cs(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain `daily_cs`: creep score (CS) per minute by account, champion and play date."""
    table = UpsertTable(spark, output_dir, DAILY_CS)

    def merge_games(games_df: DataFrame) -> DataFrame:
        new_df = games_df.filter(
            is_full_length() & is_non_empty("player.championName")
        ).select(
            "puuid",
            F.col("player.championName").alias("champ_name"),
            F.col("datetime").cast("date").alias("play_date"),
            F.lit(1).alias("games"),
            figure(F.col("player"), "cs"),
            F.col("game_duration").alias("seconds"),
        )
        existing_df = table.read(
            build_range_filter(new_df, "play_date"), new_df.select(*DAILY_CS.key)
        )
        return (
            new_df.unionByName(existing_df.drop("cs_per_min"))
            .groupBy(*DAILY_CS.key)
            .agg(
                *(F.sum(metric).alias(metric) for metric in ("games", "cs", "seconds"))
            )
            .withColumn("cs_per_min", per_minute("cs", "seconds"))
        )

    inputs = Inputs(spark, data_dir)
    return _stream_tracked_games(
        inputs, table, STAT_SOURCE_FIELDS["cs"], merge_games, files_per_batch
    ).drop("seconds")


def stream_recent_form(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain `recent_form`: each account's last ten results, newest first, e.g. 'WWLWLLWWWL'."""
    table = UpsertTable(spark, output_dir, RECENT_FORM)
    game_cols = ("match_id", "datetime", "win")

    def merge_games(games_df: DataFrame) -> DataFrame:
        new_df = games_df.withColumn("win", F.col("player.win")).filter(is_decided())
        form_df = table.read(
            build_range_filter(new_df, "puuid"), new_df.select("puuid")
        )
        existing_df = form_df.select("puuid", F.inline("recent"))
        combined_df = new_df.select("puuid", *game_cols).union(
            existing_df.select("puuid", *game_cols)
        )
        result_codes = F.transform(
            "recent.win", lambda win: F.when(win, "W").otherwise("L")
        )
        return (
            top_per_group(
                combined_df, ["puuid"], [F.desc("datetime"), "match_id"], FORM_GAMES
            )
            .groupBy("puuid")
            .agg(
                F.count("*").alias("games"),
                F.count_if("win").alias("wins"),
                F.min_by("match_id", "place").alias("last_match_id"),
                F.max("datetime").alias("last_played"),
                F.sort_array(F.collect_list(F.struct("place", *game_cols))).alias(
                    "recent"
                ),
            )
            .withColumn("form", F.array_join(result_codes, ""))
        )

    inputs = Inputs(spark, data_dir)
    return _stream_tracked_games(
        inputs, table, ["win"], merge_games, files_per_batch
    ).drop("recent")


def stream_play_sessions(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize games per account into `live_sessions`. Late data may extend or merge sessions."""
    table = UpsertTable(spark, output_dir, LIVE_SESSIONS)

    def merge_games(games_df: DataFrame) -> DataFrame:
        intervals_df = to_game_intervals(
            games_df.withColumn("win", F.col("player.win")), "puuid"
        ).drop("losses")
        bounds_df = intervals_df.select(
            add_seconds("session_start", -MAX_BREAK_SECONDS).alias("session_start"),
            add_seconds("session_end", MAX_BREAK_SECONDS).alias("session_end"),
        )
        existing_df = table.read(
            build_range_filter(bounds_df, *bounds_df.columns),
            intervals_df.select("puuid"),
        )
        return table.replacing(
            existing_df, merge_intervals(intervals_df.unionByName(existing_df), "puuid")
        )

    return _stream_tracked_games(
        Inputs(spark, data_dir), table, ["win"], merge_games, files_per_batch
    )


def _stream_tracked_games(
    inputs: Inputs,
    table: UpsertTable,
    fields: Sequence[str],
    merge_games: Callable[[DataFrame], DataFrame],
    files_per_batch: int,
) -> DataFrame:
    """Upsert the output of `merge_games` into `table` for each micro-batch.

    `merge_games` gets one row per new match and tracked `puuid`, with the participant in `player`.
    """

    def compute_changes(matches_df: DataFrame) -> DataFrame:
        players_df = matches_df.withColumn(
            "player", F.explode(deduplicate_by_field("participants", "puuid"))
        )
        return merge_games(
            filter_tracked(
                players_df.withColumn("puuid", F.col("player.puuid")), inputs
            )
        )

    match_stream = arriving_matches(inputs, ["puuid", *fields], files_per_batch)
    return keep_current(table, match_stream, compute_changes)
