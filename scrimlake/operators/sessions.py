"""Sessionization: merge game intervals into play sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrimlake.functions.clock import epoch_seconds, add_seconds

MAX_BREAK_SECONDS = 30 * 60


def to_game_intervals(games: DataFrame, player_col: str) -> DataFrame:
    """Convert each game to a single-game session. A null or negative duration counts as zero."""
    return games.select(
        player_col,
        F.col("datetime").alias("session_start"),
        add_seconds("datetime", F.greatest("game_duration", F.lit(0))).alias(
            "session_end"
        ),
        F.lit(1).cast("long").alias("games"),
        F.col("win").eqNullSafe(True).cast("long").alias("wins"),
        F.col("win").eqNullSafe(False).cast("long").alias("losses"),
    )


def merge_intervals(
    intervals: DataFrame, player_col: str, max_gap: int = MAX_BREAK_SECONDS
) -> DataFrame:
    """Merge each player's intervals that overlap or are at most `max_gap` seconds apart.

    An interval runs from `session_start` to `session_end`; its other columns are counts to sum.
    Intervals that start in the same `max_gap`-second time bucket always share a session, so they
    are pre-aggregated. The window's row count per player is then bounded by the number of time
    buckets, regardless of how many games the player has.
    """
    count_columns = intervals.drop(player_col, "session_start", "session_end").columns

    def merge_by(df: DataFrame, group: Column) -> DataFrame:
        return (
            df.withColumn("_group", group)
            .groupBy(player_col, "_group")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *(F.sum(name).alias(name) for name in count_columns),
            )
            .drop("_group")
        )

    bucketed = merge_by(intervals, F.floor(epoch_seconds("session_start") / max_gap))
    window = Window.partitionBy(player_col).orderBy("session_start")
    session_expiry = F.max(add_seconds("session_end", max_gap)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bucketed.withColumn("_opens", F.col("session_start") > session_expiry)
    return merge_by(flagged, F.count_if("_opens").over(window))
