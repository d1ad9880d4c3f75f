"""Rate and score expressions shared by reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def per_minute(stat_col: str, seconds_col: str = "game_duration") -> Column:
    """Return a stat's per-minute rate, or null if the match duration is zero or null."""
    return F.try_divide(stat_col, F.col(seconds_col) / 60)


def games_and_wins() -> tuple[Column, Column]:
    """Return the `games` and `wins` aggregates, counting each row as one game."""
    return F.count("*").alias("games"), F.count_if("win").alias("wins")


def weighted_games_and_wins() -> tuple[Column, Column]:
    """Return the `games` and `wins` aggregates, counting each row as `weight` games."""
    weighted_wins = F.when(F.col("win"), F.col("weight")).otherwise(0)
    return F.sum("weight").alias("games"), F.sum(weighted_wins).alias("wins")


def win_rate() -> Column:
    """Return `wins` / `games` as a fraction from 0 to 1."""
    return (F.col("wins") / F.col("games")).alias("win_rate")


def win_rate_pct() -> Column:
    """Return `wins` / `games` as a percentage, or null if there are no games."""
    return F.try_divide(100 * F.col("wins"), "games").alias("win_rate_pct")


def sum_over_partition(col: Column | str, *partition_cols: str) -> Column:
    """Sum a column over a window partition. Use only for partitions of bounded size."""
    return F.sum(col).over(Window.partitionBy(*partition_cols))


def wilson_lower_bound(z: float = Z_95) -> Column:
    """Return the Wilson score lower bound of `wins` / `games`, which penalizes small samples."""
    games = F.col("games")
    rate = F.col("wins") / F.col("games")
    center = rate + z * z / (2.0 * games)
    margin = z * F.sqrt((rate * (1 - rate) + z * z / (4.0 * games)) / games)
    return (center - margin) / (1 + z * z / games)
