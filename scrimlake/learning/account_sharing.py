"""Detection of accounts shared by multiple players."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.functions.clock import add_seconds, week_start
from scrimlake.functions.names import normalize_name, is_non_empty
from scrimlake.functions.rates import sum_over_partition, per_minute
from scrimlake.operators.joins import join_skewed
from scrimlake.operators.sequences import with_lag
from scrimlake.plans import games
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import CLUB_GAMES, HOLDER_CHECKS
from scrimlake.sources.storage import materialize

BEHAVIOR_FEATURES = ("pool", "hours", "form")
HOURS_PER_DAYPART = 4

# Z-score cutoff for average performance: the middle third of a normal distribution.
BASELINE_PERFORMANCE = 0.43

# Minimum number of observations on each side of a change point.
MIN_OBSERVATIONS = 10
# Z-score threshold, set high for multiple comparisons: every week of every account is tested.
SHIFT_THRESHOLD = 4.5
# Lower for clubs, where a false positive only costs a check of who signs in.
CLUB_THRESHOLD = 3.0

# Minimum count and share of overlapping games to flag an account; fewer may be clock errors.
MIN_OVERLAPS = 10
OVERLAP_SHARE = 0.15


def shared_account_detection(
    spark: SparkSession,
    data_dir: DataDir,
    threshold: float = SHIFT_THRESHOLD,
    min_observations: int = MIN_OBSERVATIONS,
    min_overlaps: int = MIN_OVERLAPS,
    overlap_share: float = OVERLAP_SHARE,
) -> DataFrame:
    """Score each account on account-sharing signals and flag those that reach a threshold.

    `pool_shift`, `hours_shift` and `form_shift` are z-scores for the change in champion pool, time
    of day and CS per minute at each feature's strongest weekly change point. They are null unless
    some week has `min_observations` on each side. `shift_week` is the week of the largest shift.
    `overlap_share` is the share of games that started before the previous one ended, which is
    impossible for a single player. It counts as a signal once both the given share and
    `min_overlaps` are reached. `reasons` lists the signals that reached their threshold.
    """
    inputs = Inputs(spark, data_dir)
    player_games = (
        games.normalized_players(inputs, "player_champ")
        .transform(
            games.join_on_match, games.dated_full_length_matches(inputs, "game_mode")
        )
        .transform(games.join_on_pick, games.read_player_stats(inputs, "cs"), "left")
    )
    return compute_sharing_scores(
        player_games, threshold, min_observations, min_overlaps, overlap_share
    )


def club_handovers(
    spark: SparkSession, data_dir: DataDir, threshold: float = CLUB_THRESHOLD
) -> DataFrame:
    """Score a club's accounts for sharing and join the results of its account holder checks.

    Signals are the same as in `shared_account_detection` and use game data only. `holders` is the
    number of distinct members seen on the account, or 0 if it was never checked. Flagged accounts
    with fewer than two holders should be checked next.
    """
    inputs = Inputs(spark, data_dir)
    username = normalize_name("username").alias("username")
    game_cols = ("datetime", "game_duration", "game_mode", "player_champ", "cs")
    player_games = (
        inputs.read(CLUB_GAMES)
        .filter(games.is_dated() & games.is_full_length())
        .select(username, F.col("entry_id").alias("match_id"), *game_cols)
        .distinct()
    )
    num_holders = F.count_distinct("holder_id").alias("holders")
    holder_counts = inputs.read(HOLDER_CHECKS).groupBy(username).agg(num_holders)
    scores = compute_sharing_scores(player_games, threshold)
    return scores.join(holder_counts, "username", "left").fillna({"holders": 0})


def compute_sharing_scores(
    player_games: DataFrame,
    threshold: float = SHIFT_THRESHOLD,
    min_observations: int = MIN_OBSERVATIONS,
    min_overlaps: int = MIN_OVERLAPS,
    overlap_share: float = OVERLAP_SHARE,
) -> DataFrame:
    """Compute one row of sharing scores per `username` from deduplicated, timestamped games."""
    player_games = materialize(player_games)
    max_shift_cols = (
        F.max(F.when(F.col("habit") == feature, F.col("shift"))).alias(
            f"{feature}_shift"
        )
        for feature in BEHAVIOR_FEATURES
    )
    shifts = (
        _compute_change_point_scores(
            _aggregate_weekly_behavior(player_games), min_observations
        )
        .groupBy("username")
        .agg(
            F.max_by("week", F.struct("shift", "week")).alias("shift_week"),
            *max_shift_cols,
        )
    )
    has_overlap_signal = (F.col("overlaps") >= min_overlaps) & (
        F.col("overlap_share") >= overlap_share
    )
    shift_reasons = (
        F.when(F.col(f"{feature}_shift") >= threshold, feature)
        for feature in BEHAVIOR_FEATURES
    )
    return (
        _count_overlapping_games(player_games)
        .join(shifts, "username", "left")
        .withColumn(
            "reasons",
            F.concat_ws(",", *shift_reasons, F.when(has_overlap_signal, "overlap")),
        )
        .withColumn("flagged", F.col("reasons") != "")
        .drop("overlaps")
    )


def _count_overlapping_games(player_games: DataFrame) -> DataFrame:
    intervals = player_games.select("username", "datetime", "match_id", "game_duration")
    end_time = add_seconds("datetime", F.col("game_duration"))
    return (
        with_lag(
            intervals, ["username"], ["datetime", "match_id"], end_time, "busy_until"
        )
        .groupBy("username")
        .agg(
            F.count("*").alias("games"),
            F.expr("count_if(datetime < busy_until) AS overlaps"),
        )
        .withColumn("overlap_share", F.col("overlaps") / F.col("games"))
    )


def _aggregate_weekly_behavior(player_games: DataFrame) -> DataFrame:
    """Count distinct days per account, week, feature (`habit`) and `value`.

    Games in one session are correlated, so each value counts at most once per day. Form buckets CS
    per minute as below average, average or above average for the champion and game mode.
    """
    baselines = player_games.groupBy("player_champ", "game_mode").agg(
        F.avg(per_minute("cs")).alias("usual"),
        F.stddev(per_minute("cs")).alias("spread"),
    )
    cs_z_score = F.try_divide(per_minute("cs") - F.col("usual"), "spread")
    return (
        join_skewed(player_games, baselines, ["player_champ", "game_mode"], "left")
        .select(
            "username",
            F.col("datetime").cast("date").alias("day"),
            # Lowercase names so that a change in casing does not look like a new champion.
            F.when(is_non_empty("player_champ"), F.lower("player_champ")).alias("pool"),
            F.floor(F.hour("datetime") / HOURS_PER_DAYPART)
            .cast("string")
            .alias("hours"),
            F.signum((cs_z_score / BASELINE_PERFORMANCE).cast("long"))
            .cast("string")
            .alias("form"),
        )
        .unpivot(["username", "day"], list(BEHAVIOR_FEATURES), "habit", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("username", "habit", "value", week_start("day").alias("week"))
        .agg(F.expr("bit_count(bit_or(shiftleft(1, weekday(day)))) AS days"))
    )


def _compute_change_point_scores(
    weekly_behavior: DataFrame, min_observations: int
) -> DataFrame:
    """Score the `shift` in each feature's distribution before each week versus from that week on.

    Pearson's chi-square for a split depends on the values only through sum(before^2 / total). Each
    week changes only the terms for values observed that week, so cumulative sums score all splits
    at once. Window partitions grow with an account's number of weeks, not its number of games.
    """
    value_window = Window.partitionBy("username", "habit", "value").orderBy("week")
    feature_window = Window.partitionBy("username", "habit").orderBy("week")
    preceding_window = feature_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_days = F.sum("days").over(value_window)
    days = F.col("days")
    squares_delta = (
        cumulative_days**2 - (cumulative_days - days) ** 2
    ) / sum_over_partition("days", "username", "habit", "value")
    before, total = F.col("before"), F.col("total")
    chi_square = (F.col("squares") - before**2 / total) / (
        before / total * (1 - before / total)
    )
    return (
        weekly_behavior.repartition("username", "habit")
        .withColumns({"growth": squares_delta, "is_new": cumulative_days == days})
        .groupBy("username", "habit", "week")
        .agg(
            F.sum("days").alias("days"),
            F.sum("growth").alias("growth"),
            F.count_if("is_new").alias("new_values"),
        )
        .withColumns(
            {
                "before": F.sum("days").over(preceding_window),
                "squares": F.sum("growth").over(preceding_window),
                "total": sum_over_partition("days", "username", "habit"),
                "freedom": sum_over_partition("new_values", "username", "habit") - 1,
            }
        )
        .filter(F.least(before, total - before) >= max(min_observations, 1))
        .withColumn("shift", _chi_square_to_z_score(chi_square, F.col("freedom")))
    )


def _chi_square_to_z_score(chi_square: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-square statistic to a z-score floored at 0 (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * degrees_of_freedom)
    z_score = (F.cbrt(chi_square / degrees_of_freedom) - 1 + variance) / F.sqrt(
        variance
    )
    return F.when(degrees_of_freedom > 0, F.greatest(z_score, F.lit(0.0))).otherwise(
        0.0
    )
