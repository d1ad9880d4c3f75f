"""Champion analyses: win rates, team contribution and player counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.names import is_non_empty
from scrimlake.functions.rates import (
    games_and_wins,
    sum_over_partition,
    per_minute,
    win_rate,
)
from scrimlake.operators.sequences import number_rows
from scrimlake.plans import games
from scrimlake.sources import storage
from scrimlake.sources.documents import (
    DAMAGE_FIELD,
    read_landed_fetches,
    read_match_documents,
    parse_valid_fetches,
)
from scrimlake.sources.inputs import DataDir, Inputs

CUBE_DIMENSIONS = ("game_mode", "team_id", "lane_played", "player_champ")

DURATION_BUCKET_MINUTES = 5
LAST_BUCKET_START_MINUTE = 40

# 2^14 registers give a standard error below 1%.
SKETCH_PRECISION = 14

BENCHMARK_FIGURES = ("cs", "gold_earned", "vision_score")
BENCHMARK_PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def win_rate_cube(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute win rates by mode, side, lane and champion, with all subtotals.

    `rolled_up` is the grouping id: a bitmask of the rolled-up columns, from 8 for the mode down to
    1 for the champion. It distinguishes subtotals from nulls in the source data.

    Counting distinct matches over 16 grouping sets would shuffle every match id 16 times. A match
    whose games all fall in one cell adds exactly 1 to each grouping set, so ids are retained only
    for matches that span multiple cells.
    """
    inputs = Inputs(spark, data_dir)
    cells = (
        games.players(inputs, *CUBE_DIMENSIONS[1:], "win")
        .filter(games.is_decided())
        .transform(games.join_on_match, games.matches(inputs, "game_mode"))
        .groupBy("match_id", *CUBE_DIMENSIONS)
        .agg(*games_and_wins())
        .withColumn("match_cells", sum_over_partition(F.lit(1), "match_id"))
        .withColumn("spread_match", F.when(F.col("match_cells") > 1, F.col("match_id")))
    )
    match_count = F.count_if(F.isnull("spread_match")) + F.count_distinct(
        "spread_match"
    )
    return (
        cells.cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("games").alias("games"),
            F.sum("wins").alias("wins"),
            match_count.alias("match_count"),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, "games", "match_count", win_rate())
    )


def win_rate_by_duration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each champion's ranked win rate per five-minute game duration bucket."""
    inputs = Inputs(spark, data_dir)
    seconds = F.least("game_duration", F.lit(60 * LAST_BUCKET_START_MINUTE))
    bucket = (
        F.floor(seconds / (60 * DURATION_BUCKET_MINUTES)) * DURATION_BUCKET_MINUTES
    ).cast("int")
    game_share = F.col("games") / sum_over_partition("games", "player_champ")
    return (
        games.players(inputs, "player_champ", "win")
        .filter(games.is_decided() & is_non_empty("player_champ"))
        .transform(games.join_on_match, games.full_length_ranked_matches(inputs))
        .groupBy("player_champ", bucket.alias("from_minute"))
        .agg(*games_and_wins())
        .select(
            "player_champ",
            "from_minute",
            "games",
            win_rate(),
            game_share.alias("game_share"),
        )
    )


def team_shares(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each champion's share of team damage, gold and kills from ranked match documents."""
    metrics = (DAMAGE_FIELD, "goldEarned", "kills")

    def team_share(contribution: Column, field: str) -> Column:
        return F.try_divide(F.sum(contribution), F.sum(f"team_{field}"))

    return (
        read_match_documents(Inputs(spark, data_dir), ["teamId", "assists", *metrics])
        .filter(games.is_ranked())
        .select("match_id", F.inline("participants"))
        .filter(F.col("teamId").isNotNull())
        .fillna(0, ["assists", *metrics])
        .withColumns(
            {
                f"team_{name}": sum_over_partition(name, "match_id", "teamId")
                for name in metrics
            }
        )
        .filter(is_non_empty("championName"))
        .groupBy(F.col("championName").alias("champ_name"))
        .agg(
            F.count("*").alias("appearances"),
            team_share(F.col(DAMAGE_FIELD), DAMAGE_FIELD).alias("damage_share"),
            team_share(F.col("goldEarned"), "goldEarned").alias("gold_share"),
            team_share(F.expr("bigint(kills) + assists"), "kills").alias(
                "kill_participation"
            ),
        )
    )


def champ_experience_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute champion win rates by the player's game number on it, bucketed as 1, 2-3, 4-7, ..."""
    inputs = Inputs(spark, data_dir)
    results = (
        games.normalized_players(inputs, "player_champ", "win")
        .filter(games.is_decided() & is_non_empty("player_champ"))
        .transform(
            games.join_on_match,
            games.matches(inputs, "datetime", where=games.is_dated()),
        )
    )
    bucket = F.expr("shiftleft(1L, length(bin(game_number)) - 1)")
    return (
        number_rows(
            results,
            ["username", "player_champ"],
            ["datetime", "match_id"],
            "game_number",
        )
        .groupBy("player_champ", bucket.alias("from_game"))
        .agg(*games_and_wins(), F.count_distinct("username").alias("players"))
        .select("player_champ", "from_game", "games", "players", win_rate())
    )


def approx_player_reach(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Estimate each champion's distinct player count, per patch and overall.

    One HyperLogLog sketch per patch and champion is stored in `player_sketches`. Totals are unions
    of these sketches and have a null patch or champion. Duplicate fetches do not affect a sketch,
    so documents are neither deduplicated nor shuffled.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("puuid"), SKETCH_PRECISION)
    sketches = (
        parse_valid_fetches(read_landed_fetches(Inputs(spark, data_dir)), ["puuid"])
        .select("patch_id", F.inline("participants"))
        .filter(F.col("puuid").isNotNull() & is_non_empty("championName"))
        .groupBy("patch_id", F.col("championName").alias("champ_name"))
        .agg(sketch.alias("sketch"))
    )
    return (
        storage.save(
            sketches, storage.claim_output_path(spark, output_dir, "player_sketches")
        )
        .cube("patch_id", "champ_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"))
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate quantiles of per-minute creep score, gold and vision by champion in ranked games."""
    inputs = Inputs(spark, data_dir)
    probabilities = [percentile / 100 for percentile in BENCHMARK_PERCENTILES]
    quantiles = F.percentile_approx(
        per_minute("figure"), probabilities, QUANTILE_ACCURACY
    )
    return (
        games.read_champion_stats(inputs, *BENCHMARK_FIGURES)
        .transform(games.join_on_match, games.full_length_ranked_matches(inputs))
        .unpivot(
            ["champ_name", "game_duration"], list(BENCHMARK_FIGURES), "metric", "figure"
        )
        .filter(F.col("figure").isNotNull())
        .groupBy("champ_name", "metric")
        .agg(
            F.count("*").alias("n"),
            *(
                quantiles[i].alias(f"p{pct}")
                for i, pct in enumerate(BENCHMARK_PERCENTILES)
            ),
        )
    )
