"""Models on per-game stats: expected creep score, lane inference and playstyle clustering."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.rates import per_minute
from scrimlake.functions.rosters import LANES
from scrimlake.learning.common import DEFAULT_CUTOFF, is_before
from scrimlake.operators.joins import join_null_safe
from scrimlake.plans import games
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import STAT_COLUMNS
from scrimlake.sources.storage import materialize

# Grouping keys for the effects on CS per minute, from most general to most specific.
CS_EFFECT_GROUPS = (
    ("game_mode", "lane_played"),
    ("player_champ",),
    ("player_champ", "lane_played", "game_mode"),
    ("username",),
)
# An effect estimated from this many games is shrunk by half.
SHRINKAGE_GAMES = 3

LANED_MODES = ("Ranked", "Norms")
NUM_PLAYSTYLE_CLUSTERS = 5

_NO_LIMIT = 2**31 - 1


def expected_cs_model(
    spark: SparkSession, data_dir: DataDir, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict creep score per minute for each game on or after `cutoff`.

    Starting from the global mean, each grouping adds its mean residual, shrunk towards 0 for small
    groups. Effects are stored as tables rather than a parameter vector, so the model scales to one
    effect per player.
    """
    player_games = _get_games_with_stats(Inputs(spark, data_dir), "cs").filter(
        F.col("cs").isNotNull()
    )
    scored = materialize(player_games.withColumn("cs_per_min", per_minute("cs")))
    (global_mean,) = scored.filter(is_before(cutoff)).agg(F.avg("cs_per_min")).first()
    scored = scored.withColumn("expected", F.lit(global_mean or 0.0))
    shrunk_residual = F.sum(F.col("cs_per_min") - F.col("expected")) / (
        F.count("*") + SHRINKAGE_GAMES
    )
    for group_cols in CS_EFFECT_GROUPS:
        effects = (
            scored.filter(is_before(cutoff))
            .groupBy(*group_cols)
            .agg(shrunk_residual.alias("effect"))
        )
        scored = (
            join_null_safe(scored, materialize(effects), group_cols, "left")
            .withColumn("expected", F.col("expected") + F.zeroifnull("effect"))
            .drop("effect")
        )
    expected = F.greatest("expected", F.lit(0.0)).alias("expected_cs_per_min")
    return scored.filter(~is_before(cutoff)).select(
        "match_id", "username", "player_champ", "cs_per_min", expected
    )


def lane_inference(
    spark: SparkSession, data_dir: DataDir, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Infer the lane played from the champion and stats using multinomial logistic regression.

    Returns predictions for games without a valid lane and, as a holdout set, for games on or after
    `cutoff`.
    """
    player_games = _get_games_with_stats(Inputs(spark, data_dir), *STAT_COLUMNS)
    dataset = materialize(
        player_games.filter(F.col("game_mode").isin(*LANED_MODES))
        .withColumns({stat: per_minute(stat) for stat in STAT_COLUMNS})
        .withColumn("champs", F.array("player_champ"))
        .withColumn(
            "label", F.array_position(F.lit(list(LANES)), F.col("lane_played")) - 1
        )
        .withColumn(
            "teaches", (is_before(cutoff) & (F.col("label") >= 0)).eqNullSafe(True)
        )
    )
    train_summary = dataset.filter("teaches").agg(
        F.collect_set("label"), *map(F.avg, STAT_COLUMNS)
    )
    train_labels, *means = train_summary.first()
    dataset = dataset.fillna(
        {stat: mean or 0.0 for stat, mean in zip(STAT_COLUMNS, means)}
    )
    inference_set = dataset.filter("NOT teaches")
    if len(train_labels) < 2:
        predictions = inference_set.withColumn(
            "prediction", F.lit(max(train_labels, default=0))
        )
    else:
        stages = [
            CountVectorizer(
                inputCol="champs", outputCol="champ_vector", vocabSize=_NO_LIMIT
            ),
            VectorAssembler(
                inputCols=["champ_vector", *STAT_COLUMNS], outputCol="features"
            ),
            LogisticRegression(family="multinomial", regParam=0.005, tol=1e-4),
        ]
        predictions = (
            Pipeline(stages=stages)
            .fit(dataset.filter("teaches"))
            .transform(inference_set)
        )
    inferred_lane = F.get(F.lit(list(LANES)), F.col("prediction").cast("int")).alias(
        "inferred_lane"
    )
    return predictions.select(
        "match_id", "username", "player_champ", "lane_played", inferred_lane
    )


def playstyle_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster ranked performances into five playstyles by k-means on standardized per-minute stats.

    `distance` is the Euclidean distance from a performance to its cluster mean.
    """
    points = _standardised_performances(Inputs(spark, data_dir))
    centroids = [[0.0] * len(STAT_COLUMNS)]
    if not points.isEmpty():
        vectors = points.select(
            array_to_vector(F.array(*STAT_COLUMNS)).alias("features")
        )
        model = KMeans(k=NUM_PLAYSTYLE_CLUSTERS, maxIter=100, tol=0.01, seed=0).fit(
            vectors
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids, cluster_means = _reseed_empty_clusters(points, centroids)
    distances = F.array(*(F.sqrt(_squared_distance(mean)) for mean in cluster_means))
    return points.withColumn("style", _nearest_centroid(centroids)["style"]).select(
        "match_id", "champ_name", "style", F.get(distances, "style").alias("distance")
    )


def _get_games_with_stats(inputs: Inputs, *stat_cols: str) -> DataFrame:
    return (
        games.players(inputs, "player_champ", "lane_played")
        .transform(
            games.join_on_match, games.dated_full_length_matches(inputs, "game_mode")
        )
        .transform(games.join_on_pick, games.read_player_stats(inputs, *stat_cols))
    )


def _standardised_performances(inputs: Inputs) -> DataFrame:
    complete_stats = games.read_champion_stats(inputs, *STAT_COLUMNS).dropna()
    performances = materialize(
        games.join_on_match(complete_stats, games.full_length_ranked_matches(inputs))
    )
    # Standardizing cancels the time unit, and a single division keeps equal rates exactly equal.
    rates = performances.withColumns(
        {stat: F.col(stat) / F.col("game_duration") for stat in STAT_COLUMNS}
    )
    moments = rates.agg(
        *(F.array(F.avg(stat), F.stddev_pop(stat)) for stat in STAT_COLUMNS)
    ).first()
    return rates.withColumns(
        {
            stat: (F.col(stat) - mean) / stddev if stddev else F.lit(0.0)
            for stat, (mean, stddev) in zip(STAT_COLUMNS, moments)
        }
    )


def _reseed_empty_clusters(points: DataFrame, centroids: list) -> tuple[list, list]:
    """Reseed empty clusters and return the centroids and the means of their assigned points.

    K-means can produce fewer clusters than requested. Each missing cluster is seeded with the point
    farthest from its centroid, as long as there are enough distinct points.
    """
    while True:
        assignments = points.select(
            _nearest_centroid(centroids).alias("nearest"), *STAT_COLUMNS
        )
        mean = F.array(*map(F.avg, STAT_COLUMNS)).alias("mean")
        clusters = sorted(assignments.groupBy("nearest.style").agg(mean).collect())
        if not clusters:
            return centroids, centroids
        centroids = [centroids[row.style] for row in clusters]
        if len(clusters) == NUM_PLAYSTYLE_CLUSTERS or _count_distinct_points(
            points, len(clusters) + 1
        ) == len(clusters):
            return centroids, [row.mean for row in clusters]
        centroids.append(
            list(assignments.orderBy(F.desc("nearest")).select(*STAT_COLUMNS).first())
        )


def _count_distinct_points(points: DataFrame, limit: int) -> int:
    return points.select(*STAT_COLUMNS).distinct().limit(limit).count()


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    candidates = (
        F.struct(
            _squared_distance(centroid).alias("squared_distance"),
            F.lit(cluster_id).alias("style"),
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _squared_distance(centroid: Sequence[float]) -> Column:
    return F.expr(
        " + ".join(
            f"pow({stat} - {coord!r}D, 2)"
            for stat, coord in zip(STAT_COLUMNS, centroid)
        )
    )
