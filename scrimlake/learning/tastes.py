"""Champion recommendations using item-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.names import normalize_name, is_non_empty
from scrimlake.learning.common import DEFAULT_CUTOFF, is_before
from scrimlake.operators.joins import join_skewed
from scrimlake.operators.ranking import require_positive, top_per_group
from scrimlake.operators.sequences import number_rows
from scrimlake.plans import games
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import PLAYER_INFO
from scrimlake.sources.storage import materialize


def champ_recommendations(
    spark: SparkSession, data_dir: DataDir, count: int = 5, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend the top `count` champions that each player has not played before `cutoff`.

    A player's implicit rating (`liking`) for a champion is log(1 + games played). Champions are
    compared by the cosine similarity of their rating vectors. An unplayed champion's score is the
    rating-weighted sum of its similarities to the champions in the player's pool.

    Similarities are aggregated over players into a sparse table of champion pairs that have a
    player in common. Neither very active players nor very popular champions cause task skew.
    """
    require_positive(count)
    pools = materialize(_build_champion_pools(Inputs(spark, data_dir), cutoff))
    ratings = pools.select("username", F.explode("pool").alias("played", "liking"))
    norms = ratings.groupBy("played").agg(
        F.sqrt(F.sum(F.col("liking") ** 2)).alias("norm")
    )
    scored = join_skewed(
        ratings, materialize(_compute_cosine_similarities(pools, norms)), ["played"]
    ).selectExpr(
        "username",
        "champ_name",
        "liking * cosine AS score",
        "champ_name = played AS is_played",
    )
    candidates = (
        scored.unionByName(_get_popularity_fallbacks(pools, norms, count))
        .groupBy("username", "champ_name")
        .agg(
            F.round(F.sum("score"), 12).alias("score"),
            F.bool_or("is_played").alias("is_played"),
        )
        .filter("NOT is_played")
    )
    recommendations = top_per_group(
        candidates, ["username"], [F.desc("score"), "champ_name"], count
    )
    return recommendations.select("username", "place", "champ_name", "score")


def _build_champion_pools(inputs: Inputs, cutoff: str) -> DataFrame:
    """Build each player's `pool`, a map from champion played to implicit rating."""
    return (
        inputs.read(PLAYER_INFO)
        .filter(is_non_empty("player_champ"))
        .select(
            "match_id", normalize_name("username").alias("username"), "player_champ"
        )
        .distinct()
        .transform(games.join_on_match, games.matches(inputs, where=is_before(cutoff)))
        .groupBy("username", "player_champ")
        .agg(F.log1p(F.count("*")).alias("liking"))
        .groupBy("username")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("player_champ", "liking"))
            ).alias("pool")
        )
    )


def _compute_cosine_similarities(pools: DataFrame, norms: DataFrame) -> DataFrame:
    """Compute cosine similarity for each (`played`, `champ_name`) pair, including self-pairs."""
    return (
        pools.select("pool", F.explode("pool").alias("played", "liking"))
        .select(
            "played", "liking", F.explode("pool").alias("champ_name", "other_liking")
        )
        .groupBy("played", "champ_name")
        .agg(F.expr("sum(liking * other_liking) AS product"))
        .join(norms, "played")
        .join(norms.toDF("champ_name", "other_norm"), "champ_name")
        .selectExpr("played", "champ_name", "product / (norm * other_norm) AS cosine")
    )


def _get_popularity_fallbacks(
    pools: DataFrame, norms: DataFrame, count: int
) -> DataFrame:
    """Return enough of the most popular champions per player to include `count` unplayed ones."""
    popularity_ranking = number_rows(norms, [], [F.desc("norm"), "played"], "place")
    ranks = F.explode(F.sequence(F.lit(1).cast("long"), F.size("pool") + count)).alias(
        "place"
    )
    return join_skewed(
        pools.select("username", ranks), popularity_ranking, ["place"]
    ).selectExpr(
        "username", "played AS champ_name", "0D AS score", "false AS is_played"
    )
