"""Teammate analyses. Two players are partners if they share a team in at least two matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.rates import games_and_wins, win_rate
from scrimlake.operators.components import connected_components
from scrimlake.operators.joins import join_skewed
from scrimlake.operators.pairs import build_partner_graph, find_repeat_cooccurrences
from scrimlake.plans import games
from scrimlake.sources.accounts import tracked_accounts
from scrimlake.sources.documents import read_match_documents
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.storage import materialize


def duo_win_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each tracked duo's win rate together and each partner's win rate apart."""
    player_games = materialize(
        games.normalized_players(Inputs(spark, data_dir), "team_id", "win").dropna()
    )
    player_totals = player_games.groupBy("username").agg(*games_and_wins())
    duos = (
        find_repeat_cooccurrences(
            player_games, "username", ["match_id", "team_id", "win"]
        )
        .groupBy(
            F.col("first").alias("username_a"), F.col("second").alias("username_b")
        )
        .agg(*games_and_wins())
        .filter("games > 1")
    )
    for side in "ab":
        side_totals = player_totals.toDF(
            f"username_{side}", f"games_{side}", f"wins_{side}"
        )
        win_rate_apart = F.expr(f"try_divide(wins_{side} - wins, games_{side} - games)")
        duos = join_skewed(duos, side_totals, [f"username_{side}"])
        duos = duos.withColumn(f"win_rate_{side}_apart", win_rate_apart)
    return duos.select(
        "username_a",
        "username_b",
        F.col("games").alias("games_together"),
        win_rate().alias("win_rate_together"),
        "win_rate_a_apart",
        "win_rate_b_apart",
    )


def premade_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find premade groups as the connected components of the partner graph.

    All participants in the match documents are included, so untracked members are candidates for
    tracking. `group_id` is the smallest puuid in the group.
    """
    inputs = Inputs(spark, data_dir)
    participants = materialize(
        read_match_documents(inputs, ["puuid", "teamId"])
        .select("match_id", F.inline("participants"))
        .select("match_id", "teamId", "puuid")
        .dropna()
        .distinct()
    )
    edges, partner_counts = build_partner_graph(
        participants, "puuid", ["match_id", "teamId"]
    )
    components = connected_components(edges, "first", "second").toDF(
        "puuid", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        join_skewed(components, group_sizes, ["group_id"])
        .join(partner_counts, "puuid")
        .join(tracked_accounts(inputs), "puuid", "left")
        .withColumn("tracked", F.col("username").isNotNull())
        .select("puuid", "group_id", "group_size", "partners", "tracked")
    )
