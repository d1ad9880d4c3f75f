"""Analyses of item sets, independent of slot order."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.names import UNKNOWN, is_known
from scrimlake.functions.rates import (
    sum_over_partition,
    weighted_games_and_wins,
    win_rate,
)
from scrimlake.operators.partitions import use_small_splits, partition_for_fan_out
from scrimlake.operators.ranking import top_per_group
from scrimlake.plans import games
from scrimlake.plans.builds import (
    ITEM_SEPARATOR,
    non_empty_items,
    weighted_picks,
    with_held_items,
)
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import BUILD_SLOTS, ITEMS
from scrimlake.sources.storage import materialize

OPENING_SLOTS = BUILD_SLOTS[:3]


def top_full_builds(
    spark: SparkSession, data_dir: DataDir, count: int = 5
) -> DataFrame:
    """Return each champion's most played builds of six distinct items, with their win rates."""
    builds = (
        _get_game_item_sets(Inputs(spark, data_dir))
        .filter(F.size("items") == len(BUILD_SLOTS))
        .groupBy("player_champ", F.array_join("items", ITEM_SEPARATOR).alias("build"))
        .agg(*weighted_games_and_wins())
    )
    top = top_per_group(
        builds, ["player_champ"], [F.desc("games"), F.desc("wins"), "build"], count
    )
    return top.select("player_champ", "place", "build", "games", "wins", win_rate())


def matchup_item_lift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute item lift per lane matchup: the win rate with the item minus the rate without it."""
    matchup_keys = ["player_champ", "opposing_champ"]
    # Append a null sentinel item to every game; its aggregated row gives the matchup total.
    exploded_item = F.explode(
        F.array_append("items", F.lit(None).cast("string"))
    ).alias("item")

    def count_without(count: str) -> Column:
        return sum_over_partition(
            F.when(F.isnull("item"), F.col(count)), *matchup_keys
        ) - F.col(count)

    return (
        _get_game_item_sets(Inputs(spark, data_dir), "opposing_champ")
        .filter(is_known("player_champ") & is_known("opposing_champ"))
        .select(*matchup_keys, "win", "weight", exploded_item)
        .groupBy(*matchup_keys, "item")
        .agg(*weighted_games_and_wins())
        .withColumns(
            {
                "games_without": count_without("games"),
                "wins_without": count_without("wins"),
            }
        )
        .filter("games_without > 0")
        .select(
            *matchup_keys,
            "item",
            F.col("games").alias("games_with"),
            "games_without",
            win_rate().alias("win_rate_with"),
            (F.col("wins_without") / F.col("games_without")).alias("win_rate_without"),
        )
        .withColumn("lift", F.col("win_rate_with") - F.col("win_rate_without"))
    )


def frequent_item_sets(
    spark: SparkSession, data_dir: DataDir, min_games: int = 3, one_in: int = 20
) -> DataFrame:
    """Mine each champion's frequent itemsets of two to six items, with their win rates.

    An itemset is frequent if it occurs in at least `min_games` games and has support of at least
    1 / `one_in` for the champion. Each pass extends only frequent itemsets by one item (Apriori),
    which avoids enumerating every subset of a basket inflated by conflicting duplicate rows.
    """
    basket_keys = ["player_champ", "items"]
    item_set_keys = ["player_champ", "item_set"]
    counts = (
        _get_game_item_sets(Inputs(spark, data_dir))
        .groupBy(basket_keys)
        .agg(*weighted_games_and_wins())
    )
    baskets = materialize(partition_for_fan_out(counts, *basket_keys))
    totals = materialize(
        baskets.groupBy("player_champ").agg(F.sum("games").alias("total"))
    )
    # One row per basket and frequent prefix, with the basket's items that sort after the prefix.
    prefixes = baskets.withColumn("item_set", F.lit(None).cast("string"))
    frequent_by_size = []
    for size in range(1, len(BUILD_SLOTS) + 1):
        candidates = (
            prefixes.select("*", F.posexplode("items").alias("index", "item"))
            .withColumn("item_set", F.concat_ws(ITEM_SEPARATOR, "item_set", "item"))
            .withColumn("items", F.slice("items", F.col("index") + 2, F.size("items")))
            .drop("index", "item")
        )
        frequent = materialize(
            candidates.groupBy(item_set_keys)
            .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
            .join(totals, "player_champ")
            .filter(
                (F.col("games") >= min_games)
                & (F.col("games") * one_in >= F.col("total"))
            )
        )
        frequent_by_size.append(frequent.withColumn("set_size", F.lit(size)))
        prefixes = candidates.join(frequent, item_set_keys, "left_semi")
    support = (F.col("games") / F.col("total")).alias("support")
    item_sets = reduce(DataFrame.union, frequent_by_size[1:])
    return item_sets.select(*item_set_keys, "set_size", "games", support, win_rate())


def similar_champs(spark: SparkSession, data_dir: DataDir, count: int = 5) -> DataFrame:
    """Find each champion's nearest neighbors by cosine similarity of item counts.

    `items` is aggregated to one count per champion and item before the self-join, so the join input
    is bounded by the catalog sizes regardless of match count. Duplicate build rows are merged
    before their items are exploded, so no task holds an entry per match and item.
    """
    item_counts = (
        Inputs(spark, data_dir)
        .read(ITEMS)
        .groupBy(*ITEMS.key)
        .agg(F.collect_set(non_empty_items()).alias("copies"))
        .select(
            *ITEMS.key, F.explode(F.array_distinct(F.flatten("copies"))).alias("item")
        )
        .groupBy("champ_name", "item")
        .agg(F.count("match_id").cast("double").alias("uses"))
    )
    normalized = F.col("uses") / F.sqrt(
        sum_over_partition(F.col("uses") ** 2, "champ_name")
    )
    with use_small_splits(spark):
        vectors = materialize(
            item_counts.select("champ_name", "item", normalized.alias("part"))
        )
    similarities = (
        vectors.join(vectors.toDF("other_champ", "item", "other_part"), "item")
        .filter("champ_name != other_champ")
        .groupBy("champ_name", "other_champ")
        .agg(
            F.expr("sum(part * other_part) AS similarity"),
            F.count("*").alias("shared_items"),
        )
    )
    sort_order = [F.round("similarity", 9).desc(), "other_champ"]
    neighbors = top_per_group(similarities, ["champ_name"], sort_order, count)
    return neighbors.select(
        "champ_name", "place", "other_champ", "similarity", "shared_items"
    )


def approx_popular_builds(
    spark: SparkSession, data_dir: DataDir, one_in: int = 1000
) -> DataFrame:
    """Return openings (a champion and its first three items) in at least 1 / `one_in` of builds.

    Approximate counts would suffice, but these are exact: deduplication requires a shuffle anyway,
    and counting the remaining rows costs no more than building a sketch.
    """
    opening_keys = ["champ_name", *OPENING_SLOTS]
    builds = Inputs(spark, data_dir).read(ITEMS)
    for slot in OPENING_SLOTS:
        builds = builds.filter(F.col(slot) != UNKNOWN)
    counts = builds.groupBy(opening_keys).agg(
        F.count_distinct("match_id").alias("uses")
    )
    return counts.filter(F.col("uses") * one_in >= counts.agg(F.sum("uses")).scalar())


def _get_game_item_sets(inputs: Inputs, *columns: str) -> DataFrame:
    """Return the players' item sets for games with a known result, across all modes."""
    players = games.players(inputs, "player_champ", "win", *columns)
    return with_held_items(weighted_picks(players, *columns), inputs)
