"""Item win rates and build recommendations by slot."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.functions.names import UNKNOWN
from scrimlake.functions.rates import (
    weighted_games_and_wins,
    wilson_lower_bound,
    win_rate,
)
from scrimlake.operators.ranking import first_per_key, top_per_group
from scrimlake.plans import games
from scrimlake.plans.builds import unpivot_item_slots, weighted_picks, with_builds
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import BUILD_SLOTS, PLAYER_INFO
from scrimlake.sources.storage import materialize


def player_items(
    spark: SparkSession, data_dir: DataDir, champion: str | None = None
) -> DataFrame:
    """Return the input to the build analyses: each player's matchup, result and six items."""
    inputs = Inputs(spark, data_dir)
    players = inputs.read(PLAYER_INFO)
    if champion is not None:
        players = players.filter(F.col("player_champ") == champion)
    game_cols = ("match_id", "username", "player_champ", "opposing_champ", "win")
    return with_builds(players, inputs).select(*game_cols, *BUILD_SLOTS)


def champion_list(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return numbered menu entries for the champions and opponents that have build data."""
    inputs = Inputs(spark, data_dir)
    picks = (
        inputs.read(PLAYER_INFO).select(*games.PICK_KEY, "opposing_champ").distinct()
    )
    menu_window = Window.partitionBy("role").orderBy("champ")
    return (
        with_builds(picks, inputs)
        .selectExpr(
            "stack(2, 'player', player_champ, 'opponent', opposing_champ) AS (role, champ)"
        )
        .filter(F.col("champ").isNotNull())
        .distinct()
        .withColumn("menu_number", F.row_number().over(menu_window) - 1)
    )


def item_slot_win_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each item's win rate and rank per champion and build slot."""
    rank_window = Window.partitionBy("player_champ", "slot").orderBy(
        *_win_rate_sort_order()
    )
    rates = _slot_win_rates(Inputs(spark, data_dir), player_champ=None)
    return rates.withColumn("place", F.row_number().over(rank_window))


def best_build(
    spark: SparkSession, data_dir: DataDir, champion: str | None = None
) -> DataFrame:
    """Return the item with the highest win rate per slot, for one champion or all champions."""
    return (
        select_best_item_per_slot(
            _slot_win_rates(Inputs(spark, data_dir), player_champ=champion)
        )
        .select(
            "player_champ",
            "slot",
            F.format_string("ITEM%d", "slot").alias("slot_label"),
            "item",
            "games",
            "win_rate",
            F.format_string("%.2f%%", 100 * F.col("win_rate")).alias("win_rate_text"),
        )
        .orderBy("player_champ", "slot")
    )


def best_build_vs(
    spark: SparkSession,
    data_dir: DataDir,
    champion: str | None = None,
    opponent: str | None = None,
    count: int = 3,
) -> DataFrame:
    """Return the top `count` items by win rate per slot, for one lane matchup or all matchups."""
    rates = _slot_win_rates(
        Inputs(spark, data_dir), player_champ=champion, opposing_champ=opponent
    )
    slot_keys = ["player_champ", "opposing_champ", "slot"]
    top_items = top_per_group(rates, slot_keys, _win_rate_sort_order(), count)
    return top_items.select(*slot_keys, "place", "item", "games", "win_rate")


def best_build_backtest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run a monthly walk-forward backtest of the item recommendations.

    For every champion and slot, the item with the highest win rate over all earlier months is
    compared with the other items in the test month. Games are pre-aggregated, so downstream row
    counts are bounded by the number of months and the catalog sizes.
    """
    inputs = Inputs(spark, data_dir)
    slot_keys = ["player_champ", "slot"]
    match_months = games.matches(inputs, "datetime", where=games.is_dated()).selectExpr(
        "match_id", "trunc(date(datetime), 'month') AS month"
    )
    picks = games.join_on_match(weighted_picks(inputs.read(PLAYER_INFO)), match_months)
    item_counts = materialize(
        unpivot_item_slots(
            with_builds(picks, inputs), "month", "player_champ", "win", "weight"
        )
        .groupBy("month", *slot_keys, "item")
        .agg(*weighted_games_and_wins())
    )
    sums = F.sum("games").alias("games"), F.sum("wins").alias("wins")
    slot_totals = item_counts.groupBy("month", *slot_keys).agg(
        F.struct(*sums).alias("overall")
    )
    prior_rates = (
        slot_totals.join(item_counts.withColumnRenamed("month", "earlier"), slot_keys)
        .filter("earlier < month")
        .groupBy("month", *slot_keys, "item", "overall")
        .agg(*sums)
        .select("*", win_rate())
    )
    top_items = first_per_key(
        prior_rates, ["month", *slot_keys], _win_rate_sort_order()
    ).selectExpr(
        "month",
        *slot_keys,
        "item",
        "games AS past_games",
        "win_rate AS past_win_rate",
        "overall",
    )
    return (
        top_items.join(item_counts, ["month", *slot_keys, "item"], "left")
        .fillna(0, ["games", "wins"])
        .selectExpr(
            *top_items.drop("overall").columns,
            "games AS games_with",
            "overall.games - games AS games_without",
            "try_divide(wins, games) AS win_rate_with",
            "try_divide(overall.wins - wins, overall.games - games) AS win_rate_without",
        )
    )


def reliable_build(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Select up to six distinct items per champion with reliably high win rates.

    Items are scored by their Wilson lower bound to penalize small samples. Slots are filled
    greedily in order, each with its top-scoring item not already used in an earlier slot.
    """
    inputs = Inputs(spark, data_dir)
    full_matches = games.matches(inputs, where=games.is_full_length())
    player_games = games.join_on_match(
        games.players(inputs, "player_champ", "win"), full_matches
    )
    picks = weighted_picks(player_games)
    candidates = (
        unpivot_item_slots(with_builds(picks, inputs), *picks.columns)
        .filter(F.col("item") != UNKNOWN)
        .distinct()
        .groupBy("player_champ", "slot", "item")
        .agg(*weighted_games_and_wins())
        .filter("wins > 0")
        .withColumn("score", wilson_lower_bound())
    )
    # Earlier slots use at most five items, so the top six candidates per slot are sufficient.
    top_candidates = top_per_group(
        candidates,
        ["player_champ", "slot"],
        [F.desc("score"), "item"],
        len(BUILD_SLOTS),
    )
    option = F.struct("slot", "place", "item", "games", "wins", "score")
    build = F.aggregate("options", F.slice("options", 1, 0), _append_if_available)
    return (
        top_candidates.groupBy("player_champ")
        .agg(F.sort_array(F.collect_list(option)).alias("options"))
        .select("player_champ", F.inline(build))
        .drop("place")
    )


def select_best_item_per_slot(win_rates: DataFrame) -> DataFrame:
    """Return the row with the highest win rate for each champion and slot."""
    return first_per_key(win_rates, ["player_champ", "slot"], _win_rate_sort_order())


def _win_rate_sort_order() -> list[Column]:
    return [F.desc("win_rate"), F.asc("item")]


def _slot_win_rates(inputs: Inputs, **groups: str | None) -> DataFrame:
    """Aggregate games, wins and win rate by slot, item and the given `player_info` columns.

    Each column in `groups` is filtered to its value, or to non-null rows if the value is None.
    Duplicate source rows count as separate games, and 'Unknown' (an empty slot) counts as an item.
    """
    players = inputs.read(PLAYER_INFO)
    for column, value in groups.items():
        players = players.filter(
            F.isnotnull(column) if value is None else F.col(column) == value
        )
    picks = weighted_picks(
        players, *(column for column in groups if column not in games.PICK_KEY)
    )
    return (
        unpivot_item_slots(with_builds(picks, inputs), *groups, "win", "weight")
        .groupBy(*groups, "slot", "item")
        .agg(*weighted_games_and_wins())
        .select("*", win_rate())
    )


def _append_if_available(build: Column, option: Column) -> Column:
    slot_filled = F.array_contains(build["slot"], option["slot"])
    item_used = F.array_contains(build["item"], option["item"])
    return F.when(slot_filled | item_used, build).otherwise(
        F.concat(build, F.array(option))
    )
