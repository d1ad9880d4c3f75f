"""Item and champion trends across patches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.functions.names import (
    UNKNOWN,
    is_non_empty,
    patch_sort_key,
    extract_patch,
)
from scrimlake.functions.rates import games_and_wins, sum_over_partition, win_rate
from scrimlake.plans import games
from scrimlake.sources.catalogs import catalog_items
from scrimlake.sources.documents import ITEM_FIELDS, read_match_documents
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import BUILD_SLOTS, ITEM_CATALOGS

EMPTY_SLOT_ID = 0


def item_catalog_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List items added, removed or renamed in each catalog; these changes fragment item stats."""
    catalogs = Inputs(spark, data_dir).read(ITEM_CATALOGS)
    newer_versions = F.filter(
        "versions", lambda v: v["list_position"] < F.col("list_position")
    )
    # Emit each entry twice: as the new state of its catalog and the old state of the next one.
    states = "stack(2, struct(list_position, version), true, successor, false) AS (catalog, is_new)"
    is_new = F.col("is_new")
    change_type = F.when(F.bool_and(is_new), "added").when(
        F.bool_and(~is_new), "removed"
    )
    return (
        catalog_items(catalogs)
        .withColumn("versions", _collect_catalog_versions(catalogs))
        .withColumn("successor", F.array_max(newer_versions))
        .selectExpr("item_id", "item_name", "array_max(versions) AS oldest", states)
        .filter("catalog != oldest")
        .groupBy("catalog.list_position", "item_id", "catalog.version")
        .agg(
            change_type.otherwise("renamed").alias("change"),
            F.max(F.when(~is_new, F.col("item_name"))).alias("old_name"),
            F.max(F.when(is_new, F.col("item_name"))).alias("new_name"),
        )
        .filter("change != 'renamed' OR NOT old_name <=> new_name")
    )


def item_usage_by_patch(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each item's pick rate and win rate per patch, over all match document participants.

    Items are grouped by id, which is stable across renames. Names come from the latest catalog at
    or before the patch.
    """
    inputs = Inputs(spark, data_dir)
    catalogs = inputs.read(ITEM_CATALOGS)
    build_fields = ITEM_FIELDS[: len(BUILD_SLOTS)]
    # Add the empty slot id to every participant, so its row gives the patch's participant count.
    item_ids = F.array_distinct(F.array(F.lit(EMPTY_SLOT_ID), *build_fields))
    n_participants = F.when(F.col("item_id") == EMPTY_SLOT_ID, F.col("holders"))
    eligible_versions = F.filter(
        "versions", lambda v: patch_sort_key(v["version"]) <= patch_sort_key("patch_id")
    )
    return (
        read_match_documents(inputs, ["win", *build_fields])
        .select("patch_id", F.inline("participants"))
        .select("patch_id", "win", F.explode(item_ids).alias("item_id"))
        .groupBy("patch_id", "item_id")
        .agg(
            F.count("*").alias("holders"),
            F.avg(F.col("win").cast("int")).alias("win_rate"),
        )
        .withColumn(
            "pick_rate",
            F.col("holders") / sum_over_partition(n_participants, "patch_id"),
        )
        .filter(F.col("item_id") != EMPTY_SLOT_ID)
        .withColumn("versions", _collect_catalog_versions(catalogs))
        .withColumn("list_position", F.array_min(eligible_versions["list_position"]))
        .join(catalog_items(catalogs), ["list_position", "item_id"], "left")
        .fillna({"item_name": UNKNOWN})
        .select("patch_id", "item_id", "item_name", "holders", "pick_rate", "win_rate")
    )


def champ_patch_trends(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each champion's ranked pick and win rates per patch, with its prior patch's rates."""
    inputs = Inputs(spark, data_dir)
    is_valid_patch = patch_sort_key("patch_id").isNotNull() & (
        extract_patch("patch_id") == F.col("patch_id")
    )
    window = Window.partitionBy("player_champ").orderBy(
        patch_sort_key("patch_id"), "patch_id"
    )
    lag_cols = ("patch_id", "pick_rate", "win_rate")
    return (
        games.players(inputs, "player_champ", "win")
        .filter(games.is_decided() & is_non_empty("player_champ"))
        .transform(
            games.join_on_match,
            games.matches(inputs, "patch_id", where=games.is_ranked()),
        )
        .groupBy("player_champ", "patch_id")
        .agg(*games_and_wins())
        .withColumn(
            "pick_rate", F.col("games") / sum_over_partition("games", "patch_id")
        )
        .filter(is_valid_patch)
        .select("player_champ", "patch_id", "games", "pick_rate", win_rate())
        .withColumns(
            {f"previous_{name}": F.lag(name).over(window) for name in lag_cols}
        )
    )


def _collect_catalog_versions(catalogs: DataFrame) -> Column:
    """Return a scalar subquery that collects all published catalog versions into an array."""
    return catalogs.agg(F.collect_list(F.struct("list_position", "version"))).scalar()
