"""Denormalized exports for tools that cannot join. Each export overwrites the previous one."""

from pyspark.sql import DataFrame, SparkSession

from scrimlake.functions.names import is_non_empty
from scrimlake.functions.rosters import TEAM_SIZE
from scrimlake.operators.joins import join_skewed, drop_duplicate_rows
from scrimlake.operators.partitions import use_fan_out_partition_size
from scrimlake.plans import games
from scrimlake.sources import storage
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import (
    BUILD_SLOTS,
    CHAMPS,
    ENEMY_SLOTS,
    STAT_COLUMNS,
    FRIEND_SLOTS,
    ITEMS,
    MATCHES,
    PURCHASE_TIMES,
    RUNES,
)

# Keep Parquet statistics for match columns only. Champions, items and stats vary widely within
# every page, so their statistics would add per-value overhead without enabling data skipping.
_MATCH_STATISTICS_OPTIONS = {
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    **{
        f"parquet.column.statistics.enabled#{column}": "true"
        for column in MATCHES.columns
    },
}


def wide_match_export(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Export `wide_matches`: matches, rosters, builds and stats joined on `match_id` only.

    Every build is paired with every champion's stats, so a typical match fans out to 100 rows.
    Columns that loads never populate are written but dropped from the returned DataFrame.
    """
    inputs = Inputs(spark, data_dir)
    stats = games.read_champion_stats(inputs, *STAT_COLUMNS).withColumnRenamed(
        "champ_name", "stat_champ"
    )
    builds = drop_duplicate_rows(inputs.read(ITEMS), ITEMS.key)
    builds = builds.withColumnRenamed("champ_name", "item_champ")
    matches = games.matches(inputs, *MATCHES.columns[1:])
    rosters = games.join_on_match(matches, inputs.read(CHAMPS).distinct())
    # Broadcasting the two large tables would leave the entire write to the few roster scan tasks.
    wide = (
        rosters.transform(games.join_on_match, stats.hint("merge"))
        .transform(games.join_on_match, builds.hint("merge"))
        .select(*rosters.columns, *builds.columns[1:], *stats.columns[1:])
    )
    path = storage.claim_output_path(spark, output_dir, "wide_matches")
    with use_fan_out_partition_size(spark, 2 * TEAM_SIZE):
        export = storage.save(wide, path, options=_MATCH_STATISTICS_OPTIONS)
    return export.drop("region", *PURCHASE_TIMES)


def match_scoreboard_export(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Export `scoreboards`: one row per roster slot, with that champion's build and stats."""
    inputs = Inputs(spark, data_dir)
    slots = [
        f"'{side}', {seat}, {slot}"
        for side, side_slots in (("friend", FRIEND_SLOTS), ("enemy", ENEMY_SLOTS))
        for seat, slot in enumerate(side_slots, start=1)
    ]
    unpivot_expr = (
        f"stack({len(slots)}, {', '.join(slots)}) AS (side, seat, champ_name)"
    )
    matches = games.matches(inputs, "patch_id", "datetime", "game_mode")
    slot_rows = (
        games.join_on_match(matches, inputs.read(CHAMPS).distinct())
        .selectExpr(*matches.columns, unpivot_expr)
        .filter(is_non_empty("champ_name"))
        .distinct()
    )
    key = list(ITEMS.key)
    # A left join only splits skewed partitions on its left side, but the skew may be in builds.
    # Add a null build for each slot that lacks one so that an inner join can be used instead.
    builds = inputs.read(ITEMS).select(*key, *RUNES, *BUILD_SLOTS)
    missing_keys = (
        slot_rows.select(key)
        .distinct()
        .join(builds.select(key).distinct(), key, "left_anti")
    )
    builds = builds.distinct().unionByName(missing_keys, allowMissingColumns=True)
    scoreboard = (
        slot_rows.transform(
            join_skewed, games.read_champion_stats(inputs, *STAT_COLUMNS), key, "left"
        )
        .transform(join_skewed, builds, key)
        .select(*slot_rows.columns, *RUNES, *BUILD_SLOTS, *STAT_COLUMNS)
    )
    return storage.save(
        scoreboard, storage.claim_output_path(spark, output_dir, "scoreboards")
    )
