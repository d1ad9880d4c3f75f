"""Data repair jobs. Each writes the full corrected table to a separate directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.rosters import STAT_FIELDS
from scrimlake.loading import rows
from scrimlake.operators.joins import MAX_BROADCAST_KEYS, join_skewed, never_broadcast
from scrimlake.operators.partitions import use_small_splits
from scrimlake.operators.ranking import first_per_key
from scrimlake.plans import games
from scrimlake.sources.catalogs import rune_lookup
from scrimlake.sources.documents import (
    read_landed_fetches,
    read_match_documents,
    parse_valid_fetches,
)
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import (
    CHAMP_STATS,
    STAT_COLUMNS,
    ITEMS,
    MATCHES,
    RUNES,
    declared_length,
)
from scrimlake.sources.storage import materialize
from scrimlake.sources.warehouse import Warehouse


def champ_stats_upsert(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert `champ_stats` from the latest valid fetch of each stored match.

    Returns the rows that were inserted or updated.
    """
    inputs = Inputs(spark, data_dir)
    key = list(CHAMP_STATS.key)
    target = Warehouse.apart_from(inputs, output_dir)
    existing = inputs.read(CHAMP_STATS).dropDuplicates(key)
    fetches = parse_valid_fetches(read_landed_fetches(inputs), STAT_FIELDS)
    latest = first_per_key(fetches, ["match_id"], [F.desc("fetch_id")])
    action = F.when(F.col("stored").isNull(), "insert").otherwise("update")
    changes = materialize(
        rows.extract_champion_stats(
            latest.join(games.matches(inputs), "match_id", "left_semi")
        )
        .join(
            existing.select(*key, F.struct(*STAT_COLUMNS).alias("stored")), key, "left"
        )
        .filter(~F.struct(*STAT_COLUMNS).eqNullSafe(F.col("stored")))
        .select(*key, action.alias("action"), *STAT_COLUMNS)
    )
    unchanged = existing.join(changes, key, "left_anti")
    target.replace(CHAMP_STATS, unchanged.unionByName(changes.drop("action")))
    return changes


def rune_repair_merge(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Correct the runes in stored builds from the landed match documents, where available.

    Legacy loads assigned the first participant's runes to every participant. A rune missing from
    the document keeps its existing value. Returns each change with the number of rows updated.

    Changes are detected using only the key and rune columns. Full build rows are shuffled at most
    once, and only if there are too many corrections to broadcast.
    """
    inputs = Inputs(spark, data_dir)
    key = list(ITEMS.key)
    target = Warehouse.apart_from(inputs, output_dir)
    source_runes = materialize(
        rows.champions(read_match_documents(inputs, ["perks"]))
        .withColumn("rune_names", rune_lookup(inputs))
        .select(
            *key,
            F.struct(*rows.first_rune_names(F.col("player"), "rune_names")).alias(
                "own"
            ),
        )
    )
    existing = inputs.read(ITEMS)
    existing_runes = existing.select(*key, *RUNES).toDF(
        *key, "old_primary", "old_secondary"
    )
    with use_small_splits(spark):
        changes = materialize(
            join_skewed(existing_runes, never_broadcast(source_runes), key)
            .withColumn("new_primary", F.coalesce("own.primary_rune", "old_primary"))
            .withColumn(
                "new_secondary", F.coalesce("own.secondary_rune", "old_secondary")
            )
            .filter(
                "NOT (new_primary <=> old_primary AND new_secondary <=> old_secondary)"
            )
            .groupBy(*existing_runes.columns, "new_primary", "new_secondary", "own")
            .agg(F.count("*").alias("rows_updated"))
        )
        apply_join_hint = (
            F.broadcast if changes.count() <= MAX_BROADCAST_KEYS else never_broadcast
        )
        corrections = apply_join_hint(changes.select(*key, "own").distinct())
        repaired = {rune: F.coalesce(f"own.{rune}", rune) for rune in RUNES}
        target.replace(
            ITEMS, join_skewed(existing, corrections, key, "left").withColumns(repaired)
        )
    return changes.drop("own")


def region_backfill(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Backfill null regions in `matches` from the match ID prefix, e.g. 'NW1' in 'NW1_4100933121'.

    A prefix too long for the column is skipped rather than truncated. Returns every match's region.
    """
    inputs = Inputs(spark, data_dir)
    has_valid_prefix = (F.instr("match_id", "_") - 1).between(
        1, declared_length("region")
    )
    prefix = F.when(has_valid_prefix, F.substring_index("match_id", "_", 1))
    filled = (
        inputs.read(MATCHES)
        .distinct()
        .withColumn("region", F.coalesce("region", prefix))
    )
    written = Warehouse.apart_from(inputs, output_dir).replace(MATCHES, filled)
    already_populated = games.matches(inputs, where=F.isnotnull("region")).withColumn(
        "known", F.lit(True)
    )
    is_backfilled = F.col("region").isNotNull() & F.col("known").isNull()
    return written.join(already_populated, "match_id", "left").select(
        "match_id", "region", is_backfilled.alias("backfilled")
    )
