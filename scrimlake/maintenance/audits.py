"""Read-only data quality checks for the warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.functions.names import normalize_name, is_non_empty
from scrimlake.functions.rates import sum_over_partition
from scrimlake.plans import games
from scrimlake.sources.documents import read_landed_fetches, parse_valid_fetches
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import (
    CHAMP_STATS,
    CHAMPS,
    ENEMY_SLOTS,
    FRIEND_SLOTS,
    ITEMS,
    MATCHES,
    PLAYER_INFO,
    RUNES,
    WAREHOUSE_TABLES,
    Table,
    declared_length,
)


def partial_load_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find matches that are partially loaded or have orphaned rows, and report what is missing.

    Every champion in a match's roster or player rows should have a build and stats. All five
    tables are unioned and aggregated to avoid joins.
    """
    inputs = Inputs(spark, data_dir)
    champ_exprs = {
        MATCHES: F.lit(None).cast("string"),
        PLAYER_INFO: F.col("player_champ"),
        CHAMPS: F.explode(F.array(*FRIEND_SLOTS, *ENEMY_SLOTS)),
        ITEMS: F.col("champ_name"),
        CHAMP_STATS: F.col("champ_name"),
    }
    source_dfs = (
        inputs.read(table).select(
            "match_id", champ.alias("champ"), F.lit(table.name).alias("source")
        )
        for table, champ in champ_exprs.items()
    )
    presence_flags = (
        F.bool_or(F.col("source") == table.name).alias(table.name)
        for table in champ_exprs
    )
    is_expected = is_non_empty("champ") & (F.col(PLAYER_INFO.name) | F.col(CHAMPS.name))
    return (
        reduce(DataFrame.union, source_dfs)
        .groupBy("match_id", "champ")
        .agg(*presence_flags)
        .groupBy("match_id")
        .agg(
            F.bool_or(MATCHES.name).alias("has_match"),
            F.bool_or(PLAYER_INFO.name).alias("has_player"),
            F.bool_or(CHAMPS.name).alias("has_roster"),
            F.count_if(is_expected & ~F.col(ITEMS.name)).alias("missing_items"),
            F.count_if(is_expected & ~F.col(CHAMP_STATS.name)).alias("missing_stats"),
        )
        .filter(
            "NOT (has_match AND has_player AND has_roster) OR missing_items + missing_stats > 0"
        )
    )


def copied_runes_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find matches where all champions with known runes (at least two) have identical runes.

    This indicates a legacy load that assigned the first participant's runes to every participant.
    A match is `repairable` if its document has landed; otherwise it must be fetched again.
    """
    inputs = Inputs(spark, data_dir)
    landed_ids = (
        parse_valid_fetches(read_landed_fetches(inputs)).select("match_id").distinct()
    )
    runes = inputs.read(ITEMS).select(*ITEMS.key, *RUNES).dropna().distinct()
    champ_counts = runes.groupBy("match_id").agg(
        F.count_distinct("champ_name").alias("champions")
    )
    return (
        runes.groupBy("match_id", *RUNES)
        .agg(F.count("*").alias("agreeing"))
        .filter("agreeing > 1")
        .transform(games.join_on_match, champ_counts)
        .filter("agreeing = champions")
        .transform(
            games.join_on_match,
            landed_ids.withColumn("repairable", F.lit(True)),
            "left",
        )
        .fillna({"repairable": False})
        .drop("agreeing")
    )


def text_length_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each string column's maximum length and how many rows exceed its declared length.

    Parquet accepts strings of any length, but a copy into a SQL warehouse would fail on these rows.
    `longest` is null for a column with no non-null values.
    """
    inputs = Inputs(spark, data_dir)

    def profile_lengths(table: Table) -> DataFrame:
        metrics = (
            F.struct(
                F.lit(table.name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(declared_length(column)).alias("declared_length"),
                F.max(F.length(column)).alias("longest"),
                F.count_if(F.length(column) > declared_length(column)).alias(
                    "rows_too_long"
                ),
            )
            for column, data_type in table.types.items()
            if data_type == "string"
        )
        return (
            inputs.read(table)
            .agg(F.array(*metrics).alias("found"))
            .select(F.inline("found"))
        )

    return reduce(DataFrame.union, map(profile_lengths, WAREHOUSE_TABLES))


def champ_spelling_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find champion names that differ only in case or leading and trailing spaces.

    These variants split a champion's statistics. Each is reported with its first and last played
    times and the `current_spelling`.
    """
    inputs = Inputs(spark, data_dir)
    latest_spelling = F.max_by("champ_name", F.struct("last_played", "champ_name"))
    return (
        games.read_champion_stats(inputs)
        .transform(games.join_on_match, games.matches(inputs, "datetime"), "left")
        .groupBy("champ_name")
        .agg(
            F.count("*").alias("match_count"),
            F.min("datetime").alias("first_played"),
            F.max("datetime").alias("last_played"),
        )
        .withColumn("folded", normalize_name("champ_name"))
        .withColumn("spellings", sum_over_partition(F.lit(1), "folded"))
        .withColumn(
            "current_spelling", latest_spelling.over(Window.partitionBy("folded"))
        )
        .filter("spellings > 1")
        .drop("folded", "spellings")
    )
