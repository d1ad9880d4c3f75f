"""Jobs that each build a single table from the landed data.

The five warehouse tables use the same pipeline as a full load, but parse only the fields they
need. Each job returns the table it wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.rosters import STAT_FIELDS, extract_stats
from scrimlake.loading.loader import Loader
from scrimlake.sources import storage
from scrimlake.sources.catalogs import (
    PINNED_RUNE_VERSION,
    catalog_runes,
    latest_catalog_items,
)
from scrimlake.sources.documents import DAMAGE_FIELD, read_match_documents
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import (
    CHAMP_STATS,
    CHAMPS,
    ITEMS,
    MATCH_DOCS,
    MATCHES,
    PLAYER_INFO,
    PURCHASE_TIMES,
    Table,
)
from scrimlake.sources.warehouse import Warehouse


def load_matches(
    spark: SparkSession, data_dir: DataDir, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `matches`: each match's patch, start time, duration and game mode category."""
    return _load_table(spark, data_dir, warehouse_dir, MATCHES)


def load_player_info(
    spark: SparkSession, data_dir: DataDir, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `player_info`: each tracked account's champion, result, lane and lane opponent."""
    return _load_table(spark, data_dir, warehouse_dir, PLAYER_INFO)


def load_champs(
    spark: SparkSession, data_dir: DataDir, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `champs`: five friendly and five enemy champions. Larger rosters are quarantined."""
    return _load_table(spark, data_dir, warehouse_dir, CHAMPS)


def load_items(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: str | None = None,
    first_runes_for_all: bool = False,
) -> DataFrame:
    """Build `items`: the names of each champion's final items and first rune in each style.

    `first_runes_for_all` reproduces legacy loads by assigning the first participant's runes to
    every participant. The null purchase time columns are dropped from the returned DataFrame.
    """
    options = {"first_runes_for_all": first_runes_for_all}
    return _load_table(spark, data_dir, warehouse_dir, ITEMS, **options).drop(
        *PURCHASE_TIMES
    )


def load_champ_stats(
    spark: SparkSession, data_dir: DataDir, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `champ_stats`: each champion's gold, kills, deaths, assists, creep score and vision."""
    return _load_table(spark, data_dir, warehouse_dir, CHAMP_STATS)


def parse_participants(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Build `participants`: one typed row per participant in each landed match, tracked or not."""
    fields = ("puuid", "teamId", "win", DAMAGE_FIELD, *STAT_FIELDS)
    player = F.col("player")
    participants = (
        read_match_documents(Inputs(spark, data_dir), fields)
        .select("*", F.posexplode("participants").alias("index", "player"))
        .select(
            "match_id",
            (F.col("index") + 1).alias("seat"),
            "fetch_id",
            "datetime",
            player["puuid"].alias("puuid"),
            player["championName"].alias("champ_name"),
            player["lane"].alias("lane"),
            player["teamId"].alias("team_id"),
            player["win"].alias("win"),
            *extract_stats(player),
            player[DAMAGE_FIELD].cast("long").alias("damage"),
        )
    )
    return storage.save(
        participants, storage.claim_output_path(spark, output_dir, "participants")
    )


def dim_items(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the item ID-to-name lookup table from the latest catalog."""
    return latest_catalog_items(Inputs(spark, data_dir)).select(
        "item_id", "item_name", "version"
    )


def dim_runes(
    spark: SparkSession, data_dir: DataDir, version: str = PINNED_RUNE_VERSION
) -> DataFrame:
    """Return the rune ID-to-name lookup table, defaulting to the loaders' catalog version."""
    return catalog_runes(Inputs(spark, data_dir), version)


def _load_table(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: str | None,
    table: Table,
    **options: bool
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    Loader(inputs, warehouse, tables=[table], **options).load(inputs.read(MATCH_DOCS))
    return warehouse.read(table)
