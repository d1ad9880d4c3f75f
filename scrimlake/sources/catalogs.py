"""The publisher's item and rune catalogs, as DataFrames and as ID-to-name lookup maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.names import UNKNOWN
from scrimlake.sources.documents import read_json_body
from scrimlake.sources.inputs import Inputs
from scrimlake.sources.schemas import ITEM_CATALOGS, RUNE_CATALOGS

PINNED_RUNE_VERSION = "14.6.1"

# Parse item entries as strings first, so that one malformed entry does not affect the others.
_ITEM_SCHEMA = "struct<data map<string, string>>"
_RUNE_SCHEMA = (
    "array<struct<slots array<struct<runes array<struct<id int, name string>>>>>>"
)


def catalog_items(catalogs_df: DataFrame) -> DataFrame:
    """Return one row per catalog and item ID, keeping the last entry for duplicate IDs."""
    entries_df = (
        read_json_body(catalogs_df, _ITEM_SCHEMA)
        .filter("well_formed")
        .select(
            "list_position",
            "version",
            F.posexplode("doc.data").alias("place", "id", "entry"),
        )
        .withColumn("item_id", F.col("id").try_cast("int"))
        .filter(F.col("item_id").isNotNull())
    )
    name = F.from_json("entry", "name string")["name"]
    return entries_df.groupBy("list_position", "version", "item_id").agg(
        F.max_by(name, "place").alias("item_name")
    )


def latest_catalog_items(inputs: Inputs) -> DataFrame:
    """Return the items of the latest catalog, the first in the publisher's version list."""
    return catalog_items(inputs.read(ITEM_CATALOGS).orderBy("list_position").limit(1))


def catalog_runes(inputs: Inputs, version: str = PINNED_RUNE_VERSION) -> DataFrame:
    """Return one row per rune ID in a catalog, keeping the last entry for duplicate IDs."""
    catalog_df = inputs.read(RUNE_CATALOGS).filter(F.col("version") == version)
    slots = F.flatten(F.array_compact("doc.slots"))
    runes = F.flatten(F.array_compact(slots["runes"]))
    return (
        read_json_body(catalog_df, _RUNE_SCHEMA)
        .filter("well_formed")
        .select(F.posexplode(runes).alias("place", "rune"))
        .filter(F.col("rune.id").isNotNull())
        .groupBy(F.col("rune.id").alias("rune_id"))
        .agg(F.max_by("rune.name", "place").alias("rune_name"))
    )


def item_lookup(inputs: Inputs) -> Column:
    """Return the latest item catalog as a scalar map, no larger than its source document."""
    return _as_map(latest_catalog_items(inputs), "item_id", "item_name")


def rune_lookup(inputs: Inputs) -> Column:
    """Return the pinned rune catalog as a scalar map, no larger than its source document."""
    return _as_map(catalog_runes(inputs), "rune_id", "rune_name")


def item_name(lookup_col: str, item_id: Column) -> Column:
    """Look up an item's name, defaulting to 'Unknown' for an empty slot or an unnamed ID."""
    return F.coalesce(F.try_element_at(lookup_col, item_id), F.lit(UNKNOWN))


def rune_name(lookup_col: str, rune_id: Column) -> Column:
    """Look up a rune's name, defaulting to e.g. 'Unknown (6151)'. A null ID returns null."""
    fallback = F.concat(F.lit(f"{UNKNOWN} ("), rune_id.cast("string"), F.lit(")"))
    return F.coalesce(F.try_element_at(lookup_col, rune_id), fallback)


def _as_map(df: DataFrame, key_col: str, value_col: str) -> Column:
    return df.agg(
        F.map_from_entries(F.collect_list(F.struct(key_col, value_col)))
    ).scalar()
