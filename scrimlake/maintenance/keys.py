"""Deduplicate tables by key and write the results to a separate directory."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.names import normalize_name
from scrimlake.operators.joins import (
    MAX_BROADCAST_KEYS,
    join_null_safe,
    join_skewed,
    never_broadcast,
)
from scrimlake.operators.partitions import use_small_splits
from scrimlake.operators.ranking import first_per_key
from scrimlake.session import run_concurrently
from scrimlake.sources import storage
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import (
    ACCOUNT_LOOKUPS,
    PLAYER_INFO,
    WAREHOUSE_TABLES,
    Table,
)
from scrimlake.sources.warehouse import Warehouse


def enforce_keys(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the five tables on their declared keys and report the duplicate keys.

    When rows with the same key conflict, one is kept intact and the rest go to `dropped/<table>`.
    """
    inputs = Inputs(spark, data_dir)
    target = Warehouse.apart_from(inputs, output_dir)
    jobs = [partial(_enforce_key, table, inputs, target) for table in WAREHOUSE_TABLES]
    with use_small_splits(spark):
        return reduce(DataFrame.union, run_concurrently(spark, jobs))


def merge_usernames(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Normalize usernames in `player_info`, deduplicate it, and return a summary per username.

    An `accounts` value above 1 means the username's statistics combine multiple players.
    """
    inputs = Inputs(spark, data_dir)
    normalized = inputs.read(PLAYER_INFO).withColumns(
        {"spelling": F.col("username"), "username": normalize_name("username")}
    )
    merged = Warehouse.apart_from(inputs, output_dir).replace(
        PLAYER_INFO, first_per_key(normalized, PLAYER_INFO.key, ["spelling"])
    )
    before = normalized.groupBy("username").agg(
        F.count_distinct("spelling").alias("spellings"),
        F.count("*").alias("rows_before"),
    )
    after = merged.groupBy("username").agg(F.count("*").alias("rows_after"))
    accounts = (
        inputs.read(ACCOUNT_LOOKUPS)
        .groupBy(normalize_name("game_name").alias("username"))
        .agg(F.count_distinct("puuid").alias("accounts"))
    )
    return (
        before.join(after, "username")
        .join(accounts, "username", "left")
        .fillna({"accounts": 0})
    )


def _enforce_key(table: Table, inputs: Inputs, target: Warehouse) -> DataFrame:
    """Deduplicate one table. Matches without duplicate keys are copied without comparing rows."""
    key = list(table.key)
    # A deterministic order keeps the same row on every rerun and prefers non-null values.
    sort_order = [
        F.asc_nulls_last(column) for column in table.columns if column not in key
    ]
    unique_rows, candidates = _split_by_duplicate_keys(inputs.read(table), key)
    variants = storage.materialize(candidates.groupBy(table.columns).count())
    key_counts = variants.groupBy(key).agg(
        F.sum("count").alias("copies"), F.count("*").alias("variants")
    )

    def write_deduplicated() -> None:
        deduplicated = first_per_key(variants, key, sort_order).drop("count")
        target.replace(table, unique_rows.unionByName(deduplicated))

    def write_dropped() -> None:
        conflicting_keys = never_broadcast(key_counts.filter("variants > 1"))
        conflicting_rows = join_skewed(variants, conflicting_keys, key, "left_semi")
        retained = first_per_key(conflicting_rows, key, sort_order)
        dropped = join_null_safe(conflicting_rows, retained, table.columns, "left_anti")
        path = storage.claim_output_path(
            inputs.spark, target.root, f"dropped/{table.name}"
        )
        storage.save(dropped.select(table.columns), path)

    run_concurrently(inputs.spark, [write_deduplicated, write_dropped])
    return key_counts.filter("copies > 1").select(
        F.lit(f"stored_{table.name}").alias("table_name"),
        "match_id",
        _secondary_key(table).alias("sub_key"),
        "copies",
        "variants",
        F.lit(1).cast("long").alias("rows_after"),
    )


def _split_by_duplicate_keys(
    df: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into matches with no duplicate keys and the rest, including null match IDs."""
    duplicate_keys = df.groupBy(key).count().filter("count > 1")
    affected_matches = storage.materialize(
        duplicate_keys.selectExpr("match_id", "true AS repeats").distinct()
    )
    if affected_matches.count() <= MAX_BROADCAST_KEYS:
        flagged = df.join(F.broadcast(affected_matches), "match_id", "left")
    else:
        joined = join_skewed(
            df, never_broadcast(affected_matches), ["match_id"], "left"
        )
        flagged = storage.materialize(joined)
    needs_dedup = F.isnotnull("repeats") | F.isnull("match_id")
    return flagged.filter(~needs_dedup).drop("repeats"), flagged.filter(
        needs_dedup
    ).drop("repeats")


def _secondary_key(table: Table) -> Column:
    return F.col(table.key[1]) if len(table.key) > 1 else F.lit("")
