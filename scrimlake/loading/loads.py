"""Bulk, incremental and full refresh loads of the warehouse.

Each job writes to `warehouse_dir`, or to a new shared directory if omitted. Jobs that depend on
existing rows first import the input's stored tables, unless the warehouse already has its own.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.names import normalize_name
from scrimlake.functions.rosters import deduplicate_by_field
from scrimlake.loading.loader import Loader, LoadReport, TableReader
from scrimlake.operators.joins import join_skewed, filter_new_rows, never_broadcast
from scrimlake.operators.ranges import build_range_filter
from scrimlake.operators.ranking import require_positive, top_per_group
from scrimlake.plans import games
from scrimlake.sources import storage
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import (
    CHAMP_STATS,
    CHAMPS,
    ITEMS,
    MATCH_DOCS,
    MATCHES,
    PLAYER_INFO,
    WAREHOUSE_TABLES,
)
from scrimlake.sources.warehouse import Warehouse

_WATERMARK = "newest_match"
_ACCOUNT_WATERMARKS = "account_marks"


def bulk_load(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: str | None = None,
    latest_games: int | None = None,
) -> DataFrame:
    """Backfill the five warehouse tables with all landed matches of tracked accounts.

    If `latest_games` is set, loads only matches among the latest N of at least one tracked account.
    Returns each stored match with its row counts in the other four tables.
    """
    if latest_games is not None:
        require_positive(latest_games)

    def filter_matches(matches: DataFrame, _: TableReader) -> DataFrame:
        return (
            _filter_latest_matches(matches, latest_games) if latest_games else matches
        )

    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    Loader(inputs, warehouse).load(inputs.read(MATCH_DOCS), filter_matches)
    return count_rows_per_match(warehouse)


def incremental_load(
    spark: SparkSession, data_dir: DataDir, warehouse_dir: str | None = None
) -> DataFrame:
    """Append matches that started after the watermark, the latest stored match start time.

    Returns the appended matches and the watermark used.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    report, watermark = load_after_mark(Inputs(spark, data_dir), warehouse)
    return warehouse.read(MATCHES, report.load_id).select(
        "match_id", "datetime", "patch_id", "game_duration", watermark.alias("mark")
    )


def incremental_load_per_account(
    spark: SparkSession, data_dir: DataDir, warehouse_dir: str | None = None
) -> DataFrame:
    """Load incrementally with a watermark per username so lagging or new accounts miss no matches.

    Returns the appended player rows. `behind_global_mark` flags rows that a single global watermark
    would have skipped.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.import_stored(inputs)
    pending_path = storage.new_staging_path(spark)

    with warehouse.pinned(
        _ACCOUNT_WATERMARKS,
        _compute_account_watermarks(warehouse),
        MATCHES,
        PLAYER_INFO,
    ) as watermarks:

        def with_pending_accounts(matches: DataFrame, stored: TableReader) -> DataFrame:
            players = F.inline(deduplicate_by_field("tracked", "username"))
            incoming = (
                matches.select("match_id", "datetime", players)
                .transform(join_skewed, watermarks, ["username"], "left")
                .filter(_is_after_watermark(F.col("mark")))
            )
            new_rows = filter_new_rows(
                incoming, _select_player_keys(stored(PLAYER_INFO)), PLAYER_INFO.key
            )
            pending = storage.save(new_rows, pending_path)
            accounts = F.collect_list(F.struct("seat", "puuid", "username")).alias(
                "tracked"
            )
            return matches.drop("tracked").join(
                pending.groupBy("match_id").agg(accounts), "match_id"
            )

        loader = Loader(
            inputs, warehouse, written_last=PLAYER_INFO, fold_stored_usernames=True
        )
        report = loader.load(inputs.read(MATCH_DOCS), with_pending_accounts)

    global_watermark = (
        watermarks.filter(F.col("username").isNull()).select("mark").scalar()
    )
    return (
        warehouse.read(PLAYER_INFO, report.load_id)
        .join(spark.read.parquet(pending_path), list(PLAYER_INFO.key))
        .select("match_id", "username", "datetime", "mark")
        .withColumn("behind_global_mark", ~_is_after_watermark(global_watermark))
    )


def append_missing_rows(
    spark: SparkSession, data_dir: DataDir, warehouse_dir: str | None = None
) -> DataFrame:
    """Run an insert-only merge by key to load late-arriving matches and complete partial loads.

    Returns the number of rows added per table and match.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.import_stored(inputs)
    report = Loader(inputs, warehouse, fold_stored_usernames=True).load(
        inputs.read(MATCH_DOCS)
    )
    return (
        _match_ids_by_table(warehouse, report.load_id)
        .groupBy("table_name", "match_id")
        .agg(F.count("*").alias("rows_added"))
    )


def full_refresh_load(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: str | None = None,
    reset: bool = False,
) -> DataFrame:
    """Truncate the five warehouse tables and reload them from the landed documents.

    Raises ValueError unless `reset` is set. Returns each table's row count before and after.
    """
    if not reset:
        raise ValueError("A full refresh empties the warehouse; set reset to confirm.")
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.import_stored(inputs)
    rows_before = {table: warehouse.read(table).count() for table in WAREHOUSE_TABLES}
    Loader(inputs, warehouse).load(inputs.read(MATCH_DOCS), reset=True)
    table_counts = (
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(rows_before[table]).cast("long").alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.count_distinct("match_id").alias("matches_after"),
        )
        for table in WAREHOUSE_TABLES
    )
    return reduce(DataFrame.union, table_counts)


def full_refresh_rehearsal(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Dry-run a full refresh against a new copy of the stored tables."""
    return full_refresh_load(spark, data_dir, warehouse_dir=None, reset=True)


def unstored_matches(matches: DataFrame, stored: TableReader) -> DataFrame:
    """Return the matches that are not yet in the warehouse."""
    return filter_new_rows(matches, stored(MATCHES), MATCHES.key)


def load_after_mark(inputs: Inputs, warehouse: Warehouse) -> tuple[LoadReport, Column]:
    """Append new matches after the global watermark, and return the load report and watermark."""
    warehouse.import_stored(inputs)
    with warehouse.pinned(_WATERMARK, _compute_global_watermark(warehouse)) as pinned:
        watermark = pinned.scalar()
        loader = Loader(inputs, warehouse)
        report = loader.load(
            inputs.read(MATCH_DOCS),
            unstored_matches,
            where=_is_after_watermark(watermark),
        )
    return report, watermark


def count_rows_per_match(warehouse: Warehouse) -> DataFrame:
    """Return each stored match's start time and its row counts in the other four tables."""
    tables = {
        "player_rows": PLAYER_INFO,
        "roster_rows": CHAMPS,
        "item_rows": ITEMS,
        "stat_rows": CHAMP_STATS,
    }
    counts = (
        F.count_if(F.col("table_name") == t.name).alias(name)
        for name, t in tables.items()
    )
    counts_per_match = _match_ids_by_table(warehouse).groupBy("match_id").agg(*counts)
    start_times = warehouse.read(MATCHES).select("match_id", "datetime").distinct()
    return start_times.join(counts_per_match, "match_id")


def _select_player_keys(player_info: DataFrame) -> DataFrame:
    return player_info.select("match_id", normalize_name("username").alias("username"))


def _compute_account_watermarks(warehouse: Warehouse) -> DataFrame:
    """Return the latest match start per username, plus the global watermark under a null username.

    As long as the tables are append-only, the previous watermarks are advanced incrementally by
    reading only the matches added to either table since the last run.
    """
    matches = warehouse.read(MATCHES)
    players = warehouse.read(PLAYER_INFO)
    previous = []
    deltas = [
        warehouse.added_since_pin(_ACCOUNT_WATERMARKS, table)
        for table in (MATCHES, PLAYER_INFO)
    ]
    if all(df is not None for df in deltas):
        changed_ids = reduce(DataFrame.union, (df.select("match_id") for df in deltas))
        range_filter = build_range_filter(changed_ids, "match_id")
        matches = matches.filter(range_filter)
        players = players.filter(range_filter)
        previous = [warehouse.last_pinned(_ACCOUNT_WATERMARKS)]
    start_times = matches.select("match_id", F.col("datetime").alias("mark"))
    per_account = games.join_on_match(
        _select_player_keys(players), never_broadcast(start_times.distinct())
    )
    overall = start_times.selectExpr("string(NULL) AS username", "max(mark) AS mark")
    candidates = reduce(
        DataFrame.unionByName, [per_account.drop("match_id"), overall, *previous]
    )
    return candidates.groupBy("username").agg(F.max("mark").alias("mark"))


def _compute_global_watermark(warehouse: Warehouse) -> DataFrame:
    """Return the latest match start time, using the previous watermark to skip older files."""
    start_times = warehouse.read(MATCHES).select("datetime")
    previous = warehouse.last_pinned(_WATERMARK)
    if previous is not None:
        (watermark,) = previous.selectExpr("string(mark)").first()
        recent = start_times.filter(
            F.col("datetime") >= F.lit(watermark).cast("timestamp_ntz")
        )
        start_times = start_times if recent.isEmpty() else recent
    return start_times.agg(F.max("datetime").alias("mark"))


def _is_after_watermark(watermark: Column) -> Column:
    """Check whether a match started after the watermark. A null watermark excludes no rows."""
    return F.coalesce(F.col("datetime") > watermark, F.lit(True))


def _filter_latest_matches(matches: DataFrame, count: int) -> DataFrame:
    participants = matches.select(
        "match_id",
        "datetime",
        F.explode(F.array_distinct("tracked.puuid")).alias("puuid"),
    )
    latest = top_per_group(
        participants, ["puuid"], [F.desc("datetime"), "match_id"], count
    )
    return matches.join(latest, "match_id", "left_semi")


def _match_ids_by_table(warehouse: Warehouse, load_id: str | None = None) -> DataFrame:
    dfs = (
        warehouse.read(table, load_id).select(
            F.lit(table.name).alias("table_name"), "match_id"
        )
        for table in WAREHOUSE_TABLES
    )
    return reduce(DataFrame.union, dfs)
