"""Persisted ranked win rate tables, built by full refresh or incremental monthly upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.rates import games_and_wins, win_rate_pct
from scrimlake.operators.joins import join_null_safe
from scrimlake.plans import games
from scrimlake.sources import storage
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import MATCHES, PLAYER_INFO, Table
from scrimlake.sources.upsert_table import UpsertTable

STORED_WIN_RATE_COLUMN = "win_rate%"
UNDATED_BATCH = "undated"

# `batches` holds each batch's contribution to a row's totals. Merging a batch replaces its
# contribution, so replays are idempotent and a month with new data can simply be merged again.
PATCH_WIN_RATES = Table(
    "patch_win_rates",
    {
        "patch_id": "string",
        "player_champ": "string",
        "games": "bigint",
        "wins": "bigint",
        "win_rate_pct": "double",
        "last_played": "timestamp_ntz",
        "batches": (
            "array<struct<batch string, games bigint, wins bigint, last_played timestamp_ntz>>"
        ),
    },
    key=("patch_id", "player_champ"),
)


def champ_win_rates(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the `champ_winrates` table with each champion's win percentage in ranked games.

    Source rows are not deduplicated, so a match that was loaded twice is counted again.
    """
    inputs = Inputs(spark, data_dir)
    win_rates = aggregate_ranked_results(
        inputs.read(PLAYER_INFO), inputs.read(MATCHES)
    ).select(
        "player_champ",
        win_rate_pct().alias(STORED_WIN_RATE_COLUMN),
        F.col("games").alias("games_played"),
    )
    table = storage.save(
        win_rates, storage.claim_output_path(spark, output_dir, "champ_winrates")
    )
    return table.withColumnRenamed(STORED_WIN_RATE_COLUMN, "win_rate_pct")


def win_rate_merge(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Incrementally update the `patch_win_rates` table, one calendar month per batch.

    The warehouse is read once, for all months or from `since` (e.g. '2024-05') onward. Months that
    are already up to date are skipped, so an interrupted run resumes where it stopped.
    """
    inputs = Inputs(spark, data_dir)
    target = UpsertTable(spark, output_dir, PATCH_WIN_RATES)
    match_filter = games.is_ranked()
    if since:
        match_filter &= F.col("datetime") >= F.lit(f"{since}-01").cast("timestamp_ntz")
    ranked = games.matches(inputs, "patch_id", "datetime", where=match_filter)
    month = F.trunc(F.col("datetime").cast("date"), "month").cast("string")
    totals = storage.materialize(
        games.players(inputs, "player_champ", "win")
        .filter(games.is_decided())
        .transform(games.join_on_match, ranked)
        .groupBy(
            F.coalesce(month, F.lit(UNDATED_BATCH)).alias("batch"), *PATCH_WIN_RATES.key
        )
        .agg(*games_and_wins(), F.max("datetime").alias("last_played"))
    )
    stored = target.read().select(*PATCH_WIN_RATES.key, F.inline("batches"))
    stored = stored.select(totals.columns)
    if since:
        stored = stored.filter(
            (F.col("batch") >= since) & (F.col("batch") != UNDATED_BATCH)
        )
    pending = (
        totals.subtract(stored)
        .union(stored.subtract(totals))
        .select("batch")
        .distinct()
    )
    for (batch,) in sorted(pending.collect()):
        merge_win_rate_batch(target, batch, totals.filter(F.col("batch") == batch))
    return target.read().drop("batches")


def merge_win_rate_batch(target: UpsertTable, batch: str, totals: DataFrame) -> None:
    """Upsert one named batch's `games`, `wins` and `last_played` per patch and champion.

    Contributions from an earlier version of the batch are removed. Rows left with none are deleted.
    """
    key = PATCH_WIN_RATES.key
    contributions = target.read().select(*key, F.inline("batches"))
    previous_keys = contributions.filter(F.col("batch") == batch).select(*key)
    affected_keys = previous_keys.union(totals.select(*key))
    updates = (
        join_null_safe(
            contributions.filter(F.col("batch") != batch),
            affected_keys,
            key,
            "left_semi",
        )
        .unionByName(totals.withColumn("batch", F.lit(batch)))
        .groupBy(*key)
        .agg(
            F.sum("games").alias("games"),
            F.sum("wins").alias("wins"),
            F.max("last_played").alias("last_played"),
            F.collect_list(F.struct("batch", "games", "wins", "last_played")).alias(
                "batches"
            ),
        )
        .select("*", win_rate_pct())
    )
    target.upsert(target.replacing(previous_keys, updates), target.last_batch() + 1)


def aggregate_ranked_results(player_info: DataFrame, matches: DataFrame) -> DataFrame:
    """Count decided ranked `games` and `wins` per champion, including duplicate rows.

    Both sides are pre-aggregated and their counts multiplied, which avoids a many-to-many join.
    """
    ranked = (
        matches.filter(games.is_ranked())
        .groupBy("match_id")
        .agg(F.count("*").alias("copies"))
    )
    return (
        player_info.groupBy(*games.PICK_KEY)
        .agg(F.count("win").alias("games"), F.count_if("win").alias("wins"))
        .transform(games.join_on_match, ranked)
        .groupBy("player_champ")
        .agg(
            *(
                F.sum(F.col(name) * F.col("copies")).alias(name)
                for name in ("games", "wins")
            )
        )
    )
