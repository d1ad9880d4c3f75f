"""Reports on the landed feed: account coverage, failures and pending fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.clock import SECONDS_PER_HOUR, epoch_seconds
from scrimlake.functions.names import normalize_name
from scrimlake.loading.loader import Loader
from scrimlake.operators.ranking import top_per_group
from scrimlake.operators.sequences import with_lag
from scrimlake.sources.accounts import filter_tracked, tracked_accounts
from scrimlake.sources.documents import (
    HTTP_OK,
    deduplicate_fetches,
    is_valid_fetch,
    read_landed_fetches,
    read_match_documents,
    parse_fetches,
)
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import (
    ACCOUNT_LOOKUPS,
    HISTORY_POLLS,
    MATCH_DOCS,
    MATCHES,
    QUARANTINE,
)
from scrimlake.sources.storage import materialize
from scrimlake.sources.warehouse import Warehouse


def resolve_accounts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve each normalized name and tag to the PUUID of its latest successful lookup, if any."""
    successful_lookup_id = F.when(F.col("puuid").isNotNull(), F.col("lookup_id"))
    return (
        Inputs(spark, data_dir)
        .read(ACCOUNT_LOOKUPS)
        .groupBy(
            normalize_name("game_name").alias("username"),
            normalize_name("tag_line").alias("tag"),
        )
        .agg(
            F.max_by("puuid", successful_lookup_id).alias("puuid"),
            (F.count("puuid") > 0).alias("resolved"),
            F.count("*").alias("lookups"),
        )
    )


def latest_matches(
    spark: SparkSession, data_dir: DataDir, count: int = 10
) -> DataFrame:
    """Return each tracked account's latest landed matches, regardless of the fetching account."""
    inputs = Inputs(spark, data_dir)
    puuid = F.explode(F.array_distinct("participants.puuid")).alias("puuid")
    participants = read_match_documents(inputs, ["puuid"]).select(
        "match_id", "datetime", puuid
    )
    tracked = filter_tracked(participants, inputs)
    latest = top_per_group(
        tracked, ["puuid"], [F.desc("datetime"), "match_id"], count, "recency"
    )
    return latest.select("puuid", "recency", "match_id", "datetime")


def quarantine_invalid_fetches(
    spark: SparkSession, data_dir: DataDir, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate all fetches without loading them, and quarantine invalid ones with a reason."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    Loader(inputs, warehouse, tables=()).load(inputs.read(MATCH_DOCS))
    return warehouse.read(QUARANTINE).select("fetch_id", "match_id", "status", "reason")


def load_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return fetch and match counts per fetching account for a load into an empty warehouse.

    Each inserted match is attributed to the account whose fetch is retained after deduplication.
    """
    inputs = Inputs(spark, data_dir)
    fetches = materialize(
        parse_fetches(read_landed_fetches(inputs), ["puuid"]).selectExpr(
            "fetch_id",
            "match_id",
            "puuid",
            "status",
            "defect",
            "participants.puuid AS players",
        )
    )
    fetch_counts = fetches.groupBy("puuid").agg(
        F.count("*").alias("fetches"),
        F.count("defect").alias("bad_fetches"),
        F.count_distinct(F.when(F.col("status") == HTTP_OK, F.col("match_id"))).alias(
            "seen"
        ),
    )
    participants = deduplicate_fetches(fetches.filter(is_valid_fetch())).selectExpr(
        "match_id", "puuid AS fetcher", "explode(players) AS puuid"
    )
    insert_counts = (
        filter_tracked(participants, inputs)
        .groupBy(F.col("fetcher").alias("puuid"))
        .agg(F.count_distinct("match_id").alias("inserted"))
    )
    return (
        fetch_counts.join(insert_counts, "puuid", "left")
        .join(tracked_accounts(inputs), "puuid", "left")
        .select(
            "puuid",
            "username",
            "fetches",
            "bad_fetches",
            F.col("seen").alias("matches_seen"),
            F.zeroifnull("inserted").alias("matches_inserted"),
        )
    )


def pending_fetches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the fetch backlog: polled matches that are not stored and have no valid fetch."""
    inputs = Inputs(spark, data_dir)
    polled = (
        _read_successful_polls(inputs)
        .select("puuid", "polled_at", F.explode("match_ids").alias("match_id"))
        .filter(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            F.min("polled_at").alias("first_listed_at"),
            F.count_distinct("puuid").alias("accounts"),
        )
    )
    fetch_attempts = (
        parse_fetches(read_landed_fetches(inputs))
        .groupBy("match_id")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("status", "fetch_id").alias("last_status"),
            F.bool_or(is_valid_fetch()).alias("landed"),
        )
    )
    return (
        polled.join(
            inputs.read(MATCHES).select("match_id").distinct(), "match_id", "left_anti"
        )
        .join(fetch_attempts, "match_id", "left")
        .filter(~F.col("landed").eqNullSafe(True))
        .withColumn("attempts", F.zeroifnull("attempts"))
        .drop("landed")
    )


def poll_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find polls that returned a full page of matches with no overlap with the previous poll.

    Matches played between the two polls may have been missed, so the account needs a backfill.
    """
    polls = _read_successful_polls(Inputs(spark, data_dir)).drop("status").distinct()
    poll = F.struct("poll_id", "polled_at", "match_ids")
    overlaps = F.arrays_overlap("match_ids", "previous.match_ids").eqNullSafe(True)
    seconds_between = epoch_seconds("polled_at") - epoch_seconds("previous.polled_at")
    return (
        with_lag(polls, ["puuid"], ["polled_at", "poll_id"], poll, "previous")
        .filter(
            F.col("previous").isNotNull() & (F.size("match_ids") >= F.col("requested"))
        )
        .filter(~overlaps)
        .select(
            "poll_id",
            "puuid",
            "polled_at",
            F.col("previous.poll_id").alias("previous_poll_id"),
            (seconds_between.cast("double") / SECONDS_PER_HOUR).alias("hours_between"),
        )
    )


def _read_successful_polls(inputs: Inputs) -> DataFrame:
    return (
        inputs.read(HISTORY_POLLS)
        .filter(F.col("status") == HTTP_OK)
        .dropna(subset="match_ids")
    )
