"""Streaming ingestion and health monitoring of incoming fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.clock import SECONDS_PER_DAY, hour_start, add_seconds
from scrimlake.loading.loader import Loader, TableReader
from scrimlake.loading.loads import count_rows_per_match
from scrimlake.loading.validation import UNTRACKED
from scrimlake.operators.joins import filter_new_rows
from scrimlake.sources.documents import HTTP_OK, is_valid_fetch, parse_fetches
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import MATCH_DOCS, MATCHES, QUARANTINE, Table
from scrimlake.sources.upsert_table import UpsertTable
from scrimlake.sources.warehouse import Warehouse
from scrimlake.streaming.runner import FILES_PER_BATCH, drain, keep_current

HTTP_TOO_MANY_REQUESTS = 429

FETCH_HEALTH = Table(
    "fetch_health",
    {
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(
            ("fetches", "failed", "throttled", "unusable", "stale"), "bigint"
        ),
    },
    key=("hour_start",),
)


def stream_load(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream documents into the five warehouse tables, using each match's first valid fetch.

    The stream is stateless, because the warehouse is the source of truth for what has been loaded.
    A match whose first valid fetch had no tracked accounts is quarantined and stays excluded; after
    tracking new accounts, backfill such matches with `append_missing_rows`. Returns each stored
    match with its row counts in the other four tables.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        def filter_unprocessed(
            matches_df: DataFrame, read_table: TableReader
        ) -> DataFrame:
            untracked_df = read_table(QUARANTINE).filter(F.col("reason") == UNTRACKED)
            # A replayed batch finds its own later fetches in quarantine. Exclude them so that they
            # do not mark a match as processed.
            prior_untracked_df = untracked_df.join(
                batch_df.select("fetch_id"), "fetch_id", "left_anti"
            )
            processed_df = (
                read_table(MATCHES)
                .select("match_id")
                .union(prior_untracked_df.select("match_id"))
            )
            return filter_new_rows(matches_df, processed_df, MATCHES.key)

        Loader(inputs, warehouse, fold_stored_usernames=True).load(
            batch_df, filter_unprocessed
        )

    drain(
        inputs.stream(MATCH_DOCS, files_per_batch),
        f"{warehouse.root}/_checkpoint",
        load_batch,
    )
    return count_rows_per_match(warehouse)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain `fetch_health`: hourly counts of failed, throttled, unusable and stale fetches.

    A fetch is unusable if the API returned HTTP 200 but the document failed validation. It is stale
    if it is valid but was fetched more than a day after its match started.
    """
    is_http_ok = F.col("status").eqNullSafe(HTTP_OK)
    is_late = F.col("fetched_at") > add_seconds("datetime", SECONDS_PER_DAY)
    hourly_counts_df = (
        parse_fetches(Inputs(spark, data_dir).stream(MATCH_DOCS, files_per_batch))
        .groupBy(hour_start("fetched_at").alias("hour_start"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(~is_http_ok).alias("failed"),
            F.count_if(F.col("status") == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
            F.count_if(is_http_ok & ~is_valid_fetch()).alias("unusable"),
            F.count_if(is_valid_fetch() & is_late).alias("stale"),
        )
    )
    return keep_current(UpsertTable(spark, output_dir, FETCH_HEALTH), hourly_counts_df)
