"""Tracked accounts whose matches are ingested."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.names import normalize_name
from scrimlake.operators.joins import join_skewed
from scrimlake.sources.inputs import Inputs
from scrimlake.sources.schemas import ACCOUNT_LOOKUPS


def tracked_accounts(inputs: Inputs) -> DataFrame:
    """Return one row per resolved `puuid`, with the normalized `username` from its latest lookup.

    The table grows with the player base, so it has no broadcast hint: Spark broadcasts it
    only while it is below the auto-broadcast threshold.
    """
    return (
        inputs.read(ACCOUNT_LOOKUPS)
        .filter(F.col("puuid").isNotNull())
        .groupBy("puuid")
        .agg(normalize_name(F.max_by("game_name", "lookup_id")).alias("username"))
    )


def filter_tracked(df: DataFrame, inputs: Inputs) -> DataFrame:
    """Return the rows whose `puuid` belongs to a tracked account."""
    return join_skewed(df, tracked_accounts(inputs), ["puuid"], "left_semi")
