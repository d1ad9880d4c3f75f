"""Identify fetches that cannot be fully loaded and assign a quarantine reason."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.rosters import fits_roster
from scrimlake.loading.rows import TRACKING_FIELDS, with_tracked_participants
from scrimlake.operators.joins import MAX_BROADCAST_KEYS
from scrimlake.operators.partitions import ensure_min_parallelism
from scrimlake.sources.documents import is_valid_fetch, parse_fetches
from scrimlake.sources.schemas import QUARANTINE

UNTRACKED = "untracked"


def flag_suspect_fetches(fetches: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse fetches, flag potentially invalid ones as `suspect`, and null out `body` for the rest.

    The quarantine table needs raw bodies, but full validation joins on every participant, and
    bodies are too large to carry through that join. A valid fetch for a tracked account needs no
    further checks if the account is a participant and the roster fits whichever team is treated as
    friendly. This covers nearly all fetches.
    """
    passes_precheck = (
        is_valid_fetch()
        & F.array_contains("participants.puuid", F.col("puuid"))
        & F.forall(F.array_distinct("participants.teamId"), fits_roster)
    )
    return (
        parse_fetches(
            ensure_min_parallelism(fetches, "fetch_id"), (*TRACKING_FIELDS, *fields)
        )
        .withColumn("suspect", ~passes_precheck.eqNullSafe(True))
        .withColumn("body", F.when(F.col("suspect"), F.col("body")))
    )


def build_quarantine_rows(
    fetches: DataFrame, prechecked: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build quarantine rows with each rejected raw fetch and the first reason that applies.

    In addition to any `defect`, a fetch is rejected as 'untracked' if no participant is tracked,
    or as 'roster_overflow' if a team has more than five players.
    """
    reason = F.coalesce(
        "defect",
        F.when(F.col("tracked").isNull(), UNTRACKED),
        F.when(~fits_roster(F.col("friend_team")), "roster_overflow"),
    )
    return (
        with_tracked_participants(
            _get_quarantine_candidates(fetches, prechecked, accounts),
            accounts,
            "fetch_id",
            "left",
        )
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*QUARANTINE.columns)
    )


def _get_quarantine_candidates(
    fetches: DataFrame, prechecked: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return suspect fetches, plus fetches for untracked accounts with their bodies re-read."""
    suspects = prechecked.filter("suspect")
    passed = prechecked.filter("NOT suspect").drop("body")
    untracked_puuids = (
        passed.select("puuid").distinct().join(accounts, "puuid", "left_anti")
    )
    untracked_count = untracked_puuids.count()
    if untracked_count == 0:
        return suspects
    if untracked_count <= MAX_BROADCAST_KEYS:
        untracked_puuids = F.broadcast(untracked_puuids)
    bodies = fetches.join(untracked_puuids, "puuid", "left_semi").select(
        "fetch_id", "body"
    )
    untracked_fetches = passed.join(untracked_puuids, "puuid", "left_semi").join(
        bodies, "fetch_id"
    )
    return suspects.unionByName(untracked_fetches)
