"""Shared load pipeline: parse fetches once, quarantine invalid ones and append new rows."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.names import normalize_name
from scrimlake.loading import rows
from scrimlake.loading.validation import build_quarantine_rows, flag_suspect_fetches
from scrimlake.operators.joins import get_candidate_keys, anti_join_keys
from scrimlake.operators.partitions import DOCUMENT_SPLIT_BYTES, use_small_splits
from scrimlake.operators.ranges import build_range_filter
from scrimlake.session import run_concurrently
from scrimlake.sources import storage
from scrimlake.sources.accounts import tracked_accounts
from scrimlake.sources.documents import HTTP_OK, is_valid_fetch
from scrimlake.sources.inputs import Inputs
from scrimlake.sources.schemas import (
    CHAMP_STATS,
    CHAMPS,
    ITEMS,
    MATCHES,
    PLAYER_INFO,
    QUARANTINE,
    WAREHOUSE_TABLES,
    Table,
)
from scrimlake.sources.warehouse import Warehouse, new_load_id

log = logging.getLogger(__name__)

# Reads a warehouse table. The result may be pruned, but includes all rows for the batch's matches.
TableReader = Callable[[Table], DataFrame]
MatchFilter = Callable[[DataFrame, TableReader], DataFrame]


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single load. A match counts as seen if any fetch of it returned HTTP 200."""

    load_id: str
    matches_seen: int
    fetches_quarantined: int
    rows_added: Mapping[str, int]

    @property
    def matches_inserted(self) -> int:
        return self.rows_added.get(MATCHES.name, 0)

    @property
    def matches_skipped(self) -> int:
        return self.matches_seen - self.matches_inserted

    def __str__(self) -> str:
        summary = f"{self.matches_seen} matches seen"
        if MATCHES.name in self.rows_added:
            summary += (
                f", {self.matches_inserted} inserted, {self.matches_skipped} skipped"
            )
        return (
            f"Load {self.load_id}: {summary}; {self.fetches_quarantined} fetches quarantined; "
            f"rows added: {dict(self.rows_added)}"
        )


@dataclass(frozen=True)
class Loader:
    """Loads fetches into a warehouse using the accounts and catalogues in `inputs`.

    Loads are idempotent because only rows with new keys are appended. `written_last` is written
    after all other tables complete, so a filter that skips keys already in that table will still
    pick up any work left unfinished by an interrupted load.

    Existing keys are read only within the batch's match ID ranges, so load cost scales with batch
    size rather than warehouse size.
    """

    inputs: Inputs
    warehouse: Warehouse
    tables: Sequence[Table] = WAREHOUSE_TABLES
    written_last: Table = MATCHES
    fold_stored_usernames: bool = False
    first_runes_for_all: bool = False

    def load(
        self,
        fetches: DataFrame,
        match_filter: MatchFilter | None = None,
        where: Column | None = None,
        reset: bool = False,
    ) -> LoadReport:
        """Load each match with a tracked participant from its first valid fetch.

        `where` filters matches before the participant lookup. `match_filter` runs afterwards, on
        the narrow rows from `select_tracked_matches`. `reset` truncates the tables, but only after
        all documents have been read.
        """
        spark, load_id = self.inputs.spark, new_load_id()
        accounts = tracked_accounts(self.inputs)
        fields = [field for table in self.tables for field in rows.TABLE_FIELDS[table]]
        predicate = F.lit(True) if where is None else where
        with use_small_splits(spark, DOCUMENT_SPLIT_BYTES), storage.scratch_folder(
            spark
        ) as scratch:
            flagged = storage.save(
                flag_suspect_fetches(fetches, fields), f"{scratch}/fetches"
            )

            def load_tables() -> dict[str, int]:
                if not self.tables:
                    return {}
                valid_fetches = flagged.filter(is_valid_fetch()).drop("body")
                stored = self._stored_near(
                    flagged.filter(predicate), "match_id", self.tables
                )
                tracked = rows.select_tracked_matches(
                    valid_fetches, accounts, predicate
                )
                selected = storage.save(tracked, f"{scratch}/tracked")
                if match_filter:
                    selected = storage.save(
                        match_filter(selected, stored), f"{scratch}/chosen"
                    )
                matches = rows.with_documents(selected, valid_fetches)
                if len(self.tables) > 1:
                    matches = storage.save(matches, f"{scratch}/documents")
                if reset:
                    self._for_each(self.tables, self.warehouse.truncate)
                return self._append_matches(matches, selected, stored, load_id, scratch)

            def quarantine_fetches() -> int:
                stored = self._stored_near(flagged, "fetch_id", [QUARANTINE])
                rejected = build_quarantine_rows(fetches, flagged, accounts)
                new_rows = self._unstored(
                    QUARANTINE, rejected, flagged, stored, scratch
                )
                return self.warehouse.append(QUARANTINE, new_rows, load_id)

            seen_ids = (
                flagged.filter(F.col("status") == HTTP_OK).select("match_id").distinct()
            )
            results = run_concurrently(
                spark, [seen_ids.count, quarantine_fetches, load_tables]
            )
        report = LoadReport(load_id, *results)
        log.info("%s", report)
        return report

    def _stored_near(
        self, batch: DataFrame, key: str, tables: Sequence[Table]
    ) -> TableReader:
        if not any(map(self.warehouse.has, tables)):
            return self.warehouse.read
        range_filter = build_range_filter(batch, key)
        return lambda table: self.warehouse.read(table).filter(range_filter)

    def _append_matches(
        self,
        matches: DataFrame,
        batch: DataFrame,
        stored: TableReader,
        load_id: str,
        scratch: str,
    ) -> dict[str, int]:
        def append(table: Table) -> int:
            new_rows = self._unstored(
                table, self._rows(table, matches), batch, stored, scratch
            )
            return self.warehouse.append(table, new_rows, load_id)

        first_tables = [
            table for table in self.tables if table is not self.written_last
        ]
        last_tables = [table for table in self.tables if table is self.written_last]
        return self._for_each(first_tables, append) | self._for_each(
            last_tables, append
        )

    def _unstored(
        self,
        table: Table,
        incoming: DataFrame,
        batch: DataFrame,
        stored: TableReader,
        scratch: str,
    ) -> DataFrame:
        if not self.warehouse.has(table):
            return incoming
        existing = stored(table)
        if table is PLAYER_INFO and self.fold_stored_usernames:
            existing = existing.withColumn("username", normalize_name("username"))
        existing_keys = get_candidate_keys(existing, table.key, batch)
        return anti_join_keys(
            incoming, storage.save(existing_keys, f"{scratch}/{table.name}_keys")
        )

    def _rows(self, table: Table, matches: DataFrame) -> DataFrame:
        builders = {
            MATCHES: rows.match_rows,
            PLAYER_INFO: rows.player_rows,
            CHAMPS: rows.roster_rows,
            ITEMS: lambda df: rows.item_rows(df, self.inputs, self.first_runes_for_all),
            CHAMP_STATS: rows.stat_rows,
        }
        return builders[table](matches)

    def _for_each(self, tables: Sequence[Table], action: Callable) -> dict:
        results = run_concurrently(
            self.inputs.spark, [partial(action, table) for table in tables]
        )
        return {table.name: result for table, result in zip(tables, results)}
