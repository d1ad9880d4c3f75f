"""End-to-end daily refresh pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.loading.loads import load_after_mark
from scrimlake.models.player_view import player_match_stats
from scrimlake.models.win_rates import champ_win_rates, aggregate_ranked_results
from scrimlake.operators.joins import join_null_safe, prefilter_by_keys
from scrimlake.session import run_concurrently
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import MATCHES, PLAYER_INFO
from scrimlake.sources.warehouse import Warehouse


def daily_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load new matches incrementally, then rebuild the win-rate table and the player view.

    Returns the win rates, with the `new_games` that this run added for each champion.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    report, _ = load_after_mark(Inputs(spark, data_dir), warehouse)
    win_rates, _ = run_concurrently(
        spark,
        [
            lambda: champ_win_rates(spark, warehouse.root, output_dir=warehouse.root),
            lambda: player_match_stats(spark, warehouse.root, database, warehouse.root),
        ],
    )
    new_matches = warehouse.read(MATCHES, report.load_id)
    new_results = aggregate_ranked_results(
        prefilter_by_keys(warehouse.read(PLAYER_INFO), new_matches.select("match_id")),
        new_matches,
    )
    return join_null_safe(win_rates, new_results, ["player_champ"], "left").select(
        *win_rates.columns, F.zeroifnull("games").alias("new_games")
    )
