"""View of per-match stats for each tracked player."""

from pyspark.sql import DataFrame, SparkSession

from scrimlake.plans.games import SHORT_MATCH_SECONDS
from scrimlake.sources.inputs import DataDir, Inputs
from scrimlake.sources.schemas import CHAMP_STATS, ITEMS, MATCHES, PLAYER_INFO
from scrimlake.sources.warehouse import Warehouse

VIEW_NAME = "player_match_stats"

# The two largest tables compress so well that, without MERGE hints, Spark would broadcast millions
# of rows. Re-deriving the join key lets it split a skewed match in both joins, as in `join_skewed`.
_VIEW_SQL = f"""
    WITH game AS (
        SELECT /*+ MERGE(figures) */
               greatest(player.match_id, played.match_id) AS match_id, datetime, username,
               player_champ, opposing_champ, lane_played, win, game_mode, game_duration,
               gold_earned, kills, deaths, assists, cs / (game_duration / 60) AS `CS/Min`,
               vision_score
        FROM {{player_info}} AS player
        JOIN {{matches}} AS played
          ON played.match_id = player.match_id AND game_duration > {SHORT_MATCH_SECONDS}
        JOIN {{champ_stats}} AS figures
          ON figures.match_id = player.match_id AND figures.champ_name = player_champ
    )
    SELECT /*+ MERGE(build) */ game.*
    FROM game
    JOIN {{items}} AS build ON build.match_id = game.match_id AND build.champ_name = player_champ
"""


def player_match_stats(
    spark: SparkSession,
    data_dir: DataDir,
    database: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the view `player_match_stats`: players' figures in matches over ten minutes long.

    A game needs a stored build to appear, and rows that the tables repeat are repeated here. The
    view is kept in `database`, or lasts for the session without one. It is defined on the tables'
    folders, so it shows later loads too, unless the tables have been compacted.

    With `warehouse_dir`, the definition is also kept in that warehouse. Any later session finds it
    there with `Warehouse.view`, and sees all that was loaded until then.
    """
    if warehouse_dir:
        Warehouse(spark, warehouse_dir).publish_view(VIEW_NAME, _VIEW_SQL)
    inputs = Inputs(spark, data_dir)
    tables = {
        table.name: f"parquet.{_quote_identifier(inputs.location(table))}"
        for table in (PLAYER_INFO, MATCHES, CHAMP_STATS, ITEMS)
    }
    name = f"{_quote_identifier(database)}.{VIEW_NAME}" if database else VIEW_NAME
    definition = _VIEW_SQL.format(**tables)
    spark.sql(
        f"CREATE OR REPLACE {'' if database else 'TEMPORARY'} VIEW {name} AS {definition}"
    )
    return spark.table(name).withColumnRenamed("CS/Min", "cs_per_min")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
