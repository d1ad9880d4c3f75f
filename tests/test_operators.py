"""Tests comparing the skew-resistant operators with naive reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scrimlake.operators import sequences
from scrimlake.operators.components import connected_components
from scrimlake.operators.pairs import build_partner_graph, find_repeat_cooccurrences
from scrimlake.operators.ranking import top_per_group
from scrimlake.sources.storage import materialize
from tests.comparing import assert_same_rows, rows_of


@pytest.fixture
def series(spark, as_on_a_cluster):
    """Return skewed rows: half with one hot key, a quarter with a null key, the rest in small groups."""
    return spark.range(400).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN concat('k', id % 37) END AS key",
        "id * 7919 % 401 AS time",
        "id % 13 AS amount",
    )


def reference_window(order="time"):
    return Window.partitionBy("key").orderBy(order)


@pytest.mark.parametrize("order", ["time", "amount"])
def test_running_totals_cross_partition_boundaries_and_include_ties(series, order):
    actual_df = sequences.running_totals(
        series, ["key"], [order], {"total": F.col("amount")}
    )
    expected_df = series.withColumn(
        "total", F.sum("amount").over(reference_window(order))
    )
    assert rows_of(actual_df) == rows_of(expected_df)


def test_lag_crosses_partition_boundaries_and_preserves_nulls(series):
    value = F.when(F.col("amount") > 5, F.col("time"))
    actual_df = sequences.with_lag(series, ["key"], ["time"], value, "previous")
    expected_df = series.withColumn("previous", F.lag(value).over(reference_window()))
    assert rows_of(actual_df) == rows_of(expected_df)


@pytest.mark.parametrize(("length", "block_rows"), [(10, 16), (10, 3), (1, 7)])
def test_rolling_windows_cross_block_boundaries(series, length, block_rows):
    numbered_df = series.withColumn("position", F.row_number().over(reference_window()))
    aggs = {"total": F.sum("amount")}
    window = reference_window().rowsBetween(1 - length, 0)
    actual_df = sequences.with_rolling_aggregates(
        numbered_df, ["key"], "position", length, aggs, block_rows
    )
    expected_df = numbered_df.withColumn("total", F.sum("amount").over(window))
    assert rows_of(actual_df) == rows_of(expected_df)


def test_hot_key_is_distributed_evenly_across_partitions(spark, as_on_a_cluster):
    hot_key_df = spark.range(5000).selectExpr("'hot' AS key", "id")
    numbered_df = sequences.number_rows(hot_key_df, ["key"], ["id"], "number")
    rows = rows_of(
        numbered_df.select(F.col("number") - F.col("id"), F.spark_partition_id())
    )
    assert {offset for offset, _ in rows} == {1}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 1500


def test_salted_top_per_group_matches_unsalted_result(series, settings):
    expected = rows_of(top_per_group(series, ["key"], ["time"], 20))
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "5"})
    assert rows_of(top_per_group(series, ["key"], ["time"], 20)) == expected


@pytest.mark.parametrize("max_team_size", [0, 4, 100])
def test_repeat_cooccurrences_have_no_missing_or_spurious_pairs(spark, max_team_size):
    rng = random.Random(3)
    groups = {
        group: rng.sample(range(40), rng.choice([2, 3, 4, 9, 25]))
        for group in range(14)
    }
    cooccurrences = {
        (*pair, n) for n in groups for pair in combinations(sorted(groups[n]), 2)
    }
    pair_counts = Counter(row[:2] for row in cooccurrences)
    memberships = [
        (member, group) for group, members in groups.items() for member in members
    ]
    members_df = materialize(spark.createDataFrame(memberships, "member int, team int"))

    pairs_df = find_repeat_cooccurrences(members_df, "member", ["team"], max_team_size)
    actual = rows_of(pairs_df.select("first", "second", "team"))

    assert len(actual) == len(set(actual))
    assert (
        {row for row in cooccurrences if pair_counts[row[:2]] > 1}
        <= set(actual)
        <= cooccurrences
    )


def test_oversized_group_is_not_expanded_into_all_pairs(spark):
    large_group_df = spark.range(100_000).selectExpr("id AS member", "'crowd' AS team")
    members_df = materialize(
        large_group_df.union(spark.range(2).selectExpr("id", "'duo'"))
    )
    pairs_df = find_repeat_cooccurrences(members_df, "member", ["team"]).select(
        "first", "second", "team"
    )
    assert rows_of(pairs_df) == [(0, 1, "crowd"), (0, 1, "duo")]


def reference_connected_components(edges) -> dict[int, int]:
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


@pytest.mark.parametrize("max_team_size", [4, 100])
def test_partner_graph_matches_all_pairs_reference_with_or_without_oversized_groups(
    spark, max_team_size
):
    rng = random.Random(3)
    teams = {
        (game, side): rng.sample(range(120), rng.choice([2, 3, 4, 4, 4, 9, 20]))
        for game in range(25)
        for side in range(2)
    }
    # Add oversized teams that overlap across two games, one that appears on both sides of a
    # single game, and small teams drawn from their members.
    teams |= {
        (25, 0): range(200, 210),
        (26, 0): range(203, 212),
        (27, 0): [200, 201, 204, 205],
    }
    teams |= {(28, 0): range(300, 310), (28, 1): range(300, 310), (29, 0): [300, 301]}
    games_by_pair = defaultdict(set)
    for (game, _), team in teams.items():
        for pair in combinations(sorted(team), 2):
            games_by_pair[pair].add(game)
    expected = {
        pair for pair, shared_games in games_by_pair.items() if len(shared_games) > 1
    }
    memberships = [(member, *group) for group, team in teams.items() for member in team]
    members_df = materialize(
        spark.createDataFrame(memberships, "member int, game int, side int")
    )

    edges, partner_counts = map(
        rows_of,
        build_partner_graph(members_df, "member", ["game", "side"], max_team_size),
    )

    assert set(edges) <= expected
    assert reference_connected_components(edges) == reference_connected_components(
        expected
    )
    assert dict(partner_counts) == Counter(
        member for pair in expected for member in pair
    )


def test_repeated_oversized_group_is_counted_without_generating_all_pairs(spark):
    players_df = spark.range(60_000).withColumnRenamed("id", "member")
    members_df = players_df.withColumn(
        "game", F.expr("explode(array(-1, -2, member div 3))")
    )
    edges_df, partner_counts_df = build_partner_graph(
        materialize(members_df), "member", ["game"]
    )
    assert edges_df.count() == 59_999
    assert rows_of(partner_counts_df.groupBy("partners").count()) == [(59_999, 60_000)]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((node, node + 1) for node in range(300, 400)),
        *((999, leaf) for leaf in range(500, 600)),
        *((rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)),
        (2000, 2000),
    ]
    edges_df = materialize(spark.createDataFrame(edges, "a int, b int"))
    components_df = connected_components(edges_df, "a", "b")
    assert_same_rows(
        rows_of(components_df), list(reference_connected_components(edges).items())
    )
