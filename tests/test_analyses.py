"""Tests that compare analyses with hand-computed results and approximations with exact values."""

import math
from datetime import date, timedelta

import pytest

from scrimlake.analyses.builds import (
    best_build,
    best_build_backtest,
    best_build_vs,
    player_items,
    reliable_build,
)
from scrimlake.analyses.champions import approx_player_reach, approx_stat_quantiles
from scrimlake.analyses.farming import (
    cs_per_min_over_time,
    cs_percentiles,
    cs_rolling_average,
)
from scrimlake.analyses.item_sets import frequent_item_sets
from scrimlake.analyses.matchups import lane_differences
from scrimlake.analyses.players import play_sessions, tilt_win_rates, win_streaks
from scrimlake.crosscheck import with_shared_relations
from scrimlake.plans import games
from tests import builders as b
from tests.comparing import assert_matches_sql, assert_same_rows, connect, rows_of


def write_player_history(data_dir, *game_specs: dict) -> str:
    """Write Ana's games on C0. Each spec may override `after`, `seconds`, `win`, `cs` and `items`."""
    defaults = {
        "after": timedelta(0),
        "seconds": 1200.0,
        "win": True,
        "cs": 100,
        "items": [],
    }
    rows = {f"m{i:02}": defaults | spec for i, spec in enumerate(game_specs)}
    return b.write_tables(
        data_dir,
        matches=[
            b.match(m, b.START + g["after"], g["seconds"]) for m, g in rows.items()
        ],
        player_info=[b.player(m, "ana", win=g["win"]) for m, g in rows.items()],
        champ_stats=[b.figures(m, "C0", cs=g["cs"]) for m, g in rows.items()],
        items=[b.build(m, "C0", g["items"]) for m, g in rows.items()],
    )


def test_small_sample_item_ranks_first_in_best_build_but_not_reliable_build(
    spark, tmp_path
):
    data_dir = write_player_history(
        tmp_path,
        *[{"items": ["Axe", "Axe", "Axe"]}] * 9,
        {"items": ["Axe", "Axe", "Axe"], "win": False},
        {"items": ["Lucky", "Bow", "Unknown"]},
    )
    best_items = (
        best_build(spark, data_dir)
        .select("slot_label", "item", "win_rate_text")
        .collect()
    )
    assert best_items == [
        ("ITEM1", "Lucky", "100.00%"),
        ("ITEM2", "Bow", "100.00%"),
        ("ITEM3", "Unknown", "100.00%"),
    ]
    assert rows_of(reliable_build(spark, data_dir).select("slot", "item")) == [
        (1, "Axe"),
        (2, "Bow"),
    ]


@pytest.mark.parametrize(
    "job", [best_build, best_build_vs, player_items, cs_per_min_over_time]
)
def test_champion_filter_matches_filtered_full_result(spark, awkward_dir, job):
    full_df = job(spark, awkward_dir)
    filtered_rows = rows_of(job(spark, awkward_dir, champion="Ash"))
    assert filtered_rows and filtered_rows == rows_of(
        full_df.filter("player_champ = 'Ash'")
    )
    empty_df = job(spark, awkward_dir, champion="Nobody")
    assert empty_df.isEmpty() and empty_df.dtypes == full_df.dtypes


def test_matchup_filter_matches_filtered_full_result(spark, awkward_dir):
    expected_df = best_build_vs(spark, awkward_dir).filter(
        "player_champ = 'Ash' AND opposing_champ = ''"
    )
    filtered_rows = rows_of(
        best_build_vs(spark, awkward_dir, champion="Ash", opponent="")
    )
    assert filtered_rows and filtered_rows == rows_of(expected_df)


@pytest.mark.parametrize("job", [best_build, lane_differences])
def test_results_match_sql_when_players_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(games, "MAX_BROADCAST_KEYS", 0)
    assert assert_matches_sql(job(spark, awkward_dir), job, awkward_dir) > 0


def test_item_sets_avoid_combinatorial_explosion_on_conflicting_duplicates(
    spark, tmp_path
):
    duplicates = [
        b.build("m0", "C0", [f"I{6 * n + slot:03}" for slot in range(6)])
        for n in range(50)
    ]
    data_dir = b.write_tables(
        tmp_path,
        player_info=[b.player(f"m{i}", "ana") for i in range(3)],
        items=[
            *duplicates,
            *(b.build(match_id, "C0", ["I299", "I000"]) for match_id in ("m1", "m2")),
        ],
    )
    assert rows_of(frequent_item_sets(spark, data_dir)) == [
        ("C0", "I000 + I299", 2, 3, 1.0, 1.0)
    ]


def test_thirty_day_window_includes_both_bounds_and_tied_timestamps(spark, tmp_path):
    month = timedelta(30)
    data_dir = write_player_history(
        tmp_path,
        {"cs": 20},
        {"cs": 40, "after": month},
        {"cs": 120, "after": month},
        {"cs": 200, "after": month + timedelta(microseconds=1)},
    )
    assert_same_rows(
        rows_of(
            cs_rolling_average(spark, data_dir).select(
                "match_id", "avg_10_games", "avg_30_days"
            )
        ),
        [("m00", 1.0, 1.0), ("m01", 1.5, 3.0), ("m02", 3.0, 3.0), ("m03", 4.75, 6.0)],
    )


def test_equal_rates_share_a_percentile_despite_float_rounding(spark, tmp_path):
    equal_rate_games = [
        {"cs": 100 * scale, "seconds": 701.0 * scale} for scale in range(1, 10)
    ]
    assert len({game["cs"] / (game["seconds"] / 60) for game in equal_rate_games}) > 1
    percentiles_df = cs_percentiles(
        spark, write_player_history(tmp_path, *equal_rate_games, {"cs": 1000})
    )
    assert rows_of(percentiles_df.select("percentile")) == [(90.0,)] * 9 + [(100.0,)]


def test_session_times_out_thirty_minutes_after_latest_game_end(spark, tmp_path):
    data_dir = write_player_history(
        tmp_path,
        {"seconds": 3 * 3600.0},
        {"after": timedelta(hours=1), "win": False},
        {"after": timedelta(hours=3.5), "seconds": -1.0, "win": None},
        {"after": timedelta(hours=4, milliseconds=1), "seconds": None},
    )
    last_start = b.START + timedelta(hours=4, milliseconds=1)
    assert rows_of(play_sessions(spark, data_dir)) == [
        ("ana", b.START, b.START + timedelta(hours=3.5), 3, 1, 1),
        ("ana", last_start, last_start, 1, 1, 0),
    ]


def test_null_outcomes_are_skipped_by_streaks_but_count_as_previous_games_for_tilt(
    spark, tmp_path
):
    outcomes = [True, True, None, True, False, True, False, False]
    game_specs = (
        {"win": win, "after": timedelta(minutes=50 * n)}
        for n, win in enumerate(outcomes)
    )
    data_dir = write_player_history(tmp_path, *game_specs)
    assert rows_of(win_streaks(spark, data_dir)) == [("ana", 7, 3, 2, -2)]
    assert rows_of(
        tilt_win_rates(spark, data_dir).select("situation", "games", "wins")
    ) == [
        ("after_loss", 2, 1),
        ("after_win", 3, 1),
        ("rested", 1, 1),
        ("unclear", 1, 1),
    ]


def test_tilt_uses_latest_ending_game_of_any_mode(spark, tmp_path, as_on_a_cluster):
    game_specs = {
        "long casual loss": (0, 120, "Norms", False),
        "begun during it": (10, 20, "Ranked", True),
        "also during it": (70, 20, "Ranked", True),
        "half an hour after it": (150, 20, "Ranked", True),
        "after a break": (201, 20, "Ranked", False),
    }
    data_dir = b.write_tables(
        tmp_path,
        matches=[
            b.match(match_id, b.START + timedelta(minutes=start), 60.0 * minutes, mode)
            for match_id, (start, minutes, mode, _) in game_specs.items()
        ],
        player_info=[
            b.player(match_id, "ana", win=spec[-1])
            for match_id, spec in game_specs.items()
        ],
    )
    assert rows_of(
        tilt_win_rates(spark, data_dir).select("situation", "games", "wins")
    ) == [
        ("after_loss", 1, 1),
        ("rested", 1, 0),
        ("unclear", 2, 2),
    ]


def test_backtest_recommendations_use_only_prior_months(spark, tmp_path):
    july, september = timedelta(30), timedelta(92)
    data_dir = write_player_history(
        tmp_path,
        {"items": ["Bow"]},
        {"items": ["Axe"]},
        {"items": ["Axe", "Cape"], "after": july, "win": False},
        {"items": ["Cape"], "after": july},
        {"items": ["Axe"], "after": september},
    )
    assert rows_of(best_build_backtest(spark, data_dir).drop("player_champ")) == [
        (date(2024, 7, 1), 1, "Axe", 1, 1.0, 1, 1, 0.0, 1.0),
        (date(2024, 9, 1), 1, "Bow", 1, 1.0, 0, 1, None, 1.0),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_player_reach_is_close_to_exact_count(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = with_shared_relations(
        "SELECT patch_id, champ_name, count(DISTINCT puuid) FROM fetched_seats"
        " WHERE puuid IS NOT NULL AND champ_name <> '' GROUP BY CUBE (patch_id, champ_name)"
    )
    exact = {row[:2]: row[2] for row in connect(data_dir).sql(exact_sql).fetchall()}
    estimates = rows_of(approx_player_reach(spark, data_dir, str(tmp_path)))

    assert len(estimates) == len(exact)
    for patch, champ, player_count in estimates:
        assert player_count == pytest.approx(exact[patch, champ], rel=0.05)
    sketches_df = spark.read.parquet(str(tmp_path / "player_sketches"))
    assert sketches_df.count() == sum(None not in group for group in exact)


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = with_shared_relations(
        "SELECT player_champ, metric, list_sort(list(figure / (game_duration / 60)))"
        " FROM (UNPIVOT figures ON cs, gold_earned, vision_score INTO NAME metric VALUE figure)"
        " JOIN matches USING (match_id) WHERE game_mode = 'Ranked' AND game_duration > 600"
        " GROUP BY ALL"
    )
    exact = {row[:2]: row[2] for row in connect(data_dir).sql(exact_sql).fetchall()}
    estimates = rows_of(approx_stat_quantiles(spark, data_dir))

    assert len(estimates) == len(exact)
    for champ, metric, count, *quantiles in estimates:
        values = exact[champ, metric]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
