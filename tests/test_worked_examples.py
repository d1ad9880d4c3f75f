"""Tests for reports using small synthetic datasets and hand-calculated expected results."""

from datetime import date, timedelta
from math import sqrt

import pytest

from scrimlake.jobs import discover_jobs
from tests import builders as b
from tests.comparing import assert_same_rows, rows_of

FULL_BUILD = ["A", "B", "C", "D", "E", "F"]


def day(offset: float):
    """Return the timestamp `offset` days after `START`, which is a Monday."""
    return b.START + timedelta(offset)


def make_job_runner(spark, data_dir: str):
    return lambda job_name, **options: discover_jobs()[job_name](
        spark, data_dir, **options
    )


def assert_result_rows(result_df, *expected_rows: tuple) -> None:
    assert_same_rows(rows_of(result_df), expected_rows)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return a job runner over sample stored tables.

    Ana plays six games as Ash, some with Bo as Bee. The first row of each table is
    duplicated to simulate loading the first match twice.
    """
    runes = {"primary_rune": "Tide", "secondary_rune": "Gale"}
    tables = {
        "matches": [
            b.match("m1", day(0), 900.0, patch_id="14.9"),
            b.match("m2", day(1), 1200.0, patch_id="14.9"),
            b.match("m3", day(2), 3000.0, patch_id="14.10"),
            b.match("m4", day(3), 1200.0, "Norms"),
            b.match("m5", day(4), 1200.0),
            b.match("m6", day(7), 600.0, patch_id="14"),
        ],
        "player_info": [
            b.player("m1", "ana", "Ash", True, opposing_champ="Zed"),
            b.player("m2", "ana", "Ash", False, opposing_champ="Zed"),
            b.player("m3", " Ana", "Ash", True, opposing_champ="Yew"),
            b.player("m4", "ana", "Ash", False, opposing_champ="Zed"),
            b.player("m5", "ana", "Ash", None, opposing_champ=None),
            b.player("m6", "ana", "Ash", True, opposing_champ="Unknown"),
            b.player("m1", "bo", "Bee", True, opposing_champ="Yew", lane_played=None),
            b.player("m2", "bo", "Bee", False, opposing_champ="Yew", lane_played=None),
        ],
        "champs": [
            b.roster("m1", ["Ash", "Bee", ""], ["Zed"]),
            b.roster("m1", ["Zed"], ["Bee", "Ash"]),
            b.roster("m2", ["Zed", "Bee"], ["Ash", None, "Bee"]),
        ],
        "items": [
            b.build("m1", "Ash", FULL_BUILD, **runes),
            b.build("m2", "Ash", FULL_BUILD[::-1], **runes),
            b.build(
                "m2",
                "Ash",
                FULL_BUILD[::-1],
                primary_rune="Tide",
                secondary_rune="Unknown (7)",
            ),
            b.build("m3", "Ash", [*FULL_BUILD[:5], "G"], primary_rune="Tide"),
            b.build("m4", "Ash", ["G", "G", "Unknown"]),
            b.build("m6", "Ash", ["Unknown"]),
            b.build("m1", "Bee", ["A", "H"]),
        ],
        "champ_stats": [
            b.figures("m1", "Ash", cs=15, gold_earned=300, kills=6),
            b.figures("m2", "Ash", cs=40, gold_earned=100, kills=None),
            b.figures("m3", "Ash", cs=150),
            b.figures("m4", "Ash", cs=80),
            b.figures("m5", "Ash", cs=100),
            b.figures("m6", "Ash", cs=999),
            b.figures("m1", "Zed", cs=5, gold_earned=100),
            b.figures("m2", "Zed", cs=15, gold_earned=100),
            b.figures("m4", "Zed", cs=None),
            b.figures("m5", "ZED"),
            b.figures("m1", "Bee", cs=30, deaths=0),
        ],
    }
    tables_with_duplicates = {name: [rows[0], *rows] for name, rows in tables.items()}
    return make_job_runner(
        spark,
        b.write_tables(tmp_path_factory.mktemp("stored"), **tables_with_duplicates),
    )


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Return a job runner over sample landing data.

    The data has two ranked matches with Ana and Cy, two casual matches with Cy and Di,
    and several failed requests.
    """
    rune_page = b.perks([1, None, 2], [9])
    first_roster = [
        b.participant("ana", "Ash", kills=3, assists=1, goldEarned=30, perks=rune_page)
        | {"item0": 1, "item1": 1},
        b.participant("cy", "", lane="NONE", kills=1, goldEarned=10, item0=2, item6=1),
        b.participant("x", "Zed", 200, item0=1, perks=b.perks([1])),
        b.participant(None, "Yew", 200),
    ]
    second_roster = [
        b.participant("ana", "Ash", 200, perks=rune_page, goldEarned=20),
        b.participant("cy", None, 200, "JUNGLE", kills=4, goldEarned=40),
        b.participant("y", "Zed", item0=1),
        b.participant("z", "Yew"),
    ]
    casual_doc = b.document(
        [b.participant("cy", "Ash"), b.participant("di", "Bee")], queueId=400
    )
    lookups = [
        ("Old", "t", "ana"),
        (" ANA ", "T ", "ana"),
        ("ana", "t", None),
        ("Ghost", "", None),
    ]
    polls = [
        (1, "ana", 200, ["kept", "one"]),
        (2, "ana", 500, ["ignored", "lost"]),
        (3, "ana", 200, ["new", "lost", "lost", None]),
        (3, "ana", 200, ["new", "lost", "lost", None]),
        (4, "ana", 200, ["two", "new"]),
        (5, "ana", 200, ["one"]),
        (6, "eve", 200, ["lost", "kept"]),
    ]
    data_dir = b.write_tables(
        tmp_path_factory.mktemp("landed"),
        match_docs=[
            b.fetch(1, "one", "{"),
            b.fetch(2, "one", b.document(first_roster, day(1), gameVersion="14.9.1")),
            b.fetch(3, "one", b.document(second_roster, day(5))),
            b.fetch(
                4, "two", b.document(second_roster, day(1), gameVersion="14.10.1"), "cy"
            ),
            b.fetch(5, "three", casual_doc, "cy"),
            b.fetch(6, "four", casual_doc, "cy"),
            b.fetch(7, "lost", None, status=None),
            b.fetch(8, "lost", None, status=429),
        ],
        account_lookups=[
            {"lookup_id": lookup_id, "game_name": name, "tag_line": tag, "puuid": puuid}
            for lookup_id, (name, tag, puuid) in enumerate(lookups)
        ],
        history_polls=[
            {
                "poll_id": poll_id,
                "puuid": puuid,
                "polled_at": day(poll_id / 32),
                "requested": 2,
            }
            | {"status": status, "match_ids": match_ids}
            for poll_id, puuid, status, match_ids in polls
        ],
        item_catalogs=[
            b.item_catalog(0, "14.10.1", {1: "Great Axe", 3: None, 4: "Same"}),
            b.item_catalog(5, "14.2.1", {1: "Axe", 2: None, 4: "Same"}),
        ],
        rune_catalogs=[b.rune_catalog([(1, "Old"), (2, "Gale")], [(1, "Tide")])],
        matches=[b.match("kept")],
    )
    return make_job_runner(spark, data_dir)


def test_account_stays_resolved_after_failed_lookup(landed):
    assert_result_rows(
        landed("resolve_accounts"),
        ("ana", "t", "ana", True, 2),
        ("old", "t", "ana", True, 1),
        ("ghost", "", None, False, 1),
    )


def test_latest_matches_break_ties_by_id_regardless_of_fetching_account(landed):
    assert_result_rows(
        landed("latest_matches"), ("ana", 1, "one", day(1)), ("ana", 2, "two", day(1))
    )


def test_load_counts_attribute_match_to_account_of_first_valid_fetch(landed):
    assert_result_rows(
        landed("load_counts"), ("ana", "ana", 5, 3, 1, 1), ("cy", None, 3, 0, 3, 1)
    )


def test_pending_fetches_exclude_stored_and_successfully_fetched_matches(landed):
    listed_at = day(3 / 32)
    assert_result_rows(
        landed("pending_fetches"),
        ("lost", listed_at, 2, 2, 429),
        ("new", listed_at, 1, 0, None),
    )


def test_poll_gap_requires_full_page_without_overlap(landed):
    assert_result_rows(landed("poll_gaps"), (3, "ana", day(3 / 32), 1, 1.5))


def test_team_shares_count_unnamed_teammates_and_are_null_without_team_total(landed):
    assert_result_rows(
        landed("team_shares"),
        ("Ash", 2, None, 50 / 100, 4 / 8),
        ("Zed", 2, None, None, None),
        ("Yew", 2, None, None, None),
    )


def test_counter_picks_use_first_lane_opponent_and_break_ties_by_name(landed):
    wilson_lower_bound = 0.5 - 0.5 * sqrt(1.96**2 / (2 + 1.96**2))
    assert_result_rows(
        landed("counter_picks"),
        ("TOP", "Zed", 1, "Ash", 2, 1, wilson_lower_bound),
        ("TOP", "Ash", 1, "Yew", 2, 1, wilson_lower_bound),
        ("TOP", "Ash", 2, "Zed", 2, 1, wilson_lower_bound),
    )


def test_catalog_changes_include_items_with_null_names(landed):
    assert_result_rows(
        landed("item_catalog_changes"),
        (0, 1, "14.10.1", "renamed", "Axe", "Great Axe"),
        (0, 2, "14.10.1", "removed", None, None),
        (0, 3, "14.10.1", "added", None, None),
    )


def test_item_usage_deduplicates_items_and_uses_effective_catalog_names(landed):
    assert_result_rows(
        landed("item_usage_by_patch"),
        ("14.9", 1, "Axe", 2, 0.5, 0.5),
        ("14.9", 2, "Unknown", 1, 0.25, 1.0),
        ("14.10", 1, "Great Axe", 1, 0.25, 1.0),
    )


def test_rune_pages_require_both_styles(landed):
    assert_result_rows(
        landed("top_rune_pages"), ("Ash", 1, "1,2/9", "Tide,Gale/Unknown (9)", 2, 0.5)
    )


def test_premade_groups_connect_via_untracked_players_and_ignore_duplicate_fetches(
    landed,
):
    assert_result_rows(
        landed("premade_groups"),
        ("ana", "ana", 3, 1, True),
        ("cy", "ana", 3, 2, False),
        ("di", "ana", 3, 1, False),
    )


def test_partial_load_audit_reports_missing_data(stored):
    assert_result_rows(
        stored("partial_load_audit"),
        ("m1", True, True, True, 1, 0),
        ("m2", True, True, True, 2, 1),
        ("m3", True, True, False, 0, 0),
        ("m4", True, True, False, 0, 0),
        ("m5", True, True, False, 1, 0),
        ("m6", True, True, False, 0, 0),
    )


def test_spelling_audit_treats_latest_spelling_as_current(stored):
    assert_result_rows(
        stored("champ_spelling_audit"),
        ("Zed", 3, day(0), day(3), "ZED"),
        ("ZED", 1, day(4), day(4), "ZED"),
    )


def test_text_length_audit_counts_characters_and_returns_null_for_all_null_column(
    spark, tmp_path
):
    matches = [b.match("m" * 21, mode="é" * 20)] * 2
    audit_df = make_job_runner(spark, b.write_tables(tmp_path, matches=matches))(
        "text_length_audit"
    )
    assert_result_rows(
        audit_df.filter("table_name = 'matches'").drop("table_name"),
        ("match_id", 20, 21, 2),
        ("patch_id", 20, 5, 0),
        ("game_mode", 20, 20, 0),
        ("region", 5, None, 0),
    )


def test_runes_count_as_copied_only_if_every_champion_has_them(spark, tmp_path):
    primary_runes_by_match = {
        "6 of 10": "AAAAAABCDE",
        "5 of 5": "AAAAA",
        "alone": "A",
        "gap": ["A", "A", None],
    }
    items = [
        b.build(match_id, f"C{i}", [], primary_rune=rune, secondary_rune="S")
        for match_id, runes in primary_runes_by_match.items()
        for i, rune in enumerate(runes)
    ]
    fetches = [b.fetch(1, "gap", b.document([]))]
    run_job = make_job_runner(
        spark, b.write_tables(tmp_path, items=items * 2, match_docs=fetches)
    )
    assert_result_rows(
        run_job("copied_runes_audit"),
        ("5 of 5", "A", "S", 5, False),
        ("gap", "A", "S", 2, True),
    )


def test_champion_list_includes_only_champions_with_builds(stored):
    assert_result_rows(
        stored("champion_list"),
        ("player", "Ash", 0),
        ("player", "Bee", 1),
        ("opponent", "Unknown", 0),
        ("opponent", "Yew", 1),
        ("opponent", "Zed", 2),
    )


def test_slot_win_rates_include_join_fanout_and_break_ties_by_item(stored):
    assert_result_rows(
        stored("item_slot_win_rates").filter("player_champ = 'Ash' AND slot = 1"),
        ("Ash", 1, "A", 2 * 2 + 1, 5, 1.0, 1),
        ("Ash", 1, "Unknown", 1, 1, 1.0, 2),
        ("Ash", 1, "F", 2, 0, 0.0, 3),
        ("Ash", 1, "G", 1, 0, 0.0, 4),
    )


def test_cube_distinguishes_null_values_from_totals(stored):
    assert_result_rows(
        stored("win_rate_cube")
        .filter("rolled_up IN (7, 13, 15)")
        .drop("team_id", "player_champ"),
        (15, None, None, 7, 5, 4 / 7),
        (13, None, None, 2, 2, 1 / 2),
        (13, None, "TOP", 5, 5, 3 / 5),
        (7, "Ranked", None, 6, 4, 4 / 6),
        (7, "Norms", None, 1, 1, 0.0),
    )


def test_duration_buckets_include_lower_bound_and_cap_at_40_minutes(stored):
    assert_result_rows(
        stored("win_rate_by_duration"),
        ("Ash", 15, 1, 1.0, 1 / 3),
        ("Ash", 20, 1, 0.0, 1 / 3),
        ("Ash", 40, 1, 1.0, 1 / 3),
        ("Bee", 15, 1, 1.0, 1 / 2),
        ("Bee", 20, 1, 0.0, 1 / 2),
    )


def test_experience_counts_games_with_known_outcome_across_modes_and_spellings(stored):
    assert_result_rows(
        stored("champ_experience_curve"),
        ("Ash", 1, 1, 1, 1.0),
        ("Ash", 2, 2, 1, 0.5),
        ("Ash", 4, 2, 1, 0.5),
        ("Bee", 1, 1, 1, 1.0),
        ("Bee", 2, 1, 1, 0.0),
    )


def test_cs_trend_reports_slope_per_30_days(stored):
    assert_result_rows(stored("cs_trend"), ("ana", "Ash", 5, 3.0, 30.0, day(0), day(4)))


def test_full_builds_ignore_slot_order(stored):
    assert_result_rows(
        stored("top_full_builds"),
        ("Ash", 1, "A + B + C + D + E + F", 2, 1, 0.5),
        ("Ash", 2, "A + B + C + D + E + G", 1, 1, 1.0),
    )


def test_lift_requires_games_with_and_without_item(stored):
    full_build_rows = (("Ash", "Zed", item, 2, 1, 0.5, 0.0, 0.5) for item in FULL_BUILD)
    assert_result_rows(
        stored("matchup_item_lift"),
        *full_build_rows,
        ("Ash", "Zed", "G", 1, 2, 0.0, 0.5, -0.5),
    )


def test_similarity_counts_an_item_once_per_match(stored):
    cosine = 3 / (sqrt(5 * 3**2 + 2**2 + 2**2) * sqrt(2))
    assert_result_rows(
        stored("similar_champs"),
        ("Ash", 1, "Bee", cosine, 1),
        ("Bee", 1, "Ash", cosine, 1),
    )


def test_opening_builds_require_three_valid_items(stored):
    assert_result_rows(
        stored("approx_popular_builds"),
        ("Ash", "A", "B", "C", 2),
        ("Ash", "F", "E", "D", 1),
    )


def test_matchups_keep_a_null_lane_and_drop_unknown_opponents(stored):
    assert_result_rows(
        stored("matchup_win_rates"),
        ("TOP", "Ash", "Zed", 2, 1, 0.5, 2 / 3),
        ("TOP", "Ash", "Yew", 1, 1, 1.0, 2 / 3),
        (None, "Bee", "Yew", 2, 1, 0.5, 0.5),
    )


def test_roster_pairs_use_player_team_and_skip_champions_on_both_teams(stored):
    assert_result_rows(
        stored("roster_pair_win_rates"),
        ("Ash", "ally", "Bee", 2, 1, 0.5),
        ("Ash", "enemy", "Zed", 2, 1, 0.5),
        ("Ash", "enemy", "Bee", 1, 0, 0.0),
        ("Bee", "ally", "Ash", 1, 1, 1.0),
        ("Bee", "enemy", "Zed", 1, 1, 1.0),
    )


def test_lane_differences_do_not_count_ties_as_leads(stored):
    assert_result_rows(
        stored("lane_differences"), ("Ash", "Zed", 2, 100.0, (10 + 25) / (15 + 20), 0.5)
    )


def test_patch_trends_order_patches_numerically(stored):
    assert_result_rows(
        stored("champ_patch_trends"),
        ("Ash", "14.9", 2, 0.5, 0.5, None, None, None),
        ("Ash", "14.10", 1, 1.0, 1.0, "14.9", 0.5, 0.5),
        ("Bee", "14.9", 2, 0.5, 0.5, None, None, None),
    )


def test_player_summary_treats_null_stats_as_zero(stored):
    assert_result_rows(
        stored("player_summary"),
        ("ana", 5, 2 / 4, (9 + 5) / 5, 385 / 125, 1, "Ash", day(4)),
        ("bo", 1, 1.0, 2.0, 2.0, 1, "Bee", day(0)),
    )


def test_leaderboard_requires_three_games_per_week(stored):
    assert_result_rows(
        stored("weekly_leaderboard"), (date(2024, 6, 3), 1, "ana", 3, 2, 2 / 3)
    )


def test_rune_win_rates_count_conflicting_duplicates_under_each_rune_pair(stored):
    assert_result_rows(
        stored("rune_win_rates"),
        ("Ash", "Tide", "Gale", 2, 0.5, 2 / 3),
        ("Ash", "Tide", "Unknown (7)", 1, 0.0, 1 / 3),
    )


def test_duo_win_rate_apart_is_null_when_partner_has_no_other_games(stored):
    assert_result_rows(stored("duo_win_rates"), ("ana", "bo", 2, 0.5, 2 / 3, None))
