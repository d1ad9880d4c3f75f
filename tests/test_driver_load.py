"""Tables that grow with match count must not be collected to the driver, even from small files."""

import pytest

from scrimlake.analyses.matchups import roster_pair_win_rates
from tests import builders as b
from tests.plans import capture_exchanges


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    match_ids = [f"m{number}" for number in range(20)]
    return b.write_tables(
        tmp_path_factory.mktemp("drafts"),
        matches=[b.match(match_id) for match_id in match_ids],
        player_info=[b.player(match_id, "ana") for match_id in match_ids],
        champs=[b.roster(match_id, ["C0", "C1"], ["C5"]) for match_id in match_ids],
    )


def count_broadcast_rows(spark, job, data: str) -> int:
    return sum(
        ex.rows for ex in capture_exchanges(spark, job, data) if not ex.partitions
    )


def test_roster_pairs_broadcast_neither_rosters_nor_matches(spark, data):
    assert count_broadcast_rows(spark, roster_pair_win_rates, data) == 0
