"""Find pairs of players that co-occur more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrimlake.operators.joins import join_skewed
from scrimlake.sources.storage import materialize

# No game mode has more players than this; anything above it is handled as a large group.
MAX_TEAM_SIZE = 16

_PAIR_COLUMNS = ["first", "second"]


def find_repeat_cooccurrences(
    members: DataFrame,
    member: str,
    group: Sequence[str],
    max_team_size: int = MAX_TEAM_SIZE,
) -> DataFrame:
    """Return a row (`first`, `second`, *group) per shared group, for pairs that share several.

    Pairs that co-occur only once may also be included. `first` sorts before `second`.
    `members` must be distinct and free of nulls; it is read several times, so materialize it.

    A team-sized group yields a bounded number of pairs. A large group, such as many players stored
    under one match id, would yield quadratically many. However, two members who share two groups
    also share one that is the largest group of neither. Each member's largest group above
    `max_team_size` is therefore excluded from the self-join and checked only for pairs found
    elsewhere. No repeat co-occurrence is missed.
    """
    group = list(group)
    members = members.select(member, *group)
    large_groups = _find_large_groups(members, group, max_team_size)
    if large_groups.isEmpty():
        return _generate_pairs(members, member, group)

    large_group_rows = join_skewed(members, large_groups, group)
    largest = large_group_rows.groupBy(member).agg(
        F.max(F.struct("size", *group)).alias("crowd")
    )
    excluded = largest.select(member, "crowd.*")
    pairs = _generate_pairs(
        members.join(excluded, [member, *group], "left_anti"), member, group
    )

    # Of two members' largest groups, only the smaller can contain both members.
    recovered_pairs = (
        _join_pair_values(pairs, largest)
        .select(*_PAIR_COLUMNS, F.least("of_first", "of_second").alias("crowd"))
        .select(*_PAIR_COLUMNS, "crowd.*")
    )
    for side in _PAIR_COLUMNS:
        memberships = large_group_rows.withColumnRenamed(member, side)
        recovered_pairs = join_skewed(
            recovered_pairs, memberships, [side, *group], "left_semi"
        )
    return pairs.unionByName(recovered_pairs.drop("size"))


def build_partner_graph(
    members: DataFrame,
    member: str,
    group: Sequence[str],
    max_team_size: int = MAX_TEAM_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Return edges (`first`, `second`) connecting all partners, and each member's `partners` count.

    Partners share a group for at least two distinct values of the first column in `group`. Members
    without a partner are omitted. See `find_repeat_cooccurrences` for requirements on `members`.

    If a large group recurs, all its members are partners. Those pairs are counted without being
    enumerated: members of exactly the same large groups form a cohort, which is represented by its
    minimum member, the `leader`.
    """
    group = list(group)
    members = members.select(member, *group)
    large_groups = _find_large_groups(members, group, max_team_size)
    if large_groups.isEmpty():
        edges = materialize(
            _find_recurring_pairs(_generate_pairs(members, member, group), group)
        )
        return edges, _sum_partner_counts(_explode_endpoints(edges), member)

    large_group_rows = join_skewed(members, large_groups, group, "left_semi")
    cohorts = materialize(_build_cohorts(large_group_rows, member, group))
    leaders = cohorts.filter(F.col(member) == F.col("leader"))
    leader_groups = materialize(
        join_skewed(large_group_rows, leaders, [member], "left_semi")
    )
    self_pairs = leader_groups.select(
        *(F.col(member).alias(side) for side in _PAIR_COLUMNS), *group
    )
    cross_pairs = find_repeat_cooccurrences(leader_groups, member, group, max_team_size)
    cohort_edges = materialize(
        _find_recurring_pairs(self_pairs.unionByName(cross_pairs), group)
    )
    sizes = leaders.selectExpr("leader AS second", "size")
    cohort_partner_counts = (
        join_skewed(
            cohort_edges.union(cohort_edges.select(_PAIR_COLUMNS[::-1])).distinct(),
            sizes,
            ["second"],
        )
        .groupBy(F.col("first").alias("leader"))
        .agg((F.sum("size") - 1).alias("partners"))
    )
    partnered = join_skewed(
        cohorts, cohort_partner_counts.filter("partners > 0"), ["leader"]
    )

    team_pairs = materialize(
        _generate_pairs(
            join_skewed(members, large_groups, group, "anti"), member, group
        )
    )
    large_group_pairs = _find_shared_large_groups(
        team_pairs, cohorts, leader_groups, member, group
    )
    team_edges = materialize(
        _find_recurring_pairs(
            team_pairs.unionByName(large_group_pairs), group
        ).subtract(_find_recurring_pairs(large_group_pairs, group))
    )
    edges = team_edges.union(cohort_edges).union(partnered.select("leader", member))
    counts = _explode_endpoints(team_edges).union(partnered.select(member, "partners"))
    return materialize(edges.filter("first != second")), _sum_partner_counts(
        counts, member
    )


def _find_large_groups(
    members: DataFrame, group: list[str], max_team_size: int
) -> DataFrame:
    sizes = members.groupBy(*group).agg(F.count("*").alias("size"))
    return sizes.filter(F.col("size") > max_team_size)


def _generate_pairs(members: DataFrame, member: str, group: list[str]) -> DataFrame:
    left, right = (members.withColumnRenamed(member, side) for side in _PAIR_COLUMNS)
    return join_skewed(left, right, group).filter(F.col("first") < F.col("second"))


def _find_recurring_pairs(cooccurrences: DataFrame, group: list[str]) -> DataFrame:
    """Return the pairs that occur with more than one distinct value of the first `group` column."""
    is_repeat = (F.min(group[0]) < F.max(group[0])).alias("again")
    return (
        cooccurrences.groupBy(_PAIR_COLUMNS)
        .agg(is_repeat)
        .filter("again")
        .select(_PAIR_COLUMNS)
    )


def _join_pair_values(cooccurrences: DataFrame, values: DataFrame) -> DataFrame:
    """Inner-join each distinct pair to its members' values, as `of_first` and `of_second`."""
    pairs = cooccurrences.select(_PAIR_COLUMNS).distinct()
    for side in _PAIR_COLUMNS:
        pairs = join_skewed(pairs, values.toDF(side, f"of_{side}"), [side])
    return pairs


def _build_cohorts(memberships: DataFrame, member: str, group: list[str]) -> DataFrame:
    """Return each member's large group count (`crowds`) and their cohort's `leader` and `size`.

    Sets of groups are compared by 128-bit digests, since a member can be in any number of groups.
    """
    digest = F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), *group)) for seed in range(2)))
    digests = memberships.groupBy(member).agg(
        digest.alias("digest"), F.count("*").alias("crowds")
    )
    cohorts = digests.groupBy("digest").agg(F.min(member), F.count("*"))
    return join_skewed(
        digests, cohorts.toDF("digest", "leader", "size"), ["digest"]
    ).drop("digest")


def _find_shared_large_groups(
    cooccurrences: DataFrame,
    cohorts: DataFrame,
    leader_groups: DataFrame,
    member: str,
    group: list[str],
) -> DataFrame:
    """Return the large groups each pair shares, probing from the member who belongs to fewer."""
    pairs = _join_pair_values(
        cooccurrences, cohorts.select(member, F.struct("crowds", "leader"))
    )
    probe_leader, other_leader = (
        fn("of_first", "of_second")["leader"] for fn in (F.least, F.greatest)
    )
    candidates = join_skewed(
        pairs.withColumn(member, probe_leader), leader_groups, [member]
    )
    shared = join_skewed(
        candidates.withColumn(member, other_leader),
        leader_groups,
        [member, *group],
        "left_semi",
    )
    return shared.select(*_PAIR_COLUMNS, *group)


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(_PAIR_COLUMNS)), F.lit(1))


def _sum_partner_counts(counts: DataFrame, member: str) -> DataFrame:
    return (
        counts.toDF(member, "some").groupBy(member).agg(F.sum("some").alias("partners"))
    )
