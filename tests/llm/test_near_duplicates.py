"""Test near-duplicate groups against connected components from an all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scrimlake.llm.minhash import MinHash
from scrimlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from scrimlake.llm.queries import near_duplicate_groups
from scrimlake.llm.rare_shingles import build_rare_shingle_buckets
from scrimlake.llm.tasks import ship_package_to_executors
from scrimlake.llm.texts import Texts
from scrimlake.sources.storage import materialize
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm import corpora as c


def make_shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_deduplicate(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = [
        (doc_id, make_shingles(text, shingle_size)) for doc_id, text in rows
    ]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        is_comparable = left_set and None not in (left_id, right_id)
        if is_comparable and 100 * len(left_set & right_set) >= 80 * len(
            left_set | right_set
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def make_adversarial_corpus() -> list[tuple]:
    """Build chained near-duplicates, boilerplate with unique suffixes, and near-threshold edits."""
    rng = random.Random(0)
    texts = [numbered_words("c", start, start + 46) for start in range(0, 100, 5)]
    suffixes = [numbered_words(f"own{i}-", 0, rng.randrange(4, 30)) for i in range(90)]
    texts += [f"{numbered_words('b', 0, 60)} {suffix}" for suffix in suffixes]
    for _ in range(110):
        words = numbered_words("e", 0, 70).split()
        for position in rng.sample(range(0, 70, 5), rng.randrange(2, 6)):
            words[position] = "edit"
        texts.append(" ".join(words))
    texts += [c.generate_text(30, seed % 20) for seed in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    texts = [
        numbered_words(f"w{pair}-", start, start + 45)
        for pair in range(200)
        for start in (0, 5)
    ]
    signatures = np.array(
        [
            minhash.signature(shingles)
            for shingles in minhash.shingle_sets(Texts.of(texts))
        ]
    )
    bands = minhash.band_keys(signatures)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 240) ** 0.5, rel=0.2)
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(0.8**6, abs=0.02)


@pytest.mark.parametrize("bucket_members", [6, 1000])
def test_finds_all_duplicates_in_large_or_split_buckets(spark, bucket_members):
    rows = make_adversarial_corpus()
    expected = brute_force_deduplicate(rows, 2)
    groups_df = find_near_duplicates(
        c.documents(spark, rows), MinHash(2), bucket_members
    )
    assert 50 < sum(is_kept for *_, is_kept in expected) < 200
    assert_same_rows(rows_of(groups_df), expected)


def test_rare_shingle_buckets_prune_boilerplate_and_keep_similar_pairs(spark):
    unrelated_texts = [
        f"{numbered_words('b', 0, 60)} {numbered_words(f'x{n}-', 0, 20)}"
        for n in range(200)
    ]
    texts = [*unrelated_texts, *(text for _, text in make_adversarial_corpus())]
    shingle_sets = MinHash(2).shingle_sets(Texts.of(texts))
    table = pa.table({"doc_id": range(len(shingle_sets)), "shingles": shingle_sets})
    ship_package_to_executors(spark)
    shingles_df = (
        spark.createDataFrame(table).selectExpr("*", "0 AS variant").repartition(3)
    )

    buckets_by_doc = defaultdict(set)
    for doc_id, bucket in rows_of(
        build_rare_shingle_buckets(shingles_df, 80, materialize)
    ):
        buckets_by_doc[doc_id].add(bucket)
    assert min(buckets_by_doc) >= len(unrelated_texts)
    for i, j in combinations(range(len(shingle_sets)), 2):
        assert buckets_by_doc[i] & buckets_by_doc[j] or not MinHash(2).are_similar(
            shingle_sets[i], shingle_sets[j]
        )


def test_similarity_threshold_is_exact_and_inclusive(spark):
    texts = [
        numbered_words(prefix, 0, num_words)
        for prefix, num_words in zip("aAbb", (104, 84, 104, 83))
    ]
    assert rows_of(find_near_duplicates(c.documents(spark, enumerate(texts)))) == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 100, 2, True),
        (3, 79, 3, True),
    ]


def test_deduplicates_edge_case_rows(spark, as_on_a_cluster):
    rows = [
        *c.EDGE_CASE_ROWS,
        (20, c.generate_text(60, 2)),
        (21, "ONE"),
        (22, c.EDGE_CASE_TEXTS[-1][300:]),
    ]
    docs_df = c.with_conflicting_columns(c.documents(spark, rows))
    assert_same_rows(
        rows_of(find_near_duplicates(docs_df)), brute_force_deduplicate(rows, 5)
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    texts_by_id = {**dict(enumerate(c.EDGE_CASE_TEXTS)), 3: c.generate_text(60, 2)}
    expected = [
        row for row in texts_by_id.items() if row[0] not in (5, 13)
    ] + c.EDGE_CASE_ROWS[-2:]
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(rows_of(deduplicated_df.select("doc_id", "text")), expected)
    c.assert_other_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_text_input_is_unchanged(spark, rows):
    assert rows_of(drop_near_duplicates(c.documents(spark, rows))) == rows


def test_sample_corpus_matches_crosscheck_sql(spark, medium_dir):
    groups_df = near_duplicate_groups(spark, medium_dir)
    assert assert_matches_sql(groups_df, near_duplicate_groups, medium_dir) == 1000
