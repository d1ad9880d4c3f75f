"""Tests for histogram sort: exact splitter counts, balanced shards and contiguous slots."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from scrimlake.llm import sharding
from scrimlake.llm.queries import shard_layout
from scrimlake.llm.sharding import find_splitters, shard_documents, write_shards
from tests.comparing import assert_same_rows, rows_of
from tests.llm import corpora as c


def validated_shard_sizes(sharded_df) -> Counter:
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    sizes, row_counts = Counter(), Counter()
    for shard, slot, size in sorted(
        rows_of(sharded_df.select("shard", "slot", "size"))
    ):
        assert slot == row_counts[shard]
        row_counts[shard] += 1
        sizes[shard] += size
    return sizes


def test_splitters_meet_tolerance_with_exact_counts_after_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_PROBES_PER_PASS", 1)
    rng = random.Random(0)
    rows = [
        (hashlib.md5(bytes(n)).hexdigest().upper(), rng.randint(1, 9))
        for n in range(5000)
    ]
    total_bytes = sum(size for _, size in rows)
    splitters = find_splitters(
        spark.createDataFrame(rows, "key string, size long"), 7, 0.002
    )

    assert len(splitters) == 6
    for i, splitter in enumerate(splitters, 1):
        sizes_below = [size for key, size in rows if key < splitter.key]
        assert (splitter.bytes_below, splitter.rows_below) == (
            sum(sizes_below),
            len(sizes_below),
        )
        assert abs(sum(sizes_below) - i * total_bytes / 7) <= 0.002 * total_bytes / 7


@pytest.mark.parametrize("shards", [1, 2, 24])
def test_only_oversized_groups_are_split_across_shards(spark, as_on_a_cluster, shards):
    rows = [
        (n, "copy " * 20 if n % 3 == 0 else c.generate_text(n // 3 % 30, n // 3))
        for n in range(3000)
    ]
    sharded_df = shard_documents(
        c.documents(spark, [*rows, (-1, "x" * 900)]), shards, ["text"]
    )
    sizes = validated_shard_sizes(sharded_df)
    shards_by_text = defaultdict(set)
    for text, shard in rows_of(sharded_df.filter("size > 40").select("text", "shard")):
        shards_by_text[text].add(shard)

    assert set(sizes) == set(range(shards))
    assert all(abs(size - sizes.total() / shards) <= 908 for size in sizes.values())
    assert {
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    } <= {"copy " * 20}


def test_sharding_shuffles_once_and_is_independent_of_partitioning(spark, capsys):
    docs_df = spark.range(500).selectExpr(
        "id AS doc_id", "repeat('x', int(id % 70)) AS text"
    )
    sharded_df = shard_documents(docs_df, 3)
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert rows_of(sharded_df) == rows_of(shard_documents(docs_df.repartition(7), 3))


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    rows = [(doc_id, c.generate_text(5, doc_id)) for doc_id in range(300)]
    write_shards(shard_documents(c.documents(spark, rows), 2), str(tmp_path / "shards"))
    written_rows = []
    for shard in range(2):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row
            for part_file in part_files
            for row in pq.ParquetFile(part_file).read().to_pylist()
        ]
        assert len(part_files) > 1 and [row["slot"] for row in shard_rows] == list(
            range(len(shard_rows))
        )
        written_rows += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert sorted(written_rows) == rows


def test_assigns_slots_to_all_edge_case_rows(spark):
    sharded_df = shard_documents(c.edge_case_documents(spark), 24)
    expected = [(*row, len((row[1] or "").encode()) + 8) for row in c.EDGE_CASE_ROWS]
    assert_same_rows(rows_of(sharded_df.select("doc_id", "text", "size")), expected)
    assert set(validated_shard_sizes(sharded_df)) <= set(range(24))
    c.assert_other_columns_preserved(sharded_df, "size", "shard", "slot")


def test_handles_empty_input_and_identical_sort_keys(spark):
    assert shard_documents(c.documents(spark, []), 4).isEmpty()
    sharded_df = shard_documents(c.documents(spark, [(None, None)] * 5), 4)
    assert list(validated_shard_sizes(sharded_df).values()) == [40]


def test_sample_corpus_shards_are_complete_and_balanced(spark, large_dir):
    layout_df = shard_layout(spark, large_dir)
    texts = {doc_id: text.encode() for doc_id, text in c.read_texts(large_dir).items()}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(rows_of(layout_df.drop("shard", "slot")), expected)
    sizes = validated_shard_sizes(layout_df)
    assert len(sizes) == 24 and max(sizes.values()) <= 1.1 * sizes.total() / 24
