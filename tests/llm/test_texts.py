"""Tests for array-backed texts and how they are passed to Spark tasks."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scrimlake.llm.corpus import bounded_sample
from scrimlake.llm.tasks import annotate, iter_text_blocks
from scrimlake.llm.texts import Texts, split_words
from tests.llm.corpora import documents


@settings(database=None, deadline=None)
@given(st.lists(st.text("aB \n\té\x00\xa0", max_size=12), max_size=6))
def test_split_words_respects_text_boundaries(strings):
    words = split_words(Texts.of(strings).lowered())
    flat_words = [words.distinct()[word_id] for word_id in words.ids]
    actual = [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [string.encode().lower().split() for string in strings]


def test_blocks_keep_texts_intact_and_columns_aligned():
    texts = pa.array(["skipped", "aa", "", "bb", "a very long one", "c"])[1:]
    blocks = iter_text_blocks(texts, pa.array(range(5)), block_bytes=4)
    actual = [(list(block), row_ids.to_pylist()) for block, row_ids in blocks]
    assert actual == [
        ([b"aa", b"", b"bb"], [0, 1, 2]),
        ([b"a very long one"], [3]),
        ([b"c"], [4]),
    ]


def test_invalid_utf8_is_replaced_before_annotation(spark):
    # The bytes are corrupted on purpose.
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    annotated_df = annotate(
        docs_df, "copy string", lambda texts: ([text.decode() for text in texts],)
    )
    assert annotated_df.select("copy").first().copy == "a\ufffdb"


def test_filter_does_not_reevaluate_annotator_udf(spark, capsys):
    annotated_df = annotate(
        documents(spark, [(1, "a")]), "n int", lambda texts: ([1] * len(texts),)
    )
    annotated_df.filter("n > 0").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(500)]
    first, second = (
        bounded_sample(documents(spark, rows, n), 100).collect() for n in (1, 7)
    )
    assert first == second and 80 <= len(first) <= 100
    assert bounded_sample(documents(spark, rows), 500).count() == 500
