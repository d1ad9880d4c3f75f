"""Tests that compare token counts against the `tokenizers` library."""

import json

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from scrimlake.llm import tokenizing
from scrimlake.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_totals
from scrimlake.llm.texts import Texts
from scrimlake.llm.token_counts import count_tokens, find_single_token_strings
from scrimlake.llm.tokenizing import (
    PreTokenizer,
    load_tokenizer_config,
    split_chunks,
    resolve_tokenizer_path,
)
from tests.comparing import assert_same_rows, rows_of
from tests.llm import corpora as c

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'sÉéßµªa1٣\x85\xa0\u2003\u3000\u0301\x1c",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def tokenizer(path) -> Tokenizer:
    return Tokenizer.from_file(str(path))


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    )
)
def test_chunked_tokenization_matches_full_text_tokenization(tokenizer, parts):
    text = "".join(parts)
    pre_tokenize = PreTokenizer(tokenizer)
    chunks = split_chunks(Texts.of([text]))
    ids = []
    for pre_token in pre_tokenize(chunks.vocabulary.take(chunks.ids))[0]:
        bpe_ids = [token.id for token in tokenizer.model.tokenize(pre_token)]
        ids += (
            [tokenizer.token_to_id(pre_token)]
            if pre_token == "<|endoftext|>"
            else bpe_ids
        )
    assert ids == encode_token_ids(tokenizer, text)


@pytest.mark.parametrize(
    ("room", "computed"), [(10**6, "a bb ccc"), (0, "a bb ccc a bb")]
)
def test_chunks_are_recomputed_only_after_cache_eviction(monkeypatch, room, computed):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", room)
    cache = tokenizing.ChunkCache(pa.int64())
    cache_misses = []

    def compute_lengths(chunks: pa.Array) -> pa.Array:
        cache_misses.extend(chunks.to_pylist())
        return pc.binary_length(chunks)

    for chunks in (["a", "bb"], ["ccc", "a"], [], ["bb"]):
        lengths = cache.results(pa.array(chunks, pa.large_binary()), compute_lengths)
        assert lengths.to_pylist() == list(map(len, chunks))
    assert cache_misses == computed.encode().split()


def test_token_counts_match_library_on_edge_case_rows(spark, path, tokenizer):
    counts_df = count_tokens(c.edge_case_documents(spark), path)
    expected = [
        (doc_id, len(encode_token_ids(tokenizer, text)))
        for doc_id, text in c.EDGE_CASE_ROWS
    ]
    assert_same_rows(rows_of(counts_df.select("doc_id", "n_tokens")), expected)
    c.assert_other_columns_preserved(counts_df, "n_tokens")
    assert count_tokens(c.documents(spark, []), path).isEmpty()
    assert rows_of(count_tokens(c.documents(spark, [(1, None)]), path)) == [
        (1, None, 0)
    ]


def test_single_token_fast_path_excludes_entries_unreachable_by_merges(spark, tmp_path):
    vocabulary = {
        token: token_id for token_id, token in enumerate("a b c ab bc abc".split())
    }
    tiny_tokenizer = Tokenizer(
        models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    tiny_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tiny_tokenizer.enable_truncation(1)
    tiny_tokenizer.save(str(tmp_path / "tiny.json"))

    assert find_single_token_strings(tiny_tokenizer) == set(vocabulary) - {"abc"}
    counts_df = count_tokens(
        c.documents(spark, [(1, "abc"), (2, "ab")]), tmp_path / "tiny.json"
    )
    assert rows_of(counts_df) == [(1, "abc", 2), (2, "ab", 1)]


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    config = json.loads(resolve_tokenizer_path(COUNTING_TOKENIZER).read_text("utf-8"))
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="white space"):
        load_tokenizer_config(tmp_path / "unsplit.json")


def test_token_totals_match_library_on_sample_corpus(spark, medium_dir):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(COUNTING_TOKENIZER)))
    expected = [
        (
            doc_id,
            len(text.encode()),
            count := len(encode_token_ids(tokenizer, text)),
            count > 1024,
        )
        for doc_id, text in c.read_texts(medium_dir).items()
    ]
    assert_same_rows(rows_of(token_totals(spark, medium_dir)), expected)
