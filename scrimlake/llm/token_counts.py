"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token.

Vocabulary membership is not sufficient, because an entry may be unreachable by the merge rules.
Each entry is therefore encoded once up front, and only those that round-trip use the fast path.
"""

from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from scrimlake.llm.tasks import annotate
from scrimlake.llm.texts import Texts, sum_segments
from scrimlake.llm.tokenizing import (
    ChunkCache,
    PreTokenizer,
    load_tokenizer,
    load_tokenizer_config,
    get_special_tokens,
    split_chunks,
)


def count_tokens(docs: DataFrame, tokenizer_path: str | PathLike) -> DataFrame:
    """Add an `n_tokens` column with each text's token count, without adding BOS or EOS tokens.

    A special token in the text counts as one token. Null and empty texts have 0 tokens, and long
    texts are not truncated. All rows are preserved, including duplicates, and empty input gives
    empty output. Other columns pass through unchanged; an existing `n_tokens` is overwritten.
    """
    definition = load_tokenizer_config(tokenizer_path)
    single_tokens = find_single_token_strings(load_tokenizer(definition))
    # The broadcast size is bounded by the tokenizer file, regardless of corpus size.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (definition, single_tokens)
    )
    return annotate(docs, "n_tokens bigint", _TokenCounter(tokenizer_broadcast))


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the special tokens and the vocabulary entries that encode to exactly their own ID."""
    tokenize = tokenizer.model.tokenize
    return frozenset(get_special_tokens(tokenizer)).union(
        text
        for text, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if [token.id for token in tokenize(text)] == [token_id]
    )


class _TokenCounter:
    def __init__(self, tokenizer_broadcast: Broadcast):
        self._shared = tokenizer_broadcast
        self._memo = ChunkCache(pa.int64())

    def __call__(self, texts: Texts) -> tuple:
        chunks = split_chunks(texts)
        counts = self._memo.results(chunks.vocabulary, self._count).to_numpy()
        return (sum_segments(counts[chunks.ids], chunks.offsets),)

    def _count(self, chunks: pa.Array) -> pa.Array:
        definition, single_tokens = self._shared.value
        tokenizer = load_tokenizer(definition)
        tokenize = tokenizer.model.tokenize
        pre_tokens, offsets = PreTokenizer(tokenizer)(chunks)
        counts = [
            1 if text in single_tokens else len(tokenize(text)) for text in pre_tokens
        ]
        return pa.array(sum_segments(np.array(counts, np.int64), offsets))
