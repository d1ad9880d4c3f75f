"""Pack documents into fixed-capacity training sequences using best-two-fit bin packing.

The algorithm is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991):
fill a sequence greedily, longest piece first, then replace its smallest piece with the two
unpacked pieces that best fill the resulting free space.

Pieces of equal length are interchangeable, so planning needs only a histogram of piece lengths. The
histogram has `capacity` entries regardless of corpus size, and produces the same packing as a
single pass over all pieces. Each piece is then assigned a position by its rank within its length.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrimlake.llm.corpus import unique_column_name
from scrimlake.llm.tasks import annotate
from scrimlake.llm.texts import Texts, binary_array
from scrimlake.llm.tokenizing import (
    ChunkCache,
    PreTokenizer,
    load_tokenizer,
    load_tokenizer_config,
    get_special_tokens,
    split_chunks,
)
from scrimlake.operators.partitions import get_num_shuffle_partitions
from scrimlake.sources.storage import materialize

# Encoding of the token ids in the binary `ids` column.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PLAN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | PathLike, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns one row per piece: `doc_id`, a zero-based `piece` index, its `start` in the document,
    `length`, and `ids` as little-endian uint32 values. A null or empty text produces one piece
    containing only `end_id`. Null ids pass through, duplicate rows produce duplicate pieces, and
    empty input gives empty output. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least one token.")
    tokenizer_config = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer_config(tokenizer_path)
    )
    splitter = _DocumentSplitter(tokenizer_config, capacity, end_id)
    return (
        annotate(docs.select("doc_id", "text"), "pieces array<binary>", splitter)
        .select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            F.expr(f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias("length"),
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both contiguous from 0.

    Requires `doc_id`, `piece` and a `length` between 1 and `capacity`. Ties in length are broken by
    the ids, so the result does not depend on the partitioning. Duplicate rows and rows with a null
    id each get their own position. Empty input gives empty output. Other columns are preserved and
    shuffled once; an existing `sequence_id` or `offset` column is overwritten.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "serial")
    materialized = materialize(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    ranked = _rank_within_lengths(materialized, row_id_col)
    # The size of the plan depends only on the capacity; see `best_two_fit`.
    plan = pieces.sparkSession.createDataFrame(
        _build_packing_plan(_compute_length_histogram(materialized, capacity))
    )
    rank = F.col("rank")
    first_rank = F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter((rank >= first_rank) & (rank < F.col("end_rank")))
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with `ids`, `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Pack `histogram[n]` pieces of each length n into sequences of `len(histogram) - 1` tokens.

    Yields each packing pattern (piece counts by length) and the number of consecutive sequences
    that use it. A pattern repeats until one of its lengths is nearly exhausted, so there are few
    patterns per length, regardless of the number of pieces.
    """
    remaining = histogram.copy()
    while remaining.any():
        pattern, peak_counts = _fill_next_sequence(remaining.copy())
        repeats = min(
            (remaining[length] - peak_counts[length]) // count + 1
            for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * repeats
        yield pattern, int(repeats)


def _fill_next_sequence(remaining: np.ndarray) -> tuple[Counter, Counter]:
    """Return the next sequence's piece counts by length, and their peak values while filling it."""
    free_space = len(remaining) - 1
    pattern = Counter()
    lengths = np.flatnonzero(remaining).tolist()
    num_candidates = len(lengths)
    while num_candidates:
        length = lengths[num_candidates - 1]
        pattern[length] = min(int(remaining[length]), free_space // length)
        remaining[length] -= pattern[length]
        free_space -= length * pattern[length]
        num_candidates = bisect_right(lengths, free_space, hi=num_candidates - 1)
    peak_counts = pattern.copy()
    while free_space and pattern.total() > 1:
        smallest = min(pattern)
        pair = _find_best_fit_pair(remaining, free_space + smallest)
        if sum(pair) <= smallest:
            break
        np.add.at(remaining, [smallest, *pair], [1, -1, -1])
        free_space -= sum(pair) - smallest
        pattern += Counter(pair)
        peak_counts |= pattern
        pattern -= Counter([smallest])
    return pattern, peak_counts


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two piece lengths that best fill the space, or (). Ties favour closer lengths."""
    lengths = np.repeat(np.arange(free_space), np.minimum(remaining[:free_space], 2))
    partners = np.searchsorted(lengths, free_space - lengths, side="right") - 1
    candidates = np.flatnonzero(partners > np.arange(len(lengths)))[::-1]
    if not len(candidates):
        return ()
    best = candidates[np.argmax(lengths[candidates] + lengths[partners[candidates]])]
    return int(lengths[best]), int(lengths[partners[best]])


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = F.col("length")
    length_or_zero = F.when(length.between(1, capacity), length).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for piece_length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[piece_length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")
    return histogram


def _build_packing_plan(histogram: np.ndarray) -> pa.Table:
    """Map each range of ranks within a length to the consecutive sequences that hold its pieces."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in best_two_fit(histogram):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            end_rank = next_rank[length] + count * repeats
            rows.append(
                (length, next_rank[length], end_rank, count, sequence_id, offset)
            )
            next_rank[length] = end_rank
            offset += count * length
        sequence_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_PLAN_COLUMNS)).T
    return pa.table(dict(zip(_PLAN_COLUMNS, columns)))


def _rank_within_lengths(pieces: DataFrame, row_id_col: str) -> DataFrame:
    """Return each `row` with its `length` and `rank`. Salting avoids skew on common lengths."""
    piece_hash = F.xxhash64(F.coalesce("doc_id", row_id_col), "piece")
    salt = F.pmod(piece_hash, F.lit(get_num_shuffle_partitions(pieces)))
    salted = pieces.select("length", salt.alias("salt"), F.struct("*").alias("row"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    rank_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    sort_cols = [F.col("row")[name] for name in ("doc_id", "piece", row_id_col)]
    window = Window.partitionBy("length", "salt").orderBy(*sort_cols)
    # Number the rows first so that the join reuses the window's ordering and they are sorted once.
    numbered = salted.withColumn("at", F.row_number().over(window) - 1)
    return numbered.join(rank_offsets, ["length", "salt"]).select(
        "row", "length", (F.col("before") + F.col("at")).alias("rank")
    )


class _DocumentSplitter:
    def __init__(self, tokenizer_config: Broadcast, capacity: int, end_id: int):
        self._definition = tokenizer_config
        self._piece_bytes = capacity * TOKEN_ID_DTYPE.itemsize
        self._end = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
        self._memo = ChunkCache(pa.large_binary())

    def __call__(self, texts: Texts) -> tuple:
        chunks = split_chunks(texts)
        encoded = self._memo.results(chunks.vocabulary, self._encode).take(chunks.ids)
        _, chunk_offsets, all_ids = encoded.buffers()
        offsets = np.frombuffer(chunk_offsets, np.int64)[chunks.offsets].tolist()
        return (
            [self._cut(bytes(all_ids[a:b]) + self._end) for a, b in pairwise(offsets)],
        )

    def _cut(self, ids: bytes) -> list[bytes]:
        return [
            ids[i : i + self._piece_bytes]
            for i in range(0, len(ids), self._piece_bytes)
        ]

    def _encode(self, chunks: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(self._definition.value)
        special_ids = get_special_tokens(tokenizer)
        tokenize = tokenizer.model.tokenize
        pre_tokens, offsets = PreTokenizer(tokenizer)(chunks)
        ids, ends = [], [0]
        for text in pre_tokens:
            ids += (
                [special_ids[text]]
                if text in special_ids
                else [token.id for token in tokenize(text)]
            )
            ends.append(len(ids))
        id_bytes = np.array(ids, TOKEN_ID_DTYPE).tobytes()
        return binary_array(
            id_bytes, np.array(ends, np.int64)[offsets] * TOKEN_ID_DTYPE.itemsize
        )
