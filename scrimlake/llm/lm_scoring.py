"""Score documents with a byte-level context-tree model and a word unigram baseline.

Both models are trained from counts over all training documents and kept as DataFrames. The tree is
partitioned by the two most recent bytes and each subtree is weighted independently; only the top
levels (at most 257 x 255 nodes) are collected to the driver. Scoring broadcasts a bounded number of
the most frequent terms, which also removes all hot keys from the join for the remaining terms.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.llm import context_tree as tree
from scrimlake.llm.corpus import sanitized_text
from scrimlake.llm.tasks import annotate, iter_text_blocks, ship_package_to_executors
from scrimlake.llm.texts import (
    Terms,
    Texts,
    group_by_segment,
    lengths_to_offsets,
    positions_to_segment_ids,
    split_words,
    sum_segments,
)
from scrimlake.operators.joins import join_skewed
from scrimlake.sources import storage

CONTEXT_BYTES = 4
MAX_BROADCAST_TERMS = 1_000_000

# Marks the start and end of a text. This byte never appears in valid UTF-8.
_BOUNDARY_MARKER = b"\xff"
_SPLIT_DEPTH = 2
_MAX_BROADCAST_WORD_LENGTH = 32
# A task flushes its buffered counts once they exceed this size.
_MAX_BUFFER_BYTES = 24 << 20

_COUNTS_SCHEMA = pa.schema(
    {"word": pa.binary(), "gram": pa.int64(), "trained": pa.int64(), "seen": pa.int64()}
)
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double,"
    " words array<struct<word: binary, times: bigint>>,"
    " n_bytes bigint, score double, grams array<struct<gram: bigint, times: bigint>>"
)


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    depth: int = CONTEXT_BYTES,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score every row.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended.
    Returns one row per input row, with `doc_id`, `held_out` and:

    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (constant across rows);
    - `base_score`: the log10 probability under the word unigram model with add-one smoothing;
    - `score`: the log10 probability under the context tree of the words' bytes, with a space after
      each word and a final end byte;
    - `bits_per_byte`: `score` expressed as a code length per byte.

    A null, empty or blank text consists of just the end token, and long texts are not truncated.
    Rows with null or duplicate IDs are counted and scored normally; a null `held_out` is treated as
    false. With no training rows, every byte costs 8 bits. Empty input produces empty output. Other
    columns are ignored.

    A subtree has at most 256 ** (depth - 1) n-grams, and far fewer for real text.
    `max_broadcast_terms` affects only the query plan, not the results.
    """
    if not _SPLIT_DEPTH <= depth <= 6:
        raise ValueError("The context must be 2 to 6 bytes deep.")
    spark = docs_df.sparkSession
    ship_package_to_executors(spark)
    input_df = docs_df.select(
        "doc_id", "text", held_out.eqNullSafe(True).alias("held_out")
    )
    counts_df = storage.materialize(
        input_df.select(sanitized_text(), "held_out")
        .mapInArrow(
            partial(_count_terms, depth),
            "word binary, gram long, trained long, seen long",
        )
        .groupBy("word", "gram")
        .agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))
    )
    words_df = counts_df.where("word IS NOT NULL").withColumns(
        {
            "n_known": F.expr("bigint(trained > 0)"),
            "log_counts": F.expr("log10(trained + 1)"),
        }
    )
    train_tokens, vocab_size = (
        total or 0 for total in words_df.agg(F.sum("trained"), F.sum("n_known")).first()
    )
    words_df = words_df.select("word", "n_known", "log_counts", "seen")
    ngrams_df = storage.materialize(
        _compute_ngram_scores(counts_df.where("gram IS NOT NULL").drop("word"), depth)
    )

    short_words_df = words_df.where(
        F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )
    frequent_terms = [
        _collect_top_terms(df, max_broadcast_terms)
        for df in (short_words_df, ngrams_df)
    ]
    scorer = partial(
        _score_frequent_terms, depth, spark.sparkContext.broadcast(frequent_terms)
    )
    partial_scores_df = annotate(input_df, _PARTIAL_SCORES_SCHEMA, scorer).drop("text")
    partial_scores_df = storage.materialize(
        partial_scores_df.withColumn("row", F.monotonically_increasing_id())
    )
    scores_df = partial_scores_df
    for terms_col, lookup_df in (("words", words_df), ("grams", ngrams_df)):
        scores_df = _add_rare_term_scores(
            scores_df,
            partial_scores_df.select("row", F.inline(terms_col)),
            lookup_df.drop("seen"),
        )
    log_normalizer = math.log10(train_tokens + vocab_size + 1)
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_normalizer).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _extract_words_and_ngrams(texts: Texts, depth: int) -> tuple[Terms, Terms]:
    lines = [b" ".join([*text.split(), _BOUNDARY_MARKER]) for text in texts.lowered()]
    offsets = lengths_to_offsets([len(line) for line in lines])
    padding = _BOUNDARY_MARKER * depth
    padded = padding + padding.join(lines) + bytes(7)
    # View each sliding 8-byte window as a little-endian integer.
    windows = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
    starts = offsets[:-1] + depth * np.arange(len(lines))
    packed_ngrams = np.concatenate(
        [windows[start : start + len(line)] for start, line in zip(starts, lines)]
    )
    packed_ngrams &= (1 << 8 * (depth + 1)) - 1
    encoded_ngrams = Terms.of(pa.array(packed_ngrams), offsets)
    next_byte, context = np.divmod(encoded_ngrams.vocabulary.to_numpy(), 1 << 8 * depth)
    ngrams = Terms(encoded_ngrams.ids, pa.array(context << 8 | next_byte), offsets)
    return split_words(Texts(b"".join(lines), offsets)), ngrams


def _count_terms(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each word and n-gram in a partition, over training rows and over all rows."""
    buffers = {"word": [], "gram": []}
    for batch in batches:
        for texts, held_out in iter_text_blocks(*batch.columns):
            is_train = ~held_out.to_numpy(zero_copy_only=False)
            for term_col, terms in zip(
                buffers, _extract_words_and_ngrams(texts, depth)
            ):
                total_counts = np.bincount(terms.ids)
                train_counts = np.bincount(
                    terms.ids[is_train.repeat(terms.counts)],
                    minlength=len(total_counts),
                )
                buffers[term_col].append(
                    pa.table(
                        {
                            term_col: terms.vocabulary,
                            "t": train_counts,
                            "s": total_counts,
                        }
                    )
                )
                if sum(table.nbytes for table in buffers[term_col]) > _MAX_BUFFER_BYTES:
                    yield from _flush_counts(buffers[term_col], term_col)
    for term_col, tables in buffers.items():
        yield from _flush_counts(tables, term_col)


def _flush_counts(tables: list[pa.Table], term_col: str) -> list[pa.RecordBatch]:
    if not tables:
        return []
    by_term = pa.concat_tables(tables).group_by(term_col, use_threads=False)
    terms, train_counts, total_counts = by_term.aggregate(
        [("t", "sum"), ("s", "sum")]
    ).columns
    tables.clear()
    keys = {"word": pa.nulls(len(terms)), "gram": pa.nulls(len(terms)), term_col: terms}
    return (
        pa.table({**keys, "trained": train_counts, "seen": total_counts})
        .cast(_COUNTS_SCHEMA)
        .to_batches(1 << 16)
    )


def _compute_ngram_scores(counts_df: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's `score`: the log10 probability of its last byte given its context."""
    num_levels = depth - _SPLIT_DEPTH + 1
    subtrees = counts_df.withColumn(
        "root", F.shiftright("gram", 8 * num_levels)
    ).groupBy("root")

    def summarize_subtree(subtree: pa.Table) -> pa.Table:
        ngrams = subtree["gram"].to_numpy()
        train_counts = subtree["trained"].to_numpy()
        roots = [
            tree.build_levels_from_ngrams(
                ngrams, train_counts, bit_position, num_levels
            )[-1]
            for bit_position in tree.BIT_POSITIONS
        ]
        columns = zip(
            *(
                (tree.get_ancestors(root.nodes), *root.counts, root.log_weighted)
                for root in roots
            )
        )
        return pa.table(
            list(map(np.concatenate, columns)), ["node", "zeros", "ones", "log"]
        )

    summaries_df = subtrees.applyInArrow(
        summarize_subtree, "node long, zeros double, ones double, log double"
    )
    node_totals = summaries_df.groupBy("node").sum("zeros", "ones", "log").toArrow()
    nodes, zeros, ones, log_children = (
        column.to_numpy() for column in node_totals.columns
    )
    top_levels = tree.build_weighted_levels(
        nodes, np.array([zeros, ones]), log_children, _SPLIT_DEPTH
    )
    top_levels_broadcast = counts_df.sparkSession.sparkContext.broadcast(top_levels)

    def score_subtree(subtree: pa.Table) -> pa.Table:
        ngrams = subtree["gram"].to_numpy()
        train_counts = subtree["trained"].to_numpy()
        probability = np.ones(len(ngrams))
        for bit_position in tree.BIT_POSITIONS:
            subtree_levels = tree.build_levels_from_ngrams(
                ngrams, train_counts, bit_position, num_levels
            )
            probability *= tree.predict(
                ngrams, bit_position, subtree_levels + top_levels_broadcast.value
            )
        return pa.table(
            {"gram": ngrams, "score": np.log10(probability), "seen": subtree["seen"]}
        )

    return subtrees.applyInArrow(score_subtree, "gram long, score double, seen long")


def _collect_top_terms(terms_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent terms, using a frequency histogram to avoid a sort."""
    bucket_expr = F.floor(4 * F.log2("seen"))
    remaining, min_bucket = limit, math.inf
    for bucket, bucket_size in sorted(
        terms_df.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        if bucket_size > remaining:
            break
        remaining = remaining - bucket_size
        min_bucket = bucket
    return (
        terms_df.where(bucket_expr >= min_bucket)
        .drop("seen")
        .toArrow()
        .combine_chunks()
    )


def _score_frequent_terms(depth: int, frequent: Broadcast, texts: Texts) -> tuple:
    (words, ngrams), (word_table, ngram_table) = (
        _extract_words_and_ngrams(texts, depth),
        frequent.value,
    )
    return *_look_up_terms(words, word_table), *_look_up_terms(ngrams, ngram_table)


def _look_up_terms(terms: Terms, lookup_table: pa.Table) -> tuple:
    """Return each text's term count, summed lookup values, and unmatched terms with their counts."""
    keys, *value_columns = lookup_table.columns
    vocabulary = terms.vocabulary.cast(keys.type)
    matches = pc.index_in(keys, vocabulary)
    vocab_indices = matches.drop_null().to_numpy()
    is_matched = matches.is_valid()
    sums = []
    for column in value_columns:
        values = np.zeros(len(vocabulary), column.type.to_pandas_dtype())
        values[vocab_indices] = column.filter(is_matched).to_numpy()
        sums.append(sum_segments(values[terms.ids], terms.offsets))
    is_rare = np.ones(len(vocabulary), bool)
    is_rare[vocab_indices] = False
    positions = np.flatnonzero(is_rare[terms.ids])
    doc_term_keys = (
        positions_to_segment_ids(positions, terms.offsets) << 32 | terms.ids[positions]
    )
    doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
    doc_indices, term_ids = np.divmod(doc_term_keys, 1 << 32)
    field_names = [lookup_table.column_names[0], "times"]
    rare_terms = pa.StructArray.from_arrays(
        [vocabulary.take(term_ids), counts], field_names
    )
    return (
        terms.counts,
        *sums,
        group_by_segment(rare_terms, doc_indices, len(terms.counts)),
    )


def _add_rare_term_scores(
    scores_df: DataFrame, rare_terms_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Join non-broadcast terms to the lookup table and add their values to each row's totals."""
    join_key, *value_cols = lookup_df.columns
    sum_exprs = (
        F.sum(F.col("times") * F.col(name)).alias(f"rare_{name}") for name in value_cols
    )
    rare_scores_df = (
        join_skewed(rare_terms_df, lookup_df, [join_key]).groupBy("row").agg(*sum_exprs)
    )
    totals = {name: F.col(name) + F.zeroifnull(f"rare_{name}") for name in value_cols}
    return scores_df.join(rare_scores_df, "row", "left").withColumns(totals)
