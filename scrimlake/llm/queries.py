"""Per-document reports that run each operator on a corpus directory with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id,
text) and `labels` (doc_id, quality). Large outputs are reported as checksums. `tokenizer_dir` is
the directory containing the tokenizer files, and defaults to TOKENIZER_DIR.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.llm.corpus import (
    bounded_sample,
    in_fold,
    read_documents,
    read_table,
    sanitized_text,
)
from scrimlake.llm.decontamination import decontaminate
from scrimlake.llm.lm_scoring import score_documents
from scrimlake.llm.minhash import MinHash
from scrimlake.llm.near_duplicates import find_near_duplicates
from scrimlake.llm.packing import tokenize_and_split, pack_pieces
from scrimlake.llm.pii import find_pii, fit_pii_tagger
from scrimlake.llm.pii_patterns import PII_KINDS
from scrimlake.llm.quality_classifier import (
    MAX_TRAINING_ROWS,
    QualityModel,
    fit_quality_model,
)
from scrimlake.llm.quality_rules import (
    apply_rules,
    base_rules,
    standard_rules,
    text_metrics,
)
from scrimlake.llm.sharding import shard_documents
from scrimlake.llm.token_counts import count_tokens
from scrimlake.llm.tokenizing import resolve_tokenizer_path
from scrimlake.sources.inputs import DataDir

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 24


def rule_verdicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's text metrics, whether it fails a base rule, and whether it is kept."""
    metrics = text_metrics()
    metrics_df = (
        read_documents(spark, data_dir).select("doc_id", "text").withColumns(metrics)
    )
    metric_cols = {name: F.col(name) for name in metrics}
    base_failed = reduce(or_, base_rules(metric_cols).values())
    return apply_rules(metrics_df, standard_rules(metric_cols)).select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces of at most 4,096 tokens, each with a token ID checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: DataDir, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = training_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def benchmark_overlap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontaminate(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_model(spark: SparkSession, data_dir: DataDir) -> QualityModel:
    """Fit the classifier with documents labelled 1 as positives, excluding the 20% holdout.

    Documents with label 0 or no label are used only as unlabelled data.
    """
    is_train = ~_is_quality_holdout()
    docs = read_table(spark, data_dir, "documents").filter(is_train)
    positive_labels = (
        read_table(spark, data_dir, "labels").filter(is_train).filter("quality = 1")
    )
    trusted_ids = bounded_sample(
        positive_labels.select("doc_id"), MAX_TRAINING_ROWS, key=("doc_id",)
    )
    return fit_quality_model(
        docs.join(F.broadcast(trusted_ids), "doc_id", "semi"), docs
    )


def quality_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's quality probability and whether it meets the threshold."""
    scored = quality_model(spark, data_dir).score(read_documents(spark, data_dir))
    return scored.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's regex match counts by PII kind, and all spans as 'kind:start:end,...'."""
    docs = read_documents(spark, data_dir)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def format_spans(spans_col: str) -> Column:
        return F.array_join(F.transform(spans_col, format_span), ",")

    return find_pii(docs, fit_pii_tagger(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def shard_layout(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's position in 24 byte-balanced shards, with identical texts adjacent.

    `law` names the balancing metric. Adding a shard moves every byte-based boundary, so
    `grown_shard` is not predicted and is always null.
    """
    return shard_documents(
        read_documents(spark, data_dir), NUM_SHARDS, group_by=["text"]
    ).select(
        "doc_id",
        "size",
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's likelihood under models trained with one of seven folds held out."""
    return score_documents(read_documents(spark, data_dir), held_out=in_fold(2, 7))


def token_totals(
    spark: SparkSession, data_dir: DataDir, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's near-duplicate group, at 80% similarity of two-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def _is_quality_holdout() -> Column:
    return in_fold(0, 5)
