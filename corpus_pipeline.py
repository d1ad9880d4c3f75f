"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. The
data directory contains `documents`, their quality `labels` and the decontamination `benchmark`.

Every stage except the last preserves its input columns, regardless of their names, and updates
`n_chars` when the text changes. Nulls in other columns pass through, texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake import cli
from scrimlake.llm import queries
from scrimlake.llm.corpus import read_documents, read_table
from scrimlake.llm.decontamination import decontaminate
from scrimlake.llm.near_duplicates import drop_near_duplicates
from scrimlake.llm.packing import pack_pieces
from scrimlake.llm.pii import find_pii, fit_pii_tagger
from scrimlake.sources.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, using a classifier trained on `labels`.

    Null text is scored as an empty string, and duplicate rows receive the same score.
    """
    scored = queries.quality_model(spark, data_dir).score(_wrap_rows(docs))
    return scored.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id.

    Rows with no words or no id are all kept. Rows that share an id are reduced to one.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove word 10-grams found in the benchmark and drop fully contaminated documents.

    Null and empty texts are unchanged, and duplicate rows are processed identically.
    """
    annotated = decontaminate(
        _wrap_rows(docs), read_table(spark, data_dir, "benchmark")
    )
    return _unwrap_with_text(
        annotated.filter("n_hit = 0 OR n_hit < n_words"), F.col("clean_text")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with type placeholders such as '[EMAIL]', preserving all rows and null texts."""
    return _unwrap_with_text(
        find_pii(_wrap_rows(docs), fit_pii_tagger(docs)), F.col("redacted_text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a packed sequence.

    Null or empty text yields only the end token. All rows are packed, including duplicates.
    """
    return pack_pieces(queries.training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and a `row` struct of all columns, so operators cannot overwrite the input."""
    return docs.select("text", F.struct("*").alias("row"))


def _unwrap_with_text(wrapped: DataFrame, text: Column) -> DataFrame:
    """Flatten the `row` struct, replacing `text` and updating `n_chars` where the text changed."""
    row = F.col("row").withField("text", text)
    row_schema = wrapped.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length(text).cast(row_schema["n_chars"].dataType)
        n_chars = F.when(text != F.col("text"), length).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return wrapped.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    cli.main(jobs={"run": run})
