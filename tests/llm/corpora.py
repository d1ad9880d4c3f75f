"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ren tu sa vel or né pa di gru an stö le the".split()

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "annotations base_spans clean_text component_id count digest features held_out ids item_ids"
    " kept Key label length license lot n_hit n_shingles n_tokens n_words new_items offset part"
    " pieces rank redacted_text rejected_by removal_spans row salt score sequence_id serial shard"
    " size slot spans words _annotations _key odd.name"
).split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random pseudo-words, grouped into sentences and lines."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        parts += [word.capitalize() if not parts or "." in parts[-1] else word]
        parts += rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])
    return "".join(parts[:-1])


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "two  words\n",
    "ÉCOLE école İstanbul ǅ ΟΔΟΣ 𐌰𐌱 😀😀 e\u0301 J\u030c",
    "no\u00a0break\u2003 wide\u3000 \n\n  spaces\x85 \x1c\x00 end  ",
    "it's 'S we'll 1234 3.14 a.b.'s <|endoftext|> x<|startoftext|>y <|endoftext| ",
    "line\nline\n \n \nline\r\nLine\nline",
    "la " * 400,
    "x" * 30_000,
    generate_text(80, 0),
    generate_text(80, 0),
    generate_text(12_000, 1),
]
# The edge-case texts keyed by index, plus a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (12, EDGE_CASE_TEXTS[12]),
    (3, generate_text(60, 2)),
    (None, generate_text(70, 3)),
    (None, None),
]


def to_arrow_table(rows: list[tuple], id_column: str = "doc_id") -> pa.Table:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(list(rows))).repartition(num_partitions)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add a sentinel column for each conflicting name not yet present, and an all-null column."""
    sentinel_columns = (
        F.lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in docs_df.columns
    )
    return docs_df.select(
        "*", F.lit(None).cast("string").alias("lang"), *sentinel_columns
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def assert_other_columns_preserved(result_df: DataFrame, *overwritten: str) -> None:
    """Assert that the conflicting columns are unchanged, except those declared as overwritten."""
    preserved = [f"`{name}`" for name in CONFLICTING_COLUMNS if name not in overwritten]
    assert len(result_df.columns) == len(set(result_df.columns))
    assert result_df.select("lang", *preserved).distinct().collect() == [
        (None, *["mine"] * len(preserved))
    ]


def write_corpus(data_dir: Path, docs, benchmark=(), labels: dict | None = None) -> str:
    table, labels = to_arrow_table(list(docs)), labels or {}
    lengths = [text and len(text) or 0 for text in table["text"].to_pylist()]
    table = table.append_column("lang", pa.nulls(len(table), pa.string()))
    table = table.append_column("n_chars", pa.array(lengths, pa.int64()))
    labels_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    data_dir.mkdir(exist_ok=True)
    pq.write_table(table, data_dir / "documents.parquet")
    pq.write_table(
        to_arrow_table(list(benchmark), "item_id"), data_dir / "benchmark.parquet"
    )
    pq.write_table(
        pa.table([[*labels], [*labels.values()]], labels_schema),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
