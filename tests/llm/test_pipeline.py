"""End-to-end tests for the corpus pipeline. The texts and the email address are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scrimlake.llm.corpus import read_documents
from scrimlake.llm.packing import TOKEN_ID_DTYPE
from scrimlake.llm.queries import PACKING_TOKENIZER
from scrimlake.llm.tokenizing import resolve_tokenizer_path
from scrimlake.sources.storage import materialize
from tests.comparing import rows_of
from tests.llm import corpora as c

BENCHMARK_ITEM = c.generate_text(70, 900)
CLEAN_DOCS = {
    doc_id: c.generate_text(60 + doc_id % 90, doc_id) for doc_id in range(300)
}
LOW_QUALITY_DOCS = {
    400 + doc_id: "!! ".join(CLEAN_DOCS[doc_id].upper().split()) for doc_id in range(50)
}
INJECTED_DOCS = {
    500: CLEAN_DOCS[1],
    501: f"{CLEAN_DOCS[80]} and more",
    502: f"{c.generate_text(90, 901)} {BENCHMARK_ITEM}. {c.generate_text(20, 902)}",
    503: BENCHMARK_ITEM,
    504: f"{c.generate_text(90, 903)} ima@example.org {c.generate_text(20, 904)}",
}
EXPECTED_CLEANED_TEXTS = {
    502: INJECTED_DOCS[502].replace(BENCHMARK_ITEM, ""),
    504: INJECTED_DOCS[504].replace("ima@example.org", "[EMAIL]"),
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    docs = (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    labels = dict.fromkeys([*range(200), 502, 504], 1)
    return c.write_corpus(
        tmp_path_factory.mktemp("corpus"), docs, [(1, BENCHMARK_ITEM)], labels
    )


def test_packed_sequences_contain_exactly_the_cleaned_documents(spark, data):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    packed_rows = rows_of(corpus_pipeline.run(spark, data).select("doc_id", "ids"))
    actual = {
        doc_id: np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for doc_id, ids in packed_rows
    }
    assert actual == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in (CLEAN_DOCS | EXPECTED_CLEANED_TEXTS).items()
    }


def test_decontamination_preserves_schema_and_updates_character_count(spark, data):
    docs_df = read_documents(spark, data)
    decontaminated_df = corpus_pipeline.cut_benchmark_passages(spark, docs_df, data)
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert rows_of(decontaminated_df.subtract(docs_df)) == [
        (502, EXPECTED_CLEANED_TEXTS[502], None, len(EXPECTED_CLEANED_TEXTS[502]))
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data, name, stage):
    docs_df = c.edge_case_documents(spark)
    result_df, empty_df = (
        materialize(stage(spark, df, data)) for df in (docs_df, docs_df.limit(0))
    )
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes
    assert not result_df.filter("doc_id IS NULL").isEmpty()
    if stage is corpus_pipeline.pack_sequences:
        assert result_df.filter("piece = 0").count() == len(c.EDGE_CASE_ROWS)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert set(rows_of(result_df)) <= set(rows_of(docs_df))
