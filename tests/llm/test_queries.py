"""Tests for every corpus report on edge-case and empty inputs."""

import pytest

from scrimlake import cli
from scrimlake.crosscheck import get_crosscheck_sql
from scrimlake.jobs import get_module_jobs
from scrimlake.llm import queries
from tests.comparing import assert_matches_sql, rows_of
from tests.llm import corpora as c

REPORTS = get_module_jobs(queries)


@pytest.mark.parametrize("name", REPORTS)
def test_report_covers_all_documents_and_handles_empty_corpus(spark, tmp_path, name):
    benchmark_items = [
        (1, "two words"),
        (None, "one"),
        (2, None),
        (3, c.EDGE_CASE_TEXTS[6]),
    ]
    edge_case_dir = c.write_corpus(
        tmp_path / "odd",
        enumerate(c.EDGE_CASE_TEXTS),
        benchmark_items,
        {0: 1, 1: None, 12: 1},
    )
    result_df, empty_df = (
        REPORTS[name](spark, data_dir)
        for data_dir in (edge_case_dir, c.write_corpus(tmp_path, []))
    )

    assert rows_of(empty_df) == [] and empty_df.dtypes == result_df.dtypes
    rows = rows_of(result_df.drop("grown_shard"))
    assert {row[0] for row in rows} == set(range(len(c.EDGE_CASE_TEXTS)))
    assert all(value is not None and value == value for row in rows for value in row)
    if get_crosscheck_sql(REPORTS[name]):
        assert_matches_sql(result_df, REPORTS[name], edge_case_dir)


def test_report_runs_from_cli(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = c.write_corpus(tmp_path / "corpus", [(7, "Hello world")])
    cli.main(["token_totals", "--data", str(tmp_path), "--data", data_dir], REPORTS)
    assert "|7|11|2|false|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(FileNotFoundError, match="No table documents"):
        queries.token_totals(spark, tmp_path)
