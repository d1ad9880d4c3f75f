"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from scrimlake import cli
from scrimlake.jobs import discover_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def parse_command(command: str):
    return cli.build_parser().parse_args(command.split())


def test_help_lists_every_job():
    assert set(discover_jobs()) <= set(cli.build_parser().format_help().split())


def test_job_prints_result_rows(awkward_dir, capsys):
    cli.main(["best_build", "--data", awkward_dir, "--champion", "Bo"])
    output = capsys.readouterr().out
    assert output.index("ITEM1") < output.index("ITEM6") and "Ash" not in output


def test_save_writes_output_and_fails_if_path_exists(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "runes")
    command = [
        "dim_runes",
        "--data",
        awkward_dir,
        "--save",
        output_dir,
        "--format",
        "csv",
    ]
    cli.main(command)
    assert spark.read.csv(output_dir, header=True).columns == ["rune_id", "rune_name"]
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)


def test_time_series_is_saved_in_sorted_order(awkward_dir, tmp_path, as_on_a_cluster):
    output_dir = tmp_path / "series"
    cli.main(["cs_per_min_over_time", "--data", awkward_dir, "--save", str(output_dir)])
    saved = pq.read_table(sorted(output_dir.glob("*.parquet"))).to_pydict()
    points = list(zip(saved["player_champ"], saved["point"]))
    assert points and points == sorted(points)
    assert parse_command("dim_items --data a --order-by item_name").order_by == [
        "item_name"
    ]
