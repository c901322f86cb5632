"""Tests that the CLI passes typed arguments to jobs."""

from datetime import date
from pathlib import Path

import pytest

from shelfwork import cli
from shelfwork.sources.review_files import ReviewArchive
from tests.support import assert_rows


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for arguments in ([], *([name] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*arguments, "--help"])
        assert exc_info.value.code == 0
    assert "--last-date" in capsys.readouterr().out


def test_passes_date_share_and_list_options_to_job(spark, odd_dir, tmp_path):
    options = "--run-date 2025-03-03 --share 0.8 --exclude 1 2 3".split()
    cli.main(["priority_items", odd_dir, *options, "--output", str(tmp_path)])
    batch_df = ReviewArchive(spark, str(tmp_path)).batches.on(date(2025, 3, 3)).read()
    assert_rows(batch_df.select("client_id", "batch_label"), [(4, "Top 80%")])


def test_builds_request_from_options_and_saves_result(spark, odd_dir, tmp_path):
    options = "--tags organic --last-date 2024-10-6 --weeks 1 --per-tag".split()
    cli.main(["tag_comparison", odd_dir, *options, "--save", f"{tmp_path}/result"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        [("organic", date(2024, 10, 6), 101, None, 1)],
    )


def test_parses_sql_parameters_as_key_value_pairs(spark, odd_dir, capsys):
    cli.main(
        [
            "sql_query",
            odd_dir,
            "--statement",
            "SELECT :text AS echo",
            "--parameters",
            "text=a=b",
        ]
    )
    assert "a=b" in capsys.readouterr().out


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in guide] == []
