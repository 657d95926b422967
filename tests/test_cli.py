"""Tests for the command-line interface."""

import pytest

from filmlake.catalog import JOBS
from filmlake.cli import build_parser, main


def test_help_lists_and_describes_every_job(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, tiny, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "year_range_filter",
            tiny,
            "--source",
            "rt",
            "--years",
            "2000",
            "2001",
            "--save",
            output_path,
        ]
    )
    saved_df = spark.read.parquet(output_path)
    assert "movie_title" in saved_df.columns
    assert {row.year for row in saved_df.collect()} == {2000, 2001}
