"""Tests for the command-line interface."""

import inspect
from pathlib import Path

import pytest

from sunledger import cli
from sunledger.catalogue import JOBS
from tests.support import at, read_csv_rows, delivered, write_tables


def parse(command_line):
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_every_job_is_listed_in_help_and_has_a_docstring(capsys):
    with pytest.raises(SystemExit):
        parse("--help")
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_jobs_guide_matches_docstrings():
    guide = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    for name, job in JOBS.items():
        assert f"## {name}\n\n{inspect.getdoc(job).replace('``', '`')}\n" in guide


def test_parses_options_to_expected_types():
    args = parse(
        "backtest_to_delivery --input a --output b --start 2022-03-01T01:00+01:00 "
        "--weights 420=0.9,450=0.1 --max-gap-mins 30"
    )
    assert (args["start"], args["max_gap_mins"]) == (at(), 30)
    assert args["weights"] == {420: 0.9, 450: 0.1}
    args = parse(
        "assemble_cv_shards --input a --output b --years 2019 2020 --central-only"
    )
    assert (args["years"], args["central_only"]) == ([2019, 2020], True)
    assert parse("gap_histogram --input a --conf b=c=d")["conf"] == [("b", "c=d")]
    args = parse(
        "compare_published_releases --input a --output b --names old=v=1,new=v=2"
    )
    assert args["names"] == {"old": "v=1", "new": "v=2"}
    assert parse("inspect_worst_runs --input a --output b --inits 2022-03-01")[
        "inits"
    ] == [at()]


def test_release_backtest_requires_model_option():
    assert parse("release_backtest --input a --output b --model m")["model"] == "m"
    with pytest.raises(SystemExit):
        parse("release_backtest --input a --output b")


def test_job_that_writes_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        parse("backtest_to_delivery --input a")
    assert "--output" in capsys.readouterr().err


def test_prints_or_saves_result(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    rows = [delivered("a", at(minute), 30, 1.0) for minute in (0, 60, 90)]
    command = [
        "gap_histogram",
        "--input",
        write_tables(tmp_path / "in", deliveries=rows),
    ]

    cli.main(command)
    cli.main([*command, "--cadence-mins", "60", "--save", str(tmp_path / "gaps.csv")])

    assert "|60 " in capsys.readouterr().out
    assert read_csv_rows(tmp_path / "gaps.csv")[1:] == [["1", "a", "30", "1"]]
