"""Tests for the CLI, run against the shared test SparkSession."""

import datetime as dt

import pytest

from barlab import cli, schemas
from tests.builders import make_quote_response, values, write


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_option_types_and_defaults_are_inferred_from_job():
    command_line = (
        "backtest --analysis-path a --start 2024-01-31 --stop-mult 2 --accounting trade"
    )
    options = cli.build_parser().parse_args(command_line.split())
    assert (options.start, options.end) == (dt.date(2024, 1, 31), None)
    assert (options.target_mult, options.stop_mult, options.accounting) == (
        10.0,
        2.0,
        "trade",
    )


@pytest.mark.parametrize(
    "line", ["recent --analysis-path a", "query --name nope --data-dir d", ""]
)
def test_invalid_arguments_exit_with_error(line):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(line.split())
    assert exc_info.value.code


def test_refresh_then_history_end_to_end(spark, tmp_path, capsys):
    responses_path = write(
        tmp_path / "run.parquet",
        [make_quote_response("A", {0: 10, 1: 11})],
        schemas.QUOTE_PAYLOADS,
    )
    analysis_arg = f"--analysis-path={tmp_path}/analysis"
    cli.main(
        [
            "refresh",
            f"--responses-path={responses_path}",
            f"--bars-path={tmp_path}/bars",
            analysis_arg,
        ]
    )
    assert "Hold" in capsys.readouterr().out
    history_args = ["history", analysis_arg, "--symbol=A", "--timeframe=monthly"]
    cli.main([f"--output={tmp_path}/page", *history_args])
    assert values(spark.read.parquet(f"{tmp_path}/page"), "close") == [11]


def test_stream_command_blocks_until_available_data_is_processed(spark, tmp_path):
    write(
        tmp_path / "in" / "1.parquet",
        [make_quote_response("A", {0: 10})],
        schemas.QUOTE_PAYLOADS,
    )
    paths = {"responses": "in", "bars": "bars", "checkpoint": "progress"}
    cli.main(
        ["stream-bars", *(f"--{name}-path={tmp_path / paths[name]}" for name in paths)]
    )
    assert values(spark.read.parquet(f"{tmp_path}/bars"), "close") == [10]
