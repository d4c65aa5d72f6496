"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlab.jobs import merge, nightly, pages, publish, refresh, serve
from barlab.plans.catalog import get_all_queries
from barlab.session import build_session
from barlab.streaming import alerts, quotes, responses, trades

_TYPE_PARSERS = {dt.date: dt.date.fromisoformat, dt.datetime: dt.datetime.fromisoformat}


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(
            f"no query is called {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)


COMMANDS: dict[str, Callable[..., DataFrame | StreamingQuery | None]] = {
    "ingest": refresh.run_ingest,
    "analyze": refresh.run_analysis,
    "refresh": refresh.refresh,
    "load-history": merge.load_history,
    "merge": merge.merge_responses,
    "merge-and-renew": merge.merge_and_renew,
    "nightly": nightly.nightly_run,
    "overview": pages.overview_page,
    "history": pages.history_page,
    "backtest": pages.backtest_page,
    "recent": pages.recent_page,
    "symbols": pages.catalog_page,
    "signal-share": pages.signal_share_page,
    "costs": pages.costs_page,
    "serve": serve.serve_requests,
    "quarantine": publish.quarantine_bars,
    "export": publish.export_sorted_bars,
    "store-sketches": publish.store_symbol_sketches,
    "count-symbols": publish.count_signal_symbols,
    "train-win-model": publish.train_win_model,
    "score-signals": publish.score_signals,
    "stream-bars": responses.keep_bars,
    "stream-health": responses.keep_fetch_health,
    "stream-analysis": quotes.keep_analysis,
    "stream-candles": quotes.keep_weekly_candles,
    "stream-board": quotes.keep_quote_board,
    "stream-trades": trades.keep_trades,
    "stream-alerts": alerts.send_alerts,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="barlab", description="Daily price bars on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--output", help="a new Parquet folder for the result, which is else shown"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = vars(build_parser().parse_args(argv))
    command, master, output, num_rows = map(
        options.pop, ("command", "master", "output", "rows")
    )
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result = COMMANDS[command](
        build_session(f"barlab {command}", master, spark_conf), **options
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show(num_rows, truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = parameter.annotation
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif typing.get_origin(arg_type) is typing.Literal:
        parser.add_argument(
            flag, choices=typing.get_args(arg_type), default=parameter.default
        )
    else:
        arg_type = next(iter(typing.get_args(arg_type)), arg_type)
        parser.add_argument(
            flag,
            type=_TYPE_PARSERS.get(arg_type, arg_type),
            required=parameter.default is parameter.empty,
            default=parameter.default,
        )
