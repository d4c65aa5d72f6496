"""Trade simulation: each Buy signal opens a trade that exits at its target, stop or the last bar.

Trades may overlap and Sell signals are ignored. Exits fill exactly at the target or stop price, the
target takes precedence if one bar hits both, and there are no transaction costs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    inline_outer,
    least,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from barlab.functions.numbers import is_at_least, is_at_most
from barlab.functions.series import lead_value
from barlab.operators import histories
from barlab.operators.analysis import exit_levels
from barlab.settings import BUY, LOSS, OPEN, STOP_MULT, TARGET_MULT, WIN

ENTRY_COLUMNS = ("symbol", "entry_date", "entry_price", "target", "stop_loss")
TRADE_COLUMNS = (
    *ENTRY_COLUMNS,
    "exit_date",
    "outcome",
    "exit_price",
    "trade_return",
    "bars_held",
)


def backtest_trades(
    analysis: DataFrame, target_mult: float = TARGET_MULT, stop_mult: float = STOP_MULT
) -> DataFrame:
    """Return one row per trade, computed in a single pass over the analysis."""
    packed = histories.with_blocks(histories.pack_analysis(analysis))
    return unpack_trades(packed, simulate_packed_trades(target_mult, stop_mult)).select(
        *TRADE_COLUMNS
    )


def transform_entries(
    func: Callable[[Column, Column], Column],
    start: Column | None = None,
    end: Column | None = None,
) -> Column:
    """Return an array of ``func(bar_number, bar)`` for each entry bar in a packed history.

    Entry bars are Buy bars numbered from ``start`` up to ``end``. The ``end`` bar is excluded
    because there is no later bar to exit on.
    """
    start = 1 if start is None else start
    end = size("bars") if end is None else end
    entry_numbers = F.filter(
        "buy_numbers", lambda number: (number >= start) & (number < end)
    )
    return transform(
        entry_numbers, lambda number: func(number, histories.bar_at(number))
    )


def simulate_packed_trades(
    target_mult: Column | float = TARGET_MULT,
    stop_mult: Column | float = STOP_MULT,
    start: Column | None = None,
    end: Column | None = None,
) -> Column:
    """Simulate trades using only bars ``start`` to ``end`` of a packed history with blocks.

    Each trade is a struct of ``entry`` and ``exit`` bar numbers, ``target`` and ``stop_loss``.
    """
    last_bar_number = size("bars") if end is None else end

    def open_trade(bar_number: Column, bar: Column) -> Column:
        levels = exit_levels(bar["close"], bar["atr"], target_mult, stop_mult)
        return struct(
            bar_number.alias("entry"), *(levels[name].alias(name) for name in levels)
        )

    def close_trade(trade: Column) -> Column:
        first_touch = histories.find_first_touch(
            trade["entry"], trade["target"], trade["stop_loss"], end
        )
        return trade.withField("exit", least(first_touch, last_bar_number))

    return transform(transform_entries(open_trade, start, end), close_trade)


def unpack_trades(
    packed: DataFrame,
    trades: Column,
    keys: Sequence[str] = ("symbol",),
    keep_idle: bool = False,
) -> DataFrame:
    """Explode an array from :func:`simulate_packed_trades` into rows with outcomes.

    Rows contain the trade columns, the keys, the ``entry_bar`` and ``exit_bar`` structs, and any
    fields added to the trades. With ``keep_idle``, a history with no trades produces one row with
    null trade columns.
    """

    def with_bars(trade: Column) -> Column:
        with_entry_bar = trade.withField("entry_bar", histories.bar_at(trade["entry"]))
        return with_entry_bar.withField("exit_bar", histories.bar_at(trade["exit"]))

    unnest = inline_outer if keep_idle else inline
    exits = packed.select(*keys, unnest(transform(trades, with_bars))).withColumns(
        {
            "entry_date": col("entry_bar.date"),
            "entry_price": col("entry_bar.close"),
            "bars_held": (col("exit") - col("entry")).cast("long"),
            **_exit_columns(),
        }
    )
    return add_trade_outcomes(exits)


def get_trade_entries(
    analysis: DataFrame, target_mult: float = TARGET_MULT, stop_mult: float = STOP_MULT
) -> DataFrame:
    """Return the trade entries from Buy signals as rows that can be filtered or repriced."""
    flagged_bars = analysis.withColumn("has_future", lead_value("date").isNotNull())
    buys = flagged_bars.filter((col("signal") == BUY) & col("has_future"))
    levels = exit_levels(col("close"), col("atr"), target_mult, stop_mult)
    return convert_to_entries(buys.withColumns(levels))


def convert_to_entries(analysis: DataFrame) -> DataFrame:
    """Convert analysis rows to entries priced at the close, keeping their target and stop loss."""
    renamed = analysis.withColumnsRenamed(
        {"date": "entry_date", "close": "entry_price"}
    )
    return renamed.select(*ENTRY_COLUMNS)


def add_first_touch_exit(entries: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the ``exit_date``, ``high``, ``low`` and ``close`` of each entry's exit bar.

    The exit bar is the first later bar to hit ``target`` or ``stop_loss``, falling back to the
    symbol's last bar. All four columns are null if there is no later bar. Entries may come from any
    source, but should be limited to a few per symbol and date, since each symbol's entries are
    collected into a single array.
    """

    def with_exit_bar(entry: Column) -> Column:
        entry_position = entry["after"]
        last_bar_number = size("bars")
        first_touch = histories.find_first_touch(
            entry_position, entry["target"], entry["stop_loss"]
        )
        exit_bar = when(
            entry_position < last_bar_number,
            histories.bar_at(least(first_touch, last_bar_number)),
        )
        return entry.withField("exit_bar", exit_bar)

    def with_position(entry: Column) -> Column:
        return entry.withField(
            "after", histories.count_bars_through(entry["entry_date"])
        )

    entries_by_symbol = entries.groupBy("symbol").agg(
        collect_list(struct("*")).alias("entries")
    )
    packed = entries_by_symbol.join(
        histories.with_blocks(histories.pack_bars(bars)), "symbol", "left"
    )
    exits = packed.select(
        inline(transform(transform("entries", with_position), with_exit_bar))
    )
    return exits.withColumns(_exit_columns()).drop("after", "exit_bar")


def add_trade_outcomes(exits: DataFrame) -> DataFrame:
    """Add ``outcome``, ``exit_price`` and ``trade_return`` to entries with their exit bars."""
    target = col("target")
    stop_loss = col("stop_loss")
    hit_target = is_at_least(col("high"), target)
    hit_stop = is_at_most(col("low"), stop_loss)
    outcome = (
        when(hit_target, WIN)
        .when(hit_stop, LOSS)
        .when(col("entry_date").isNotNull(), OPEN)
    )
    price = when(hit_target, target).when(hit_stop, stop_loss).otherwise(col("close"))
    return exits.withColumns(
        {
            "outcome": outcome,
            "exit_price": price,
            "trade_return": compute_return_at(price),
        }
    )


def compute_return_at(price: Column) -> Column:
    """Compute a trade's return if closed at ``price``; null if the entry price is 0."""
    return try_divide(price - col("entry_price"), "entry_price")


def _exit_columns() -> dict[str, Column]:
    bar = col("exit_bar")
    return {
        "exit_date": bar["date"],
        "high": bar["high"],
        "low": bar["low"],
        "close": bar["close"],
    }
