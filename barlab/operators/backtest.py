"""Record trade results against bars and compute backtest metrics.

Two accounting modes are supported. In ``bar`` mode, a result is recorded on its exit bar and each
bar holds one result: if several trades exit on the same bar, only the latest entry counts, and every
bar without a win or a loss counts as open. In ``trade`` mode, every trade counts once.
"""

import datetime as dt
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from barlab.functions.numbers import is_above, pct_change, zero_if_null, percent
from barlab.operators import histories
from barlab.operators.selection import filter_date_range
from barlab.operators.trades import simulate_packed_trades, unpack_trades
from barlab.scaling.ranking import get_first_per_group
from barlab.schemas import BAR_KEY
from barlab.settings import (
    BUY,
    COMMISSION,
    LOSS,
    OPEN,
    SPREAD,
    STOP_MULT,
    TARGET_MULT,
    WIN,
)

Accounting = Literal["bar", "trade"]

COUNT_METRICS = ("total_trades", "win_trades", "loss_trades", "open_trades", "win_rate")
PAYOFF_METRICS = ("avg_win", "avg_loss", "profit_factor")
RETURN_METRICS = ("total_return", "avg_return_per_trade")
METRICS = (*COUNT_METRICS, *PAYOFF_METRICS, *RETURN_METRICS)
BOOKING_COLUMNS = ("entry_price", "outcome", "trade_return")
LEDGER_COLUMNS = ("date", "signal", "close", *BOOKING_COLUMNS)


def backtest(
    analysis: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    target_mult: float = TARGET_MULT,
    stop_mult: float = STOP_MULT,
    accounting: Accounting = "bar",
) -> DataFrame:
    """Compute metrics for every symbol with a bar from ``start`` to ``end``, even if it has no trades.

    Trades are simulated only on bars in that range. ``trade`` accounting adds ``hidden_trades``, the
    number of trades that ``bar`` accounting would drop.
    """
    if accounting not in ("bar", "trade"):
        raise ValueError(f"accounting must be 'bar' or 'trade', not {accounting!r}")
    # ATR values compress poorly in a shuffle, so keep them only on the entry bars that need them.
    pruned = analysis.withColumn("atr", when(col("signal") == BUY, col("atr")))
    packed = histories.pack_analysis(filter_date_range(pruned, start, end))
    with_bar_count = histories.with_blocks(packed).withColumn("bar_count", size("bars"))
    keys = ["symbol", "bar_count"]
    trades = unpack_trades(
        with_bar_count,
        simulate_packed_trades(target_mult, stop_mult),
        keys,
        keep_idle=True,
    )
    if accounting == "bar":
        return compute_metrics_by_bar(trades, keys).drop("bar_count")
    hidden_count = count("exit_date") - count_distinct("exit_date")
    return compute_trade_metrics(trades, also=[hidden_count.alias("hidden_trades")])


def backtest_with_costs(
    analysis: DataFrame, commission: float = COMMISSION, spread: float = SPREAD
) -> DataFrame:
    """Compute ``trade``-mode metrics per symbol, net of commission and half the spread on each fill.

    Costs affect only returns; wins and losses still depend on the exit level hit. ``turned_trades``
    counts trades profitable only before costs, and ``survives`` flags a positive net total return.
    """
    if not (0 <= commission < 1 and 0 <= spread < 2):
        raise ValueError("costs must not be negative, nor take all of a sale")
    packed = histories.with_blocks(histories.pack_analysis(analysis))
    trades = unpack_trades(packed, simulate_packed_trades(), keep_idle=True)
    entry_cost = col("entry_price") * (1 + spread / 2) * (1 + commission)
    exit_proceeds = col("exit_price") * (1 - spread / 2) * (1 - commission)
    net_trades = trades.withColumns(
        {
            "gross": col("trade_return"),
            "trade_return": pct_change(exit_proceeds, entry_cost),
        }
    )
    became_unprofitable = is_above(col("gross"), 0) & ~is_above(col("trade_return"), 0)
    extra_aggs = [
        zero_if_null(F.sum("gross")).alias("gross_return"),
        count_if(became_unprofitable).alias("turned_trades"),
    ]
    return compute_trade_metrics(net_trades, also=extra_aggs).withColumn(
        "survives", is_above(col("total_return"), 0)
    )


def simulate_ledger(
    analysis: DataFrame,
    target_mult: Column | float = TARGET_MULT,
    stop_mult: Column | float = STOP_MULT,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Simulate trades per key and record them as :func:`backtest_ledger` does, but without a join.

    Each bar is appended to the trades as a zero-length placeholder with no entry date. A real trade
    exiting on the same bar takes precedence.
    """

    def placeholder_trade(bar_number: Column) -> Column:
        null_levels = [
            lit(None).cast("double").alias(name) for name in ("target", "stop_loss")
        ]
        return struct(bar_number.alias("entry"), *null_levels, bar_number.alias("exit"))

    packed = histories.with_blocks(histories.pack_analysis(analysis, ["signal"], keys))
    placeholders = transform(sequence(lit(1), size("bars")), placeholder_trade)
    exits = unpack_trades(
        packed.withColumn("bar_count", size("bars")),
        concat(simulate_packed_trades(target_mult, stop_mult), placeholders),
        [*keys, "bar_count"],
    )
    is_entry_bar = col("exit_bar.buy") & (col("exit") < col("bar_count"))
    bar_cols = {
        "signal": col("exit_bar.signal"),
        "entry_price": when(is_entry_bar, col("close")),
        "entry_date": when(col("bars_held") > 0, col("entry_date")),
    }
    ledger = collapse_exits(
        exits.withColumns(bar_cols), [*keys, "signal", "close", "entry_price"]
    )
    return _zero_fill_idle_bars(ledger.withColumnRenamed("exit_date", "date")).select(
        *keys, *LEDGER_COLUMNS
    )


def collapse_exits(trades: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Keep the result of the latest-entered trade per exit bar, or null if none has an entry date.

    There are nearly as many groups as rows, so one sort uses less memory than an aggregation's two
    hash tables.
    """
    latest_trades = get_first_per_group(
        trades, [*keys, "exit_date"], [desc("entry_date")]
    )
    has_entry = isnotnull("entry_date")
    result_cols = (
        when(has_entry, col(name)).alias(name) for name in ("outcome", "trade_return")
    )
    return latest_trades.select(*keys, "exit_date", *result_cols)


def backtest_ledger(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Add ``entry_price`` to entry bars, and ``outcome`` and ``trade_return`` to exit bars.

    All three are 0 elsewhere. The trades are read twice.
    """
    entries = trades.select("symbol", col("entry_date").alias("date"), "entry_price")
    exits = collapse_exits(trades).withColumnRenamed("exit_date", "date")
    ledger = bars.join(entries, list(BAR_KEY), "left").join(
        exits, list(BAR_KEY), "left"
    )
    return _zero_fill_idle_bars(ledger)


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for ``win_trades``, ``loss_trades`` and ``open_trades``."""
    aliases = {WIN: "win_trades", LOSS: "loss_trades", OPEN: "open_trades"}
    return [
        count_if(col("outcome") == outcome).alias(name)
        for outcome, name in aliases.items()
    ]


def win_rate() -> Column:
    """Return wins as a percentage of closed trades, using the :func:`outcome_counts` columns."""
    wins = col("win_trades")
    return percent(wins, wins + col("loss_trades")).alias("win_rate")


def compute_trade_metrics(
    results: DataFrame, keys: Sequence[str] = ("symbol",), also: Sequence[Column] = ()
) -> DataFrame:
    """Compute all metrics per key from trades or ledger rows, plus any aggregates in ``also``.

    The total return includes open trades, but the average return divides it by the number of closed
    trades. The profit factor is infinite when there are no losses.
    """
    outcome = col("outcome")
    trade_return = col("trade_return")
    totals = results.groupBy(*keys).agg(
        *outcome_counts(),
        avg(when(outcome == WIN, trade_return)).alias("avg_win"),
        avg(when(outcome == LOSS, trade_return)).alias("avg_loss"),
        zero_if_null(F.sum(trade_return)).alias("total_return"),
        *also,
    )
    wins = col("win_trades")
    losses = col("loss_trades")
    profit_factor = F.abs(try_divide(col("avg_win") * wins, col("avg_loss") * losses))
    derived_cols = {
        "total_trades": wins + losses,
        "win_rate": win_rate(),
        "profit_factor": when(losses > 0, profit_factor).otherwise(float("inf")),
        "avg_return_per_trade": try_divide("total_return", wins + losses),
    }
    extra_cols = [name for name in totals.columns if name not in (*keys, *METRICS)]
    return totals.withColumns(derived_cols).select(*keys, *METRICS, *extra_cols)


def compute_metrics_by_bar(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a ledger's metrics without building it. ``keys`` must include its length, ``bar_count``."""
    metrics = compute_trade_metrics(collapse_exits(trades, keys), keys)
    return metrics.withColumn("open_trades", col("bar_count") - col("total_trades"))


def trade_counts(results: DataFrame) -> DataFrame:
    """Return the closed, winning, losing and open counts and the win rate per symbol."""
    return compute_trade_metrics(results).select("symbol", *COUNT_METRICS)


def trade_payoff(results: DataFrame) -> DataFrame:
    """Return the average win, average loss and profit factor per symbol."""
    return compute_trade_metrics(results).select("symbol", *PAYOFF_METRICS)


def trade_returns(results: DataFrame) -> DataFrame:
    """Compute each symbol's total return and average return per closed trade."""
    return compute_trade_metrics(results).select("symbol", *RETURN_METRICS)


def _zero_fill_idle_bars(ledger: DataFrame) -> DataFrame:
    trade_return = when(col("outcome").isNotNull(), col("trade_return")).otherwise(0.0)
    return ledger.withColumns(
        dict(
            zip(
                BOOKING_COLUMNS,
                [zero_if_null("entry_price"), zero_if_null("outcome"), trade_return],
            )
        )
    )
