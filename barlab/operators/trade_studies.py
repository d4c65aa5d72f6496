"""Backtest trade analytics and alternative execution strategies for the same signals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    bit_count,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    get,
    greatest,
    grouping_id,
    inline,
    lit,
    min_by,
    product,
    row_number,
    size,
    stack,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    year,
)

from barlab.functions.numbers import is_above, is_below, pct_change, zero_if_null
from barlab.functions.series import market_date_window, expanding_window
from barlab.operators import histories
from barlab.operators.backtest import outcome_counts, win_rate
from barlab.operators.indicators import pct_return
from barlab.operators.listings import with_sector
from barlab.operators.trades import (
    transform_entries,
    simulate_packed_trades,
    compute_return_at,
    unpack_trades,
)
from barlab.scaling.tasks import repartition_by_symbol
from barlab.settings import BUY, OPEN, SELL, STOP_MULT, TARGET_MULT

_TRADE_COLUMNS = ("symbol", "entry_date", "exit_date", "outcome")


def trade_excursions(
    analysis: DataFrame, target_mult: float = TARGET_MULT, stop_mult: float = STOP_MULT
) -> DataFrame:
    """Compute maximum favourable and adverse excursions per trade, and when each first occurred."""

    def with_extremes(trade: Column) -> Column:
        held_bars = F.slice("bars", trade["entry"] + 1, trade["exit"] - trade["entry"])

        def find_first_bar(field: str, price: Column) -> Column:
            return get(
                held_bars, (array_position(held_bars[field], price) - 1).cast("int")
            )

        best_bar = find_first_bar("high", array_max(held_bars["high"]))
        worst_bar = find_first_bar("low", array_min(held_bars["low"]))
        return trade.withField("best", best_bar).withField("worst", worst_bar)

    packed = histories.with_blocks(histories.pack_analysis(analysis))
    trades = transform(simulate_packed_trades(target_mult, stop_mult), with_extremes)
    return unpack_trades(packed, trades).select(
        *_TRADE_COLUMNS,
        pct_change("best.high", "entry_price").alias("best_return"),
        col("best.date").alias("best_date"),
        pct_change("worst.low", "entry_price").alias("worst_return"),
        col("worst.date").alias("worst_date"),
    )


def gap_aware_fills(
    analysis: DataFrame, target_mult: float = TARGET_MULT, stop_mult: float = STOP_MULT
) -> DataFrame:
    """Return closed trades, filled at the open if the exit bar gapped past the target or stop."""
    packed = histories.with_blocks(histories.pack_analysis(analysis, extra=["open"]))
    trades = unpack_trades(packed, simulate_packed_trades(target_mult, stop_mult))
    exit_open = col("exit_bar.open")
    breaches_level = is_above(exit_open, col("target")) | is_below(
        exit_open, col("stop_loss")
    )
    gapped = ((exit_open > 0) & breaches_level).eqNullSafe(True)
    fill_price = when(gapped, exit_open).otherwise(col("exit_price"))
    return trades.filter(col("outcome") != OPEN).select(
        *_TRADE_COLUMNS,
        "trade_return",
        gapped.alias("gapped"),
        fill_price.alias("fill_price"),
        compute_return_at(fill_price).alias("fill_return"),
    )


def trailing_stop_trades(
    analysis: DataFrame, stop_mult: float = STOP_MULT
) -> DataFrame:
    """Simulate trades with no target and a stop that trails the highest close since entry."""

    def build_trade(bar_number: Column, bar: Column) -> Column:
        stop_hit = histories.find_trailing_stop_hit(
            bar_number, bar["close"], bar["atr"] * stop_mult
        )
        return struct(bar.alias("entry_bar"), stop_hit.alias("fall"))

    def with_exit_bar(trade: Column) -> Column:
        bar_number = coalesce(trade["fall"]["number"], size("bars"))
        return trade.withField("exit_bar", histories.bar_at(bar_number))

    packed = histories.with_trailing_blocks(histories.pack_analysis(analysis))
    trades = packed.select(
        "symbol", inline(transform(transform_entries(build_trade), with_exit_bar))
    )
    stopped = col("fall.number").isNotNull()
    stop_price = col("fall.peak") - col("entry_bar.atr") * stop_mult
    return trades.select(
        "symbol",
        col("entry_bar.date").alias("entry_date"),
        col("entry_bar.close").alias("entry_price"),
        col("entry_bar.atr").alias("atr"),
        col("exit_bar.date").alias("exit_date"),
        when(stopped, stop_price).otherwise(col("exit_bar.close")).alias("exit_price"),
        stopped.alias("stopped"),
    ).withColumn("trade_return", compute_return_at(col("exit_price")))


def simulate_single_position_trades(
    analysis: DataFrame, target_mult: float = TARGET_MULT, stop_mult: float = STOP_MULT
) -> DataFrame:
    """Simulate trades with at most one open position per symbol and add compounded ``equity``."""

    def append_if_no_overlap(acc: Column, trade: Column) -> Column:
        overlaps = trade["entry"] < try_element_at(acc, lit(-1))["exit"]
        return when(overlaps, acc).otherwise(concat(acc, array(trade)))

    empty_trades = array().cast(
        "array<struct<entry int, target double, stop_loss double, exit int>>"
    )
    selected_trades = aggregate(
        simulate_packed_trades(target_mult, stop_mult),
        empty_trades,
        append_if_no_overlap,
    )
    trades = unpack_trades(
        histories.with_blocks(histories.pack_analysis(analysis)), selected_trades
    )
    window = Window.partitionBy("symbol").orderBy("entry_date")
    return trades.select(
        "symbol",
        row_number().over(window).cast("long").alias("trade_number"),
        *_TRADE_COLUMNS[1:],
        "trade_return",
        product(1 + zero_if_null("trade_return")).over(window).alias("equity"),
    )


def buy_to_sell_trades(analysis: DataFrame) -> DataFrame:
    """Return positions opened by a Buy signal and held until the next Sell signal.

    Each Sell ends a group of consecutive bars, and each group containing a Buy is one position.
    """
    is_buy = col("signal") == BUY
    is_sell = col("signal") == SELL
    buy_date = when(is_buy, col("date"))
    sell_date = when(is_sell, col("date"))
    return (
        analysis.withColumn(
            "earlier_sells",
            count_if(is_sell).over(expanding_window()) - is_sell.cast("int"),
        )
        .groupBy("symbol", "earlier_sells")
        .agg(
            F.min(buy_date).alias("entry_date"),
            min_by("close", buy_date).alias("entry_price"),
            F.min(sell_date).alias("exit_date"),
            min_by("close", sell_date).alias("exit_price"),
            count_if(is_buy).alias("buy_signals"),
        )
        .filter(col("buy_signals") > 0)
        .withColumn("trade_return", pct_change("exit_price", "entry_price"))
        .drop("earlier_sells")
    )


def compute_sector_rollup(trades: DataFrame, tickers: DataFrame) -> DataFrame:
    """Roll up trade results by sector and entry year, with sector subtotals and a grand total."""
    enriched_trades = with_sector(trades, tickers).withColumn(
        "entry_year", year("entry_date")
    )
    level = get(lit(["sector_year", "sector", "total"]), bit_count(grouping_id()))
    rollup = enriched_trades.rollup("sector", "entry_year").agg(
        level.alias("level"),
        count_distinct("symbol").alias("symbols"),
        *outcome_counts(),
        avg("trade_return").alias("avg_return"),
        avg("bars_held").alias("avg_bars_held"),
    )
    return rollup.fillna({"sector": "All", "entry_year": 0}).select(
        "level",
        "sector",
        "entry_year",
        "symbols",
        "win_trades",
        "loss_trades",
        "open_trades",
        win_rate(),
        "avg_return",
        "avg_bars_held",
    )


def compute_equity_curve(
    bars: DataFrame, trades: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute the open trade count, mean return, compounded equity and drawdown per date.

    Instead of exploding trades into daily rows, emit a +1 delta effective after entry and a -1
    delta effective after exit. Running sums then give the open trade count per symbol and across
    the market. ``num_partitions`` sets the parallelism of the per-symbol work.
    """
    deltas = stack(lit(2), "entry_date", lit(1), "exit_date", lit(-1))
    events = bars.select("symbol", "date", "close", lit(0).alias("step")).unionByName(
        trades.select("symbol", deltas.alias("date", "step")), allowMissingColumns=True
    )
    bars_with_deltas = (
        repartition_by_symbol(events, num_partitions)
        .groupBy("symbol", "date")
        .agg(F.max("close").alias("close"), F.sum("step").alias("step"))
    )
    delta = col("step")
    bar_return = col("pct_return")
    weight = when(bar_return > -1, col("held"))
    daily_returns = (
        pct_return(bars_with_deltas)
        .withColumn("held", F.sum(delta).over(expanding_window()) - delta)
        .groupBy("date")
        .agg(
            F.sum(delta).alias("step"),
            zero_if_null(try_divide(F.sum(weight * bar_return), F.sum(weight))).alias(
                "day_return"
            ),
        )
    )
    curve = daily_returns.select(
        "date",
        (F.sum(delta).over(market_date_window()) - delta).alias("held_trades"),
        "day_return",
        product(1 + col("day_return")).over(market_date_window()).alias("equity"),
    )
    peak = greatest(lit(1.0), F.max("equity").over(market_date_window()))
    return curve.withColumn("drawdown", pct_change("equity", peak))
