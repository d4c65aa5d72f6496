"""Per-symbol metrics, and market and watchlist summaries.

Returns are summed, not compounded, and volatility is not annualised. Symbols are ranked by return
rounded to six decimals, with all ties broken by symbol in ascending order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    last,
    max_by,
    row_number,
    stddev_samp,
    struct,
    when,
)

from barlab.functions.numbers import zero_if_null, percent
from barlab.functions.series import symbol_date_window, full_history_window
from barlab.operators.indicators import pct_return
from barlab.operators.selection import filter_signal
from barlab.scaling.skew import shard_by_demand
from barlab.settings import BUY, SIGNALS

RANKING_DECIMALS = 6
WATCHLISTS_PER_SHARD = 50_000


def count_records(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``total_records``."""
    return df.agg(count("*").alias("total_records"))


def distinct_symbols(df: DataFrame) -> DataFrame:
    """Return the distinct symbols."""
    return df.select("symbol").distinct()


def symbol_catalog(bars: DataFrame) -> DataFrame:
    """Return each symbol's first date, last date and bar count."""
    return bars.groupBy("symbol").agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        count("*").alias("bars"),
    )


def date_bounds(bars: DataFrame) -> DataFrame:
    """Return each symbol's first and last date."""
    return symbol_catalog(bars).drop("bars")


def compute_signal_distribution(analysis: DataFrame) -> DataFrame:
    """Return the bar count ``n`` for each signal."""
    return analysis.groupBy("signal").agg(count("*").alias("n"))


def signal_share(analysis: DataFrame) -> DataFrame:
    """Return the bar count per symbol and signal, and its percentage of the symbol's total."""
    counts = analysis.groupBy("symbol").agg(
        *(count_if(col("signal") == signal).alias(signal) for signal in SIGNALS)
    )
    return convert_counts_to_shares(counts)


def convert_counts_to_shares(counts: DataFrame) -> DataFrame:
    """Unpivot the per-signal count columns, drop zero counts and add ``share_pct``."""
    keys = [name for name in counts.columns if name not in SIGNALS]
    with_total = counts.withColumn("total", sum(col(signal) for signal in SIGNALS))
    unpivoted = with_total.unpivot(
        [*keys, "total"], list(SIGNALS), "signal", "n"
    ).filter(col("n") > 0)
    return unpivoted.withColumn("share_pct", percent(col("n"), col("total"))).drop(
        "total"
    )


def count_buy_signals(analysis: DataFrame) -> DataFrame:
    """Return ``buy_count`` for each symbol with at least one Buy signal."""
    return (
        filter_signal(analysis, BUY)
        .groupBy("symbol")
        .agg(count("*").alias("buy_count"))
    )


def compute_cumulative_return(bars: DataFrame) -> DataFrame:
    """Compute each symbol's ``cumulative_return_pct`` as the sum of its filled returns."""
    return pct_return(bars).groupBy("symbol").agg(_cumulative_return())


def compute_volatility(bars: DataFrame) -> DataFrame:
    """Compute ``volatility_pct`` per symbol as the sample standard deviation of filled returns."""
    return pct_return(bars).groupBy("symbol").agg(_volatility())


def compute_average_volatility(bars: DataFrame) -> DataFrame:
    """Return a single row with the unweighted mean and maximum volatility across symbols."""
    return compute_volatility(bars).agg(*_volatility_aggregates())


def find_best_performer(bars: DataFrame) -> DataFrame:
    """Return the symbol with the highest cumulative return."""
    return (
        compute_cumulative_return(bars)
        .orderBy(_rounded_return().desc(), "symbol")
        .limit(1)
    )


def find_worst_performer(bars: DataFrame) -> DataFrame:
    """Return the symbol with the lowest cumulative return."""
    return compute_cumulative_return(bars).orderBy(_rounded_return(), "symbol").limit(1)


def find_symbol_with_most_buys(analysis: DataFrame) -> DataFrame:
    """Return the symbol with the most Buy signals, or an empty DataFrame if there are none."""
    return count_buy_signals(analysis).orderBy(desc("buy_count"), "symbol").limit(1)


def symbol_performance(analysis: DataFrame) -> DataFrame:
    """Compute each symbol's cumulative return, volatility, Buy count and record count."""
    return (
        pct_return(analysis)
        .groupBy("symbol")
        .agg(
            _cumulative_return(),
            _volatility(),
            count_if(col("signal") == BUY).alias("buy_count"),
            count("*").alias("records"),
        )
    )


def overview(analysis: DataFrame, table_size: DataFrame | None = None) -> DataFrame:
    """Summarise record count, best and worst symbols, volatility and most Buy signals in one row.

    If the single-row ``table_size`` is given, add it as ``size_mb`` after the record count.
    """
    metrics = symbol_performance(analysis).agg(*_highlight_aggregates())
    if table_size is None:
        return metrics
    count_column, *other_columns = metrics.columns
    return metrics.select(
        count_column, table_size.scalar().alias("size_mb"), *other_columns
    )


def watchlist_overview(analysis: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Summarise each watchlist's distinct symbols and count those with no bars."""
    members = watchlists.select("watchlist_id", "symbol").distinct()
    performance = symbol_performance(analysis)
    sharded_members, replicated_performance = shard_by_demand(
        members, performance, "watchlist_id", WATCHLISTS_PER_SHARD
    )
    return (
        sharded_members.join(replicated_performance, ["symbol", "shard"], "left")
        .groupBy("watchlist_id")
        .agg(
            count("*").alias("symbols"),
            count_if(col("records").isNull()).alias("missing_symbols"),
            *_highlight_aggregates(),
        )
        .drop("max_volatility_pct")
    )


def symbol_screener(
    analysis: DataFrame, tickers: DataFrame, range_days: int = 365
) -> DataFrame:
    """Return each symbol's latest row with its signal age, last Buy date and yearly price range."""
    latest_columns = ("date", "close", "signal", "rsi", "atr")
    numbered_bars = analysis.withColumns(
        {
            "number": row_number().over(symbol_date_window()),
            "last_date": last("date").over(full_history_window()),
            "last_signal": last("signal").over(full_history_window()),
        }
    )
    in_range = datediff("last_date", "date") < range_days
    previous_run_end = F.max(when(col("signal") != col("last_signal"), col("number")))
    metrics = numbered_bars.groupBy("symbol").agg(
        *(max_by(name, "date").alias(name) for name in latest_columns),
        (count("*") - zero_if_null(previous_run_end)).alias("signal_bars"),
        F.max(when(col("signal") == BUY, col("date"))).alias("last_buy_date"),
        F.max(when(in_range, col("high"))).alias("year_high"),
        F.min(when(in_range, col("low"))).alias("year_low"),
    )
    with_sector = metrics.join(tickers.select("symbol", "sector"), "symbol", "left")
    return with_sector.select("symbol", "sector", *metrics.columns[1:])


def _cumulative_return() -> Column:
    return (100 * zero_if_null(F.sum("pct_return"))).alias("cumulative_return_pct")


def _volatility() -> Column:
    return (100 * stddev_samp("pct_return")).alias("volatility_pct")


def _volatility_aggregates() -> list[Column]:
    return [
        avg("volatility_pct").alias("avg_volatility_pct"),
        F.max("volatility_pct").alias("max_volatility_pct"),
    ]


def _rounded_return() -> Column:
    return F.round("cumulative_return_pct", RANKING_DECIMALS)


def _highlight_aggregates() -> list[Column]:
    """Return aggregates over :func:`symbol_performance` rows; all support partial aggregation."""

    def first_by(sort_key: Column, value_column: str) -> Column:
        candidate = struct(
            sort_key.alias("rank"), "symbol", col(value_column).alias("value")
        )
        return F.min(when(sort_key.isNotNull(), candidate))

    buy_count = col("buy_count")
    best = first_by(-_rounded_return(), "cumulative_return_pct")
    worst = first_by(_rounded_return(), "cumulative_return_pct")
    most_buys = first_by(when(buy_count > 0, -buy_count), "buy_count")
    return [
        zero_if_null(F.sum("records")).alias("total_records"),
        best["symbol"].alias("best_symbol"),
        best["value"].alias("best_return_pct"),
        worst["symbol"].alias("worst_symbol"),
        worst["value"].alias("worst_return_pct"),
        *_volatility_aggregates(),
        most_buys["symbol"].alias("most_buys_symbol"),
        most_buys["value"].alias("most_buys"),
    ]
