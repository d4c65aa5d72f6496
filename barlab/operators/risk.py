"""Long-term performance and risk metrics: yearly returns, drawdowns, beta and return quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    first,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    year,
)

from barlab.functions.numbers import is_at_least, is_at_most, is_below, pct_change
from barlab.functions.series import (
    symbol_date_window,
    expanding_window,
    full_history_window,
)
from barlab.operators.indicators import daily_return
from barlab.operators.listings import with_sector
from barlab.operators.selection import filter_symbol
from barlab.schemas import BAR_KEY
from barlab.settings import BENCHMARK
from barlab.sources.scratch import checkpoint

# Minimum number of days on which both series must have a return to compute a pairwise statistic.
MIN_OVERLAP_DAYS = 60

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def get_non_null_returns(bars: DataFrame) -> DataFrame:
    """Return symbol, date, ``year`` and ``daily_return`` for bars with a non-null return."""
    returns = daily_return(bars).filter(isnotnull("daily_return"))
    return returns.select(*BAR_KEY, year("date").alias("year"), "daily_return")


def compute_yearly_performance(
    closes: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each symbol's yearly buy-and-hold return, measured from the last close before the year."""
    year_window = Window.partitionBy("symbol").orderBy("year")
    start_close = coalesce(lag("end_close").over(year_window), "first_close")
    yearly_returns = checkpoint(
        closes.groupBy("symbol", year("date").alias("year"))
        .agg(
            count("*").alias("bars"),
            min_by("close", "date").alias("first_close"),
            max_by("close", "date").alias("end_close"),
        )
        .select("symbol", "year", "bars", start_close.alias("start_close"), "end_close")
        .withColumn("return_pct", 100 * pct_change("end_close", "start_close"))
    )
    benchmark_returns = filter_symbol(yearly_returns, benchmark).selectExpr(
        "year", "return_pct AS benchmark_pct"
    )
    # The benchmark has one row per year, so it is safe to broadcast.
    return yearly_returns.join(broadcast(benchmark_returns), "year", "left").select(
        *yearly_returns.columns, "benchmark_pct"
    )


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    date, close, drawdown, worst_drawdown = (
        col(name) for name in ("date", "close", "drawdown", "worst")
    )
    preceding_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    drawdowns = closes.withColumn(
        "peak", F.max(close).over(expanding_window())
    ).withColumn("drawdown", pct_change(close, "peak"))
    window_columns = {
        "peak_date": F.max(when(is_at_least(close, col("peak")), date)).over(
            preceding_window
        ),
        "worst": F.min(drawdown).over(full_history_window()),
    }
    is_trough = is_below(worst_drawdown, 0.0) & is_at_most(drawdown, worst_drawdown)
    trough = first(
        when(is_trough, struct("date", "peak", "peak_date")), ignorenulls=True
    )
    has_recovered = (date > col("trough.date")) & is_at_least(close, col("trough.peak"))
    return (
        drawdowns.withColumns(window_columns)
        .withColumn("trough", trough.over(full_history_window()))
        .groupBy("symbol")
        .agg(
            F.min(when(is_trough, drawdown).otherwise(0.0)).alias("drawdown"),
            F.min("trough.peak_date").alias("peak_date"),
            F.min("trough.date").alias("trough_date"),
            F.min(when(has_recovered, date)).alias("recovery_date"),
        )
    )


def benchmark_beta(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Fit a least-squares regression of daily returns on benchmark returns, per symbol and year."""

    def variance_or_null(name: str) -> Column:
        return when(F.min(name) < F.max(name), var_pop(name))

    benchmark_returns = get_non_null_returns(filter_symbol(bars, benchmark)).select(
        "date", col("daily_return").alias("fund_return")
    )
    covariance = covar_pop("daily_return", "fund_return")
    beta = try_divide(covariance, variance_or_null("fund_return"))
    stddev_product = sqrt(
        variance_or_null("fund_return") * variance_or_null("daily_return")
    )
    return (
        get_non_null_returns(bars)
        # The benchmark has one row per date, so it is safe to broadcast.
        .join(broadcast(benchmark_returns), "date")
        .groupBy("symbol", "year")
        .agg(
            count("*").alias("n"),
            beta.alias("beta"),
            (avg("daily_return") - beta * avg("fund_return")).alias("alpha"),
            try_divide(covariance, stddev_product).alias("correlation"),
        )
        .filter(col("n") >= MIN_OVERLAP_DAYS)
    )


def return_quantiles(
    bars: DataFrame, tickers: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate quantiles of daily returns per sector and year, using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("daily_return", probabilities, QUANTILE_ACCURACY)
    aggregated = (
        with_sector(get_non_null_returns(bars), tickers)
        .groupBy("sector", "year")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
    )
    quantile_entries = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    exploded = aggregated.select("*", quantile_entries.alias("percent", "quantile"))
    return exploded.select("sector", "year", "percent", "n", "quantile")
