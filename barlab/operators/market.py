"""Daily and monthly market-wide statistics.

Each date or month has a row per symbol, so these operators avoid sorting a whole group in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    create_map,
    explode,
    expr,
    first,
    isnotnull,
    last_day,
    lit,
    max_by,
)

from barlab.functions.numbers import pct_change
from barlab.functions.periods import month_index
from barlab.functions.series import market_date_window
from barlab.operators.indicators import pct_return
from barlab.operators.summary import RANKING_DECIMALS
from barlab.scaling.medians import compute_exact_medians
from barlab.scaling.ranking import rank_in_large_groups, get_top_n_per_group
from barlab.settings import BUY, HOLD, SELL
from barlab.sources.scratch import checkpoint, stage

MOMENTUM_DECIMALS = 9


def compute_market_breadth(analysis: DataFrame) -> DataFrame:
    """Compute daily signal counts, advancers, decliners, median return and the advance-decline line."""
    staged = stage(analysis.select("date", "signal", "daily_return"), "breadth")
    signal = col("signal")
    daily_return = col("daily_return")
    daily_counts = staged.groupBy("date").agg(
        F.count("*").alias("symbols"),
        count_if(signal == BUY).alias("buys"),
        count_if(signal == SELL).alias("sells"),
        count_if(signal == HOLD).alias("holds"),
        count_if(daily_return > 0).alias("advancers"),
        count_if(daily_return < 0).alias("decliners"),
    )
    medians = compute_exact_medians(staged, ["date"], "daily_return").toDF(
        "date", "median_return"
    )
    ad_line = F.sum(col("advancers") - col("decliners")).over(market_date_window())
    return daily_counts.join(medians, "date", "left").withColumn("ad_line", ad_line)


def monthly_leaders(bars: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's ``count`` best and worst symbols, by summed returns on filled closes."""
    monthly_returns = (
        pct_return(bars)
        .filter(isnotnull("pct_return"))
        .groupBy("symbol", last_day("date").alias("month_end"))
        .agg((100 * F.sum("pct_return")).alias("return_pct"))
    )
    rounded_return = F.round("return_pct", RANKING_DECIMALS)
    sides = explode(
        create_map(lit("best"), -rounded_return, lit("worst"), rounded_return)
    )
    candidates = monthly_returns.select("*", sides.alias("side", "rank"))
    leaders = get_top_n_per_group(
        candidates, ["month_end", "side"], ["rank", "symbol"], count
    )
    return leaders.select("month_end", "side", "position", "symbol", "return_pct")


def compute_momentum_deciles(closes: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Group each month's symbols into deciles by trailing return and average their next-month return."""
    month_window = Window.partitionBy("symbol").orderBy(month_index("month_end"))

    def close_at_offset(offset: int) -> Column:
        return first("close").over(month_window.rangeBetween(offset, offset))

    monthly_momentum = (
        closes.groupBy("symbol", last_day("date").alias("month_end"))
        .agg(max_by("close", "date").alias("close"))
        .select(
            "symbol",
            "month_end",
            pct_change("close", close_at_offset(-lookback_months)).alias("momentum"),
            pct_change(close_at_offset(1), "close").alias("next_return"),
        )
        .filter(isnotnull("momentum"))
        .withColumn("rank", F.round("momentum", MOMENTUM_DECIMALS))
    )
    # Checkpoint because range partitioning reads its input twice: once to sample, once to shuffle.
    ranked = rank_in_large_groups(
        checkpoint(monthly_momentum), ["month_end"], ["rank", "symbol"]
    )
    decile = expr("10 * (position - 1) div group_size + 1").cast("int")
    return ranked.groupBy("month_end", decile.alias("decile")).agg(
        F.count("*").alias("symbols"),
        avg("momentum").alias("avg_momentum"),
        F.count("next_return").alias("next_symbols"),
        avg("next_return").alias("next_return"),
    )
