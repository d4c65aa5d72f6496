"""Sector lookup and corporate actions: stock splits, dividends and symbol changes."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    isnull,
    last,
    lead,
    lit,
    product,
    try_divide,
    when,
)

from barlab.functions.numbers import TOLERANCE, zero_if_null
from barlab.functions.periods import in_date_range
from barlab.scaling.graphs import find_chain_ends
from barlab.scaling.ranking import get_first_per_group
from barlab.scaling.tasks import repartition_by_symbol
from barlab.schemas import BAR_KEY, PRICES

UNKNOWN_SECTOR = "Unknown"


def with_sector(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add each symbol's ``sector``, defaulting to Unknown if it is null or the symbol is unlisted."""
    joined = df.join(tickers.select("symbol", "sector"), "symbol", "left")
    return joined.withColumn("sector", coalesce("sector", lit(UNKNOWN_SECTOR)))


def compute_split_factors(notices: DataFrame) -> DataFrame:
    """Return the date range before each split, with the cumulative ``factor`` of all later splits.

    Only the latest notice per symbol and ex-date is used. If it is invalid, the split is ignored.
    """
    splits = _get_latest_notices(notices).filter(
        (col("new_shares") > 0) & (col("old_shares") > 0)
    )
    desc_window = Window.partitionBy("symbol").orderBy(desc("ex_date"))
    return splits.select(
        "symbol",
        lead("ex_date").over(desc_window).alias("first_date"),
        date_sub("ex_date", 1).alias("last_date"),
        product(col("new_shares") / col("old_shares"))
        .over(desc_window)
        .alias("factor"),
    )


def split_adjusted_bars(bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Adjust prices and volumes to the current share basis, removing jumps caused by splits."""
    return _with_split_factor(bars, notices).select(
        *BAR_KEY,
        "factor",
        *(try_divide(name, "factor").alias(name) for name in PRICES),
        (col("volume") * col("factor")).alias("volume"),
    )


def compute_total_return_bars(
    bars: DataFrame,
    splits: DataFrame,
    dividends: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Adjust prices for splits and then for cash dividends, assuming reinvestment.

    A dividend lowers all earlier prices by its yield on the last positive close before its ex-date.
    Only the latest notice per ex-date is used. A dividend is ignored if there is no such close, or
    if its amount is not positive or is at least the full price. To avoid a range join, dividends
    are unioned with the bars and sorted per symbol across ``num_partitions`` partitions.
    """
    payouts = _get_latest_notices(dividends).filter(
        (col("amount") > 0) & (col("amount") < math.inf)
    )
    payouts = _with_split_factor(
        payouts.select("symbol", col("ex_date").alias("date"), "amount"), splits
    )
    events = split_adjusted_bars(bars, splits).unionByName(
        payouts, allowMissingColumns=True
    )

    is_bar = isnull("amount")
    symbol_window = Window.partitionBy("symbol")
    last_close = last(when(col("close") > 0, col("close")), ignorenulls=True)
    dividend_yield = try_divide(
        "amount", col("factor") * last_close.over(symbol_window.orderBy("date", is_bar))
    )
    event_factor = when(col("rate") <= 1 - TOLERANCE, 1 - col("rate")).otherwise(1.0)
    cumulative_factor = product(event_factor).over(
        symbol_window.orderBy(desc("date"), is_bar.desc())
    )
    return (
        repartition_by_symbol(events, num_partitions)
        .withColumn("rate", dividend_yield)
        .withColumn("dividend_factor", cumulative_factor)
        .filter(is_bar)
        .select(
            *[*BAR_KEY, col("factor").alias("split_factor"), "dividend_factor"],
            *((col(name) * col("dividend_factor")).alias(name) for name in PRICES),
            "volume",
        )
    )


def select_positive_closes(adjusted_bars: DataFrame) -> DataFrame:
    """Select the positive adjusted closes, which are used to measure long-term returns."""
    return adjusted_bars.filter(col("close") > 0).select(*BAR_KEY, "close")


def stitch_renamed_symbols(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Combine the bars of each current symbol and its predecessors into one series.

    Where histories overlap, the symbol fewest renames from the current one takes precedence. A
    symbol whose successors form a cycle maps to itself. Prices are not rescaled.
    """
    renamed = tickers.filter(col("successor_symbol").isNotNull())
    chain_ends = find_chain_ends(
        renamed.select("symbol", "successor_symbol").toDF("node", "next")
    )
    candidates = bars.join(chain_ends, col("symbol") == col("node"), "left").select(
        coalesce("end", "symbol").alias("current_symbol"),
        "date",
        col("symbol").alias("source_symbol"),
        zero_if_null("hops").cast("int").alias("hops"),
        "close",
        "volume",
    )
    return get_first_per_group(
        candidates, ["current_symbol", "date"], ["hops", "source_symbol"]
    )


def _get_latest_notices(notices: DataFrame) -> DataFrame:
    newest_first = [desc("announced_at"), desc("notice_id")]
    return get_first_per_group(
        notices.dropna(subset="ex_date"), ["symbol", "ex_date"], newest_first
    )


def _with_split_factor(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Add the cumulative ``factor`` of the symbol's splits after each row's date."""
    factor_ranges = compute_split_factors(splits).withColumnRenamed(
        "symbol", "split_symbol"
    )
    join_condition = (col("symbol") == col("split_symbol")) & in_date_range(
        col("date"), col("first_date"), col("last_date")
    )
    factor = coalesce("factor", lit(1.0)).alias("factor")
    return df.join(factor_ranges, join_condition, "left").select(*df.columns, factor)
