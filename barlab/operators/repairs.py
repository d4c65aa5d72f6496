"""Repair actions derived from data quality check results."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from barlab.functions.numbers import zero_if_null
from barlab.functions.series import previous
from barlab.operators import quality
from barlab.operators.sessions import add_session_positions
from barlab.schemas import BAR_KEY

# Number of most recent bars that a compact response contains for a symbol.
COMPACT_BARS = 100

# Split ratios seen in practice, as (new shares, old shares). Each also occurs as a reverse split.
COMMON_SPLIT_RATIOS = ((3, 2), (2, 1), (3, 1), (4, 1), (5, 1), (10, 1), (20, 1))


def build_refetch_plan(
    bars: DataFrame, tickers: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Return the listed symbols to refetch, with issue counts and the ``output_size`` to request.

    A compact response is enough if all missing or invalid bars are within the last ``COMPACT_BARS``
    sessions. ``bars`` is read several times, so it should be materialized.
    """
    gaps = (
        quality.missing_sessions(bars, trading_days)
        .groupBy("symbol")
        .agg(
            F.sum("sessions").alias("missing_sessions"),
            F.min("gap_start").alias("first_gap"),
        )
    )
    violations = (
        bars.filter(quality.violates_value_rule())
        .groupBy("symbol")
        .agg(count("*").alias("broken_bars"), F.min("date").alias("first_broken"))
    )
    count_columns = ("sessions_behind", "missing_sessions", "broken_bars")
    never_loaded = col("status") == "no_bars"
    stale_from = when(col("sessions_behind") > 0, date_add("last_date", 1))
    symbols_to_refetch = (
        quality.compute_universe_coverage(bars, tickers, trading_days)
        .filter(col("status") != "unlisted")
        .join(gaps, "symbol", "left")
        .join(violations, "symbol", "left")
        .withColumn("needed_from", least("first_gap", "first_broken", stale_from))
        .filter(never_loaded | isnotnull("needed_from"))
    )
    date_bounds = {
        "start": col("needed_from"),
        "end": greatest("due_date", "last_date"),
    }
    session_count = col("end.through") - col("start.before")
    output_size = when(
        ~never_loaded & (session_count <= COMPACT_BARS), "compact"
    ).otherwise("full")
    return add_session_positions(symbols_to_refetch, trading_days, date_bounds).select(
        "symbol",
        output_size.alias("output_size"),
        "needed_from",
        *(zero_if_null(name).alias(name) for name in count_columns),
    )


def find_suspected_splits(
    adjusted_bars: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Find likely unrecorded splits: persistent overnight jumps that match a common split ratio.

    Intraday moves are attributed to news rather than splits. ``tolerance`` is the relative deviation
    from the split ratio allowed for real overnight price movement.
    """
    closes = adjusted_bars.filter(col("close") > 0).select(
        *BAR_KEY, "close", try_divide("open", "close").alias("opened_at")
    )
    reverts_bad_print = previous("reverted") & (previous("date") == col("prev_date"))
    split_ratios = [
        *COMMON_SPLIT_RATIOS,
        *((old, new) for new, old in COMMON_SPLIT_RATIOS),
    ]
    candidates = (
        struct(
            F.abs(log(col("overnight_ratio") * new / old)).alias("error"),
            lit(new).alias("new_shares"),
            lit(old).alias("old_shares"),
        )
        for new, old in split_ratios
    )
    return (
        quality.find_unexplained_jumps(closes)
        .withColumn("overnight_ratio", col("ratio") * col("opened_at"))
        .withColumns(
            {"undoes_bad_print": reverts_bad_print, "best": least(*candidates)}
        )
        .filter(~col("reverted") & ~col("undoes_bad_print").eqNullSafe(True))
        .filter(col("best.error") <= math.log1p(tolerance))
        .select("symbol", col("date").alias("ex_date"), "best.*", "overnight_ratio")
        .drop("error")
    )
