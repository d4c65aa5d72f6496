"""Data quality checks for invalid, missing, stale, restated or anomalous bars."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from barlab import schemas
from barlab.functions.numbers import is_above, zero_if_null
from barlab.functions.periods import timestamp_ntz_literal
from barlab.functions.series import lead_value, previous
from barlab.operators.analysis import with_signals
from barlab.operators.bars import get_as_of_and_latest_bars, parse_bars
from barlab.operators.sessions import add_session_positions
from barlab.operators.summary import symbol_catalog
from barlab.schemas import BAR_KEY, PRICES
from barlab.sources.scratch import checkpoint, stage

JUMP_RATIO = 1.4

_NUM_SALTS = 4096


def build_value_rules() -> dict[str, Column]:
    """Return the price and volume rules for parsed bars, keyed by name. True marks a violation."""
    open_price, high, low, close = (col(name) for name in PRICES)
    return {
        "missing_price": greatest(*(isnull(name) for name in PRICES)),
        "nonpositive_price": least(*PRICES) <= 0,
        "bad_volume": isnull("volume") | (col("volume") < 0),
        "bad_range": (high < greatest(low, open_price, close))
        | (low > least(open_price, close)),
    }


def violates_value_rule() -> Column:
    """Return whether a parsed bar violates any rule from :func:`build_value_rules`. Never null."""
    return greatest(*build_value_rules().values())


def validate_bars(
    raw: DataFrame, tickers: DataFrame, trading_days: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into parsed valid rows and rejected rows with ``reasons``, deduplicating both."""
    sessions = trading_days.select(
        col("session_date").alias("date"), lit(True).alias("traded")
    )
    # The trading calendar has a fixed size, so it is always safe to broadcast.
    flagged = _flag_unlisted(parse_bars(raw), tickers).join(
        broadcast(sessions), "date", "left"
    )
    rules = {
        "bad_date": isnull("date"),
        "not_a_session": isnotnull("date") & isnull("traded"),
        "unknown_symbol": isnotnull("unlisted"),
        **build_value_rules(),
    }
    is_invalid = greatest(*rules.values())
    reasons = array_compact(
        array(*(when(violated, name) for name, violated in rules.items()))
    )
    return (
        flagged.filter(~is_invalid).select(*schemas.TRACKED_BARS.names).distinct(),
        flagged.filter(is_invalid)
        .select(*raw.columns, reasons.alias("reasons"))
        .distinct(),
    )


def missing_sessions(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find ranges of trading sessions with no bar between each symbol's first and last date."""
    indexed = add_session_positions(
        bars.select(*BAR_KEY), trading_days, {"here": col("date")}
    )
    is_session = col("here.through") > col("here.before")
    is_endpoint = previous("date").isNull() | lead_value("date").isNull()
    # A bar on a non-trading day does not split a gap, but it can still start or end the history.
    boundaries = indexed.withColumn("counts", is_session | is_endpoint).filter("counts")
    gaps = boundaries.select(
        "symbol",
        previous("here.next_session").alias("gap_start"),
        col("here.last_session").alias("gap_end"),
        (col("here.before") - previous("here.through")).alias("sessions"),
    )
    return gaps.filter(col("sessions") > 0)


def compute_universe_coverage(
    bars: DataFrame, tickers: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Classify each symbol as current, stale, never loaded or unlisted, with its lag in sessions.

    A symbol's ``due_date`` is the latest date of any bar, or its delisting date if that is earlier.
    """
    catalog = checkpoint(symbol_catalog(bars))
    (latest_date,) = catalog.agg(F.max("max_date").cast("string")).first()
    listed = tickers.select("symbol", "delisted_on", lit(True).alias("listed"))
    dates = {
        "last": col("max_date"),
        "due": least("delisted_on", lit(latest_date).cast("date")),
    }
    symbols = add_session_positions(
        catalog.join(listed, "symbol", "full"), trading_days, dates
    )
    lag = greatest(col("due.through") - col("last.through"), lit(0))
    sessions_behind = when(isnotnull("bars"), lag)
    status = (
        when(isnull("listed"), "unlisted")
        .when(isnull("bars"), "no_bars")
        .when(sessions_behind > 0, "stale")
        .otherwise("current")
    )
    return symbols.select(
        "symbol",
        status.alias("status"),
        zero_if_null("bars").alias("bars"),
        col("max_date").alias("last_date"),
        sessions_behind.alias("sessions_behind"),
        dates["due"].alias("due_date"),
    )


def signals_as_of(raw: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Compare closes and signals based on data fetched before ``cutoff`` with the latest values.

    Every as-of bar also has a latest version, so both analyses run in sequence over the same
    sorted rows without a join.
    """

    def with_version_signals(df: DataFrame, version: str) -> DataFrame:
        bars = df.filter(isnotnull(version)).select("*", f"{version}.*")
        version_columns = (
            col(name).alias(f"{name}_{version}") for name in ("close", "signal")
        )
        return with_signals(bars).select(
            *BAR_KEY, *version_columns, *df.drop(*BAR_KEY, version).columns
        )

    versions = get_as_of_and_latest_bars(
        raw, col("fetched_at") < timestamp_ntz_literal(cutoff)
    )
    comparison = with_version_signals(with_version_signals(versions, "now"), "then")
    return comparison.withColumn("restated", col("signal_then") != col("signal_now"))


def find_most_fetched_symbols(raw: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find the symbols that account for at least ``1 / one_in`` of the stored rows.

    Rows from one response are colocated, so partial aggregation leaves very little to shuffle and
    an approximate sketch would save no work. ``estimated_rows`` is therefore an exact count.
    """
    counts = raw.groupBy("symbol").agg(count("*").alias("estimated_rows"))
    counts_with_total = counts.withColumn("total_rows", raw.agg(count("*")).scalar())
    return counts_with_total.filter(col("estimated_rows") * one_in >= col("total_rows"))


def find_unexplained_jumps(
    closes: DataFrame, threshold: float = JUMP_RATIO
) -> DataFrame:
    """Find large moves in positive adjusted closes and flag those that the next close ``reverted``.

    All input columns except ``close`` are preserved.
    """

    def exceeds_threshold(close: Column) -> Column:
        prev_close = col("prev_close")
        return is_above(
            greatest(try_divide(close, prev_close), try_divide(prev_close, close)),
            threshold,
        )

    lag_lead_columns = {
        "prev_date": previous("date"),
        "prev_close": previous("close"),
        "next_close": lead_value("close"),
    }
    return (
        closes.withColumns(lag_lead_columns)
        .filter(exceeds_threshold(col("close")))
        .select(
            *closes.drop("close").columns,
            "prev_date",
            try_divide("close", "prev_close").alias("ratio"),
            (~exceeds_threshold(col("next_close"))).alias("reverted"),
        )
    )


def _flag_unlisted(raw: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add an ``unlisted`` flag: true for symbols missing from ``tickers``, otherwise null.

    Joining directly to the tickers would send all rows of a hot symbol to one task, so the unlisted
    symbols are staged first. There are usually few enough for Spark to broadcast them automatically;
    otherwise, salting mitigates the join skew.
    """
    join_keys = ["symbol", "salt"]
    salted = raw.withColumn("salt", pmod(xxhash64("fetch_id"), lit(_NUM_SALTS)))
    unlisted = stage(
        salted.select(join_keys).distinct().join(tickers, "symbol", "left_anti"),
        "unlisted",
    )
    return salted.join(
        unlisted.withColumn("unlisted", lit(True)), join_keys, "left"
    ).drop("salt")
