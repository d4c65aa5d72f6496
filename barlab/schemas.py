"""Explicit schemas for every table the library reads or writes. Schemas are never inferred.

Timestamps are timezone-naive exchange time, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

PRICES = ("open", "high", "low", "close")
BAR_KEY = ("symbol", "date")
BAR_VALUES = (*PRICES, "volume")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Input tables.

RAW_BARS = _build_schema(
    fetch_id=LONG,
    symbol=STRING,
    date_text=STRING,
    open_text=STRING,
    high_text=STRING,
    low_text=STRING,
    close_text=STRING,
    volume_text=STRING,
    fetched_at=TIMESTAMP,
)
QUOTE_PAYLOADS = _build_schema(
    fetch_id=LONG,
    symbol=STRING,
    fetched_at=TIMESTAMP,
    attempt=INT,
    http_status=INT,
    output_size=STRING,
    payload=STRING,
)
TICKERS = _build_schema(
    symbol=STRING,
    company_name=STRING,
    board=STRING,
    sector=STRING,
    industry=STRING,
    listed_on=DATE,
    delisted_on=DATE,
    successor_symbol=STRING,
)
TRADING_DAYS = _build_schema(session_date=DATE, half_day=BooleanType())
STOCK_SPLITS = _build_schema(
    notice_id=LONG,
    symbol=STRING,
    ex_date=DATE,
    new_shares=INT,
    old_shares=INT,
    announced_at=TIMESTAMP,
)
CASH_DIVIDENDS = _build_schema(
    notice_id=LONG, symbol=STRING, ex_date=DATE, amount=DOUBLE, announced_at=TIMESTAMP
)
BACKTEST_REQUESTS = _build_schema(
    request_id=LONG,
    symbol=STRING,
    start_date=DATE,
    end_date=DATE,
    target_mult=DOUBLE,
    stop_mult=DOUBLE,
    requested_at=TIMESTAMP,
)
HISTORY_REQUESTS = _build_schema(
    request_id=LONG,
    symbol=STRING,
    start_date=DATE,
    end_date=DATE,
    timeframe=STRING,
    requested_at=TIMESTAMP,
)
WATCHLISTS = _build_schema(watchlist_id=LONG, symbol=STRING, added_at=TIMESTAMP)

INPUT_SCHEMAS = {
    "raw_bars": RAW_BARS,
    "quote_payloads": QUOTE_PAYLOADS,
    "tickers": TICKERS,
    "trading_days": TRADING_DAYS,
    "stock_splits": STOCK_SPLITS,
    "cash_dividends": CASH_DIVIDENDS,
    "backtest_requests": BACKTEST_REQUESTS,
    "history_requests": HISTORY_REQUESTS,
    "watchlists": WATCHLISTS,
}

# Stored tables.

BARS = _build_schema(
    symbol=STRING,
    date=DATE,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
)
TRACKED_BARS = StructType([*BARS, *_build_schema(fetch_id=LONG, fetched_at=TIMESTAMP)])
CANDLES = StructType([*BARS, *_build_schema(bars=LONG)])
ANALYSIS = _build_schema(
    date=DATE,
    symbol=STRING,
    low=DOUBLE,
    high=DOUBLE,
    open=DOUBLE,
    close=DOUBLE,
    sma_21=DOUBLE,
    sma_80=DOUBLE,
    signal=STRING,
    daily_return=DOUBLE,
    atr=DOUBLE,
    rsi=DOUBLE,
    target=DOUBLE,
    stop_loss=DOUBLE,
    setup_return=DOUBLE,
)
QUOTE_BOARD = _build_schema(
    symbol=STRING,
    date=DATE,
    close=DOUBLE,
    volume=LONG,
    prev_date=DATE,
    prev_close=DOUBLE,
    daily_return=DOUBLE,
    newest_bars=ArrayType(TRACKED_BARS),
)
MONITORED_TRADES = _build_schema(
    symbol=STRING,
    entry_date=DATE,
    entry_price=DOUBLE,
    target=DOUBLE,
    stop_loss=DOUBLE,
    status=STRING,
    exit_date=DATE,
    trade_return=DOUBLE,
)
ALERTS = _build_schema(
    watchlist_id=LONG,
    symbol=STRING,
    date=DATE,
    close=DOUBLE,
    target=DOUBLE,
    stop_loss=DOUBLE,
)
ALERT_COVERAGE = _build_schema(
    watchlist_id=LONG, symbol=STRING, since=DATE, until=DATE, batch=LONG
)
ATTEMPTS = _build_schema(
    fetch_id=LONG, fetched_at=TIMESTAMP, attempt=INT, status=STRING
)
LINEAR_MODEL = _build_schema(intercept=DOUBLE, coefficients=MapType(STRING, DOUBLE))
SYMBOL_SKETCHES = _build_schema(
    month=STRING, signal=STRING, bars=LONG, sketch=BinaryType()
)
FETCH_HEALTH = _build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    attempts=LONG,
    retries=LONG,
    delivered=LONG,
    failed=LONG,
    unusable=LONG,
    failure_pct=DOUBLE,
)
