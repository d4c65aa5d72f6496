"""Builders for small test datasets. All symbols and prices are synthetic."""

import datetime as dt
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barlab import schemas
from barlab.functions.documents import QUOTE_FIELDS, SERIES_KEY

FIRST_DAY = dt.date(2024, 1, 1)
DEFAULT_FETCHED_AT = dt.datetime(2024, 12, 1, 12)


def day(offset):
    return FIRST_DAY + dt.timedelta(days=int(offset))


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def make_bar_rows(symbol, closes, start=0):
    """Build bars on consecutive days, with the high and low one unit above and below the close."""
    return [
        {
            "symbol": symbol,
            "date": day(start + offset),
            "open": close,
            "high": None if close is None else close + 1,
            "low": None if close is None else close - 1,
            "close": close,
            "volume": 100,
        }
        for offset, close in enumerate(closes)
    ]


def make_bars_df(spark, closes_by_symbol, start=0):
    histories = (
        make_bar_rows(symbol, closes, start)
        for symbol, closes in closes_by_symbol.items()
    )
    return make_df(
        spark, [row for history in histories for row in history], schemas.BARS
    )


def make_closes_from_returns(returns):
    """Build closing prices that start at 100 and compound the given daily returns."""
    return (100 * np.cumprod([1.0, *(1 + np.asarray(returns))])).tolist()


def make_raw_row(
    symbol, date, close, fetch_id=1, fetched_at=DEFAULT_FETCHED_AT, **overrides
):
    prices = {
        f"{name}_text": None if close is None else str(close) for name in schemas.PRICES
    }
    metadata = {"fetch_id": fetch_id, "symbol": symbol, "fetched_at": fetched_at}
    return (
        metadata | {"date_text": str(date), "volume_text": "100"} | prices | overrides
    )


def make_payload(raw_rows, indent=None):
    """Serialize raw rows as a provider JSON payload."""
    series = {
        row["date_text"]: {
            key: row[f"{name}_text"] for name, key in QUOTE_FIELDS.items()
        }
        for row in raw_rows
    }
    return json.dumps({"About": {}, SERIES_KEY: series}, indent=indent)


def response(symbol, payload, fetch_id=1, fetched_at=DEFAULT_FETCHED_AT, attempt=1):
    return {
        "fetch_id": fetch_id,
        "symbol": symbol,
        "fetched_at": fetched_at,
        "attempt": attempt,
        "output_size": "full",
        "payload": payload,
    }


def make_quote_response(
    symbol, closes_by_day, fetch_id=1, fetched_at=DEFAULT_FETCHED_AT
):
    """Build a successful response with the given closing prices."""
    rows = [
        make_raw_row(symbol, day(offset), close)
        for offset, close in closes_by_day.items()
    ]
    return response(symbol, make_payload(rows), fetch_id, fetched_at)


def values(df, *columns, order=("symbol", "date")):
    """Collect the columns sorted by ``order``, as scalars for one column or tuples for several."""
    rows = df.orderBy(*order).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
