"""Generate a complete synthetic market dataset with a high rate of edge cases.

The malformed numbers, dates and payloads below are intentional.
"""

import datetime as dt
import itertools
import random

import numpy as np

from barlab import schemas
from barlab.settings import BENCHMARK
from barlab.sources.tables import get_input_path
from tests.builders import make_payload, make_raw_row, response, write

EDGE_CASE_NUMBERS = [
    None,
    "",
    "N/A",
    "NaN",
    "Infinity",
    "1,5",
    "$3",
    " 42.5 ",
    "4E1",
    "0",
    "-7",
    "1e999",
]
EDGE_CASE_DATES = [
    "2024-02-30",
    "2024-1-5",
    "total",
    "",
    " 2024-03-01",
    "2023-12-31",
    "2024-06-02",
]
INVALID_PAYLOADS = [
    None,
    "",
    "{}",
    "[1]",
    "<html>closed</html>",
    '{"Information": "try later"}',
    '{"Time Series (Daily)": {}}',
    '{"Time Series (Daily)": "none"}',
    '{"Time Series (Daily)": {"2024-12-30": {"4. close": "1',
    '{"Time Series (Daily)": {"2024-12-30": {"4. close": "1"}}} and more',
]
BASE_SYMBOLS = [
    BENCHMARK,
    "ALFA",
    "alfa",
    "ALFA ",
    "B/C=%20",
    "ÉCU\u00a0",
    "\U0001d538",
    "\uff21",
    "",
]
SUCCESSORS = {
    "ALFA": "alfa",
    "alfa": "GONE",
    "ALFA ": "alfa",
    "FLAT": "FLAT",
    "NORANGE": "LOOP1",
    "LOOP1": "LOOP2",
    "LOOP2": "LOOP1",
}
WEEKDAYS = [
    date
    for date in (
        dt.date(2022, 9, 1) + dt.timedelta(days=offset) for offset in range(863)
    )
    if date.weekday() < 5
]
SESSIONS = [date for index, date in enumerate(WEEKDAYS[5:]) if index % 40 != 7]


def write_edge_case_market(data_dir):
    rng = random.Random(7)
    fetch_ids = itertools.count(1)
    histories = _generate_price_histories()
    symbols = [*histories, "NOBARS", "BADDATES", "MISTYPED"]
    tables = {
        "raw_bars": _generate_raw_bars(histories, rng, fetch_ids),
        "quote_payloads": _generate_responses(histories, rng, fetch_ids),
        "stock_splits": _generate_split_notices(symbols, rng),
        "backtest_requests": _generate_requests(symbols, rng),
        "history_requests": _generate_requests(symbols, rng),
        "watchlists": _generate_watchlist_additions(symbols, rng),
        "cash_dividends": _generate_dividends(symbols),
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    tables["tickers"] = _generate_tickers(
        [*symbols[:4], *symbols[5:-1], "LOOP1", "LOOP2"], rng
    )
    tables["trading_days"] = [
        {"session_date": date, "half_day": False} for date in SESSIONS
    ]
    for name, rows in tables.items():
        write(get_input_path(str(data_dir), name), rows, schemas.INPUT_SCHEMAS[name])
    return data_dir


def write_empty_market(data_dir):
    for name, schema in schemas.INPUT_SCHEMAS.items():
        write(get_input_path(str(data_dir), name), [], schema)
    return data_dir


def _generate_price_histories():
    normal = np.random.default_rng(11).normal
    market_returns = normal(0.0005, 0.015, len(WEEKDAYS))

    def simulate_prices(noise_std=0.004):
        return np.round(
            50
            * np.exp(
                np.cumsum(market_returns + normal(0, noise_std, len(market_returns)))
            ),
            2,
        )

    closes = {
        symbol: simulate_prices(0.003 * (1 + index))
        for index, symbol in enumerate(BASE_SYMBOLS)
    }
    closes |= {f"CLEAN{index}": simulate_prices() for index in range(4)}
    closes["FLAT"] = np.full(len(WEEKDAYS), 0.1)
    closes["HALTED"] = np.where(np.arange(len(WEEKDAYS)) > 400, 33.3, simulate_prices())
    closes["NORANGE"] = simulate_prices()
    closes["SIGNED"] = np.round(
        np.arange(len(WEEKDAYS)) / 40 - 8 + normal(0, 1, len(WEEKDAYS))
    )
    histories = {
        symbol: dict(zip(WEEKDAYS, series.tolist()))
        for symbol, series in closes.items()
    }
    histories["ENDED"] = dict(zip(WEEKDAYS[:150], simulate_prices().tolist()))
    histories["SPARSE"] = dict(
        zip(WEEKDAYS[:120] + WEEKDAYS[420::2], simulate_prices().tolist())
    )
    histories["ONEBAR"] = {WEEKDAYS[300]: 5.0}
    return histories


def _generate_fetch_rows(symbol, closes, rng, fetch_id, fetched_at):
    rows = []
    for date, close in closes:
        text_fields = {
            "open_text": f"{close + rng.uniform(-1, 1):.2f}",
            "high_text": f"{close + rng.choice([0.5, 1, 1.5]):.2f}",
            "low_text": f"{close - rng.choice([0.5, 1, 1.5]):.2f}",
            "volume_text": str(rng.choice([100, 200, 300, 5_000_000_000])),
        }
        overrides = {
            "FLAT": {"volume_text": str(2**62)},
            "NORANGE": text_fields | {"high_text": None, "low_text": "-"},
        }
        row = make_raw_row(
            symbol,
            date,
            close,
            fetch_id,
            fetched_at,
            **overrides.get(symbol, text_fields),
        )
        if symbol in BASE_SYMBOLS and rng.random() < 0.08:
            row[f"{rng.choice(schemas.BAR_VALUES)}_text"] = rng.choice(
                EDGE_CASE_NUMBERS
            )
        if symbol not in BASE_SYMBOLS or rng.random() > 0.05:
            rows.append(row)
    if symbol in BASE_SYMBOLS:
        rows += [
            make_raw_row(symbol, date_text, 50, fetch_id, fetched_at)
            for date_text in EDGE_CASE_DATES
        ]
    return rows


def _generate_raw_bars(histories, rng, fetch_ids):
    early_ts = dt.datetime(2024, 4, 1, 18)
    late_ts = dt.datetime(2024, 12, 31, 18)
    rows = [make_raw_row("BADDATES", "total", 1, next(fetch_ids))]
    for symbol, closes in histories.items():
        for fetched_at, max_bars in [
            (early_ts, 999),
            (late_ts, 250),
            (late_ts, 20),
            (early_ts, 30),
        ]:
            available_closes = [
                bar for bar in closes.items() if bar[0] <= fetched_at.date()
            ]
            rows += _generate_fetch_rows(
                symbol, available_closes[-max_bars:], rng, next(fetch_ids), fetched_at
            )
    return rows


def _generate_responses(histories, rng, fetch_ids):
    def sample_fetch_time():
        return dt.datetime(2025, 1, 9, 22) + dt.timedelta(
            minutes=rng.randrange(0, 300, 5)
        )

    rows = []
    for symbol, closes in [*histories.items(), ("NEWCOMER", histories["CLEAN0"])]:
        for fetched_at in (
            dt.datetime(2024, 12, 20),
            dt.datetime(2024, 12, 31, 18),
            sample_fetch_time(),
        ):
            recent_closes = list(closes.items())[-rng.choice([3, 100, 300]) :]
            payload = make_payload(
                _generate_fetch_rows(symbol, recent_closes, rng, 0, None),
                rng.choice([None, 2]),
            )
            rows.append(
                response(
                    symbol, payload, next(fetch_ids), fetched_at, rng.randint(1, 3)
                )
            )
    for payload in INVALID_PAYLOADS * 2:
        symbol = rng.choice([*BASE_SYMBOLS, "NOBARS"])
        rows.append(
            response(
                symbol, payload, next(fetch_ids), sample_fetch_time(), rng.randint(1, 3)
            )
        )
    return rows


def _generate_tickers(symbols, rng):
    return [
        {
            "symbol": symbol,
            "company_name": rng.choice([None, f'"{symbol}" Ltd']),
            "sector": rng.choice([None, "Energy", "energy", "Unknown", "All"]),
            "industry": rng.choice([None, "Coal", "Wind", "Wind", "Wind", "Wind"]),
            "delisted_on": rng.choice(
                [None, None, dt.date(2001, 1, 1), dt.date(2023, 6, 4)]
            ),
            "successor_symbol": SUCCESSORS.get(symbol),
        }
        for symbol in symbols
    ]


def _generate_split_notices(symbols, rng):
    ex_dates = [None, dt.date(2023, 5, 14), dt.date(2024, 3, 1), dt.date(2026, 1, 1)]
    return [
        {
            "notice_id": notice_id,
            "symbol": rng.choice(symbols[::3]),
            "ex_date": rng.choice(ex_dates),
            "new_shares": rng.choice([None, 0, 1, 2, 3, 5]),
            "old_shares": rng.choice([-1, 1, 1, 2, 10]),
            "announced_at": dt.datetime(2023, rng.randint(1, 2), 1),
        }
        for notice_id in range(50)
    ]


def _generate_requests(symbols, rng):
    date_bounds = (
        [None] * 4 + WEEKDAYS[::61] + [dt.date(1999, 1, 1), dt.date(2024, 6, 2)]
    )
    return [
        {
            "request_id": request_id,
            "symbol": rng.choice([BENCHMARK, rng.choice(symbols)]),
            "start_date": rng.choice(date_bounds),
            "end_date": rng.choice(date_bounds),
            "target_mult": rng.choice([None, 1.0, 2.5, 7.3, 10.0, 10.1, float("nan")]),
            "stop_mult": rng.choice([None, 0.5, 0.5, 1.7, 5.0, 0.0]),
            "timeframe": rng.choice(
                [None, "daily", "weekly", "monthly", "Weekly", "daily "]
            ),
            "requested_at": dt.datetime(2025, 1, 1),
        }
        for request_id in range(300)
    ]


def _generate_watchlist_additions(symbols, rng):
    midnight = dt.datetime(2024, 3, 20)
    timestamps = [
        None,
        midnight,
        midnight + dt.timedelta(microseconds=1),
        dt.datetime(2030, 1, 1),
    ]
    rows = [
        {
            "watchlist_id": rng.randrange(10),
            "symbol": rng.choice(symbols),
            "added_at": rng.choice(timestamps),
        }
        for _ in range(70)
    ]
    return [
        *rows,
        {"watchlist_id": 10, "symbol": "NOBARS"},
        {"watchlist_id": 11, "symbol": "FLAT"},
    ]


def _generate_dividends(symbols):
    rng = random.Random(8)
    amounts = [None, 0.0, -1.0, 0.1, 0.25, 0.5, 1.0, 1e6, float("nan"), float("inf")]
    notices = _generate_split_notices(symbols, rng)
    return [notice | {"amount": rng.choice(amounts)} for notice in notices]
