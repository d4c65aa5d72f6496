"""Tests for response parsing and landing directories. The malformed payloads are synthetic."""

import contextlib
import datetime as dt
import json
import random
import re

import pytest

from barlab import schemas
from barlab.functions.documents import SERIES_KEY
from barlab.operators import ingest
from barlab.sources import landing
from tests.builders import (
    DEFAULT_FETCHED_AT,
    day,
    make_df,
    make_quote_response,
    response,
    values,
)

SERIES = '"Time Series (Daily)"'
VALID_PAYLOAD = f'{{{SERIES}: {{"2024-01-02": {{"4. close": "1"}}}}}}'
PAYLOADS_BY_STATUS = {
    "failed": [None],
    "malformed": [
        *(
            "",
            " ",
            "<html></html>",
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 1,}',
            '{"a": "\t"}',
        ),
        *(
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD + "}",
            VALID_PAYLOAD + "]",
            VALID_PAYLOAD + " x",
            VALID_PAYLOAD + VALID_PAYLOAD,
            f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        ),
        *(
            VALID_PAYLOAD + ',"barlab: end of document"',
            f'{{{"1" * 1200}: 1}}',
            f"[0{'1' * 1200}]",
        ),
    ],
    "no_series": [
        *(
            "{}",
            "null",
            "7",
            f"[{VALID_PAYLOAD}]",
            f"{{{SERIES}: []}}",
            f'{{{SERIES}: "{{}}"}}',
        ),
        *(f'{{"inner": {VALID_PAYLOAD}}}', f"{VALID_PAYLOAD[:-1]}, {SERIES}: 5}}"),
    ],
    "empty_series": [f"{{{SERIES}: {{}}}}", f"{VALID_PAYLOAD[:-1]}, {SERIES}: {{}}}}"],
    "ok": [VALID_PAYLOAD, f"\n {VALID_PAYLOAD}\n", f'{{{SERIES}: {{"total": 1}}}}'],
}


def responses(spark, payloads):
    rows = [
        response("A", payload, fetch_id) for fetch_id, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, schemas.QUOTE_PAYLOADS)


@pytest.mark.parametrize("status", PAYLOADS_BY_STATUS)
def test_audit_status_explains_why_response_has_no_bars(spark, status):
    responses_df = responses(spark, PAYLOADS_BY_STATUS[status])
    statuses = values(ingest.audit_payloads(responses_df), "status", order=["fetch_id"])
    assert statuses == [status] * len(PAYLOADS_BY_STATUS[status])
    assert ingest.ingest(responses_df).count() == (status == "ok")
    assert ingest.drop_failed_payloads(responses_df).count() == statuses.count("ok")


def test_invalid_entries_do_not_affect_other_entries(spark):
    payload = f"""{{{SERIES}: {{
        "2024-01-01": {{"4. close": "1", "5. volume": "1"}},
        "2024-01-02": [{{"4. close": "9"}}],
        "2024-01-03": null,
        "2024-01-04": {{"4. close": 1, "4. close": 2.50, "5. volume": 30, "6. note": {{"a": []}}}},
        "2024-01-05": {{"4. close": {{"value": 1}}, "5. volume": 1e3}},
        "2024-02-30": {{"4. close": "9"}},
        "2024-01-01": {{"4. close": "7"}}
    }}}}"""
    responses_df = responses(spark, [payload])
    assert values(ingest.ingest(responses_df), "date", "close", "volume") == [
        (day(0), 7.0, None),
        (day(1), None, None),
        (day(2), None, None),
        (day(3), 2.5, 30),
        (day(4), None, None),
    ]
    assert ingest.audit_payloads(responses_df.union(responses_df)).first()[3:] == (
        6,
        1,
        5,
        day(0),
        day(4),
    )


def test_json_encoded_string_is_not_parsed_as_entry(spark):
    series = {
        "2024-01-01": json.dumps({"4. close": "7"}),
        "2024-01-02": {"4. close": "8"},
    }
    bars_df = ingest.ingest(responses(spark, [json.dumps({SERIES_KEY: series})]))
    assert values(bars_df, "close") == [None, 8]


def test_oversized_numeric_literal_nulls_only_its_own_field(spark):
    digits = "0" * 1200
    entry = (
        f'{{"note": "a: 1{digits},", "4. close": 2.{digits}, "5. volume": 1{digits}}}'
    )
    bars_df = ingest.ingest(
        responses(spark, [f'{{{SERIES}: {{"2024-01-01": {entry}}}}}'])
    )
    assert values(bars_df, "close", "volume") == [(2, None)]


def decode_with_stdlib_json(payload):
    """Return the payload's status and closes by date, using the stdlib JSON parser as a reference."""
    try:
        document = json.loads(
            payload, parse_constant=int, parse_float=str, parse_int=str
        )
    except ValueError:
        return "malformed", {}
    series = document.get(SERIES_KEY) if isinstance(document, dict) else None
    if not isinstance(series, dict):
        return "no_series", {}
    closes = {}
    for key, entry in series.items():
        with contextlib.suppress(ValueError, TypeError, KeyError):
            if re.fullmatch(r"\d{4}-\d\d-\d\d", key):
                date = dt.date.fromisoformat(key)
                closes[date] = None
                closes[date] = float(entry["4. close"])
    return "ok" if series else "empty_series", closes


def test_parsing_fuzzed_payloads_matches_stdlib_json(spark):
    entries = '"2024-01-02": {"4. close": "1.5"},\n"2024-01-03": {"x": [1, {}], "4. close": 2}'
    tokens = [
        *'{}[],:"\\ 23-.e',
        "",
        "",
        "",
        "null",
        '"2024-01-02": 7,',
        f"{SERIES}: 1,",
    ]
    rng = random.Random(1)

    def make_fuzzed_payload():
        payload = f'{{"About": {{"a": null}}, {SERIES}:\n {{{entries}}}, "z": true}}'
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(payload))
            payload = (
                payload[:position]
                + rng.choice(tokens)
                + payload[position + rng.randint(0, 1) :]
            )
        return payload

    payloads = {str(index): make_fuzzed_payload() for index in range(5000)}
    expected = {
        symbol: decode_with_stdlib_json(payload) for symbol, payload in payloads.items()
    }
    rows = [
        response(symbol, payload, int(symbol)) for symbol, payload in payloads.items()
    ]
    responses_df = make_df(spark, rows, schemas.QUOTE_PAYLOADS)
    actual = {
        row.symbol: (row.status, {})
        for row in ingest.audit_payloads(responses_df).collect()
    }
    for bar in ingest.ingest(responses_df).collect():
        actual[bar.symbol][1][bar.date] = bar.close
    assert [
        payloads[symbol] for symbol in payloads if actual[symbol] != expected[symbol]
    ] == []


def test_symbols_round_trip_through_landing_directory(spark, tmp_path):
    symbols = [
        "007",
        "1e3",
        "A.B",
        "a.b",
        " A",
        "A\u00a0",
        "A/B",
        "A=B",
        "50%25",
        "_A",
        "null",
        "",
    ]
    symbols += ["__HIVE_DEFAULT_PARTITION__", "A+B", "..", "L" * 300, "é" * 99]
    rows = [
        make_quote_response(symbol, {0: index}, index)
        for index, symbol in enumerate(symbols)
    ]
    landing.land_payloads(make_df(spark, rows, schemas.QUOTE_PAYLOADS), str(tmp_path))
    bars_df = ingest.ingest(landing.scan_responses(spark, str(tmp_path)))
    assert values(bars_df, "symbol", order=["close"]) == symbols
    landed_payloads = sorted(
        file.read_bytes() for file in tmp_path.glob("symbol=*/**/part-*")
    )
    assert landed_payloads == sorted(row["payload"].encode() for row in rows)


def test_only_latest_response_is_landed_even_if_invalid(spark, tmp_path):
    refetched_at = DEFAULT_FETCHED_AT + dt.timedelta(hours=1)
    rows = [
        make_quote_response(symbol, {0: 1}, fetch_id)
        for fetch_id, symbol in enumerate("ABC")
    ]
    rows += [response("A", None, 7, refetched_at), response("B", "{", 8, refetched_at)]
    responses_df = make_df(spark, rows, schemas.QUOTE_PAYLOADS)
    landing.land_payloads(responses_df, str(tmp_path))
    landed_df = landing.scan_payloads(spark, str(tmp_path))
    assert values(landed_df, "symbol", order=["symbol"]) == ["B", "C"]
    assert values(ingest.ingest(landed_df), "symbol") == ["C"]
    with pytest.raises(FileExistsError):
        landing.land_payloads(responses_df, str(tmp_path))
