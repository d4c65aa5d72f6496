"""Tests for bar parsing, deduplication and change detection. Invalid values are synthetic."""

import datetime as dt
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from barlab import schemas
from barlab.functions.parsing import parse_date, parse_decimal, parse_integer
from barlab.operators import bars
from tests.builders import DEFAULT_FETCHED_AT, day, make_df, make_raw_row, values

HOUR = dt.timedelta(hours=1)


def apply_parser(spark, parse, texts):
    texts_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(texts))).alias("text")
    )
    return dict(texts_df.select("text", parse(col("text"))).collect())


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            parse_decimal,
            {
                "99.5000": 99.5,
                " 1.5 ": 1.5,
                "123400E-4": 12.34,
                "-.5": -0.5,
                "+2.": 2.0,
                "0": 0.0,
            },
            [
                None,
                "",
                "NaN",
                "Infinity",
                "1e999",
                "1,5",
                "$1",
                "1d",
                "0x1p3",
                "1 2",
                "1\n",
                "١",
            ],
        ),
        (
            parse_integer,
            {
                "12": 12,
                " +7 ": 7,
                "-1": -1,
                str(2**63 - 1): 2**63 - 1,
                "0" * 30 + "1": 1,
            },
            [None, "", "-", "1.0", "1e3", str(2**63), "1L", "\t1", "1 2"],
        ),
        (
            parse_date,
            {"2024-02-29": dt.date(2024, 2, 29), "9999-12-31": dt.date.max},
            [
                "2023-02-29",
                "2024-15-07",
                "2024-1-5",
                "2024",
                "0000-01-01",
                "2024-01-05 ",
                "total",
            ],
        ),
    ],
)
def test_parses_valid_text_and_returns_null_for_invalid_text(spark, parse, good, bad):
    assert apply_parser(spark, parse, [*good, *bad]) == good | dict.fromkeys(bad)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("019eE+-. ", max_size=6), min_size=100, max_size=100, unique=True)
)
def test_parse_decimal_matches_reference_grammar(spark, texts):
    def parse_with_regex(text):
        match = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if match and math.isfinite(float(text)) else None

    assert apply_parser(spark, parse_decimal, texts) == {
        text: parse_with_regex(text) for text in texts
    }


def test_deduplication_keeps_entire_latest_record(spark):
    raw_rows = [
        make_raw_row("A", day(0), 1, fetch_id=9, fetched_at=DEFAULT_FETCHED_AT),
        make_raw_row(
            "A", day(0), "N/A", fetch_id=1, fetched_at=DEFAULT_FETCHED_AT + HOUR
        ),
        make_raw_row("A", day(1), 2, fetch_id=2),
        make_raw_row("A", day(1), 3, fetch_id=3),
        make_raw_row("a", day(1), 4),
        make_raw_row("A", "2024-02-30", 5),
    ]
    cleaned_df = bars.clean_bars(make_df(spark, raw_rows * 2, schemas.RAW_BARS))
    assert values(cleaned_df, "symbol", "close") == [
        ("A", None),
        ("A", 3.0),
        ("a", 4.0),
    ]


def test_coerce_numeric_converts_nan_to_null(spark):
    bars_df = make_df(spark, [{"close": math.nan, "open": 1e-7}], schemas.BARS)
    coerced_df = bars.coerce_numeric(bars_df, ["close", "open"])
    assert values(coerced_df, "close", "open") == [(None, 1e-7)]


def test_feeds_are_tagged_and_unioned_by_name(spark):
    feed_df = make_df(
        spark, [{"date": day(0), "close": 1.0, "volume": 5}], schemas.BARS
    ).drop("symbol")
    full_df = bars.tag_symbol(feed_df, "A")
    narrow_df = bars.tag_symbol(feed_df.select("close", "date"), "B")
    union_df = bars.union_bars(full_df, narrow_df, full_df)
    assert values(union_df, "symbol", "close", "volume") == [("A", 1, 5)] * 2 + [
        ("B", 1, None)
    ]


def test_detects_changes_only_for_new_or_more_recently_fetched_bars(spark):
    def make_lineage_df(*rows):
        return bars.deduplicate_with_lineage(make_df(spark, rows, schemas.RAW_BARS))

    stored_df = make_lineage_df(
        *(make_raw_row("A", day(offset), None) for offset in range(4))
    )
    incoming_df = make_lineage_df(
        make_raw_row("A", day(0), 1, 2, DEFAULT_FETCHED_AT - HOUR),
        make_raw_row("A", day(1), 1, 3, DEFAULT_FETCHED_AT),
        make_raw_row("A", day(2), None, 4, DEFAULT_FETCHED_AT + HOUR),
        make_raw_row("A", day(3), 1, 4, DEFAULT_FETCHED_AT + HOUR),
        make_raw_row("A", day(4), 1, 2, DEFAULT_FETCHED_AT - HOUR),
    )
    assert values(
        bars.detect_bar_changes(stored_df, incoming_df, ["fetched_at"]),
        "date",
        "action",
    ) == [
        (day(2), "confirmed"),
        (day(3), "updated"),
        (day(4), "inserted"),
    ]


def test_versions_merge_across_hours_and_can_revert_to_earlier_values(spark):
    deliveries = [(0, 1), (10, 1), (70, 1), (80, None), (80, None), (200, 1), (900, 1)]
    raw_rows = [
        make_raw_row(
            "A",
            day(0),
            close,
            fetch_id,
            DEFAULT_FETCHED_AT + dt.timedelta(minutes=minutes),
        )
        for fetch_id, (minutes, close) in enumerate(deliveries)
    ]
    versions_df = bars.build_bar_versions(
        make_df(spark, raw_rows * 3, schemas.RAW_BARS)
    )
    assert values(
        versions_df, "version", "close", "deliveries", "valid_to", order=["version"]
    ) == [
        (1, 1.0, 3, DEFAULT_FETCHED_AT + dt.timedelta(minutes=80)),
        (2, None, 2, DEFAULT_FETCHED_AT + dt.timedelta(minutes=200)),
        (3, 1.0, 2, None),
    ]
