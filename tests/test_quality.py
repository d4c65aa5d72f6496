"""Tests for gaps, coverage and repairs against hand-computed results and held-out notices."""

from pyspark.sql.functions import col, when

from barlab import schemas
from barlab.operators import quality, repairs
from barlab.plans.quality.queries import suspected_splits
from barlab.sources.tables import scan_input
from tests.builders import make_bar_rows, make_bars_df, day, make_df, values


def make_calendar_df(spark, day_offsets):
    return make_df(
        spark, [{"session_date": day(n)} for n in day_offsets], schemas.TRADING_DAYS
    )


def test_non_trading_days_and_their_bars_do_not_split_gaps(spark):
    bar_offsets = [-30, 1, 5, 8, 99]
    bars_df = make_df(
        spark, [{"symbol": "A", "date": day(n)} for n in bar_offsets], schemas.BARS
    )
    gaps_df = quality.missing_sessions(
        bars_df, make_calendar_df(spark, [0, 1, 2, 3, 4, 7, 8, 9])
    )
    assert values(gaps_df, "gap_start", "gap_end", "sessions", order=["gap_start"]) == [
        (day(0), day(0), 1),
        (day(2), day(7), 4),
        (day(9), day(9), 1),
    ]


def test_refetch_is_compact_only_if_it_covers_all_missing_and_invalid_bars(spark):
    def make_history(symbol, null_index=None, length=150):
        return make_bar_rows(
            symbol, [None if n == null_index else 5.0 for n in range(length)]
        )

    rows = [
        *make_history("FINE"),
        *make_history("NEAR", null_index=50),
        *make_history("FAR", null_index=49),
        *make_history("LATE", length=148),
        *make_history("UNLISTED", null_index=140),
    ]
    ticker_rows = [
        {"symbol": symbol} for symbol in ("FINE", "NEAR", "FAR", "LATE", "NEW")
    ]
    refetch_plan_df = repairs.build_refetch_plan(
        make_df(spark, rows, schemas.BARS),
        make_df(spark, ticker_rows, schemas.TICKERS),
        make_calendar_df(spark, range(200)),
    )
    assert sorted(refetch_plan_df.collect()) == [
        ("FAR", "full", day(49), 0, 0, 1),
        ("LATE", "compact", day(148), 2, 0, 0),
        ("NEAR", "compact", day(50), 0, 0, 1),
        ("NEW", "full", None, 0, 0, 0),
    ]


def test_split_detection_requires_persistent_overnight_gap_at_common_ratio(spark):
    closes = {
        "SPLIT": [100.0, 51.0, 50.0],
        "REVERSE": [1.0, 9.8, 10.0],
        "MISPRINT": [10.0, 100.0, 10.0, 10.0],
        "CRASH": [100.0, 40.0, 40.0],
        "TOO SOON": [100.0, 50.0],
        "NEWS": [100.0, 50.0, 50.0],
    }
    open_price = when(col("symbol") == "NEWS", 100.0).otherwise(col("open"))
    splits_df = repairs.find_suspected_splits(
        make_bars_df(spark, closes).withColumn("open", open_price)
    )
    assert values(
        splits_df, "symbol", "ex_date", "new_shares", "old_shares", order=["symbol"]
    ) == [
        ("REVERSE", day(1), 1, 10),
        ("SPLIT", day(1), 2, 1),
    ]
