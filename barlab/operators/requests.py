"""Batch processing of user requests, each for one symbol and date range.

Requests are skewed toward a few popular symbols, so they are sharded first. Later steps group by
symbol, shard and request, which reuses that partitioning and avoids further shuffles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from barlab import schemas
from barlab.functions.numbers import zero_if_null
from barlab.functions.periods import DAILY, MONTHLY, WEEKLY, in_date_range
from barlab.operators import histories
from barlab.operators.backtest import (
    BOOKING_COLUMNS,
    METRICS,
    compute_metrics_by_bar,
    simulate_ledger,
)
from barlab.operators.indicators import pct_return
from barlab.operators.resample import RESAMPLED_VALUES, resample
from barlab.operators.selection import PRICE_LINES, unpivot_price_lines
from barlab.operators.signal_studies import add_run_prices, signal_runs
from barlab.operators.summary import convert_counts_to_shares
from barlab.operators.trades import simulate_packed_trades, unpack_trades
from barlab.scaling.skew import (
    BROADCAST_SPANS,
    broadcast_if_small,
    repartition_without_coalescing,
    find_skewed_groups,
    hash_salt,
)
from barlab.settings import (
    SIGNALS,
    STOP_MULT,
    STOP_MULT_RANGE,
    TARGET_MULT,
    TARGET_MULT_RANGE,
)
from barlab.sources.scratch import checkpoint

# Target requests per shard. Scans read every bar in their date range; lookups do not.
SCANS_PER_SHARD = 32
LOOKUPS_PER_SHARD = 50_000

_SHARD_KEY = ["symbol", "shard"]
_REQUEST_KEY = [*_SHARD_KEY, "request_id"]
_MULTIPLIER_COLUMNS = ["target_mult", "stop_mult"]


def daily_history(
    analysis: DataFrame, requests: DataFrame, shard_size: int = SCANS_PER_SHARD
) -> DataFrame:
    """Return the analyzed bars for each daily request, numbered from newest to oldest."""
    daily_requests = requests.filter(coalesce("timeframe", lit(DAILY)) == DAILY)
    request_bars = _join_requests_to_returns(analysis, daily_requests, shard_size)
    return request_bars.select(
        "request_id", _position_by_date_desc(), *schemas.ANALYSIS.names, "pct_return"
    )


def resample_requested_history(
    analysis: DataFrame, requests: DataFrame, shard_size: int = SCANS_PER_SHARD
) -> DataFrame:
    """Resample the history for each weekly or monthly request, using only bars in its date range."""
    period_requests = requests.filter(col("timeframe").isin(WEEKLY, MONTHLY))
    resampled = resample(
        _join_requests_to_returns(analysis, period_requests, shard_size), _REQUEST_KEY
    )
    return resampled.select(
        "request_id",
        _position_by_date_desc(),
        "symbol",
        "timeframe",
        "date",
        *RESAMPLED_VALUES,
    )


def get_requested_price_lines(analysis: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the chart lines for each history request in long format, at the requested timeframe."""
    keys = ["request_id", "symbol", "timeframe", "date"]
    daily = daily_history(analysis, requests).withColumn("timeframe", lit(DAILY))
    resampled = resample_requested_history(analysis, requests).select(
        *keys, *PRICE_LINES
    )
    return unpivot_price_lines(resampled.union(daily.select(resampled.columns)), keys)


def has_allowed_multipliers() -> Column:
    """Return whether each of a request's multipliers is null or within its allowed range."""
    target, stop = _multipliers_with_defaults().values()
    return target.between(*TARGET_MULT_RANGE) & stop.between(*STOP_MULT_RANGE)


def validate_multipliers(requests: DataFrame) -> DataFrame:
    """Fill null multipliers with defaults and drop requests with an out-of-range multiplier."""
    return requests.filter(has_allowed_multipliers()).withColumns(
        _multipliers_with_defaults()
    )


def run_requested_backtests(
    analysis: DataFrame, requests: DataFrame, shard_size: int = SCANS_PER_SHARD
) -> DataFrame:
    """Compute backtest metrics, counted by bar, for each request with valid multipliers.

    Only requested symbols are packed, and requests with identical settings are simulated once.
    """
    setting = struct("symbol", "start_date", "end_date", *_MULTIPLIER_COLUMNS).alias(
        "setting"
    )
    valid_requests = checkpoint(
        validate_multipliers(requests).select("request_id", setting).distinct()
    )
    sharded_settings = _assign_shards(
        valid_requests.select("setting", "setting.*").distinct(), "setting", shard_size
    )
    requested_bars = analysis.join(
        valid_requests.select("setting.symbol").distinct(), "symbol", "left_semi"
    )
    packed = histories.with_blocks(histories.pack_analysis(requested_bars))
    replicated = repartition_without_coalescing(
        packed.join(sharded_settings.select(_SHARD_KEY).distinct(), "symbol"),
        *_SHARD_KEY,
    )
    start = col("start_date")
    end = col("end_date")
    start_offset = histories.count_bars_through(date_sub(start, 1))
    last_position = when(end.isNull(), array_size("bars")).otherwise(
        histories.count_bars_through(end)
    )
    backtest_inputs = (
        repartition_without_coalescing(sharded_settings, *_SHARD_KEY)
        .join(replicated, _SHARD_KEY, "left")
        .withColumns({"first": start_offset + 1, "last": zero_if_null(last_position)})
        .withColumn("bar_count", greatest(col("last") - col("first") + 1, lit(0)))
    )
    keys = [*_SHARD_KEY, "setting", "bar_count"]
    trades = simulate_packed_trades(
        col("target_mult"), col("stop_mult"), col("first"), col("last")
    )
    metrics = compute_metrics_by_bar(
        unpack_trades(backtest_inputs, trades, keys, keep_idle=True), keys
    )
    bar_count = col("bar_count").cast("long").alias("bars")
    multipliers = [f"setting.{name}" for name in _MULTIPLIER_COLUMNS]
    # Checkpoint the metrics so Spark can split a skewed partition when many requests share a setting.
    results = valid_requests.join(checkpoint(metrics), "setting")
    return results.select("request_id", "symbol", *multipliers, bar_count, *METRICS)


def build_requested_ledgers(
    analysis: DataFrame, requests: DataFrame, shard_size: int = SCANS_PER_SHARD
) -> DataFrame:
    """Build a per-bar ledger for each valid request, with signal runs and trades from its range only."""
    request_bars = _join_requests_to_bars(
        analysis, validate_multipliers(requests), shard_size
    )
    ledger = simulate_ledger(
        request_bars,
        *map(col, _MULTIPLIER_COLUMNS),
        [*_REQUEST_KEY, *_MULTIPLIER_COLUMNS],
    )
    return add_run_prices(signal_runs(ledger, _REQUEST_KEY), _REQUEST_KEY).select(
        *["request_id", "symbol", "date", "signal", "close"],
        *["signal_change", "run_id", "buy_price", "sell_price", *BOOKING_COLUMNS],
    )


def compute_requested_signal_shares(
    analysis: DataFrame, requests: DataFrame, shard_size: int = LOOKUPS_PER_SHARD
) -> DataFrame:
    """Compute the count and percentage of in-range bars per request and signal."""
    return convert_counts_to_shares(
        count_requested_signals(analysis, requests, shard_size)
    )


def count_requested_signals(
    analysis: DataFrame, requests: DataFrame, shard_size: int = LOOKUPS_PER_SHARD
) -> DataFrame:
    """Count the bars in each request's date range, with one column per signal.

    To avoid a range join, each request's start and end are unioned with the bars and sorted by date.
    The result is the running count at the end minus the running count at the start.
    """
    sharded_requests, bars = _shard_with_bars(
        requests, analysis.select("symbol", "date", "signal"), shard_size
    )

    def build_boundary(date: Column, side: int) -> Column:
        return struct(date.alias("date"), lit(side).alias("side"))

    # On the same date, a start (-1) sorts before the bar (0) and an end (1) sorts after it.
    boundaries = array(*map(build_boundary, _date_bounds_with_defaults(), (-1, 1)))
    events = bars.withColumn("side", lit(0)).unionByName(
        sharded_requests.select(*_REQUEST_KEY, inline(boundaries)),
        allowMissingColumns=True,
    )
    event_window = Window.partitionBy(*_SHARD_KEY).orderBy("date", "side")
    running_counts = {
        signal: count_if(col("signal") == signal).over(event_window)
        for signal in SIGNALS
    }
    counts = (
        events.withColumns(running_counts)
        .filter(col("side") != 0)
        .groupBy(*_REQUEST_KEY)
        .agg(*(F.sum(col("side") * col(signal)).alias(signal) for signal in SIGNALS))
    )
    # Clamp to zero because a reversed date range gives negative counts.
    clamped_counts = (greatest(signal, lit(0)).alias(signal) for signal in SIGNALS)
    return counts.select("request_id", "symbol", *clamped_counts)


def _multipliers_with_defaults() -> dict[str, Column]:
    defaults = zip(_MULTIPLIER_COLUMNS, (TARGET_MULT, STOP_MULT))
    return {name: coalesce(name, lit(default)) for name, default in defaults}


def _date_bounds_with_defaults() -> list[Column]:
    defaults = {"start_date": "0001-01-01", "end_date": "9999-12-31"}
    return [
        coalesce(name, lit(default).cast("date")) for name, default in defaults.items()
    ]


def _assign_shards(requests: DataFrame, key: str, shard_size: int) -> DataFrame:
    """Add a ``shard`` column that splits each symbol's requests into groups of about ``shard_size``."""
    skewed_symbols = find_skewed_groups(requests, ["symbol"], shard_size, "shards")
    return requests.join(skewed_symbols, "symbol", "left").withColumn(
        "shard", hash_salt("shards", key)
    )


def _shard_with_date_bounds(
    requests: DataFrame, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated, sharded requests and each shard's ``from`` and ``to`` dates."""
    sharded_requests = _assign_shards(
        checkpoint(requests.drop("requested_at").distinct()), "request_id", shard_size
    )
    start, end = _date_bounds_with_defaults()
    return sharded_requests, sharded_requests.groupBy(*_SHARD_KEY).agg(
        F.min(start).alias("from"), F.max(end).alias("to")
    )


def _shard_with_bars(
    requests: DataFrame, bars: DataFrame, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated, sharded requests and, per shard, a copy of the bars in its date range."""
    sharded_requests, shard_bounds = _shard_with_date_bounds(requests, shard_size)
    replicated = bars.join(shard_bounds, "symbol").filter(
        col("date").between(col("from"), col("to"))
    )
    return sharded_requests, replicated.drop("from", "to")


def _join_requests_to_bars(
    bars: DataFrame, requests: DataFrame, shard_size: int
) -> DataFrame:
    """Join each request to the bars in its date range."""
    sharded_requests, replicated = _shard_with_bars(requests, bars, shard_size)
    return _join_on_date_range(
        sharded_requests, repartition_without_coalescing(replicated, *_SHARD_KEY)
    )


def _join_requests_to_returns(
    bars: DataFrame, requests: DataFrame, shard_size: int
) -> DataFrame:
    """Join each request to the bars in its date range, with ``pct_return`` based on the full history.

    Returns are computed within each shard, so bars are shuffled straight from the scan and
    unrequested bars are never shuffled. Bars before a shard's range keep only their key and close.
    """
    sharded_requests, shard_bounds = _shard_with_date_bounds(requests, shard_size)
    replicated = bars.join(
        broadcast_if_small(checkpoint(shard_bounds), BROADCAST_SPANS), "symbol"
    )
    other_columns = [
        name for name in bars.columns if name not in (*schemas.BAR_KEY, "close")
    ]
    masked_columns = {
        name: when(col("date") >= col("from"), col(name)) for name in other_columns
    }
    pruned = (
        replicated.filter(col("date") <= col("to"))
        .withColumns(masked_columns)
        .drop("from", "to")
    )
    return _join_on_date_range(
        sharded_requests,
        pct_return(repartition_without_coalescing(pruned, *_SHARD_KEY), _SHARD_KEY),
    )


def _join_on_date_range(
    sharded_requests: DataFrame, sharded_bars: DataFrame
) -> DataFrame:
    joined = repartition_without_coalescing(sharded_requests, *_SHARD_KEY).join(
        sharded_bars, _SHARD_KEY
    )
    return joined.filter(in_date_range(col("date"), col("start_date"), col("end_date")))


def _position_by_date_desc() -> Column:
    position = row_number().over(
        Window.partitionBy(*_REQUEST_KEY).orderBy(desc("date"))
    )
    return position.cast("long").alias("position")
