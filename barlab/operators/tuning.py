"""Backtest grid searches over strategy parameters.

A trade's target and stop hit times are independent of each other. A grid of 91 targets by 46 stops
therefore needs only 137 searches per trade, and each of its 4,186 outcomes is a comparison of two
search results. This dense arithmetic runs in NumPy on the packed histories and returns totals to
Spark, so the cross product of trades and settings is never materialized as rows.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode,
    get,
    getbit,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from barlab.functions.numbers import TOLERANCE, zero_if_null
from barlab.operators import histories
from barlab.operators.analysis import is_buy, is_sell, with_indicators
from barlab.operators.backtest import outcome_counts, win_rate
from barlab.operators.trades import simulate_packed_trades, unpack_trades
from barlab.settings import BUY, STOP_MULT, TARGET_MULT, StrategyConfig
from barlab.sources.scratch import stage

RANKING_DECIMALS = 8

_COUNT_COLUMNS = ("win_trades", "loss_trades", "open_trades")
_TOTALS_COLUMNS = (*_COUNT_COLUMNS, "total_return")
_TOTALS_SCHEMA = (
    "win_trades long, loss_trades long, open_trades long, total_return double"
)


@dataclass(frozen=True)
class MultiplierGrid:
    """Grid of ascending target and stop multipliers, stored as integer tenths for exactness."""

    target_tenths: Sequence[int]
    stop_tenths: Sequence[int]

    @property
    def settings(self) -> list[tuple[int, int]]:
        """All (target, stop) combinations, ordered by target and then by stop."""
        return list(itertools.product(self.target_tenths, self.stop_tenths))


FINE_GRID = MultiplierGrid(range(10, 101), range(5, 51))
COARSE_GRID = MultiplierGrid(range(10, 101, 10), range(5, 51, 5))


def sweep_multipliers(
    analysis: DataFrame, grid: MultiplierGrid = FINE_GRID
) -> DataFrame:
    """Return market-wide backtest results for each grid setting, counting every trade."""
    setting_columns = ["target_tenths", "stop_tenths"]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(grid.settings), len(_TOTALS_COLUMNS)))
        for batch in batches:
            totals += sum(_backtest_histories(batch["bars"], grid))
        labels = dict(zip(setting_columns, np.array(grid.settings, dtype=np.int32).T))
        yield pa.record_batch(labels | _totals_to_columns(totals))

    schema = f"target_tenths int, stop_tenths int, {_TOTALS_SCHEMA}"
    partition_totals = (
        _pack_histories_with_trades(analysis, ["symbol"])
        .select("bars")
        .mapInArrow(aggregate_partition, schema)
    )
    all_settings = (
        analysis.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(grid.target_tenths))).alias("target_tenths"))
        .withColumn("stop_tenths", explode(lit(list(grid.stop_tenths))))
    )
    totals = (
        partition_totals.unionByName(all_settings, allowMissingColumns=True)
        .groupBy(*setting_columns)
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in _TOTALS_COLUMNS))
    )
    return totals.select(*setting_columns, *_COUNT_COLUMNS, win_rate(), "total_return")


def best_multipliers(
    analysis: DataFrame, grid: MultiplierGrid = COARSE_GRID
) -> DataFrame:
    """Return the setting with the highest total return for each symbol that has a trade.

    Ties go to the smaller target, then the smaller stop. ``default_return`` is the total return
    at the default multipliers, which the grid must include.
    """
    best_index = col("best")
    results = _evaluate_grid(array("bars"), grid)[0]
    evaluated = _pack_histories_with_trades(analysis, ["symbol"]).withColumn(
        "results", results
    )
    return evaluated.withColumn("best", _best_index("results")).select(
        "symbol",
        *_multipliers_at_index(best_index, grid),
        *(
            get("results", best_index)[name].alias(name)
            for name in ("total_return", *_COUNT_COLUMNS)
        ),
        _default_return(grid),
    )


def run_walk_forward(
    analysis: DataFrame, grid: MultiplierGrid = COARSE_GRID
) -> DataFrame:
    """Select each symbol's best setting on one calendar year and test it on the next.

    Each year's trades use only that year's bars, which prevents look-ahead bias. Each year is
    backtested once, and its results serve as both test results and training for the next year.
    """
    yearly_histories = sort_array(collect_list(struct("year", "bars")))
    shifted_arrays = (F.slice(name, 2, size(name)) for name in ("year", "played"))
    train_test_pairs = inline(arrays_zip("year", "played", *shifted_arrays))
    best_index = col("best")
    test_result = get("results", best_index)
    return (
        _pack_histories_with_trades(
            analysis.withColumn("year", year("date")), ["symbol", "year"]
        )
        .groupBy("symbol")
        .agg(yearly_histories.alias("years"))
        .select(
            "symbol",
            "years.year",
            _evaluate_grid(col("years.bars"), grid).alias("played"),
        )
        .select(
            "symbol",
            train_test_pairs.alias("train_year", "trained", "test_year", "results"),
        )
        .filter(col("test_year") == col("train_year") + 1)
        .withColumn("best", _best_index("trained"))
        .select(
            "symbol",
            "test_year",
            *_multipliers_at_index(best_index, grid),
            get("trained", best_index)["total_return"].alias("train_return"),
            sum(test_result[name] for name in _COUNT_COLUMNS).alias("test_trades"),
            test_result["total_return"].alias("test_return"),
            _default_return(grid),
        )
    )


def sweep_sma_periods(
    bars: DataFrame,
    short_periods: Sequence[int] = (10, 21, 50),
    long_periods: Sequence[int] = (80, 120, 200),
) -> DataFrame:
    """Return market-wide signal counts and trade results for each pair of SMA periods.

    Trade exits do not depend on the moving averages. Each bar's signals are therefore encoded as
    bitmasks, one bit per pair, and a trade shared by several pairs is simulated only once.
    """
    pairs = list(itertools.product(short_periods, long_periods))
    if len(pairs) > 63:
        raise ValueError("a sweep takes at most 63 pairs of periods")

    def build_bitmask(condition: Callable[[StrategyConfig], Column]) -> Column:
        bits = (
            when(condition(StrategyConfig(*pair)), 1 << bit)
            for bit, pair in enumerate(pairs)
        )
        return sum(bit.otherwise(0) for bit in bits).cast("long")

    indicators = with_indicators(
        bars, sma_periods=sorted({*short_periods, *long_periods})
    )
    flagged = stage(
        indicators.withColumns(
            {"buys": build_bitmask(is_buy), "sells": build_bitmask(is_sell)}
        ).select("symbol", "date", "high", "low", "close", "atr", "buys", "sells"),
        "period-signals",
    )
    combined_signals = flagged.withColumn("signal", when(col("buys") > 0, BUY))
    packed = histories.pack_analysis(combined_signals, extra=["buys"])
    trade_totals = (
        unpack_trades(histories.with_blocks(packed), simulate_packed_trades())
        .groupBy(col("entry_bar.buys").alias("buys"))
        .agg(
            *outcome_counts(),
            F.sum("trade_return").alias("total_return"),
            F.count("trade_return").alias("returns"),
        )
    )
    signal_counts = flagged.groupBy("buys", "sells").agg(F.count("*").alias("bars"))
    zero_mask_row = bars.sparkSession.range(1, numPartitions=1).toDF("buys")
    totals_by_mask = trade_totals.unionByName(signal_counts, True).unionByName(
        zero_mask_row, True
    )

    def sum_if_bit_set(name: str, mask_column: str = "buys") -> Column:
        return zero_if_null(
            F.sum(when(getbit(mask_column, col("bit")) == 1, col(name)))
        )

    exploded_pairs = posexplode(lit([list(pair) for pair in pairs])).alias(
        "bit", "pair"
    )
    return (
        totals_by_mask.select("*", exploded_pairs)
        .groupBy(
            col("pair")[0].alias("short_period"), col("pair")[1].alias("long_period")
        )
        .agg(
            sum_if_bit_set("bars").alias("buy_bars"),
            sum_if_bit_set("bars", "sells").alias("sell_bars"),
            *(sum_if_bit_set(name).alias(name) for name in _COUNT_COLUMNS),
            try_divide(sum_if_bit_set("total_return"), sum_if_bit_set("returns")).alias(
                "avg_return"
            ),
        )
    )


def _pack_histories_with_trades(analysis: DataFrame, keys: Sequence[str]) -> DataFrame:
    first_buy_position = array_position(col("bars.buy"), True)
    packed = histories.pack_analysis(analysis, keys=keys)
    return packed.filter(first_buy_position.between(1, size("bars") - 1))


def _evaluate_grid(packed_histories: Column, grid: MultiplierGrid) -> Column:
    """Compute backtest totals per grid setting for each packed history in an array column."""

    @arrow_udf(f"array<array<struct<{_TOTALS_SCHEMA}>>>")
    def backtest_batch(rows: pa.Array) -> pa.Array:
        packed = rows.flatten()
        totals = np.concatenate(list(_backtest_histories(packed, grid)))
        offsets = np.arange(len(packed) + 1) * len(grid.settings)
        results = pa.record_batch(_totals_to_columns(totals)).to_struct_array()
        row_offsets = np.append(0, np.cumsum(rows.value_lengths().to_numpy()))
        return pa.ListArray.from_arrays(
            row_offsets, pa.ListArray.from_arrays(offsets, results)
        )

    return backtest_batch(packed_histories)


def _best_index(results_column: str) -> Column:
    rounded_returns = transform(
        results_column, lambda row: F.round(row["total_return"], RANKING_DECIMALS)
    )
    return (array_position(rounded_returns, array_max(rounded_returns)) - 1).cast("int")


def _multipliers_at_index(index: Column, grid: MultiplierGrid) -> list[Column]:
    num_stops = len(grid.stop_tenths)
    target = get(lit(list(grid.target_tenths)), (index / num_stops).cast("int"))
    stop = get(lit(list(grid.stop_tenths)), index % num_stops)
    return [(target / 10).alias("target_mult"), (stop / 10).alias("stop_mult")]


def _default_return(grid: MultiplierGrid) -> Column:
    index = grid.settings.index((TARGET_MULT * 10, STOP_MULT * 10))
    return get("results", index)["total_return"].alias("default_return")


def _totals_to_columns(totals: np.ndarray) -> dict[str, np.ndarray]:
    *counts, returns = totals.T
    return dict(
        zip(_TOTALS_COLUMNS, [*(count.astype(np.int64) for count in counts), returns])
    )


def _backtest_histories(
    packed: pa.ListArray, grid: MultiplierGrid
) -> Iterator[np.ndarray]:
    """Yield a matrix of backtest totals for each packed history, with one row per setting."""
    bars = packed.flatten()
    split_indices = np.cumsum(packed.value_lengths().to_numpy())[:-1]
    fields = [
        np.split(bars.field(name).to_numpy(zero_copy_only=False), split_indices)
        for name in ("buy", "high", "low", "close", "atr")
    ]
    target_mults = np.array(grid.target_tenths) / 10
    stop_mults = np.array(grid.stop_tenths) / 10
    for buy, high, low, close, atr in zip(*fields):
        entry_indices = np.flatnonzero(buy[:-1])[:, None]
        num_bars = len(buy)
        entry_price = close[entry_indices]
        target = entry_price + atr[entry_indices] * target_mults
        stop = entry_price - atr[entry_indices] * stop_mults
        target_bar = _find_first_touch_indices(high, entry_indices + 1, target)[
            :, :, None
        ]
        stop_bar = _find_first_touch_indices(-low, entry_indices + 1, -stop)[:, None, :]
        is_win = target_bar <= np.minimum(stop_bar, num_bars - 1)
        is_loss = stop_bar < target_bar
        is_open = ~(is_win | is_loss)
        returns = (
            np.einsum("ets,et->ts", is_win, _compute_trade_returns(entry_price, target))
            + np.einsum(
                "ets,es->ts", is_loss, _compute_trade_returns(entry_price, stop)
            )
            + np.einsum(
                "ets,e->ts",
                is_open,
                _compute_trade_returns(entry_price, close[-1])[:, 0],
            )
        )
        totals = [is_win.sum(axis=0), is_loss.sum(axis=0), is_open.sum(axis=0), returns]
        yield np.stack(totals, axis=-1).reshape(-1, len(totals))


def _compute_trade_returns(
    entry_price: np.ndarray, exit_price: np.ndarray
) -> np.ndarray:
    """Compute trade returns, replacing non-finite values with 0 so they can be summed."""
    with np.errstate(divide="ignore", invalid="ignore"):
        returns = (exit_price - entry_price) / entry_price
    return np.where(np.isfinite(returns), returns, 0.0)


def _find_first_touch_indices(
    values: np.ndarray, start_indices: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start that reaches its level, or ``len(values)``.

    ``sparse_table[k][i]`` is the maximum of the ``2**k`` values starting at ``i``. The searches use
    vectorized binary lifting, skipping successively smaller ranges that stay below their level.
    """
    num_values = len(values)
    sparse_table = [np.append(values, np.inf)]
    while (width := 2 ** (len(sparse_table) - 1)) < num_values:
        prev_maxima = sparse_table[-1]
        sparse_table.append(
            np.fmax(prev_maxima, np.append(prev_maxima[width:], np.full(width, np.inf)))
        )
    indices = np.broadcast_to(start_indices, levels.shape)
    for power in reversed(range(len(sparse_table))):
        reached = sparse_table[power][indices] - levels >= -TOLERANCE
        indices = np.where(reached, indices, np.minimum(indices + 2**power, num_values))
    return indices.astype(np.int32)
