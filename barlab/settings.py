"""Trading strategy parameters and constants shared across the library."""

from dataclasses import dataclass

BUY = "Buy"
SELL = "Sell"
HOLD = "Hold"
SIGNALS = (BUY, SELL, HOLD)

# Trade outcomes: target reached, stop-loss reached, or neither as of the last bar.
WIN = 1
LOSS = -1
OPEN = 0

# Backtest target and stop-loss levels as ATR multiples: defaults and allowed ranges.
TARGET_MULT = 10.0
STOP_MULT = 5.0
TARGET_MULT_RANGE = (1.0, 10.0)
STOP_MULT_RANGE = (0.5, 5.0)

# Trading costs: commission as a fraction of each fill, bid-ask spread as a fraction of the price.
COMMISSION = 0.001
SPREAD = 0.002

# Number of days for which a Buy signal counts as recent.
RECENT_DAYS = 15

# Symbol of the index fund used as the market benchmark.
BENCHMARK = "MKTIDX"


@dataclass(frozen=True)
class StrategyConfig:
    """Parameters of the trend-following strategy. Periods are in bars, not calendar days.

    ``target_mult`` and ``stop_mult`` set the levels published with every bar; backtests use their
    own. Volume counts as above average only if it exceeds its mean by more than ``volume_margin``.
    """

    short_period: int = 21
    long_period: int = 80
    atr_period: int = 14
    rsi_period: int = 14
    volume_period: int = 10
    rsi_max: float = 70.0
    target_mult: float = 2.0
    stop_mult: float = 1.5
    volume_margin: float = 1e-9

    def __post_init__(self) -> None:
        if (
            min(self.short_period, self.atr_period, self.rsi_period, self.volume_period)
            < 1
        ):
            raise ValueError("every period must be at least one bar")
        if self.short_period >= self.long_period:
            raise ValueError("short_period must be below long_period")

    @property
    def short_sma(self) -> str:
        """Name of the column that holds the short moving average."""
        return f"sma_{self.short_period}"

    @property
    def long_sma(self) -> str:
        """Name of the column that holds the long moving average."""
        return f"sma_{self.long_period}"

    @property
    def lookback(self) -> int:
        """Number of preceding bars an analysis row depends on, including via the previous signal."""
        return max(
            self.long_period,
            self.volume_period,
            self.atr_period + 1,
            self.rsi_period + 1,
        )


DEFAULT_STRATEGY = StrategyConfig()
