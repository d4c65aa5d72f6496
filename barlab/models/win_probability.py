"""The probability that a Buy signal reaches its published target before its stop loss.

The model is a regularised logistic regression on the entry bar's indicators. Price distances are
normalised by ATR, so one model fits all price levels, and clipped to limit the effect of bad prints.
"""

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, struct, try_divide, when

from barlab.functions.numbers import clip, zero_if_null
from barlab.models.linear import LinearModel
from barlab.operators import histories
from barlab.operators.selection import filter_signal
from barlab.operators.trades import simulate_packed_trades, unpack_trades
from barlab.schemas import BAR_KEY
from barlab.settings import BUY, OPEN, DEFAULT_STRATEGY, WIN

REGULARISATION = 0.05


def entry_features() -> dict[str, Column]:
    """Return the features of an analysis row by name. They are never null and use no future data."""
    close = col("close")
    short_sma = col("sma_21")
    long_sma = col("sma_80")

    def scale_by_atr(distance: Column) -> Column:
        return clip(try_divide(distance, "atr"), -10.0, 10.0)

    features = {
        "strength": col("rsi") / 100,
        "relative_range": clip(try_divide("atr", close), 0.0, 0.25),
        "trend": scale_by_atr(short_sma - long_sma),
        "stretch": scale_by_atr(close - short_sma),
        "body": scale_by_atr(close - col("open")),
        "bar_range": scale_by_atr(col("high") - col("low")),
    }
    return {name: zero_if_null(value) for name, value in features.items()}


def build_labelled_trades(analysis: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Simulate trades at the published levels and attach their features and ``sample_role``.

    Trades closed before ``cutoff_date`` are ``train``, and closed trades entered on or after it are
    ``test``. Open trades and those that span the cutoff are ``other``.
    """
    features = struct(*(value.alias(name) for name, value in entry_features().items()))
    features_df = analysis.withColumn("features", when(col("signal") == BUY, features))
    packed = histories.with_blocks(
        histories.pack_analysis(features_df, extra=["features"])
    )
    trades = unpack_trades(
        packed,
        simulate_packed_trades(
            DEFAULT_STRATEGY.target_mult, DEFAULT_STRATEGY.stop_mult
        ),
    )
    is_closed = col("outcome") != OPEN
    sample_role = (
        when(is_closed & (col("exit_date") < cutoff_date.isoformat()), "train")
        .when(is_closed & (col("entry_date") >= cutoff_date.isoformat()), "test")
        .otherwise("other")
    )
    return trades.select(
        "symbol",
        "entry_date",
        "outcome",
        sample_role.alias("sample_role"),
        "entry_bar.features.*",
    )


def fit_win_model(trades: DataFrame) -> LinearModel:
    """Fit on the ``train`` rows of stored labelled trades.

    If either class is missing, a classifier cannot be fitted, so return an intercept-only model
    with Laplace smoothing. It predicts 0.5 if there are no training rows.
    """
    train_df = trades.filter(col("sample_role") == "train")
    is_win = col("outcome") == WIN
    wins, losses = train_df.agg(count_if(is_win), count_if(~is_win)).first()
    if not wins or not losses:
        return LinearModel(math.log((wins + 1) / (losses + 1)))
    estimator = LogisticRegression(regParam=REGULARISATION)
    return LinearModel.fit(
        estimator, train_df, list(entry_features()), is_win.cast("double")
    )


def win_probability(model: LinearModel) -> Column:
    """Return the predicted win probability as an expression over the feature columns."""
    return (1 / (1 + exp(-model.predictor()))).alias("win_probability")


def score_signals(analysis: DataFrame, model: LinearModel) -> DataFrame:
    """Predict the win probability of every Buy signal, including the most recent."""
    buy_signals = filter_signal(analysis, BUY).withColumns(entry_features())
    return buy_signals.select(*BAR_KEY, win_probability(model))
