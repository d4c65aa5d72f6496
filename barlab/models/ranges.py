"""A forecast of the next bar's true range, as a fraction of the close.

Ranges are skewed and cluster in time, so the model works in log space. This estimates the median,
which keeps absolute errors small and, unlike an arithmetic mean, is not inflated for weeks by one
bad print. The forecast starts from the trailing month's mean log range (``anchor``), and a linear
regression adjusts it using the deviations of other range measures from that mean. Because these
features are differences, they apply to low- and high-volatility symbols alike.
"""

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, exp, log, try_divide, when

from barlab.functions.numbers import is_above, clip, zero_if_null
from barlab.functions.series import lead_value, expanding_window, trailing_window
from barlab.models.linear import LinearModel
from barlab.operators import indicators
from barlab.schemas import BAR_KEY
from barlab.sources.scratch import stage

FEATURES = ("last_bar", "last_week", "whole_past", "in_price_units", "plain_mean")

# Ranges are clipped to within a factor of e**1.5 (about 4.5) of the anchor.
MAX_DEVIATION = 1.5
REGULARISATION = 1e-3


def range_features(bars: DataFrame) -> DataFrame:
    """Build features, ``baseline``, ``actual`` and ``next_date`` for bars with positive close and ATR."""
    close = col("close")
    baseline = try_divide("atr", "close")
    month_window = trailing_window(21)
    log_columns = {
        "log_range": log("true_range"),
        "last_bar": log(try_divide("true_range", close)),
    }
    derived_columns = {
        "anchor": coalesce(avg("last_bar").over(month_window), log(baseline)),
        "last_week": avg("last_bar").over(trailing_window(5)),
        "whole_past": avg("last_bar").over(expanding_window()),
        "in_price_units": avg("log_range").over(month_window) - log(close),
        "plain_mean": log(baseline),
        "actual": try_divide(lead_value("true_range"), close),
        "next_date": lead_value("date"),
    }
    enriched_bars = indicators.atr(
        indicators.true_range(bars).withColumns(log_columns)
    ).withColumns(derived_columns)
    return enriched_bars.filter(
        is_above(close, 0.0) & is_above(col("atr"), 0.0)
    ).select(
        *BAR_KEY,
        baseline.alias("baseline"),
        "actual",
        "next_date",
        "anchor",
        (col("true_range") == 0).alias("halted"),
        *(_clipped_deviation(col(name)).alias(name) for name in FEATURES),
    )


def fit_range_model(features_df: DataFrame, cutoff_date: dt.date) -> LinearModel | None:
    """Fit on the rows whose next bar precedes ``cutoff_date``; return ``None`` if there are none."""
    train_df = features_df.filter(
        (col("next_date") < cutoff_date.isoformat()) & (col("actual") > 0)
    )
    if train_df.isEmpty():
        return None
    estimator = LinearRegression(solver="normal", regParam=REGULARISATION)
    return LinearModel.fit(
        estimator, train_df, FEATURES, _clipped_deviation(log("actual"))
    )


def forecast_ranges(bars: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Train on data before ``cutoff_date`` and return a ``forecast`` for each bar on or after it.

    A symbol with a true range of zero is assumed to be halted and to remain so on the next bar.
    """
    features_df = stage(range_features(bars), "range-features")
    model = fit_range_model(features_df, cutoff_date)
    forecast = col("baseline")
    if model is not None:
        prediction = exp(col("anchor") + model.predictor())
        forecast = when(col("halted"), 0.0).otherwise(prediction)
    return features_df.filter(col("date") >= cutoff_date.isoformat()).select(
        *BAR_KEY, "baseline", "actual", forecast.alias("forecast")
    )


def _clipped_deviation(log_range: Column) -> Column:
    return zero_if_null(clip(log_range - col("anchor"), -MAX_DEVIATION, MAX_DEVIATION))
