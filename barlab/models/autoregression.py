"""Fit an AR(2) model per symbol, predicting each daily return from the previous two.

With two lags the normal equations have a closed form, so the fit is a window aggregate and the
residuals a second aggregate on the same partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    first,
    last,
    sqrt,
    struct,
    try_divide,
    when,
)

from barlab.functions.series import previous, full_history_window
from barlab.operators.indicators import daily_return

MIN_OBSERVATIONS = 80

# The lags are treated as collinear if one minus their squared correlation is at most this value.
COLLINEARITY_TOLERANCE = 1e-13


def return_autoregression(
    bars: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Return each symbol's least-squares coefficients, ``rmse`` and ``next_return`` forecast.

    All are null if the coefficients are not unique.
    """
    history_window = full_history_window()
    y = col("daily_return")
    x1 = col("x1")
    x2 = col("x2")
    lagged = daily_return(bars).withColumns({"x1": previous(y), "x2": previous(y, 2)})
    is_complete = y.isNotNull() & x1.isNotNull() & x2.isNotNull()
    # Null out incomplete observations instead of dropping them, since the forecast uses the last row.
    masked = lagged.withColumns(
        {
            "newest": struct(y.alias("x1"), x1.alias("x2")),
            **{
                name: when(is_complete, col(name))
                for name in ("daily_return", "x1", "x2")
            },
        }
    )
    covariance_pairs = {
        "s11": (x1, x1),
        "s22": (x2, x2),
        "s12": (x1, x2),
        "s1y": (x1, y),
        "s2y": (x2, y),
    }
    moments = {
        **{name: covar_pop(*pair) for name, pair in covariance_pairs.items()},
        "mean_y": avg(y),
        "mean_x1": avg(x1),
        "mean_x2": avg(x2),
        "upcoming": last("newest"),
    }
    s11, s22, s12, s1y, s2y, mean_y, mean_x1, mean_x2, forecast_lags = map(col, moments)
    determinant = s11 * s22 - s12 * s12
    divisor = when(determinant > COLLINEARITY_TOLERANCE * s11 * s22, determinant)
    lag_1 = col("lag_1")
    lag_2 = col("lag_2")
    intercept = col("intercept")
    fitted = (
        masked.withColumns(
            {name: moment.over(history_window) for name, moment in moments.items()}
        )
        .withColumn("lag_1", try_divide(s22 * s1y - s12 * s2y, divisor))
        .withColumn("lag_2", try_divide(s11 * s2y - s12 * s1y, divisor))
        .withColumn("intercept", mean_y - lag_1 * mean_x1 - lag_2 * mean_x2)
    )
    residual = y - intercept - lag_1 * x1 - lag_2 * x2
    forecast = intercept + lag_1 * forecast_lags["x1"] + lag_2 * forecast_lags["x2"]
    models = fitted.groupBy("symbol").agg(
        count(y).alias("n"),
        *(first(name).alias(name) for name in ("intercept", "lag_1", "lag_2")),
        sqrt(avg(residual * residual)).alias("rmse"),
        first(forecast).alias("next_return"),
    )
    return models.filter(col("n") >= min_observations)
