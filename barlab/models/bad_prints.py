"""Anomaly scores for bars that look like data errors, even if they pass the validation rules.

A bad print deviates from the values before and after it, whereas a real move persists. Price
features are normalised by the symbol's median range, and each feature's tail is estimated from the
valid bars of all symbols. A bar's ``score`` is the negative log10 tail probability of its most
anomalous feature: 3 means that one normal bar in a thousand is as extreme.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    percentile_approx,
    struct,
    when,
)

from barlab.functions.numbers import zero_if_null
from barlab.functions.series import lead_value, previous
from barlab.operators.quality import violates_value_rule
from barlab.schemas import BAR_KEY, PRICES
from barlab.sources.scratch import stage

SUSPECT_SCORE_THRESHOLD = 5.0
FEATURES = ("close_spike", "open_gap", "high_wick", "low_wick", "volume_spike")

# Lower bounds on the denominators, so that a constant symbol or feature cannot get infinite scores.
_MIN_RANGE = 1e-3
_MIN_DECADE_WIDTH = 0.05


def oddities(adjusted_bars: DataFrame) -> DataFrame:
    """Compute ``breaks_rules`` and the anomaly features (null if undefined) per split-adjusted bar."""
    log_open, log_high, log_low, log_close = (log(name) for name in PRICES)
    log_volume = log1p("volume")
    median_range = median(F.abs(log_high - log_low)).over(Window.partitionBy("symbol"))

    def spike_size(value: Column) -> Column:
        neighbours = previous(value), lead_value(value)
        excess = greatest(value - greatest(*neighbours), least(*neighbours) - value)
        return when(excess < 0, 0.0).otherwise(excess)

    def scale_by_range(distance: Column) -> Column:
        return F.abs(distance) / greatest("usual_range", lit(_MIN_RANGE))

    # An open is anomalous only if it is far from both adjacent closes, so a persistent gap is not.
    # The close two bars back is a fallback for when the previous close is itself the outlier.
    gap = least(
        *(
            F.abs(log_open - ref)
            for ref in (previous(log_close, 2), previous(log_close), log_close)
        )
    )
    magnitudes = (
        scale_by_range(spike_size(log_close)),
        scale_by_range(gap),
        scale_by_range(log_high - greatest(log_open, log_close)),
        scale_by_range(log_low - least(log_open, log_close)),
        spike_size(log_volume),
    )
    return adjusted_bars.withColumn("usual_range", median_range).select(
        *BAR_KEY,
        violates_value_rule().alias("breaks_rules"),
        *(
            log1p(magnitude).alias(name)
            for name, magnitude in zip(FEATURES, magnitudes)
        ),
    )


def fit_tail_quantiles(features_df: DataFrame) -> dict[str, tuple[float, float]]:
    """Estimate the 90th and 99th percentiles of each feature over the valid bars.

    Data errors are much rarer than 1%, so they do not distort these estimates.
    """
    quantile_aggs = (percentile_approx(name, [0.9, 0.99]) for name in FEATURES)
    quantile_row = features_df.filter(~col("breaks_rules")).agg(*quantile_aggs).first()
    return {
        name: tuple(quantiles or (0.0, 0.0))
        for name, quantiles in zip(FEATURES, quantile_row)
    }


def score_bad_prints(
    adjusted_bars: DataFrame, threshold: float = SUSPECT_SCORE_THRESHOLD
) -> DataFrame:
    """Compute each bar's ``score`` and ``oddest_feature``; flag valid outliers as ``suspect``."""
    features_df = stage(oddities(adjusted_bars), "oddities")
    feature_scores = []
    for name, (p90, p99) in fit_tail_quantiles(features_df).items():
        decade_width = max(p99 - p90, _MIN_DECADE_WIDTH)
        score = zero_if_null(1 + (col(name) - p90) / decade_width)
        feature_scores.append(struct(score.alias("rarity"), lit(name).alias("feature")))
    score = col("oddest.rarity")
    return features_df.withColumn("oddest", greatest(*feature_scores)).select(
        *BAR_KEY,
        greatest(score, lit(0.0)).alias("score"),
        when(score > 0, col("oddest.feature")).alias("oddest_feature"),
        "breaks_rules",
        ((score >= threshold) & ~col("breaks_rules")).alias("suspect"),
    )
