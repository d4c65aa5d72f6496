"""Clustering of symbols by volatility and signal frequency, so similar ones can share settings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    median,
    stddev_pop,
    try_divide,
    when,
)

from barlab.functions.numbers import is_above
from barlab.settings import BUY, SELL
from barlab.sources.scratch import checkpoint

FEATURES = ("log_range", "buy_share", "sell_share")
MIN_ATR_BARS = 80


def build_symbol_profiles(analysis: DataFrame) -> DataFrame:
    """Compute the log median relative ATR and signal frequencies per symbol with enough history."""
    close = col("close")
    atr = col("atr")
    signal = col("signal")
    relative_atr = when(
        is_above(close, 0.0) & is_above(atr, 0.0), try_divide(atr, close)
    )
    profiles = analysis.groupBy("symbol").agg(
        count(relative_atr).alias("ranged_bars"),
        log(median(relative_atr)).alias("log_range"),
        avg((signal == BUY).cast("int")).alias("buy_share"),
        avg((signal == SELL).cast("int")).alias("sell_share"),
    )
    return profiles.filter(col("ranged_bars") >= MIN_ATR_BARS).drop("ranged_bars")


def cluster_symbols(
    analysis: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each profile a k-means ``cluster`` after scaling the features to unit variance."""
    profiles = checkpoint(build_symbol_profiles(analysis).hint("rebalance", "symbol"))
    stddevs = profiles.agg(
        *(when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    )
    return (
        k_means.fit(features_df.sortWithinPartitions("symbol"))
        .transform(features_df)
        .drop("features")
    )
