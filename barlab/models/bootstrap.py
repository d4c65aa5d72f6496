"""Cluster bootstrap confidence intervals for each sector's mean trade return.

A symbol's trades overlap and are far from independent, so whole symbols are resampled. Large
sectors are hash-partitioned into shards. For each resample, a multinomial draw allocates a sample
size to each shard, and the shard samples that many symbols with replacement, so every symbol is
equally likely in each draw.
"""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, isnotnull, sort_array

from barlab.operators.listings import with_sector
from barlab.scaling.skew import apply_to_matching_groups, find_skewed_groups, hash_salt
from barlab.sources.scratch import checkpoint

RESAMPLES = 2000
SYMBOLS_PER_SHARD = 4000


def bootstrap_trade_return(
    trades: DataFrame,
    tickers: DataFrame,
    confidence: float = 0.95,
    resamples: int = RESAMPLES,
    symbols_per_shard: int = SYMBOLS_PER_SHARD,
) -> DataFrame:
    """Compute each sector's mean trade return and a reproducible percentile confidence interval."""

    def allocate_draws(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        sizes = shards.pop("count").to_numpy()
        rng = _make_rng(shards["sector"].iloc[0], 0)
        draw_counts = rng.multinomial(sizes.sum(), sizes / sizes.sum(), resamples)
        return shards.assign(draws=list(draw_counts.T.copy()))

    def resample_shard(shard: pd.DataFrame, allocation: pd.DataFrame) -> pd.DataFrame:
        shard, (sector, shard_id, draw_counts) = (
            shard.sort_values("symbol"),
            allocation.iloc[0],
        )
        sampled_indices = _make_rng(sector, 1 + shard_id).integers(
            len(shard), size=draw_counts.sum()
        )
        resample_ids = np.repeat(np.arange(resamples), draw_counts)
        sums = {
            name: np.bincount(
                resample_ids, shard[name].to_numpy()[sampled_indices], resamples
            )
            for name in ("total", "trades")
        }
        return pd.DataFrame({"sector": sector, "draw": range(resamples), **sums})

    symbol_totals = (
        trades.where(isnotnull("trade_return"))
        .groupBy("symbol")
        .agg(F.sum("trade_return").alias("total"), count("*").alias("trades"))
    )
    symbols = checkpoint(with_sector(symbol_totals, tickers))
    mean_return = (F.sum("total") / F.sum("trades")).alias("mean_return")
    sector_stats = symbols.groupBy("sector").agg(
        count("*").alias("symbols"), F.sum("trades").alias("trades"), mean_return
    )
    skewed_sectors = find_skewed_groups(
        symbols, ["sector"], symbols_per_shard, "shards"
    )
    sharded = symbols.join(skewed_sectors, "sector", "left").withColumn(
        "shard", hash_salt("shards", "symbol")
    )
    shard_keys = ["sector", "shard"]
    shard_sizes = sharded.groupBy(*shard_keys).count().groupBy("sector")
    allocations = checkpoint(
        shard_sizes.applyInPandas(
            allocate_draws, "sector string, shard long, draws array<long>"
        )
    )
    sums_schema = "sector string, draw long, total double, trades double"
    resample_means = (
        apply_to_matching_groups(
            sharded, allocations, shard_keys, resample_shard, sums_schema
        )
        .groupBy("sector", "draw")
        .agg(mean_return)
    )
    sorted_means = sort_array(collect_list("mean_return"))
    tail_size = int(resamples * (1 - confidence) / 2)
    intervals = resample_means.groupBy("sector").agg(
        sorted_means[tail_size].alias("ci_low"),
        sorted_means[resamples - 1 - tail_size].alias("ci_high"),
    )
    return sector_stats.join(intervals, "sector")


def _make_rng(sector: str, stream_id: int) -> np.random.Generator:
    return np.random.default_rng([zlib.crc32(sector.encode()), stream_id])
