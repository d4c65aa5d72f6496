"""Tests for correlations spanning multiple tiles and cases where sums of squares lose precision."""

from itertools import combinations, product

import numpy as np
import pandas as pd
from pytest import approx

from barlab import schemas
from barlab.operators.correlation import find_correlated_peers, find_correlation_groups
from barlab.scaling.skew import self_compare_in_tiles
from barlab.sources.tables import scan_input
from tests.builders import make_bars_df, make_closes_from_returns, make_df, values


def make_single_industry_dfs(spark, returns):
    bars_df = make_bars_df(
        spark,
        {
            symbol: make_closes_from_returns(series)
            for symbol, series in returns.items()
        },
    )
    ticker_rows = [{"symbol": symbol, "industry": "Wind"} for symbol in returns]
    return bars_df, make_df(spark, ticker_rows, schemas.TICKERS)


def test_each_pair_in_group_is_compared_in_exactly_one_tile(spark):
    def list_pairs(left, right):
        pairs = (
            combinations(left["id"], 2)
            if left is right
            else product(left["id"], right["id"])
        )
        return pd.DataFrame(map(sorted, pairs), columns=["low", "high"])

    items_df = spark.range(14).selectExpr("id", "id < 12 AS large")
    pairs_df = self_compare_in_tiles(
        items_df, ["large"], 2, list_pairs, "low long, high long", item="id"
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        *combinations(range(12), 2),
        (12, 13),
    ]


def test_groups_are_connected_transitively_across_tiles(spark):
    shocks = np.random.default_rng(4).normal(0, 0.003, (40, 300))
    chained_returns = {
        f"S{(7 * n) % 30:02}": shocks[n : n + 6].sum(axis=0) for n in range(30)
    }
    groups_df = find_correlation_groups(
        *make_single_industry_dfs(spark, chained_returns | {"A": shocks[-1]}),
        tile_symbols=8,
    )
    assert values(groups_df, "group_symbol", "group_size", order=["symbol"]) == [
        ("A", 1),
        *[("S00", 30)] * 30,
    ]
    assert max(values(groups_df, "links", order=["symbol"])) <= 4


def test_correlation_uses_only_overlapping_dates(spark):
    noise = np.random.default_rng(6).normal(0, 0.01, 70)
    returns = {
        "SHORT": noise,
        "FAINT": [*(0.5 + noise * 1e-6), *[0.0] * 200],
        "STEADY": [*[1.0] * 70, *[0.0] * 200],
    }
    peers_df = find_correlated_peers(*make_single_industry_dfs(spark, returns)).where(
        "symbol = 'SHORT'"
    )
    assert values(peers_df, "peer", "n", "correlation", order=["position"]) == [
        ("FAINT", 70, approx(1, abs=1e-9))
    ]
