"""Pairwise return correlations between symbols in the same industry and year.

Correlations are exact and use each pair's overlapping days. An industry is split into tiles; a task
computes a tile's correlations with a few matrix products and returns a few rows per symbol. Each
pair belongs to one tile, so the full set of pairs is never materialised as rows at any industry size.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, size, year

from barlab.functions.numbers import zero_if_null
from barlab.functions.vectors import top_k_per_row, year_matrix, year_vector_aggs
from barlab.operators.indicators import daily_return
from barlab.operators.risk import MIN_OVERLAP_DAYS
from barlab.scaling.graphs import find_connected_components
from barlab.scaling.ranking import get_top_n_per_group
from barlab.scaling.skew import TileFunction, self_compare_in_tiles
from barlab.sources.scratch import checkpoint

# At this size, a tile's correlation matrix takes 18 MB.
SYMBOLS_PER_TILE = 1500
COMPARISON_DECIMALS = 9
CORRELATION_THRESHOLD = 0.7

# Process a tile's rows and pairs in batches to keep each intermediate result at about 1.5 MB.
_ROWS_PER_BATCH = 128
_PAIRS_PER_BATCH = 256


def find_correlated_peers(
    bars: DataFrame,
    tickers: DataFrame,
    top_n: int = 3,
    tile_symbols: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Return the ``top_n`` most correlated industry peers for each symbol and year."""

    def select_top_peers(
        left: pd.DataFrame,
        right: pd.DataFrame,
        overlap: np.ndarray,
        correlation: np.ndarray,
    ) -> pd.DataFrame:
        top_indices = []
        for batch in _batch_slices(len(left)):
            rows, columns = top_k_per_row(
                correlation[batch].round(COMPARISON_DECIMALS), top_n
            )
            top_indices.append([rows + batch.start, columns])
        rows, columns = np.concatenate(top_indices, axis=1)
        return (
            left[["symbol", "year"]]
            .iloc[rows]
            .assign(
                peer=right["symbol"].to_numpy()[columns],
                n=overlap[rows, columns].astype(np.int64),
                correlation=correlation[rows, columns],
            )
        )

    def find_top_peers_in_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left_sorted = left.sort_values("symbol")
        right_sorted = right.sort_values("symbol")
        overlap, correlation = _correlate(left_sorted, right_sorted)
        left_peers = select_top_peers(left_sorted, right_sorted, overlap, correlation)
        if left is right:
            return left_peers
        return pd.concat(
            [
                left_peers,
                select_top_peers(right_sorted, left_sorted, overlap.T, correlation.T),
            ]
        )

    schema = "symbol string, year int, peer string, n long, correlation double"
    candidates = _compare_peers(
        _build_yearly_return_vectors(bars, tickers),
        tile_symbols,
        find_top_peers_in_tile,
        schema,
    )
    order_by = [F.round("correlation", COMPARISON_DECIMALS).desc(), "peer"]
    top_peers = get_top_n_per_group(candidates, ["symbol", "year"], order_by, top_n)
    return top_peers.select("symbol", "year", "position", "peer", "n", "correlation")


def find_correlation_groups(
    bars: DataFrame,
    tickers: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    tile_symbols: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Find each year's connected components of symbols linked by a correlation >= ``threshold``.

    A highly correlated industry has a link for every pair, so tiles do not return individual links.
    They return link counts and one edge per symbol, to the smallest symbol reachable within the
    tile. These edges produce the same connected components.
    """

    def summarise_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        adjacency = _correlate(left, right)[1].round(COMPARISON_DECIMALS) >= threshold
        symbols, node_ids = np.unique(
            pd.concat([left, right])["symbol"], return_inverse=True
        )
        rows, columns = np.nonzero(adjacency)
        endpoints = node_ids[rows], node_ids[len(left) + columns]
        # A diagonal tile already contains each link in both directions.
        counted_endpoints = endpoints[0] if left is right else np.concatenate(endpoints)
        summary = {
            "year": left["year"].iloc[0],
            "node": symbols,
            "other": symbols[_connected_components(len(symbols), *endpoints)],
            "links": np.bincount(counted_endpoints, minlength=len(symbols)),
        }
        return pd.DataFrame(summary).query("links > 0 or node != other")

    symbol_years = _build_yearly_return_vectors(bars, tickers)
    schema = "year int, node string, other string, links long"
    edges = checkpoint(
        _compare_peers(symbol_years, tile_symbols, summarise_tile, schema)
    )
    roots = find_connected_components(edges, ["year"]).toDF("year", "symbol", "root")
    # Checkpoint so that Spark can split a large group's skewed partition in the final join.
    non_root_counts = checkpoint(
        roots.groupBy("year", col("root").alias("group_symbol")).count()
    )
    link_counts = edges.groupBy("year", col("node").alias("symbol")).agg(
        F.sum("links").alias("links")
    )
    return (
        symbol_years.join(roots, ["symbol", "year"], "left")
        .join(link_counts, ["symbol", "year"], "left")
        .withColumn("group_symbol", coalesce("root", "symbol"))
        .join(non_root_counts, ["year", "group_symbol"], "left")
        .select(
            "symbol",
            "year",
            "group_symbol",
            (zero_if_null("count") + 1).alias("group_size"),
            zero_if_null("links").alias("links"),
        )
    )


def _build_yearly_return_vectors(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Build one row per symbol and year in ``bars``, with its industry and daily return vector."""
    vectors = (
        daily_return(bars)
        .groupBy("symbol", year("date").alias("year"))
        .agg(*year_vector_aggs("daily_return"))
    )
    return checkpoint(
        vectors.join(tickers.select("symbol", "industry"), "symbol", "left")
    )


def _compare_peers(
    symbol_years: DataFrame, tile_symbols: int, compare_fn: TileFunction, schema: str
) -> DataFrame:
    eligible = symbol_years.where(
        isnotnull("industry") & (size("days") >= MIN_OVERLAP_DAYS)
    )
    return self_compare_in_tiles(
        eligible, ["industry", "year"], tile_symbols, compare_fn, schema
    )


def _correlate(
    left: pd.DataFrame, right: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping day counts and correlations (NaN if undefined) for all left-right pairs."""
    ys = year_matrix(right, np.nan)
    right_symbols = right["symbol"].to_numpy()
    centred_ys = _mask_and_centre(ys)
    shape = len(left), len(right)
    overlap = np.empty(shape, np.int16)
    correlation = np.empty(shape)
    for batch in _batch_slices(len(left)):
        left_batch = left.iloc[batch]
        xs = year_matrix(left_batch, np.nan)
        symbols_differ = left_batch["symbol"].to_numpy()[:, None] != right_symbols
        overlap[batch], correlation[batch] = _correlate_batch(
            xs, ys, centred_ys, symbols_differ
        )
    return overlap, correlation


def _batch_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, num_rows, _ROWS_PER_BATCH)
    ]


def _correlate_batch(
    xs: np.ndarray,
    ys: np.ndarray,
    centred_ys: tuple[np.ndarray, np.ndarray],
    symbols_differ: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one batch of rows for :func:`_correlate`. ``symbols_differ`` masks out self-pairs."""
    (has_x, x), (has_y, y) = _mask_and_centre(xs), centred_ys
    overlap = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / overlap
        sum_sq_dev_y = sum_sq_y - sum_y**2 / overlap
        correlation = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
    is_defined = (
        symbols_differ & (overlap >= MIN_OVERLAP_DAYS) & (sum_sq_x > 0) & (sum_sq_y > 0)
    )
    correlation[~is_defined] = np.nan

    # Sums of squares suffer catastrophic cancellation when a series is nearly constant on the overlap.
    is_imprecise = is_defined & (
        (sum_sq_dev_x < 1e-3 * sum_sq_x) | (sum_sq_dev_y < 1e-3 * sum_sq_y)
    )
    pairs = np.argwhere(is_imprecise)
    for start in range(0, len(pairs), _PAIRS_PER_BATCH):
        rows, columns = pairs[start : start + _PAIRS_PER_BATCH].T
        correlation[rows, columns] = _correlate_pairs(xs[rows], ys[columns])
    return overlap, correlation.clip(-1.0, 1.0)


def _correlate_pairs(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Compute row-wise correlations centred on the overlap; NaN if either series is constant on it."""
    aligned = np.where(np.isnan(xs) | np.isnan(ys), np.nan, [xs, ys])
    both_vary = (np.nanmax(aligned, axis=2) > np.nanmin(aligned, axis=2)).all(axis=0)
    x, y = np.nan_to_num(aligned - np.nanmean(aligned, axis=2, keepdims=True))
    norm_product = np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
    return (x * y).sum(axis=1) / np.where(both_vary, norm_product, np.nan)


def _mask_and_centre(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 0/1 presence mask and the values minus their row median, with NaN replaced by 0."""
    is_present = ~np.isnan(series)
    centred = series - np.nanmedian(series, axis=1, keepdims=True)
    return is_present.astype(float), np.where(is_present, centred, 0.0)


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node ID in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src], labels[dst])
        np.minimum.at(labels, src, min_labels)
        np.minimum.at(labels, dst, min_labels)
        labels = labels[labels]
    return labels
