"""Approximate nearest neighbour search over the symbols' latest price charts.

Charts are normalised so that their correlation is their dot product. The search uses an inverted
file (IVF) index: sampled charts serve as pivots, each chart is assigned to the cell of its nearest
pivot, and a query probes only its nearest cells. The number of probes depends on the data, so it is
calibrated first with an exact search on a sample of symbols. Similarity values are always exact.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from barlab.functions.vectors import top_k_per_row
from barlab.scaling.ranking import get_top_n_per_group
from barlab.scaling.skew import compare_in_tiles
from barlab.sources.scratch import checkpoint

CHART_BARS = 80
TARGET_RECALL = 0.97

# A tile's similarity matrix takes 72 MB.
CHARTS_PER_TILE = 3000
MIN_CHARTS_PER_CELL = 100
CALIBRATION_SAMPLE_SIZE = 500

_SCORES_PER_BATCH = 2**23
_MATCH_SCHEMA = "symbol string, neighbor string, similarity double, cell long"


def compute_chart_shapes(bars: DataFrame, length: int = CHART_BARS) -> DataFrame:
    """Normalise each symbol's last ``length`` positive closes to a zero-mean, unit-norm ``shape``.

    Symbols with too few closes or a constant price are dropped.
    """
    close = col("close")
    symbol_window = Window.partitionBy("symbol")
    recent_bars = get_top_n_per_group(
        bars.where(close > 0), ["symbol"], [desc("date")], length
    )
    norm = sqrt(var_pop(close).over(symbol_window) * length)
    scaled = try_divide(close - avg(close).over(symbol_window), norm)
    point = when(isnotnull("scaled"), struct("date", "scaled"))
    return (
        recent_bars.withColumn("scaled", scaled.cast("float"))
        .groupBy("symbol")
        .agg(sort_array(collect_list(point))["scaled"].alias("shape"))
        .where(F.size("shape") == length)
    )


def find_similar_charts(
    bars: DataFrame,
    k: int = 5,
    recall: float = TARGET_RECALL,
    charts_per_tile: int = CHARTS_PER_TILE,
) -> DataFrame:
    """Find each symbol's ``k`` approximate nearest neighbours at roughly the given ``recall``."""

    def search_tile(
        query_tile: pd.DataFrame, candidate_tile: pd.DataFrame
    ) -> pd.DataFrame:
        return _top_matches_in_tile(query_tile, candidate_tile, k)

    charts = checkpoint(compute_chart_shapes(bars))
    num_charts = charts.count()
    # The pivot count grows with the square root of the chart count: 40 MB for a billion charts.
    num_cells = min(
        math.ceil(num_charts / MIN_CHARTS_PER_CELL), 4 * math.isqrt(num_charts)
    )
    distinct_pivots = np.unique(
        _to_shape_matrix(_sample_charts(charts, num_cells, seed=1)), axis=0
    )
    pivots = bars.sparkSession.sparkContext.broadcast(distinct_pivots)

    # Identical charts are equally good neighbours, so index at most k + 1 duplicates of each.
    candidates = get_top_n_per_group(charts, ["shape"], ["symbol"], k + 1).drop(
        "position"
    )
    indexed_charts = _assign_nearest_cells(candidates, pivots, 1)
    num_probes = (
        _calibrate_probe_count(charts, indexed_charts, pivots, k, recall)
        if num_cells > 1
        else 1
    )
    queries = _assign_nearest_cells(charts, pivots, num_probes)
    matches = compare_in_tiles(
        queries, indexed_charts, ["cell"], charts_per_tile, search_tile, _MATCH_SCHEMA
    )
    return _top_matches_per_symbol(matches, k).select(
        "symbol", "position", "neighbor", "similarity"
    )


def _calibrate_probe_count(
    charts: DataFrame,
    indexed_charts: DataFrame,
    pivots: Broadcast,
    k: int,
    recall: float,
) -> int:
    """Estimate how many of its nearest cells a query must probe to reach the target recall."""
    sample = _sample_charts(charts, CALIBRATION_SAMPLE_SIZE, seed=2)

    def search_exact(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_top_matches_in_tile(sample, batch, k) for batch in batches)

    ground_truth = (
        _top_matches_per_symbol(
            indexed_charts.mapInPandas(search_exact, _MATCH_SCHEMA), k
        )
        .toArrow()
        .to_pandas()
    )
    pivot_similarity = dict(
        zip(sample["symbol"], _to_shape_matrix(sample) @ pivots.value.T)
    )
    cell_ranks = [
        np.count_nonzero(pivot_similarity[symbol] > pivot_similarity[symbol][cell]) + 1
        for symbol, cell in zip(ground_truth["symbol"], ground_truth["cell"])
    ]
    return int(np.quantile(cell_ranks, recall, method="higher"))


def _assign_nearest_cells(
    charts: DataFrame, pivots: Broadcast, cells_per_chart: int
) -> DataFrame:
    """Assign each chart to its ``cells_per_chart`` nearest cells, with one row per ``cell``."""

    @pandas_udf("array<long>")
    def find_nearest_cells(shapes: pd.Series) -> pd.Series:
        num_chunks = math.ceil(len(shapes) * len(pivots.value) / _SCORES_PER_BATCH)
        cell_ids = [
            np.argpartition(-chunk @ pivots.value.T, cells_per_chart - 1)[
                :, :cells_per_chart
            ].copy()
            for chunk in np.array_split(np.stack(shapes), num_chunks)
        ]
        return pd.Series(list(np.concatenate(cell_ids)))

    assignments = checkpoint(charts.withColumn("cells", find_nearest_cells("shape")))
    return assignments.select("symbol", "shape", explode("cells").alias("cell"))


def _top_matches_in_tile(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    similarity = (
        _to_shape_matrix(queries).astype(float)
        @ _to_shape_matrix(candidates).astype(float).T
    )
    self_indices = pd.Index(candidates["symbol"]).get_indexer(queries["symbol"])
    similarity[np.flatnonzero(self_indices >= 0), self_indices[self_indices >= 0]] = (
        np.nan
    )
    rows, columns = top_k_per_row(similarity, k)
    return pd.DataFrame(
        {
            "symbol": queries["symbol"].to_numpy()[rows],
            "neighbor": candidates["symbol"].to_numpy()[columns],
            "similarity": similarity[rows, columns].clip(-1.0, 1.0),
            "cell": candidates["cell"].to_numpy()[columns],
        }
    )


def _top_matches_per_symbol(matches: DataFrame, k: int) -> DataFrame:
    return get_top_n_per_group(matches, ["symbol"], [desc("similarity"), "neighbor"], k)


def _sample_charts(charts: DataFrame, size: int, seed: int) -> pd.DataFrame:
    """Collect a fixed-size sample that does not depend on how the charts are partitioned."""
    return (
        charts.orderBy(xxhash64("symbol", lit(seed))).limit(size).toArrow().to_pandas()
    )


def _to_shape_matrix(charts: pd.DataFrame) -> np.ndarray:
    return np.array(charts["shape"].tolist())
