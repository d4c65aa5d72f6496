"""Principal components of a year's daily returns, and each symbol's factor loadings.

The returns matrix is tall and skinny, with one row per symbol and one column per day. Its right
singular vectors are the eigenvectors of the 366 by 366 Gram matrix, which is aggregated in parallel
and is the only data collected to the driver.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    size,
    stddev_samp,
    try_divide,
    when,
)

from barlab.functions.vectors import (
    MAX_DAYS_PER_YEAR,
    from_sparse_cells,
    to_sparse_cells,
    year_matrix,
    year_vector_aggs,
)
from barlab.operators.risk import get_non_null_returns
from barlab.sources.scratch import checkpoint

MIN_RETURNS = 120

# Factors below this ratio are floating-point noise from a rank-deficient matrix.
MIN_EXPLAINED_VARIANCE_RATIO = 1e-12


def compute_return_factors(
    bars: DataFrame, year: int, num_factors: int = 3
) -> DataFrame:
    """Compute the ``loading`` per symbol and ``factor``, with the factor's ``explained_share``.

    Each factor's sign is chosen so that its largest-magnitude loading is positive.
    """
    return_vectors = checkpoint(_standardised_returns(bars, year))
    components, variance_ratios = _compute_principal_components(
        return_vectors, num_factors
    )

    def project(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            loadings = year_matrix(batch) @ components
            for index, ratio in enumerate(variance_ratios):
                yield batch[["symbol"]].assign(
                    factor=index + 1, loading=loadings[:, index], explained_share=ratio
                )

    loadings = return_vectors.mapInPandas(
        project, "symbol string, factor int, loading double, explained_share double"
    )
    sign = when(F.max("loading") >= -F.min("loading"), 1).otherwise(-1)
    signs = loadings.groupBy("factor").agg(sign.alias("sign"))
    return loadings.join(broadcast(signs), "factor").select(
        "symbol",
        "factor",
        (col("loading") * col("sign")).alias("loading"),
        "explained_share",
    )


def _standardised_returns(bars: DataFrame, year: int) -> DataFrame:
    daily_return = col("daily_return")
    symbol_window = Window.partitionBy("symbol")
    z_score = try_divide(
        daily_return - avg(daily_return).over(symbol_window),
        stddev_samp(daily_return).over(symbol_window),
    )
    return (
        get_non_null_returns(bars)
        .where(col("year") == year)
        .withColumn("score", z_score)
        .groupBy("symbol")
        .agg(*year_vector_aggs("score"))
        .where(size("days") >= MIN_RETURNS)
    )


def _compute_principal_components(
    return_vectors: DataFrame, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top right singular vectors as columns, and their explained variance ratios."""

    def compute_partial_gram(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((MAX_DAYS_PER_YEAR, MAX_DAYS_PER_YEAR))
        for matrix in map(year_matrix, batches):
            gram += matrix.T @ matrix
        yield to_sparse_cells(np.tril(gram))

    partial_sums = return_vectors.mapInPandas(
        compute_partial_gram, "cell long, value double"
    )
    gram_cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .to_pandas()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        from_sparse_cells(gram_cells, (MAX_DAYS_PER_YEAR, MAX_DAYS_PER_YEAR))
    )
    top_indices = np.flatnonzero(
        eigenvalues > MIN_EXPLAINED_VARIANCE_RATIO * eigenvalues.sum()
    )[::-1][:num_components]
    return eigenvectors[:, top_indices], eigenvalues[top_indices] / eigenvalues.sum()
