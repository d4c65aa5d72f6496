"""Yearly vectors of daily returns, and numpy helpers for processing them on executors."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col, collect_list, dayofyear, isnotnull, struct, when

MAX_DAYS_PER_YEAR = 366


def year_vector_aggs(col_name: str) -> list[Column]:
    """Build aggregates that collect non-null ``values`` and their ``days`` per symbol and year."""
    point = struct(dayofyear("date").alias("day"), col(col_name).alias("value"))
    points = collect_list(when(isnotnull(col_name), point))
    return [points["day"].alias("days"), points["value"].alias("values")]


def year_matrix(rows: pd.DataFrame, absent: float = 0.0) -> np.ndarray:
    """Convert rows of ``days`` and ``values`` to a dense matrix with one column per day of year."""
    matrix = np.full((len(rows), MAX_DAYS_PER_YEAR), absent)
    row_indices = np.repeat(np.arange(len(rows)), rows["days"].map(len))
    days, values = (
        np.concatenate(rows[col_name].tolist()) for col_name in ("days", "values")
    )
    matrix[row_indices, days - 1] = values
    return matrix


def to_sparse_cells(matrix: np.ndarray) -> pd.DataFrame:
    """Convert a matrix's non-zero entries to rows of ``cell`` and ``value`` for Spark to sum."""
    flat_indices = np.flatnonzero(matrix)
    return pd.DataFrame({"cell": flat_indices, "value": matrix.flat[flat_indices]})


def from_sparse_cells(cells: pd.DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Rebuild a dense matrix; the inverse of :func:`to_sparse_cells`."""
    matrix = np.zeros(shape)
    matrix.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return matrix


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` largest non-NaN scores.

    Ties are broken by the lowest column index.
    """
    remaining = np.where(np.isnan(scores), -np.inf, scores)
    rows = np.arange(len(scores))
    top_indices = []
    for _ in range(k):
        columns = remaining.argmax(axis=1)
        top_indices.append(
            np.stack([rows, columns])[:, remaining[rows, columns] > -np.inf]
        )
        remaining[rows, columns] = -np.inf
    top_rows, top_columns = np.concatenate(top_indices, axis=1)
    return top_rows, top_columns
