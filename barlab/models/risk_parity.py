"""Risk parity weights that give every symbol in a watchlist an equal risk contribution.

Risk is measured by the Gram matrix of daily returns, with slight shrinkage of the off-diagonal
entries. This member-by-member matrix is never materialised. Given the portfolio's daily returns, a
member's holding follows from its own returns by the quadratic formula, so Newton's method only has
to solve for the portfolio returns: at most 366 unknowns, from sums over the members. A typical
watchlist is solved in a single task. For an oversized one, the sums are aggregated across shards.
"""

from dataclasses import dataclass, fields, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    count,
    lit,
    size,
    try_divide,
)

from barlab.functions.vectors import (
    MAX_DAYS_PER_YEAR,
    from_sparse_cells,
    to_sparse_cells,
    year_matrix,
    year_vector_aggs,
)
from barlab.operators.risk import get_non_null_returns
from barlab.scaling.skew import (
    TileFunction,
    apply_to_matching_groups,
    broadcast_if_small,
    explode_salts,
    find_skewed_groups,
    hash_salt,
    shard_by_demand,
)
from barlab.scaling.small_groups import map_whole_groups
from barlab.sources.scratch import checkpoint

MIN_RETURNS = 60
CROSS_WEIGHT = 0.9

# The returns of this many members take about 60 MB.
MAX_MEMBERS_PER_TASK = 20_000
WATCHLISTS_PER_SHARD = 5000

_CONVERGENCE_TOLERANCE = 1e-11
_MIN_STEP_SIZE = 2.0**-30
_MEMBER_KEY_COLUMNS = ["watchlist_id", "symbol"]
_WEIGHT_SCHEMA = "watchlist_id long, symbol string, members long, weight double"


@dataclass(frozen=True)
class _Search:
    """State of a damped Newton solver: the next iterate to evaluate and the step that produced it."""

    portfolio: np.ndarray
    direction: np.ndarray
    step: float = 1.0
    best_error: float = np.inf
    done: bool = False

    def advance(self, sums: np.ndarray) -> "_Search":
        """Take a Newton step or backtrack, given :func:`_portfolio_and_derivatives` at this iterate."""
        residual = self.portfolio - sums[0]
        error = np.linalg.norm(residual)
        if error <= _CONVERGENCE_TOLERANCE * (1 + np.linalg.norm(self.portfolio)):
            return replace(self, done=True)
        if self.step < _MIN_STEP_SIZE:
            raise ArithmeticError(
                f"the weights do not converge: an error of {error:.3g} remains"
            )
        if not error < (1 - self.step / 10) * self.best_error:
            half_step = self.step / 2
            return replace(
                self,
                portfolio=self.portfolio - half_step * self.direction,
                step=half_step,
            )
        direction = -np.linalg.solve(np.eye(len(residual)) + sums[1:], residual)
        return _Search(self.portfolio + direction, direction, best_error=error)


def risk_parity_weights(
    bars: DataFrame,
    watchlists: DataFrame,
    year: int,
    max_members_per_task: int = MAX_MEMBERS_PER_TASK,
) -> DataFrame:
    """Compute a ``weight`` per member with enough returns in ``year``, summing to 1 per watchlist."""
    return_vectors = (
        get_non_null_returns(bars)
        .where(col("year") == year)
        .groupBy("symbol")
        .agg(
            *year_vector_aggs("daily_return"),
            bool_or(col("daily_return") != 0).alias("moves"),
        )
        .where((size("days") >= MIN_RETURNS) & col("moves"))
        .drop("moves")
    )
    members = watchlists.select("watchlist_id", "symbol").distinct()
    skewed_watchlists = find_skewed_groups(
        members, ["watchlist_id"], max_members_per_task, "shards"
    )
    if skewed_watchlists.isEmpty():
        return _solve_in_tasks(_with_returns(members, return_vectors))
    return_vectors = checkpoint(return_vectors)
    regular_members = _with_returns(
        members.join(skewed_watchlists, "watchlist_id", "left_anti"), return_vectors
    )
    skewed_members = _with_returns(
        members.join(skewed_watchlists, "watchlist_id"), return_vectors
    )
    return _solve_in_tasks(regular_members).unionByName(
        _solve_in_shards(skewed_members)
    )


def _with_returns(members: DataFrame, return_vectors: DataFrame) -> DataFrame:
    salted_members, replicated_vectors = shard_by_demand(
        members, return_vectors, "watchlist_id", WATCHLISTS_PER_SHARD
    )
    return salted_members.join(replicated_vectors, ["symbol", "shard"]).drop("shard")


def _solve_in_tasks(members: DataFrame) -> DataFrame:
    return map_whole_groups(
        members, "watchlist_id", ["symbol"], _solve_watchlists, _WEIGHT_SCHEMA
    )


def _solve_watchlists(rows: pd.DataFrame) -> pd.DataFrame:
    """Solve a batch of complete watchlists, materialising only one returns matrix at a time."""
    member_counts = np.zeros(len(rows), dtype=np.int64)
    weights = np.zeros(len(rows))
    for indices in rows.groupby("watchlist_id").indices.values():
        unit_returns, norms = _normalize_returns(rows.iloc[indices])
        sizes = _solve_risk_parity(unit_returns) / norms
        member_counts[indices], weights[indices] = len(indices), sizes / sizes.sum()
    return rows[_MEMBER_KEY_COLUMNS].assign(members=member_counts, weight=weights)


def _solve_risk_parity(unit_returns: np.ndarray) -> np.ndarray:
    # Only inner products between members matter, so QR reduces the dimension for small watchlists.
    unit_returns = np.linalg.qr(unit_returns[:, unit_returns.any(axis=0)].T, mode="r").T
    state = _Search(np.zeros(unit_returns.shape[1]), np.zeros(unit_returns.shape[1]))
    while not state.done:
        state = state.advance(_portfolio_and_derivatives(unit_returns, state.portfolio))
    return _unit_risk_holdings(unit_returns, state.portfolio)


def _solve_in_shards(members: DataFrame) -> DataFrame:
    """Solve all oversized watchlists in parallel, with one Spark pass per Newton iteration."""
    sharded = checkpoint(members.withColumn("shard", hash_salt("shards", "symbol")))

    def apply_per_shard(
        states: DataFrame, func: TileFunction, schema: str
    ) -> DataFrame:
        replicated_states = states.withColumn("shard", explode_salts("shards"))
        return apply_to_matching_groups(
            sharded, replicated_states, ["watchlist_id", "shard"], func, schema
        )

    def compute_partial_sums(
        rows: pd.DataFrame, state_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        sums = _portfolio_and_derivatives(
            _normalize_returns(rows)[0], state_pdf["portfolio"].iloc[0]
        )
        return to_sparse_cells(sums).assign(watchlist_id=rows["watchlist_id"].iloc[0])

    def advance_state(state_pdf: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        (record,) = state_pdf.to_dict("records")
        state = _Search(*(record[field.name] for field in fields(_Search)))
        sums = from_sparse_cells(cells, (MAX_DAYS_PER_YEAR + 1, MAX_DAYS_PER_YEAR))
        return pd.DataFrame([record | vars(state.advance(sums))])

    def compute_position_sizes(
        rows: pd.DataFrame, state_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        unit_returns, norms = _normalize_returns(rows)
        sizes = (
            _unit_risk_holdings(unit_returns, state_pdf["portfolio"].iloc[0]) / norms
        )
        return rows[_MEMBER_KEY_COLUMNS].assign(size=sizes)

    zero_vector = array_repeat(lit(0.0), MAX_DAYS_PER_YEAR)
    initial_state = {
        name: lit(value)
        for name, value in vars(_Search(zero_vector, zero_vector)).items()
    }
    states = checkpoint(
        sharded.select("watchlist_id", "shards").distinct().withColumns(initial_state)
    )
    state_schema = states.schema.simpleString()
    while not (active_states := states.where(~col("done"))).isEmpty():
        partial_sums = apply_per_shard(
            active_states,
            compute_partial_sums,
            "watchlist_id long, cell long, value double",
        )
        sums = partial_sums.groupBy("watchlist_id", "cell").agg(
            F.sum("value").alias("value")
        )
        updated_states = apply_to_matching_groups(
            active_states, sums, ["watchlist_id"], advance_state, state_schema
        )
        states = checkpoint(states.where("done").union(updated_states))

    positions = checkpoint(
        apply_per_shard(
            states,
            compute_position_sizes,
            "watchlist_id long, symbol string, size double",
        )
    )
    totals = positions.groupBy("watchlist_id").agg(
        count("*").alias("members"), F.sum("size").alias("total")
    )
    weight = try_divide("size", "total").alias("weight")
    totals = broadcast_if_small(checkpoint(totals))
    return positions.join(totals, "watchlist_id").select(
        *_MEMBER_KEY_COLUMNS, "members", weight
    )


def _normalize_returns(members: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's return vector scaled to unit L2 norm, and the original norms."""
    returns = year_matrix(members)
    norms = np.linalg.norm(returns, axis=1)
    return returns / norms[:, None], norms


def _unit_risk_holdings(unit_returns: np.ndarray, portfolio: np.ndarray) -> np.ndarray:
    """Solve ``h * (cross_term + self_weight * h) = 1`` for each member's unit-risk holding ``h``."""
    cross_term = CROSS_WEIGHT * (unit_returns @ portfolio)
    self_weight = 1 - CROSS_WEIGHT
    root_term = np.sqrt(cross_term**2 + 4 * self_weight) + np.abs(cross_term)
    return np.where(cross_term > 0, 2 / root_term, root_term / (2 * self_weight))


def _portfolio_and_derivatives(
    unit_returns: np.ndarray, portfolio: np.ndarray
) -> np.ndarray:
    """Compute the portfolio returns implied by the holdings, stacked above their negated Jacobian."""
    holdings = _unit_risk_holdings(unit_returns, portfolio)
    sensitivity = CROSS_WEIGHT / (1 - CROSS_WEIGHT + holdings**-2)
    return np.vstack(
        [holdings @ unit_returns, (unit_returns.T * sensitivity) @ unit_returns]
    )
