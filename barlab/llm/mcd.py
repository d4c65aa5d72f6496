"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

The estimate is the mean and covariance of the most concentrated subset of a group, so outliers
cannot mask themselves by inflating it. It is fitted with the concentration steps (C-steps) of
Rousseeuw and Van Driessen (1999) from two deterministic initial estimates, then reweighted. Each
step is one aggregation over all points with a map-side combine, so it tolerates skewed group sizes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    greatest,
    lit,
    log,
    min_by,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from barlab.functions.numbers import clip
from barlab.scaling.skew import broadcast_if_small
from barlab.sources.scratch import Hold

# Maximum number of estimates to broadcast. Each takes a few hundred bytes.
MAX_BROADCAST_ESTIMATES = 50_000

# Points are ranked in shells (log-scale distance buckets), with this many per factor of e.
_SHELLS = 8

# C-steps have converged when no log determinant decreases by more than this.
_TOLERANCE = 0.02


@dataclass(frozen=True)
class McdEstimator:
    """MCD estimator for points with a ``group`` column and coordinates ``x0``, ``x1``, etc.

    ``floors`` gives a standard deviation per coordinate whose square is added to the estimated
    variance, so a near-constant coordinate cannot make the covariance singular. ``support`` is the
    fraction of each group used for the raw estimate; the rest may be arbitrary outliers.
    """

    floors: Sequence[float]
    support: float = 0.6

    def fit(self, points: DataFrame, materialize: Hold) -> DataFrame:
        """Estimate the ``center`` and ``precision`` (row-major inverse covariance) per ``group``."""
        estimates = materialize(self._starts(points))
        while not estimates.filter("improving").isEmpty():
            refined = self._concentrate(points, estimates.filter("improving"))
            estimates = materialize(
                estimates.filter("not improving").unionByName(refined)
            )

        best_estimate = min_by(
            struct("center", "precision"), struct("log_det", "start")
        )
        raw_estimates = materialize(
            estimates.groupBy("group")
            .agg(best_estimate.alias("best"))
            .select("group", "best.*")
        )
        inliers = self._with_fits(points, raw_estimates).filter(
            self.distance() <= self.quantile(0.975)
        )
        return self._estimate(inliers.groupBy("group").agg(*self._sums()), 0.975).drop(
            "log_det"
        )

    def distance(self) -> Column:
        """Return the squared Mahalanobis distance for a point joined to its estimate."""
        terms = (
            f"{2 - (i == j)} * precision[{i * self._size + j}]"
            f" * (x{i} - center[{i}]) * (x{j} - center[{j}])"
            for i, j in combinations_with_replacement(range(self._size), 2)
        )
        return F.expr(" + ".join(terms))

    def quantile(self, share: float) -> float:
        """Return the chi-square quantile: the squared distance covering ``share`` of Gaussian points."""
        low, high = 0.0, 1000.0
        while high - low > 1e-9:
            mid = (low + high) / 2
            low, high = (
                (mid, high) if _chi_square_cdf(mid, self._size) < share else (low, mid)
            )
        return high

    @property
    def _size(self) -> int:
        return len(self.floors)

    def _moments(self) -> dict[str, str]:
        axes = range(self._size)
        second_moments = {
            f"s{i}_{j}": f"x{i} * x{j}"
            for i, j in combinations_with_replacement(axes, 2)
        }
        return {"n": "1D", **{f"s{i}": f"x{i}" for i in axes}, **second_moments}

    def _sums(self) -> list[Column]:
        return [
            F.expr(f"sum({expr}) AS {name}") for name, expr in self._moments().items()
        ]

    def _with_fits(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        return points.join(
            broadcast_if_small(estimates, MAX_BROADCAST_ESTIMATES), "group"
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates: mean and covariance, and medians with ``floors`` as the scale."""
        axes = range(self._size)
        medians = array(*[percentile_approx(f"x{i}", 0.5) for i in axes]).alias(
            "medians"
        )
        diagonal_precision = lit(
            [(i == j) / self.floors[i] ** 2 for i, j in product(axes, axes)]
        )
        initial_estimates = array(
            struct("center", "precision"),
            struct(
                col("medians").alias("center"), diagonal_precision.alias("precision")
            ),
        )
        return (
            self._estimate(points.groupBy("group").agg(medians, *self._sums()), share=1)
            .select("group", posexplode(initial_estimates).alias("start", "fit"))
            .select("group", "start", "fit.*")
            .withColumns({"log_det": lit(math.inf), "improving": lit(True)})
        )

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step: refit on the nearest points, giving the outermost shell a partial weight."""
        group_keys = ["group", "start", "previous"]
        shell = floor(log(greatest(self.distance(), lit(1e-3))) * _SHELLS).alias(
            "shell"
        )
        joined = self._with_fits(
            points, estimates.withColumnRenamed("log_det", "previous")
        )
        window = Window.partitionBy(*group_keys)
        preceding_count = F.sum("n").over(window.orderBy("shell")) - col("n")
        support_size = F.sum("n").over(window) * self.support
        moment_sums = (
            joined.groupBy(*group_keys, shell)
            .agg(*self._sums())
            .withColumn(
                "taken", clip((support_size - preceding_count) / col("n"), 0, 1)
            )
            .groupBy(*group_keys)
            .agg(
                *[F.expr(f"sum(taken * {name}) AS {name}") for name in self._moments()]
            )
        )
        is_improving = col("previous") - col("log_det") > _TOLERANCE
        return (
            self._estimate(moment_sums, self.support)
            .withColumn("improving", is_improving)
            .drop("previous")
        )

    def _estimate(self, moment_sums: DataFrame, share: float) -> DataFrame:
        """Compute a consistency-corrected estimate from the moments of a group's central ``share``."""
        axes = range(self._size)
        consistency_factor = (
            share / _chi_square_cdf(self.quantile(share), self._size + 2)
            if share < 1
            else 1
        )

        def covariance_sql(i: int, j: int) -> str:
            scatter = f"(s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n"
            return (
                f"{consistency_factor}D * {scatter} + {(i == j) * self.floors[i] ** 2}D"
            )

        covariance = F.expr(
            f"array({', '.join(covariance_sql(i, j) for i, j in product(axes, axes))})"
        )
        center = F.expr(f"array({', '.join(f's{i} / n' for i in axes)})")
        estimates = moment_sums.withColumns(
            {"center": center, "solved": _invert_matrix(covariance, self._size)}
        )
        return estimates.select("*", "solved.*").drop("solved", *self._moments())


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan, returning ``precision`` and ``log_det``."""

    def make_state(entries: Column, log_det: Column) -> Column:
        return struct(entries.alias("precision"), log_det.alias("log_det"))

    def eliminate(acc: Column, k: Column) -> Column:
        entries = acc["precision"]
        pivot = entries[k * size + k]

        def update_entry(value: Column, index: Column) -> Column:
            row = floor(index / size).cast("int")
            column = index % size
            pivot_row_value = (
                when(column == k, 1.0).otherwise(entries[k * size + column]) / pivot
            )
            reduced_value = (
                when(column == k, 0.0).otherwise(value)
                - entries[row * size + k] * pivot_row_value
            )
            return when(row == k, pivot_row_value).otherwise(reduced_value)

        return make_state(transform(entries, update_entry), acc["log_det"] + log(pivot))

    return aggregate(
        sequence(lit(0), lit(size - 1)), make_state(matrix, lit(0.0)), eliminate
    )


def _chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shapes = (degrees_of_freedom / 2 + term for term in range(int(value) + 50))
    return sum(
        math.exp(a * math.log(value / 2) - value / 2 - math.lgamma(a + 1))
        for a in shapes
    )
