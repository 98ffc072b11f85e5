"""Minimum covariance determinant (MCD) estimation for any number of groups at once, using only DataFrame operations.

The search runs concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) from two deterministic initializations,
keeps the result with the smaller determinant and reweights it. Each step aggregates all points into narrow distance
bins and selects the nearest bins as the subset, so no group is ever sorted or collected, regardless of its size.

A small ``ridge`` term is added to every variance, solely to keep the covariance matrix invertible when a coordinate is
constant within a group.
"""

import logging
import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, floor, lit, min_by, struct

from shelfmark.functions.sql import columns
from shelfmark.llm.workspace import Workspace, broadcast_if_small

log = logging.getLogger(__name__)

_BANDS_PER_E_FOLD = 24
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_INTERQUARTILE_RANGE = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(1000)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """Robust mean and covariance estimator that uses the most concentrated ``support`` fraction of each group.

    Points have a fixed-width ``group`` column and finite coordinates ``x0``, ``x1`` and so on. The search stops when
    no group's log-determinant decreases by at least ``tolerance``, or with a warning after ``max_steps``.

    An estimate holds the mean ``m{i}`` and covariance ``c{i}_{j}`` (i <= j) of ``n`` points. A model replaces the
    covariance with its inverse, the precision matrix ``p{i}_{j}``, and its log-determinant ``log_det``.
    """

    dimensions: int
    support: float = 0.75
    ridge: float = 1e-4
    max_steps: int = 20
    tolerance: float = 0.02

    def __post_init__(self):
        if not 0.5 <= self.support < 1:
            raise ValueError("the support must be at least 0.5 and below 1")

    def fit(self, work: Workspace, points: DataFrame) -> DataFrame:
        """Return the reweighted estimate for each ``group``, using the inliers of its ``best_subsets`` model."""
        joined = self.with_models(points, work.store(self.best_subsets(work, points)))
        inliers = joined.filter(
            self.squared_distance()
            <= chi_square_quantile(_REWEIGHTING_QUANTILE, self.dimensions)
        )
        return self._estimate(
            inliers.groupBy("group").agg(*self._sums()),
            ["group"],
            _REWEIGHTING_QUANTILE,
        )

    def best_subsets(self, work: Workspace, points: DataFrame) -> DataFrame:
        """Return each group's model for the subset with the smallest covariance determinant."""
        models = work.store(self._starts(points))
        # The number of models is the same in every step, so the broadcast size check only needs to run once.
        can_broadcast = (
            broadcast_if_small(models, 16 * len(models.columns)) is not models
        )
        for step in range(self.max_steps):
            improvement = Observation()
            models = self._concentrate(
                points.join(broadcast(models) if can_broadcast else models, "group")
            )
            models = work.store(
                models.observe(
                    improvement, F.expr("nvl(max(log_det_before - log_det), 0) AS most")
                )
            )
            if step and improvement.get["most"] < self.tolerance:
                break
        else:
            log.warning(
                "some covariance estimates were still improving after %d steps",
                self.max_steps,
            )
        best = models.groupBy("group").agg(
            min_by(struct("*"), struct("log_det", "start")).alias("best")
        )
        return best.select("best.*")

    def shrunk(self, estimates: DataFrame, prior_rows: float) -> DataFrame:
        """Shrink each estimate towards its ``prior`` struct column, more strongly for smaller samples.

        The prior covariance is weighted as ``prior_rows`` points. A mean converges much faster than a covariance, so
        the sample mean is weighted by the square of the sample size.
        """
        weights = {
            f"m{i}": f"n * n / (n * n + {prior_rows})" for i in range(self.dimensions)
        }
        weights |= {f"c{i}_{j}": f"n / (n + {prior_rows})" for i, j in self._cells()}
        updates = {
            name: F.expr(f"prior.{name} + {w} * ({name} - prior.{name})")
            for name, w in weights.items()
        }
        return estimates.withColumns(updates).drop("prior")

    def standard_prior(self) -> Column:
        """Return a ``prior`` struct with zero mean and identity covariance."""
        means = (f"0D AS m{i}" for i in range(self.dimensions))
        return struct(
            *columns(*means, *(f"{int(i == j)}D AS c{i}_{j}" for i, j in self._cells()))
        ).alias("prior")

    def inverted(self, estimates: DataFrame) -> DataFrame:
        """Convert estimates to models by inverting their covariance matrices."""
        renames = {f"c{i}_{j}": f"p{i}_{j}" for i, j in self._cells()}
        models = estimates.withColumnsRenamed(renames).withColumn("log_det", lit(0.0))
        for pivot in range(self.dimensions):
            models = models.withColumns(self._sweep(pivot))
        return models.withColumns({name: -col(name) for name in renames.values()})

    def with_models(
        self, points: DataFrame, stored_models: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return points.join(
            broadcast_if_small(stored_models, 16 * len(stored_models.columns)),
            "group",
            how,
        )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of a point that has been joined to its model."""
        terms = (
            f"{1 + (i != j)} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self._cells()
        )
        return F.expr(f"abs({' + '.join(terms)})")

    def _cells(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(self.dimensions), 2))

    def _moments(self) -> dict[str, str]:
        first_moments = {f"s{i}": f"x{i}" for i in range(self.dimensions)}
        return (
            {"n": "1D"}
            | first_moments
            | {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._cells()}
        )

    def _sums(self) -> list[Column]:
        return columns(
            *(f"sum({expr}) AS {name}" for name, expr in self._moments().items())
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial models per group: the empirical mean and covariance, and medians with IQR-based scales."""
        empirical = self.inverted(
            self._estimate(points.groupBy("group").agg(*self._sums()), ["group"], None)
        ).drop("n")
        axes = range(self.dimensions)
        quartiles = columns(
            *(
                f"percentile_approx(x{i}, array(0.25, 0.5, 0.75), 1000) AS q{i}"
                for i in axes
            )
        )
        scales = [f"(q{i}[2] - q{i}[0]) / {_NORMAL_INTERQUARTILE_RANGE}" for i in axes]
        precision = (
            f"{int(i == j)} / ({self.ridge}D + pow({scales[i]}, 2)) AS p{i}_{j}"
            for i, j in self._cells()
        )
        robust = points.groupBy("group").agg(*quartiles)
        robust = robust.selectExpr(
            "group", *(f"q{i}[1] AS m{i}" for i in axes), *precision, "0D AS log_det"
        )
        return empirical.withColumn("start", lit(0)).unionByName(
            robust.withColumn("start", lit(1))
        )

    def _concentrate(self, points_with_models: DataFrame) -> DataFrame:
        """Run one C-step: refit each model on its nearest points. The bin at the cutoff gets a fractional weight."""
        distance_bin = floor(
            F.log(self.squared_distance() + 1e-3) * _BANDS_PER_E_FOLD
        ).alias("band")
        bins = points_with_models.groupBy("group", "start", distance_bin)
        bins = bins.agg(*self._sums(), first("log_det").alias("log_det"))
        window = "PARTITION BY group, start"
        n_remaining = f"ceil({self.support} * sum(n) OVER ({window})) - sum(n) OVER ({window} ORDER BY band) + n"
        weighted = bins.withColumn(
            "weight", F.expr(f"greatest(0, least(1, ({n_remaining}) / n))")
        )
        totals = columns(
            *(f"sum(weight * {name}) AS {name}" for name in self._moments())
        )
        subsets = weighted.groupBy("group", "start").agg(
            *totals, first("log_det").alias("log_det_before")
        )
        return self.inverted(
            self._estimate(subsets, ["group", "start", "log_det_before"], self.support)
        )

    def _estimate(
        self, sums: DataFrame, keys: list[str], fraction: float | None
    ) -> DataFrame:
        """Compute estimates from sums over each group's central ``fraction``, with a normal consistency correction."""
        dof = self.dimensions
        correction = (
            fraction / chi_square_cdf(chi_square_quantile(fraction, dof), dof + 2)
            if fraction
            else 1
        )
        cov_template = f"{correction}D * (s{{0}}_{{1}} - s{{0}} * s{{1}} / n) / n + {{2}}D AS c{{0}}_{{1}}"
        cov_exprs = (
            cov_template.format(i, j, self.ridge * (i == j)) for i, j in self._cells()
        )
        return sums.selectExpr(
            *keys, "n", *(f"s{i} / n AS m{i}" for i in range(dof)), *cov_exprs
        )

    def _sweep(self, k: int) -> dict[str, Column]:
        """Sweep on pivot ``k``. Sweeping all pivots gives the negated inverse, and their product is the determinant."""

        def entry(i: int, j: int) -> str:
            return f"p{min(i, j)}_{max(i, j)}"

        def sweep_entry(i: int, j: int) -> str:
            if k not in (i, j):
                return f"{entry(i, j)} - {entry(i, k)} * {entry(k, j)} / {entry(k, k)}"
            return f"{-1 if i == j else entry(i, j)} / {entry(k, k)}"

        updates = {entry(i, j): F.expr(sweep_entry(i, j)) for i, j in self._cells()}
        return updates | {"log_det": F.expr(f"log_det + ln({entry(k, k)})")}
