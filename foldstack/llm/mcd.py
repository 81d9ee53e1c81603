"""Per-group minimum covariance determinant (MCD) estimation, using only built-in Spark functions.

A group's estimate is the mean and covariance of its most concentrated subset of points, which makes it robust to
outliers. It is computed with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select the points closest
to the current estimate, re-estimate from them, and stop when the determinant no longer decreases. Two initializations
run in parallel, the coordinate-wise median and the classical estimate, and the one with the smaller determinant is kept.

Each step is one aggregation. Moments are summed into narrow distance bins (shells), which are then accumulated in order
of increasing distance, so no task has to hold or sort a group's points, however large the group is.

Input rows have a ``group`` and ``x``, an array of doubles. An estimate consists of a ``center`` and the Cholesky
``factor`` of the covariance, stored as a packed lower triangle in row-major order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldstack.functions.sqltext import to_aliased_columns, literal
from foldstack.llm.corpus import with_join_hint
from foldstack.sources.storage import checkpoint

_SHELLS_PER_DOUBLING = 16


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF at ``value`` using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    terms = range(int(2 * value) + 50)
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _triangular_index(row: int, column: int) -> int:
    return row * (row + 1) // 2 + column


def _array_sql(elements) -> str:
    return f"array({', '.join(elements)})"


@dataclass(frozen=True)
class Mcd:
    """MCD estimator for points with one dimension per entry of ``min_spreads``.

    The square of each entry is added to that dimension's variance. This keeps the covariance nonsingular when most
    points are identical, and sets how much deviation is considered normal. ``support`` is the fraction of points used
    for the estimate.
    """

    min_spreads: Sequence[float]
    support: float = 0.6
    min_points: int = 30
    max_steps: int = 20
    tolerance: float = 0.05

    @property
    def _axes(self) -> range:
        return range(len(self.min_spreads))

    @property
    def _cells(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]

    def estimate_bytes(self, num_groups: int) -> int:
        """Return the approximate size in bytes of the estimates for ``num_groups`` groups."""
        return num_groups * (8 * (len(self._cells) + len(self._axes)) + 100)

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add ``distance``, the squared Mahalanobis distance of ``x`` from the estimate in the same row."""
        whitened = {}
        for i in self._axes:
            prior_terms = "".join(
                f" - factor[{_triangular_index(i, j)}] * z{j}" for j in range(i)
            )
            whitened[f"z{i}"] = (
                f"(x[{i}] - center[{i}]{prior_terms}) / factor[{_triangular_index(i, i)}]"
            )
        distance = " + ".join(f"{z} * {z}" for z in whitened)
        return (
            df.select("*", *to_aliased_columns(whitened))
            .withColumn("distance", F.expr(distance))
            .drop(*whitened)
        )

    def _from_moments(self, moments: DataFrame) -> DataFrame:
        """Compute estimates from each row's first moments ``m<i>`` and raw second moments ``m<i>_<j>``.

        Trimming a normal distribution shrinks its covariance by a known factor, so a consistency correction is applied.
        """
        dof = len(self._axes)
        correction = self.support / chi_square_cdf(
            chi_square_quantile(self.support, dof), dof + 2
        )
        factor = {}
        for i, j in self._cells:
            covariance = f"{literal(correction)} * (m{i}_{j} - m{i} * m{j})"
            residual = covariance + "".join(f" - f{i}_{k} * f{j}_{k}" for k in range(j))
            min_variance = literal(float(self.min_spreads[i]) ** 2)
            factor[f"f{i}_{j}"] = (
                f"sqrt({residual} + {min_variance})"
                if i == j
                else f"({residual}) / f{j}_{j}"
            )
        return moments.select("*", *to_aliased_columns(factor)).selectExpr(
            "group",
            "start",
            f"{_array_sql(f'm{i}' for i in self._axes)} AS center",
            f"{_array_sql(factor)} AS factor",
            f"2 * ({' + '.join(f'ln(f{i}_{i})' for i in self._axes)}) AS log_determinant",
            "previous",
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial diagonal estimates, median/IQR and mean/stddev, for each group with enough points."""
        aggregates = {"size": "count(*)"}
        for i in self._axes:
            aggregates[f"q{i}"] = (
                f"percentile_approx(x[{i}], array(0.25, 0.5, 0.75), 200)"
            )
            aggregates[f"mean{i}"], aggregates[f"sd{i}"] = (
                f"avg(x[{i}])",
                f"stddev_pop(x[{i}])",
            )

        def build_estimate(start_id: int, center: str, scale: str) -> str:
            scales = [
                f"hypot({scale.format(i)}, {literal(float(self.min_spreads[i]))})"
                for i in self._axes
            ]
            factor = _array_sql(scales[i] if i == j else "0D" for i, j in self._cells)
            return f"struct({start_id} AS start, {_array_sql(map(center.format, self._axes))} AS center, {factor} AS factor)"

        estimates_sql = _array_sql(
            [
                build_estimate(0, "q{0}[1]", "(q{0}[2] - q{0}[0]) / 1.349"),
                build_estimate(1, "mean{0}", "sd{0}"),
            ]
        )
        groups = (
            points.groupBy("group")
            .agg(*to_aliased_columns(aggregates))
            .filter(F.col("size") >= self.min_points)
        )
        return groups.selectExpr(
            "group", f"inline({estimates_sql})", "double('inf') AS log_determinant"
        )

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step. The distance bin that crosses the support threshold gets a fractional weight."""
        terms = {f"m{i}": f"x[{i}]" for i in self._axes} | {
            f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in self._cells
        }
        group_keys = ["group", "start", "previous"]
        current = estimates.selectExpr(
            "group", "start", "center", "factor", "log_determinant AS previous"
        )
        distances = self.with_distance(points.join(current, "group"))
        bins = distances.groupBy(
            *group_keys,
            F.expr(f"floor({_SHELLS_PER_DOUBLING} * log2(distance + 0.01)) AS shell"),
        ).agg(
            F.expr("count(*) AS size"),
            *to_aliased_columns({name: f"sum({term})" for name, term in terms.items()}),
        )
        support_size = f"{literal(float(self.support))} * sum(size) OVER (PARTITION BY group, start)"
        preceding_size = (
            "sum(size) OVER (PARTITION BY group, start ORDER BY shell) - size"
        )
        weighted = bins.withColumn(
            "weight",
            F.expr(
                f"greatest(0D, least(1D, ({support_size} - ({preceding_size})) / size))"
            ),
        )
        means = to_aliased_columns(
            {name: f"sum(weight * {name}) / sum(weight * size)" for name in terms}
        )
        return self._from_moments(weighted.groupBy(*group_keys).agg(*means))

    def fit(self, points: DataFrame) -> DataFrame:
        """Return ``group``, ``center`` and ``factor`` for each group of at least ``min_points``, with a join hint.

        ``points`` is scanned once per step, so it should be materialized.
        """
        estimates = checkpoint(self._starts(points))
        size_bytes = self.estimate_bytes(estimates.count())
        for _ in range(self.max_steps):
            estimates = checkpoint(
                self._concentrate(points, with_join_hint(estimates, size_bytes))
            )
            if estimates.filter(
                F.col("previous") - F.col("log_determinant") > self.tolerance
            ).isEmpty():
                break
        best = F.min_by(
            F.struct("center", "factor"), F.struct("log_determinant", "start")
        ).alias("best")
        return with_join_hint(
            checkpoint(estimates.groupBy("group").agg(best).select("group", "best.*")),
            size_bytes,
        )
