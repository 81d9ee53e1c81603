"""L2-regularized logistic regression for stacking, with few predictors but many penalty strengths and folds.

All fits are optimized together. Each Newton step is a single pass in which tasks sum the loss, gradient and
Hessian of every fit, so sixty fits take about ten passes instead of the thousands that separate MLlib fits need.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstack.functions.sqltext import literal, quote
from foldstack.operators.splits import DEFAULT_NUM_FOLDS

# Candidate inverse regularization strengths: ten log-spaced values from 1e-4 to 1e4.
PENALTY_GRID = tuple(10 ** (-4 + 8 * step / 9) for step in range(10))

_MAX_PASSES = 100
_STEP_TOLERANCE = 1e-7
_NO_FOLD = -1


@dataclass(frozen=True)
class LogisticFit:
    """A fit minimizing ``c`` times the total log loss plus half the squared weights. The intercept is not penalised."""

    c: float
    intercept: float
    weights: Sequence[float]
    objective: float

    def probability(self, predictors: Sequence[str]) -> Column:
        """Return a column with the predicted probability of label 1."""
        terms = (
            f"{literal(weight)} * {quote(name)}"
            for name, weight in zip(predictors, self.weights)
        )
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([literal(self.intercept), *terms])})))"
        )


def _compute_loss_terms(
    df: DataFrame, coefs: np.ndarray, excluded_folds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the total log loss, gradient and Hessian for each coefficient vector, skipping its excluded fold."""
    num_fits, num_coefs = coefs.shape

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_fits, 1 + num_coefs + num_coefs * num_coefs))
        for batch in batches:
            fold, label, *features = (column.to_numpy() for column in batch.columns)
            design = np.stack([np.ones(len(label)), *features])
            for total, coef, excluded_fold in zip(totals, coefs, excluded_folds):
                train_mask = fold != excluded_fold
                margin = coef @ design
                odds = np.exp(-np.abs(margin))
                probability = np.where(margin > 0, 1, odds) / (1 + odds)
                total[0] += train_mask @ (
                    np.log1p(odds) + np.maximum(margin, 0) - label * margin
                )
                total[1 : 1 + num_coefs] += design @ (
                    train_mask * (probability - label)
                )
                total[1 + num_coefs :] += (
                    (design * (train_mask * odds / (1 + odds) ** 2)) @ design.T
                ).ravel()
        yield pa.RecordBatch.from_pydict(
            {"place": np.arange(totals.size), "total": totals.ravel()}
        )

    aggregated = (
        df.mapInArrow(sum_batches, "place bigint, total double")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    totals = aggregated.sort_by("place").column(1).to_numpy().reshape(num_fits, -1)
    return (
        totals[:, 0],
        totals[:, 1 : 1 + num_coefs],
        totals[:, 1 + num_coefs :].reshape(num_fits, num_coefs, num_coefs),
    )


def _minimize(
    df: DataFrame, problems: Sequence[tuple[float, int]], base_rate: float
) -> list[LogisticFit]:
    """Fit each (``c``, excluded fold) pair with Newton's method, halving any step that increases the objective."""
    c_values, excluded_folds = map(np.array, zip(*problems))
    penalty_mask = np.array([0.0] + [1.0] * (len(df.columns) - 2))
    coefs = np.tile(
        (1 - penalty_mask) * np.log(base_rate / (1 - base_rate)), (len(problems), 1)
    )
    steps = np.zeros_like(coefs)
    objectives = np.full(len(problems), np.inf)
    active = np.arange(len(problems))
    for _ in range(_MAX_PASSES):
        trials = coefs[active] + steps[active]
        for i, trial, loss, gradient, hessian in zip(
            active, trials, *_compute_loss_terms(df, trials, excluded_folds[active])
        ):
            objective = c_values[i] * loss + penalty_mask @ trial**2 / 2
            if objective > objectives[i] * (1 + 1e-12):
                steps[i] /= 2
                continue
            coefs[i], objectives[i] = trial, objective
            regularized_hessian = c_values[i] * hessian + np.diag(penalty_mask)
            steps[i] = -np.linalg.solve(
                regularized_hessian, c_values[i] * gradient + penalty_mask * trial
            )
        active = np.flatnonzero(np.abs(steps).max(axis=1) > _STEP_TOLERANCE)
        if not active.size:
            solutions = zip(
                c_values.tolist(), (coefs + steps).tolist(), objectives.tolist()
            )
            return [
                LogisticFit(c, coef[0], coef[1:], objective)
                for c, coef, objective in solutions
            ]
    raise ArithmeticError(
        f"{active.size} logistic fits did not converge in {_MAX_PASSES} passes"
    )


def _select_as_doubles(
    df: DataFrame, fold_sql: str, label: str, predictors: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        f"{fold_sql} AS _fold",
        *(f"double({quote(name)})" for name in [label, *predictors]),
    )


def fit_regularization_path(
    df: DataFrame,
    predictors: Sequence[str],
    label: str,
    grid: Sequence[float] = PENALTY_GRID,
) -> list[LogisticFit]:
    """Fit one model per ``c`` in ``grid``. Return an empty list unless both classes are present.

    ``df`` must have 0/1 labels and no nulls. It is scanned on every pass, so it should be checkpointed.
    """
    base_rate = df.agg(F.avg(quote(label))).first()[0]
    if base_rate in (None, 0, 1):
        return []
    return _minimize(
        _select_as_doubles(df, "0", label, predictors),
        [(c, _NO_FOLD) for c in grid],
        base_rate,
    )


def _sum_fold_accuracies(
    df: DataFrame,
    predictors: Sequence[str],
    label: str,
    fits_by_fold: Sequence[Sequence[LogisticFit]],
) -> list[Fraction]:
    """Sum each candidate's accuracy across folds, using exact fractions so that rounding can't break ties."""
    coefs_sql = literal(
        [[[fit.intercept, *fit.weights] for fit in fits] for fits in fits_by_fold]
    )
    margin_sql = " + ".join(
        [
            "_point[0]",
            *(f"_point[{i + 1}] * {quote(name)}" for i, name in enumerate(predictors)),
        ]
    )
    candidates_df = df.selectExpr(
        "*", f"posexplode({coefs_sql}[fold - 1]) AS (_candidate, _point)"
    )
    correct_agg = F.count_if(F.expr(f"({margin_sql} > 0) = ({quote(label)} = 1)"))
    accuracies = [Fraction()] * len(fits_by_fold[0])
    for candidate, _, num_correct, num_rows in (
        candidates_df.groupBy("_candidate", "fold")
        .agg(correct_agg, F.count("*"))
        .collect()
    ):
        accuracies[candidate] += Fraction(num_correct, num_rows)
    return accuracies


def fit_by_accuracy(
    df: DataFrame,
    predictors: Sequence[str],
    label: str,
    grid: Sequence[float] = PENALTY_GRID,
    folds: int = DEFAULT_NUM_FOLDS,
) -> LogisticFit | None:
    """Return the full-data fit for the ``c`` with the best cross-validated accuracy; ties go to the smallest ``c``.

    ``df`` must meet the requirements of :func:`fit_regularization_path` and have stratified folds in ``fold``.
    Return ``None`` if either class has fewer rows than there are folds.
    """
    positives, total = df.selectExpr(
        f"count_if({quote(label)} = 1)", "count(1)"
    ).first()
    if min(positives, total - positives) < folds:
        return None
    grid, fold_ids = sorted(grid), range(1, folds + 1)
    problems = [(c, fold) for c in grid for fold in (_NO_FOLD, *fold_ids)]
    fits = dict(
        zip(
            problems,
            _minimize(
                _select_as_doubles(df, "fold", label, predictors),
                problems,
                positives / total,
            ),
        )
    )
    accuracies = _sum_fold_accuracies(
        df, predictors, label, [[fits[c, fold] for c in grid] for fold in fold_ids]
    )
    return fits[grid[accuracies.index(max(accuracies))], _NO_FOLD]
