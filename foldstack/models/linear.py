"""Least-squares linear models.

A least-squares fit depends on the data only through its cross-product sums. One aggregation computes these
sufficient statistics for every model and fold, and excluding a fold only requires excluding its sums. A set of
cross-validated models therefore takes one pass over the table, whereas MLlib would need one pass per fit.

Each model's highest-cardinality categorical predictor is absorbed as a fixed effect: the other terms are fitted to
the within-level variation, and each level's effect is its mean residual. The fit is equivalent, but the absorbed
levels stay in Spark, so their cardinality is not limited.
"""

import random
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.concurrency import run_concurrently
from foldstack.functions.sqltext import to_aliased_columns, inline_rows, literal, quote
from foldstack.operators.cleaning import column_means
from foldstack.operators.correlation import pair_moments
from foldstack.operators.encoding import CategoryCodes, TooManyLevelsError, Vocabulary
from foldstack.operators.joins import broadcast_if_small
from foldstack.operators.splits import DEFAULT_NUM_FOLDS, HOLDOUT_FOLD, DEFAULT_SEED
from foldstack.sources.storage import checkpoint, read_json, write_json, write_tables
from foldstack.sources.tables import create_small_dataframe

# Maximum terms per formula, excluding the absorbed predictor. The linear system grows quadratically with this.
MAX_TERMS = 4_096

# Eigenvalues below this fraction of the largest eigenvalue are treated as exact collinearity.
_RANK_TOLERANCE = 1e-12

_INTERCEPT, _LABEL = 0, 1


@dataclass(frozen=True)
class Formula:
    """The predictors of a linear model. An intercept is always included."""

    categories: Sequence[str]
    numbers: Sequence[str]

    @property
    def predictors(self) -> list[str]:
        """The categorical predictors followed by the numeric predictors."""
        return [*self.categories, *self.numbers]


def sample_formulas(
    candidates: Formula,
    categories: int,
    numbers: int,
    count: int,
    seed: int = DEFAULT_SEED,
) -> list[Formula]:
    """Reproducibly sample ``count`` formulas with the given numbers of distinct categorical and numeric predictors."""
    rng = random.Random(seed)
    return [
        Formula(
            rng.sample(candidates.categories, categories),
            rng.sample(candidates.numbers, numbers),
        )
        for _ in range(count)
    ]


def _drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(" AND ".join(f"{quote(name)} IS NOT NULL" for name in columns))


def design_matrix(df: DataFrame, formula: Formula) -> tuple[DataFrame, list[str]]:
    """Drop rows with null predictors, add a ``design`` array column, and return the result with the term names.

    The array holds the intercept, one-hot encoded categoricals (first level dropped) and the numeric predictors.
    """
    complete_df = _drop_null_rows(df, formula.predictors)
    vocabulary = Vocabulary.fit(complete_df, formula.categories)
    terms = [("intercept", "1D")]
    for name in formula.categories:
        levels = vocabulary.present(name)[1:]
        terms += [
            (f"{name}_{level}", f"double({quote(name)} = {literal(level)})")
            for level in levels
        ]
    terms += [(name, f"double({quote(name)})") for name in formula.numbers]
    names, exprs = map(list, zip(*terms))
    return (
        complete_df.select(
            "*",
            F.expr(f"array({', '.join(exprs)})").alias(
                "design", metadata={"terms": names}
            ),
        ),
        names,
    )


def _solve_min_norm(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of the normal equations, given centred cross-product sums."""
    scale = np.sqrt(np.where(np.diag(xtx) > 0, np.diag(xtx), 1))
    eigenvalues, eigenvectors = np.linalg.eigh(xtx / np.outer(scale, scale))
    is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues.max(initial=0)
    range_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero] / scale[:, None]
    weights = (
        range_basis @ (range_basis.T @ (xty / scale) / eigenvalues[is_nonzero]) / scale
    )
    return weights - null_basis @ np.linalg.lstsq(null_basis, weights)[0]


@dataclass(frozen=True)
class LinearStack:
    """A fitted linear stacking model that predicts ``mean`` plus the weighted sum of the centred predictors."""

    mean: float | None
    weights: Mapping[str, float]
    centres: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, predictors: Sequence[str], label: str) -> Self:
        """Fit on the rows where ``label`` and all predictors are non-null.

        If the solution is not unique, the minimum-norm weights are used.
        """
        columns = [*predictors, label]
        pairs = (
            pair_moments(_drop_null_rows(df, columns), columns).where("n > 0").collect()
        )
        if not pairs:
            return cls(None, {}, {})
        products = np.zeros((len(columns), len(columns)))
        means = [0.0] * len(columns)
        for pair in pairs:
            means[pair.a] = pair.mean_a
            products[pair.a, pair.b] = products[pair.b, pair.a] = (
                0 if pair.correlation is None else pair.products
            )
        weights = _solve_min_norm(products[:-1, :-1], products[:-1, -1])
        return cls(
            means[-1],
            dict(zip(predictors, weights.tolist())),
            dict(zip(predictors, means)),
        )

    def prediction(self) -> Column:
        """Return the prediction column. It is null if any predictor is null or there were no training rows."""
        terms = (
            f"{literal(w)} * ({quote(name)} - {literal(self.centres[name])})"
            for name, w in self.weights.items()
        )
        return F.expr(" + ".join([f"double({literal(self.mean)})", *terms]))


def fit_linear_stack(df: DataFrame, predictors: Sequence[str], label: str) -> Column:
    """Fit a :class:`LinearStack` and return its prediction column."""
    return LinearStack.fit(df, predictors, label).prediction()


@dataclass(frozen=True)
class _TermLayout:
    """Maps input rows to formula terms: intercept, label, centred numeric predictors and categorical levels.

    All formulas share one schema; shorter formulas are padded with terms that can't affect the fit.
    """

    formulas: Sequence[Formula]
    codes: CategoryCodes
    means: Mapping[str, float]

    @property
    def numbers(self) -> dict[int, str]:
        """The column names of the numeric predictors, keyed by term index."""
        return {
            2 + i: f"number_{i}"
            for i in range(max(len(formula.numbers) for formula in self.formulas))
        }

    @property
    def levels(self) -> list[str]:
        """The columns holding the term index of the active level, one per non-absorbed categorical predictor."""
        return [
            f"level_{i}"
            for i in range(
                max(len(formula.categories) for formula in self.formulas) - 1
            )
        ]

    def centred(self, name: str) -> str:
        """Return a SQL expression that subtracts the mean from a numeric column."""
        return f"{quote(name)} - {literal(self.means.get(name, 0.0))}"

    def of(self, formula: Formula) -> tuple[dict[str, str], int]:
        """Return the SQL expression for each column, and the number of terms.

        The ``absorbed`` column holds the code of the highest-cardinality categorical predictor.
        """

        def code_sql(name: str | None) -> str:
            return (
                f"nvl2({quote(name)}, {quote(name + '_code')}, NULL)" if name else "0"
            )

        categories = sorted(formula.categories, key=self.codes.largest.get)
        exprs = dict(
            zip(
                self.numbers.values(),
                [*map(self.centred, formula.numbers), *["0D"] * len(self.numbers)],
            )
        )
        exprs["absorbed"], num_terms = code_sql(
            categories.pop() if categories else None
        ), 2 + len(self.numbers)
        for column, name in zip(self.levels, categories + [None] * len(self.levels)):
            exprs[column] = f"{num_terms} + {code_sql(name)}"
            num_terms += self.codes.largest.get(name, 0) + 1
        if num_terms > MAX_TERMS:
            raise TooManyLevelsError(
                f"{formula} has {num_terms} terms beside its largest category; the limit is {MAX_TERMS}"
            )
        return exprs, num_terms

    def table(self, df: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
        """Explode each row of ``df`` into one row of terms per ``model``."""
        rows = (
            {"model": str(model)} | self.of(formula)[0]
            for model, formula in enumerate(self.formulas)
        )
        return self.codes.with_codes(df).select(*keep, inline_rows(rows))


def _cells(df: DataFrame, label: str, layout: _TermLayout, folds: int) -> DataFrame:
    """Aggregate the numeric terms' cross-products into ``sum_<i>_<j>`` for each combination of levels.

    Each aggregate is repeated for every fit that uses it. A fit is keyed by its ``model`` and excluded ``fold``.
    """
    exprs = {_INTERCEPT: "1D", _LABEL: "centred_label"} | layout.numbers
    terms_df = layout.table(
        df, ["fold", F.expr(f"{layout.centred(label)} AS centred_label")]
    )
    terms_df = _drop_null_rows(
        terms_df.where(f"fold <> {HOLDOUT_FOLD}"),
        [*list(exprs.values())[1:], "absorbed", *layout.levels],
    )
    sums = {
        f"sum_{i}_{j}": f"sum({exprs[i]} * {exprs[j]})"
        for i, j in combinations_with_replacement(exprs, 2)
    }
    stats_df = checkpoint(
        terms_df.groupBy("model", "fold", "absorbed", *layout.levels).agg(
            *to_aliased_columns(sums)
        )
    )
    return stats_df.withColumn(
        "fold", F.expr(f"explode(array_remove(sequence(1, {folds}), int(fold)))")
    )


def _compute_cross_products(stats_df: DataFrame, layout: _TermLayout) -> pd.DataFrame:
    """Compute the ``total`` cross-product and its component ``between`` absorbed levels, per fit and terms ``i <= j``."""
    term_indices = [_INTERCEPT, _LABEL, *layout.numbers]
    count_col = f"sum_{_INTERCEPT}_{_INTERCEPT}"
    entries = [
        (i, j, f"sum_{i}_{j}")
        for i, j in combinations_with_replacement(term_indices, 2)
    ]
    entries += [
        (i, level, f"sum_{_INTERCEPT}_{i}")
        for i in term_indices
        for level in layout.levels
    ]
    entries += [
        (*pair, count_col) for pair in combinations_with_replacement(layout.levels, 2)
    ]
    long_df = stats_df.select(
        "model",
        "fold",
        "absorbed",
        inline_rows({"i": i, "j": j, "total": s} for i, j, s in entries),
    )

    by_level = long_df.where(f"i = {_INTERCEPT}").groupBy(
        "model", "fold", "absorbed", "j"
    )
    sums_df = by_level.agg(F.sum("total").alias("total"))
    level_aggs = to_aliased_columns(
        {
            "size": f"sum(total) FILTER (WHERE j = {_INTERCEPT})",
            "sums": "collect_list(struct(j, total))",
        }
    )
    pairs_df = (
        sums_df.groupBy("model", "fold", "absorbed")
        .agg(*level_aggs)
        .selectExpr("*", "explode(sums) AS a")
    )
    pairs_df = pairs_df.selectExpr("*", "explode(sums) AS b").where("a.j <= b.j")
    between_sql = "a.total * b.total / size AS between"
    between_df = pairs_df.selectExpr(
        "model", "fold", "a.j AS i", "b.j AS j", "0D AS total", between_sql
    )
    combined_df = (
        long_df.drop("absorbed")
        .withColumn("between", F.lit(0.0))
        .unionByName(between_df)
    )
    total_aggs = to_aliased_columns({"total": "sum(total)", "between": "sum(between)"})
    return (
        combined_df.groupBy("model", "fold", "i", "j")
        .agg(*total_aggs)
        .toArrow()
        .to_pandas()
    )


def _solve_weights(entries: pd.DataFrame, num_terms: int) -> np.ndarray:
    """Solve for all term weights from one fit's cross-product sums. Unseen levels get weight 0."""
    sums, within = np.zeros((2, num_terms, num_terms))
    i = entries["i"].to_numpy(int)
    j = entries["j"].to_numpy(int)
    sums[i, j] = entries["total"]
    within[i, j] = within[j, i] = entries["total"] - entries["between"]
    varying_terms = [
        term
        for term in range(2, num_terms)
        if within[term, term] > _RANK_TOLERANCE * sums[term, term]
    ]
    weights = np.zeros(num_terms)
    weights[varying_terms] = _solve_min_norm(
        within[np.ix_(varying_terms, varying_terms)], within[varying_terms, _LABEL]
    )
    means = sums[_INTERCEPT] / max(sums[_INTERCEPT, _INTERCEPT], 1)
    weights[_INTERCEPT] = means[_LABEL] - weights @ means
    return weights


def _fit_weights(stats_df: DataFrame, layout: _TermLayout, folds: int) -> DataFrame:
    """Return one row per ``model`` and ``fold`` with its fitted ``weights`` (at most ``MAX_TERMS`` values)."""
    entries = _compute_cross_products(stats_df, layout)
    weight_rows = []
    for model, formula in enumerate(layout.formulas):
        model_entries, (_, num_terms) = entries[entries["model"] == model], layout.of(
            formula
        )
        by_fold = {
            fold: _solve_weights(
                model_entries[model_entries["fold"] == fold], num_terms
            )
            for fold in range(1, folds + 1)
        }
        # For a linear model, averaging the weights is equivalent to averaging the predictions.
        by_fold[HOLDOUT_FOLD] = np.mean(list(by_fold.values()), axis=0)
        weight_rows += [(model, fold, weights) for fold, weights in by_fold.items()]
    return create_small_dataframe(
        stats_df.sparkSession, weight_rows, "model int, fold int, weights array<double>"
    )


def _compute_fixed_effects(
    stats_df: DataFrame, weights_df: DataFrame, layout: _TermLayout, folds: int
) -> DataFrame:
    """Compute the fixed ``effect`` of each ``absorbed`` level per fit. The holdout gets the mean across folds."""
    count_col = f"sum_{_INTERCEPT}_{_INTERCEPT}"
    fitted_terms = [
        f"weights[{index}] * sum_{_INTERCEPT}_{index}"
        for index in (_INTERCEPT, *layout.numbers)
    ]
    fitted_terms += [f"weights[{level}] * {count_col}" for level in layout.levels]
    residual_sql = f"sum(sum_{_INTERCEPT}_{_LABEL} - ({' + '.join(fitted_terms)})) / sum({count_col}) AS effect"
    joined_df = stats_df.join(F.broadcast(weights_df), ["model", "fold"])
    effects_df = joined_df.groupBy("model", "fold", "absorbed").agg(
        F.expr(residual_sql)
    )
    contributions = [
        {"fold": "fold", "effect": "effect"},
        {"fold": str(HOLDOUT_FOLD), "effect": f"effect / {folds}"},
    ]
    contributions_df = effects_df.select(
        "model", "absorbed", inline_rows(contributions)
    )
    return contributions_df.groupBy("model", "fold", "absorbed").agg(
        F.sum("effect").alias("effect")
    )


@dataclass(frozen=True)
class LinearModels:
    """Linear models with one fit per formula and excluded fold. Handles collinear categoricals and unseen levels."""

    label: str
    terms: _TermLayout
    weights: DataFrame
    effects: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str,
        formulas: Sequence[Formula],
        folds: int = DEFAULT_NUM_FOLDS,
    ) -> Self:
        """Fit on a DataFrame with a ``fold`` column. Each model skips rows where any of its predictors is null."""
        numeric_cols = sorted({label}.union(*(formula.numbers for formula in formulas)))
        codes, means = run_concurrently(
            df.sparkSession,
            lambda: CategoryCodes.fit(
                df, sorted(set().union(*(formula.categories for formula in formulas)))
            ),
            lambda: column_means(df.where(f"fold <> {HOLDOUT_FOLD}"), numeric_cols),
        )
        layout = _TermLayout(formulas, codes, means)
        stats_df = _cells(df, label, layout, folds)
        weights_df = _fit_weights(stats_df, layout, folds)
        return cls(
            label,
            layout,
            weights_df,
            _compute_fixed_effects(stats_df, weights_df, layout, folds),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted models and their category encodings."""
        self.terms.codes.save(spark, folder)
        write_tables({"weights": self.weights, "effects": self.effects}, folder)
        metadata = {
            "label": self.label,
            "formulas": list(map(asdict, self.terms.formulas)),
            "means": self.terms.means,
        }
        write_json(spark, f"{folder}/formulas.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load models written by :meth:`save`."""
        metadata = read_json(spark, f"{folder}/formulas.json")
        layout = _TermLayout(
            [Formula(**f) for f in metadata["formulas"]],
            CategoryCodes.load(spark, folder),
            metadata["means"],
        )
        return cls(
            metadata["label"],
            layout,
            *(
                spark.read.parquet(f"{folder}/{name}")
                for name in ("weights", "effects")
            ),
        )

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return ``model`` (the formula index), the ``keep`` columns, ``fold`` and ``prediction`` per row and formula.

        Predictions are out-of-fold; holdout rows get the mean across all fits. The prediction is null if any of
        the model's predictors is null.
        """
        term_exprs = [
            literal(self.terms.means.get(self.label, 0.0)),
            f"weights[{_INTERCEPT}]",
        ]
        term_exprs += ["nvl2(absorbed, coalesce(effect, 0D), NULL)"]
        term_exprs += [
            f"weights[{index}] * {column}"
            for index, column in self.terms.numbers.items()
        ]
        term_exprs += [f"weights[{level}]" for level in self.terms.levels]
        passthrough_cols = [*map(quote, keep), "fold"]
        effects_df = broadcast_if_small(self.effects)
        joined_df = self.terms.table(df, passthrough_cols).join(
            effects_df, ["model", "fold", "absorbed"], "left"
        )
        joined_df = joined_df.join(F.broadcast(self.weights), ["model", "fold"])
        return joined_df.selectExpr(
            "model", *passthrough_cols, f"{' + '.join(term_exprs)} AS prediction"
        )


def cross_validate_linear(
    df: DataFrame,
    key: str,
    label: str,
    formulas: Sequence[Formula],
    folds: int = DEFAULT_NUM_FOLDS,
) -> DataFrame:
    """Fit :class:`LinearModels` and return out-of-fold predictions for ``df``, keeping ``key`` and ``label``."""
    return LinearModels.fit(df, label, formulas, folds).predict(df, [key, label])
