"""Train a gradient-boosted tree model with early stopping.

The trees match MLlib's gradient boosting, with the same bins, losses, splits and seeded samples. MLlib can't add
trees to an existing model and caches four bytes per feature per row, so this module trains on
:class:`~foldstack.models.binned_rows.BinnedRows` instead.

Input DataFrames have ``label`` and ``features`` columns; see :class:`~foldstack.models.inputs.FeatureLayout`.
When several fits share a DataFrame, pass its :func:`~foldstack.models.subsets.subsets` so it is scanned only once.
"""

import math
import sys
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.models.binned_rows import BinnedRows
from foldstack.models.binning import BinEdges, fit_bin_edges, to_bins
from foldstack.models.draws import sample_features
from foldstack.models.subsets import Subset, as_matrix, as_subset
from foldstack.models.trees import Node, grow_tree, predict_tree, get_split_features
from foldstack.sources.storage import read_json, write_json

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLASSIFICATION = "classification"
REGRESSION = "regression"
METRICS = {CLASSIFICATION: ("logloss", "auc"), REGRESSION: ("rmse", "mae")}

_LOSSES = {
    "logloss": lambda labels, margins: np.logaddexp(0, (2 - 4 * labels) * margins),
    "rmse": lambda labels, margins: (labels - margins) ** 2,
    "mae": lambda labels, margins: np.abs(labels - margins),
}
# Batches are buffered for scoring until they reach this many rows or this many cells.
_SCORED_ROWS, _SCORED_CELLS = 2**17, 2**22


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for an ensemble of up to ``trees`` trees.

    If ``patience`` is set, training stops once that many consecutive trees have together improved the validation
    ``metric`` by no more than the fraction ``min_gain``, and the ensemble is truncated to its best iteration.
    ``column_sample`` applies per split. ``expected_trees`` is accepted for backward compatibility but has no effect,
    since trees are added incrementally.
    """

    task: str
    trees: int
    learning_rate: float
    max_depth: int
    metric: str | None = None
    patience: int | None = None
    min_gain: float = 0.0
    expected_trees: int | None = None
    column_sample: float = 1.0
    row_sample: float = 1.0
    min_leaf_rows: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if self.task not in METRICS:
            raise ValueError(f"task must be one of {list(METRICS)}, not {self.task!r}")
        if (self.patience or self.metric) and self.metric not in METRICS[self.task]:
            raise ValueError(
                f"Early stopping needs a metric among {METRICS[self.task]}, not {self.metric!r}"
            )
        if not all(
            0 < fraction <= 1 for fraction in (self.column_sample, self.row_sample)
        ):
            raise ValueError(
                "column_sample and row_sample must be above 0 and at most 1"
            )
        if (
            min(self.trees, self.learning_rate, self.min_leaf_rows) <= 0
            or self.max_depth < 0
        ):
            raise ValueError(
                "trees, learning_rate and min_leaf_rows must be positive, and max_depth at least 0"
            )


@dataclass(frozen=True)
class TreeModel:
    """Trees and their bin edges. Tree outputs sum to the margin: the prediction, or half a classifier's log odds."""

    task: str
    edges: BinEdges
    trees: Sequence[Node]

    @property
    def getNumTrees(self) -> int:
        """Number of trees in the ensemble, named to match the MLlib API."""
        return len(self.trees)

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        write_json(
            SparkSession.active(),
            f"{path}/trees.json",
            {"edges": self.edges, "trees": self.trees},
        )


def _compute_targets(
    task: str, first: bool, labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return training targets: the labels for the first tree, and the negative loss gradient for later trees."""
    if (
        first
        and not (
            np.isfinite(labels) if task == REGRESSION else np.isin(labels, (0, 1))
        ).all()
    ):
        raise ValueError("Labels must be finite, and a classifier's must be 0 or 1")
    if task == REGRESSION:
        return labels - margins
    signs = 2 * labels - 1
    return signs if first else 4 * signs / (1 + np.exp(2 * signs * margins))


def _grow_ensemble(
    trees: Sequence[Node], length: int, rows: BinnedRows, settings: BoostingConfig
) -> list[Node]:
    """Return a copy of the ensemble extended to ``length`` trees."""
    trees = list(trees)
    num_features = len(rows.packing.sizes)
    while len(trees) < length:
        seed = settings.seed + len(trees)
        weight = settings.learning_rate if trees else 1.0
        compute_totals = partial(
            rows.totals,
            trees,
            partial(_compute_targets, settings.task, not trees),
            settings.row_sample,
            seed,
        )
        samples = sample_features(
            seed, num_features, math.ceil(settings.column_sample * num_features)
        )
        trees.append(
            grow_tree(
                compute_totals,
                rows.packing,
                samples,
                settings.max_depth,
                settings.min_leaf_rows,
                weight,
            )
        )
    return trees


def _compute_staged_errors(
    rows: BinnedRows, trees: Sequence[Node], start: int, metric: str
) -> list[float]:
    errors = (
        1 - rows.aucs(trees, start)
        if metric == "auc"
        else rows.mean_losses(trees, start, _LOSSES[metric])
    )
    return (np.sqrt(errors) if metric == "rmse" else errors).tolist()


def evaluate_each_iteration(
    model: TreeModel, rows: DataFrame | Subset, metric: str
) -> list[float]:
    """Return the error on ``rows`` after each boosting iteration. For ``auc``, the error is 1 - AUC."""
    with as_subset(rows) as subset, BinnedRows(subset, model.edges) as binned:
        return _compute_staged_errors(binned, model.trees, 0, metric)


def find_early_stop(
    errors: Sequence[float], patience: int, min_gain: float = 0.0
) -> tuple[int, int | None]:
    """Return the 1-based best and stopping iterations. The latter is ``None`` if early stopping never triggers."""
    best_iteration = last_improvement = 1
    for iteration, error in enumerate(errors, start=1):
        if error < errors[best_iteration - 1]:
            best_iteration = iteration
        if error < (1 - min_gain) * errors[last_improvement - 1]:
            last_improvement = iteration
        if iteration - last_improvement >= patience:
            return best_iteration, iteration
    return best_iteration, None


def grow_with_early_stopping(
    train: DataFrame | Subset,
    valid: DataFrame | Subset,
    settings: BoostingConfig,
    tree_counts: list[int] | None = None,
) -> tuple[TreeModel, list[float]]:
    """Train until early stopping or the tree limit, and return the model and its per-iteration validation errors.

    New trees are evaluated at the earliest iteration where training could stop, so no tree is retrained or wasted. If
    ``valid`` is empty, ``train`` is used instead. The number of trees trained is appended to ``tree_counts``, if given.
    """
    patience = settings.patience or settings.trees
    trees = []
    errors = []
    with as_subset(train) as train_set, as_subset(valid) as valid_set:
        edges, num_trees = fit_bin_edges(train_set, settings.seed), min(
            1 + patience, settings.trees
        )
        with BinnedRows(train_set, edges) as train_rows, BinnedRows(
            valid_set if valid_set.size else train_set, edges
        ) as valid_rows:
            while len(trees) < num_trees:
                trees = _grow_ensemble(trees, num_trees, train_rows, settings)
                errors += _compute_staged_errors(
                    valid_rows, trees, len(errors), settings.metric
                )
                _, earliest_stop = find_early_stop(
                    errors + [math.inf] * patience, patience, settings.min_gain
                )
                num_trees = min(earliest_stop, settings.trees)
    if tree_counts is not None:
        tree_counts.append(num_trees)
    return TreeModel(settings.task, edges, trees), errors


def truncate_model(model: TreeModel, length: int) -> TreeModel:
    """Return a copy of the model with only its first ``length`` trees."""
    return replace(model, trees=model.trees[:length])


def fit_trees(
    train: DataFrame | Subset,
    valid: DataFrame | Subset,
    settings: BoostingConfig,
    tree_counts: list[int] | None = None,
) -> TreeModel:
    """Fit on ``train``. With early stopping, truncate to the best iteration on ``valid`` (``train`` if it is empty)."""
    if not settings.patience:
        with as_subset(train) as subset, BinnedRows(
            subset, edges := fit_bin_edges(subset, settings.seed)
        ) as rows:
            return TreeModel(
                settings.task, edges, _grow_ensemble([], settings.trees, rows, settings)
            )
    model, errors = grow_with_early_stopping(train, valid, settings, tree_counts)
    return truncate_model(model, errors.index(min(errors)) + 1)


def load_trees(path: str, task: str) -> TreeModel:
    """Load a saved model."""
    return TreeModel(task, **read_json(SparkSession.active(), f"{path}/trees.json"))


def _predictions(
    task: str, edges: BinEdges, trees: Sequence[Node], values: np.ndarray
) -> np.ndarray:
    get_bins = cache(lambda feature: to_bins(values[:, feature], edges[feature]))
    margins = sum(
        (predict_tree(tree, get_bins) for tree in trees), np.zeros(len(values))
    )
    return margins if task == REGRESSION else 1 / (1 + np.exp(-2 * margins))


def with_prediction(df: DataFrame, model: TreeModel, name: str) -> DataFrame:
    """Add the model's prediction as column ``name``. For a classifier, this is the probability of label 1."""
    task = model.task
    edges = model.edges
    trees = model.trees

    @F.arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _predictions(task, edges, trees, as_matrix(vectors, len(edges)))
        )

    return df.withColumn(name, predict(vector_to_array("features")))


def _coalesce_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Merge (vectors, folds) batches into larger ones to amortize the fixed per-batch overhead of each tree split."""
    buffer, num_rows, num_cells = [], 0, 0
    for vectors, folds in batches:
        buffer.append((vectors, folds))
        num_rows = num_rows + len(vectors)
        num_cells = num_cells + len(vectors.flatten())
        if num_rows >= _SCORED_ROWS or num_cells >= _SCORED_CELLS:
            merged = tuple(map(pa.concat_arrays, zip(*buffer)))
            buffer = []
            num_rows = 0
            num_cells = 0
            yield merged
    if buffer:
        yield tuple(map(pa.concat_arrays, zip(*buffer)))


def fold_predictions(
    members: Sequence[Mapping[int, TreeModel]], holdout: int
) -> Column:
    """Return an array column of each member's out-of-fold prediction, or its mean across folds for ``holdout`` rows.

    Vectors are sent to Python once for all members, and each model scores only its own ``fold`` and the holdout rows.
    """
    scorers = [
        {
            fold: partial(_predictions, m.task, m.edges, m.trees)
            for fold, m in member.items()
        }
        for member in members
    ]

    def score_batch(vectors: pa.Array, folds: pa.Array) -> pa.Array:
        folds = folds.to_numpy(zero_copy_only=False)
        totals = np.zeros((len(vectors), len(scorers)))
        for fold in scorers[0]:
            if (
                row_indices := np.flatnonzero((folds == fold) | (folds == holdout))
            ).size:
                values = as_matrix(vectors, len(vectors[0]))[row_indices]
                totals[row_indices] += np.column_stack(
                    [fold_scorers[fold](values) for fold_scorers in scorers]
                )
        totals[folds == holdout] /= len(scorers[0])
        return pa.ListArray.from_arrays(
            np.arange(len(totals) + 1) * len(scorers), totals.ravel()
        )

    @F.arrow_udf("array<double>")
    def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vectors, folds in _coalesce_batches(batches):
            yield score_batch(vectors, folds)

    return predict(vector_to_array("features"), "fold")


def split_counts(model: TreeModel, features: Sequence[str]) -> Counter[str]:
    """Count the model's splits on each feature. ``features`` lists the names in layout order."""
    return Counter(
        features[feature]
        for tree in model.trees
        for feature in get_split_features(tree)
    )
