"""Cross-validated boosted trees.

MLlib's ``CrossValidator`` keeps only metrics, but stacking needs predictions: out-of-fold predictions for training
rows, and the mean across all fold models for all other rows.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.concurrency import map_concurrently
from foldstack.models.boosting import (
    BoostingConfig,
    TreeModel,
    fit_trees,
    fold_predictions,
    load_trees,
    split_counts,
    with_prediction,
)
from foldstack.models.inputs import FeatureLayout
from foldstack.models.subsets import Subset, subsets
from foldstack.operators.columns import get_display_names, with_sql_columns
from foldstack.operators.splits import DEFAULT_NUM_FOLDS, HOLDOUT_FOLD, stable_holdout
from foldstack.sources.storage import (
    exists,
    publishing,
    read_json,
    validate_resume_arguments,
)
from foldstack.sources.tables import create_small_dataframe

FoldRows = Mapping[int, tuple[Subset, Subset]]

# Cache budget shared by concurrent fits, and the per-row overhead of the label and margin, both in cells.
_CACHED_CELLS, _ROW_CELLS = 2**32, 32


def fits_at_once(rows: Subset, most: int = 10) -> int:
    """Return the number of fits to run concurrently on a dataset of this size.

    Each fit caches its own bins. Large fits already have enough tasks, so running more would only cause cache eviction.
    """
    return min(
        most, max(2, _CACHED_CELLS // max(1, rows.size * (rows.width + _ROW_CELLS)))
    )


@contextmanager
def fold_rows(table: DataFrame, folds: int = DEFAULT_NUM_FOLDS) -> Iterator[FoldRows]:
    """Yield a mapping from each fold to its (training, validation) subsets, scanning the table only once."""
    fold_ids = range(1, folds + 1)
    train_filters = [
        F.expr(f"fold NOT IN ({HOLDOUT_FOLD}, {fold})") for fold in fold_ids
    ]
    with subsets(
        table, train_filters + [F.expr(f"fold = {fold}") for fold in fold_ids]
    ) as datasets:
        yield dict(zip(fold_ids, zip(datasets[:folds], datasets[folds:])))


@dataclass(frozen=True)
class FoldModels:
    """Cross-validation models keyed by validation fold, and their shared feature layout."""

    layout: FeatureLayout
    models: Mapping[int, TreeModel]

    @classmethod
    def fit(
        cls,
        table: DataFrame,
        layout: FeatureLayout,
        settings: BoostingConfig,
        folds: int = DEFAULT_NUM_FOLDS,
        store: str | None = None,
        tree_counts: list[int] | None = None,
        rows: FoldRows | None = None,
    ) -> Self:
        """Fit all folds concurrently on the layout's training table, which must include the ``fold`` column.

        Each fit uses its validation fold for early stopping. If a ``store`` directory is given, each model is saved as
        soon as it is fitted, and models saved by a previous run are reused. For ``tree_counts``, see
        :func:`~foldstack.models.boosting.grow_with_early_stopping`. Fits on one table can share its :func:`fold_rows`.
        """
        spark = table.sparkSession
        if not layout.rows:
            if table.isEmpty():
                return cls(layout, {})
            raise ValueError("There are rows to score but none to train on")
        if store:
            validate_resume_arguments(spark, f"{store}/layout.json", asdict(layout))
            validate_resume_arguments(
                spark, f"{store}/settings.json", asdict(settings) | {"folds": folds}
            )

        def fit_fold(fold: int) -> TreeModel:
            if store and exists(spark, f"{store}/fold_{fold}"):
                return load_trees(f"{store}/fold_{fold}", settings.task)
            model = fit_trees(*datasets[fold], settings, tree_counts)
            if store:
                with publishing(spark, f"{store}/fold_{fold}") as staging_path:
                    model.save(staging_path)
            return model

        fold_ids = range(1, folds + 1)
        with nullcontext(rows) if rows else fold_rows(table, folds) as datasets:
            models = map_concurrently(
                spark, fit_fold, fold_ids, fits_at_once(datasets[1][0])
            )
        return cls(layout, dict(zip(fold_ids, models)))

    @classmethod
    def load(cls, spark: SparkSession, store: str) -> Self:
        """Load the models saved by :meth:`fit`."""
        settings = read_json(spark, f"{store}/settings.json")
        fold_ids = range(1, settings["folds"] + 1)
        models = map_concurrently(
            spark,
            lambda fold: load_trees(f"{store}/fold_{fold}", settings["task"]),
            fold_ids,
        )
        return cls(
            FeatureLayout(**read_json(spark, f"{store}/layout.json")),
            dict(zip(fold_ids, models)),
        )

    def _with_each_prediction(self, table: DataFrame) -> DataFrame:
        for fold, model in self.models.items():
            table = with_prediction(table, model, f"fold_{fold}")
        return table

    def predict_folds(self, table: DataFrame) -> DataFrame:
        """Replace ``features`` with the out-of-fold ``prediction``, or the mean across folds for holdout rows."""
        return table.withColumn(
            "prediction", fold_predictions([self.models], HOLDOUT_FOLD)[0]
        ).drop("features")

    def score(self, df: DataFrame) -> DataFrame:
        """Add per-fold predictions (``fold_1``, ...) and their mean ``prediction`` to batch or streaming data."""
        scored_df = self._with_each_prediction(self.layout.with_vectors(df)).drop(
            "features"
        )
        sum_expr = " + ".join(f"fold_{fold}" for fold in self.models)
        return with_sql_columns(
            scored_df, {"prediction": f"({sum_expr}) / {len(self.models)}"}
        )

    def importances(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return the split-count ``importance`` per ``feature`` and ``fold``, with 0 for unused features."""
        counts = map_concurrently(
            spark,
            lambda model: split_counts(model, self.layout.features),
            self.models.values(),
        )
        rows = (
            (name, fold, splits[name])
            for fold, splits in zip(self.models, counts)
            for name in features
        )
        return create_small_dataframe(
            spark, rows, "feature string, fold int, importance bigint"
        )


def compute_mean_importances(
    df: DataFrame,
    key: str,
    label: str | None,
    features: Sequence[str],
    settings: BoostingConfig,
    fits: int = 10,
    valid_fraction: float = 0.15,
) -> DataFrame:
    """Return each ``feature`` with its ``position`` in ``features`` and its mean split count as ``importance``.

    Averaging over several fits reduces variance. If early stopping is enabled, each fit validates on a different
    random ``valid_fraction`` of the rows.
    """
    if label not in df.columns:
        raise ValueError("Importances can't be measured without labels")
    layout = FeatureLayout.fit(df, features)
    table = layout.training_table(layout.with_vectors(df), key, label)

    def count_splits(fit_id: int) -> Counter[str]:
        model = fit_trees(
            datasets[fit_id],
            datasets[fits + fit_id],
            replace(settings, seed=seeds[fit_id]),
        )
        return split_counts(model, layout.features)

    seeds = range(settings.seed, settings.seed + fits)
    valid_filters = [
        stable_holdout(key, valid_fraction, seed) if settings.patience else F.lit(False)
        for seed in seeds
    ]
    with subsets(
        table, [~condition for condition in valid_filters] + valid_filters
    ) as datasets:
        fit_ids = range(fits) if layout.features else ()
        parallelism = min(map(fits_at_once, datasets))
        splits = sum(
            map_concurrently(df.sparkSession, count_splits, fit_ids, parallelism),
            Counter(),
        )
    rows = zip(
        get_display_names(df, features),
        range(len(features)),
        (splits[name] / fits for name in features),
    )
    return create_small_dataframe(
        df.sparkSession, rows, "feature string, position int, importance double"
    )
