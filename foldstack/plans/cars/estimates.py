"""Predict prices for newly delivered car listings with a saved ensemble."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.concurrency import map_concurrently, run_concurrently
from foldstack.functions.sqltext import to_aliased_columns, quote
from foldstack.models.boosting import BoostingConfig
from foldstack.models.cross_validation import FoldModels
from foldstack.models.linear import LinearModels, LinearStack
from foldstack.operators.encoding import CategoryCodes
from foldstack.operators.joins import union_all, union_tagged
from foldstack.operators.splits import HOLDOUT_FOLD
from foldstack.plans.cars import pricing
from foldstack.plans.cars.listings import CAR, PRICE, read_priced_cars
from foldstack.plans.deliveries.loading import read_delivered_cars
from foldstack.sources.deliveries import LINE_KEY
from foldstack.sources.storage import (
    checkpoint,
    exists,
    resolve_output_dir,
    publishing,
    read_json,
    write_json,
)


def train_ensemble(
    priced_cars: DataFrame,
    path: str,
    models: int = pricing.POOL_SIZE,
    settings: BoostingConfig = pricing.POOL_BOOSTING,
) -> None:
    """Fit a boosted pool, a linear pool and a stacking model over both, and save them to a new ``path``."""
    spark = priced_cars.sparkSession
    cars = pricing.with_shared_folds(priced_cars)
    if cars.filter(f"fold <> {HOLDOUT_FOLD}").isEmpty():
        raise ValueError("There are no priced cars to train on")
    with publishing(spark, path) as staging_dir:
        boosted_pool, linear_pool = run_concurrently(
            spark,
            lambda: pricing.cross_validate_bagged_pool(
                cars, models, settings, store=f"{staging_dir}/trees"
            ),
            lambda: LinearModels.fit(
                cars, PRICE, pricing.sample_subspace_formulas(models)
            ),
        )
        boosted_pool.codes.save(spark, f"{staging_dir}/trees")
        linear_pool.save(spark, f"{staging_dir}/ols")
        predictions = union_tagged(
            {
                "trees": boosted_pool.predictions,
                "ols": linear_pool.predict(cars, [CAR, PRICE]),
            },
            "pool",
        )
        out_of_fold = pricing.pivot_predictions(
            predictions.filter(f"fold <> {HOLDOUT_FOLD}"), models
        )
        stack = LinearStack.fit(
            out_of_fold, pricing.get_pool_model_names(models)["all"], PRICE
        )
        write_json(
            spark,
            f"{staging_dir}/ensemble.json",
            {"models": models, "stack": asdict(stack)},
        )


@dataclass(frozen=True)
class PriceEnsemble:
    """A fitted price ensemble: the base models, their category codes and the stacking weights."""

    codes: CategoryCodes
    trees: Sequence[FoldModels]
    linear: LinearModels
    stack: LinearStack

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an ensemble saved by :func:`train_ensemble`."""
        metadata = read_json(spark, f"{path}/ensemble.json")
        model_dirs = [
            f"{path}/trees/{model_index}" for model_index in range(metadata["models"])
        ]
        return cls(
            codes=CategoryCodes.load(spark, f"{path}/trees"),
            trees=map_concurrently(
                spark,
                lambda model_dir: FoldModels.load(spark, model_dir),
                model_dirs,
                limit=3,
            ),
            linear=LinearModels.load(spark, f"{path}/ols"),
            stack=LinearStack(**metadata["stack"]),
        )

    def estimate(self, cars: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns with ``trees_estimate``, ``mean_estimate`` and ``stack_estimate``.

        ``keep`` must uniquely identify each car. Each model's prediction is the mean over its fold models.
        The mean and stack estimates are null if a predictor of any linear model is missing.
        """
        cars = checkpoint(cars)
        key_columns = list(map(quote, keep))
        pools = pricing.get_pool_model_names(len(self.trees))
        encoded = self.codes.with_bits(cars)
        tree_predictions = [
            fold_models.score(encoded).select(
                *key_columns, F.lit(name).alias("name"), "prediction"
            )
            for name, fold_models in zip(pools["trees"], self.trees)
        ]
        linear_predictions = self.linear.predict(
            cars.withColumn("fold", F.lit(HOLDOUT_FOLD)), keep
        )
        predictions = union_all(
            [
                *tree_predictions,
                linear_predictions.selectExpr(
                    *key_columns, "concat('ols_', model) AS name", "prediction"
                ),
            ]
        )
        pivoted = (
            predictions.groupBy(*key_columns)
            .pivot("name", pools["all"])
            .max("prediction")
        )
        mean_exprs = {
            f"{prefix}_estimate": f"({' + '.join(pools[pool])}) / {len(pools[pool])}"
            for prefix, pool in {"trees": "trees", "mean": "all"}.items()
        }
        return pivoted.select(
            *key_columns,
            *to_aliased_columns(mean_exprs),
            self.stack.prediction().alias("stack_estimate"),
        )


def car_delivery_pricing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: int = pricing.POOL_SIZE,
    settings: BoostingConfig = pricing.POOL_BOOSTING,
) -> DataFrame:
    """Estimate the price of every delivered car with the saved ``ensemble``, training it only if it doesn't exist.

    Each row's listed price is included in the output but does not affect the estimates.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'car-estimates')}/ensemble"
    if not exists(spark, path):
        train_ensemble(read_priced_cars(spark, data_dir), path, models, settings)
    return PriceEnsemble.load(spark, path).estimate(
        read_delivered_cars(spark, data_dir), [*LINE_KEY, PRICE]
    )
