"""Boosted and linear price models: cross-validation on shared folds, model pools, blending and stacking."""

import random
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.concurrency import map_concurrently, run_concurrently
from foldstack.functions.sqltext import inline_rows, literal, literals_sql
from foldstack.models.boosting import (
    REGRESSION,
    BoostingConfig,
    evaluate_each_iteration,
    fold_predictions,
    grow_with_early_stopping,
)
from foldstack.models.cross_validation import (
    FoldModels,
    fits_at_once,
    fold_rows,
    compute_mean_importances,
)
from foldstack.models.inputs import FeatureLayout
from foldstack.models.linear import (
    Formula,
    cross_validate_linear,
    fit_linear_stack,
    sample_formulas,
)
from foldstack.models.subsets import subsets
from foldstack.operators.blending import align_predictions
from foldstack.operators.columns import numeric_columns, text_columns
from foldstack.operators.encoding import CategoryCodes, Vocabulary, one_hot
from foldstack.operators.importance import importance_summary
from foldstack.operators.joins import broadcast_if_small, union_all, union_tagged
from foldstack.operators.metrics import rmse, with_pooled_fold
from foldstack.operators.splits import (
    DEFAULT_NUM_FOLDS,
    HOLDOUT_FOLD,
    DEFAULT_SEED,
    assign_folds,
    exact_holdout,
)
from foldstack.plans.cars.listings import CAR, PRICE, read_priced_cars
from foldstack.plans.cars.preparation import HOLDOUT_FRACTION, PRICE_FORMULA
from foldstack.sources.storage import checkpoint, resolve_output_dir, write_table
from foldstack.sources.tables import create_small_dataframe

POOL_SIZE = 15
ENCODINGS = ("native", "binary")
# Each concurrent fit caches its own binned copy of the training data.
_MAX_CONCURRENT_MODELS = 3

# Each level of each tree scans the data, so use a high learning rate and a low early-stopping patience.
PRICE_BOOSTING = BoostingConfig(
    task=REGRESSION,
    trees=1_000,
    learning_rate=0.4,
    max_depth=5,
    metric="rmse",
    patience=4,
    min_gain=0.002,
    expected_trees=50,
)
# Individual pool models can be less accurate, because blending averages out their errors.
POOL_BOOSTING = replace(
    PRICE_BOOSTING,
    learning_rate=0.7,
    max_depth=4,
    column_sample=0.8,
    patience=2,
    min_gain=0.02,
    expected_trees=15,
)
# The learning curve should extend well past the best iteration, so accept any gain and use a high patience.
CURVE_BOOSTING = replace(PRICE_BOOSTING, patience=50, min_gain=0.0, expected_trees=120)

# Candidate features from which each linear model in the pool samples its predictors.
LINEAR_CANDIDATE_FEATURES = Formula(
    categories=(
        "make",
        "fuel_type",
        "aspiration",
        "body_style",
        "drive_wheels",
        "engine_location",
        "engine_type",
        "num_of_cylinders",
        "fuel_system",
    ),
    numbers=(
        "symboling",
        "wheel_base",
        "length",
        "width",
        "height",
        "curb_weight",
        "engine_size",
        "compression_ratio",
        "city_mpg",
        "highway_mpg",
    ),
)


def with_shared_folds(cars: DataFrame) -> DataFrame:
    """Add the ``fold`` column shared by all models. Stacking would leak labels if each used different folds."""
    return checkpoint(assign_folds(cars, CAR, holdout=HOLDOUT_FRACTION).drop("row_no"))


def _build_tree_features(
    cars: DataFrame, codes: CategoryCodes, encoding: str
) -> tuple[FeatureLayout, DataFrame]:
    """Build the feature layout and training table, with ``native`` or ``binary`` encoding for categoricals."""
    features = numeric_columns(cars, [CAR, PRICE, "fold"])
    arities = {f"{name}_code": max_code + 1 for name, max_code in codes.largest.items()}
    features += (
        arities
        if encoding == "native"
        else [bit for name in codes.largest for bit in codes.bit_names(name)]
    )
    encoded = codes.with_bits(cars)
    layout = FeatureLayout.fit(
        encoded.filter(f"fold <> {HOLDOUT_FOLD}"), features, arities
    )
    return layout, layout.training_table(
        layout.with_vectors(encoded), CAR, PRICE, keep=[PRICE, "fold"]
    )


@dataclass(frozen=True)
class BoostedPool:
    """Cross-validated boosted models with their category ``codes`` and ``predictions``."""

    codes: CategoryCodes
    models: Sequence[FoldModels]
    predictions: DataFrame


def cross_validate_boosted_pool(
    cars: DataFrame,
    model_specs: Sequence[tuple[str, BoostingConfig]],
    store: str | None = None,
) -> BoostedPool:
    """Cross-validate one model per ``(encoding, settings)`` pair. ``cars`` must have a ``fold`` column.

    If ``store`` is set, each model is saved to a subdirectory named after its index.
    """
    spark = cars.sparkSession
    codes = CategoryCodes.fit(cars, text_columns(cars))
    encodings = sorted({encoding for encoding, _ in model_specs})
    inputs = dict(
        zip(
            encodings,
            map_concurrently(
                spark, lambda e: _build_tree_features(cars, codes, e), encodings
            ),
        )
    )

    def cross_validate(model_index: int) -> FoldModels:
        encoding, settings = model_specs[model_index]
        layout, table = inputs[encoding]
        return FoldModels.fit(
            table,
            layout,
            settings,
            store=store and f"{store}/{model_index}",
            rows=fold_splits[encoding],
        )

    def predict(encoding: str) -> DataFrame:
        model_indices, (_, table) = [
            i
            for i, (model_encoding, _) in enumerate(model_specs)
            if model_encoding == encoding
        ], inputs[encoding]
        prediction_array = fold_predictions(
            [models[i].models for i in model_indices], HOLDOUT_FOLD
        ).alias("each")
        scored = table.select(CAR, PRICE, "fold", prediction_array).selectExpr(
            "*", "posexplode_outer(each) AS (place, prediction)"
        )
        model_index_sql = f"int(array({literals_sql(model_indices)})[place]) AS model"
        return scored.selectExpr(
            model_index_sql,
            CAR,
            f"'{encoding}' AS encoding",
            PRICE,
            "fold",
            "prediction",
        )

    with ExitStack() as exit_stack:
        fold_splits = {
            encoding: exit_stack.enter_context(fold_rows(table))
            for encoding, (_, table) in inputs.items()
        }
        max_concurrency = max(
            1,
            min(
                fits_at_once(splits[1][0], _MAX_CONCURRENT_MODELS * DEFAULT_NUM_FOLDS)
                for splits in fold_splits.values()
            )
            // DEFAULT_NUM_FOLDS,
        )
        models = map_concurrently(
            spark, cross_validate, range(len(model_specs)), max_concurrency
        )
    return BoostedPool(codes, models, union_all(map(predict, encodings)))


def cross_validate_bagged_pool(
    cars: DataFrame,
    models: int = POOL_SIZE,
    settings: BoostingConfig = POOL_BOOSTING,
    store: str | None = None,
) -> BoostedPool:
    """Run :func:`cross_validate_boosted_pool` where model i uses seed i and a randomly chosen encoding."""
    rng = random.Random(DEFAULT_SEED)
    return cross_validate_boosted_pool(
        cars,
        [
            (rng.choice(ENCODINGS), replace(settings, seed=seed))
            for seed in range(models)
        ],
        store,
    )


def sample_subspace_formulas(models: int = POOL_SIZE) -> list[Formula]:
    """Sample the formulas for the linear pool, each with three categorical and four numeric predictors."""
    return sample_formulas(
        LINEAR_CANDIDATE_FEATURES, categories=3, numbers=4, count=models
    )


def cross_validate_subspace_pool(cars: DataFrame, models: int = POOL_SIZE) -> DataFrame:
    """Cross-validate one linear model per formula from :func:`sample_subspace_formulas`."""
    formulas = sample_subspace_formulas(models)
    predictors_sql = literals_sql(
        ",".join(sorted(formula.predictors)) for formula in formulas
    )
    scored = cross_validate_linear(cars, CAR, PRICE, formulas)
    return scored.selectExpr(
        "model",
        CAR,
        f"array({predictors_sql})[model] AS predictors",
        PRICE,
        "fold",
        "prediction",
    )


def get_pool_model_names(models: int) -> dict[str, list[str]]:
    """Return the model names by pool: ``trees``, ``ols`` and the combined ``all``."""
    pools = {
        pool: [f"{pool}_{model_index}" for model_index in range(models)]
        for pool in ("trees", "ols")
    }
    return pools | {"all": pools["trees"] + pools["ols"]}


def pivot_predictions(predictions: DataFrame, models: int) -> DataFrame:
    """Pivot both pools' predictions to one row per car, with its price, its fold and one column per model."""
    column_specs = {
        name: (index, "prediction")
        for index, name in enumerate(get_pool_model_names(models)["all"])
    }
    pool_offset_sql = f"CASE pool WHEN 'trees' THEN 0 WHEN 'ols' THEN {models} END"
    model_index_sql = f"if(model BETWEEN 0 AND {models - 1}, {pool_offset_sql} + model, NULL) AS place"
    # The pivot compares each row against every model, which is much cheaper by integer index than by name.
    indexed = predictions.selectExpr(CAR, PRICE, "fold", "prediction", model_index_sql)
    return align_predictions(
        indexed,
        CAR,
        "place",
        column_specs | {column: (0, column) for column in (PRICE, "fold")},
    )


def blend_and_stack(predictions: DataFrame, models: int) -> DataFrame:
    """Ensemble each of the ``trees``, ``ols`` and ``all`` pools by averaging (``mean``) and stacking (``stack``).

    The stacking models are fitted only on out-of-fold rows, so holdout prices never leak into predictions.
    """
    pools = get_pool_model_names(models)
    pivoted = checkpoint(pivot_predictions(predictions, models))
    out_of_fold = pivoted.filter(f"fold <> {HOLDOUT_FOLD}")
    stack_columns = map_concurrently(
        pivoted.sparkSession,
        lambda pool: fit_linear_stack(out_of_fold, pools[pool], PRICE),
        pools,
    )
    combinations = (
        {"pool": literal(pool), "method": literal(method), "prediction": prediction}
        for pool, names in pools.items()
        for method, prediction in {
            "mean": f"({' + '.join(names)}) / {len(names)}",
            "stack": f"{pool}_stack",
        }.items()
    )
    stacked = pivoted.withColumns(
        {f"{pool}_stack": column for pool, column in zip(pools, stack_columns)}
    )
    return stacked.select(
        CAR, PRICE, F.col("fold").cast("int"), inline_rows(combinations)
    )


def _with_fold_rmse(predictions: DataFrame) -> DataFrame:
    predictions = checkpoint(predictions.select(CAR, PRICE, "fold", "prediction"))
    fold_errors = rmse(predictions, PRICE, "prediction", ["fold"]).selectExpr(
        "fold", "rmse AS fold_rmse"
    )
    scored = predictions.join(broadcast_if_small(fold_errors), "fold", "left")
    return scored.select(CAR, PRICE, "fold", "prediction", "fold_rmse")


def car_cv_ols(
    spark: SparkSession, data_dir: str, formula: Formula = PRICE_FORMULA
) -> DataFrame:
    """Cross-validate one linear price model and return its predictions with per-fold RMSE."""
    cars = with_shared_folds(
        read_priced_cars(spark, data_dir).select(CAR, PRICE, *formula.predictors)
    )
    return _with_fold_rmse(cross_validate_linear(cars, CAR, PRICE, [formula]))


def car_cv_boosted(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = PRICE_BOOSTING
) -> DataFrame:
    """Cross-validate one boosted price model on all features and return its predictions with per-fold RMSE."""
    cars = with_shared_folds(read_priced_cars(spark, data_dir))
    return _with_fold_rmse(
        cross_validate_boosted_pool(cars, [("native", settings)]).predictions
    )


def car_bagged_boosted(
    spark: SparkSession,
    data_dir: str,
    models: int = POOL_SIZE,
    settings: BoostingConfig = POOL_BOOSTING,
) -> DataFrame:
    """Cross-validate a pool of boosted price models that differ in seed and categorical encoding."""
    return cross_validate_bagged_pool(
        with_shared_folds(read_priced_cars(spark, data_dir)), models, settings
    ).predictions


def car_subspace_ols(
    spark: SparkSession, data_dir: str, models: int = POOL_SIZE
) -> DataFrame:
    """Cross-validate a pool of linear price models, each on a random subset of the features."""
    return cross_validate_subspace_pool(
        with_shared_folds(read_priced_cars(spark, data_dir)), models
    )


def car_price_stacking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: int = POOL_SIZE,
    settings: BoostingConfig = POOL_BOOSTING,
) -> DataFrame:
    """Cross-validate a boosted and a linear pool, blend and stack them, and score the holdout.

    Writes every model's ``predictions``, their out-of-fold ``model_errors`` (per fold and pooled), and
    the ``holdout_errors`` of the six pool and method combinations.
    """
    results_dir = resolve_output_dir(spark, output_dir, "car-prices")
    cars = with_shared_folds(read_priced_cars(spark, data_dir))
    tree_predictions, linear_predictions = run_concurrently(
        spark,
        lambda: cross_validate_bagged_pool(cars, models, settings).predictions,
        lambda: cross_validate_subspace_pool(cars, models),
    )
    predictions = write_table(
        union_tagged({"trees": tree_predictions, "ols": linear_predictions}, "pool"),
        f"{results_dir}/predictions",
    )

    out_of_fold = with_pooled_fold(predictions.filter(f"fold <> {HOLDOUT_FOLD}"))
    write_table(
        rmse(out_of_fold, PRICE, "prediction", ["pool", "model", "fold"]),
        f"{results_dir}/model_errors",
    )
    ensemble_predictions = blend_and_stack(predictions, models)
    holdout_errors = rmse(
        ensemble_predictions.filter(f"fold = {HOLDOUT_FOLD}"),
        PRICE,
        "prediction",
        ["pool", "method"],
    )
    holdout_errors = broadcast_if_small(
        write_table(holdout_errors, f"{results_dir}/holdout_errors")
    )
    scored = ensemble_predictions.join(holdout_errors, ["pool", "method"], "left")
    return scored.selectExpr(
        CAR, "pool", "method", PRICE, "fold", "prediction", "rmse AS holdout_rmse"
    )


def car_early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    validation_fraction: float = 0.2,
    settings: BoostingConfig = CURVE_BOOSTING,
) -> DataFrame:
    """Compute training and validation RMSE per boosting round to find how many trees the price model needs."""
    cars = read_priced_cars(spark, data_dir)
    cars = cars.withColumn(
        "fold",
        F.when(exact_holdout(cars, CAR, validation_fraction), HOLDOUT_FOLD).otherwise(
            1
        ),
    )
    layout, table = _build_tree_features(
        cars, CategoryCodes.fit(cars, text_columns(cars)), "native"
    )
    schema = "round_no int, train_rmse double, valid_rmse double, is_best boolean, budget int"
    if not layout.rows:
        return create_small_dataframe(spark, [], schema)
    is_holdout = F.col("fold") == HOLDOUT_FOLD
    with subsets(table, [~is_holdout, is_holdout]) as (train, valid):
        model, valid_errors = grow_with_early_stopping(
            train, valid, replace(settings, metric="rmse")
        )
        curve = enumerate(
            zip(evaluate_each_iteration(model, train, "rmse"), valid_errors), start=1
        )
    best_round = valid_errors.index(min(valid_errors)) + 1
    return create_small_dataframe(
        spark,
        (
            (round_no, *errors, round_no == best_round, settings.trees)
            for round_no, errors in curve
        ),
        schema,
    )


def price_importance_summary(
    spark: SparkSession,
    data_dir: str,
    cumulative_threshold: float = 0.95,
    top_n: int = 15,
    settings: BoostingConfig = PRICE_BOOSTING,
) -> DataFrame:
    """Rank numeric and one-hot features by importance, and count those needed to reach ``cumulative_threshold``."""
    cars = read_priced_cars(spark, data_dir)
    encoded = one_hot(
        cars, Vocabulary.fit(cars, text_columns(cars)), missing_level=False
    )
    importances = compute_mean_importances(
        encoded, CAR, PRICE, numeric_columns(encoded, [CAR, PRICE]), settings
    )
    return importance_summary(importances.drop("position"), cumulative_threshold, top_n)
