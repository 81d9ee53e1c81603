"""Test that all models in a pool that share an encoding are scored in one pass."""

from dataclasses import replace

from foldstack.plans.cars import pricing
from foldstack.plans.cars.listings import CAR, read_priced_cars
from tests.support import physical_plan, collect_sorted_rows


def test_pool_is_scored_once_per_encoding(spark, tiny_dir):
    cars_df = pricing.with_shared_folds(read_priced_cars(spark, tiny_dir))
    encodings = enumerate(["native", "binary", "native"], start=1)
    model_specs = [
        (encoding, replace(pricing.POOL_BOOSTING, trees=num_trees, max_depth=1))
        for num_trees, encoding in encodings
    ]
    pool = pricing.cross_validate_boosted_pool(cars_df, model_specs)
    assert physical_plan(pool.predictions).count("ArrowEvalPython") == 2
    _, features_df = pricing._build_tree_features(cars_df, pool.codes, "native")
    for model_index in (0, 2):
        expected_df = (
            pool.models[model_index]
            .predict_folds(features_df)
            .select(CAR, "prediction")
        )
        assert collect_sorted_rows(
            pool.predictions.filter(f"model = {model_index}").select(CAR, "prediction")
        ) == collect_sorted_rows(expected_df)
