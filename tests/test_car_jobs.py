"""End-to-end tests for the car pricing jobs, evaluated on out-of-sample error."""

import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from foldstack.plans.cars import estimates, pricing
from foldstack.plans.cars import sql as statements
from foldstack.plans.cars.exploration import car_profile_report
from foldstack.plans.cars.listings import read_priced_cars
from foldstack.plans.cars.preparation import (
    PRICE_FORMULA,
    car_design_matrix,
    car_model_table,
)
from foldstack.plans.deliveries.sql import CAR_CSV_INGEST
from foldstack.plans.sql import CAR_MISSING_TOKENS_SQL, clean_table_sql
from tests.support import assert_matches_sql, query, root_mean_square, to_pandas

PRICED_CARS = f"FROM {clean_table_sql('cars', CAR_MISSING_TOKENS_SQL)} WHERE price IS NOT NULL ORDER BY car_id"

# Minimal config for exercising a job when model accuracy isn't under test.
SMALL_BOOSTING = replace(pricing.POOL_BOOSTING, trees=2, max_depth=2)


def test_profile_report_writes_table_for_each_chart(spark, tiny_dir, tmp_path):
    car_profile_report(spark, tiny_dir, str(tmp_path))
    expected = {
        "null_report": statements.CAR_NULL_REPORT,
        "histograms": statements.CAR_HISTOGRAMS,
        "density_curves": statements.CAR_DENSITY_CURVES,
        "correlations": statements.CAR_CORRELATION_MATRIX,
        "price_trend_lines": statements.CAR_PRICE_TREND_LINES,
        "category_counts": statements.CAR_CATEGORY_COUNTS,
    }
    for name, statement in expected.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}"), tiny_dir, statement
        )


def test_model_table_has_category_indexes_binary_encodings_and_holdout(
    spark, hostile_dir, tmp_path
):
    cars = query(hostile_dir, PRICED_CARS)
    table = to_pandas(car_model_table(spark, hostile_dir, str(tmp_path))).sort_values(
        "car_id"
    )
    np.testing.assert_array_equal(
        table[["car_id", "price", "bore"]], cars[["car_id", "price", "bore"]]
    )
    for name in cars.select_dtypes(object):
        levels = sorted(cars[name].dropna().unique())
        index = cars[name].map({level: i for i, level in enumerate(levels)})
        codes = index.fillna(len(levels)).astype(int) + 1
        np.testing.assert_array_equal(table[f"{name}_index"], index)
        assert table[f"{name}_bits"].tolist() == [
            f"{code:0{max(codes).bit_length()}b}" for code in codes
        ]
    train, test, prices = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("train", "test", "prices")
    )
    assert test.count() == (table["split"] == "test").sum() == math.ceil(len(cars) / 10)
    assert (
        train.columns == test.columns
        and "make_0" in train.columns
        and "price" not in train.columns
    )
    assert (prices.columns, prices.count()) == (["car_id", "price"], len(cars))


def test_design_matrix_job_writes_term_names(spark, tiny_dir, tmp_path):
    design = car_design_matrix(spark, tiny_dir, str(tmp_path)).first().design
    names = json.loads((tmp_path / "design_terms.json").read_text())
    assert (len(names), names[0], names[-1]) == (
        len(design),
        "intercept",
        "highway_mpg",
    )


def test_boosted_model_beats_mean_baseline_in_every_fold(spark, small_dir):
    scored = to_pandas(pricing.car_cv_boosted(spark, small_dir))
    assert sorted(scored["car_id"]) == query(small_dir, PRICED_CARS)["car_id"].tolist()
    assert np.isfinite(scored["prediction"]).all() and set(scored["fold"]) == set(
        range(6)
    )
    for _, fold in scored.groupby("fold"):
        rmse = root_mean_square(fold["price"] - fold["prediction"])
        np.testing.assert_allclose(fold["fold_rmse"], rmse)
        assert rmse < 0.5 * fold["price"].std()


def write_cars_with_many_makes(data_dir, output_dir, makes, count=12_000):
    """Write and return listings priced by a random per-make effect, unrelated to name order, plus noise."""
    rng = np.random.default_rng(makes)
    cars = query(data_dir, PRICED_CARS).sample(
        count, replace=True, random_state=1, ignore_index=True
    )
    make_ids = rng.integers(0, makes, count)
    price = 20_000 + rng.normal(0, 4_000, makes)[make_ids] + rng.normal(0, 1_000, count)
    cars = cars.assign(
        car_id=cars.index, make=[f"make {make_id}" for make_id in make_ids], price=price
    )
    cars.to_parquet(output_dir / "cars.parquet", index=False)
    return cars


@pytest.mark.parametrize("makes", [260, 1_000])
def test_trees_learn_high_cardinality_make_effects(spark, small_dir, tmp_path, makes):
    cars = write_cars_with_many_makes(small_dir, tmp_path, makes)
    scored = to_pandas(
        pricing.car_bagged_boosted(spark, str(tmp_path), models=1)
    ).query("fold > 0")
    assert set(scored["encoding"]) == {"native"}
    assert (
        root_mean_square(scored["price"] - scored["prediction"])
        < 0.5 * cars["price"].std()
    )


def test_ols_handles_high_cardinality_makes(spark, small_dir, tmp_path):
    cars = write_cars_with_many_makes(small_dir, tmp_path, makes=1_100, count=6_000)
    scored = (
        to_pandas(pricing.car_cv_ols(spark, str(tmp_path)))
        .merge(cars)
        .dropna(subset=PRICE_FORMULA.predictors)
    )
    design = pd.get_dummies(scored[PRICE_FORMULA.predictors]).to_numpy(float)
    train_mask = scored["fold"] > 1
    eval_mask = (scored["fold"] == 1) & ~design[:, ~design[train_mask].any(axis=0)].any(
        axis=1
    )
    expected = (
        design[eval_mask]
        @ np.linalg.lstsq(design[train_mask], scored["price"][train_mask])[0]
    )
    np.testing.assert_allclose(scored["prediction"][eval_mask], expected, rtol=1e-6)
    assert eval_mask.sum() > 800 and np.isfinite(scored["prediction"]).all()


def test_default_configs_stop_well_before_max_trees(spark, tiny_dir):
    cars = pricing.with_shared_folds(read_priced_cars(spark, tiny_dir))
    model_specs = [
        ("native", pricing.PRICE_BOOSTING),
        ("binary", pricing.POOL_BOOSTING),
    ]
    for (_, settings), fitted in zip(
        model_specs, pricing.cross_validate_boosted_pool(cars, model_specs).models
    ):
        assert (
            max(model.getNumTrees for model in fitted.models.values())
            + settings.patience
            < settings.trees / 2
        )


def test_delivery_pricing_reuses_saved_ensemble(
    spark, small_dir, hostile_dir, tmp_path, monkeypatch
):
    priced = to_pandas(
        estimates.car_delivery_pricing(
            spark, small_dir, str(tmp_path), models=2, settings=SMALL_BOOSTING
        )
    )
    assert len(priced) == len(query(small_dir, CAR_CSV_INGEST))
    for estimate_col in ("trees_estimate", "mean_estimate", "stack_estimate"):
        assert (
            root_mean_square(priced["price"] - priced[estimate_col])
            < 0.75 * priced["price"].std()
        )

    # The holdout is also excluded from training, so the saved ensemble must match the stacking job's predictions on it.
    stacked = pricing.car_price_stacking(
        spark, small_dir, models=2, settings=SMALL_BOOSTING
    ).where("fold = 0 AND pool = 'all'")
    expected = to_pandas(stacked).pivot(
        index="car_id", columns="method", values="prediction"
    )
    ensemble = estimates.PriceEnsemble.load(spark, f"{tmp_path}/ensemble")
    unpriced = read_priced_cars(spark, small_dir).drop("price")
    actual = to_pandas(ensemble.estimate(unpriced, ["car_id"])).set_index("car_id")
    np.testing.assert_allclose(
        actual.loc[expected.index, ["mean_estimate", "stack_estimate"]],
        expected,
        rtol=1e-6,
    )

    monkeypatch.setattr(estimates, "train_ensemble", pytest.fail)
    edge_cases = to_pandas(
        estimates.car_delivery_pricing(spark, hostile_dir, str(tmp_path))
    )
    assert (
        len(edge_cases) == len(query(hostile_dir, CAR_CSV_INGEST))
        and np.isfinite(edge_cases["trees_estimate"]).all()
    )
    assert (
        edge_cases["mean_estimate"].isna().equals(edge_cases["stack_estimate"].isna())
    )


def test_bagged_pool_handles_edge_cases_and_empty_input(spark, hostile_dir, empty_dir):
    scored = to_pandas(
        pricing.car_bagged_boosted(
            spark, hostile_dir, models=3, settings=SMALL_BOOSTING
        )
    )
    assert len(scored) == 3 * len(query(hostile_dir, PRICED_CARS))
    assert np.isfinite(scored["prediction"]).all() and set(scored["encoding"]) == {
        "native",
        "binary",
    }
    assert pricing.car_price_stacking(spark, empty_dir, models=2).isEmpty()


def assert_ensembles_match_base_models(ensemble_preds, output_dir, models):
    ensemble_preds = ensemble_preds.sort_values("car_id")
    base_preds = pd.read_parquet(output_dir / "predictions")
    wide = base_preds.pivot(
        index="car_id", columns=["pool", "model"], values="prediction"
    )
    assert wide.shape[1] == len(wide.T.drop_duplicates()) == 2 * models

    errors = pd.read_parquet(output_dir / "model_errors")
    assert len(errors) == 2 * models * 6
    assert (
        errors.query("pool == 'trees'")["rmse"].max() < 0.6 * base_preds["price"].std()
    )

    for (pool, method), group in ensemble_preds.groupby(["pool", "method"]):
        inputs = (wide if pool == "all" else wide[pool]).to_numpy()
        design = np.column_stack([inputs, np.ones(len(inputs))])
        holdout_mask = (group["fold"] == 0).to_numpy()
        train_mask = ~holdout_mask & np.isfinite(design).all(axis=1)
        stacked = (
            design @ np.linalg.lstsq(design[train_mask], group["price"][train_mask])[0]
        )
        np.testing.assert_allclose(
            group["prediction"],
            stacked if method == "stack" else inputs.mean(axis=1),
            rtol=1e-6,
        )
        rmse = root_mean_square((group["price"] - group["prediction"])[holdout_mask])
        np.testing.assert_allclose(group["holdout_rmse"], rmse)
        assert rmse < 0.5 * group["price"].std()


def test_pools_are_blended_and_stacked(spark, small_dir, tmp_path):
    ensemble_preds = to_pandas(
        pricing.car_price_stacking(spark, small_dir, str(tmp_path), models=3)
    )
    assert_ensembles_match_base_models(ensemble_preds, tmp_path, models=3)


def test_holdout_prices_do_not_leak_into_predictions(spark, tiny_dir, tmp_path):
    def run_stacking(data_dir):
        ensemble_preds = pricing.car_price_stacking(
            spark, data_dir, models=2, settings=SMALL_BOOSTING
        )
        return to_pandas(ensemble_preds).sort_values(["car_id", "pool", "method"])

    baseline, cars = run_stacking(tiny_dir), query(tiny_dir, "FROM cars")
    cars.loc[
        cars["car_id"].isin(baseline[baseline["fold"] == 0]["car_id"]), "price"
    ] *= 100
    cars.iloc[::-1].to_parquet(tmp_path / "cars.parquet", index=False)
    np.testing.assert_allclose(
        run_stacking(str(tmp_path))["prediction"], baseline["prediction"], rtol=1e-9
    )


def test_early_stopping_curve_decreases_and_ends_fifty_rounds_after_best(
    spark, small_dir
):
    curve = to_pandas(pricing.car_early_stopping_curve(spark, small_dir))
    assert curve["round_no"].tolist() == list(
        range(1, curve["valid_rmse"].idxmin() + 52)
    )
    assert len(curve) < curve["budget"][0]
    assert curve["train_rmse"].is_monotonic_decreasing
    assert (
        curve.index[curve["is_best"]].tolist() == [curve["valid_rmse"].idxmin()] != [0]
    )
    assert (
        curve["valid_rmse"].min() < 0.5 * query(small_dir, PRICED_CARS)["price"].std()
    )


def test_horsepower_has_higher_importance_than_stroke(spark, small_dir):
    summary = to_pandas(pricing.price_importance_summary(spark, small_dir)).set_index(
        "feature"
    )
    assert summary["in_top"].sum() == 15 and summary["in_top"]["horsepower"]
    assert summary["importance"]["horsepower"] > summary["importance"]["stroke"]
    assert summary["normalized_importance"].sum() == pytest.approx(1)
    assert set(summary["features_needed"]) == {
        (summary["cumulative_importance"] <= 0.95).sum() + 1
    }
