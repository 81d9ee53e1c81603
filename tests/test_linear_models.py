"""Compare least squares and logistic stacking with NumPy reference solutions on the collected rows."""

import numpy as np
import pandas as pd
import pytest

from foldstack.models.linear import Formula, cross_validate_linear, fit_linear_stack
from foldstack.models.logistic import (
    PENALTY_GRID,
    fit_by_accuracy,
    fit_regularization_path,
)
from foldstack.operators.encoding import TooManyLevelsError
from foldstack.plans.cars.preparation import PRICE_FORMULA
from foldstack.plans.cars.pricing import car_cv_ols, car_subspace_ols
from foldstack.plans.runs import stacks
from foldstack.plans.sql import CAR_MISSING_TOKENS_SQL, clean_table_sql
from foldstack.sources.tables import create_small_dataframe
from tests.support import query, root_mean_square, to_pandas


def assert_matches_least_squares(scored, predictors, label):
    """Assert that predictions match a reference fit per fold, on rows where the prediction is uniquely determined."""
    complete_rows = scored.dropna(subset=predictors)
    assert (
        scored["prediction"].notna().tolist()
        == scored.index.isin(complete_rows.index).tolist()
    )
    assert np.isfinite(complete_rows["prediction"]).all()
    design = (
        pd.get_dummies(complete_rows[predictors]).assign(intercept=1).to_numpy(float)
    )
    folds = complete_rows["fold"].to_numpy()
    fold_predictions = []
    for fold in range(1, 6):
        is_train = (folds != 0) & (folds != fold)
        pinv = np.linalg.pinv(design[is_train], rcond=1e-11)
        is_estimable = np.isclose(
            design @ (pinv @ design[is_train]), design, atol=1e-6
        ).all(axis=1)
        fold_predictions.append(
            np.where(
                is_estimable, design @ (pinv @ complete_rows[label][is_train]), np.nan
            )
        )
    expected = np.choose(folds, [np.mean(fold_predictions, axis=0), *fold_predictions])
    has_expected = ~np.isnan(expected)
    assert has_expected.mean() > 0.5
    np.testing.assert_allclose(
        complete_rows["prediction"][has_expected],
        expected[has_expected],
        rtol=1e-6,
        atol=1e-6,
    )


@pytest.mark.parametrize("tables", ["small_dir", "hostile_dir"])
def test_car_cv_ols_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cars = query(
        data_dir,
        f"FROM {clean_table_sql('cars', CAR_MISSING_TOKENS_SQL)} WHERE price IS NOT NULL",
    )
    scored = to_pandas(car_cv_ols(spark, data_dir)).merge(cars, validate="1:1")
    assert len(scored) == len(cars)
    assert_matches_least_squares(scored, PRICE_FORMULA.predictors, "price")
    for _, fold in scored.groupby("fold"):
        np.testing.assert_allclose(
            fold["fold_rmse"], root_mean_square(fold["price"] - fold["prediction"])
        )


def test_each_subspace_ols_model_matches_reference(spark, small_dir):
    cars = query(
        small_dir,
        f"FROM {clean_table_sql('cars', CAR_MISSING_TOKENS_SQL)} WHERE price IS NOT NULL",
    )
    scored = to_pandas(car_subspace_ols(spark, small_dir)).merge(cars)
    assert len(scored) == 15 * len(cars)
    assert scored["predictors"].nunique() == 15
    assert (scored.groupby("car_id")["fold"].nunique() == 1).all()
    for predictors, model_rows in scored.groupby("predictors"):
        assert len(set(predictors.split(","))) == 7
        assert_matches_least_squares(model_rows, predictors.split(","), "price")


def test_cross_validates_formulas_of_different_lengths_together(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {"id": range(120), "x": rng.normal(size=120), "c": rng.choice(list("abc"), 120)}
    )
    pdf = pdf.assign(
        twin=2 * pdf["x"],
        flat=0.1,
        fold=pdf["id"] % 6,
        y=rng.normal(size=120) + pdf["x"],
    )
    formulas = [
        Formula([], ["x"]),
        Formula(["c"], []),
        Formula(["c"], ["x", "twin", "flat"]),
    ]
    scored = to_pandas(
        cross_validate_linear(spark.createDataFrame(pdf), "id", "y", formulas)
    ).merge(pdf)
    for model_index, formula in enumerate(formulas):
        assert_matches_least_squares(
            scored[scored["model"] == model_index], formula.predictors, "y"
        )


def test_rejects_formula_with_too_many_terms_excluding_largest_categorical(spark):
    df = spark.range(5_000).selectExpr(
        "id", "string(id) AS c", "string(-id) AS d", "1D AS y", "1 AS fold"
    )
    with pytest.raises(TooManyLevelsError):
        cross_validate_linear(df, "id", "y", [Formula(["c", "d"], [])])


def test_rank_deficient_stack_uses_minimum_norm_weights(spark):
    schema = "a double, twice double, flat double, y double"
    train_df = create_small_dataframe(
        spark,
        [(x, 2 * x, 0.1, 5 * x + 1) for x in (0.1, 0.7, 0.4)] + [(None, 1, 1, 99)],
        schema,
    )
    stack = fit_linear_stack(train_df, ["a", "twice", "flat"], "y")
    test_df = create_small_dataframe(
        spark, [(1, 0, 7, None), (0, 1, 7, None), (None, 1, 7, None)], schema
    )
    assert [row[0] for row in test_df.select(stack).collect()] == pytest.approx(
        [2, 3, None]
    )
    assert (
        test_df.select(fit_linear_stack(train_df.limit(0), ["a"], "y")).first()[0]
        is None
    )


def load_aligned_runs(data_dir):
    """Return the paired runs' out-of-fold predictions, their submissions, and the first run's labels."""
    rows = query(data_dir, "FROM saved_predictions").replace([np.inf, -np.inf], np.nan)
    names = set(rows["file_name"])
    submission_names = {
        name: name.replace("train", "submission", 1).replace("-oof", "")
        for name in sorted(names)
    }
    pairs = {
        name: submission
        for name, submission in submission_names.items()
        if name.startswith("train_5x") and submission in names
    }

    def pivot_by_file(files, value_col):
        return rows[rows["file_name"].isin(files)].pivot(
            index="sk_id_curr", columns="file_name", values=value_col
        )[files]

    return (
        pivot_by_file(list(pairs), "prediction"),
        pivot_by_file(list(pairs.values()), "target"),
        pivot_by_file(list(pairs), "target").iloc[:, 0],
    )


def build_rank_design_matrix(scores):
    return np.column_stack(
        [np.ones(len(scores)), (scores.rank() / len(scores)).fillna(0.5)]
    )


def fit_reference_logistic(design, labels, c):
    """Fit L2 logistic regression with damped Newton steps; the objective is convex, so a zero gradient is optimal."""
    penalty = np.diag([0.0] + [1 / c] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (probs - labels) + penalty @ weights
        weights -= (
            np.linalg.solve(
                design.T * (probs * (1 - probs)) @ design + penalty, gradient
            )
            / 2
        )
    assert np.abs(gradient).max() < 1e-8
    return weights


@pytest.mark.parametrize("tables", ["small_dir", "hostile_dir"])
def test_saved_runs_linear_stack_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    oof_predictions, submissions, labels = load_aligned_runs(data_dir)
    complete_rows = oof_predictions.assign(one=1, label=labels).dropna()
    weights = np.linalg.lstsq(
        complete_rows.drop(columns="label"), complete_rows["label"]
    )[0]
    result = to_pandas(stacks.saved_runs_linear_stack(spark, data_dir)).sort_values(
        "sk_id_curr"
    )
    assert result["sk_id_curr"].tolist() == submissions.index.tolist()
    np.testing.assert_allclose(
        result["prediction"], submissions.assign(one=1).to_numpy() @ weights, rtol=1e-6
    )


@pytest.mark.parametrize("tables", ["small_dir", "hostile_dir"])
def test_saved_runs_logistic_stack_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    oof_predictions, submissions, labels = load_aligned_runs(data_dir)
    result = to_pandas(stacks.saved_runs_logistic_stack(spark, data_dir)).sort_values(
        "sk_id_curr"
    )
    (c,) = set(result["c"])
    is_valid = labels.isin([0, 1]).to_numpy()
    weights = fit_reference_logistic(
        build_rank_design_matrix(oof_predictions)[is_valid],
        labels[is_valid].to_numpy(),
        c,
    )
    assert c in PENALTY_GRID
    np.testing.assert_allclose(
        result["target"],
        1 / (1 + np.exp(-build_rank_design_matrix(submissions) @ weights)),
        atol=1e-8,
    )


def test_regularization_path_converges_for_each_penalty(spark, small_dir):
    oof_predictions, _, labels = load_aligned_runs(small_dir)
    design = build_rank_design_matrix(oof_predictions)[labels.notna()]
    labels = labels.dropna().to_numpy()
    path = to_pandas(stacks.logistic_stack_penalty_path(spark, small_dir)).sort_values(
        ["c_no", "term"]
    )
    assert path["c"].unique() == pytest.approx(np.logspace(-4, 4, 10))
    for c, fit in path.groupby("c"):
        weights = fit_reference_logistic(design, labels, c)
        loss = np.sum(np.logaddexp(0, design @ weights) - labels * (design @ weights))
        assert fit["term"].tolist() == ["intercept", *oof_predictions.columns]
        np.testing.assert_allclose(fit["weight"], weights, atol=1e-9)
        np.testing.assert_allclose(
            fit["objective"], c * loss + weights[1:] @ weights[1:] / 2, rtol=1e-10
        )


def test_logistic_fit_converges_on_separable_labels(spark):
    rows = [(x / 20, int(x > 17)) for x in range(20)]
    (fit,) = fit_regularization_path(
        create_small_dataframe(spark, rows, "x double, y int").coalesce(1),
        ["x"],
        "y",
        grid=[1e4],
    )
    design = np.array([(1, x) for x, _ in rows])
    assert [fit.intercept, *fit.weights] == pytest.approx(
        fit_reference_logistic(design, np.array(rows)[:, 1], 1e4)
    )


def test_selects_penalty_with_best_cv_accuracy(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"x": rng.random(400), "fold": np.arange(400) % 5 + 1})
    pdf["y"] = (rng.random(400) < pdf["x"] ** 3).astype(int)
    design = np.column_stack([np.ones(400), pdf["x"]])
    labels = pdf["y"].to_numpy()

    def count_correct(c):
        fold_masks = [(pdf["fold"] == fold).to_numpy() for fold in range(1, 6)]
        return sum(
            (
                (
                    design[mask]
                    @ fit_reference_logistic(design[~mask], labels[~mask], c)
                    > 0
                )
                == labels[mask]
            ).sum()
            for mask in fold_masks
        )

    df = spark.createDataFrame(pdf).coalesce(2)
    assert (
        fit_by_accuracy(df, ["x"], "y").c
        == max(PENALTY_GRID, key=count_correct)
        > PENALTY_GRID[0]
    )
    assert (
        fit_by_accuracy(df.where("y = 0").union(df.where("y = 1").limit(4)), ["x"], "y")
        is None
    )
    assert fit_regularization_path(df.where("y = 0"), ["x"], "y") == []


@pytest.mark.parametrize(
    "job",
    [
        stacks.saved_runs_linear_stack,
        stacks.saved_runs_logistic_stack,
        stacks.logistic_stack_penalty_path,
    ],
)
def test_stack_is_empty_without_saved_runs(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
