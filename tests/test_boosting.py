"""Tests for gradient-boosted trees on synthetic data: out-of-fold predictions, early stopping and importances."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from foldstack.models import boosting
from foldstack.models.boosting import CLASSIFICATION, REGRESSION, BoostingConfig
from foldstack.models.cross_validation import FoldModels, compute_mean_importances
from foldstack.models.inputs import FeatureLayout
from foldstack.operators.cleaning import nullify_missing
from tests.support import pairwise_auc, root_mean_square, to_pandas

FEATURES = ["signal", "noise", "flat", "gappy", "code"]
CLASSIFIER = BoostingConfig(CLASSIFICATION, trees=4, learning_rate=0.5, max_depth=2)
REGRESSOR = BoostingConfig(REGRESSION, trees=4, learning_rate=0.8, max_depth=2)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(
        {
            "id": range(1_200),
            "signal": rng.normal(size=1_200),
            "noise": rng.random(1_200),
        }
    )
    pdf["flat"] = np.where(pdf["id"] % 9 == 0, np.nan, 1.0)
    pdf["gappy"] = np.where(rng.random(1_200) < 0.3, np.nan, rng.normal(size=1_200))
    pdf["code"] = rng.integers(0, 8, 1_200)
    pdf["fold"] = pdf["id"] % 6
    pdf["outcome"] = (pdf["signal"] + rng.normal(size=1_200) > 0.5).astype(int)
    pdf["coin"] = rng.integers(0, 2, 1_200)
    pdf["amount"] = 10.0 * pdf["gappy"].isna() + 5.0 * pdf["code"].isin([1, 4, 6])
    return nullify_missing(spark.createDataFrame(pdf))


def prepare_training_data(df, label_col):
    layout = FeatureLayout.fit(df, FEATURES, arities={"code": 8})
    return layout, layout.training_table(
        layout.with_vectors(df), "id", label_col, keep=["fold"]
    )


def test_nulls_and_categories_each_need_only_one_split(rows):
    layout, table = prepare_training_data(rows, "amount")
    model = boosting.fit_trees(table, table, replace(REGRESSOR, trees=1))
    assert layout.features == FEATURES
    assert boosting.evaluate_each_iteration(model, table, "rmse")[0] < 1
    assert set(boosting.split_counts(model, layout.features)) == {"gappy", "code"}


@pytest.mark.parametrize("gaps", [1, 30, 999])
def test_fill_value_is_below_column_minimum_for_any_null_count(spark, gaps):
    is_present = f"id >= {gaps}"
    df = spark.range(1_000).selectExpr(
        f"if({is_present}, 1e20 * id, NULL) AS x", f"if({is_present}, 0, NULL) AS mark"
    )
    layout = FeatureLayout.fit(
        df.selectExpr("*", "7 AS flat", "double(NULL) AS none"),
        ["x", "flat", "mark", "none"],
    )
    assert layout.features == ["x", "mark"]
    assert layout.fills["x"] < 1e20 * gaps and layout.fills["mark"] < 0


def test_uses_categorical_split_when_cardinality_exceeds_row_count(spark):
    df = spark.range(120).selectExpr(
        "id", "int(id % 6 * 50) AS code", "if(id % 2 = 0, 5D, -5D) AS amount"
    )
    layout = FeatureLayout.fit(df, ["code"], arities={"code": 300})
    table = layout.training_table(layout.with_vectors(df), "id", "amount")
    model = boosting.fit_trees(table, table, replace(REGRESSOR, trees=1, max_depth=1))
    assert boosting.evaluate_each_iteration(model, table, "rmse") == [0]


def test_predictions_are_out_of_fold(spark, rows, tmp_path):
    layout, table = prepare_training_data(rows, "outcome")
    predictions = FoldModels.fit(
        table, layout, CLASSIFIER, store=str(tmp_path)
    ).predict_folds(table)
    per_fold_df = (
        FoldModels.load(spark, str(tmp_path))
        .score(rows)
        .withColumnRenamed("prediction", "fold_0")
    )
    scored = to_pandas(predictions).merge(to_pandas(per_fold_df))
    np.testing.assert_allclose(
        scored["prediction"],
        [row[f"fold_{int(row.fold)}"] for _, row in scored.iterrows()],
    )
    np.testing.assert_allclose(
        scored["fold_0"], scored[[f"fold_{fold}" for fold in range(1, 6)]].mean(axis=1)
    )
    assert pairwise_auc(scored["outcome"], scored["prediction"]) > 0.78


def test_random_labels_overfit_in_sample_but_score_at_chance_out_of_fold(rows):
    layout, table = prepare_training_data(rows, "coin")
    models = FoldModels.fit(
        table, layout, replace(CLASSIFIER, trees=2, max_depth=10, min_leaf_rows=1)
    )
    in_sample = to_pandas(models.score(rows.where("fold > 1")))
    out_of_fold = to_pandas(models.predict_folds(table))
    assert pairwise_auc(in_sample["coin"], in_sample["fold_1"]) > 0.8
    assert pairwise_auc(
        out_of_fold["label"], out_of_fold["prediction"]
    ) == pytest.approx(0.5, abs=0.06)


@pytest.mark.parametrize(
    ("settings", "label", "metric", "direct"),
    [
        (CLASSIFIER, "outcome", "auc", lambda y, p: 1 - pairwise_auc(y, p)),
        (
            CLASSIFIER,
            "outcome",
            "logloss",
            lambda y, p: -np.log(np.where(y == 1, p, 1 - p)).mean(),
        ),
        (REGRESSOR, "signal", "rmse", lambda y, p: root_mean_square(y - p)),
        (REGRESSOR, "signal", "mae", lambda y, p: np.abs(y - p).mean()),
    ],
)
def test_per_iteration_errors_match_truncated_models(
    rows, settings, label, metric, direct
):
    _, table = prepare_training_data(rows, label)
    model = boosting.fit_trees(table, table, settings)
    errors = boosting.evaluate_each_iteration(model, table, metric)
    assert len(errors) == 4
    for num_trees in (1, 3, 4):
        scored = boosting.with_prediction(
            table, boosting.truncate_model(model, num_trees), "p"
        ).select("label", "p")
        assert errors[num_trees - 1] == pytest.approx(
            direct(*to_pandas(scored).to_numpy().T)
        )


def test_early_stopping_tolerates_worse_rounds_within_patience():
    assert boosting.find_early_stop([5, 6, 4, 4, 7, 1], patience=2) == (3, 5)
    assert boosting.find_early_stop([5, 6, 4, 4, 7, 1], patience=3) == (6, None)


def test_patience_resets_only_when_cumulative_improvement_reaches_min_gain():
    assert boosting.find_early_stop([100, 99, 98, 97], patience=2, min_gain=0.05) == (
        3,
        3,
    )
    assert boosting.find_early_stop(
        [100, 97, 94, 93, 92], patience=2, min_gain=0.05
    ) == (5, 5)


def test_training_stops_well_before_max_trees(rows):
    _, table = prepare_training_data(rows, "outcome")
    settings = replace(
        CLASSIFIER,
        trees=10_000,
        learning_rate=0.4,
        max_depth=2,
        metric="logloss",
        patience=2,
    )
    train = table.where("fold > 1")
    valid = table.where("fold <= 1")
    _, errors = boosting.grow_with_early_stopping(train, valid, settings)
    assert len(errors) < 50
    tree_counts = [len(errors) + 3]
    assert (
        boosting.fit_trees(train, valid, settings, tree_counts).getNumTrees
        == np.argmin(errors) + 1
        == len(errors) - 2
    )
    assert tree_counts == [len(errors) + 3, len(errors)]


def test_importance_is_highest_for_signal_and_zero_for_constant_feature(rows):
    settings = replace(CLASSIFIER, metric="logloss", patience=5)
    result = compute_mean_importances(
        rows.fillna({"flat": 1.0}), "id", "outcome", FEATURES, settings, fits=3
    )
    importances = dict(result.select("feature", "importance").collect())
    assert max(importances, key=importances.get) == "signal"
    assert importances["flat"] == 0


def test_rejects_invalid_configs_and_inputs(rows):
    with pytest.raises(ValueError, match="task"):
        replace(CLASSIFIER, task="ranking")
    with pytest.raises(ValueError, match="metric"):
        replace(CLASSIFIER, patience=10)
    with pytest.raises(ValueError, match="metric"):
        replace(REGRESSOR, patience=10, metric="auc")
    with pytest.raises(ValueError, match="labels"):
        compute_mean_importances(rows, "id", None, FEATURES, CLASSIFIER)
    layout = FeatureLayout.fit(rows.limit(0), FEATURES)
    table = layout.training_table(
        layout.with_vectors(rows), "id", "outcome", keep=["fold"]
    )
    with pytest.raises(ValueError, match="none to train on"):
        FoldModels.fit(table, layout, CLASSIFIER)
