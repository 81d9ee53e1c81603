"""Test that fold models combine small batches for scoring, respect size limits and preserve row alignment."""

import numpy as np
import pytest

from foldstack.models import boosting
from foldstack.models.boosting import REGRESSION, TreeModel
from foldstack.models.cross_validation import FoldModels
from foldstack.models.inputs import FeatureLayout
from tests.support import collect_sorted_rows

LAYOUT = FeatureLayout({"x": -1.0, "y": -1.0}, [], {}, rows=95)


def step(right_leaf_value):
    tree = {
        "value": 0.0,
        "feature": 1,
        "cut": 0,
        "left": {"value": 0.0},
        "right": {"value": right_leaf_value},
    }
    return TreeModel(REGRESSION, [[], [2.5]], [tree])


def collect_fold_predictions(spark, fold_expr):
    df = spark.range(LAYOUT.rows, numPartitions=1).selectExpr(
        "id AS x", "id % 7 AS y", f"int({fold_expr}) AS fold"
    )
    models = FoldModels(LAYOUT, {1: step(2.0), 2: step(8.0)})
    return dict(
        collect_sorted_rows(
            models.predict_folds(LAYOUT.with_vectors(df)).select("x", "prediction")
        )
    )


@pytest.fixture(autouse=True)
def batches_of_ten(configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})


@pytest.fixture
def predict_batch_sizes(monkeypatch):
    monkeypatch.setattr(
        boosting,
        "_predictions",
        lambda task, edges, trees, rows: np.full(len(rows), len(rows)),
    )


def test_small_batches_are_combined_for_scoring(spark, predict_batch_sizes):
    assert set(collect_fold_predictions(spark, "1").values()) == {95}


@pytest.mark.parametrize(
    ("bound", "size"), [("_SCORED_ROWS", 30), ("_SCORED_CELLS", 60)]
)
def test_scoring_batches_respect_size_limits(
    spark, predict_batch_sizes, monkeypatch, bound, size
):
    monkeypatch.setattr(boosting, bound, size)
    assert collect_fold_predictions(spark, "1") == {
        x: 30 if x < 90 else 5 for x in range(95)
    }


def test_predictions_stay_aligned_with_rows(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_SCORED_ROWS", 30)
    assert collect_fold_predictions(spark, "id % 3") == {
        x: (5.0, 2.0, 8.0)[x % 3] * (x % 7 > 2) for x in range(95)
    }
