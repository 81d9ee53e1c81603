"""Tests that each fold's model scores only its validation fold and the holdout set."""

from foldstack.models.boosting import REGRESSION, TreeModel
from foldstack.models.cross_validation import FoldModels
from foldstack.models.inputs import FeatureLayout
from tests.support import physical_plan, collect_sorted_rows


def make_stump_model(value):
    tree = {
        "value": 0.0,
        "feature": 0,
        "cut": 0,
        "left": {"value": -value},
        "right": {"value": value},
    }
    return TreeModel(REGRESSION, [[0.5]], [tree])


def test_single_udf_scores_all_folds(spark):
    layout = FeatureLayout({"x": -1.0}, [], {}, rows=6)
    table = layout.with_vectors(
        spark.range(6, numPartitions=2).selectExpr(
            "int(id div 2) AS fold", "id % 2 AS x"
        )
    )
    scored = FoldModels(
        layout,
        {1: make_stump_model(1.0), 2: make_stump_model(2.0), 3: make_stump_model(9.0)},
    ).predict_folds(table)
    assert physical_plan(scored).count("predict(") == 1
    assert collect_sorted_rows(scored) == [
        (0, 0, -4.0),
        (0, 1, 4.0),
        (1, 0, -1.0),
        (1, 1, 1.0),
        (2, 0, -2.0),
        (2, 1, 2.0),
    ]
