"""Training trees on binned rows produces the same models as MLlib with less computation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor

from foldstack.models import binned_rows, boosting, draws
from foldstack.models.boosting import CLASSIFICATION, REGRESSION, BoostingConfig
from foldstack.models.inputs import FeatureLayout
from foldstack.sources.storage import checkpoint
from tests.support import pairwise_auc, to_pandas

FEATURES = {
    "signal": "randn(1)",
    "noise": "rand(20)",
    "gappy": "if(rand(40) < 0.3, NULL, randn(60))",
    "rare": "int(rand(80) < 0.1)",
    "code": "int(9 * rand(100))",
}
TARGET_EXPR = "signal + nvl(gappy, 2) * rare + code % 3 + randn(120)"
CLASSIFIER = BoostingConfig(CLASSIFICATION, trees=8, learning_rate=0.4, max_depth=3)
REGRESSOR = replace(CLASSIFIER, task=REGRESSION)


def make_synthetic_table(spark, task, num_rows=3_000):
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        *(f"{expr} AS {name}" for name, expr in FEATURES.items())
    )
    df = checkpoint(
        df.selectExpr(
            "*",
            f"double({TARGET_EXPR}{'' if task == REGRESSION else ' > 1.5'}) AS label",
        )
    )
    layout = FeatureLayout.fit(df, list(FEATURES), arities={"code": 9})
    return layout.with_vectors(df).select("label", "features")


def run_and_count_spark_jobs(spark, job_group, action):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("seed", [0, 42, -(2**40)])
def test_uniform_draws_match_spark_rand_at_any_offset(spark, seed):
    expected = to_pandas(
        spark.range(3_000, numPartitions=1).selectExpr(f"rand({seed}L) AS draw")
    )["draw"]
    for offset, count in ((0, 1), (0, 3_000), (1_237, 100)):
        np.testing.assert_array_equal(
            draws.draw_uniforms(seed, count, offset), expected[offset : offset + count]
        )


@pytest.mark.parametrize(
    ("settings", "rows"),
    [
        (CLASSIFIER, 3_000),
        (replace(REGRESSOR, column_sample=0.6, max_depth=4), 3_000),
        (replace(CLASSIFIER, column_sample=0.6, row_sample=0.85), 160_000),
    ],
)
def test_predictions_match_mllib_with_same_seed(spark, settings, rows):
    df = make_synthetic_table(spark, settings.task, rows)
    is_regression = settings.task == REGRESSION
    estimator = (GBTRegressor if is_regression else GBTClassifier)(
        maxIter=settings.trees,
        stepSize=(
            settings.learning_rate / 2 if is_regression else settings.learning_rate
        ),
        maxDepth=settings.max_depth,
        featureSubsetStrategy=str(settings.column_sample),
        subsamplingRate=settings.row_sample,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    model = boosting.fit_trees(df, df, settings)
    scored_df = boosting.with_prediction(estimator.fit(df).transform(df), model, "own")
    predictions_pdf = to_pandas(
        scored_df.select(
            "own", "prediction" if is_regression else vector_to_array("probability")[1]
        )
    )
    np.testing.assert_allclose(*predictions_pdf.to_numpy().T, atol=1e-9)


def test_training_beyond_expected_trees_fits_each_tree_once(spark):
    df = make_synthetic_table(spark, REGRESSION)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    settings = replace(
        REGRESSOR, trees=80, max_depth=1, metric="rmse", patience=8, expected_trees=4
    )
    model, num_jobs = run_and_count_spark_jobs(
        spark, "long fit", lambda: boosting.fit_trees(df, df, settings)
    )
    assert model.getNumTrees == 80 and num_jobs < 100
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_auc_is_exact_across_multiple_score_ranges(spark, monkeypatch):
    for name, value in {"_RANKED_MARGINS": 2_000, "_MAX_TASK_CODES": 1_000}.items():
        monkeypatch.setattr(binned_rows, name, value)
    df = make_synthetic_table(spark, CLASSIFICATION)
    model = boosting.fit_trees(df, df, replace(CLASSIFIER, trees=2))
    scored_pdf = to_pandas(
        boosting.with_prediction(df, model, "own").select("label", "own")
    )
    expected = 1 - pairwise_auc(scored_pdf["label"], scored_pdf["own"])
    assert boosting.evaluate_each_iteration(model, df, "auc")[-1] == pytest.approx(
        expected, abs=1e-12
    )


def test_tree_reduce_sums_arrays_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(binned_rows, "_FAN_IN", 2)
    partial_sums_rdd = spark.sparkContext.parallelize(
        [np.array([partition_id, 1]) for partition_id in range(5)], 5
    )
    assert binned_rows._sum_arrays(partial_sums_rdd).tolist() == [10, 5]
