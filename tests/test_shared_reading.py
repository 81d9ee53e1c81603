"""Test that a training table shared by several model fits is read only once."""

from unittest.mock import Mock

import pytest

from foldstack.models import subsets
from foldstack.models.boosting import REGRESSION, BoostingConfig
from foldstack.models.cross_validation import compute_mean_importances
from foldstack.plans.cars import pricing

STUMP_BOOSTING = BoostingConfig(
    REGRESSION, trees=2, learning_rate=0.5, max_depth=1, metric="rmse", patience=1
)


@pytest.fixture
def readings(monkeypatch):
    spy = Mock(wraps=subsets.vector_to_array)
    monkeypatch.setattr(subsets, "vector_to_array", spy)
    return spy


def test_repeated_fits_read_training_table_once(spark, readings):
    df = spark.range(500).selectExpr("id", "id % 7 AS signal", "id % 7 * 2 AS amount")
    assert (
        compute_mean_importances(df, "id", "amount", ["signal"], STUMP_BOOSTING, fits=3)
        .first()
        .importance
        == 2
    )
    assert readings.call_count == 1


def test_early_stopping_curves_read_training_table_once(spark, tiny_dir, readings):
    assert (
        pricing.car_early_stopping_curve(
            spark, tiny_dir, settings=STUMP_BOOSTING
        ).count()
        == 2
    )
    assert readings.call_count == 1


def test_pool_reads_training_table_once_per_encoding(spark, tiny_dir, readings):
    pricing.car_bagged_boosted(spark, tiny_dir, models=3, settings=STUMP_BOOSTING)
    assert readings.call_count == 2
