"""Tests that concurrency is limited for large fits so that their cached bins stay in memory."""

from unittest.mock import Mock

from foldstack.models import cross_validation
from foldstack.models.boosting import REGRESSION, BoostingConfig


def test_fit_concurrency_decreases_with_dataset_size():
    sizes = (0, 200_000, 2_000_000, 10**9)
    assert [
        cross_validation.fits_at_once(Mock(size=size, width=460)) for size in sizes
    ] == [10, 10, 4, 2]


def test_all_fits_are_included_when_concurrency_is_limited(spark, monkeypatch):
    spy = Mock(wraps=cross_validation.map_concurrently)
    monkeypatch.setattr(cross_validation, "map_concurrently", spy)
    monkeypatch.setattr(cross_validation, "_CACHED_CELLS", 1_000)
    df = spark.range(500, numPartitions=1).selectExpr(
        "id", "id % 7 AS signal", "id % 7 * 2 AS amount"
    )
    settings = BoostingConfig(REGRESSION, trees=2, learning_rate=0.5, max_depth=1)
    assert (
        cross_validation.compute_mean_importances(
            df, "id", "amount", ["signal"], settings, fits=5
        )
        .first()
        .importance
        == 2
    )
    assert spy.call_args.args[2:] == (range(5), 2)
