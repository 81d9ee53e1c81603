"""Tests for correlations, distributions and model-free feature selection."""

import math

import numpy as np
import pandas as pd
import pytest
from foldstack.operators import profile
from foldstack.sources.tables import create_small_dataframe
from tests.support import query, to_pandas


def reference_correlation(x, y, tolerance):
    both_finite = np.isfinite(x) & np.isfinite(y)
    if both_finite.sum() < 2 or any(
        np.ptp(values[both_finite]) <= tolerance * np.abs(values[both_finite]).max()
        for values in (x, y)
    ):
        return both_finite.sum(), None
    return (
        both_finite.sum(),
        np.corrcoef(
            x[both_finite] - x[both_finite][0], y[both_finite] - y[both_finite][0]
        )[0, 1],
    )


def test_profiling_handles_constant_and_all_null_columns(spark):
    df = create_small_dataframe(
        spark,
        [(0.1, None, float(x)) for x in range(9)],
        "flat double, void double, x double",
    ).repartition(4)
    bins = to_pandas(profile.histogram(df, ["flat", "void"], 2)).sort_values("bin")
    assert bins[["lower_edge", "count"]].to_numpy().ravel() == pytest.approx(
        [-0.4, 0, 0.1, 9]
    )
    curves = to_pandas(profile.density_curves(df, df.columns)).sort_values("point")
    assert set(curves["feature"]) == {"x"}
    assert np.trapezoid(curves["density"], curves["x"]) == pytest.approx(1, abs=0.01)
    assert profile.fit_trend_lines(df, ["flat"], "x").first() == (
        "flat",
        9,
        None,
        None,
        None,
    )
    assert tuple(profile.fit_trend_lines(df, ["x"], "flat").first()) == (
        "x",
        9,
        0,
        pytest.approx(0.1),
        None,
    )


@pytest.fixture
def table(spark):
    rows = [
        (
            i,
            i % 2,
            math.sin(i),
            2 * math.sin(i),
            1,
            i if i < 3 else None,
            i % 3 if i < 4 else None,
            "ab"[i // 5],
        )
        for i in range(10)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "id int, y int, x double, twin double, flat int, gappy int, edge int, c string",
    )
