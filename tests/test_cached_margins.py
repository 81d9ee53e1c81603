"""Tests that cached margins are refreshed often for deep trees, which are expensive to re-evaluate on every pass."""

import numpy as np

from foldstack.models.binned_rows import BinnedRows
from foldstack.models.binning import fit_bin_edges
from foldstack.models.inputs import FeatureLayout
from foldstack.models.subsets import as_subset


def make_full_tree(depth):
    if not depth:
        return {"value": 1.0}
    return {
        "value": 0.0,
        "feature": 0,
        "cut": depth,
        "left": make_full_tree(depth - 1),
        "right": make_full_tree(depth - 1),
    }


def test_cached_margins_lag_by_at_most_two_deep_trees(spark):
    df = spark.range(200, numPartitions=1).selectExpr("id AS x", "0D AS label")
    with as_subset(FeatureLayout.fit(df, ["x"]).with_vectors(df)) as subset:
        with BinnedRows(subset, fit_bin_edges(subset, seed=1)) as binned:
            for num_trees in range(1, 91):
                trees = [make_full_tree(5)] * num_trees
                means = binned.mean_losses(trees, num_trees - 1, np.add)
                assert (
                    means.tolist() == [num_trees]
                    and num_trees - 1 - binned._applied <= 2
                )
