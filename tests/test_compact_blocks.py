"""Tests that features that are often missing together are stored and aggregated only for rows that have them."""

import numpy as np
import pyarrow as pa

from foldstack.models import binning, boosting, subsets
from foldstack.models.boosting import REGRESSION, BoostingConfig
from foldstack.models.inputs import FeatureLayout
from foldstack.sources.storage import checkpoint
from tests.support import to_pandas


def make_sparse_features(num_rows):
    """Generate 12 features present in 10% of rows, 12 present in 50% and 2 present in all rows."""
    rng = np.random.default_rng(3)
    is_present = np.repeat(
        rng.random((3, num_rows)) < [[0.1], [0.5], [1.0]], [12, 12, 2], axis=0
    )
    return np.where(is_present, rng.normal(size=is_present.shape), -9.0)


def test_sparse_features_are_compacted_losslessly():
    values = make_sparse_features(5_000)
    edges = [np.linspace(-2, 2, 31).tolist()] * 26
    # Break one feature's sparsity pattern outside the rows used to detect feature families.
    values[0, -50:] = 1.0
    features = list(map(subsets._dictionary_encode, values))
    packing = binning.fit_packing(
        edges, 10**6, subsets._find_feature_families(features)
    )
    dense_codes = binning.pack_features(features, edges, packing)
    compact_codes = binning.compact_codes(dense_codes, packing)
    assert sum(map(len, compact_codes[1])) < 0.4 * dense_codes.size
    get_bins = binning.unpack_codes(compact_codes, packing)
    for i, feature_values in enumerate(values):
        np.testing.assert_array_equal(
            get_bins(i), binning.to_bins(feature_values, edges[i])
        )


def test_feature_families_do_not_change_predictions(spark, monkeypatch):
    values = make_sparse_features(4_000)
    columns = {f"x{i}": feature_values for i, feature_values in enumerate(values)}
    df = spark.createDataFrame(
        pa.table(columns | {"label": np.sin(values[::4]).sum(axis=0)})
    ).repartition(3)
    table = checkpoint(
        FeatureLayout.fit(df, list(columns))
        .with_vectors(df)
        .select("label", "features")
    )
    settings = BoostingConfig(
        REGRESSION, trees=4, learning_rate=0.5, max_depth=3, row_sample=0.8
    )
    with subsets.as_subset(table) as subset:
        assert subset.families == [list(range(12)), list(range(12, 24))]
        scored = boosting.with_prediction(
            table, boosting.fit_trees(subset, subset, settings), "compact"
        )
    monkeypatch.setattr(subsets, "_FAMILY_BITS", np.inf)
    scored = boosting.with_prediction(
        scored, boosting.fit_trees(table, table, settings), "whole"
    )
    np.testing.assert_allclose(
        *to_pandas(scored.select("compact", "whole")).to_numpy().T, atol=1e-10
    )
