"""Tests that binned rows are cached in small chunks regardless of the feature count."""

from pickle import dumps

from foldstack.models.binned_rows import BinnedRows
from foldstack.models.binning import fit_bin_edges
from foldstack.models.inputs import FeatureLayout
from foldstack.models.subsets import as_subset


def test_cached_chunk_size_is_independent_of_feature_count(spark):
    cols = [f"x{i}" for i in range(60)]
    num_rows = 2_000
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS label", *(f"hash(id, '{c}') AS {c}" for c in cols)
    )
    table = FeatureLayout.fit(df, cols).with_vectors(df)
    with as_subset(table) as subset, BinnedRows(
        subset, fit_bin_edges(subset, seed=1)
    ) as binned:
        assert binned._cached[-1].map(dumps).map(len).max() < 9 * num_rows
        assert binned._current().flatMap(
            lambda block: block[2].tolist()
        ).collect() == list(range(num_rows))
