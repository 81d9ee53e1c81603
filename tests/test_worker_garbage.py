"""Garbage collection on Python workers skips objects from imported libraries after each pass."""

import gc

from foldstack.models.binned_rows import BinnedRows, _pickle_once
from foldstack.models.binning import fit_bin_edges
from foldstack.models.inputs import FeatureLayout
from foldstack.models.subsets import as_subset


def test_worker_gc_scans_few_objects_after_pass(spark):
    df = spark.range(200, numPartitions=1).selectExpr("id AS x", "0D AS label")
    with as_subset(FeatureLayout.fit(df, ["x"]).with_vectors(df)) as subset:
        with BinnedRows(subset, fit_bin_edges(subset, seed=1)) as binned_rows:
            gc_stats = (
                binned_rows._current()
                .map(lambda _: (gc.isenabled(), len(gc.get_objects())))
                .collect()
            )
    assert [
        (gc_enabled, num_objects < 25_000) for gc_enabled, num_objects in gc_stats
    ] == [(True, True)]


def test_pickle_once_does_not_freeze_gc_on_driver():
    freeze_count = gc.get_freeze_count()
    assert _pickle_once(abs)(-1) == 1 and gc.get_freeze_count() == freeze_count
