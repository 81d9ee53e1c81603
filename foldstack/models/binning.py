"""Discretize feature vectors into compact bin indices for histogram-based tree training."""

import math
import sys
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from foldstack.models.inputs import BINS
from foldstack.models.subsets import EncodedColumn, Subset

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One entry per feature: ascending bin edges if numeric, or the cardinality if categorical.
BinEdges = Sequence[list[float] | int]
# Maps a feature index to that feature's bin indices for a set of rows.
BinLookup = Callable[[int], np.ndarray]
# Each row's index into the stored codes per family (``None`` if all rows are stored), and the stored codes per bundle.
Codes = tuple[Sequence[np.ndarray | None], Sequence[np.ndarray]]

_MIN_SAMPLE_ROWS = 10_000
# A histogram over this many codes fits in the CPU cache.
_MAX_BUNDLE_CODES = 4_096
# Above this total bin count there are many bundles, so each is limited to fewer codes.
_WIDE_BINS, _WIDE_BUNDLE_CODES = 2_048, BINS**2
# Number of rows per block used to estimate a family's most frequent codes.
_COMMON_CODE_ROWS = 256


def _quantile_edges(
    sample: np.ndarray, expected_size: float, max_bins: int
) -> list[float]:
    """Return approximate quantile edges midway between values, padding the sample with zeros to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (num_zeros := expected_size - counts.sum()) > 1e-9:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, num_zeros)
    edges = (values[:-1] + values[1:]) / 2
    if len(edges) < max_bins:
        return edges.tolist()
    cum_counts = np.cumsum(counts)
    stride = expected_size / max_bins
    steps = np.arange(math.ceil(cum_counts[-1] / stride))
    nearest = np.searchsorted(
        (cum_counts[:-1] + cum_counts[1:]) / 2,
        np.cumsum(np.full(len(steps), stride)),
        "right",
    )
    distinct = np.maximum.accumulate(nearest - steps) + steps
    return edges[distinct[distinct < len(edges)]].tolist()


def fit_bin_edges(rows: Subset, seed: int) -> BinEdges:
    """Compute bin edges from a bounded sample of the rows, matching MLlib's binning."""
    if not rows.size:
        raise ValueError("There are no rows to train on")
    max_bins = max([min(BINS, rows.size), *rows.levels.values()])
    fraction = min(1.0, max(max_bins**2, _MIN_SAMPLE_ROWS) / rows.size)
    columns = enumerate(rows.sample(fraction, seed))
    return [
        rows.levels.get(i) or _quantile_edges(values, fraction * rows.size, max_bins)
        for i, values in columns
    ]


def to_bins(values: np.ndarray, edges: list[float] | int) -> np.ndarray:
    """Return one feature's bin indices: the category code, or the number of edges below a numeric value."""
    if isinstance(edges, int):
        return values.astype(np.intp)
    if len(edges) > 2 * BINS:
        return np.searchsorted(edges, values)
    # With few edges, comparing against all of them is faster than a binary search.
    return (
        (np.ascontiguousarray(values) > np.array(edges)[:, None])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )


class FeaturePacking(NamedTuple):
    """Layout that packs several features' bins into a mixed-radix code, so they share one histogram update per row.

    ``sizes`` holds each feature's bin count. Each entry of ``bundles`` lists its features, most significant first.
    Each entry of ``families`` is a range of bundles; the last covers the features that belong to no family.
    """

    sizes: list[int]
    categorical: list[bool]
    bundles: list[list[int]]
    families: list[range]


def _bundle_features(
    features: Sequence[int], sizes: Sequence[int], max_codes: int
) -> list[list[int]]:
    capacity = np.full(len(features), max_codes)
    bundles = []
    for feature in sorted(features, key=lambda feature: -sizes[feature]):
        bundle_idx = next(
            iter(np.flatnonzero(capacity[: len(bundles)] >= sizes[feature])),
            len(bundles),
        )
        if bundle_idx == len(bundles):
            bundles.append([])
        bundles[bundle_idx].append(feature)
        capacity[bundle_idx] //= sizes[feature]
    return bundles


def fit_packing(
    edges: BinEdges, num_rows: int, families: Sequence[Sequence[int]] = ()
) -> FeaturePacking:
    """Bundle each family's features, largest first. Small datasets get small bundles to keep histogram scans cheap."""
    sizes = [entry if isinstance(entry, int) else len(entry) + 1 for entry in edges]
    bundles = []
    ranges = []
    max_codes = min(
        _MAX_BUNDLE_CODES if sum(sizes) <= _WIDE_BINS else _WIDE_BUNDLE_CODES,
        num_rows // 64,
    )
    for features in (*families, sorted(set(range(len(sizes))).difference(*families))):
        family_bundles = _bundle_features(features, sizes, max_codes)
        ranges.append(range(len(bundles), len(bundles) + len(family_bundles)))
        bundles += family_bundles
    return FeaturePacking(
        sizes, [isinstance(entry, int) for entry in edges], bundles, ranges
    )


def bundle_cardinalities(packing: FeaturePacking) -> list[int]:
    """Return the number of possible codes for each bundle."""
    return [
        math.prod(packing.sizes[feature] for feature in bundle)
        for bundle in packing.bundles
    ]


def pack_features(
    features: Sequence[EncodedColumn], edges: BinEdges, packing: FeaturePacking
) -> np.ndarray:
    """Pack a batch into a code matrix of shape (bundles, rows), binning each distinct value only once."""
    codes = np.zeros(
        (len(packing.bundles), len(features[0][1])),
        np.min_scalar_type(max(bundle_cardinalities(packing))),
    )
    for bundle_codes, bundle in zip(codes, packing.bundles):
        for feature in bundle:
            (distinct, indices), size = features[feature], packing.sizes[feature]
            if (
                packing.categorical[feature]
                and not ((distinct >= 0) & (distinct < size)).all()
            ):
                raise ValueError(
                    f"The codes of feature {feature} must lie between 0 and {size - 1}"
                )
            bundle_codes *= size
            bundle_codes += (
                to_bins(distinct, edges[feature]).astype(codes.dtype).take(indices)
            )
    return codes


def compact_codes(codes: np.ndarray, packing: FeaturePacking) -> Codes:
    """Compress the codes by storing each family's most frequent combination only once, at index 0."""
    indices, stored = [], []
    for family in packing.families[:-1]:
        family_codes = codes[family.start : family.stop]
        (mode, _), *_ = Counter(
            map(tuple, family_codes[:, :_COMMON_CODE_ROWS].T.tolist())
        ).most_common(1)
        mode = np.array(mode, codes.dtype)[:, None]
        differs = (family_codes != mode).any(axis=0)
        indices.append(
            (np.cumsum(differs) * differs).astype(np.min_scalar_type(differs.sum()))
        )
        stored.extend(np.hstack([mode, family_codes.compress(differs, axis=1)]))
    return [*indices, None], [*stored, *codes[packing.families[-1].start :]]


def take_code_rows(codes: Codes, row_indices: np.ndarray) -> Codes:
    """Select the codes of the rows at the given indices."""
    family_indices, stored = codes
    return [
        row_indices if indices is None else indices.take(row_indices)
        for indices in family_indices
    ], stored


def unpack_codes(codes: Codes, packing: FeaturePacking) -> BinLookup:
    """Return a lookup that lazily decodes and caches each feature's bin indices."""
    bundle_ids = {
        feature: i for i, bundle in enumerate(packing.bundles) for feature in bundle
    }
    indices = [idx for idx, family in zip(codes[0], packing.families) for _ in family]
    stored = codes[1]
    expand = cache(
        lambda i: stored[i] if indices[i] is None else stored[i].take(indices[i])
    )

    @cache
    def get_bins(feature: int) -> np.ndarray:
        bundle = packing.bundles[bundle_ids[feature]]
        size = packing.sizes[feature]
        digits = expand(bundle_ids[feature]) // math.prod(
            packing.sizes[f] for f in bundle[bundle.index(feature) + 1 :]
        )
        return (digits - digits // size * size).astype(np.min_scalar_type(size))

    return get_bins


def totals_by_bin(totals: np.ndarray, packing: FeaturePacking) -> np.ndarray:
    """Convert (bundle, node, code) histograms to (node, bin) histograms, concatenated in feature order."""
    feature_totals = {}
    for bundle_totals, bundle, num_codes in zip(
        totals, packing.bundles, bundle_cardinalities(packing)
    ):
        remaining = bundle_totals[:, :num_codes]
        for feature in bundle:
            grid = remaining.reshape(len(bundle_totals), packing.sizes[feature], -1)
            feature_totals[feature], remaining = grid.sum(axis=2), grid.sum(axis=1)
    return np.concatenate(
        [feature_totals[feature] for feature in sorted(feature_totals)], axis=1
    )
