"""Regression trees over binned features: prediction and histogram-based split finding.

A node is a dictionary with a ``value``. Internal nodes also have a ``feature``, ``left`` and ``right`` children, and
a ``cut``: the last bin routed left for a numeric feature, or the list of codes routed left for a categorical one.

Histogram entries are complex numbers, ``target_sum + row_count * 1j``, so a single addition updates both.
"""

import sys
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import numpy as np
from pyspark import cloudpickle

from foldstack.models.binning import BinLookup, FeaturePacking

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Node = dict[str, Any]

# Gains within this relative tolerance are tied. The first is chosen, so splits don't depend on summation order.
_TIE_TOLERANCE = 1e-10
# A variance below this fraction of the mean square is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-14
# Up to this many codes, direct comparison is faster than a lookup table.
_MAX_COMPARED_CODES = 24


def _goes_left(node: Node, get_bins: BinLookup) -> np.ndarray:
    bins, cut = get_bins(node["feature"]), node["cut"]
    if isinstance(cut, int):
        return bins <= cut
    if len(cut) <= _MAX_COMPARED_CODES:
        return reduce(np.logical_or, (bins == code for code in cut))
    return np.bincount(cut, minlength=max(cut) + 2).astype(bool).take(bins, mode="clip")


def _find_leaf_indices(
    node: Node, get_bins: BinLookup, leaf_values: list[float]
) -> np.ndarray:
    if "feature" not in node:
        leaf_values.append(node["value"])
        return np.min_scalar_type(len(leaf_values)).type(len(leaf_values) - 1)
    left, right = (
        _find_leaf_indices(node[side], get_bins, leaf_values)
        for side in ("left", "right")
    )
    return right - _goes_left(node, get_bins).view(np.uint8) * (right - left)


def predict_tree(tree: Node, get_bins: BinLookup) -> np.ndarray:
    """Return the predicted leaf value for each row."""
    leaf_values = []
    leaf_indices = _find_leaf_indices(tree, get_bins, leaf_values)
    return np.take(leaf_values, leaf_indices)


def reached(
    node: Node, get_bins: BinLookup, row_mask: np.ndarray
) -> Iterator[tuple[Node, np.ndarray]]:
    """Yield each leaf with a mask of the rows in ``row_mask`` that are routed to it."""
    if "feature" not in node:
        yield node, row_mask
        return
    left_mask = row_mask & _goes_left(node, get_bins)
    yield from reached(node["left"], get_bins, left_mask)
    yield from reached(node["right"], get_bins, row_mask ^ left_mask)


def get_split_features(node: Node) -> list[int]:
    """Return the feature index of every split in the tree."""
    return (
        [
            node["feature"],
            *get_split_features(node["left"]),
            *get_split_features(node["right"]),
        ]
        if "feature" in node
        else []
    )


def _find_best_split(
    histogram: np.ndarray,
    packing: FeaturePacking,
    feature_subset: np.ndarray,
    min_rows: int,
) -> tuple | None:
    """Return the feature, cut and child totals of the split that most reduces squared error; ``None`` if none does."""
    sizes = np.array(packing.sizes)
    bin_features = np.repeat(np.arange(len(sizes)), sizes)
    offsets = np.cumsum(sizes) - sizes
    order = np.arange(len(histogram))
    node_total = histogram[: sizes[0]].sum()
    if any(packing.categorical):
        # The optimal categorical split is a prefix of the codes sorted by mean target.
        means = np.divide(
            histogram.real,
            histogram.imag,
            out=np.full(len(histogram), np.inf),
            where=histogram.imag > 0,
        )
        order = np.lexsort(
            (np.where(np.repeat(packing.categorical, sizes), means, 0), bin_features)
        )
        histogram = histogram[order]
    num_left = np.cumsum(histogram.imag) - bin_features * node_total.imag
    num_right = node_total.imag - num_left
    # Deviations from the node mean sum to zero within each feature, so one cumulative sum covers all features.
    residual_sums = np.cumsum(
        histogram.real - histogram.imag * (node_total.real / node_total.imag)
    )
    gains = np.where(
        np.minimum(num_left, num_right) >= min_rows,
        residual_sums**2 / np.maximum(num_left * num_right, 1),
        0,
    )
    best_gains = np.maximum.reduceat(gains, offsets)[feature_subset]
    gain_threshold = best_gains.max() * (1 - _TIE_TOLERANCE)
    if not gain_threshold > 0:
        return None
    feature = int(feature_subset[np.argmax(best_gains >= gain_threshold)])
    start = offsets[feature]
    end = start + np.argmax(gains[start:] >= gain_threshold) + 1
    cut = (
        sorted((order[start:end] - start).tolist())
        if packing.categorical[feature]
        else int(end - start - 1)
    )
    return (
        feature,
        cut,
        histogram[start:end].sum(),
        histogram[end : start + sizes[feature]].sum(),
    )


def grow_tree(
    compute_histograms: Callable[[Node, list[Node]], np.ndarray],
    packing: FeaturePacking,
    feature_subsets: Iterator[np.ndarray],
    max_depth: int,
    min_rows: int,
    weight: float,
) -> Node:
    """Grow a tree level by level. A node's value is ``weight`` times its mean target.

    ``compute_histograms`` takes the current tree and a list of its leaves, and returns each leaf's histogram followed
    by its sum of squared targets. Only the smaller sibling's histogram is computed; the other is derived by
    subtracting it from the parent's. ``feature_subsets`` yields the candidate split features for each node in turn.
    """
    root = {}
    level = [(root, compute_histograms(root, [root])[0])]
    for depth in range(1, max(max_depth, 1) + 1):
        parents = []
        for node, histogram in level:
            node_total = histogram[: packing.sizes[0]].sum()
            sum_squares = histogram[-1].real
            node.setdefault("value", float(weight * node_total.real / node_total.imag))
            if (
                depth > max_depth
                or sum_squares - node_total.real**2 / node_total.imag
                <= _ROUNDING_TOLERANCE * sum_squares
            ):
                continue
            if split := _find_best_split(
                histogram[:-1], packing, next(feature_subsets), min_rows
            ):
                node["feature"], node["cut"], left, right = split
                node["left"], node["right"] = (
                    {"value": float(weight * s.real / s.imag)} for s in (left, right)
                )
                parents.append(
                    (
                        node,
                        histogram,
                        node["left" if left.imag <= right.imag else "right"],
                    )
                )
        if not parents or depth == max_depth:
            break
        child_histograms = compute_histograms(
            root, [smaller_child for _, _, smaller_child in parents]
        )
        # Reverse the order so that the most recently created node samples its features first, as in MLlib.
        level = [
            (
                child,
                (
                    child_histogram
                    if child is smaller_child
                    else histogram - child_histogram
                ),
            )
            for (node, histogram, smaller_child), child_histogram in zip(
                parents, child_histograms
            )
            for child in (node["left"], node["right"])
        ][::-1]
    return root
