"""Spark passes for gradient boosting: histograms for the next tree level, and evaluation metrics after each tree.

Rows are binned once and cached in blocks, at about one byte per feature. They stay on the executors; the driver only
collects aggregates whose size is independent of the row count.
"""

import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import groupby, pairwise
from operator import add
from pickle import loads
from typing import Self

import numpy as np
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle

from foldstack.models.binning import (
    Codes,
    BinEdges,
    FeaturePacking,
    bundle_cardinalities,
    compact_codes,
    fit_packing,
    pack_features,
    take_code_rows,
    totals_by_bin,
    unpack_codes,
)
from foldstack.models.draws import draw_uniforms
from foldstack.models.subsets import Batch, Subset
from foldstack.models.trees import Node, predict_tree, reached, get_split_features

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Source row ranges as (partition, start, size), then the rows' codes, labels and margins (summed predictions so far).
Block = tuple[Sequence[tuple[int, int, int]], Codes, np.ndarray, np.ndarray]
# Computes one value per row from its label and margin.
RowFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_BLOCK_ROWS = 2**16
# Target range of codes per task. A row's label and margin take about as long to process as _ROW_CODES extra codes.
_MIN_TASK_CODES = 2**21
_MAX_TASK_CODES = 2**25
_ROW_CODES = 24
# Number of task results combined at each node of the tree aggregation.
_FAN_IN = 32
# Every pass applies the trees missing from the cached margins. This many splits cost about as much as one tree.
_TREE_SPLITS = 10
# Checkpoint interval for truncating the lineage, as a multiple of the number of trees the margins may lag by.
_LAGS_PER_CHECKPOINT = 12
# Number of margins ranked per task.
_RANKED_MARGINS = 2**21
# Threshold for gc.freeze(). Library imports create many times this many long-lived objects; a pass creates almost none.
_LASTING_OBJECTS = 10_000


def _build_block(packing: FeaturePacking, chunks: Sequence[tuple]) -> Block:
    runs = [list(group) for _, group in groupby(chunks, key=lambda chunk: chunk[0])]
    row_ranges = [(*run[0][:2], sum(len(labels) for *_, labels in run)) for run in runs]
    _, _, codes, labels = zip(*chunks)
    return (
        row_ranges,
        compact_codes(np.hstack(codes), packing),
        np.hstack(labels),
        np.zeros(1),
    )


def _iter_blocks(
    subset: int, edges: BinEdges, packing: FeaturePacking, batches: Iterator[Batch]
) -> Iterator[Block]:
    chunks, n_rows = [], 0
    for partition, starts, masks, features, labels in batches:
        if (mask := masks[subset]).any():
            codes = pack_features(features, edges, packing).compress(mask, axis=1)
            chunks.append((partition, int(starts[subset]), codes, labels[mask]))
            n_rows += codes.shape[1]
        if n_rows >= _BLOCK_ROWS:
            yield _build_block(packing, chunks)
            chunks, n_rows = [], 0
    if chunks:
        yield _build_block(packing, chunks)


def _flatten_block(block: Block) -> list:
    """Flatten a block into its arrays. Tasks load arrays that fit in the CPU cache much faster than whole blocks."""
    row_ranges, (indices, bundle_codes), labels, margins = block
    return [labels, margins, *indices, *bundle_codes, row_ranges]


def _reassemble_blocks(packing: FeaturePacking, pieces: Iterable) -> Iterator[Block]:
    n_families = len(packing.families)
    for labels, margins, *codes, row_ranges in zip(
        *[iter(pieces)] * (n_families + len(packing.bundles) + 3)
    ):
        yield row_ranges, (codes[:n_families], codes[n_families:]), labels, margins


def _update_margins(
    packing: FeaturePacking, trees: Sequence[Node], block: Block
) -> Block:
    row_ranges, codes, labels, margins = block
    columns = unpack_codes(codes, packing)
    return (
        row_ranges,
        codes,
        labels,
        sum((predict_tree(tree, columns) for tree in trees), margins),
    )


def _staged_margins(
    packing: FeaturePacking,
    skipped: Sequence[Node],
    trees: Sequence[Node],
    block: Block,
) -> Iterator:
    _, codes, labels, margins = _update_margins(packing, skipped, block)
    columns = unpack_codes(codes, packing)
    for tree in trees:
        margins = margins + predict_tree(tree, columns)
        yield np.broadcast_to(margins, labels.shape)


def _segment_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.array([values[start:end].sum() for start, end in pairwise([0, *ends])])


def _accumulate_histograms(
    histograms: np.ndarray,
    packing: FeaturePacking,
    codes: Codes,
    row_stats: np.ndarray,
    counts: Sequence[int],
) -> None:
    """Add rows grouped by leaf to ``histograms``. A leaf's rows with a family's most common codes are added in bulk."""
    starts = np.arange(len(counts)) * (histograms.shape[1] // len(counts))
    ends = np.cumsum(counts)
    row_offsets = np.repeat(starts, counts)
    leaf_totals = _segment_sums(row_stats, ends)
    for family, indices in zip(packing.families, codes[0]):
        offsets, weights = row_offsets, row_stats
        if family is not packing.families[-1]:
            non_default_rows = np.flatnonzero(indices > 0)
            indices = np.append(indices.take(non_default_rows), np.zeros_like(starts))
            weights = row_stats.take(non_default_rows)
            weights = np.append(
                weights,
                leaf_totals
                - _segment_sums(weights, np.searchsorted(non_default_rows, ends)),
            )
            offsets = np.append(row_offsets.take(non_default_rows), starts)
        for bundle in family:
            bundle_codes = codes[1][bundle]
            np.add.at(
                histograms[bundle],
                offsets
                + (bundle_codes if indices is None else bundle_codes.take(indices)),
                weights,
            )


def _compute_task_histograms(
    packing: FeaturePacking,
    earlier: Sequence[Node],
    target: RowFunction,
    share: float,
    seed: int,
    tree: Node,
    leaves: Sequence[Node],
    blocks: Iterator[Block],
) -> Iterator[np.ndarray]:
    width = max(bundle_cardinalities(packing))
    sum_squares = np.zeros(len(leaves))
    histograms = np.zeros((len(packing.bundles), len(leaves) * width), complex)
    for row_ranges, codes, labels, margins in blocks:
        n_rows = len(labels)
        draws = (
            draw_uniforms(seed + partition + 1, count, start)
            for partition, start, count in row_ranges
        )
        sample_mask = (
            np.concatenate(list(draws)) < share if share < 1 else np.ones(n_rows, bool)
        )
        leaf_masks = {
            id(leaf): mask
            for leaf, mask in reached(tree, unpack_codes(codes, packing), sample_mask)
        }
        leaf_rows = [np.flatnonzero(leaf_masks[id(leaf)]) for leaf in leaves]
        rows = np.concatenate(leaf_rows)
        counts = list(map(len, leaf_rows))
        if counts[0] < n_rows:
            codes, labels, margins = (
                take_code_rows(codes, rows),
                labels[rows],
                np.broadcast_to(margins, n_rows)[rows],
            )
        targets = target(
            *_update_margins(packing, earlier, (None, codes, labels, margins))[2:]
        )
        sum_squares += _segment_sums(targets * targets, np.cumsum(counts))
        _accumulate_histograms(histograms, packing, codes, targets + 1j, counts)
    yield np.column_stack(
        [
            totals_by_bin(histograms.reshape(-1, len(leaves), width), packing),
            sum_squares,
        ]
    )


def _run_pickled(code: bytes, *arguments: object) -> object:
    """Call a pickled function.

    A worker runs garbage collection after every task, and a fit has thousands of short tasks. Library objects live as
    long as the worker, so they are frozen to exclude them from collection. Non-worker processes are unaffected.
    """
    if TaskContext.get() and len(gc.get_objects(generation=2)) > _LASTING_OBJECTS:
        gc.freeze()
    return loads(code)(*arguments)


@cache
def _pickle_once(function: Callable) -> Callable:
    """Return a cached, pre-pickled wrapper for ``function``. Re-pickling it on every pass blocks concurrent fits."""
    return partial(_run_pickled, cloudpickle.dumps(function))


def _sum_arrays(rdd: RDD) -> np.ndarray:
    """Sum an RDD of arrays, using tree aggregation if there are many partitions."""
    while (n_groups := math.ceil(rdd.getNumPartitions() / _FAN_IN)) > 1:
        keyed = rdd.mapPartitionsWithIndex(
            lambda partition, arrays: [(partition // _FAN_IN, sum(arrays))]
        )
        rdd = keyed.reduceByKey(add, n_groups, int).values()
    return sum(rdd.collect())


def _count_margins(
    staged: Callable[[Block], Iterator],
    bounds: Sequence[np.ndarray],
    blocks: Iterator[Block],
) -> Iterator:
    """Yield each class's distinct margins and their counts, keyed by boosting stage and margin bucket."""
    if not (blocks := list(blocks)):
        return
    is_positive = np.concatenate([labels == 1 for _, _, labels, _ in blocks])
    for stage, (stage_bounds, *block_margins) in enumerate(
        zip(bounds, *map(staged, blocks))
    ):
        margins, bucketed = np.concatenate(block_margins), []
        for class_mask in (is_positive, ~is_positive):
            values, counts = np.unique(margins[class_mask], return_counts=True)
            counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
            bucketed += [
                np.split(array, np.searchsorted(values, stage_bounds))
                for array in (values, counts)
            ]
        yield from (
            ((stage, bucket), value_counts)
            for bucket, value_counts in enumerate(zip(*bucketed))
        )


def _count_discordant_pairs(tallies: Iterable[tuple]) -> tuple[int, int, int]:
    """Return a bucket's positive count, negative count and twice its number of discordant pairs.

    A pair is discordant if the positive has the lower margin. A tie counts as half a pair.
    """
    pos_margins, pos_counts, neg_margins, neg_counts = map(
        np.concatenate, zip(*tallies)
    )
    order = np.argsort(pos_margins)
    pos_margins = pos_margins[order]
    pos_cumsum = np.append(0, np.cumsum(pos_counts[order], dtype=np.int64))
    discordant_x2 = (
        pos_cumsum[np.searchsorted(pos_margins, neg_margins, "left")]
        + pos_cumsum[np.searchsorted(pos_margins, neg_margins, "right")]
    )
    return (
        int(pos_cumsum[-1]),
        int(neg_counts.sum()),
        int(discordant_x2 @ neg_counts.astype(np.int64)),
    )


class BinnedRows:
    """A subset's labels and binned features, cached until the ``with`` block exits.

    The ensemble passed to the methods may grow between calls but must never shrink. The cached margins are updated
    every few trees.
    """

    def __init__(self, rows: Subset, edges: BinEdges) -> None:
        self.packing = fit_packing(edges, rows.size, rows.families)
        self.size = rows.size
        n_codes = rows.size * (len(self.packing.bundles) + _ROW_CODES)
        n_tasks = max(
            1,
            math.isqrt(n_codes // _MIN_TASK_CODES),
            math.ceil(n_codes / _MAX_TASK_CODES),
        )
        blocks = rows.batches.coalesce(n_tasks).mapPartitions(
            partial(_iter_blocks, rows.number, edges, self.packing)
        )
        self._cached = []
        self._cache(blocks)
        self._applied = self._saved = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)

    def _cache(self, blocks: RDD) -> None:
        self._cached.append(
            blocks.flatMap(_flatten_block).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )

    def _current(self) -> RDD:
        return self._cached[-1].mapPartitions(
            partial(_pickle_once(_reassemble_blocks), self.packing)
        )

    def _release(self, keep: int = 1) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _after(self, trees: Sequence[Node]) -> tuple[RDD, Sequence[Node]]:
        """Return the blocks and the trees not yet applied to their margins, refreshing the cache if it lags too far.

        Wider rows cost more to re-cache, so they are allowed a larger lag.
        """
        pending = trees[self._applied :]
        max_lag = math.isqrt(len(self.packing.bundles) + _ROW_CODES) + 1
        if (
            len(pending) >= max_lag
            or sum(len(get_split_features(tree)) for tree in pending)
            >= max_lag * _TREE_SPLITS
        ):
            self._cache(
                self._current().map(partial(_update_margins, self.packing, pending))
            )
            self._applied = len(trees)
            if self._applied - self._saved >= max_lag * _LAGS_PER_CHECKPOINT:
                self._cached[-1].checkpoint()
                self._saved = self._applied
        return self._current(), trees[self._applied :]

    def totals(
        self,
        trees: Sequence[Node],
        target: RowFunction,
        share: float,
        seed: int,
        tree: Node,
        leaves: Sequence[Node],
    ) -> np.ndarray:
        """Compute histograms for ``leaves`` of the ``tree`` after ``trees``, sampling a ``share`` of the rows."""
        blocks, pending = self._after(trees)
        compute_histograms = partial(
            _pickle_once(_compute_task_histograms),
            self.packing,
            pending,
            target,
            share,
            seed,
            tree,
            leaves,
        )
        histograms = _sum_arrays(blocks.mapPartitions(compute_histograms))
        self._release()
        return histograms

    def mean_losses(
        self, trees: Sequence[Node], start: int, loss_fn: RowFunction
    ) -> np.ndarray:
        """Return the mean loss after each tree in ``trees[start:]``."""
        if not self.size:
            raise ValueError("There are no rows to measure the error on")
        blocks, pending = self._after(trees[:start])
        staged = partial(_staged_margins, self.packing, pending, trees[start:])

        def sum_losses(block: Block) -> np.ndarray:
            return np.array(
                [loss_fn(block[2], margins).sum() for margins in staged(block)]
            )

        total_losses = _sum_arrays(
            blocks.mapPartitions(lambda partition: [sum(map(sum_losses, partition))])
        )
        self._release()
        return total_losses / self.size

    def aucs(self, trees: Sequence[Node], start: int) -> np.ndarray:
        """Return the exact ROC AUC after each tree in ``trees[start:]``, or 0.5 if a class is absent.

        Each boosting stage's margins are range-partitioned into buckets, which are ranked independently and combined
        using their class counts. The bounds are one block's quantiles; they balance the load but don't affect results.
        """
        scores = np.full(len(trees) - start, 0.5)
        if not self.size:
            return scores
        blocks, pending = self._after(trees[:start])
        staged = partial(_staged_margins, self.packing, pending, trees[start:])
        quantile_levels = np.linspace(
            0, 1, math.ceil(4 * self.size / _RANKED_MARGINS) + 1
        )[1:-1]
        bounds = blocks.map(
            lambda block: [
                np.quantile(margins, quantile_levels) for margins in staged(block)
            ]
        ).first()
        n_tasks = math.ceil(self.size * len(scores) / _RANKED_MARGINS)
        bucket_stats = (
            blocks.mapPartitions(partial(_count_margins, staged, bounds))
            .groupByKey(n_tasks)
            .mapValues(_count_discordant_pairs)
        )
        bucket_stats = bucket_stats.collect()
        self._release()
        for stage, stage_buckets in groupby(
            sorted(bucket_stats), key=lambda item: item[0][0]
        ):
            positives = negatives = discordant_x2 = 0
            for _, (
                bucket_positives,
                bucket_negatives,
                bucket_discordant_x2,
            ) in stage_buckets:
                discordant_x2 += bucket_discordant_x2 + 2 * positives * bucket_negatives
                positives = positives + bucket_positives
                negatives = negatives + bucket_negatives
            if pairs_x2 := 2 * positives * negatives:
                scores[stage] = (pairs_x2 - discordant_x2) / pairs_x2
        return scores
