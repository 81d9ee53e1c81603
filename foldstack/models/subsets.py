"""Subsets of a training table, such as its folds, cached in a single scan and shared across fits."""

import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from pickle import dumps, loads

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstack.models.draws import sample_rows
from foldstack.models.inputs import BINS
from foldstack.sources.storage import get_shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A dictionary-encoded feature for one batch: its distinct values and each row's index into them.
EncodedColumn = tuple[np.ndarray, np.ndarray]
# (partition ID, per-subset row offsets within the partition, per-subset row masks, features, labels)
Batch = tuple[int, np.ndarray, np.ndarray, list[EncodedColumn], np.ndarray]

# Number of rows used to detect feature families. Families affect only the storage layout, not the results.
_FAMILY_ROWS = 2_000
# A family is worth storing once its omitted rows save about this many bits of bin data per table row.
_FAMILY_BITS = 24


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert the vectors to an array of shape (rows, features)."""
    return vectors.flatten().to_numpy().reshape(-1, width)


def _dictionary_encode(values: np.ndarray) -> EncodedColumn:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )


def _encode_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    end_offsets = 0
    for partition_ids, labels, vectors, *mask_cols in (
        batch.columns for batch in batches if len(batch)
    ):
        masks = np.array(
            [
                column.fill_null(False).to_numpy(zero_copy_only=False)
                for column in mask_cols
            ]
        )
        features = list(map(_dictionary_encode, as_matrix(vectors, width).T))
        sizes = masks.sum(axis=1)
        end_offsets = end_offsets + sizes
        batch = (
            partition_ids[0].as_py(),
            end_offsets - sizes,
            masks,
            features,
            labels.to_numpy(zero_copy_only=False),
        )
        yield pa.record_batch({"batch": [dumps(batch)]})


def _find_feature_families(features: Sequence[EncodedColumn]) -> list[list[int]]:
    """Find groups of features that are constant across many rows, such as history features that many clients lack."""
    codes = np.column_stack([indices[:_FAMILY_ROWS] for _, indices in features])
    value_counts = list(map(np.bincount, codes.T))
    bits = np.log2([min(len(counts), BINS) for counts in value_counts])
    families = []
    mode_masks = {
        (column == counts.argmax()).tobytes()
        for column, counts in zip(codes.T, value_counts)
        if len(counts) > 2
    }
    for mask in sorted(
        (np.frombuffer(mask_bytes, bool) for mask_bytes in sorted(mode_masks)),
        key=np.sum,
        reverse=True,
    ):
        if (fraction := mask.mean()) * bits.sum() < _FAMILY_BITS:
            break
        members = np.flatnonzero(
            (codes[mask] == codes[mask.argmax()]).all(axis=0) & (bits > 0)
        )
        if fraction * bits[members].sum() >= _FAMILY_BITS:
            families.append(members.tolist())
            bits[members] = 0
    return families


def _describe_batches(task: int, batches: Iterator[Batch]) -> Iterator[tuple]:
    for batch_index, (partition_id, _, masks, features, _) in enumerate(batches):
        yield partition_id, masks.sum(axis=1), (
            [] if task or batch_index else _find_feature_families(features)
        )


def _take_batch_rows(
    subset: int, positions: Sequence[np.ndarray], batch: Batch
) -> np.ndarray:
    partition_id, offsets, masks, features, _ = batch
    subset_rows = np.flatnonzero(masks[subset])
    local_positions = positions[partition_id] - offsets[subset]
    rows = subset_rows[
        local_positions[(local_positions >= 0) & (local_positions < len(subset_rows))]
    ]
    return np.array([dictionary[indices[rows]] for dictionary, indices in features])


@dataclass(frozen=True)
class Subset:
    """The rows of the cached ``batches`` selected by the mask at index ``number``, with row ``counts`` per partition.

    ``width`` is the number of features, and ``levels`` maps each categorical feature's index to its cardinality.
    ``families`` lists groups of features whose values are identical across many rows.
    """

    batches: RDD
    number: int
    counts: Sequence[int]
    width: int
    levels: Mapping[int, int]
    families: Sequence[Sequence[int]]

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.counts)

    def sample(self, fraction: float, seed: int) -> np.ndarray:
        """Collect a random ``fraction`` of the rows as a (features, rows) array. The sample must fit on the driver."""
        positions = sample_rows(seed, self.counts, fraction)
        return np.hstack(
            self.batches.map(
                partial(_take_batch_rows, self.number, positions)
            ).collect()
        )


@contextmanager
def subsets(table: DataFrame, conditions: Sequence[Column]) -> Iterator[list[Subset]]:
    """Yield one subset of ``label`` and ``features`` per condition. They share a cache that is released on exit."""
    get_shared_dir(table.sparkSession)
    attributes = table.schema["features"].metadata["ml_attr"]
    levels = {
        attr["idx"]: attr["num_vals"]
        for attr in attributes.get("attrs", {}).get("nominal", [])
    }
    columns = [
        F.spark_partition_id(),
        F.col("label").cast("double"),
        vector_to_array("features"),
        *conditions,
    ]
    arrays_df = table.select(
        [column.alias(f"c{i}") for i, column in enumerate(columns)]
    )
    encoded_df = arrays_df.mapInArrow(
        partial(_encode_batches, attributes["num_attrs"]), "batch binary"
    )
    batches = encoded_df.rdd.map(lambda row: loads(row[0])).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        counts, families = (
            np.zeros((len(conditions), batches.getNumPartitions()), int),
            [],
        )
        for partition_id, sizes, batch_families in batches.mapPartitionsWithIndex(
            _describe_batches
        ).collect():
            counts[:, partition_id] += sizes
            families += batch_families
        yield [
            Subset(
                batches, *index_and_counts, attributes["num_attrs"], levels, families
            )
            for index_and_counts in enumerate(counts.tolist())
        ]
    finally:
        batches.unpersist()


@contextmanager
def as_subset(rows: DataFrame | Subset) -> Iterator[Subset]:
    """Yield an existing subset unchanged, or wrap all rows of a DataFrame in a subset."""
    if isinstance(rows, Subset):
        yield rows
    else:
        with subsets(rows, [F.lit(True)]) as (subset,):
            yield subset
