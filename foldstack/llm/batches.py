"""Utilities for processing Arrow batches of text inside tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]

# Splitting text into words uses about 30x its size in memory, so batches are kept well below Spark's default.
BATCH_BYTES = 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow``, setting a small batch size on the session unless one is already configured."""
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose rows are the slices of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_block_slices(size: int, block_size: int) -> Iterator[slice]:
    """Yield slices of at most ``block_size`` elements that cover ``range(size)``."""
    return (
        slice(start, min(start + block_size, size))
        for start in range(0, size, block_size)
    )


class Words(NamedTuple):
    """Dictionary-encoded words of a batch.

    Row ``i`` consists of ``distinct[code] for code in codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode the strings of a list column without nulls."""
        encoded = word_lists.flatten().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            distinct,
            encoded.indices.to_numpy(),
            lengths_to_offsets(word_lists.value_lengths().to_numpy()),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty words. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = cls.of(word_lists)
        is_nonempty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        return cls(
            words.distinct,
            words.codes[is_nonempty],
            lengths_to_offsets(is_nonempty)[words.offsets],
        )


class WordCache:
    """Memoizes an expensive per-word function for the rest of a task, using up to about ``capacity`` bytes.

    Once the cache is full, uncached words are recomputed in each batch. Frequent words are already cached by then.
    """

    _ENTRY_BYTES = 120

    def __init__(
        self, compute: Callable[[list[str]], Iterable[Any]], capacity: int = 48 * 2**20
    ):
        self._compute = compute
        self._room = capacity
        self._known = {}

    def __call__(self, words: Sequence[str]) -> list[Any]:
        """Return the value for each of the distinct ``words``, computing any cache misses."""
        values = list(map(self._known.get, words))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        uncached_words = [words[index] for index in miss_indices]
        for index, value in zip(
            miss_indices, self._compute(uncached_words), strict=True
        ):
            values[index] = value
        if self._room > 0:
            self._known.update(
                zip(uncached_words, map(values.__getitem__, miss_indices))
            )
            self._room -= self._ENTRY_BYTES * len(uncached_words) + 4 * sum(
                map(len, uncached_words)
            )
        return values
