"""Shingle sets and one-permutation MinHash signatures for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from foldstack.llm.batches import Words, expand_ranges, mix64, lengths_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SENTINEL = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """The distinct shingles of each text, as sorted 64-bit hashes: ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingles of ``width`` words, ignoring ASCII case. A shorter text with any words yields one shingle."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, words.distinct)), np.uint64
        )
        lengths = np.diff(words.offsets)
        # Zero-pad each text so that short texts fill a shingle and no shingle crosses into the next text.
        padded = np.insert(
            word_hashes[words.codes], np.repeat(words.offsets[1:], width - 1), 0
        )
        counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        starts = expand_ranges(
            words.offsets[:-1] + (width - 1) * np.arange(len(lengths)), counts
        )
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(width):
            hashes = mix64(hashes + padded[starts + i])

        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    def each(self) -> list[np.ndarray]:
        """Return one array of shingle hashes per text."""
        return [
            self.hashes[start:end] for start, end in zip(self.offsets, self.offsets[1:])
        ]

    def signatures(self, num_bins: int) -> np.ndarray:
        """Return a MinHash signature of ``num_bins`` values per set.

        Two sets match in a bin with probability equal to their Jaccard similarity. Each shingle is hashed once and
        assigned to one bin, which keeps its minimum (Li et al., 2012). An empty bin follows its own probe sequence,
        shared by all sets, and copies the first non-empty bin (optimal densification; Shrivastava, 2017).
        """
        sizes = np.diff(self.offsets)
        flat_indices = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + (
            ((self.hashes >> 32) * num_bins) >> 32
        ).astype(np.int64)
        # Hashes are sorted and each bin covers a contiguous range, so the first hash in a bin is its minimum.
        min_indices = np.flatnonzero(np.diff(flat_indices, prepend=-1))
        sparse = np.full(len(sizes) * num_bins, _EMPTY_SENTINEL)
        sparse[flat_indices[min_indices]] = np.minimum(
            self.hashes[min_indices], _EMPTY_SENTINEL - 1
        )

        dense, attempt = sparse.copy(), 0
        rows, empty_bins = np.nonzero(
            (sparse == _EMPTY_SENTINEL).reshape(-1, num_bins) & (sizes > 0)[:, None]
        )
        while len(rows):
            attempt += 1
            probes = (
                mix64(
                    np.arange(
                        attempt * num_bins, (attempt + 1) * num_bins, dtype=np.uint64
                    )
                )
                % num_bins
            ).astype(np.int64)
            dense[rows * num_bins + empty_bins] = probed_values = sparse[
                rows * num_bins + probes[empty_bins]
            ]
            rows = rows[probed_values == _EMPTY_SENTINEL]
            empty_bins = empty_bins[probed_values == _EMPTY_SENTINEL]
        return dense.reshape(-1, num_bins)

    def buckets(self, num_bands: int, rows_per_band: int) -> np.ndarray:
        """Return one LSH bucket hash per band of ``rows_per_band`` signature values.

        A band's bins are strided across the signature, and each band has its own seed to avoid cross-band collisions.
        """
        signatures = self.signatures(num_bands * rows_per_band).reshape(
            -1, rows_per_band, num_bands
        )
        buckets = np.arange(num_bands, dtype=np.uint64) * _HASH_MULTIPLIER
        for row in range(rows_per_band):
            buckets = mix64(buckets + signatures[:, row])
        return buckets
