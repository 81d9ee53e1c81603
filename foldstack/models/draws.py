"""Seeded row and feature sampling for tree training.

Random numbers match Spark's ``rand`` and are consumed in MLlib's order, so a seed produces the same model as in MLlib.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
# At or below this sampling fraction, use gap sampling instead of drawing a random number per row.
_SPARSE_SHARE = 0.4


def _step(states: np.ndarray) -> np.ndarray:
    states = states ^ (states << 21)
    states ^= states >> 35
    return states ^ (states << 4)


def _jump(matrix: np.ndarray, states: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce((states[:, None] & _BITS != 0) * matrix, axis=1)


# An XORShift step is linear over GF(2), which allows jumping ahead. Row k holds the transition matrix for 2**k steps.
_JUMP_TABLE = np.array(
    list(
        accumulate(
            range(34), lambda matrix, _: _jump(matrix, matrix), initial=_step(_BITS)
        )
    )
)


def _hash_seed(seed: int) -> np.ndarray:
    """Hash the seed into a 64-bit state using two chained Murmur3 hashes."""

    def rotate_left(word: int, bits: int) -> int:
        return (word % 2**32 << bits | word % 2**32 >> 32 - bits) % 2**32

    def murmur3_hash(state: int) -> int:
        for word in np.frombuffer((seed % 2**64).to_bytes(8), "<u4").tolist():
            state = (
                rotate_left(state ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13)
                * 5
                + 0xE6546B64
            )
        state = (state ^ 8) % 2**32
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * factor % 2**32
        return state

    low_bits = murmur3_hash(0x3C074A61)
    return np.array([murmur3_hash(low_bits) << 32 | low_bits], np.uint64)


def draw_uniforms(seed: int, count: int, start: int = 0) -> np.ndarray:
    """Return the values of ``rand(seed)`` for ``count`` rows of the first partition, beginning at row ``start``."""
    states, power = _hash_seed(seed), count.bit_length() // 2
    for bit in range(start.bit_length()):
        if start >> bit & 1:
            states = _jump(_JUMP_TABLE[bit + 1], states)
    while len(states) << power < 2 * count:
        states = np.concatenate(
            [states, _jump(_JUMP_TABLE[power + len(states).bit_length() - 1], states)]
        )
    states = states[: (2 * count >> power) + 1]
    stream = np.array([states := _step(states) for _ in range(2**power)]).T.ravel()[
        : 2 * count
    ]
    return ((stream[::2] & 2**26 - 1) << 27 | stream[1::2] & 2**27 - 1) / 2**53


def _generate_seeds(seed: int) -> Iterator[int]:
    """Yield derived seeds, matching successive calls to Java's ``Random.nextLong``."""
    state = (seed ^ 0x5DEECE66D) % 2**48
    while True:
        next_seed = 0
        for _ in range(2):
            state = (state * 0x5DEECE66D + 11) % 2**48
            next_seed = (next_seed << 32) + ((state >> 16) ^ 2**31) - 2**31
        yield next_seed


def _sample_partition_rows(seed: int, num_rows: int, fraction: float) -> np.ndarray:
    if fraction > _SPARSE_SHARE:
        return np.flatnonzero(draw_uniforms(seed, num_rows) <= fraction)
    ends = np.zeros(1, int)
    while ends[-1] <= num_rows:
        ends = np.cumsum(
            (
                np.log(draw_uniforms(seed, 16 * len(ends)).clip(5e-11))
                / np.log1p(-fraction)
            ).astype(int)
            + 1
        )
    return ends[ends <= num_rows] - 1


def sample_rows(
    seed: int, partition_sizes: Sequence[int], fraction: float
) -> list[np.ndarray]:
    """Return each partition's Bernoulli-sampled row indices, selecting each row with probability ``fraction``."""
    seeds = _generate_seeds(int(_step(_hash_seed(seed)).astype(np.int32)[0]))
    return [
        _sample_partition_rows(part_seed, size, fraction)
        for size, part_seed in zip(partition_sizes, seeds)
    ]


def sample_features(
    seed: int, num_features: int, sample_size: int
) -> Iterator[np.ndarray]:
    """Yield a reservoir sample of ``sample_size`` feature indices for each successive node."""
    candidates = np.arange(sample_size, num_features)
    for node_seed in _generate_seeds(seed):
        reservoir = np.arange(sample_size)
        if candidates.size:
            slots = (
                draw_uniforms(node_seed, candidates.size) * (candidates + 1)
            ).astype(int)
            np.maximum.at(
                reservoir, slots[slots < sample_size], candidates[slots < sample_size]
            )
        yield reservoir
