"""Minimizers, suffix arrays and longest previous factors over a block of bytes."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from foldstack.llm.batches import mix64

# Shorter fingerprints are cheaper to shuffle. A collision only causes a run to be checked unnecessarily.
_FINGERPRINT_BITS = 48


class MinimizerRuns(NamedTuple):
    """Runs of ``counts`` consecutive windows that begin at ``starts`` and share a minimizer (``anchors``).

    ``periodic`` runs contain their minimizer more than once and are the only ones that can contain a window twice.
    """

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes (a multiple of eight) so hashes sort in open-closed minimizer order.

    N-grams whose smallest 8-byte word is in the middle rank first, followed by those with it at either end. Such
    n-grams are spaced apart, which gives longer runs than a random order does (Groot Koerkamp et al., 2025).
    """
    word_hashes = mix64(sliding_window_view(data, 8).view("<u8")[:, 0].copy())
    count = len(data) - ngram_size + 1
    hashes = word_hashes[:count].copy()
    for shift in range(8, ngram_size, 8):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[shift : shift + count]
    truncated = word_hashes.astype(np.uint32)
    minima = _sliding_minimum(truncated, ngram_size - 7)
    first, middle, last = (
        truncated[shift : shift + count] == minima
        for shift in (0, ngram_size // 2 - 4, ngram_size - 8)
    )
    rank = np.add(~middle, ~(middle | first | last), dtype=np.uint64)
    return rank << 62 | hashes >> 2


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_minimizer_runs(
    data: np.ndarray, valid: np.ndarray, length: int
) -> MinimizerRuns:
    """Group the windows of ``length`` bytes that start at ``valid`` positions into runs by their minimum n-gram hash.

    The minimizer depends only on a window's bytes, so identical windows get the same anchor regardless of position.
    """
    ngram_size = max(8, length // 24 * 8)
    hashes = _hash_ngrams(data, ngram_size)
    minima = _sliding_minimum(hashes, length - ngram_size + 1)
    is_run_start = np.ones(len(minima), bool)
    is_run_start[1:] = (minima[1:] != minima[:-1]) | (valid[1:] != valid[:-1])
    starts = np.flatnonzero(is_run_start)
    periodic = np.logical_or.reduceat(
        (hashes[length - ngram_size :] == minima) & ~is_run_start, starts
    )
    anchors = (mix64(minima[starts]) << (64 - _FINGERPRINT_BITS)).view(np.int64)
    return MinimizerRuns(
        *(
            values[valid[starts]]
            for values in (
                starts,
                np.diff(starts, append=len(minima)),
                anchors,
                periodic,
            )
        )
    )


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes and return the sort order and LCP array.

    The LCP array holds the length of each suffix's longest common prefix with its predecessor, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}")[:, 0])
    prefixes = prefixes[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, shortest: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the nearest preceding suffix that has a smaller position.

    Uses vectorized pointer jumping. A suffix's search stops with a result of 0 once its match drops below ``shortest``.
    """
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= shortest)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            pointers[skipped],
        )
        active = active[match_lengths[active] >= shortest]
    return np.where(match_lengths >= shortest, match_lengths, 0)


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int, shortest: int = 1
) -> np.ndarray:
    """Return the length of the longest prefix each suffix shares with one earlier in ``starts``, capped at ``depth``.

    The best earlier match is the previous or the next smaller position in suffix order (Crochemore and Ilie, 2008).
    Factors below ``shortest`` are reported as 0.
    """
    order, lcp = build_suffix_array(data, starts, depth)
    previous_matches = _match_with_previous_smaller(order, lcp, shortest)
    next_matches = _match_with_previous_smaller(
        order[::-1], np.roll(lcp, -1)[::-1], shortest
    )[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(previous_matches, next_matches)
    return factors
