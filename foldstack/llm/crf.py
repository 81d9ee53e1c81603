"""A linear-chain conditional random field (CRF) over word shapes, with batched training and decoding.

A *shape* is a tuple of feature names. There are few distinct shapes, so a sequence is an array of shape ids and
weights are summed once per shape. A word's label is scored from its own shape, the shapes of the previous two words
and the next word, and the previous label.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from foldstack.llm.batches import expand_ranges, lengths_to_offsets

Shape = tuple[str, ...]

CONTEXT_OFFSETS = (-2, -1, 0, 1)
_BOUNDARY_SHAPE: Shape = ("edge",)


class PackedSequences:
    """Sequences of shape ids, packed so that one vectorized operation advances all of them by one time step.

    Sequences are sorted longest first and stored in time-major order: all first words, then all second words, etc.
    ``order`` holds each packed word's index in ``codes``, and ``context`` holds the shape ids in its context window.
    """

    def __init__(self, shapes: Sequence[Shape], codes: np.ndarray, offsets: np.ndarray):
        self.shapes = [*shapes, _BOUNDARY_SHAPE]
        lengths = np.diff(offsets)
        batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        seq_ids = np.argsort(-lengths, kind="stable")[
            expand_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        seq_lengths = lengths[seq_ids]
        self.order = offsets[seq_ids] + steps
        self.context = []
        for shift in CONTEXT_OFFSETS:
            in_bounds = (0 <= steps + shift) & (steps + shift < seq_lengths)
            self.context.append(
                np.where(
                    in_bounds, codes.take(self.order + shift, mode="clip"), len(shapes)
                )
            )
        self._borders = lengths_to_offsets(batch_sizes).tolist()

    def links(self, backwards: bool = False):
        """Yield aligned slices of the previous and current words for each time step after the first."""
        step_offsets = self._borders
        steps = range(1, len(self._borders) - 1)
        for step in reversed(steps) if backwards else steps:
            prev_start, start, end = step_offsets[step - 1 : step + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)


def _build_indicator_matrix(
    shapes: Sequence[Shape], features: Mapping[str, int]
) -> np.ndarray:
    indicators = np.zeros((len(features), len(shapes)), np.float32)
    for shape_id, shape in enumerate(shapes):
        indicators[[features[name] for name in shape if name in features], shape_id] = 1
    return indicators


def _compute_emissions(
    weights: np.ndarray, indicators: np.ndarray, sequences: PackedSequences
) -> np.ndarray:
    """Compute the emission score of each label (rows) for each word (columns)."""
    scores = np.zeros((weights.shape[1], len(sequences.order)), weights.dtype)
    for shape_scores, codes in zip(
        np.einsum("clf,fs->cls", weights, indicators), sequences.context
    ):
        scores += shape_scores.take(codes, axis=1)
    return scores


def _compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts with the forward-backward algorithm."""
    likelihood = np.exp(emissions - emissions.max(axis=0))
    exp_transitions = np.exp(transitions)
    forward = likelihood / likelihood.sum(axis=0)
    backward = np.ones_like(likelihood)
    scale = np.ones(likelihood.shape[1])
    pair_sums = np.zeros_like(exp_transitions)
    for prev, curr in sequences.links():
        unnormalized = (exp_transitions.T @ forward[:, prev]) * likelihood[:, curr]
        scale[curr] = unnormalized.sum(axis=0)
        forward[:, curr] = unnormalized / scale[curr]
    for prev, curr in sequences.links(backwards=True):
        weighted_backward = likelihood[:, curr] * backward[:, curr] / scale[curr]
        backward[:, prev] = exp_transitions @ weighted_backward
        pair_sums += forward[:, prev] @ weighted_backward.T
    return forward * backward, pair_sums * exp_transitions


@dataclass(frozen=True)
class Crf:
    """A trained linear-chain CRF.

    ``weights`` is indexed by context position, label and feature; ``transitions`` by previous label and next label.
    """

    features: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: PackedSequences,
        labels: np.ndarray,
        n_labels: int,
        steps: int = 80,
        penalty: float = 0.1,
    ) -> "Crf":
        """Fit the model by maximizing the L2-regularized log-likelihood of ``labels`` with full-batch Adam."""
        features = {
            name: n
            for n, name in enumerate(
                sorted({name for shape in sequences.shapes for name in shape})
            )
        }
        indicators = _build_indicator_matrix(sequences.shapes, features).astype(float)
        n_shapes = len(sequences.shapes)
        one_hot_labels = np.eye(n_labels)[:, labels[sequences.order]]
        observed_counts = sum(
            one_hot_labels[:, prev] @ one_hot_labels[:, curr].T
            for prev, curr in sequences.links()
        )
        params = [
            np.zeros((len(CONTEXT_OFFSETS), n_labels, len(features))),
            np.zeros((n_labels, n_labels)),
        ]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, steps + 1):
            marginals, expected_counts = _compute_marginals(
                _compute_emissions(params[0], indicators, sequences),
                params[1],
                sequences,
            )
            errors = marginals - one_hot_labels
            shape_errors = [
                [np.bincount(codes, row, n_shapes) for row in errors]
                for codes in sequences.context
            ]
            gradients = (
                np.einsum("cls,fs->clf", np.array(shape_errors), indicators),
                expected_counts - observed_counts,
            )
            for param, gradient, first_moment, second_moment in zip(
                params, gradients, first_moments, second_moments
            ):
                gradient = gradient + penalty * param
                first_moment += 0.2 * (gradient - first_moment)
                second_moment += 0.1 * (gradient**2 - second_moment)
                lr = 0.4 * (1 - step / (steps + 1))
                param -= (
                    lr
                    * (first_moment / (1 - 0.8**step))
                    / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
                )
        return cls(features, *(param.astype(np.float32) for param in params))

    def emissions(self, sequences: PackedSequences) -> np.ndarray:
        """Score each label (rows) for each word (columns, in packed order). Unknown features are ignored."""
        return _compute_emissions(
            self.weights,
            _build_indicator_matrix(sequences.shapes, self.features),
            sequences,
        )

    def viterbi(self, sequences: PackedSequences) -> np.ndarray:
        """Return each word's label on its sequence's highest-scoring path. Ties resolve to the lowest label id."""
        scores = self.emissions(sequences)
        for prev, curr in sequences.links():
            best_incoming = (scores[:, None, prev] + self.transitions[:, :, None]).max(
                axis=0
            )
            # Only relative scores matter, so keep them small to avoid losing precision on long sequences.
            scores[:, curr] += best_incoming - best_incoming[0]
        path = scores.argmax(axis=0)
        for prev, curr in sequences.links(backwards=True):
            path[prev] = (scores[:, prev] + self.transitions[:, path[curr]]).argmax(
                axis=0
            )
        labels = np.empty_like(path)
        labels[sequences.order] = path
        return labels
