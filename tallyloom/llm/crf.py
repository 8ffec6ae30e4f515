"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyloom.llm.optimisers import minimise
from tallyloom.llm.ragged import positions_in_row

_MIN_LOG_POTENTIAL = -300.0


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF whose emission scores use the features of each item and its neighbours.

    The rows of ``emissions`` are the label 1 weights for the current, previous and next item. ``transitions[a, b]``
    is the weight of label ``b`` following label ``a``. Sequence ``i`` is ``features[offsets[i]:offsets[i + 1]]``.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each item."""
        positions = positions_in_row(offsets)
        return forward_backward(
            self.scores(features, positions), self.transitions, offsets
        )[0][:, 1].sum(axis=0)

    def scores(self, features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each item's log potential of label 1 relative to label 0, given its position in its sequence."""
        scores, previous_scores, next_scores = self.emissions @ features.T
        has_previous = positions[1:] > 0
        scores[1:] += has_previous * previous_scores[:-1]
        scores[:-1] += has_previous * next_scores[1:]
        return scores


def fit_crf(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, penalty: float
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood of the labels."""
    positions, labels = positions_in_row(offsets), labels.astype(np.int64)
    has_previous = positions[1:] > 0
    transition_counts = np.bincount(
        (2 * labels[:-1] + labels[1:])[has_previous], minlength=4
    )

    def unpack(weights: np.ndarray) -> ChainCrf:
        return ChainCrf(weights[:-4].reshape(3, -1), weights[-4:].reshape(2, 2))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(weights)
        scores = model.scores(features, positions)
        pair_marginals, log_partition = forward_backward(
            scores, model.transitions, offsets
        )
        residuals = np.zeros((3, len(labels)))
        residuals[0] = pair_marginals[:, 1].sum(axis=0) - labels
        residuals[1, :-1], residuals[2, 1:] = (
            has_previous * residuals[0, 1:],
            has_previous * residuals[0, :-1],
        )
        gradient = np.append(
            residuals @ features,
            (pair_marginals @ (positions > 0)).ravel() - transition_counts,
        )
        loss = log_partition - scores @ labels - transition_counts @ weights[-4:]
        return loss + penalty / 2 * weights @ weights, gradient + penalty * weights

    return unpack(
        minimise(objective, np.zeros(3 * features.shape[1] + 4), tolerance=1e-4)
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return pairwise marginals ``[previous label, label, item]`` and the sum of the log partition functions."""
    positions = positions_in_row(offsets)
    remaining = np.repeat(np.diff(offsets), np.diff(offsets)) - 1 - positions
    log_potentials = transitions[:, :, None] * (positions > 0) + np.stack(
        [np.zeros_like(scores), scores]
    )
    shifts = log_potentials.max(axis=(0, 1))
    potentials = np.exp(np.maximum(log_potentials - shifts, _MIN_LOG_POTENTIAL))

    forward = _prefix_products(potentials, positions).sum(axis=0)
    backward = _prefix_products(
        potentials.transpose(1, 0, 2)[..., ::-1], remaining[::-1]
    ).sum(axis=0)[:, ::-1]
    alpha = np.where(positions > 0, np.roll(forward, 1, axis=1), 0.5)
    beta = np.where(remaining > 0, np.roll(backward, -1, axis=1), 1)
    forward_joint = alpha[:, None] * potentials
    joint = forward_joint * beta
    return joint / joint.sum(axis=(0, 1)), float(
        np.sum(np.log(forward_joint.sum(axis=(0, 1))) + shifts)
    )


def _prefix_products(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the cumulative matrix products within each sequence, each normalised to sum to 1.

    This is a parallel prefix scan: the stride doubles on each pass, so a million items take only twenty passes.
    """
    products = matrices / matrices.sum(axis=(0, 1))
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[..., indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products
