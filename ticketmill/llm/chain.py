"""A binary linear-chain conditional random field (CRF), vectorized over many sequences."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ticketmill.llm.arrays import ranges

_MAX_LOG_ODDS = 50


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that scores `features @ weights` per item labelled 1, plus `transitions[a, b]` per transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's probability of label 1, for concatenated sequences of the given `lengths`."""
        return self.infer(features, lengths)[0]

    def infer(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run forward-backward. Return each item's marginal, incoming transition marginals and log-partition term."""
        odds = np.exp(np.clip(features @ self.weights, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        emissions = np.stack([np.ones_like(odds), odds])
        transition_potentials = np.exp(self.transitions)
        positions = ranges(0, lengths)
        reverse_positions = ranges(0, lengths[::-1])
        forward = _forward_probabilities(emissions, transition_potentials, positions)
        backward = _forward_probabilities(
            emissions[:, ::-1], transition_potentials.T, reverse_positions
        )[:, ::-1]

        incoming = np.where(
            positions > 0,
            np.roll(forward, 1, axis=1)[:, None] * transition_potentials[:, :, None],
            0.5,
        )
        pairwise = incoming * backward
        pairwise /= pairwise.sum(axis=(0, 1))
        return (
            pairwise[:, 1].sum(axis=0),
            pairwise * (positions > 0),
            np.log((incoming * emissions).sum(axis=(0, 1))),
        )


def fit_crf(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Maximize the conditional likelihood with an L2 penalty. Sequences are weighted equally, regardless of length."""
    sample_weights = 1 / np.repeat(lengths, lengths) / np.count_nonzero(lengths)
    observed_transitions = np.zeros((2, 2))
    np.add.at(
        observed_transitions,
        (np.roll(labels, 1), labels),
        sample_weights * (ranges(0, lengths) > 0),
    )
    observed = np.append((sample_weights * labels) @ features, observed_transitions)

    def build_crf(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, pairwise, log_partition_terms = build_crf(params).infer(
            features, lengths
        )
        expected = np.append(
            (sample_weights * marginals) @ features, pairwise @ sample_weights
        )
        log_odds = np.clip(features @ params[:-4], -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        neg_log_likelihood = (
            sample_weights @ (log_partition_terms - labels * log_odds)
            - observed_transitions.ravel() @ params[-4:]
        )
        return (
            neg_log_likelihood + l2_penalty * params @ params / 2,
            expected - observed + l2_penalty * params,
        )

    return build_crf(_minimize_bfgs(compute_loss, np.zeros(len(observed))))


def _forward_probabilities(
    emissions: np.ndarray, transition_potentials: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Return each item's label probabilities given the items up to it. `places` holds its position in its sequence.

    This is a cumulative product of 2 x 2 matrices. It is computed as a parallel prefix scan, so a sequence of
    a million items needs twenty sequential array operations instead of a million.
    """
    products = np.where(places > 0, transition_potentials[:, :, None], 1.0) * emissions
    stride, active_indices = 1, np.flatnonzero(places)
    while len(active_indices):
        left = products.take(active_indices - stride, axis=2)
        right = products.take(active_indices, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, active_indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
        active_indices = active_indices[places[active_indices] >= stride]
    return products[0] / products[0].sum(axis=0)


def _minimize_bfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex loss using BFGS with a backtracking line search."""
    loss, gradient = loss_fn(params)
    identity = np.eye(len(params))
    inverse_hessian = 10 * identity
    for _ in range(100):
        if np.abs(gradient).max() < 1e-4:
            break
        step = -inverse_hessian @ gradient
        step /= max(1, np.abs(step).max())
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if gradient_delta @ step <= 0:
            break
        projection = identity - np.outer(step, gradient_delta) / (gradient_delta @ step)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (gradient_delta @ step)
    return params
