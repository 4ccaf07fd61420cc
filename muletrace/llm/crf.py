"""A linear-chain conditional random field (CRF) with two tags (Lafferty, McCallum and Pereira, 2001).

With tags 0 and 1, the score of a tag sequence is the sum of an emission score for each token tagged 1, plus a coupling
(transition) score for each adjacent pair tagged 1. Forward and backward messages then reduce to scalar odds, and each
step of the recurrence is a Möbius transformation. These compose, so the messages for a million tokens take 20
rounds of vectorized arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from muletrace.llm.arrays import segment_sums
from muletrace.llm.counts import KeyIndex
from muletrace.llm.descent import minimise

_MAX_SCORE = 30.0


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute all values of ``x[i] = (a[i] * x[i - 1] + b[i]) / (c[i] * x[i - 1] + 1)``, with initial state 0."""
    if len(a) < 2:
        return b
    (a0, b0, c0), (a1, b1, c1) = (a[:-1:2], b[:-1:2], c[:-1:2]), (
        a[1::2],
        b[1::2],
        c[1::2],
    )
    scale = 1 / (c1 * b0 + 1)
    values = np.empty_like(a)
    values[0] = b[0]
    values[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values


def _forward_pass(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's emission odds of tag 1, incoming transition potential, and forward odds."""
    odds = np.exp(np.clip(emissions, -_MAX_SCORE, _MAX_SCORE))
    # A transition potential of 1 makes adjacent tokens independent, which separates consecutive sequences.
    transitions = np.full(len(emissions) + 1, np.exp(coupling))
    transitions[offsets] = 1.0
    return (
        odds,
        transitions,
        _solve_recurrence(odds * transitions[:-1], odds, np.ones(len(odds))),
    )


def all_zero_probability(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> np.ndarray:
    """Return the probability that no token has tag 1, for each of the concatenated sequences."""
    return np.exp(
        -segment_sums(np.log1p(_forward_pass(emissions, coupling, offsets)[2]), offsets)
    )


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal of tag 1, alone and jointly with its predecessor, over concatenated sequences."""
    odds, transitions, forward = _forward_pass(emissions, coupling, offsets)
    backward = _solve_recurrence(
        (odds * transitions[1:])[::-1], odds[::-1], np.ones(len(odds))
    )[::-1]
    marginal_odds = forward * backward / odds
    pair_marginals = np.zeros(len(transitions))
    joint_weight = forward[:-1] * transitions[1:-1] * backward[1:]
    pair_marginals[1:-1] = joint_weight / (
        1 + forward[:-1] + backward[1:] + joint_weight
    )
    pair_marginals[offsets] = 0.0
    return marginal_odds / (1 + marginal_odds), pair_marginals[:-1]


class LinearChainCRF(NamedTuple):
    """A fitted CRF. A token's emission score is ``bias`` plus the ``weights`` of its in-vocabulary features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        features: list[np.ndarray],
        tags: np.ndarray,
        offsets: np.ndarray,
        l2_penalties: Sequence[float],
        num_steps: int,
    ) -> LinearChainCRF:
        """Maximise the likelihood of ``tags``. Each array in ``features`` has one key per token and its own L2 penalty.

        Only features that occur with tag 1 get a weight. If no token has tag 1, the model never predicts it.
        """
        if not tags.any():
            return cls(np.zeros(0, np.int64), np.zeros(0), -_MAX_SCORE, 0.0)
        vocabulary, first_idx = np.unique(
            np.concatenate([keys[tags] for keys in features]), return_index=True
        )
        weight_penalties = np.append(
            np.repeat(l2_penalties, tags.sum())[first_idx], [0.0, 1.0]
        )
        key_index = KeyIndex(vocabulary, np.arange(len(vocabulary)))
        indices = np.stack(
            [key_index.places(keys).astype(np.int32) for keys in features]
        )
        token_idx = np.nonzero(indices >= 0)[1]
        feature_idx = indices[indices >= 0].astype(np.int64)
        is_positive_pair = np.append(tags & np.roll(tags, 1), False)
        is_positive_pair[offsets] = False

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            emissions = weights[-2] + np.bincount(
                token_idx, weights[feature_idx], len(tags)
            )
            marginals, pair_marginals = forward_backward(
                emissions, weights[-1], offsets
            )
            residuals = marginals - tags
            gradients = np.bincount(
                feature_idx, residuals[token_idx], len(vocabulary)
            ), [residuals.sum(), pair_marginals.sum() - is_positive_pair.sum()]
            return np.concatenate(gradients) + weight_penalties * weights

        initial_weights = np.append(
            np.zeros(len(vocabulary)), [np.log(tags.mean()), 0.0]
        )
        fitted = minimise(compute_gradient, initial_weights, num_steps, rate=1.0)
        return cls(vocabulary, fitted[:-2], float(fitted[-2]), float(fitted[-1]))

    def emissions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the emission score of tag 1 for each token."""
        key_index = KeyIndex(self.features, np.arange(len(self.features)))
        weights = np.append(self.weights, 0.0)
        return self.bias + sum(weights[key_index.places(keys)] for keys in features)

    def marginals(
        self, features: Sequence[np.ndarray], offsets: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token."""
        return forward_backward(self.emissions(features), self.coupling, offsets)[0]
