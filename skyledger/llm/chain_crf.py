"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are batched as consecutive rows of one feature matrix, with `lengths` giving the length of each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from skyledger.llm.training import logistic

_FIT_ITERATIONS = 150
# L2 regularization strength: the precision of the Gaussian prior on each weight, for standardized features.
_REG_PARAM = 1.0


@dataclass(frozen=True, eq=False)
class ChainCrf:
    """A binary CRF. `features @ weights + bias` scores label 1, and `transitions[a, b]` scores label b after a."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> ChainCrf:
        """Maximize the L2-regularized likelihood with resilient propagation (Rprop), which needs no learning rate."""
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 1e-2)
        standardized = (features - mean) / std
        pair_starts = np.delete(np.arange(len(labels)), np.cumsum(lengths) - 1)
        observed_pairs = np.bincount(
            2 * labels[pair_starts] + labels[pair_starts + 1], minlength=4
        )

        def unpack_params(params: np.ndarray) -> ChainCrf:
            return cls(params[:-5], params[-5], params[-4:].reshape(2, 2))

        params, prev_gradient = np.zeros((2, features.shape[1] + 5))
        step_sizes = np.full(len(params), 0.1)
        for _ in range(_FIT_ITERATIONS):
            marginals, expected_pairs = unpack_params(params)._expectations(
                standardized, lengths, pair_starts
            )
            residuals = labels - marginals
            gradient = (
                np.r_[
                    residuals @ standardized,
                    residuals.sum(),
                    observed_pairs - expected_pairs,
                ]
                - _REG_PARAM * params
            )
            step_sizes = np.minimum(
                step_sizes * np.where(gradient * prev_gradient < 0, 0.5, 1.2), 0.5
            )
            params, prev_gradient = params + step_sizes * np.sign(gradient), gradient
        model = unpack_params(params)
        return cls(
            model.weights / std,
            model.bias - model.weights @ (mean / std),
            model.transitions,
        )

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its entire sequence."""
        forward, emissions, backward = self._messages(features, lengths)
        return _normalize_pairs(forward * emissions * backward)[:, 1]

    def _expectations(
        self, features: np.ndarray, lengths: np.ndarray, pair_starts: np.ndarray
    ) -> tuple:
        """Return the marginals and the expected count of each label transition."""
        forward, emissions, backward = self._messages(features, lengths)
        transition_factors = np.exp(self.transitions)
        left = (forward * emissions)[pair_starts]
        right = (emissions * backward)[pair_starts + 1]
        normalizers = np.einsum("ij,ij->i", left @ transition_factors, right)
        return (
            _normalize_pairs(forward * emissions * backward)[:, 1],
            ((left.T / normalizers) @ right * transition_factors).ravel(),
        )

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run forward-backward and return the forward messages, emissions and backward messages per item and label."""
        positive_probs = logistic(features @ self.weights + self.bias)
        emissions = np.column_stack([1 - positive_probs, positive_probs])
        transition_factors = np.exp(self.transitions)
        return (
            _forward_messages(emissions, transition_factors, lengths),
            emissions,
            _forward_messages(emissions[::-1], transition_factors.T, lengths[::-1])[
                ::-1
            ],
        )


def _forward_messages(
    emissions: np.ndarray, transition_factors: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each item, vectorized across all sequences."""
    messages = np.ones(emissions.shape)
    ends = np.cumsum(lengths)
    positions = ends - lengths
    while (has_next := positions + 1 < ends).any():
        positions = positions[has_next] + 1
        ends = ends[has_next]
        messages[positions] = _normalize_pairs(
            (messages[positions - 1] * emissions[positions - 1]) @ transition_factors
        )
    return messages


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[:, :1] + pairs[:, 1:])
