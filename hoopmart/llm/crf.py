"""A batched, binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Each item has small integer features. Its own feature values and those of the previous and next item each add a learned
weight to the score for label 1, and each pair of adjacent labels adds a transition weight. With two labels, a forward
or backward message is a single log-odds value, which avoids overflow and underflow on chains of any length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hoopmart.llm import arrays


@dataclass(frozen=True)
class ChainBatch:
    """Concatenated chains of the given ``lengths``. ``values`` has one row of integers below ``levels`` per feature."""

    values: np.ndarray
    lengths: np.ndarray
    levels: int

    @cached_property
    def places(self) -> np.ndarray:
        return arrays.expand_group_indices(self.lengths)[1]

    @cached_property
    def followers(self) -> list[np.ndarray]:
        """Item indices grouped by position within their chain, starting from the second position."""
        position_order = np.argsort(self.places, kind="stable")
        return np.split(position_order, np.cumsum(np.bincount(self.places))[:-1])[1:]

    @cached_property
    def observed(self) -> np.ndarray:
        """Feature values of the current, previous and next item, padded with ``levels`` at chain boundaries."""
        is_first = self.places == 0
        prev_values = np.where(is_first, self.levels, np.roll(self.values, 1, axis=1))
        next_values = np.where(
            np.roll(is_first, -1), self.levels, np.roll(self.values, -1, axis=1)
        )
        return np.concatenate([self.values, prev_values, next_values])


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with ``weights`` indexed by observed feature and value, and ``transitions`` by current and next label."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chains: ChainBatch,
        labels: np.ndarray,
        penalties: np.ndarray,
        max_iter: int = 60,
    ) -> LinearChainCRF:
        """Fit by maximum likelihood with L2 regularisation, using one penalty per observed feature."""
        shape = (len(chains.observed), chains.levels + 1)
        penalty = np.append(np.repeat(penalties, shape[1]), np.ones(4))
        # Precondition by frequency: the loss has far higher curvature for weights of common values than of rare ones.
        counts = np.append(
            _sum_by_feature_value(chains, np.ones(len(labels))),
            np.full(4, len(labels) / 4),
        )
        scale = 1 / np.sqrt(penalty + counts / 100)

        def build_model(params: np.ndarray) -> LinearChainCRF:
            return cls(
                (scale * params)[:-4].reshape(shape),
                (scale * params)[-4:].reshape(2, 2),
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(params).loss(chains, labels)
            return loss + penalty @ (scale * params) ** 2 / 2, scale * (
                gradient + penalty * scale * params
            )

        return build_model(_minimise_lbfgs(objective, np.zeros(len(scale)), max_iter))

    def emissions(self, chains: ChainBatch) -> np.ndarray:
        """Return each item's emission score for label 1."""
        return sum(
            weights.take(values)
            for weights, values in zip(self.weights, chains.observed)
        )

    def marginals(self, chains: ChainBatch) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its entire chain."""
        emissions = self.emissions(chains)
        forward, backward = self._messages(chains, emissions)
        return _sigmoid(forward + backward - emissions)

    def loss(self, chains: ChainBatch, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradient (weights first, then transitions)."""
        emissions = self.emissions(chains)
        successors = np.flatnonzero(chains.places)
        forward, backward = self._messages(chains, emissions)
        log_probs = (
            self.transitions[..., None]
            + np.array([0, 1])[:, None] * backward[successors]
        )
        # A chain's probability factorises into P(first label) times each P(label | previous label).
        log_probs -= np.logaddexp(log_probs[:, :1], log_probs[:, 1:])
        chain_starts = np.flatnonzero(chains.places == 0)
        loss = np.logaddexp(
            0, np.where(labels[chain_starts], -1, 1) * backward[chain_starts]
        ).sum()
        loss -= log_probs[
            labels[successors - 1], labels[successors], np.arange(len(successors))
        ].sum()

        marginals = _sigmoid(forward + backward - emissions)
        prev_marginals = np.stack(
            [1 - marginals[successors - 1], marginals[successors - 1]]
        )
        expected_pairs = (
            (prev_marginals[:, None] * np.exp(log_probs)).sum(axis=2).ravel()
        )
        observed_pairs = np.bincount(
            2 * labels[successors - 1] + labels[successors], minlength=4
        )
        return loss, np.append(
            _sum_by_feature_value(chains, marginals - labels),
            expected_pairs - observed_pairs,
        )

    def _messages(
        self, chains: ChainBatch, emissions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's forward and backward messages as log-odds. Both include the item's own emission."""
        forward = emissions.copy()
        backward = emissions.copy()
        for indices in chains.followers:
            forward[indices] += _propagate_log_odds(
                forward[indices - 1], self.transitions
            )
        for indices in reversed(chains.followers):
            backward[indices - 1] += _propagate_log_odds(
                backward[indices], self.transitions.T
            )
        return forward, backward


def _propagate_log_odds(logits: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.logaddexp(weights[0, 1], logits + weights[1, 1]) - np.logaddexp(
        weights[0, 0], logits + weights[1, 0]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _sum_by_feature_value(chains: ChainBatch, item_weights: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.bincount(values, item_weights, chains.levels + 1)
            for values in chains.observed
        ]
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a smooth convex function using L-BFGS with a backtracking line search."""
    value, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            direction *= (history[-1][0] @ history[-1][1]) / (
                history[-1][1] @ history[-1][1]
            )
        else:
            direction /= max(np.linalg.norm(direction), 1)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        if -(gradient @ direction) <= 1e-5 * max(value, 1):
            break
        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params
