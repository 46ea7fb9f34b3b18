"""A linear-chain conditional random field with two labels, good and bad.

Chains are stored end to end: ``unary`` holds each element's log-odds for
good, ``starts`` and ``lengths`` say where a chain lies.  With two labels a
message is one number, the log-odds so far, so a step over all chains is a
few vector operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    weights: np.ndarray
    stay_good: float = 0.0
    stay_bad: float = 0.0


def _onwards(odds: np.ndarray, model: ChainModel) -> np.ndarray:
    """Log-odds that a neighbour's log-odds lend through the transition."""
    return np.logaddexp(model.stay_good + odds, 0) - np.logaddexp(odds, model.stay_bad)


def _messages(unary, starts, lengths, model) -> tuple[np.ndarray, np.ndarray]:
    """What each element hears from before and from behind."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    before, behind = np.zeros(len(unary)), np.zeros(len(unary))
    longer = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), side="right")
    for step in range(1, len(longer)):
        at = starts[: longer[step]] + step
        before[at] = _onwards(before[at - 1] + unary[at - 1], model)
        at = starts[: longer[step]] + lengths[: longer[step]] - 1 - step
        behind[at] = _onwards(behind[at + 1] + unary[at + 1], model)
    return before, behind


def marginals(unary, starts, lengths, model: ChainModel) -> np.ndarray:
    """Probability of good for every element, by forward and backward messages."""
    before, behind = _messages(unary, starts, lengths, model)
    return 1 / (1 + np.exp(-np.clip(unary + before + behind, -700, 700)))


def fit(features, starts, lengths, good, steps: int = 300, rate: float = 0.15, penalty: float = 1e-4) -> ChainModel:
    """Maximise the penalised log-likelihood per chain; all elements of a chain share its label.

    ``good`` holds 0 or 1 for each chain.  Gradients are label counts minus
    their expectations; steps follow Adam.  Without chains all weights are 0.
    """
    n = features.shape[1]
    theta, first, second = np.zeros(n + 2), np.zeros(n + 2), np.zeros(n + 2)
    if not len(starts):
        return ChainModel(theta[:n])
    label = np.repeat(good, lengths).astype(float)
    inner = np.ones(len(features), dtype=bool)
    inner[starts] = False
    right = np.flatnonzero(inner)
    left = right - 1
    for step in range(1, steps + 1):
        model = ChainModel(theta[:n], theta[n], theta[n + 1])
        unary = features @ model.weights
        before, behind = _messages(unary, starts, lengths, model)
        p = 1 / (1 + np.exp(-np.clip(unary + before + behind, -700, 700)))
        # Joint probabilities of two neighbours, from the messages into the pair.
        a, b = unary[left] + before[left], unary[right] + behind[right]
        parts = np.stack([model.stay_good + a + b, a, b, np.full(len(a), model.stay_bad)])
        joint = np.exp(parts - np.logaddexp.reduce(parts, axis=0)) if len(a) else parts
        gradient = np.concatenate(
            [features.T @ (label - p), [(label[left] - joint[0]).sum(), (1 - label[left] - joint[3]).sum()]]
        ) / len(starts) - penalty * theta
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        theta = theta + rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ChainModel(theta[:n], float(theta[n]), float(theta[n + 1]))
