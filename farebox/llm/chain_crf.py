"""A linear-chain conditional random field with binary labels 0 and 1 (Lafferty et al., 2001).

Sequences are processed as a batch: their items are the rows of one matrix, and ``positions`` holds
each item's zero-based index within its sequence.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    The emission score of label 1 is ``features @ weights``, and the transition score from label a
    to label b is ``transitions[a, b]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole sequence."""
        return _softmax(sum(self._messages(features, positions)))[:, 1]

    def loss(
        self, features: np.ndarray, positions: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights, then transitions)."""
        forward, emissions, backward = self._messages(features, positions)
        beliefs = forward + emissions + backward
        non_initial = np.flatnonzero(positions)
        pair_scores = (forward + emissions)[non_initial - 1, :, None] + (
            emissions + backward
        )[non_initial, None, :]
        expected_counts = _softmax((pair_scores + self.transitions).reshape(-1, 4)).sum(
            axis=0
        )
        observed_counts = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        log_partition = np.logaddexp.reduce(beliefs[positions == 0], axis=1).sum()
        loss = (
            log_partition
            - emissions[:, 1] @ labels
            - self.transitions.ravel() @ observed_counts
        )
        residuals = _softmax(beliefs)[:, 1] - labels
        return loss, np.concatenate(
            [residuals @ features, expected_counts - observed_counts]
        )

    def _messages(self, features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Run forward-backward, returning each item's forward, emission and backward log-scores."""
        forward, emissions, backward = messages = np.zeros((3, len(positions), 2))
        emissions[:, 1] = features @ self.weights
        indices_by_position = np.split(
            np.argsort(positions), np.cumsum(np.bincount(positions))
        )[1:-1]
        for indices in indices_by_position:
            path_scores = (forward[indices - 1] + emissions[indices - 1])[
                :, :, None
            ] + self.transitions
            forward[indices] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in reversed(indices_by_position):
            path_scores = (
                self.transitions + (emissions[indices] + backward[indices])[:, None, :]
            )
            backward[indices - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
        return messages


def fit_chain_crf(
    features: np.ndarray,
    positions: np.ndarray,
    labels: np.ndarray,
    penalty: float = 0.1,
    max_iter: int = 150,
) -> ChainCrf:
    """Fit a CRF by maximum likelihood with an L2 ``penalty``. All parameters are 0 on empty input."""

    def unpack(parameters: np.ndarray) -> ChainCrf:
        return ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = unpack(parameters).loss(features, positions, labels)
        return (
            loss + penalty / 2 * parameters @ parameters,
            gradient + penalty * parameters,
        )

    return unpack(_minimize_lbfgs(objective, np.zeros(features.shape[1] + 4), max_iter))


def _softmax(log_scores: np.ndarray) -> np.ndarray:
    scores = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _minimize_lbfgs(
    objective: Callable, parameters: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search.

    The objective must be strictly convex and return both its value and its gradient.
    """
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(parameters)
    for _ in range(max_iter):
        step = -_newton_direction(gradient, history)
        if -gradient @ step < 1e-6 * max(value, 1):
            break
        while (trial := objective(parameters + step))[
            0
        ] > value + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        parameters, (value, gradient) = parameters + step, trial
    return parameters


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction = direction - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction = direction * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - gradient_delta @ direction / (step @ gradient_delta)) * step
        )
    return direction
