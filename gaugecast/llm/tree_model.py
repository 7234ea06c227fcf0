"""A conditional random field on DOM trees, with exact inference by sum-product message passing.

Each node has one of three states based on the text in its subtree: all boilerplate, all content, or
mixed. The parent-child potential is exp(dot(child features, weights for that state pair)). All
descendants of a non-mixed node share its state, and a text node is never mixed.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

BOILERPLATE, CONTENT, MIXED = STATES = range(3)

_LOG_ZERO = -1e9
_TRANSITION_MASK = np.where(
    np.eye(3, dtype=bool) | (np.arange(3) == MIXED)[:, None], 0, _LOG_ZERO
)


class Trees(NamedTuple):
    """Nodes with their parents, grouped by depth. `is_text` marks the leaves that hold text."""

    parents: np.ndarray
    levels: list[np.ndarray]
    is_text: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ContentModel:
    """A tree CRF with one weight per combination of feature, parent state and child state."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, trees: Trees, states: np.ndarray, num_steps: int, l2_penalty: float
    ) -> "ContentModel":
        """Maximise the likelihood of the true `states` with Adam, applying `l2_penalty` per page.

        The gradient is the observed feature counts for the true state pairs minus the expected
        counts under the pairwise marginals.
        """
        parent_states = states[trees.parents]
        parent_states[trees.levels[0]] = MIXED
        observed = np.eye(9)[3 * parent_states + states]
        weights = np.zeros((trees.features.shape[1], 9))
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step in range(1, num_steps + 1):
            residuals = observed - cls(weights).pair_marginals(trees).reshape(-1, 9)
            gradient = (
                trees.features.T @ residuals.astype(np.float32) / len(trees.levels[0])
            )
            gradient = gradient - l2_penalty * weights
            first_moment = 0.8 * first_moment + 0.2 * gradient
            second_moment = 0.9 * second_moment + 0.1 * gradient**2
            learning_rate = 0.3 * (1 - step / (num_steps + 1))
            weights = weights + learning_rate * first_moment / (
                np.sqrt(second_moment) + 1e-8
            )
        return cls(weights)

    def content_marginals(self, trees: Trees) -> np.ndarray:
        """Return each node's probability of being content, given its whole page."""
        return self.pair_marginals(trees)[:, :, CONTENT].sum(axis=1)

    def pair_marginals(self, trees: Trees) -> np.ndarray:
        """Return each node's joint distribution over its parent's state and its own.

        In the upward pass, each child sends its parent the log of its potentials summed over its
        own states, and stores its conditional distribution given the parent. The downward pass
        multiplies that by the parent's marginal. Each root has a virtual parent in the mixed state.
        """
        scores = trees.features @ self.weights.astype(np.float32)
        pairs = scores.reshape(-1, 3, 3) + _TRANSITION_MASK
        messages = np.zeros((len(pairs), 3))
        messages[trees.is_text, MIXED] = _LOG_ZERO
        for depth, level in reversed(list(enumerate(trees.levels))):
            belief = pairs[level] + messages[level, None, :]
            max_log_belief = belief.max(axis=2, keepdims=True)
            belief = np.exp(belief - max_log_belief)
            total = belief.sum(axis=2, keepdims=True)
            pairs[level] = belief / total
            if depth:
                np.add.at(
                    messages,
                    trees.parents[level],
                    (max_log_belief + np.log(total))[:, :, 0],
                )

        pairs[trees.levels[0], :MIXED] = 0
        for level in trees.levels[1:]:
            pairs[level] *= pairs[trees.parents[level]].sum(axis=1)[:, :, None]
        return pairs
