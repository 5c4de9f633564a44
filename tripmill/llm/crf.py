"""A linear-chain conditional random field (Lafferty et al., 2001) for binary token tagging.

With two tags, a tag sequence's log-potential reduces to the `emission` of every token tagged 1,
plus one `coupling` per adjacent pair of tokens both tagged 1. Sequences are concatenated, with
their offsets in `bounds`, and messages are stored as the odds of tag 1 versus tag 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

_LANE_TOKENS = 128
_MAX_EMISSION = 30.0


def marginals(
    emissions: np.ndarray, coupling: float, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unary and pairwise marginals: P(tag = 1) and P(tag = next tag = 1)."""
    odds = np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
    pair_potential = np.exp(coupling)
    is_boundary = np.zeros(len(odds) + 1, np.bool_)
    is_boundary[bounds] = True
    forward = _compute_messages(odds, pair_potential, is_boundary[:-1]) * odds
    posterior = (
        forward
        * _compute_messages(odds[::-1], pair_potential, is_boundary[:0:-1])[::-1]
    )
    unary_probs = posterior / (1 + posterior)
    probs_given_next = pair_potential * forward / (1 + pair_potential * forward)
    return unary_probs, np.where(
        is_boundary[1:], 0.0, probs_given_next * np.roll(unary_probs, -1)
    )


def _compute_messages(
    odds: np.ndarray, pair_potential: float, is_start: np.ndarray
) -> np.ndarray:
    """Return the message each token receives from the preceding tokens in its sequence.

    Tokens are split into fixed-size lanes for vectorization, regardless of sequence length. Each
    lane starts from the previous lane's outgoing message in the last iteration. The effect of the
    initial message decays quickly, so two or three iterations converge to the exact messages.
    """

    def split_into_lanes(values: np.ndarray) -> np.ndarray:
        return (
            np.pad(values, (0, -len(values) % _LANE_TOKENS))
            .reshape(-1, _LANE_TOKENS)
            .T.copy()
        )

    lane_odds = split_into_lanes(odds)
    lane_is_start = split_into_lanes(is_start)
    messages = np.empty_like(lane_odds)
    incoming = np.ones(lane_odds.shape[1])
    while True:
        message = prev_incoming = incoming
        for step in range(_LANE_TOKENS):
            messages[step] = np.where(lane_is_start[step], 1.0, message)
            belief = messages[step] * lane_odds[step]
            message = (1 + pair_potential * belief) / (1 + belief)
        incoming = np.roll(message, 1)
        if np.allclose(incoming, prev_incoming, rtol=1e-12, atol=0, equal_nan=True):
            return messages.T.ravel()[: len(odds)]


@dataclass(frozen=True)
class TokenSequences:
    """Concatenated token sequences. `codes` maps each token to its row of feature indices."""

    features: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


class LinearChainCrf:
    """A binary CRF with one weight per feature, a global bias and a pairwise coupling weight."""

    def __init__(self, feature_count: int):
        self.weights = np.zeros(feature_count)
        self.bias = -_MAX_EMISSION
        self.coupling = 0.0

    def marginals(self, tokens: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward over the tokens; see the module-level `marginals`."""
        emissions = self.bias + self.weights[tokens.features].sum(axis=1)
        return marginals(emissions[tokens.codes], self.coupling, tokens.bounds)

    def fit(
        self,
        batches: Sequence[tuple[TokenSequences, np.ndarray]],
        steps: int = 200,
        learning_rate: float = 0.5,
        l2_penalty: float = 0.01,
    ) -> None:
        """Maximize the conditional likelihood of the tags with AdaGrad, one batch per step."""
        positive_count = sum(tags.sum() for _, tags in batches)
        if not positive_count:
            return
        self.bias = np.log(positive_count / sum(len(tags) for _, tags in batches))
        grad_sq_sum = np.ones_like(self.weights)
        shared_grad_sq_sum = np.ones(2)
        for tokens, tags in islice(cycle(batches), steps):
            unary_probs, pair_probs = self.marginals(tokens)
            residuals = np.bincount(
                tokens.codes, tags - unary_probs, len(tokens.features)
            )
            grad = np.bincount(
                tokens.features.ravel(),
                residuals.repeat(tokens.features.shape[1]),
                len(grad_sq_sum),
            )
            active_features = np.flatnonzero(grad)
            grad = grad[active_features] - l2_penalty * self.weights[active_features]
            grad_sq_sum[active_features] += grad**2
            self.weights[active_features] += (
                learning_rate * grad / np.sqrt(grad_sq_sum[active_features])
            )
            positive_pairs = np.setdiff1d(
                np.flatnonzero(tags[:-1] & tags[1:]) + 1, tokens.bounds
            )
            shared_grad = np.array(
                [
                    residuals.sum(),
                    len(positive_pairs) - pair_probs.sum() - l2_penalty * self.coupling,
                ]
            )
            shared_grad_sq_sum += shared_grad**2
            bias_step, coupling_step = (
                learning_rate * shared_grad / np.sqrt(shared_grad_sq_sum)
            )
            self.bias, self.coupling = (
                self.bias + bias_step,
                self.coupling + coupling_step,
            )
