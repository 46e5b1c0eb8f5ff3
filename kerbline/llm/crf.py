"""Linear-chain conditional random fields over batches of sequences.

``scores`` has axes (position, tag, sequence), and ``transitions[a, b]`` scores the transition from
tag a to tag b. Tag 0 is the background tag: it precedes every sequence and pads shorter ones.
"""

from collections.abc import Sequence

import numpy as np

IMPOSSIBLE_SCORE = -1e4


def gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the negative log-likelihood of ``tags`` using forward-backward."""
    seq_len, num_tags, _ = scores.shape
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = np.zeros((seq_len + 1, *scores.shape[1:]), scores.dtype)
    forward[0, 0] = 1
    for t in range(seq_len):
        incoming = exp_transitions.T @ forward[t]
        exp_emissions[t] /= (incoming * exp_emissions[t]).sum(axis=0)
        forward[t + 1] = incoming * exp_emissions[t]
    backward = np.ones_like(scores)
    for t in range(seq_len - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_emissions[t] * backward[t])
    one_hot_tags = np.eye(num_tags, dtype=scores.dtype)[
        np.pad(tags, ((1, 0), (0, 0)))
    ].transpose(0, 2, 1)
    sum_axes = ([0, 2], [0, 2])
    expected_transitions = exp_transitions * np.tensordot(
        forward[:-1], exp_emissions * backward, sum_axes
    )
    observed_transitions = np.tensordot(one_hot_tags[:-1], one_hot_tags[1:], sum_axes)
    return (
        forward[1:] * backward - one_hot_tags[1:],
        expected_transitions - observed_transitions,
    )


def viterbi(
    scores: np.ndarray,
    transitions: np.ndarray,
    prev_tags: np.ndarray | None = None,
    end_tags: np.ndarray | None = None,
) -> np.ndarray:
    """Decode the highest-scoring tags, indexed by position and sequence.

    If given, ``prev_tags`` fixes the tag preceding each sequence and ``end_tags`` its final tag.
    """
    best_scores = scores.copy()
    best_scores[0] += transitions[[0] if prev_tags is None else prev_tags].T
    for t in range(1, len(scores)):
        best_scores[t] += (best_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(scores), scores.shape[2]), np.int8)
    tags[-1] = (
        (best_scores[-1] + transitions[:, :1]).argmax(axis=0)
        if end_tags is None
        else end_tags
    )
    for t in range(len(scores) - 1, 0, -1):
        tags[t - 1] = (best_scores[t - 1] + transitions[:, tags[t]]).argmax(axis=0)
    return tags


def beats_background(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Check, per sequence, whether any tag path scores higher than the all-background path."""
    best_scores = scores[0]
    background_scores = scores[0, 0]
    for emissions in scores[1:]:
        best_scores = (best_scores[:, None] + transitions[:, :, None]).max(
            axis=0
        ) + emissions
        background_scores = background_scores + transitions[0, 0] + emissions[0]
    return best_scores.max(axis=0) > background_scores


def chunked_viterbi(
    scores: np.ndarray, transitions: np.ndarray, is_first_chunk: np.ndarray
) -> np.ndarray:
    """Run ``viterbi`` on long sequences split into consecutive chunks.

    ``is_first_chunk`` marks the start of each sequence. Every chunk is scored for each pair of
    preceding and final tags. A pass over the chunks then selects the boundary tags, so the result
    matches decoding each sequence whole.
    """
    batched_transitions = transitions[:, :, None]
    chunk_scores = batched_transitions + scores[0]
    for emissions in scores[1:]:
        chunk_scores = (chunk_scores[:, :, None] + batched_transitions).max(
            axis=1
        ) + emissions
    num_chunks = len(is_first_chunk)
    num_tags = len(transitions)
    initial_scores = np.where(np.arange(num_tags) == 0, 0, -np.inf)
    best_scores = np.empty((num_chunks, num_tags))
    backpointers = np.empty((num_chunks, num_tags), int)
    for chunk in range(num_chunks):
        candidates = (
            initial_scores if is_first_chunk[chunk] else best_scores[chunk - 1]
        )[:, None] + chunk_scores[:, :, chunk]
        best_scores[chunk], backpointers[chunk] = candidates.max(
            axis=0
        ), candidates.argmax(axis=0)
    prev_tags = np.zeros(num_chunks, int)
    end_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for chunk in np.flatnonzero(~is_first_chunk)[::-1]:
        prev_tags[chunk] = end_tags[chunk - 1] = backpointers[chunk, end_tags[chunk]]
    return viterbi(scores, transitions, prev_tags, end_tags)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates its parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, grads: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to each parameter."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), grad in zip(
            self._state, grads, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
