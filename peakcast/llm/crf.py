"""Batched forward-backward algorithm for a linear-chain conditional random field (Lafferty et al., 2001)."""

from __future__ import annotations

import numpy as np

from peakcast.llm.texts import counts_to_offsets, concat_ranges


class Lattice:
    """Posterior probabilities for a batch of concatenated sequences.

    ``scores`` has one row per distinct word and one column per label, and ``word_ids`` maps each position to its row.
    ``transitions[a, b]`` is the score of a transition from label ``a`` to label ``b``.

    Internally, positions are packed in time-major order with the longest sequence first. The sequences still active
    at a time step then form a contiguous slice, so one matrix multiplication advances all of them.
    """

    def __init__(
        self,
        scores: np.ndarray,
        word_ids: np.ndarray,
        lengths: np.ndarray,
        transitions: np.ndarray,
    ) -> None:
        batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        offsets = counts_to_offsets(batch_sizes)
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        self._step = concat_ranges(np.zeros_like(lengths), lengths)
        self._place = offsets[self._step] + np.repeat(rank, lengths)

        packed_ids = np.empty_like(word_ids)
        packed_ids[self._place] = word_ids
        self._emissions = _clipped_exp(scores - scores.max(axis=1, keepdims=True)).take(
            packed_ids, axis=0
        )
        self._transitions = _clipped_exp(transitions - transitions.max())
        self._ones = np.ones_like(self._transitions)
        # For each time step after the first: (previous offset, current offset, number of active sequences).
        steps = list(
            zip(offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist())
        )
        self._forward, self._backward = self._run_forward(steps), self._run_backward(
            steps
        )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._forward * self._backward
        joint /= joint @ self._ones
        return joint.take(self._place, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        positions = np.flatnonzero(self._step)
        prev_forward = self._forward[self._place[positions - 1]]
        weighted_backward = (
            self._emissions[self._place[positions]]
            * self._backward[self._place[positions]]
        )
        weighted_backward /= (
            prev_forward @ self._transitions * weighted_backward
        ) @ self._ones
        return self._transitions * (prev_forward.T @ weighted_backward)

    def _run_forward(self, steps: list[tuple[int, int, int]]) -> np.ndarray:
        forward = self._emissions.copy()
        for prev_start, start, n in steps:
            current = forward[start : start + n]
            current *= forward[prev_start : prev_start + n].dot(self._transitions)
            current /= current.dot(self._ones)
        return forward

    def _run_backward(self, steps: list[tuple[int, int, int]]) -> np.ndarray:
        backward = np.ones_like(self._emissions)
        transitions_t = self._transitions.T.copy()
        for prev_start, start, n in reversed(steps):
            message = (
                self._emissions[start : start + n] * backward[start : start + n]
            ).dot(transitions_t)
            np.divide(
                message,
                message.dot(self._ones),
                out=backward[prev_start : prev_start + n],
            )
        return backward


def _clipped_exp(scores: np.ndarray) -> np.ndarray:
    """Exponentiate non-positive scores, clipping them from below so that products do not underflow."""
    return np.exp(np.maximum(scores, -25), dtype=np.float32)
