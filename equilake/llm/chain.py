"""Batched forward-backward inference for linear-chain models."""

import numpy as np

from equilake.llm.arrays import lengths_to_offsets, concat_ranges


class ChainPosterior:
    """The posterior over label sequences, given emission and transition log scores.

    `offsets` splits the tokens into sequences. Tokens are packed in time-major order, longest
    sequence first, so each time step is one matrix product over the sequences still active.
    """

    def __init__(
        self, emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
    ) -> None:
        lengths = np.diff(offsets)
        step_offsets = lengths_to_offsets(np.cumsum(np.bincount(lengths)[:0:-1])[::-1])
        self._step = concat_ranges(0, lengths)
        self._place = step_offsets[self._step] + np.repeat(
            np.argsort(np.argsort(-lengths)), lengths
        )
        self._moves = np.exp(transitions - transitions.max()).astype(emissions.dtype)
        self._local = np.empty_like(emissions)
        self._local[self._place] = np.exp(
            emissions - emissions.max(axis=1, keepdims=True)
        )
        self._forward = self._local.copy()
        self._backward = np.ones_like(emissions)

        def get_step_slices(step: int) -> tuple[slice, slice]:
            """Return the slices for the predecessors of a step's tokens and for the tokens."""
            prev_start, start, end = step_offsets[step - 1 : step + 2].tolist()
            return slice(prev_start, prev_start + end - start), slice(start, end)

        steps = range(1, len(step_offsets) - 1)
        row_sum_matrix = np.ones_like(self._moves)
        for prev, curr in map(get_step_slices, steps):
            message = self._forward[prev] @ self._moves
            self._forward[curr] *= message / (message @ row_sum_matrix)
        for prev, curr in map(get_step_slices, reversed(steps)):
            message = (self._local[curr] * self._backward[curr]) @ self._moves.T
            self._backward[prev] = message / (message @ row_sum_matrix)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each token."""
        joint = self._forward * self._backward
        joint /= joint @ np.ones_like(self._moves)
        return joint.take(self._place, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        non_initial = np.flatnonzero(self._step)
        forward = self._forward[self._place[non_initial - 1]]
        weighted_backward = (self._local * self._backward)[self._place[non_initial]]
        normalizer = ((forward @ self._moves) * weighted_backward).sum(
            axis=1, keepdims=True
        )
        return self._moves * (forward.T @ (weighted_backward / normalizer))
