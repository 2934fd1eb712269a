"""Forward and backward algorithms for a hidden Markov model, vectorised over batches of sequences."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cardsift.llm.arrays import lengths_to_offsets, concat_ranges

# Segments of this length are processed in parallel, so a long text takes no more steps than a short one.
_STRETCH = 256
_STRETCHES_AT_ONCE = 1024
# A product of this many lifts and transition probabilities stays within double-precision range.
_STEPS_PER_SCALING = 8
# Pseudo-counts that smooth rare symbols towards equal lift in all states and keep every transition probability nonzero.
_EMISSION_PRIOR, _TRANSITION_PRIOR = 1.0, 0.01
_INITIAL_STAY = 0.98


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A hidden Markov model with emissions stored as lifts.

    ``initial`` and ``transitions`` are probabilities. ``lifts[symbol, state]`` is P(symbol | state) / P(symbol), so a
    sequence's likelihood is its unigram likelihood times the result of the forward algorithm. A symbol not seen in
    training has a lift of 1 in every state.
    """

    initial: np.ndarray
    transitions: np.ndarray
    lifts: np.ndarray

    @classmethod
    def untrained(cls, n_states: int, n_symbols: int, seed: int) -> "HiddenMarkovModel":
        """Initialise a model with sticky states and random emissions, so training can learn languages and styles."""
        transitions = _INITIAL_STAY * np.eye(n_states) + (1 - _INITIAL_STAY) / n_states
        lifts = np.random.default_rng(seed).lognormal(0, 1, (n_symbols, n_states))
        return cls(np.full(n_states, 1 / n_states), transitions, lifts)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Estimate the model parameters from summed :meth:`expected_counts` (the M-step)."""
        n_states = counts.shape[1]
        transitions = counts[: n_states + 1] + _TRANSITION_PRIOR
        emission_counts = counts[n_states + 1 :]
        transitions /= transitions.sum(axis=1, keepdims=True)

        is_seen = emission_counts.any(axis=1)
        state_counts = emission_counts.sum(axis=0) + _TRANSITION_PRIOR
        joint = (
            emission_counts[is_seen]
            + _EMISSION_PRIOR * state_counts / state_counts.sum()
        )
        symbol_counts = emission_counts[is_seen].sum(axis=1)
        posteriors = joint / joint.sum(axis=1, keepdims=True)
        lifts = np.ones_like(emission_counts)
        lifts[is_seen] = posteriors * symbol_counts.sum() / (symbol_counts @ posteriors)
        return cls(transitions[0], transitions[1:], lifts)

    @property
    def counts_shape(self) -> tuple[int, int]:
        """Shape of the expected counts: rows for the start, each source state and each symbol; a column per state."""
        return 1 + len(self.transitions) + len(self.lifts), len(self.initial)

    def log_lifts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 of each sequence's lift, marginalised over all state paths.

        The forward probabilities are normalised at every step to prevent underflow at any sequence length.
        """
        order, positions, steps = _pack_sequences(offsets[:-1], np.diff(offsets))
        observed = symbols[positions]
        ones = np.ones(len(self.initial))
        log_sums = np.zeros(len(order))
        predicted = np.tile(self.initial, (len(order), 1))
        for start, stop in pairwise(steps):
            forward = predicted[: stop - start] * self.lifts.take(
                observed[start:stop], axis=0
            )
            scales = forward @ ones
            log_sums[: stop - start] += np.log10(scales)
            predicted = (forward / scales[:, None]) @ self.transitions
        return log_sums[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the Baum-Welch expected counts (the E-step) for sequences that occur ``weights`` times each.

        Each segment first receives forward and backward messages from the rest of its sequence, so the counts match
        those of a single forward-backward pass over the whole sequence.
        """
        n_segments = -(-np.diff(offsets) // _STRETCH)
        segment_indices = concat_ranges(np.zeros_like(n_segments), n_segments)
        starts = np.repeat(offsets[:-1], n_segments) + _STRETCH * segment_indices
        lengths = np.minimum(np.repeat(offsets[1:], n_segments) - starts, _STRETCH)

        transfers = np.empty((len(starts), *self.transitions.shape))
        for batch in _batch_segments(
            np.flatnonzero(np.repeat(n_segments > 1, n_segments))
        ):
            transfers[batch] = self._transfers(symbols, starts[batch], lengths[batch])
        before, after = self._messages(transfers, n_segments)

        weights = np.repeat(weights, n_segments)
        counts = np.zeros(self.counts_shape)
        for batch in _batch_segments(np.arange(len(starts))):
            order, positions, steps = _pack_sequences(starts[batch], lengths[batch])
            batch = batch[order]
            observed = symbols[positions].astype(np.intp)
            initial, batch_counts = self._forward_backward(
                observed, steps, weights[batch], before[batch], after[batch]
            )
            counts[0] += initial[segment_indices[batch] == 0].sum(axis=0)
            counts[1:] += batch_counts
        return counts

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute each segment's transfer matrix, up to a scale factor.

        An entry is the total lift of all paths from a given first state to a given state after the segment ends. Only
        a sequence's last segment can be short. It is padded with lifts of 1, which favour no path.
        """
        n_states = len(self.initial)
        # The axes are (current state, first state, segment), so one matrix product advances all segments.
        paths = np.repeat(np.eye(n_states)[:, :, None], len(starts), axis=2)
        for step in range(_STRETCH):
            lifts = self.lifts.take(symbols.take(starts + step, mode="clip"), axis=0)
            lifts[step >= lengths] = 1
            paths *= np.ascontiguousarray(lifts.T)[:, None]
            paths = (self.transitions.T @ paths.reshape(n_states, -1)).reshape(
                paths.shape
            )
            if (step + 1) % _STEPS_PER_SCALING == 0:
                paths /= paths.sum(axis=(0, 1))
        return paths.T

    def _messages(
        self, transfers: np.ndarray, n_segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the forward and backward messages for each segment.

        ``before`` is the distribution of the first state given the earlier symbols. ``after`` is the relative
        likelihood of the later symbols given each next state. A sequence's last segment has no next state, so its
        backward message is all zeros.
        """
        before = np.tile(self.initial, (len(transfers), 1))
        after = np.ones(transfers.shape[:2])
        _, positions, steps = _pack_sequences(
            lengths_to_offsets(n_segments)[:-1], n_segments
        )
        segments_by_step = [
            positions[start:stop] for start, stop in pairwise(steps[1:])
        ]
        for segments in segments_by_step:
            before[segments] = _normalize_rows(
                np.einsum("si,sij->sj", before[segments - 1], transfers[segments - 1])
            )
        for segments in reversed(segments_by_step):
            after[segments - 1] = _normalize_rows(
                np.einsum("sij,sj->si", transfers[segments], after[segments])
            )
        after[np.cumsum(n_segments)[n_segments > 0] - 1] = 0
        return before, after

    def _forward_backward(
        self,
        observed: np.ndarray,
        steps: list[int],
        weights: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted posteriors of each segment's first state, and the transition and emission counts."""
        transitions = self.transitions.astype(np.float32)
        ones = np.ones_like(self.transitions, np.float32)
        lifts = self.lifts.astype(np.float32).take(observed, axis=0)
        state_probs = np.empty_like(lifts)
        predicted = before.astype(np.float32)
        last_forward = np.empty(before.shape, np.float32)
        for start, stop in pairwise(steps):
            predicted = predicted[: stop - start]
            # Apply the scaling factor to the lifts, because the backward pass needs it too.
            lifts[start:stop] /= (predicted * lifts[start:stop]) @ ones
            last_forward[: stop - start] = np.multiply(
                predicted, lifts[start:stop], out=state_probs[start:stop]
            )
            predicted = state_probs[start:stop] @ transitions

        last_backward = np.where(
            after.any(axis=1, keepdims=True), after @ self.transitions.T, 1
        )
        scales = (weights / (last_forward * last_backward).sum(axis=1))[:, None]
        transition_sums = last_forward.T @ (after * scales)
        backward = (last_backward * scales).astype(np.float32)
        for step in reversed(range(len(steps) - 1)):
            start, stop = steps[step], steps[step + 1]
            state_probs[start:stop] *= backward[: stop - start]
            if step:
                weighted_backward = backward[: stop - start] * lifts[start:stop]
                transition_sums += (
                    state_probs[steps[step - 1] :][: stop - start].T @ weighted_backward
                )
                backward[: stop - start] = weighted_backward @ transitions.T
        emission_counts = np.column_stack(
            [np.bincount(observed, probs, len(self.lifts)) for probs in state_probs.T]
        )
        return state_probs[: steps[1]], np.vstack(
            [transition_sums * self.transitions, emission_counts]
        )


def _batch_segments(segments: np.ndarray) -> list[np.ndarray]:
    return [
        segments[start : start + _STRETCHES_AT_ONCE]
        for start in range(0, len(segments), _STRETCHES_AT_ONCE)
    ]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def _pack_sequences(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Pack sequences time-major, longest first. Return the sort order, symbol positions and time step offsets."""
    order = np.argsort(-lengths, kind="stable")
    n_active = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    sequences = concat_ranges(np.zeros_like(n_active), n_active)
    steps = np.repeat(np.arange(len(n_active)), n_active)
    return (
        order,
        starts[order][sequences] + steps,
        lengths_to_offsets(n_active).tolist(),
    )
