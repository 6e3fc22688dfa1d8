"""A linear-chain conditional random field (CRF), vectorized over batches of sequences.

Based on Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). The score of a label
sequence is the sum of its tokens' *emissions* and the *transitions* between adjacent labels.
Label 0 is the background label, which implicitly precedes and follows every sequence.

Sequences are concatenated in flat arrays and processed in descending order of length, so step n is
a single array operation over all sequences with an n-th token and needs no padding. A single long
sequence is split into blocks, which are batched in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from pubsync.llm.arrays import ranges

_SEQUENCES_AT_ONCE = 4_096
_BLOCK_TOKENS = 64
_SCORE_TOLERANCE = 1e-9
_ROUNDING_MARGIN = 0.01
_DAMPING = 0.1


def _schedule_by_length(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Return the starts by descending length, and the number of active sequences at each step."""
    order = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return starts[order], active_counts.tolist()


def _viterbi_forward(
    scores: np.ndarray,
    schedule: tuple[np.ndarray, list[int]],
    emissions: np.ndarray,
    transitions: np.ndarray,
    backpointers: np.ndarray,
) -> None:
    """Run the Viterbi forward pass on a batch, updating ``scores`` and ``backpointers`` in place."""
    (starts, active_counts), incoming = schedule, np.ascontiguousarray(transitions.T)
    for step, count in enumerate(active_counts):
        tokens = starts[:count] + step
        path_scores = scores[:count, None, :] + incoming
        backpointers[tokens] = best_prev = path_scores.argmax(axis=2)
        scores[:count] = (
            np.take_along_axis(path_scores, best_prev[..., None], 2)[..., 0]
            + emissions[tokens]
        )


def viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best labels for the sequences delimited by ``offsets``; ties go to lower labels."""
    labels = np.zeros(len(emissions), np.uint8)
    backpointers = np.zeros(emissions.shape, np.uint8)
    for batch_start in range(0, len(offsets) - 1, _SEQUENCES_AT_ONCE):
        batch_offsets = offsets[batch_start : batch_start + _SEQUENCES_AT_ONCE + 1]
        starts, active_counts = _schedule_by_length(
            batch_offsets[:-1], np.diff(batch_offsets)
        )
        scores = np.full((len(starts), len(transitions)), -np.inf)
        scores[:, 0] = 0
        _viterbi_forward(
            scores, (starts, active_counts), emissions, transitions, backpointers
        )
        current_labels = (scores + transitions[:, 0]).argmax(axis=1)
        for step in reversed(range(len(active_counts))):
            tokens = starts[: active_counts[step]] + step
            labels[tokens] = current_labels[: len(tokens)]
            current_labels[: len(tokens)] = backpointers[tokens, labels[tokens]]
    return labels


def _viterbi_forward_blocked(
    initial_scores: np.ndarray, emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, bytes]:
    """Return the final scores and backpointers of one chunk, starting from ``initial_scores``."""
    starts = np.arange(0, len(emissions), _BLOCK_TOKENS)
    lengths = np.diff(starts, append=len(emissions))
    backpointers = np.zeros(emissions.shape, np.uint8)
    boundary_scores = np.tile(initial_scores, (len(starts) + 1, 1))
    stale_blocks = np.arange(len(starts))
    while len(stale_blocks):
        scores = boundary_scores[stale_blocks]
        _viterbi_forward(
            scores,
            _schedule_by_length(starts[stale_blocks], lengths[stale_blocks]),
            emissions,
            transitions,
            backpointers,
        )
        scores -= scores.max(axis=1, keepdims=True)
        has_changed = (
            np.abs(scores - boundary_scores[stale_blocks + 1]) > _SCORE_TOLERANCE
        ).any(axis=1)
        boundary_scores[stale_blocks + 1] = scores
        stale_blocks = stale_blocks[has_changed & (stale_blocks + 1 < len(starts))] + 1
    return boundary_scores[-1], backpointers.tobytes()


def chunked_viterbi(
    chunks: Iterable[np.ndarray], transitions: np.ndarray
) -> np.ndarray:
    """Decode one sequence from consecutive chunks of emissions, with the same result as `viterbi`.

    Based on Maleki, Musuvathi and Mytkowicz, "Parallelizing Dynamic Programming Through Rank
    Convergence" (2014). All blocks of a chunk start together from guessed scores, and a block is
    recomputed whenever its initial scores change. Best paths quickly become independent of the
    initial scores, so two passes are usually enough; iteration continues until every block has
    started from the correct scores.
    """
    num_labels = len(transitions)
    chunk_backpointers = []
    scores = np.append(0, np.full(num_labels - 1, -np.inf))
    for emissions in chunks:
        scores, backpointers = _viterbi_forward_blocked(scores, emissions, transitions)
        chunk_backpointers.append(backpointers)
    label = int((scores + transitions[:, 0]).argmax())
    reversed_labels = bytearray()
    for backpointers in reversed(chunk_backpointers):
        for row_offset in reversed(range(0, len(backpointers), num_labels)):
            reversed_labels.append(label)
            label = backpointers[row_offset + label]
    return np.frombuffer(reversed_labels, np.uint8)[::-1]


def compute_max_gains(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each token's maximum score gain over background, including its incoming transition."""
    entry_gains = transitions[:, 1:].max(axis=0) - transitions[0, 0]
    return (emissions[:, 1:] + entry_gains).max(axis=1) - emissions[:, 0]


def compute_candidate_mask(gains: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask that is False for tokens guaranteed to be background.

    ``gains`` is the result of `compute_max_gains` for all tokens. In the optimal labelling, every
    span between two background tokens has a non-negative net gain, so a token that lies in no such
    span is background. Splitting a sequence at that token does not change any label.
    """
    exit_gain = transitions[1:, 0].max() - transitions[0, 0]
    prefix_sums = np.append(0, np.cumsum(gains, dtype=np.float64))
    max_span_gains = np.maximum.accumulate(prefix_sums[::-1])[-2::-1]
    max_span_gains -= np.minimum.accumulate(prefix_sums, out=prefix_sums)[:-1]
    return max_span_gains > -exit_gain - _ROUNDING_MARGIN


def compute_marginals(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts by forward-backward."""
    lengths = np.diff(offsets)
    starts, active_counts = _schedule_by_length(
        offsets[:-1][lengths > 0], lengths[lengths > 0]
    )
    ends = offsets[1:][lengths > 0] - 1
    exp_transitions = np.exp(transitions)
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))

    def normalize(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum(axis=1, keepdims=True)

    alpha = np.empty_like(exp_emissions)
    for step, count in enumerate(active_counts):
        tokens = starts[:count] + step
        predicted = alpha[tokens - 1] @ exp_transitions if step else exp_transitions[0]
        alpha[tokens] = normalize(predicted * exp_emissions[tokens])

    marginals = np.empty_like(exp_emissions)
    expected_counts = np.zeros_like(exp_transitions)
    marginals[ends] = normalize(alpha[ends] * exp_transitions[:, 0])
    for step in range(len(active_counts) - 1, 0, -1):
        tokens = starts[: active_counts[step]] + step
        prev_alpha = alpha[tokens - 1]
        smoothing_ratio = marginals[tokens] / (prev_alpha @ exp_transitions)
        marginals[tokens - 1] = prev_alpha * (smoothing_ratio @ exp_transitions.T)
        expected_counts += exp_transitions * (prev_alpha.T @ smoothing_ratio)
    expected_counts[0] += marginals[starts].sum(axis=0)
    expected_counts[:, 0] += marginals[ends].sum(axis=0)
    return marginals, expected_counts


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: ``weights[feature, label]`` and ``transitions[from_label, to_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute per-token label scores, given one row of feature ids per feature template."""
        scores = np.zeros(
            (features.shape[1], len(self.transitions)), self.weights.dtype
        )
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> LinearChainCRF:
        """Compute the gradient of the negative log-likelihood of the labelled sequences."""
        emission_grad, transition_grad = compute_marginals(
            self.emissions(features), offsets, self.transitions
        )
        emission_grad[np.arange(len(labels)), labels] -= 1
        padded_labels = np.insert(labels, np.unique(offsets), 0)
        np.subtract.at(transition_grad, (padded_labels[:-1], padded_labels[1:]), 1)
        feature_ids = features.ravel()
        num_features = len(self.weights)
        weight_grads = [
            np.bincount(feature_ids, np.tile(label_grad, len(features)), num_features)
            for label_grad in emission_grad.T
        ]
        return LinearChainCRF(np.column_stack(weight_grads), transition_grad)


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    epochs: int = 4,
    learning_rate: float = 0.3,
    batch_size: int = 128,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with AdaGrad. ``shape`` is ``(num_features, num_labels)``."""
    weights = np.zeros(shape)
    transitions = np.zeros((shape[1], shape[1]))
    weight_sq_grads = weights + _DAMPING
    transition_sq_grads = transitions + _DAMPING
    lengths = np.diff(offsets)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        shuffled = rng.permutation(len(lengths))
        for batch in np.array_split(shuffled, len(lengths) // batch_size + 1):
            tokens = ranges(offsets[batch], lengths[batch])
            active_ids, local_ids = np.unique(features[:, tokens], return_inverse=True)
            grad = LinearChainCRF(weights[active_ids], transitions).gradient(
                local_ids, labels[tokens], np.append(0, np.cumsum(lengths[batch]))
            )
            weight_sq_grads[active_ids] += grad.weights**2
            weights[active_ids] -= (
                learning_rate * grad.weights / np.sqrt(weight_sq_grads[active_ids])
            )
            transition_sq_grads += grad.transitions**2
            transitions -= (
                learning_rate * grad.transitions / np.sqrt(transition_sq_grads)
            )
    return LinearChainCRF(weights.astype(np.float32), transitions.astype(np.float32))
