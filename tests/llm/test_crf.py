import itertools

import numpy as np
import pytest

from pubsync.llm import crf

NUM_LABELS = 3
SEQUENCE_OFFSETS = np.cumsum([0, 3, 0, 1, 5, 2, 5, 0])


def enumerate_scored_labellings(emissions, transitions):
    for labels in itertools.product(range(NUM_LABELS), repeat=len(emissions)):
        transition_score = sum(
            transitions[pair] for pair in itertools.pairwise((0, *labels, 0))
        )
        yield labels, transition_score + sum(
            row[label] for row, label in zip(emissions, labels, strict=True)
        )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed, monkeypatch):
    monkeypatch.setattr(crf, "_SEQUENCES_AT_ONCE", 4)
    rng = np.random.default_rng(seed)
    emissions = rng.normal([seed % 6, 0, 0], 2, (SEQUENCE_OFFSETS[-1], NUM_LABELS))
    transitions = rng.normal(size=(NUM_LABELS, NUM_LABELS))
    best_labels = []
    for start, stop in itertools.pairwise(SEQUENCE_OFFSETS):
        scores = dict(enumerate_scored_labellings(emissions[start:stop], transitions))
        best_labels += max(scores, key=scores.get)
    assert crf.viterbi(emissions, SEQUENCE_OFFSETS, transitions).tolist() == best_labels
    candidate_mask = crf.compute_candidate_mask(
        crf.compute_max_gains(emissions, transitions), transitions
    )
    assert not np.array(best_labels)[~candidate_mask].any()


@pytest.mark.parametrize("block_tokens", [1, 7, 64])
@pytest.mark.parametrize("stickiness", [0, 5, 1_000])
def test_chunked_viterbi_matches_single_pass(block_tokens, stickiness, monkeypatch):
    """Integer scores produce ties, and high self-transition scores keep paths from merging."""
    monkeypatch.setattr(crf, "_BLOCK_TOKENS", block_tokens)
    rng = np.random.default_rng(block_tokens)
    emissions = rng.integers(-3, 4, (500, NUM_LABELS)).astype(float)
    transitions = rng.integers(-2, 3, (NUM_LABELS, NUM_LABELS)) + stickiness * np.eye(
        NUM_LABELS
    )
    emissions[[0, -1], 1:] += 2 * stickiness
    chunks = np.split(emissions, [0, 1, 130, 130, 470])
    expected = crf.viterbi(emissions, np.array([0, 500]), transitions)
    assert (
        expected.any()
        and crf.chunked_viterbi(chunks, transitions).tolist() == expected.tolist()
    )


def test_gradient_matches_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(0)
    model = crf.LinearChainCRF(
        rng.normal(size=(4, NUM_LABELS)), rng.normal(size=(NUM_LABELS, NUM_LABELS))
    )
    features = rng.integers(0, 4, (2, SEQUENCE_OFFSETS[-1]))
    labels = rng.integers(0, NUM_LABELS, SEQUENCE_OFFSETS[-1])

    def compute_loss():
        total = 0
        for start, stop in itertools.pairwise(SEQUENCE_OFFSETS):
            emissions = model.emissions(features[:, start:stop])
            scores = dict(enumerate_scored_labellings(emissions, model.transitions))
            total += (
                np.logaddexp.reduce([*scores.values()])
                - scores[tuple(labels[start:stop])]
            )
        return total

    gradient = model.gradient(features, labels, SEQUENCE_OFFSETS)
    base_loss = compute_loss()
    for name in ("weights", "transitions"):
        for index, derivative in np.ndenumerate(getattr(gradient, name)):
            getattr(model, name)[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                derivative, abs=1e-4
            )
            getattr(model, name)[index] -= 1e-6
