from itertools import product

import numpy as np
import pytest

from kerbline.llm import crf

STEPS, TAGS = 6, 3


@pytest.fixture(params=range(5))
def chain(request):
    rng = np.random.default_rng(request.param)
    return rng.normal(size=(STEPS, TAGS, 1)), rng.normal(size=(TAGS, TAGS))


def compute_path_scores(emissions, transitions):
    return {
        path: emissions[range(STEPS), path, 0].sum()
        + transitions[(0, *path[:-1]), path].sum()
        for path in product(range(TAGS), repeat=STEPS)
    }


def test_full_and_chunked_viterbi_match_brute_force(chain):
    emissions, transitions = chain
    path_scores = compute_path_scores(emissions, transitions)
    best_path = max(
        path_scores, key=lambda path: path_scores[path] + transitions[path[-1], 0]
    )
    assert tuple(crf.viterbi(emissions, transitions).ravel()) == best_path
    repeated_chunks = np.tile(emissions.reshape(3, 2, TAGS), (2, 1, 1)).transpose(
        1, 2, 0
    )
    is_sequence_start = np.array([True, False, False] * 2)
    assert (
        tuple(
            crf.chunked_viterbi(
                repeated_chunks, transitions, is_sequence_start
            ).T.ravel()
        )
        == best_path * 2
    )


def test_gradients_match_finite_differences(chain):
    tags = (1, 1, 0, 2, 0, 1)

    def compute_loss():
        path_scores = compute_path_scores(*chain)
        return np.logaddexp.reduce(list(path_scores.values())) - path_scores[tags]

    for param, gradient in zip(chain, crf.gradients(*chain, np.array(tags)[:, None])):
        delta = 1e-6 * np.random.default_rng(0).normal(size=param.shape)
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
