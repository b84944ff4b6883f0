"""The recursions of the hidden Markov model against a sum over all paths of states."""

from __future__ import annotations

from itertools import product

import numpy as np

from marketlake.llm import language_model as model


def paths(start, moves, gives, classes):
    """Each path of states with its joint probability with ``classes``."""
    for path in product(range(len(start)), repeat=len(classes)):
        p = start[path[0]] * gives[classes[0], path[0]]
        for before, now, c in zip(path, path[1:], classes[1:]):
            p *= moves[before, now] * gives[c, now]
        yield path, p


def test_recursions_equal_a_sum_over_all_paths():
    draw = np.random.default_rng(3)
    states, kinds = model.STATES, 4
    start = draw.dirichlet(np.ones(states))
    moves = draw.dirichlet(np.ones(states), size=states)
    gives = draw.dirichlet(np.ones(kinds), size=states).T
    texts = [np.array(t) for t in ([2], [0, 1, 3], [1, 1], [3, 2, 0, 0], [0, 1, 3])]

    scores, first, moved, given = [], np.zeros(states), np.zeros((states, states)), np.zeros((kinds, states))
    for text in texts:
        found = list(paths(start, moves, gives, text))
        whole = sum(p for _, p in found)
        scores.append(np.log10(whole))
        for path, p in found:
            first[path[0]] += p / whole
            for before, now in zip(path, path[1:]):
                moved[before, now] += p / whole
            for state, c in zip(path, text):
                given[c, state] += p / whole

    np.testing.assert_allclose(model.forward(start, moves, gives, texts), scores, rtol=1e-12)
    np.testing.assert_allclose(model.expected_counts(start, moves, gives, texts),
                               np.concatenate([first, moved.ravel(), given.ravel()]), rtol=1e-10, atol=1e-12)
