"""The recurrent model against a step-by-step likelihood and numeric gradients."""

from __future__ import annotations

import numpy as np
import pytest

from custodia.llm.recurrent import HIDDEN, GatedModel, _streams


@pytest.fixture()
def model():
    fresh = GatedModel.fresh(np.array([5.0, 3, 2, 1, 1]))
    noise = np.random.default_rng(1).normal(0, 0.3, len(fresh.flat))
    return GatedModel(fresh.flat + noise, 5)


def stepwise(model, text):
    state, before, total = np.zeros((1, HIDDEN), np.float32), model.classes, 0.0
    for token in text:
        state = model._step(np.array([before]), state)[0]
        total += float(model._log_shares(state)[0, token])
        before = token
    return total


def test_whole_texts_are_scored_across_windows(model):
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 5, n).astype(np.uint8) for n in (0, 1, 31, 32, 33, 200, 64, 5)]
    assert np.allclose(model.log_likelihoods(texts), [stepwise(model, t) for t in texts], atol=1e-3)


def test_gradient_matches_differences(model):
    text = np.array([0, 3, 1, 4, 2, 2, 0, 1], np.uint8)
    targets, before, keep, real = next(_streams(iter([text]), model.classes))
    # A filled-up token must not count.
    more = [np.concatenate([x, np.zeros((1, 1), x.dtype)]) for x in (before, targets, keep, real)]
    gradient, _ = model._gradient(*more, np.zeros((1, HIDDEN), np.float32))
    for at in np.random.default_rng(3).choice(len(model.flat), 60, replace=False):
        sides = []
        for step in (0.01, -0.01):
            moved = model.flat.copy()
            moved[at] += step
            sides.append(-stepwise(GatedModel(moved, 5), text) / len(text))
        assert abs((sides[0] - sides[1]) / 0.02 - gradient[at]) < 2e-3


def test_every_token_is_learnt_from():
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, 5, n).astype(np.uint8) for n in rng.integers(0, 400, 60)]
    seen = np.concatenate([t.T[r.T > 0] for t, _, _, r in _streams(iter(texts), 5, most=3000)])
    assert (seen == np.concatenate(texts)).all()
    assert GatedModel.fresh(np.ones(5)).train(iter(texts)) == sum(map(len, texts))
