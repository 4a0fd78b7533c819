"""The effect of picking a card, against a regression on single offers in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from runlens.operators.pick_effect import pick_effect

COLUMNS = "card_id string, was_picked boolean, won boolean, ascension double, floor double, health double"


def fair_rates(picked, won, situation):
    """Weighted win rates of picked and passed offers; plain gradient steps on every single offer."""
    spread = situation.std(axis=0)
    x = np.column_stack([np.ones(len(picked)), (situation - situation.mean(axis=0)) / np.where(spread > 0, spread, 1)])
    slopes, hold = np.zeros(4), np.array([0, 1, 1, 1])
    for _ in range(20000):
        p = 1 / (1 + np.exp(-x @ slopes))
        slopes += 2 * (x.T @ (picked - p) - hold * slopes) / len(picked)
    p = 1 / (1 + np.exp(-x @ slopes))
    return np.average(won[picked], weights=1 / p[picked]), np.average(won[~picked], weights=1 / (1 - p[~picked]))


def test_confounded_picks(spark):
    """Made-up offers: healthy players pick more and win more; the card itself adds 10 %."""
    rng = np.random.default_rng(4)
    n = 20000
    health = rng.integers(1, 11, n) / 10
    picked = rng.random(n) < 0.1 + 0.8 * health
    won = rng.random(n) < 0.1 + 0.6 * health + 0.1 * picked
    situation = np.column_stack([rng.integers(0, 3, n), np.full(n, 7), health]).astype(float)
    rows = [("A", bool(p), bool(w), *map(float, s)) for p, w, s in zip(picked, won, situation)]
    rows += [("B", True, True, 1.0, 1.0, 1.0), ("B", True, False, 1.0, 1.0, 1.0), ("C", None, True, 1.0, 1.0, 1.0),
             ("D", False, True, None, 1.0, 1.0), (None, True, True, 1.0, 1.0, 1.0)]
    rows += [("E", i % 2 == 0, i < 3, 2.0, 2.0, 2.0) for i in range(4)]
    found = {r.card_id: r for r in pick_effect(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert set(found) == {"A", "B", "E"}
    card = found["A"]
    assert (card.picked, card.passed) == (picked.sum(), (~picked).sum())
    assert (card.plain_picked, card.plain_passed) == pytest.approx((won[picked].mean(), won[~picked].mean()))
    assert (card.fair_picked, card.fair_passed) == pytest.approx(fair_rates(picked, won, situation), abs=1e-5)
    assert card.plain_picked - card.plain_passed > 0.2 > 0.14 > card.fair_picked - card.fair_passed > 0.06
    assert card.fair_gap < 0.1 < card.plain_gap
    assert tuple(found["B"])[1:] == (2, 0, *[None] * 6)
    assert (found["E"].fair_picked, found["E"].fair_passed) == pytest.approx((1.0, 0.5))


def test_no_offers(spark):
    assert pick_effect(spark.createDataFrame([], COLUMNS)).count() == 0
