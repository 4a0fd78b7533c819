"""Weights, repetition and token budgets of mixes."""

import math
import random
from collections import Counter, defaultdict

import pytest

from runlens.llm.mixing import mix_sources, temper


def test_exponent(spark):
    shares = [0.5, 0.3, 0.15, 0.05]
    table = spark.createDataFrame([(p,) for p in [*shares, 0.0]], "share double")

    def entropy(exponent):
        powers = [p ** exponent for p in shares]
        return -sum(w / sum(powers) * math.log(w / sum(powers)) for w in powers)

    assert entropy(temper(table, target_entropy=1.3)) == pytest.approx(1.3, abs=1e-6)
    assert temper(table, max_repetition=2.0) == pytest.approx(1 - math.log(2) / math.log(10), abs=1e-6)
    assert temper(table, max_repetition=100) == pytest.approx(0, abs=1e-6)
    assert temper(table, target_entropy=0.1) == pytest.approx(1, abs=1e-6)


def test_mix(spark):
    rng = random.Random(9)
    rows = []
    for name, count in (("big", 4000), ("mid", 1500), (None, 400)):
        rows += [(len(rows) + i, "w " * rng.randrange(1, 40), name, "x") for i in range(count)]
    rows += [(-1, "", "silent", "x"), (-2, None, "silent", "x"), (None, "a b", "big", None), (7, rows[7][1], "big", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_epoch string")
    tokens = Counter()
    for _, text, source, _ in rows:
        tokens[source] += len((text or "").split())
    mix = mix_sources(spark, docs).collect()
    assert mix[0].asDict().keys() == {"doc_id", "text", "source", "mix_epoch", "mix_position"}
    assert {r.doc_id for r in mix} == {r[0] for r in rows}
    used = Counter()
    parts = defaultdict(Counter)
    for r in mix:
        assert 0 <= r.mix_position <= 1
        used[r.source] += len((r.text or "").split())
        parts[r.mix_position < 0.5][r.source] += len((r.text or "").split())
    # The rarest source is read twice, the others as often as the exponent says.
    exponent = 1 - math.log(2) / math.log(tokens["big"] / tokens[None])
    for source in ("big", "mid", None):
        epochs = (tokens[source] / tokens["big"]) ** (exponent - 1)
        assert epochs * tokens[source] <= used[source] + 1e-3 and used[source] < epochs * tokens[source] + 45
        assert parts[True][source] == pytest.approx(parts[False][source], rel=0.15)
    small = mix_sources(spark, docs, budget_tokens=20000).where("source <> 'silent' OR source IS NULL").collect()
    assert 20000 <= sum(len((r.text or "").split()) for r in small) < 20000 + 45 * 3
    assert mix_sources(spark, docs.limit(0)).collect() == []
