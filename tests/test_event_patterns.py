"""Frequent event patterns against a count of every ordered selection of events."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from runlens.operators.event_patterns import frequent_patterns


def expected(timelines, least, share):
    held, wins, totals = defaultdict(Counter), defaultdict(Counter), Counter()
    for character, won, events in timelines:
        totals[character] += bool(events)
        for pattern in {p for size in range(2, len(events) + 1) for p in combinations(events, size)}:
            held[character][pattern] += 1
            wins[character][pattern] += won
    return {(c, p): (n, n / totals[c], wins[c][p], wins[c][p] / n) for c, counts in held.items() for p, n in counts.items()
            if n >= least and n >= share * totals[c]}


def test_patterns(spark):
    rng = random.Random(1)
    timelines = [(rng.choice(["A", "A", "B", None]), rng.random() < 0.4,
                  [rng.choice("abcdefg") + rng.choice(" '") for _ in range(rng.randrange(9))]) for _ in range(300)]
    frame = spark.createDataFrame(timelines, "character string, won boolean, subjects array<string>")
    found = {(r.character, tuple(r.pattern)): tuple(r)[2:] for r in frequent_patterns(frame, 5, 0.06).collect()}
    assert found == expected(timelines, 5, 0.06)
    assert {len(pattern) for _, pattern in found} >= {2, 3}
    assert frequent_patterns(frame.limit(0)).count() == 0
