"""Periodic runs against a search over every start and period."""

import hashlib
import random

import pytest

from runlens.llm import periodic_runs
from runlens.llm.periodic_runs import find_periodic_runs, summarise_runs, text_runs


def brute_runs(words, min_words=6, min_periods=4):
    runs = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, min_periods * period):
                runs.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_a_full_search(limits):
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        words = [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            unit = [rng.choice("abcd") for _ in range(rng.randrange(1, 6))]
            words += (unit * 9)[:rng.randrange(1, 9 * len(unit))] + [rng.choice("abcd")]
        texts.append([w.encode() for w in words])
    assert text_runs(texts, *limits) == [brute_runs(words, *limits) for words in texts]


def test_one_word_a_hundred_thousand_times():
    assert text_runs([[b"so"] * 100_000]) == [[(0, 100_000, 1)]]


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 20)
    loop = "start " + "a b " * 5 + "a end"
    texts = {1: loop, 2: None, 3: "", 4: loop, 5: "no loop here", 6: "é x\t" * 6}
    documents = spark.createDataFrame([(i, t, "old", 1) for i, t in texts.items()], "doc_id long, text string, runs string, n int")
    rows = {r.doc_id: r for r in find_periodic_runs(spark, documents).collect()}
    assert rows[1].runs == rows[4].runs == [(1, 11, 2)] and rows[1].n == 1
    assert rows[1].collapsed == "start a b end"
    assert rows[2].runs == rows[3].runs == rows[5].runs == [] and rows[2].collapsed == ""
    assert rows[6].runs == [(0, 6, 1)] and rows[6].collapsed == "é x"
    best = {r.doc_id: r for r in summarise_runs(spark, documents).collect()}
    assert best[1][1:6] == (1, 1, 11, 2, 5500)
    assert best[1].runs_sha256 == hashlib.sha256(b"1,11,2\n").hexdigest()
    assert best[2][1:6] == (0, None, None, None, None)
    assert best[2].runs_sha256 == best[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert summarise_runs(spark, documents.limit(0)).count() == 0
