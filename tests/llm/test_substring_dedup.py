"""Repeated windows of words against a count of all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from runlens.llm import substring_dedup
from runlens.llm.fm_index import FmIndex
from runlens.llm.substring_dedup import find_repeated_passages


def expected(texts, window):
    """Number of words, repeated stretches and the words left, from a count of all windows."""
    words = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    rows = []
    for w in words:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if counts[tuple(w[i:i + window])] > 1:
                gone[i:i + window] = [True] * window
        edges = [i for i in range(len(w) + 1) if (i < len(w) and gone[i]) != (i > 0 and gone[i - 1])]
        spans = [(s, e - s) for s, e in zip(edges[::2], edges[1::2])]
        rows.append((len(w), spans, b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    return rows


def test_matching_statistics():
    rng = random.Random(3)
    for _ in range(100):
        sequences = [np.array([rng.randrange(3) for _ in range(rng.randrange(12))], np.uint64) for _ in range(rng.randrange(1, 7))]
        plain = [s.tolist() for s in sequences]
        counts = Counter(tuple(s[i:j]) for s in plain for i in range(len(s)) for j in range(i + 1, len(s) + 1))
        lengths = [max([0, *(j - i for j in range(i + 1, len(s) + 1) if counts[tuple(s[i:j])] > 1)])
                   for s in plain for i in range(len(s))]
        assert FmIndex(sequences).repeated_lengths().tolist() == lengths


@pytest.mark.parametrize("most", [20_000, 2])
def test_repeated_windows(spark, monkeypatch, most):
    monkeypatch.setattr(substring_dedup, "MOST_PASSAGES", most)
    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", 50)
    rng = random.Random(8)

    def words(n):
        return " ".join(rng.choice(["the", "ähre", "of", "tion", "x"]) + rng.choice("abcdefgh") for _ in range(n))

    common = words(60)  # a passage in many documents, each time between other words
    copied = [words(rng.randrange(36, 90)) for _ in range(4)]
    texts = [None, "", "short", "so " * 100, words(35), *copied, copied[0],
             *(words(rng.randrange(20)) + " " + common[rng.randrange(30):] + "\n" + words(rng.randrange(20)) for _ in range(40)),
             *(" ".join(rng.choice([copied[1], copied[2][:120], words(12)]) for _ in range(3)) for _ in range(20))]
    # Ids repeat, and some columns have names that the operator uses itself.
    documents = spark.createDataFrame([(n, n // 2, t, "kept", n) for n, t in enumerate(texts)],
                                      "n int, doc_id int, text string, kept string, phrase int")
    rows = sorted(find_repeated_passages(spark, documents).collect(), key=lambda r: r.n)
    assert [(r.n_words, [tuple(s) for s in r.repeated], r.kept) for r in rows] == expected(texts, 35)
    assert [r.phrase for r in rows] == [r.n for r in rows]


def test_no_documents(spark):
    assert find_repeated_passages(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
