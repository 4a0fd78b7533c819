"""Ranked search against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from runlens.llm import ranked_search
from runlens.llm.ranked_search import index_documents, pack, search, unpack

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(documents, items, size):
    """All scores by the formula, in whole numbers."""
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    total = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * n + 1))) for t, n in held.items()}
    rows = []
    for item, text in items.items():
        scores = []
        for doc_id, c in counts:
            damp = 10 + 90 * sum(c.values()) * len(counts) // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * damp)) for t in set(terms_of(text)) if t in c)
            scores += [(-score, doc_id is None, doc_id or 0)] if score else []
        rows += [(item, rank, None if missing else doc_id, -score)
                 for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:size], 1)]
    return rows


def test_packed_numbers():
    values = np.array([0, 1, 127, 128, 300, 2**14, 2**21 - 1, 2**28 + 5, 2**31], np.int64)
    assert unpack(pack(values)[0]).tolist() == values.tolist()


@pytest.mark.parametrize(("block", "shard_terms", "item_block"), [(128, 5_000_000, 1000), (4, 3000, 5)])
def test_best_documents(spark, monkeypatch, block, shard_terms, item_block):
    for name, value in (("BLOCK", block), ("SHARD_TERMS", shard_terms), ("ITEM_BLOCK", item_block)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(2)
    vocabulary = [rng.choice(["Éa", "b9", "C", "語", "x_y"]) + str(n) for n in range(300)]

    def text(n):
        return rng.choice([" ", ", "]).join(vocabulary[int(300 * rng.random() ** 3)] for _ in range(n))

    documents = [(n % 590, text(rng.choice([0, 3, 20, 90]))) for n in range(600)]
    documents += [(None, documents[5][1]), (700, None), (701, "?!"), *((n, documents[9][1]) for n in range(800, 815))]
    items = {n: text(rng.randrange(1, 25)) for n in range(20)} | {20: None, 21: "", 22: "unseen", 23: documents[9][1]}
    index = index_documents(spark, spark.createDataFrame(documents, "doc_id long, text string").repartition(3)).cache()
    found = search(spark, index, spark.createDataFrame([*items.items()], "item_id long, text string"))
    rows = sorted(tuple(r) for r in found.collect())
    assert rows == expected(documents, items, 10)


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(spark, index_documents(spark, nothing), item).count() == 0
    assert search(spark, index_documents(spark, spark.createDataFrame([(1, "a")], "doc_id long, text string")),
                  item.limit(0)).count() == 0
