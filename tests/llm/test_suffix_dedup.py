"""Removed bytes against a set of all 100-byte strings."""

import hashlib
import random

import pytest

from runlens.llm import suffix_dedup
from runlens.llm.suffix_dedup import remove_repeated_passages


def expected(docs):
    """Result rows by id, from every 100-byte string in order."""
    seen, result = set(), {}
    for doc_id in sorted(docs):
        data = (docs[doc_id] or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - 99):
            string = data[start:start + 100]
            if string in seen:
                removed[start:start + 100] = [True] * 100
            seen.add(string)
        left = bytes(b for b, gone in zip(data, removed) if not gone)
        spans = sum(gone and (i == 0 or not removed[i - 1]) for i, gone in enumerate(removed))
        result[doc_id] = (len(data), sum(removed), spans, hashlib.sha256(left).hexdigest())
    return result


@pytest.mark.parametrize("crowded", [5000, 3])
def test_removed_bytes(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    monkeypatch.setattr(suffix_dedup, "BUCKET_ROWS", 200)
    rng = random.Random(11)

    def words(n):
        return " ".join(rng.choice(["the", "ähre", "of", "tion", "ndr", "x"]) + rng.choice("abcdefgh") for _ in range(n))

    passages = [words(rng.randrange(15, 80)) for _ in range(6)]
    docs = {i * 7: " ".join(rng.choice(passages) if rng.random() < 0.4 else words(rng.randrange(30)) for _ in range(5))
            for i in range(60)}
    docs |= {3: None, 4: "", 5: "x" * 99, 6: "x" * 100, 8: "x" * 5000, 9: "ab" * 300, 10: docs[7] + docs[7], 11: docs[7],
             12: docs[14][:100], 13: docs[14][1:99]}
    rows = [(i, t, "b") for i, t in docs.items()] + [(7, docs[7], "b")]
    table = spark.createDataFrame(rows + [(None, docs[7], None)], "doc_id long, text string, buckets string")
    want = expected(docs)
    got = remove_repeated_passages(spark, table).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        if row.doc_id is None:
            assert row.n_removed == 0
        else:
            assert tuple(row)[1:] == want[row.doc_id], row.doc_id


def test_empty_table(spark):
    assert remove_repeated_passages(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_texts_are_sampled_in_pieces(monkeypatch):
    rng = random.Random(1)
    data = bytes(rng.randrange(97, 103) for _ in range(5000)) + b"ab" * 500
    whole = suffix_dedup.sample_text(data)
    covered = {s: (b, a) for b, a, f, l in zip(*(x.tolist() for x in whole)) for s in range(f, l + 1)}
    monkeypatch.setattr(suffix_dedup, "PIECE", 700)
    pieces = suffix_dedup.sample_text(data)
    assert covered == {s: (b, a) for b, a, f, l in zip(*(x.tolist() for x in pieces)) for s in range(f, l + 1)}
    assert sorted(covered) == list(range(len(data) - 99))


def test_texts_that_share_an_id(spark):
    """Made-up rows: two texts with one id, each with a copy, and a later document that quotes both."""
    rng = random.Random(4)
    first, second = ("".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(2))
    rows = [(1, first), (1, second), (1, first), (2, first + second), (3, second[:150] + first[150:])]
    found = sorted(tuple(r)[:3] for r in remove_repeated_passages(
        spark, spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(1, 300, 0), (1, 300, 0), (1, 300, 0), (2, 600, 600), (3, 300, 300)]
