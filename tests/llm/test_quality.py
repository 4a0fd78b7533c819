"""Counts against plain definitions, line decoding against all label sequences, and held-out verdicts."""

import itertools
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from runlens.llm.quality import LineField, drop_low_quality, judge_quality, line_features, train_line_field

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts(spark):
    texts = [None, "", " \n\t", "a b c a b c", "a b \x1c c\x85\n\na b \x1c c\x85\n", "x x x x", "#*$ %&|<>\n" * 60,
             "\U0001f600 é " * 30, " ".join(map(str, range(50))), " ".join(map(str, range(49))), "word " * 200000]
    docs = spark.createDataFrame([(i, t, "y") for i, t in enumerate(texts)] + [(None, "a b", None)],
                                 "doc_id long, text string, n_words string")
    for row in judge_quality(docs, None).collect():
        v = row.quality_verdict
        counts = expected_counts(row.text)
        assert (v.n_words, v.word_chars, v.n_symbols, v.n_dup_lines, v.n_repeat_words) == counts
        assert v.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert v.kept == (not v.base_failed)
    kept = drop_low_quality(docs, None)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [8]
    assert drop_low_quality(docs.limit(0), None).collect() == []


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(4)
    for _ in range(50):
        field = LineField(rng.normal(size=9), rng.normal(size=(2, 2)))
        features = rng.normal(size=(6, 9))
        scores = features @ field.emission

        def total(path):
            return sum(s for s, p in zip(scores, path) if p) + sum(field.transition[a, b] for a, b in zip(path, path[1:]))

        best = max(itertools.product((0, 1), repeat=6), key=total)
        assert field.content(features).tolist() == [bool(p) for p in best]


def test_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    field = train_line_field(spark, documents, labels.where(~held_out))
    rows = judge_quality(documents.join(labels, "doc_id").where(held_out), field).select(
        "quality", "quality_verdict.*").where("NOT base_failed").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.97
    assert not bad or sum(bad) / len(bad) < 0.2


def test_lines_of_one_page_are_told_apart(spark, sf001):
    """A made-up page: an article between a menu and a footer."""
    menu = ["Home | News | Sport", "Login | Register", "Follow us: # @ &"]
    article = ["The harvest was late this year, and the price of grain rose again in the markets of the north.",
               "Farmers said that rain in June had kept them from the fields for nearly three weeks.",
               "Most of them expect a better crop next year, if the weather holds until the end of May."]
    footer = ["(c) 2026 | Imprint | Privacy | Terms", ">> Top <<"]
    field = train_line_field(spark, spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet"))
    features = line_features("\n".join([*menu, *article, *footer]).encode())[0]
    assert field.content(features).tolist() == [False] * 3 + [True] * 3 + [False] * 2


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert train_line_field(spark, docs, labels) is None
