"""Benchmark passages in texts against a full edit-distance search."""

import random

from runlens.llm.decontamination import BenchmarkIndex, QuotationIndex, drop_contaminated, find_leaks, normalise


def fewest_edits(item, text):
    """Fewest edits between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (letter != other))
    return row[-1] if not text else min(row)


def edited(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        place = rng.randrange(len(letters))
        letters[place:place + 1] = rng.choice([[], ["x"], [letters[place], "é"]])
    return "".join(letters)


def make(rng, length):
    return " ".join("".join(rng.choice("aeionrst") for _ in range(rng.randrange(2, 8))) for _ in range(length))


def test_search_agrees_with_edit_distance():
    rng = random.Random(3)
    items = [make(rng, rng.randrange(4, 30)) for _ in range(6)]
    index = BenchmarkIndex(items)
    hits = 0
    for _ in range(25):
        number = rng.randrange(len(items))
        passage = edited(rng, items[number], rng.randrange(0, int(index.edits[number]) + 4))
        text = normalise(make(rng, rng.randrange(30)) + " " + passage + " " + make(rng, rng.randrange(30)))
        found = {leak[0]: leak[1] for leak in index.search(text)}
        for i, item in enumerate(items):
            edits = fewest_edits(normalise(item), text)
            assert found.get(i) == (edits if edits <= index.edits[i] else None)
        hits += len(found)
    assert hits > 8


def test_documents_with_odd_rows(spark):
    rng = random.Random(8)
    items = [(1, make(rng, 30)), (2, make(rng, 30)), (3, None), (4, ""), (5, "short")]
    clean = make(rng, 200)
    docs = [(1, clean, 0), (2, f"{clean}\n{items[0][1].upper()}", 0), (3, None, None), (4, "", 1),
            (None, items[1][1], 1), (2, f"{clean}\n{items[0][1].upper()}", 0),
            (6, f"{make(rng, 30000)} {items[1][1]} {clean} {items[1][1]}", 0), (7, "short", 1)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id or 0, r.item_id, r.edits) for r in find_leaks(spark, documents, benchmark).collect())
    assert got == [(0, 2, 0), (2, 1, 0), (2, 1, 0), (6, 2, 0), (6, 2, 0)]
    kept = drop_contaminated(spark, documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 7]
    assert drop_contaminated(spark, documents, benchmark.limit(0)).count() == len(docs)
    assert find_leaks(spark, documents.limit(0), benchmark).collect() == []


def test_quoted_parts():
    rng = random.Random(5)
    items = [make(rng, count) for count in (14, 40, 400)]
    index = QuotationIndex(items)
    before, after = make(rng, 40), make(rng, 40)
    for number, item in enumerate(items):
        size = min(len(item) * 9 // 10 + 1, 120)
        for start in range(0, len(item) - size + 1, 7):
            text = f"{before}{item[start:start + size]}{after}"
            assert [leak[0] for leak in index.search(text)] == [number]
        assert [leak[:2] for leak in index.search(f"{before} {item} {after}")] == [(number, 0)]
    assert index.search(before + after) == []
