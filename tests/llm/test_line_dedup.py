"""Deleted lines against a comparison of every run of lines."""

import random

from runlens.llm.line_dedup import drop_repeated_lines


def is_full(line):
    return sum(any(c.isalnum() for c in word) for word in line.split()) >= 3


def expected(docs, window):
    """Texts by id, without the lines of runs that occur earlier."""
    seen, result = set(), {}
    for doc_id in sorted(docs):
        lines = docs[doc_id].split("\n")
        full = [(i, line.strip()) for i, line in enumerate(lines) if line.strip()]
        gone = set()
        runs = [full[s:s + window] for s in range(len(full) - window + 1)]
        runs += [[x] for x in full if is_full(x[1])]
        for run in runs:
            name = tuple(line for _, line in run)
            if name in seen:
                gone.update(i for i, _ in run)
            seen.add(name)
        result[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return result


def test_runs(spark):
    rng = random.Random(12)
    lines = [f"line {i}" for i in range(25)] + ["", "  ", " line 3\t", "long " * 50, "lóng " * 49,
                                                "a b c", "a full line", "- a b -"]
    docs = {i: "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 14))) for i in range(150)}
    docs[150] = docs[3]
    docs[151] = "\n".join(["same", "same"] * 3000)
    docs[152] = ""
    rows = [(i, t, "r") for i, t in docs.items()] + [(4, docs[4], "r"), (None, docs[3], None), (200, None, "r")]
    table = spark.createDataFrame(rows, "doc_id long, text string, repeated string")
    for window in (2, 3):
        want = expected(docs, window)
        result = drop_repeated_lines(table, window=window)
        got = result.collect()
        assert result.columns == table.columns and len(got) == len(rows)
        for row in got:
            assert row.text == (docs[3] if row.doc_id is None else want.get(row.doc_id))
    assert drop_repeated_lines(table.limit(0)).collect() == []


def test_single_line_between_unlike_lines(spark):
    notice, link, han = "All rights reserved.", "https://example.org/terms-of-use", "版权所有，请勿转载本文"
    docs = [(i, f"Text {i}\n{notice}\nMore {i}\n{link}\nGo {i}\nHead\nPart {i}\n}} else {{\nEnd {i}\n{han}")
            for i in range(3)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[0] == docs[0][1]
    assert [got[i] for i in (1, 2)] == [f"Text {i}\nMore {i}\nGo {i}\nHead\nPart {i}\n}} else {{\nEnd {i}" for i in (1, 2)]
