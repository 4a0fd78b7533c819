"""Differences between two builds, against counting rows in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from runlens.operators.difference import (count_differences, count_missing_groups, differing_groups, grouped_rows,
                                          row_differences)
from runlens.plans.model_difference import KEYS, model_difference
from runlens.plans.model_refresh import model_table, refresh_model

SCHEMA = "id long, copies string, list array<string>, at timestamp, part int"


def _plain_counts(before: Counter, after: Counter, part, key) -> dict:
    """(added, removed, changed) of each part, from rows with their numbers of copies."""
    more, fewer = defaultdict(int), defaultdict(int)
    for row in before.keys() | after.keys():
        change = after[row] - before[row]
        (more if change > 0 else fewer)[part(row), key(row)] += abs(change)
    totals = defaultdict(lambda: [0, 0, 0])
    for place in more.keys() | fewer.keys():
        changed = min(more[place], fewer[place])
        for i, n in enumerate((more[place] - changed, fewer[place] - changed, changed)):
            totals[place[0]][i] += n
    return {p: tuple(t) for p, t in totals.items() if any(t)}


def test_odd_rows(spark):
    from datetime import datetime
    noon = datetime(2026, 1, 1, 12)
    same = [(i, "x", ["a"], noon, i % 3) for i in range(200)]
    before = same + [(1000, "a", None, noon, 0), (1000, "a", None, noon, 0), (None, None, ["a", None], noon, 1), (7000, "b", [], None, 2)]
    after = same[1:] + [(1000, "a", None, noon, 0), (None, None, [None, "a"], noon, 1), (7000, "b", [], noon.replace(microsecond=1), 2),
                        (7001, None, None, None, 2), (7001, None, None, None, 2)]
    sides = [spark.createDataFrame(rows, SCHEMA) for rows in (before, after)]
    counts = [Counter((r[0], r[1], None if r[2] is None else tuple(r[2]), *r[3:]) for r in rows) for rows in (before, after)]
    for groups in (1, 50, None):
        found = row_differences(*(grouped_rows(s, F.col("part"), ("id",), groups) for s in sides))
        got = {r[0]: tuple(r)[1:] for r in count_differences(found).collect()}
        assert got == _plain_counts(*counts, lambda r: r[4], lambda r: r[0]) == {0: (0, 2, 0), 1: (0, 0, 1), 2: (2, 0, 1)}
    empty = grouped_rows(sides[0].limit(0), F.col("part"), ("id",))
    assert row_differences(empty, empty).collect() == []


def test_only_files_that_changed_are_compared(spark):
    schema = "path string, n int, old string, new string"
    before = [(f"file {i}", n, "a", None) for i in range(600) for n in range(3)]
    moved = ("file 5", 1, None, "a")
    after = [moved if row[:2] == moved[:2] else row for row in before if row[0] != "file 7"] + [("file 600", 0, "a", None)]
    sides = [grouped_rows(spark.createDataFrame(rows, schema), F.lit(0), ("path", "n")) for rows in (before, after)]
    groups = differing_groups(*sides)
    assert sorted((r.rows_before or 0, r.rows_after or 0) for r in groups.collect()) == [(0, 1), (3, 0), (3, 3)]
    assert [tuple(r) for r in count_missing_groups(groups).collect()] == [(0, 1, 3, 0)]
    shared = groups.where("rows_before IS NOT NULL AND rows_after IS NOT NULL")
    assert [tuple(r) for r in count_differences(row_differences(*sides, shared)).collect()] == [(0, 0, 0, 1)]


def test_versions_of_the_model(spark, sf0001, tmp_path):
    files = spark.read.parquet(f"{sf0001}/run_files.parquet")
    lost = F.replace(F.col("content").cast("string"), F.lit('"win":'), F.lit('"won":')).cast("binary")
    later = files.where(F.crc32("path") % 9 != 1).withColumn("content", F.when(F.crc32("path") % 7 == 0, lost).otherwise(F.col("content")))
    root = str(tmp_path / "model")
    states = []
    for state in (files.where(F.crc32("path") % 9 != 0), later):
        refresh_model(spark, state, root)
        states.append({name: Counter(model_table(spark, root, name).toPandas().astype(str).itertuples(index=False, name=None)) for name in KEYS})
    columns = {name: model_table(spark, root, name).columns for name in KEYS}
    got = defaultdict(lambda: [0, 0, 0])
    for row in model_difference(spark, (root, 0), (root, None)).collect():
        got[row.table_name] = [a + b for a, b in zip(got[row.table_name], row[2:])]
    for name, key in KEYS.items():
        places = [columns[name].index(c) for c in key]
        expected = _plain_counts(states[0][name], states[1][name], lambda r: 0, lambda r: tuple(r[i] for i in places))
        assert tuple(got[name]) == expected.get(0, (0, 0, 0)), name
    assert got["runs"][2] and model_difference(spark, (root, 1), (root, None)).count() == 0
    refresh_model(spark, later, str(tmp_path / "fresh"))
    assert model_difference(spark, (root, None), (str(tmp_path / "fresh"), None)).count() == 0
