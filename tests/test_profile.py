"""Key profiles and the nested path walk against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from runlens.operators import profile as P
from runlens.plans import profile as plans
from runlens.sources import run_files as rf

SCHEMA = ("path string, account_id bigint, profile string, file string, size bigint, "
          "modified_at timestamp, content binary")


def _files(spark, docs: dict[str, str]):
    rows = [{"path": f"saves/1/profile1/history/{name}", "account_id": 1, "profile": "profile1",
             "file": name, "size": len(text), "modified_at": dt.datetime(2026, 1, 1),
             "content": text.encode("utf-8")} for name, text in docs.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_key_profile_example(spark):
    files = _files(spark, {"1.run": '{"a":[9,10,9],"b":null,"e":[]}', "2.run": '{"a":"9","b":true}',
                           "3.run": '{"a":[]}'})
    entries = P.top_level_entries(rf.profiled_documents(files))
    counts = P.key_counts_per_file(entries)
    distinct = P.key_distinct_values(P.key_value_texts(entries))
    got = {r["key"]: (r["values"], r["counts_per_run"]) for r in P.key_value_counts(counts, distinct).collect()}
    assert got == {"a": ("10; 9", "3, 1, 0"), "b": ("None; True", "1, 1"), "e": ("", "0")}
    avg = {r["key"]: r["avg_count_per_run"] for r in P.key_value_averages(counts, distinct).collect()}
    assert avg == {"a": 1.33, "b": 1.0, "e": 0.0}


def test_value_texts_have_sorted_keys(spark):
    """Objects that differ in key order alone are one value; numbers and strings stay as written."""
    files = _files(spark, {
        "1.run": r'{"k":{"b":1,"a":{"z":110.0,"c":"é \" 1.50, x"}}, "l":[[{"y":1,"x":2}]]}',
        "2.run": r'{"k":{"a":{"c":"é \" 1.50, x","z":110.0},"b":1}, "l":[[{"x":2,"y":1}],[-0.5,12345678901234567890]]}'})
    texts = P.key_value_texts(P.top_level_entries(rf.profiled_documents(files)))
    assert {tuple(r) for r in P.key_distinct_values(texts).collect()} == {
        ("k", r'{"a":{"c":"é \" 1.50, x","z":110.0},"b":1}', 2),
        ("l", '[{"x":2,"y":1}]', 2), ("l", "[-0.5,12345678901234567890]", 1)}


def test_average_rounds_exact_ties_to_even(spark):
    docs = {f"{i}.run": json.dumps({"k": [0] * (3 if i < 27 else 2)}) for i in range(40)}
    files = _files(spark, docs)
    entries = P.top_level_entries(rf.profiled_documents(files))
    avg = P.key_value_averages(P.key_counts_per_file(entries),
                               P.key_distinct_values(P.key_value_texts(entries))).first()
    assert avg["avg_count_per_run"] == 2.68


WALK_CASES = [
    ('{"a":[{"x":1},{"y":1.0}]}', "first", [("a", "list", 1), ("a[]", "dict", 2), ("a[].x", "int", 3)]),
    ('{"a":[{"x":1},{"y":1.0}]}', "all",
     [("a", "list", 1), ("a[]", "dict", 2), ("a[].x", "int", 3), ("a[].y", "float", 3)]),
    ('{"a.b":1,"a":{"b":2}}', "all", [("a", "dict", 1), ("a.b", "int", 1), ("a.b", "int", 2)]),
    ('{"n":null,"s":"x","t":true,"f":1e7,"e":{},"l":[]}', "all",
     [("e", "dict", 1), ("f", "float", 1), ("l", "list", 1), ("n", "NoneType", 1), ("s", "str", 1),
      ("t", "bool", 1)]),
    ("{}", "all", []),
]


@pytest.mark.parametrize("text,arrays,expected", WALK_CASES)
def test_walk_cases(spark, text, arrays, expected):
    files = _files(spark, {"1.run": text})
    got = [tuple(r) for r in P.structure(P.walk(rf.profiled_documents(files), 10, arrays=arrays)).collect()]
    assert got == sorted(expected)


def test_depth_limit_is_inclusive(spark):
    deep = "1"
    for i in range(11):
        deep = '{"k%d":%s}' % (i, deep)
    files = _files(spark, {"1.run": deep})
    docs = rf.profiled_documents(files)
    assert sorted(r["level"] for r in P.walk(docs, 10).collect()) == list(range(1, 11))
    assert sorted(r["level"] for r in P.walk(docs, 3).collect()) == [1, 2, 3]


def test_examples_and_float_texts(spark):
    files = _files(spark, {"1.run": '{"g":110.0,"h":1e7,"l":[1],"o":{"a":1},"z":null,"b":false}'})
    rows = {r["key_path"]: r["example_value"] for r in P.structure_examples(P.walk(rf.profiled_documents(files))).collect()}
    assert rows == {"g": "110.0", "h": "1.0E7", "l": "[1 items]", "l[]": "1", "o": "{...}", "o.a": "1",
                    "z": "None", "b": "False"}


def test_deeper_walk_filtered_equals_shallow(spark, sf001):
    deep = {tuple(r) for r in plans.structure_deep(spark, sf001).collect() if r["level"] <= 3}
    assert deep == {tuple(r) for r in plans.structure_shallow(spark, sf001).collect()}


def test_first_paths_are_a_subset_of_all_paths(spark, sf001):
    docs = plans.profiled(spark, sf001)
    first = {r["key_path"] for r in P.walk(docs, 10, arrays="first").select("key_path").distinct().collect()}
    every = {r["key_path"] for r in P.walk(docs, 10).select("key_path").distinct().collect()}
    assert first <= every


def test_documents_are_counted_without_grouping_by_path(spark, sf0001):
    for report in (plans.path_node_counts, plans.path_type_conflicts, plans.path_coverage,
                   plans.schema_drift_by_version):
        plan = report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" in plan
        assert not re.search(r"hashpartitioning\([^)]*\bpath#", plan)


def test_walk_repartitioned_is_unchanged(spark, sf001):
    docs = plans.profiled(spark, sf001)
    a = sorted(tuple(r) for r in P.path_node_counts(P.node_signatures(docs)).collect())
    b = sorted(tuple(r) for r in P.path_node_counts(P.node_signatures(docs.repartition(3))).collect())
    assert a == b
