"""Typed documents against a walk over the same documents in plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from runlens.operators import typed

KINDS = ["bool", "number", "str", "list", "dict"]


def kind_of(value):
    if isinstance(value, bool):
        return "bool"
    return {int: "number", float: "number", str: "str", list: "list", dict: "dict"}.get(type(value))


def entries(path, value):
    if isinstance(value, dict):
        return [(f"{path}.{key}" if path is not None else key, v) for key, v in value.items()]
    return [(f"{path}[]", v) for v in value] if isinstance(value, list) else []


def expected_fields(docs):
    """Types level by level; right where key paths that read alike lie on one level."""
    nodes, fields, misfits = [e for _, doc in docs for e in entries(None, doc)], {}, Counter()
    while nodes:
        by_path = defaultdict(list)
        for path, value in nodes:
            by_path[path].append(value)
        nodes = []
        for path, values in by_path.items():
            counts = Counter(filter(None, map(kind_of, values)))
            kind = max(KINDS, key=lambda k: (counts[k], -KINDS.index(k))) if counts else None
            whole = all(type(v) is int and abs(v) < 2**63 for v in values if kind_of(v) == "number")
            name = {"bool": "boolean", "number": "bigint" if whole else "double", "str": "string", None: "string",
                    "list": "array", "dict": "struct"}[kind]
            fields[path] = (name, len(values), sum(v is None for v in values), counts.total() - counts[kind])
            nodes += [e for v in values if kind_of(v) == kind for e in entries(path, v)]
    return fields


def test_values_and_misfits(spark):
    """Made-up documents: types in conflict, keys that differ in case, deep nesting, nothing in containers."""
    deep = 1
    for _ in range(12):
        deep = {"d": deep}
    texts = ['{"a": 1, "A": "x", "b": [1, "2", null], "c": {"k": true}, "e": {}, "f": [], "n": null}',
             '{"a": 2.5, "b": [3], "c": {"k": 1}, "a.b": 7}', '{"a": "no", "c": [{"k": 5}], "big": 99999999999999999999}',
             json.dumps({"deep": deep}), "{}"]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, text string").select(
        "path", F.parse_json("text").alias("doc"))
    schema = typed.DocumentSchema(typed.count_nodes(docs))
    types = {path: kind for path, kind, *_ in schema.report}
    assert (types["a"], types["A"], types["b[]"], types["c.k"], types["big"], types["n"]) == (
        "double", "string", "bigint", "boolean", "double", "string")
    assert types["deep" + ".d" * 12] == "bigint"
    rows = {r.path: r.t for r in docs.select("path", schema.typed(docs["doc"]).alias("t")).collect()}
    names = rows["0"].__fields__
    assert rows["0"][names.index("A")] == "x" and sorted(n.lower() for n in names if n.lower().startswith("a")) == ["a", "a.b", "a_1"]
    assert rows["0"].b == [1, None, None] and rows["0"].c.k is True and rows["1"].c.k is None and rows["2"].c is None
    found = {(r.path, r.key_path, r.value) for r in typed.misfit_values(docs, schema).collect()}
    assert found == {("0", "b[]", '"2"'), ("1", "c.k", "1"), ("2", "a", '"no"'), ("2", "c", '[{"k":5}]')}


def test_documents_without_misfits_are_cast_as_a_whole(spark):
    # Made-up texts; 2.0 is a double although it has no fraction.
    texts = ['{"a": 1, "b": [{"c": 2.0}, {"c": 3}], "e": {}}', '{"a": null, "b": []}']
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, raw string").withColumn(
        "doc", F.parse_json("raw"))
    schema = typed.DocumentSchema(typed.count_nodes(docs))
    table = docs.select("path", schema.typed(docs["doc"]).alias("t"))
    assert "lambdafunction" not in table._jdf.queryExecution().executedPlan().toString()
    assert table.schema["t"].dataType.simpleString() == "struct<a:bigint,b:array<struct<c:double>>,e:struct<nothing:string>>"
    rows = {r.path: r.t.asDict(recursive=True) for r in table.collect()}
    assert rows == {"0": {"a": 1, "b": [{"c": 2.0}, {"c": 3.0}], "e": {"nothing": None}}, "1": {"a": None, "b": [], "e": None}}
