"""Kinds of nodes in documents that are made up for the test."""

import pytest
from pyspark.sql import functions as F

from runlens.operators.document_nodes import document_nodes, document_shapes, node_kinds
from runlens.plans import profile


def test_smallest_example_of_each_kind():
    text = '{"b": [3, 10, {"c": null}, "x"], "a": 1.5, "t": true, "big": ' + "9" * 39 + "}"
    assert node_kinds(text, 2) == {
        ("b", "list", 1, None): "[4 items]", ("b[]", "int", 2, None): "10", ("b[]", "dict", 2, None): "{...}",
        ("b[]", "str", 2, None): "x", ("a", "float", 1, 1.5): None, ("t", "bool", 1, None): "True",
        ("big", "float", 1, 1e39): None}
    assert node_kinds(text, 2, arrays="first").keys() == node_kinds(text, 2).keys() - {
        ("b[]", "dict", 2, None), ("b[]", "str", 2, None)}


def test_documents_in_one_batch(spark):
    texts = ['{"f": [110.0, 1e7], "s": "\\ud800"}', "{}", '{"s": "", "f": [2.5]}']
    docs = spark.createDataFrame(list(enumerate(texts)), "path long, raw string").coalesce(1)
    found = document_nodes(docs, 10, keep=("path",))
    assert {tuple(r) for r in found.collect()} == {
        (0, "f", "list", 1, "[2 items]"), (0, "f[]", "float", 2, "110.0"), (0, "f[]", "float", 2, "1.0E7"),
        (0, "s", "str", 1, "?"), (2, "f", "list", 1, "[1 items]"), (2, "f[]", "float", 2, "2.5"), (2, "s", "str", 1, "")}
    shapes = {r.path: r.shape for r in document_shapes(docs.withColumn("path", F.col("path").cast("string")), 10).collect()}
    assert shapes["0"] == shapes["2"] and shapes["1"] is None


@pytest.mark.parametrize("report", [profile.document_shapes, profile.structure_examples])
def test_nodes_are_not_unfolded_by_expressions(spark, sf0001, report):
    # Such expressions are interpreted for every node, and repeated by each filter pushed below them.
    plan = report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "lambdafunction" not in plan
