"""One typed schema for documents whose shape nobody declared.

Every node of every document is counted by where it stands and what kind of value it
is.  A place gets the kind that most of its nodes have; the others are misfits, and
what lies inside a misfit gives no field.  The counts are as many as the documents
have different places, so the schema is settled from them at once; the documents are
then converted where they are read.  A new field needs no change here.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions import json as J
from runlens.operators.document_nodes import json_integer
from runlens.session import ship_package

# Kinds of values; the first one wins a tie.
BOOL, NUMBER, STR, LIST, DICT = KINDS = ("bool", "number", "str", "list", "dict")

# Steps from the root to a node: a key with "." before it, or one element of an array.
ELEMENT = "[]"


def path_text(steps: Iterable[str]) -> str:
    """The key path of a node, as the structure reports write it."""
    return "".join(steps).removeprefix(".")


@dataclass(frozen=True)
class NodeCount:
    """Nodes at one place and of one kind; ``kind`` is None for nulls, ``whole`` tells 64-bit integers."""

    steps: tuple[str, ...]
    kind: str | None
    whole: bool
    nodes: int


def _kind(value: object) -> tuple[str | None, bool]:
    """A value's kind, and whether it is an integer that fits 64 bits."""
    if isinstance(value, bool):
        return BOOL, False
    if isinstance(value, int | float):
        return NUMBER, isinstance(value, int) and -2**63 <= value < 2**63
    return {str: STR, list: LIST, dict: DICT}.get(type(value)), False


class _Place:
    """The nodes at one place in the documents read so far, and the places below it."""

    __slots__ = ("counts", "below")

    def __init__(self):
        self.counts: Counter[tuple[str | None, bool]] = Counter()
        self.below: defaultdict[str, _Place] = defaultdict(_Place)

    def add(self, document: dict) -> None:
        """Count what lies inside a document, however deep."""
        todo = [(self, document)]
        while todo:
            place, value = todo.pop()
            entries = ((f".{key}", v) for key, v in value.items()) if isinstance(value, dict) else ((ELEMENT, v) for v in value)
            for step, inner in entries:
                at = place.below[step]
                at.counts[_kind(inner)] += 1
                if isinstance(inner, dict | list):
                    todo.append((at, inner))

    def rows(self) -> Iterator[dict]:
        todo: list[tuple[list[str], _Place]] = [([], self)]
        while todo:
            steps, place = todo.pop()
            yield from ({"steps": steps, "kind": kind, "whole": whole, "nodes": n} for (kind, whole), n in place.counts.items())
            todo += [([*steps, step.encode("utf-8", "replace").decode()], inner) for step, inner in place.below.items()]


def count_nodes(docs: DataFrame) -> list[NodeCount]:
    """The nodes of all documents, however deep they lie, counted by place and kind.

    Documents are read from their text in ``raw``; where there is none, ``doc`` is written
    as text, in which 110.0 looks like an integer.  Each task counts all its documents
    together, so that what it passes on, like the result, follows the number of different
    places, not of documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = _Place()
        for batch in batches:
            for text in batch.column(0):
                root.add(json.loads(text.as_py(), parse_int=json_integer))
        yield from pa.Table.from_pylist(list(root.rows()), _COUNTS).to_batches()

    ship_package(docs.sparkSession)
    text = F.col("raw") if "raw" in docs.columns else F.to_json("doc")
    counts = (docs.select(text.alias("text")).mapInArrow(count, "steps array<string>, kind string, whole boolean, nodes bigint")
              .groupBy("steps", "kind", "whole").agg(F.sum("nodes").alias("nodes")))
    return [NodeCount(tuple(r.steps), r.kind, r.whole, r.nodes) for r in counts.collect()]


_COUNTS = pa.schema({"steps": pa.list_(pa.string()), "kind": pa.string(), "whole": pa.bool_(), "nodes": pa.int64()})


class DocumentSchema:
    """The type of every key path, and how documents are converted to it."""

    def __init__(self, counts: list[NodeCount]):
        self.types: dict[str, str] = {}
        self.report: list[tuple[str, str, int, int, int]] = []
        self.misfits: list[NodeCount] = []
        self.children: dict[tuple[str, ...], set[str]] = defaultdict(set)
        by_path = defaultdict(list)
        for count in counts:
            by_path[path_text(count.steps)].append(count)
        # A node's ancestors have shorter paths, so their types are known before its own.
        for path in sorted(by_path, key=len):
            nodes = [count for count in by_path[path] if self._is_reached(count.steps)]
            if nodes:
                self._settle(path, nodes)

    def _is_reached(self, steps: tuple[str, ...]) -> bool:
        """Whether no ancestor is a misfit."""
        return all(self.types.get(path_text(steps[:depth])) == ("array" if steps[depth] == ELEMENT else "struct")
                   for depth in range(1, len(steps)))

    def _settle(self, path: str, nodes: list[NodeCount]) -> None:
        totals = {kind: sum(n.nodes for n in nodes if n.kind == kind) for kind in KINDS}
        kind = max(KINDS, key=totals.get) if any(totals.values()) else None  # max() keeps the first of equals
        whole = all(n.whole for n in nodes if n.kind == NUMBER)
        self.types[path] = {BOOL: "boolean", NUMBER: "bigint" if whole else "double", STR: "string", LIST: "array",
                            DICT: "struct", None: "string"}[kind]
        self.misfits += [n for n in nodes if n.kind not in (kind, None)]
        total = sum(n.nodes for n in nodes)
        nulls = sum(n.nodes for n in nodes if n.kind is None)
        self.report.append((path, self.types[path], total, nulls, total - nulls - totals.get(kind, 0)))
        for node in nodes:
            self.children[node.steps[:-1]].add(node.steps[-1])

    def _cast_type(self, steps: tuple[str, ...]) -> T.DataType | None:
        """The type to cast a value at ``steps`` to, or None where misfits or fields' names need care."""
        if steps in {m.steps for m in self.misfits}:
            return None
        kind = self.types[path_text(steps)] if steps else "struct"
        if kind not in ("array", "struct"):
            return {"boolean": T.BooleanType(), "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}[kind]
        names = [step[1:] for step in sorted(self.children[steps])]
        inner = [self._cast_type((*steps, step)) for step in sorted(self.children[steps])]
        if None in inner or kind == "struct" and len({name.lower() for name in names}) < len(names):
            return None
        if kind == "array":
            return T.ArrayType(inner[0] if inner else T.StringType())
        return T.StructType([*map(T.StructField, names, inner)] or [T.StructField("nothing", T.StringType())])

    def typed(self, value: Column, steps: tuple[str, ...] = ()) -> Column:
        """A JSON value at ``steps`` as its type, for the documents counted; misfits and nulls become NULL.

        What has no misfits in it is cast as a whole.  Spark takes fields that differ only
        in case for one, so the second gets a number.  A struct or array that is always
        empty has a field or elements that are always NULL.
        """
        whole = self._cast_type(steps)
        if whole is not None:
            return value.try_cast(whole)
        kind = self.types[path_text(steps)] if steps else "struct"
        if kind == "array":
            inner = (*steps, ELEMENT)
            return F.transform(J.as_array(value), lambda v: self.typed(v, inner) if self.children[steps]
                               else F.lit(None).cast("string"))
        if kind == "struct":
            def struct(entries: Column) -> Column:
                fields, taken = [], set()
                for step in sorted(self.children[steps]):
                    key = name = step[1:]
                    while name.lower() in taken:
                        name = f"{key}_{len(taken)}"
                    taken.add(name.lower())
                    fields.append(self.typed(F.try_element_at(entries, F.lit(key)), (*steps, step)).alias(name))
                return F.when(entries.isNotNull(), F.struct(*fields or [F.lit(None).cast("string").alias("nothing")]))

            # The entries are an element of an array here, so that they are not read again for each field.
            return F.get(F.transform(F.array(J.as_object(value)), struct), F.lit(0))
        numeric = {"bigint": "bigint", "double": "double"}
        if kind in numeric:
            return F.when(J.as_double(value).isNotNull(), F.try_variant_get(value, "$", numeric[kind]))
        return J.as_bool(value) if kind == "boolean" else J.as_string(value)


def _nodes_at(docs: DataFrame, places: set[tuple[str, ...]]) -> DataFrame:
    """``path``, ``steps``, ``value`` and ``kind`` of the nodes at some places; only what leads there is unfolded."""
    def children(node: Column) -> Column:
        elements = F.transform(J.as_array(node["value"]), lambda v: F.struct(
            F.concat(node["steps"], F.array(F.lit(ELEMENT))).alias("steps"), v.alias("value")))
        entries = F.transform(F.map_entries(J.as_object(node["value"])), lambda e: F.struct(
            F.concat(node["steps"], F.array(F.concat(F.lit("."), e["key"]))).alias("steps"), e["value"].alias("value")))
        return F.coalesce(elements, entries, F.filter(F.array(node), lambda _: F.lit(False)))

    def one_of(some: set[tuple[str, ...]], steps: Column) -> Column:
        return F.array_contains(F.array(*(F.array(*map(F.lit, place)) for place in sorted(some))), steps)

    root = F.struct(F.array().cast("array<string>").alias("steps"), F.col("doc").alias("value"))
    rows, depth = docs.select("path", F.array(root).alias("_0")), max(map(len, places))
    for level in range(1, depth + 1):
        leading = {place[:level] for place in places if len(place) >= level}
        below = F.filter(F.flatten(F.transform(f"_{level - 1}", children)), lambda n: one_of(leading, n["steps"]))
        rows = rows.withColumn(f"_{level}", below)
    nodes = (rows.select("path", F.inline(F.concat(*(f"_{level}" for level in range(1, depth + 1)))))
             .where(one_of(places, F.col("steps"))).withColumn("type", J.json_type("value")))
    return nodes.withColumn("kind", F.when(F.col("type").isin(*J.NUMERIC_TYPES), NUMBER)
                            .when(F.col("type") != J.TYPE_NONE, F.col("type")))


def misfit_values(docs: DataFrame, schema: DocumentSchema) -> DataFrame:
    """``path``, ``key_path`` and ``value`` (as JSON) of each value that isn't of its key path's type."""
    misfits = {(m.steps, m.kind) for m in schema.misfits}
    if not misfits:
        return docs.select("path", F.lit("").alias("key_path"), F.to_json("doc").alias("value")).where("false")
    places = docs.sparkSession.createDataFrame(
        [(list(steps), kind, path_text(steps)) for steps, kind in misfits], "steps array<string>, kind string, key_path string")
    return _nodes_at(docs, {steps for steps, _ in misfits}).join(places, ["steps", "kind"]).select(
        "path", "key_path", F.to_json("value").alias("value"))
