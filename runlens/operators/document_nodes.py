"""What kinds of nodes each JSON document has, worked out where the document is read.

A document has far more nodes than kinds of them.  Its text is walked once and gives one
row per kind, so that only those are grouped across documents.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions import json as J
from runlens.session import ship_package

_TYPES = {str: J.TYPE_STR, int: J.TYPE_INT, float: J.TYPE_FLOAT, bool: J.TYPE_BOOL, list: J.TYPE_LIST,
          dict: J.TYPE_DICT, type(None): J.TYPE_NONE}


def json_integer(digits: str) -> int | float:
    """Integers of over 38 digits are read as floats, as Spark's VARIANT does."""
    return int(digits) if len(digits.lstrip("-")) <= 38 else float(digits)


def node_kinds(text: str, max_level: int, arrays: str = "all") -> dict[tuple[str, str, int, float | None], str | None]:
    """The smallest example of each key path, type and level in an object's text.

    Floats have one entry for each value and no example: Spark writes their texts.
    """
    found: dict[tuple[str, str, int, float | None], str | None] = {}

    def visit(path: str, value: object, level: int) -> None:
        kind, number = type(value), None
        if kind is dict:
            example = "{...}"
        elif kind is list:
            example = f"[{len(value)} items]"
        elif kind is float:
            example, number = None, value + 0.0
        else:
            example = value if kind is str else str(value)
        key = (path, _TYPES[kind], level, number)
        known = found.setdefault(key, example)
        if example is not None and example < known:
            found[key] = example
        if level < max_level:
            if kind is dict:
                for name, inner in value.items():
                    visit(f"{path}.{name}", inner, level + 1)
            elif kind is list:
                path += "[]"
                for inner in value[:1] if arrays == "first" else value:
                    visit(path, inner, level + 1)

    for name, value in json.loads(text, parse_int=json_integer).items():
        visit(name, value, 1)
    return found


def _utf8(texts: Iterable[str | None]) -> pa.Array:
    """Texts for Arrow; half of a surrogate pair, which JSON can escape, becomes a question mark."""
    return pa.array([None if t is None else t.encode("utf-8", "replace") for t in texts], pa.binary()).cast(pa.string())


def document_nodes(docs: DataFrame, max_level: int, keep: Iterable[str] = (), arrays: str = "all") -> DataFrame:
    """``keep``, key_path, type, level and example for the kinds of nodes in each document's ``raw`` text.

    A float's kind has a row for each of its values in the document.
    """
    if arrays not in ("all", "first"):
        raise ValueError("arrays must be 'all' or 'first'")
    keep = list(keep)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                kinds = [node_kinds(text, max_level, arrays) for text in part.column("raw").to_pylist()]
                sources = pa.array([i for i, found in enumerate(kinds) for _ in found], pa.int32())
                paths, types, levels, numbers = zip(*(key for found in kinds for key in found)) if len(sources) else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name).take(sources) for name in keep), _utf8(paths), pa.array(types, pa.string()),
                     pa.array(levels, pa.int32()), _utf8(example for found in kinds for example in found.values()),
                     pa.array(numbers, pa.float64())],
                    names=[*keep, "key_path", "type", "level", "example", "number"])

    ship_package(docs.sparkSession)
    texts = docs.select(*keep, "raw")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.drop("raw").schema),
                        "key_path string, type string, level int, example string, number double"])
    return texts.mapInArrow(rows, schema).select(
        *keep, "key_path", "type", "level", F.coalesce("example", F.col("number").cast("string")).alias("example"))


def shape_digest(text: str, max_level: int) -> str | None:
    """A digest of the key paths, types and levels in an object's text; None for an object without keys."""
    kinds = sorted({key[:3] for key in node_kinds(text, max_level)})
    return hashlib.sha256(json.dumps(kinds).encode()).hexdigest() if kinds else None


def document_shapes(docs: DataFrame, max_level: int) -> DataFrame:
    """``path`` and ``shape``, the digest of :func:`shape_digest`, of each document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = [shape_digest(text.as_py(), max_level) for text in batch.column("raw")]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(shapes, pa.string())], names=["path", "shape"])

    ship_package(docs.sparkSession)
    return docs.select("path", "raw").mapInArrow(rows, "path string, shape string")
