"""Profiling JSON documents of unknown shape.

Two families:

* **Key profiles** look at top-level keys: each key's type per document, the
  texts of its values (arrays unnested by one level) and element counts.
* **The path walk** lists every nested node down to a depth limit with its
  key path, level, type and example, and the catalogues built on it.

Type names and value texts follow :mod:`runlens.functions.json`.  A
container's value text is compact JSON with the keys of every object sorted and
floats as ``110.0``.

The walk is computed per document: level ``k``'s node array is derived from
level ``k - 1``'s with higher-order functions inside the same row, then all
levels are exploded once.  No level re-reads the input and no join is
needed; only the final catalogue aggregation shuffles, after map-side
combining.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions import json as J
from runlens.operators import document_nodes as N

DEFAULT_MAX_LEVEL = 10
SHALLOW_MAX_LEVEL = 3
ROOT_PATH = ""


# --------------------------------------------------------------- key profiles

def top_level_entries(docs: DataFrame, keep: Iterable[str] = ("path",)) -> DataFrame:
    """One row per top-level key of each document: kept columns, key, value,
    type, and ``json_text`` (the value as JSON text, read from ``raw``)."""
    keep = list(dict.fromkeys(keep))
    texts = F.from_json(F.col("raw"), "map<string,string>")
    entries = docs.select(*keep, texts.alias("_texts"),
                          F.explode(F.map_entries(J.as_object("doc"))).alias("_e"))
    st = J.staged(
        entries.select(*keep, "_texts", F.col("_e.key").alias("key"), F.col("_e.value").alias("value")),
        ("_arr", J.as_array("value")),
    )
    return st.select(*keep, "key", "value", "_arr",
                     J.json_type("value", arr=F.col("_arr")).alias("type"),
                     F.element_at("_texts", F.col("key")).alias("json_text"))


def key_types(entries: DataFrame) -> DataFrame:
    return entries.select("path", "key", "type")


def key_counts_per_file(entries: DataFrame) -> DataFrame:
    """n: the array length for arrays (0 for []), 1 for any other value."""
    return entries.select("key", "path", F.coalesce(F.size("_arr"), F.lit(1)).cast("long").alias("n"))


def _value_text(value: Column, type_col: Column, json_text: Column) -> Column:
    return (F.when(type_col.isin(J.TYPE_LIST, J.TYPE_DICT), J.sorted_json_text(value, json_text))
            .otherwise(J.scalar_text(value, type_col)))


def key_value_texts(entries: DataFrame) -> DataFrame:
    """One row per value text a key contributes in a document: arrays give one
    text per element, any other value (null included) its own text."""
    arrays = entries.where(F.col("_arr").isNotNull()).select(
        "path", "key", F.arrays_zip(F.col("_arr").alias("v"),
                                    F.from_json("json_text", "array<string>").alias("t")).alias("_z"))
    elems = arrays.select("path", "key", F.explode("_z").alias("_x"))
    elems = J.staged(elems.select("path", "key", F.col("_x.v").alias("value"),
                                  F.col("_x.t").alias("json_text")),
                     ("_earr", J.as_array("value")))
    elem_texts = elems.select("path", "key", _value_text(
        F.col("value"), J.json_type("value", arr=F.col("_earr")), F.col("json_text")).alias("value_text"))
    others = entries.where(F.col("_arr").isNull()).select(
        "path", "key", _value_text(F.col("value"), F.col("type"), F.col("json_text")).alias("value_text"))
    return elem_texts.unionByName(others)


def key_distinct_values(texts: DataFrame) -> DataFrame:
    return texts.groupBy("key", "value_text").agg(F.count(F.lit(1)).alias("occurrences"))


def key_presence(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("n").alias("total_count"),
                                     F.count(F.lit(1)).alias("run_count"))


def joined_values(distinct_values: DataFrame) -> DataFrame:
    """Per key, its distinct value texts sorted in binary order and joined by '; '.

    Built from the distinct (key, text) pairs, so what reaches one key's task
    is that key's distinct values, never its raw occurrences.
    """
    return (distinct_values.groupBy("key")
            .agg(F.array_join(F.array_sort(F.collect_list("value_text")), "; ").alias("values")))


def key_value_counts(counts: DataFrame, distinct_values: DataFrame) -> DataFrame:
    """Per key: joined distinct values and the count of each document having
    the key, in path order, joined by ', '."""
    per_key = (counts.groupBy("key")
               .agg(F.array_sort(F.collect_list(F.struct("path", "n"))).alias("_c"))
               .select("key", F.array_join(F.transform("_c", lambda x: x["n"].cast("string")), ", ")
                       .alias("counts_per_run")))
    return (per_key.join(joined_values(distinct_values), "key", "left")
            .select("key", F.coalesce("values", F.lit("")).alias("values"), "counts_per_run"))


def key_value_averages(counts: DataFrame, distinct_values: DataFrame) -> DataFrame:
    """Per key: joined distinct values and the mean count over documents having
    the key, rounded to 2 decimals half-to-even on the exact decimal ratio."""
    avg = (counts.groupBy("key").agg(F.sum("n").alias("_total"), F.count(F.lit(1)).alias("_docs"))
           .select("key", F.bround(F.col("_total").cast("decimal(20,0)") / F.col("_docs").cast("decimal(20,0)"), 2)
                   .cast("double").alias("avg_count_per_run")))
    return (avg.join(joined_values(distinct_values), "key", "left")
            .select("key", F.coalesce("values", F.lit("")).alias("values"), "avg_count_per_run"))


# ------------------------------------------------------------------- the walk

def _empty_nodes(sample: Column) -> Column:
    return F.filter(F.array(sample), lambda x: F.lit(False))


def _children(node: Column, arrays: str) -> Column:
    """Child nodes (key_path, value) of a node; empty for scalars and empty containers."""
    value, path = node["value"], node["key_path"]
    arr = J.as_array(value)
    if arrays == "first":
        arr = F.slice(arr, 1, 1)
    elif arrays != "all":
        raise ValueError("arrays must be 'all' or 'first'")
    from_array = F.transform(arr, lambda e: F.struct(F.concat(path, F.lit("[]")).alias("key_path"),
                                                     e.alias("value")))
    from_object = F.transform(F.map_entries(J.as_object(value)), lambda e: F.struct(
        F.concat(path, F.lit("."), e["key"]).alias("key_path"), e["value"].alias("value")))
    return F.coalesce(from_array, from_object)


def _tag_level(level: int):
    return lambda n: F.struct(n["key_path"].alias("key_path"), F.lit(level).alias("level"),
                              n["value"].alias("value"))


def _with_levels(docs: DataFrame, max_level: int, keep: list[str], arrays: str = "all") -> DataFrame:
    """Kept columns and, for each level ``k``, the array ``_l<k>`` of its nodes (key_path, value)."""
    top = F.transform(F.map_entries(J.as_object("doc")),
                      lambda e: F.struct(e["key"].alias("key_path"), e["value"].alias("value")))
    df = docs.select(*keep, top.alias("_l1"))
    for level in range(2, max_level + 1):
        prev = F.col(f"_l{level - 1}")
        nxt = F.flatten(F.transform(prev, lambda n: F.coalesce(_children(n, arrays), _empty_nodes(n))))
        df = df.withColumn(f"_l{level}", nxt)
    return df


def walk(docs: DataFrame, max_level: int = DEFAULT_MAX_LEVEL, keep: Iterable[str] = ("path",),
         arrays: str = "all") -> DataFrame:
    """One row per node below the root, down to ``max_level`` (inclusive).

    Output: kept columns, key_path, level, type, example (``{...}``,
    ``[N items]`` or the scalar text), value_text (scalars only) and num (the
    value as double for int and float nodes).
    """
    keep = list(dict.fromkeys(keep))
    df = _with_levels(docs, max_level, keep, arrays)
    levels = [F.transform(f"_l{k}", _tag_level(k)) for k in range(1, max_level + 1)]
    nodes = df.select(*keep, F.explode(F.concat(*levels)).alias("_n"))
    nodes = nodes.select(*keep, "_n.key_path", F.col("_n.level").cast("int").alias("level"),
                         F.col("_n.value").alias("value"))
    typed = J.staged(nodes, ("_arr", J.as_array("value")), ("_obj", J.as_object("value")))
    typed = typed.withColumn("type", J.json_type("value", arr=F.col("_arr"), obj=F.col("_obj")))
    return typed.select(
        *keep, "key_path", "level", "type",
        J.example_text("value", F.col("type"), arr=F.col("_arr")).alias("example"),
        F.when(F.col("type").isin(*J.SCALAR_TYPES), J.scalar_text("value", F.col("type"))).alias("value_text"),
        F.when(F.col("type").isin(*J.NUMERIC_TYPES), F.try_variant_get("value", "$", "double")).alias("num"),
    )


# Reports that count documents find what is distinct inside each document first,
# so rows are never grouped by document again.

def _signature(level: int):
    return lambda key_path, type_name: F.concat_ws(" ", F.lit(str(level)), type_name, key_path)


def node_signatures(docs: DataFrame, max_level: int = DEFAULT_MAX_LEVEL,
                    keep: Iterable[str] = ("path",), with_level: bool = True) -> DataFrame:
    """One row per document: kept columns and ``signatures``, a text for each node.

    The text is level (0 without ``with_level``), type and key path with spaces
    between; only the key path, which comes last, can hold spaces itself.  See
    :func:`signature_columns`.
    """
    keep = list(dict.fromkeys(keep))
    texts = [F.zip_with(F.transform(f"_l{k}", lambda n: n["key_path"]),
                        J.types_of(F.transform(f"_l{k}", lambda n: n["value"])), _signature(k if with_level else 0))
             for k in range(1, max_level + 1)]
    return _with_levels(docs, max_level, keep).select(*keep, F.concat(*texts).alias("signatures"))


def signature_columns(signature: str = "signature") -> list[Column]:
    parts = F.split(signature, " ", 3)
    return [parts[2].alias("key_path"), parts[1].alias("type"), parts[0].cast("int").alias("level")]


def _counted(signatures: DataFrame, array: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose ``nodes`` and ``documents`` add up to the counts of each ``signature``."""
    per_node = F.transform(array, lambda s: F.struct(
        s.alias("signature"), F.lit(1).alias("nodes"), F.lit(0).alias("documents")))
    per_document = F.transform(F.array_distinct(array), lambda s: F.struct(
        s.alias("signature"), F.lit(0).alias("nodes"), F.lit(1).alias("documents")))
    return signatures.select(*keep, F.inline(F.concat(per_node, per_document)))


def structure(nodes: DataFrame) -> DataFrame:
    """Distinct (key_path, type, level), sorted on all three in binary order."""
    return (nodes.select("key_path", "type", "level").distinct()
            .orderBy("key_path", "type", "level"))


def structure_examples(nodes: DataFrame) -> DataFrame:
    """One row per (key_path, type) with its smallest example, sorted."""
    return (nodes.groupBy("key_path", "type").agg(F.min("example").alias("example_value"))
            .orderBy("key_path", "type"))


def path_node_counts(signatures: DataFrame) -> DataFrame:
    """Nodes, and documents with such a node, per key path, type and level."""
    return (_counted(signatures, "signatures").groupBy("signature")
            .agg(F.sum("nodes").alias("nodes"), F.sum("documents").alias("documents"))
            .select(*signature_columns(), "nodes", "documents"))


def path_type_conflicts(signatures: DataFrame) -> DataFrame:
    """Key paths with values of two or more types: counts and the first document of each type.

    Takes signatures made without levels.
    """
    per_type = (_counted(signatures, "signatures", ("path",)).groupBy("signature")
                .agg(F.sum("nodes").alias("nodes"), F.sum("documents").alias("documents"),
                     F.min("path").alias("example_path"))
                .select(*signature_columns(), "nodes", "documents", "example_path"))
    # One window row per (path, type) pair of the catalogue.
    types = F.count(F.lit(1)).over(Window.partitionBy("key_path"))
    return (per_type.withColumn("_types", types).where(F.col("_types") >= 2)
            .select("key_path", "type", "nodes", "documents", "example_path"))


def document_shapes(docs: DataFrame, max_level: int = DEFAULT_MAX_LEVEL) -> DataFrame:
    """Each distinct set of (key_path, type, level): the first document that has it, and how many do.

    Objects without keys have no shape.  Shapes are grouped by digest, so the
    shuffle carries one short row per document.
    """
    return (N.document_shapes(docs, max_level).where("shape IS NOT NULL").groupBy("shape")
            .agg(F.min("path").alias("path"), F.count(F.lit(1)).alias("documents"))
            .select("path", "documents"))


def shape_nodes(shown: DataFrame, max_level: int = DEFAULT_MAX_LEVEL) -> DataFrame:
    """A row per node kind of each document shown, with the smallest example in that document.

    ``shown`` has documents with the ``documents`` column of :func:`document_shapes`.
    """
    return (N.document_nodes(shown, max_level, keep=("path", "documents"))
            .groupBy("path", "documents", "key_path", "type", "level")
            .agg(F.min("example").alias("example_value")))


def document_paths(docs: DataFrame, max_level: int = DEFAULT_MAX_LEVEL, keep: Iterable[str] = ()) -> DataFrame:
    """One row per document and distinct key path in it, and one with a NULL key path per document."""
    keep = list(dict.fromkeys(keep))
    paths = [F.transform(f"_l{k}", lambda n: n["key_path"]) for k in range(1, max_level + 1)]
    every = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(F.concat(*paths)))
    return _with_levels(docs, max_level, keep).select(*keep, F.explode(every).alias("key_path"))


def _docs_with_path(paths: DataFrame, group: list[str]) -> DataFrame:
    """(group..., key_path, documents, _total): documents holding each path and
    the group's document count, taken from the rows without a key path."""
    keys = group or ["_all"]
    rows = paths if group else paths.withColumn("_all", F.lit(0))
    counts = rows.groupBy(*keys, "key_path").agg(F.count(F.lit(1)).alias("documents"))
    totals = (counts.where(F.col("key_path").isNull())
              .select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col("documents").alias("_total")))
    held = counts.where(F.col("key_path").isNotNull())
    cond = [held[k].eqNullSafe(totals[f"_t_{k}"]) for k in keys]
    return held.join(totals, cond).select(*group, "key_path", "documents", "_total")


def path_coverage(paths: DataFrame) -> DataFrame:
    """Share of documents containing each key path.  The document total is a
    one-row aggregate, so attaching it to every path is a join with one row."""
    d = _docs_with_path(paths, [])
    return d.select("key_path", "documents", F.col("_total").alias("total_documents"),
                    (F.col("documents") / F.col("_total")).alias("coverage"))


def schema_drift(paths: DataFrame) -> DataFrame:
    """Per (schema_version, build_id, key_path): documents holding the path and
    the group's document count."""
    d = _docs_with_path(paths, ["schema_version", "build_id"])
    return d.select("schema_version", "build_id", "key_path", "documents",
                    F.col("_total").alias("group_documents"),
                    (F.col("documents") / F.col("_total")).alias("share"))


def path_distinct_values(nodes: DataFrame) -> DataFrame:
    """Scalar nodes and distinct value texts per key path.

    Counted exactly in two aggregations: (path, text) pairs are deduplicated
    map-side first, so the shuffle carries distinct pairs, not nodes.
    """
    pairs = (nodes.where(F.col("type").isin(*J.SCALAR_TYPES))
             .groupBy("key_path", "value_text").agg(F.count(F.lit(1)).alias("_n")))
    return pairs.groupBy("key_path").agg(F.sum("_n").alias("nodes"),
                                         F.count(F.lit(1)).cast("double").alias("approx_distinct"))


def numeric_quantiles(nodes: DataFrame, accuracy: int = 10000) -> DataFrame:
    num = nodes.where(F.col("type").isin(*J.NUMERIC_TYPES) & F.col("num").isNotNull())
    q = F.percentile_approx("num", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (num.groupBy("key_path")
            .agg(F.count(F.lit(1)).alias("n"), F.min("num").alias("min"), F.max("num").alias("max"),
                 q.alias("_q"))
            .select("key_path", "n", "min", "max", *[F.col("_q")[i].alias(name) for i, name in
                                                     enumerate(("p25", "p50", "p75", "p99"))]))


def heavy_hitters(nodes: DataFrame, share: float = 0.01) -> DataFrame:
    """String values making up at least ``share`` of their path's string nodes.

    Counts are exact: per (path, value) with map-side combining, then compared
    with the path total.
    """
    strings = nodes.where(F.col("type") == J.TYPE_STR)
    counts = strings.groupBy("key_path", F.col("value_text").alias("value")).agg(
        F.count(F.lit(1)).alias("approx_count"))
    totals = counts.groupBy("key_path").agg(F.sum("approx_count").alias("_n"))
    return (counts.join(totals, "key_path")
            .where(F.col("approx_count") >= F.col("_n") * F.lit(share))
            .select("key_path", "value", "approx_count"))
