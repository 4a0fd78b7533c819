"""Profiling jobs over run documents, each taking ``(spark, tables_dir)``.

Profiled documents are every candidate run file that is valid UTF-8, exactly
one JSON value and an object; faults in the file name, history or acts do not
exclude a document from profiling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions import json as J
from runlens.operators import profile as P
from runlens.operators.document_nodes import document_nodes
from runlens.sources import run_files as rf
from runlens.sources import tables
from runlens.sources.writers import write_csv

SAMPLE_DOCUMENTS = 1


def profiled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.profiled_documents(tables.run_files(spark, tables_dir))


def _entries(spark, tables_dir) -> DataFrame:
    return P.top_level_entries(profiled(spark, tables_dir))


def top_level_key_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.key_types(_entries(spark, tables_dir))


def key_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.key_counts_per_file(_entries(spark, tables_dir))


def key_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.key_distinct_values(P.key_value_texts(_entries(spark, tables_dir)))


def key_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.key_presence(P.key_counts_per_file(_entries(spark, tables_dir)))


def key_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = _entries(spark, tables_dir)
    return P.key_value_counts(P.key_counts_per_file(entries),
                              P.key_distinct_values(P.key_value_texts(entries)))


def key_value_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = _entries(spark, tables_dir)
    return P.key_value_averages(P.key_counts_per_file(entries),
                                P.key_distinct_values(P.key_value_texts(entries)))


def sample_documents(spark: SparkSession, tables_dir: str, n_docs: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The ``n_docs`` profiled documents with the smallest path (a top-n by path)."""
    return profiled(spark, tables_dir).select("path", "raw").orderBy("path").limit(n_docs)


def _documents(spark, tables_dir, n_docs=None):
    docs = profiled(spark, tables_dir)
    return docs if n_docs is None else docs.orderBy("path").limit(n_docs)


def _nodes(spark, tables_dir, max_level=P.DEFAULT_MAX_LEVEL, n_docs=None, arrays="all"):
    return P.walk(_documents(spark, tables_dir, n_docs), max_level, arrays=arrays)


# The structure reports cover every document and array element.  ``n_docs=1`` and
# ``arrays="first"`` inspect the first document by path, with one element of each array.

def structure_shallow(spark: SparkSession, tables_dir: str, n_docs: int | None = None,
                      arrays: str = "all") -> DataFrame:
    return P.structure(_nodes(spark, tables_dir, P.SHALLOW_MAX_LEVEL, n_docs, arrays))


def structure_deep(spark: SparkSession, tables_dir: str, n_docs: int | None = None, arrays: str = "all") -> DataFrame:
    return P.structure(_nodes(spark, tables_dir, n_docs=n_docs, arrays=arrays))


def structure_examples(spark: SparkSession, tables_dir: str, n_docs: int | None = None,
                       arrays: str = "all") -> DataFrame:
    return P.structure_examples(document_nodes(_documents(spark, tables_dir, n_docs), P.DEFAULT_MAX_LEVEL, arrays=arrays))


def document_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct document structure, each shown by one file; only those files are parsed again."""
    files = tables.run_files(spark, tables_dir)
    shapes = P.document_shapes(rf.profiled_documents(files))
    return P.shape_nodes(rf.profiled_documents(files.join(shapes, "path"), extra=("documents",)))


def path_node_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.path_node_counts(P.node_signatures(profiled(spark, tables_dir)))


def path_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.path_type_conflicts(P.node_signatures(profiled(spark, tables_dir), with_level=False))


def path_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.path_coverage(P.document_paths(profiled(spark, tables_dir)))


def schema_drift_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = profiled(spark, tables_dir)
    docs = docs.select("doc", J.get("doc", "$.schema_version").alias("_sv"), J.get("doc", "$.build_id").alias("_b"))
    docs = docs.select("doc", J.as_long("_sv").alias("schema_version"),
                       J.as_string("_b").alias("build_id"))
    return P.schema_drift(P.document_paths(docs, keep=("schema_version", "build_id")))


def path_distinct_values_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.path_distinct_values(_nodes(spark, tables_dir))


def numeric_path_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.numeric_quantiles(_nodes(spark, tables_dir))


def value_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.heavy_hitters(_nodes(spark, tables_dir))


def profile_reports_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the key profiles and structure catalogues as CSV reports."""
    out = out_dir.rstrip("/")
    write_csv(top_level_key_types(spark, tables_dir), f"{out}/top_level_key_types")
    write_csv(key_value_counts(spark, tables_dir), f"{out}/key_value_counts")
    write_csv(key_value_averages(spark, tables_dir), f"{out}/key_value_averages")
    write_csv(structure_shallow(spark, tables_dir), f"{out}/structure_shallow", single_file=True)
    write_csv(structure_deep(spark, tables_dir), f"{out}/structure_deep", single_file=True)
    write_csv(structure_examples(spark, tables_dir), f"{out}/structure_examples", single_file=True)
