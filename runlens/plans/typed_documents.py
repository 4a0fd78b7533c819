"""Run documents as a typed table, with a schema found in the documents themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import typed
from runlens.session import scratch_path
from runlens.sources import run_files as rf
from runlens.sources import tables
from runlens.sources.writers import write_table


def typed_documents_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write ``documents``, ``misfits`` and ``fields`` below ``out_dir``; return the fields.

    ``documents`` has each document's path and values, one column per top-level key.
    ``misfits`` holds the values that are not of their field's type, and are NULL there.
    """
    out = out_dir.rstrip("/")
    docs = rf.profiled_documents(tables.run_files(spark, tables_dir)).select("path", "raw", "doc")
    schema = typed.DocumentSchema(typed.count_nodes(docs))
    write_table(docs.select("path", schema.typed(docs["doc"]).alias("document")), f"{out}/documents")
    write_table(typed.misfit_values(docs, schema), f"{out}/misfits")
    fields = spark.createDataFrame(schema.report, "key_path string, type string, nodes bigint, nulls bigint, misfits bigint")
    write_table(fields, f"{out}/fields")
    return spark.read.parquet(f"{out}/fields")


def typed_run_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per field of all run documents: its type, nodes, nulls and values of other types."""
    return typed_documents_job(spark, tables_dir, scratch_path(spark, "typed-documents"))
