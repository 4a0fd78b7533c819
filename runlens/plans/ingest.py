"""Ingest jobs over the save-folder file table.

Each function takes ``(spark, tables_dir)``, reads ``run_files`` from that
folder and returns the job's result as a DataFrame.  ``run_summary_job`` also
writes the summary, the quarantine and the report, as a scheduled run would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import ingest as ops
from runlens.sources import run_files as rf
from runlens.sources import tables
from runlens.sources.writers import write_csv, write_table


# Reference SQL (DuckDB, over views named after the tables) stating what the
# candidate scan and the duplicate grouping return.
SCAN_RUN_FILES_SQL = """
SELECT path, account_id, profile, file, try(decode(content)) AS raw
FROM run_files
WHERE suffix(file, '.run')
  AND regexp_extract(path, '^saves/[^/]+/[^/]+/history/([^/]+)$', 1) = file
"""

DUPLICATE_RUN_FILES_SQL = """
WITH sized AS (SELECT path, content FROM run_files WHERE size > 0),
groups AS (
  SELECT content, min(path) AS group_path, count(*) AS copies
  FROM sized GROUP BY content HAVING count(*) >= 2)
SELECT s.path, g.group_path, g.copies FROM sized s JOIN groups g ON s.content = g.content
"""


def scan_run_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate run files of every history folder with their decoded text."""
    return rf.candidates(tables.run_files(spark, tables_dir))


def compact_run_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates as one columnar table of name, size, time and text."""
    cands = rf.candidates(tables.run_files(spark, tables_dir), extra=("size", "modified_at"))
    return cands.select("path", "account_id", "profile", "file", "size", "modified_at", "raw")


def compact_run_files_job(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the compacted table; overwriting makes reruns idempotent."""
    write_table(compact_run_files(spark, tables_dir), out_path)


def failed_run_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.failed_files(tables.run_files(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.summarize(rf.accepted_documents(tables.run_files(spark, tables_dir)))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ingest_counts(rf.classify(rf.candidates(tables.run_files(spark, tables_dir))))


def deaths_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.deaths_by_cause(run_summary(spark, tables_dir))


def avg_acts_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.avg_acts_completed(run_summary(spark, tables_dir))


def run_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.preview(run_summary(spark, tables_dir), 5)


def failures_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = rf.classify(rf.candidates(tables.run_files(spark, tables_dir), extra=("size",)))
    return ops.failures_by_reason(classified.where(F.col("reason").isNotNull()))


def file_start_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.file_start_mismatch(rf.accepted_documents(tables.run_files(spark, tables_dir)))


def duplicate_run_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_files(tables.run_files(spark, tables_dir))


def run_summary_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """The full extraction from the file table; see :func:`write_summary`."""
    return write_summary(tables.run_files(spark, tables_dir), out_dir)


def history_folder_job(spark: SparkSession, saves_root: str, out_dir: str) -> dict:
    """The full extraction from real history folders below ``saves_root``; see :func:`write_summary`."""
    return write_summary(rf.history_folder_files(spark, saves_root), out_dir)


def history_folder_import(spark: SparkSession, saves_root: str, out_dir: str) -> DataFrame:
    """Load real history folders, and return one row per file found with its summary or fault.

    Files that can't be loaded have a ``reason``, and no other values.
    """
    history_folder_job(spark, saves_root, out_dir)
    found = spark.read.parquet(f"{out_dir.rstrip('/')}/candidates")
    return found.select("path", "file", "size", "reason", *[
        F.when(F.col("reason").isNull(), F.col(c)).alias(c)
        for c in found.columns if c not in ("path", "file", "size", "reason")])


def write_summary(files: DataFrame, out_dir: str) -> dict:
    """Write ``summary_csv``, ``quarantine`` and ``deaths_by_cause`` below ``out_dir``; return the totals.

    Every file is parsed once: the narrow summary rows with their failure
    reasons are written to ``candidates`` first, and all outputs read those.
    """
    out = out_dir.rstrip("/")
    classified = rf.classify(rf.candidates(files, extra=("size",)))
    write_table(ops.summarize(classified, keep=("size", "reason")), f"{out}/candidates")
    stored = files.sparkSession.read.parquet(f"{out}/candidates")
    summary = stored.where(F.col("reason").isNull()).drop("size", "reason")
    write_csv(summary, f"{out}/summary_csv")
    write_table(stored.where(F.col("reason").isNotNull()).select("path", "file", "reason"), f"{out}/quarantine")
    write_csv(ops.deaths_by_cause(summary), f"{out}/deaths_by_cause")
    return ops.ingest_counts(stored).first().asDict() | ops.avg_acts_completed(summary).first().asDict()
