"""Reading the input tables.

Inputs live as Parquet tables in one folder: ``<tables_dir>/<name>.parquet``.
Only the columns a job selects are read (Parquet column pruning), and filters
on plain columns are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RUN_FILES = "run_files"
RUN_UPLOADS = "run_uploads"
CONTENT_CATALOG = "content_catalog"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def run_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files found under players' save folders: path, account, profile, name, bytes."""
    return read_table(spark, tables_dir, RUN_FILES)


def run_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run payloads as received by the collection service (at-least-once)."""
    return read_table(spark, tables_dir, RUN_UPLOADS)


def content_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known game content ids (cards, relics, encounters, ...) and their names."""
    return read_table(spark, tables_dir, CONTENT_CATALOG)
