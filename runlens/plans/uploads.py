"""Batch jobs over the upload table, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.time import timestamp_to_utc_date
from runlens.operators import model as M
from runlens.operators import profile as P
from runlens.operators import uploads as U
from runlens.sources import run_files as rf
from runlens.sources import tables
from runlens.sources.writers import write_table


# Reference SQL (DuckDB, over views named after the tables) stating what the
# delivery report and the weekly activity report return.
UPLOAD_DELIVERY_STATS_SQL = """
WITH distinct_uploads AS (SELECT DISTINCT ON (upload_id) * FROM run_uploads),
ranked AS (
  SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
         row_number() OVER (PARTITION BY account_id, file ORDER BY received_at, upload_id) AS k
  FROM distinct_uploads),
daily_rows AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM run_uploads GROUP BY 1)
SELECT r.day, r.n AS rows, count(*) AS uploads, r.n - count(*) AS repeated_rows,
       count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
       count(*) FILTER (WHERE k > 1) AS resends
FROM ranked u JOIN daily_rows r ON u.day = r.day
GROUP BY r.day, r.n
"""

WEEKLY_ACTIVE_ACCOUNTS_SQL = """
WITH activity AS (
  SELECT account_id, CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS day FROM run_files
  UNION ALL
  SELECT account_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM run_uploads)
SELECT CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS rows,
       CAST(count(DISTINCT account_id) AS DOUBLE) AS approx_accounts
FROM activity GROUP BY 1
"""


def _distinct(spark, tables_dir) -> DataFrame:
    return U.distinct_uploads(tables.run_uploads(spark, tables_dir))


def upload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Classified where read; repeated deliveries are identical, so the narrow
    # quarantine rows are deduplicated instead of the payloads.
    classified = U.classify_uploads(tables.run_uploads(spark, tables_dir))
    return U.quarantine(classified).dropDuplicates(["upload_id"])


def upload_quarantine_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write invalid uploads and valid ones to separate tables."""
    classified = U.classify_uploads(_distinct(spark, tables_dir))
    write_table(U.quarantine(classified), f"{out_dir.rstrip('/')}/quarantine")
    write_table(classified.where(F.col("reason").isNull()).drop("doc", "reason"),
                f"{out_dir.rstrip('/')}/valid")


def upload_delivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.delivery_stats(tables.run_uploads(spark, tables_dir))


def _valid_fields(spark, tables_dir, extra=("run_time",)) -> DataFrame:
    classified = U.classify_uploads(tables.run_uploads(spark, tables_dir))
    valid = classified.where(F.col("reason").isNull()).select(
        "upload_id", "account_id", "file", "received_at", "doc")
    enriched = M.with_run_columns(valid)
    return enriched.select("upload_id", "account_id", "file", "received_at",
                           *U.INGEST_FIELDS[:-2], "floors_reached", *extra,
                           F.col("killed_by_encounter_raw").alias("killed_by_encounter")
                           ).dropDuplicates(["upload_id"])


def late_upload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.late_uploads(_valid_fields(spark, tables_dir))


def upload_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upload runs table computed in one batch over the whole upload table."""
    return U.runs_from_uploads(tables.run_uploads(spark, tables_dir))


def upload_file_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = rf.accepted_documents(tables.run_files(spark, tables_dir))
    file_runs = M.with_run_columns(docs).select("account_id", "file", "path", "win")
    return U.reconcile(file_runs, upload_runs(spark, tables_dir).select("account_id", "file", "win"))


def upload_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key paths, types and levels of usable payloads, with the number of uploads that hold them.

    Repeated deliveries are removed from the short lists of what each payload
    holds, so payloads are never shuffled.
    """
    classified = U.classify_uploads(tables.run_uploads(spark, tables_dir))
    docs = classified.where(F.col("reason").isNull()).select("upload_id", "doc")
    held = (P.node_signatures(docs, keep=("upload_id",))
            .select("upload_id", F.array_distinct("signatures").alias("signatures")).dropDuplicates(["upload_id"]))
    return (held.select(F.explode("signatures").alias("signature"))
            .groupBy("signature").agg(F.count(F.lit(1)).alias("documents"))
            .select(*P.signature_columns(), "documents"))


def weekly_active_accounts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = tables.run_files(spark, tables_dir).select(
        "account_id", timestamp_to_utc_date(F.col("modified_at")).alias("day"))
    uploads = tables.run_uploads(spark, tables_dir).select(
        "account_id", timestamp_to_utc_date(F.col("received_at")).alias("day"))
    return U.weekly_active_accounts(files, uploads)
