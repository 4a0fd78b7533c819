"""Bring the stored run model up to date after history folders changed.

The model's tables lie in a bucket store, by the week of their run.  A digest of each
file tells what changed since the last refresh.  Only changed files are parsed, and
only the weeks they lie in are written anew; all tables switch to the new version
together.  The first refresh builds the whole model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens.plans.model import FAILED_FILES, MODEL_TABLES
from runlens.session import drop_scratch, scratch_path, store_table
from runlens.sources import run_files as rf
from runlens.sources.bucket_store import BucketStore, week_bucket

FILES = "files"
FILES_SCHEMA = "path string, digest string"


def changed_files(store: BucketStore, files: DataFrame, parts: int) -> DataFrame:
    """Path and bucket of each run file that is new, gone, or has other bytes than at the last refresh.

    ``digest`` is NULL for files that are gone, ``known`` tells files that the model has rows of.
    """
    found = (files.where(rf.is_history_run_file())
             .select("path", F.sha2("content", 256).alias("digest"), week_bucket("file", "path", parts=parts).alias("bucket")))
    known = store.read(FILES, FILES_SCHEMA).select(
        "path", F.col("digest").alias("known_digest"), F.col("bucket").alias("known_bucket"))
    return (found.join(known, "path", "full").where(~F.col("digest").eqNullSafe(F.col("known_digest")))
            .select("path", "digest", F.col("known_digest").isNotNull().alias("known"),
                    F.coalesce("bucket", "known_bucket").alias("bucket")))


def removed_rows(before: DataFrame, after: DataFrame, changed: DataFrame) -> DataFrame:
    """How many rows of changed files ``after`` lacks, over all columns; equal rows are counted, not merged.

    A row names its file, so only files that are in both states have rows to compare.
    """
    columns = before.columns
    gone, replaced = (changed.where(F.col("known") & there).select("path") for there in (F.col("digest").isNull(), F.col("digest").isNotNull()))
    sides = (before.withColumn("_fewer", F.lit(1)).unionByName(after.withColumn("_fewer", F.lit(-1)))
             .join(replaced, "path", "left_semi"))
    fewer = sides.groupBy(*columns).agg(F.sum("_fewer").alias("rows")).where("rows > 0").select("rows")
    counts = before.join(gone, "path", "left_semi").agg(F.count(F.lit(1)).alias("rows")).unionByName(fewer)
    return counts.agg(F.sum("rows").alias("rows_removed"))


def _table_sizes(store: BucketStore) -> dict[str, int]:
    return dict(store.log().groupBy("table_name").agg(F.sum("rows")).collect())


def refresh_model(spark: SparkSession, files: DataFrame, root: str, parts: int = 1) -> DataFrame:
    """Update the model tables below ``root`` to the given save-folder files, and report what changed.

    Returns ``table_name``, ``rows_before``, ``rows_after``, ``rows_added`` and ``rows_removed``
    for each table; a row with a changed value counts as added and as removed.  A second
    refresh with the same files changes nothing.  ``parts`` splits each week's rows, for
    models so large that a week is too much to write for a few changed files; it must stay
    the same for a store.
    """
    store = BucketStore(spark, root)
    scratch = [scratch_path(spark, name) for name in ("changed-files", "changed-runs")]
    changed = store_table(spark, changed_files(store, files, parts), scratch[0])
    touched = dict(changed.groupBy("bucket").agg(F.max("known")).collect())
    weeks = list(touched)
    present = changed.where(F.col("digest").isNotNull()).select("path")
    parsed = store_table(spark, rf.classify(rf.candidates(files.join(present, "path", "left_semi"))).drop("raw"), scratch[1])
    accepted = parsed.where(F.col("reason").isNull())
    news = {name: build(accepted) for name, (build, _) in MODEL_TABLES.items()}
    news[FAILED_FILES] = parsed.where(F.col("reason").isNotNull()).select("path", "file", "reason")
    news[FILES] = changed.where(F.col("digest").isNotNull()).select("path", "digest")

    version = store.next_version()
    rows_before = _table_sizes(store)
    in_week = week_bucket("_file", "path", parts=parts)
    entries, reports = [], []
    for name, new in news.items() if weeks else ():
        stored = store.read(name, new.schema, buckets=weeks).drop("bucket")
        kept = stored.join(changed, "path", "left_anti")
        updated = (kept.unionByName(new).withColumn("_file", F.element_at(F.split("path", "/"), -1))
                   .withColumn("bucket", in_week).drop("_file"))
        entries.append(store.write(version, name, updated, weeks))
        if name != FILES and any(touched.values()):
            # The new rows are read as written, so that no document is taken apart again.
            written = store.written(version, name, updated.schema).drop("bucket")
            reports.append(removed_rows(stored, written, changed).select(F.lit(name).alias("table_name"), "*"))
    removed = dict(reduce(DataFrame.unionByName, reports).collect()) if reports else {}  # one row per table
    if entries:
        store.commit(version, reduce(DataFrame.unionByName, entries))
    rows_after = _table_sizes(store)
    rows = []
    for name in (*MODEL_TABLES, FAILED_FILES):
        before, after, fewer = (sizes.get(name) or 0 for sizes in (rows_before, rows_after, removed))
        rows.append((name, before, after, after - before + fewer, fewer))
    for path in scratch:
        drop_scratch(spark, path)
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, "
                                       "rows_added bigint, rows_removed bigint")


def model_schema(spark: SparkSession, name: str) -> StructType:
    """The columns of a table of the model."""
    if name == FAILED_FILES:
        return StructType.fromDDL("path string, file string, reason string")
    nothing = spark.createDataFrame([], "path string, account_id bigint, profile string, file string, doc variant")
    return MODEL_TABLES[name][0](nothing).schema


def model_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the refreshed model, as of the last refresh."""
    return BucketStore(spark, root).read(name, model_schema(spark, name)).drop("bucket")
