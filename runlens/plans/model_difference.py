"""Compare two builds of the stored run model, table by table and week by week.

Use it to see what a new release of the loader changes, or whether a model that was
refreshed many times still equals one built from scratch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.difference import (count_differences, count_missing_groups, differing_groups, grouped_rows,
                                          row_differences)
from runlens.plans.model import FAILED_FILES, MODEL_TABLES
from runlens.plans.model_refresh import model_schema
from runlens.session import scratch_path
from runlens.sources.bucket_store import BucketStore

KEYS = {name: key for name, (_, key) in MODEL_TABLES.items()} | {FAILED_FILES: ("path",)}


def _buckets(store: BucketStore, before: int | None) -> dict[str, dict[int, tuple[str, int]]]:
    """For each table, where each of its buckets was last written.  The log has one row per week and part."""
    found: dict[str, dict[int, tuple[str, int]]] = {name: {} for name in KEYS}
    for entry in store.log(before).collect():
        if entry.table_name in found:
            found[entry.table_name][entry.bucket] = (store.root, entry.version)
    return found


def model_difference(spark: SparkSession, earlier: tuple[str, int | None], later: tuple[str, int | None],
                     parts: int = 1) -> DataFrame:
    """Rows added, removed and changed in each table and week; weeks without a difference are left out.

    A build is given as its folder and version (``None``: the newest).  Buckets that both
    builds share are not read.  ``parts`` is how many buckets a week has in both.
    ``week_start`` is NULL for files that are not named by a time.
    """
    (old, old_end), (new, new_end) = [(BucketStore(spark, root), None if version is None else version + 1)
                                      for root, version in (earlier, later)]
    old_buckets, new_buckets = _buckets(old, old_end), _buckets(new, new_end)
    sides = {}
    for name, key in KEYS.items():
        there, here = old_buckets[name], new_buckets[name]
        changed = [b for b in there.keys() | here.keys() if there.get(b) != here.get(b)]
        schema = model_schema(spark, name)
        sides[name] = [grouped_rows(rows, F.col("bucket"), key) for rows in (
            old.read(name, schema, old_end, changed), new.read(name, schema, new_end, changed))]
    # Rows are grouped by file.  Files in both builds are kept apart, so that the others' rows are not read again.
    in_both = F.col("rows_before").isNotNull() & F.col("rows_after").isNotNull()
    found = reduce(DataFrame.unionByName, (differing_groups(*pair).select(F.lit(name).alias("table_name"), "*", in_both.alias("in_both"))
                                           for name, pair in sides.items()))
    path = scratch_path(spark, "differing-files")
    found.write.partitionBy("table_name", "in_both").parquet(path)
    reports = []
    for name, pair in sides.items():
        groups = spark.read.schema(found.schema).parquet(path).where(F.col("table_name") == name)
        changes = count_differences(row_differences(*pair, groups.where("in_both")))
        reports.append(changes.unionByName(count_missing_groups(groups.where("NOT in_both"))).withColumn("table_name", F.lit(name)))
    week = F.floor(F.col("part") / parts)
    start = F.when(week >= 0, F.date_from_unix_date((week * 7).cast("int")))
    return (reduce(DataFrame.unionByName, reports).groupBy("table_name", start.alias("week_start"))
            .agg(*(F.sum(c).alias(c) for c in ("rows_added", "rows_removed", "rows_changed"))))
