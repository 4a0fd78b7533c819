"""Which rows differ between two builds of a table.

Rows are grouped by the first column of their key, say the file they come from, and the
groups' digests are compared first.  Rows are compared one by one only in groups that both
builds have with different digests; a group that one build lacks is counted as a whole.  So
the cost is two scans, and a shuffle of the groups that changed.  Equal rows are counted, not
merged: a row that one build has twice and the other once is a difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# Everything that tells two values apart has to show in the text that is hashed.
_WHOLE_VALUE = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def grouped_rows(table: DataFrame, part: Column, key: tuple[str, ...], groups: int | None = None) -> DataFrame:
    """``part``, ``group``, and each row with its key as structs, so that no column name can clash.

    ``groups`` limits how many groups a part has; without it, each value of the key's first column has its own.
    """
    group = F.xxhash64(key[0])
    return table.select(part.alias("part"), (group if groups is None else F.pmod(group, F.lit(groups))).alias("group"),
                        F.struct(*key).alias("key"), F.struct(*table.columns).alias("row"))


def _hashed_parts(row: StructType) -> list[Column]:
    """What to hash of a row.  Hashing skips NULLs, also those inside of values, so they are made to show."""
    nested = (ArrayType, MapType, StructType)
    values = [(F.col("row").getField(f.name), isinstance(f.dataType, nested)) for f in row.fields]
    return [part for value, is_nested in values
            for part in (F.to_json(F.struct(value.alias("value")), _WHOLE_VALUE) if is_nested else value, value.isNull())]


def group_digests(rows: DataFrame) -> DataFrame:
    """One line per group: how many ``rows`` it has, and a ``digest`` of sums that do not depend on their order."""
    parts = _hashed_parts(rows.schema["row"].dataType)
    hashed = rows.select("part", "group", F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))
    # Halves of the two hashes are summed, which a 64-bit sum has room for.
    sums = [F.sum(half) for h in ("a", "b") for half in (F.shiftrightunsigned(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    return hashed.groupBy("part", "group").agg(F.count(F.lit(1)).alias("rows"), F.struct(*sums).alias("digest"))


def differing_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    """``part``, ``group``, and its ``rows_before`` and ``rows_after``, NULL where a build lacks the group.

    Takes two results of :func:`grouped_rows` with equal columns and groups.
    """
    old, new = group_digests(before).alias("old"), group_digests(after).alias("new")
    same = F.col("old.rows").eqNullSafe(F.col("new.rows")) & F.col("old.digest").eqNullSafe(F.col("new.digest"))
    return old.join(new, ["part", "group"], "full").where(~same).select(
        "part", "group", F.col("old.rows").alias("rows_before"), F.col("new.rows").alias("rows_after"))


def row_differences(before: DataFrame, after: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """``part``, ``key``, ``row`` and ``copies``: how many more (or fewer, if negative) of it ``after`` has.

    Takes two results of :func:`grouped_rows` with equal columns and groups.  Columns can
    have any type that Spark can group by.  ``groups`` are those to compare: all that differ,
    unless given.
    """
    compared = (differing_groups(before, after) if groups is None else groups).select("part", "group")
    both = before.withColumn("copies", F.lit(-1)).unionByName(after.withColumn("copies", F.lit(1)))
    return (both.join(compared, ["part", "group"], "left_semi").groupBy("part", "key", "row")
            .agg(F.sum("copies").alias("copies")).where("copies != 0"))


def count_differences(differences: DataFrame) -> DataFrame:
    """Rows added, removed and changed in each part; a row is changed if its key is in both builds with other values."""
    per_key = differences.groupBy("part", "key").agg(
        F.sum(F.greatest("copies", F.lit(0))).alias("more"), F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("fewer"))
    changed = F.least("more", "fewer")
    return per_key.groupBy("part").agg(F.sum(F.col("more") - changed).alias("rows_added"),
                                       F.sum(F.col("fewer") - changed).alias("rows_removed"),
                                       F.sum(changed).alias("rows_changed"))


def count_missing_groups(groups: DataFrame) -> DataFrame:
    """The same counts for the groups of :func:`differing_groups` that one build lacks: no key in them is in both."""
    return (groups.where("rows_before IS NULL OR rows_after IS NULL").groupBy("part")
            .agg(F.coalesce(F.sum("rows_after"), F.lit(0)).alias("rows_added"),
                 F.coalesce(F.sum("rows_before"), F.lit(0)).alias("rows_removed"), F.lit(0).cast("bigint").alias("rows_changed")))
