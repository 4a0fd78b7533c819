"""Delete lines that repeat earlier lines.

A line of three or more words is compared by itself, and is its own fingerprint.
Shorter lines say little alone and are compared with their neighbours: winnowing
picks the smallest line hash of every window that holds one.  Two equal windows
have the same fingerprint at the same place, so only fingerprints that occur more
than once need a closer look.  Their matches are extended to both sides; where
the extended run was seen earlier, its lines are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import scratch_path, store_table

WINDOW_LINES = 2
#: A line that is a run by itself: three words with a letter or digit, one very long word such as a
#: link, or six characters of a script without spaces between words.
FULL_LINE = (r"[\p{L}\p{N}]\S*\s[^\p{L}\p{N}]*[\p{L}\p{N}]\S*\s[^\p{L}\p{N}]*[\p{L}\p{N}]"
             r"|[\p{L}\p{N}]\S{19}"
             r"|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{6}")


def _line_sequence(text: Column) -> Column:
    """The lines that are not blank: place in the text, hash, length, and whether it is a run by itself."""
    lines = F.transform(F.split(text, "\n"), lambda line, at: F.struct(
        at.alias("at"), F.trim(F.regexp_replace(line, r"^\s+|\s+$", "")).alias("line")))
    return F.transform(F.filter(lines, lambda x: x.line != ""), lambda x: F.struct(
        x["at"].alias("at"), F.xxhash64(x["line"]).alias("hash"), F.length(x["line"]).cast("long").alias("size"),
        x["line"].rlike(FULL_LINE).alias("full")))


def _fingerprint_places(lines: Column, window: int) -> Column:
    """Indexes of full lines, and of the smallest hash in each window with a line that is not full."""
    starts = F.when(F.size(lines) >= window, F.sequence(F.lit(0), F.size(lines) - window)).otherwise(
        F.array().cast("array<int>"))
    starts = F.filter(starts, lambda start: F.exists(F.slice(lines, start + 1, window), lambda x: ~x["full"]))
    smallest = F.transform(starts, lambda start: F.array_min(F.transform(
        F.slice(lines, start + 1, window), lambda x, i: F.struct(x["hash"], (start + i).alias("place"))))["place"])
    full = F.filter(F.transform(lines, lambda x, i: F.when(x["full"], i)), lambda i: i.isNotNull())
    return F.array_union(smallest, full)


def _runs(window: int) -> Column:
    """The shortest runs around a fingerprint: itself if it is a full line, and every window with a line that is not.

    ``near`` holds the lines around it and ``middle`` its index among them.  A run
    is named by its lines' hashes, or a full line by its hash and length.
    """
    near, middle = F.col("near"), F.col("middle")
    windows = []
    for back in range(window):
        held = F.slice(near, F.greatest(middle - back + 1, F.lit(1)), window)
        fits = (middle >= back) & (middle - back + window <= F.size(near)) & F.exists(held, lambda x: ~x["full"])
        windows.append(F.when(fits, F.struct(F.transform(held, lambda x: x["hash"]).alias("name"),
                                             F.transform(held, lambda x: x["at"]).alias("lines"))))
    own = F.element_at(near, middle + 1)
    alone = F.when(own["full"], F.struct(F.array(own["hash"], own["size"], F.lit(-1)).alias("name"),
                                         F.array(own["at"]).alias("lines")))
    return F.array_compact(F.array(*windows, alone))


def repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW_LINES) -> DataFrame:
    """``id`` and ``repeated``, the indexes of lines to delete, for documents that have any.

    Counts are stored before they are joined back, so that Spark can split the
    partition of a very common line between tasks.
    """
    spark = documents.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return store_table(spark, rows, scratch_path(spark, name))

    sequences = (documents.where(F.col(id_column).isNotNull())
                 .select(F.col(id_column).alias("id"), _line_sequence(F.col(text_column)).alias("lines")))
    fingerprints = (sequences.withColumn("place", F.explode(_fingerprint_places(F.col("lines"), window)))
                    .withColumn("first", F.greatest(F.col("place") - window + 1, F.lit(0)))
                    .select(F.element_at("lines", F.col("place") + 1)["hash"].alias("hash"), "id",
                            F.slice("lines", F.col("first") + 1, F.lit(2 * window - 1)).alias("near"),
                            (F.col("place") - F.col("first")).alias("middle")))
    shared = stored(fingerprints.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash"),
                    "shared-lines")
    runs = stored(fingerprints.join(shared, "hash").select("id", F.explode(_runs(window)).alias("run"))
                  .select("run.name", F.struct("id", F.element_at("run.lines", 1).alias("line")).alias("where"),
                          "run.lines"), "line-runs")
    earliest = stored(runs.groupBy("name").agg(F.min("where").alias("earliest"), F.max("where").alias("latest"))
                      .where("earliest < latest").select("name", "earliest"), "earliest-runs")
    return (runs.join(earliest, "name").where("where > earliest")
            .select("where.id", F.explode("lines").alias("line"))
            .groupBy("id").agg(F.collect_set("line").alias("repeated")))


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        window: int = WINDOW_LINES) -> DataFrame:
    """Delete every run of lines that also occurs earlier, and keep its first occurrence.

    A run is one line of three or more words, or ``window`` or more neighbouring
    lines of any length, so a line of one or two words, such as a heading or a
    closing bracket, stays unless a neighbour repeats with it.  Earlier means in a document with a smaller id, or further up in the same
    document.  Blank lines are skipped in comparisons and stay, and so does white
    space at the ends of lines.  All rows are returned, with their columns; a text
    can become empty.  Null texts stay null.  Rows without an id are neither changed
    nor compared; rows that repeat an id are one document, and change alike.
    """
    repeated = repeated_lines(documents, id_column, text_column, window)
    lines = F.split(F.col(f"row.{text_column}"), "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated")),
                       lambda at: F.element_at(lines, at + 1))
    text = F.when(F.col("repeated").isNull(), F.col(f"row.{text_column}")).otherwise(F.array_join(kept, "\n"))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("id"))
    return rows.join(repeated, "id", "left").select(
        *(text.alias(c) if c == text_column else F.col(f"row.`{c}`") for c in documents.columns))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table's texts without repeated lines."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_repeated_lines(documents.select("doc_id", "text"))
