"""From the table of save-folder files to parsed run documents.

Steps, all narrow (no shuffle) so a file is handled entirely by the task that
reads it:

1. :func:`candidates` keeps ``*.run`` files that sit directly in a
   ``saves/<account>/<profile>/history/`` folder and decodes them as UTF-8.
2. :func:`classify` parses each text once into a VARIANT document and tags
   the first failure reason, in the order a loader would hit them.
3. :func:`accepted_documents` / :func:`failed_files` split the two outcomes;
   :func:`profiled_documents` keeps every readable object document, which is
   what the structure profilers inspect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions import json as J
from runlens.functions.time import RUN_SUFFIX, stem_seconds
from runlens.sources.history_source import list_history_files, with_content

# Failure reasons, in the order they are tested.
BAD_ENCODING = "bad_encoding"
BAD_JSON = "bad_json"
BAD_FILE_NAME = "bad_file_name"
ROOT_NOT_OBJECT = "root_not_object"
BAD_HISTORY = "bad_history"
BAD_ACTS = "bad_acts"
REASONS = (BAD_ENCODING, BAD_JSON, BAD_FILE_NAME, ROOT_NOT_OBJECT, BAD_HISTORY, BAD_ACTS)

# A history folder holds run files directly; nothing may sit between
# ``history/`` and the file name.
HISTORY_FILE_PATTERN = r"^saves/[^/]+/[^/]+/history/([^/]+)\z"

FILE_COLUMNS = ("path", "account_id", "profile", "file")


def history_file_columns(binary_files: DataFrame) -> DataFrame:
    """The columns of the save-folder file table, from rows of Spark's ``binaryFile`` source."""
    below_saves = F.regexp_extract("path", r"(saves/[^/]+/[^/]+/history/[^/]+)\z", 1)
    parts = F.split(below_saves, "/")
    return binary_files.select(
        below_saves.alias("path"), parts[1].try_cast("bigint").alias("account_id"), parts[2].alias("profile"),
        parts[4].alias("file"), F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"),
        "content")


def history_folder_files(spark: SparkSession, saves_root: str) -> DataFrame:
    """The ``*.run`` files in ``<saves_root>/<account>/<profile>/history/``, as the file table has them.

    Whatever the folder itself is called, paths start with ``saves``.  Names are taken
    as they are, also those that start with ``.`` or ``_``.  ``size`` is the number of
    bytes read.
    """
    files = with_content(list_history_files(spark, saves_root), saves_root)
    return files.select(
        F.concat_ws("/", F.lit("saves"), "account", "profile", F.lit("history"), "file").alias("path"),
        F.col("account").try_cast("bigint").alias("account_id"), "profile", "file",
        F.octet_length("content").cast("bigint").alias("size"), "modified_at", "content")


def decode_utf8(content) -> Column:
    """Bytes as UTF-8 text, or NULL when they are not valid UTF-8.

    Nothing is trimmed: a byte-order mark stays in the text as U+FEFF.
    """
    text = (F.col(content) if isinstance(content, str) else content).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_history_run_file(path="path", file="file") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    f = F.col(file) if isinstance(file, str) else file
    return f.endswith(RUN_SUFFIX) & (F.regexp_extract(p, HISTORY_FILE_PATTERN, 1) == f)


def candidates(files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per candidate run file: path, account_id, profile, file, raw.

    Zero-byte files are kept (their text is empty).  ``extra`` names further
    columns of the file table to carry along (e.g. size, modified_at).
    """
    kept = files.where(is_history_run_file()).select(*FILE_COLUMNS, *extra, "content")
    return kept.select(*FILE_COLUMNS, *extra, decode_utf8("content").alias("raw"))


def _empty_array() -> Column:
    return F.parse_json(F.lit("[]"))


def _with_history_checks(df: DataFrame) -> DataFrame:
    """Add ``_history_fault`` and ``_acts_fault`` for the ``doc`` column.

    A plain loader reads the last floor's gold with ``history[-1][-1]`` and
    ``player_stats[0]``; that raises when the history is a non-empty object, a
    non-zero number or true, when the last act ends in a non-object floor, or
    when that floor's ``player_stats`` is truthy but not an array starting
    with an object.  ``len(acts)`` raises for null, numbers and booleans.
    """
    # Nearly every history ends in a floor with a first player state, which is no fault.
    # This sees it without copying the history; only the others are taken apart.
    acts = F.try_variant_get("doc", "$.map_point_history", "array<array<struct<player_stats: array<struct<player_id: boolean>>>>>")
    last_floor = F.try_element_at(F.try_element_at(acts, F.lit(-1)), F.lit(-1))
    st = J.staged(
        df,
        ("_h", F.when(F.get(last_floor["player_stats"], F.lit(0)).isNull(), J.get("doc", "$.map_point_history"))),
        ("_acts_v", J.get("doc", "$.acts")),
        ("_h_arr", J.as_array("_h")),
        ("_h_type", J.json_type("_h", arr=F.col("_h_arr"))),
        ("_acts_type", J.json_type("_acts_v")),
        ("_last_act", F.try_element_at("_h_arr", F.lit(-1))),
        ("_floors", J.as_array("_last_act")),
        ("_last_floor", F.try_element_at("_floors", F.lit(-1))),
        ("_floor_is_obj", J.as_object("_last_floor").isNotNull()),
        ("_stats", F.coalesce(J.get("_last_floor", "$.player_stats"), _empty_array())),
        ("_stats_arr", J.as_array("_stats")),
        ("_stats_type", J.json_type("_stats", arr=F.col("_stats_arr"))),
        ("_first_is_obj", J.as_object(F.try_element_at("_stats_arr", F.lit(1))).isNotNull()),
    )
    floor_fault = (F.when(~F.col("_floor_is_obj"), F.lit(True))
                   .when(F.col("_stats_arr").isNotNull(),
                         (F.size("_stats_arr") > 0) & ~F.col("_first_is_obj"))
                   .otherwise(J.is_truthy("_stats", "_stats_type")))
    history_fault = (F.when(F.col("_h").isNull(), F.lit(False))
                     .when(F.col("_h_arr").isNotNull(),
                           F.when(F.size("_h_arr") == 0, F.lit(False))
                           .when(F.col("_floors").isNull() | (F.size("_floors") == 0), F.lit(False))
                           .otherwise(floor_fault))
                     .when(F.col("_h_type") == J.TYPE_STR, F.lit(False))
                     .otherwise(J.is_truthy("_h", "_h_type")))
    acts_fault = F.coalesce(
        F.col("_acts_type").isin(J.TYPE_NONE, J.TYPE_INT, J.TYPE_FLOAT, J.TYPE_BOOL), F.lit(False))
    return st.withColumn("_history_fault", history_fault).withColumn("_acts_fault", acts_fault)


def classify(cands: DataFrame, text_col: str = "raw", file_col: str = "file") -> DataFrame:
    """Parse each candidate once and tag its first failure reason.

    Adds ``doc`` (VARIANT, NULL when the text is not exactly one JSON value)
    and ``reason`` (NULL for an accepted run).  The parse runs inside a
    generator so that filters on ``doc`` or ``reason`` cannot be pushed below
    it and re-run the parse.
    """
    parsed = cands.select("*", F.inline(F.array(F.struct(
        J.parse_single_value(F.col(text_col)).alias("_wrapped")))))
    single = J.is_single("_wrapped")
    staged = parsed.select(*cands.columns, single.alias("_single"),
                           F.when(single, J.single_element("_wrapped")).alias("doc"))
    checked = _with_history_checks(staged)
    reason = (F.when(F.col(text_col).isNull(), F.lit(BAD_ENCODING))
              .when(~F.col("_single"), F.lit(BAD_JSON))
              .when(stem_seconds(file_col).isNull(), F.lit(BAD_FILE_NAME))
              .when(~J.starts_as_object(F.col(text_col)), F.lit(ROOT_NOT_OBJECT))
              .when(F.col("_history_fault"), F.lit(BAD_HISTORY))
              .when(F.col("_acts_fault"), F.lit(BAD_ACTS)))
    return J.fence(checked, cands.columns, {"doc": F.col("doc"), "reason": reason})


def is_profiled(text_col: str = "raw") -> Column:
    """Readable documents with an object root, whatever their name or content faults."""
    return F.col("doc").isNotNull() & J.starts_as_object(F.col(text_col))


def accepted_documents(files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted runs: path, account_id, profile, file, extra columns, raw, doc."""
    return classify(candidates(files, extra)).where(F.col("reason").isNull()).drop("reason")


def profiled_documents(files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every candidate that is valid UTF-8, exactly one JSON value and an object."""
    staged = candidates(files, extra).select(
        "*", F.inline(F.array(F.struct(J.parse_single_value(F.col("raw")).alias("_wrapped")))))
    single = J.is_single("_wrapped")
    return (staged
            .select(*FILE_COLUMNS, *extra, "raw",
                    F.when(single, J.single_element("_wrapped")).alias("doc"))
            .where(is_profiled()))


def failed_files(files: DataFrame) -> DataFrame:
    """Candidates that cannot be loaded: path, file, reason."""
    return (classify(candidates(files))
            .where(F.col("reason").isNotNull())
            .select("path", "file", "reason"))
