"""Jobs that build the model tables from the save-folder file table.

Each function takes ``(spark, tables_dir)`` and returns the table as a
DataFrame; ``build_model_job`` writes all of them as Parquet, overwriting.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import model as M
from runlens.operators import timeline
from runlens.session import drop_scratch, scratch_path, store_table
from runlens.sources import run_files as rf
from runlens.sources import tables
from runlens.sources.writers import write_table


def accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.accepted_documents(tables.run_files(spark, tables_dir))


def build_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.runs(accepted(spark, tables_dir))


def build_floor_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.floor_state(accepted(spark, tables_dir))


def build_floor_state_all_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.floor_state_all_players(accepted(spark, tables_dir))


def build_card_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.card_choices(accepted(spark, tables_dir))


def build_cards_gained(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.cards_gained(accepted(spark, tables_dir))


def build_relics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.relics(accepted(spark, tables_dir))


def build_decks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decks(accepted(spark, tables_dir))


def build_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.encounters(accepted(spark, tables_dir))


def player_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.player_mode(accepted(spark, tables_dir))


def run_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each player did in a run, in order, with the HP and gold that resulted."""
    return timeline.run_timeline(accepted(spark, tables_dir))


def run_timeline_job(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    write_table(run_timeline(spark, tables_dir), out_path)


def run_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted runs whose records contradict themselves."""
    return timeline.run_consistency_audit(M.with_run_columns(accepted(spark, tables_dir)))


# Tables of the model: how each is cut from accepted documents, and its key.
MODEL_TABLES = {
    "runs": (M.runs, ("path",)),
    "run_floor_state": (M.floor_state, ("path", "floor")),
    "card_choices": (M.card_choices, ("path", "floor", "player_idx", "choice_idx")),
    "cards_gained": (M.cards_gained, ("path", "floor", "player_idx", "gain_idx")),
    "relics": (M.relics, ("path", "player_idx", "relic_idx")),
    "decks": (M.decks, ("path", "player_idx", "card_idx")),
    "encounters": (M.encounters, ("path", "floor", "room_idx")),
}
FAILED_FILES = "failed_files"


def _table_report(name: str, table: DataFrame, key: tuple[str, ...], known: DataFrame) -> DataFrame:
    """One row: rows, files, keys that repeat and files that ``known`` lacks.

    The rows are spread by path once, which serves both groupings and the join.
    """
    per_file = (table.select(*key).repartition("path").groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
                .groupBy("path").agg(F.sum("copies").alias("rows"), F.count_if(F.col("copies") > 1).alias("repeated")))
    checked = per_file.join(known.select("path", F.lit(1).alias("is_known")), "path", "left")
    return checked.agg(F.lit(name).alias("table_name"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                       F.count(F.lit(1)).alias("files"),
                       F.coalesce(F.sum("repeated"), F.lit(0)).alias("repeated_keys"),
                       F.count_if(F.col("is_known").isNull()).alias("unknown_files"))


def build_model_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write every model table and the failed files below ``out_dir``; return rows and files of each.

    Documents are parsed once and kept in parsed form while the tables are cut
    from them.  The tables are checked as written: a repeated key, or a file that
    the runs table lacks, raises ``ValueError``.
    """
    out = out_dir.rstrip("/")
    parsed_path = scratch_path(spark, "parsed-runs")
    parsed = store_table(spark, rf.classify(rf.candidates(tables.run_files(spark, tables_dir))).drop("raw"), parsed_path)
    for name, (build, _) in MODEL_TABLES.items():
        write_table(build(parsed.where(F.col("reason").isNull())), f"{out}/{name}")
    write_table(parsed.where(F.col("reason").isNotNull()).select("path", "file", "reason"), f"{out}/{FAILED_FILES}")
    drop_scratch(spark, parsed_path)
    written = {name: spark.read.parquet(f"{out}/{name}") for name in (*MODEL_TABLES, FAILED_FILES)}
    reports = [_table_report(name, written[name], key, written["runs"]) for name, (_, key) in MODEL_TABLES.items()]
    reports.append(_table_report(FAILED_FILES, written[FAILED_FILES], ("path",), written[FAILED_FILES]))
    write_table(functools.reduce(DataFrame.unionByName, reports), f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    faults = [row["table_name"] for row in report.where("repeated_keys > 0 OR unknown_files > 0").collect()]
    if faults:
        raise ValueError(f"repeated keys or unknown files in {', '.join(faults)}; see {out}/report")
    return report.select("table_name", "rows", "files")


def build_run_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the whole model in a new folder below the checkpoint root; see :func:`build_model_job`."""
    return build_model_job(spark, tables_dir, scratch_path(spark, "run-model"))
