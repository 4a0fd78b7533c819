"""The refreshed model against a full build."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from runlens.operators import model as M
from runlens.plans import model_refresh
from runlens.plans.model import FAILED_FILES, MODEL_TABLES
from runlens.plans.model_refresh import model_table, refresh_model
from runlens.sources import run_files as rf


def _full_build(files) -> dict[str, Counter]:
    accepted = rf.accepted_documents(files)
    built = {name: build(accepted) for name, (build, _) in MODEL_TABLES.items()} | {FAILED_FILES: rf.failed_files(files)}
    return {name: Counter(map(repr, table.collect())) for name, table in built.items()}


def test_refresh_equals_a_full_build(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/run_files.parquet")
    half = F.crc32("path") % 4
    # Files that are added, changed, made unreadable and deleted.
    before = table.where(half != 0)
    after = (table.where(half != 1)
             .withColumn("content", F.when(F.crc32("path") % 7 == 0, F.replace(
                 F.col("content").cast("string"), F.lit('"win":'), F.lit('"won":')).cast("binary"))
                 .when(F.crc32("path") % 11 == 0, F.lit(b"{")).otherwise(F.col("content"))))
    root = str(tmp_path)
    states = [{name: Counter() for name in (*MODEL_TABLES, FAILED_FILES)}]
    for files in (before, after, after, after.limit(0)):
        report = {r["table_name"]: r for r in refresh_model(spark, files, root).collect()}
        states.append(_full_build(files))
        for name, rows in states[-1].items():
            old = states[-2][name]
            assert Counter(map(repr, model_table(spark, root, name).collect())) == rows, name
            assert tuple(report[name])[1:] == (old.total(), rows.total(), (rows - old).total(), (old - rows).total()), name


def test_model_table_has_the_columns_of_a_build(spark, tmp_path):
    assert model_table(spark, str(tmp_path), "runs").columns == list(M.RUNS_COLUMNS)


def test_documents_are_taken_apart_once(spark, tmp_path, monkeypatch):
    seen = str(tmp_path / "seen")

    @F.udf("string")
    def noted(path):
        with open(seen, "a") as log:
            log.write(f"{path}\n")
        return path

    monkeypatch.setattr(model_refresh, "MODEL_TABLES", {"runs": (lambda docs: docs.select("path", noted("path").alias("name")), ("path",))})
    # Made-up files without content that matters.
    files = spark.createDataFrame([(f"saves/1/p/history/{i}.run", 1, "p", f"{i}.run", b"{}") for i in range(1, 9)],
                                  "path string, account_id bigint, profile string, file string, content binary")
    rows = [refresh_model(spark, state, str(tmp_path / "model")).first() for state in (files.where("path < 'saves/1/p/history/7'"), files)]
    assert [tuple(r) for r in rows] == [("runs", 0, 6, 6, 0), ("runs", 6, 8, 2, 0)]
    with open(seen) as log:
        assert sorted(log.read().split()) == sorted(r.path for r in files.collect())
