"""Prepare a corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it left, and the folder of
the other tables.  Its result is written as a table before the next one starts,
so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import decontamination, line_dedup, mixing, quality, simhash
from runlens.session import drop_scratch, scratch_path, store_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules; the line labels are learned from ``labels``."""
    field = quality.train_line_field(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.drop_low_quality(docs, field)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has, and count the characters left."""
    shortened = line_dedup.drop_repeated_lines(docs)
    return shortened.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(spark, docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of ``benchmark``."""
    return decontamination.drop_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in training order, small sources up to twice."""
    return mixing.mix_sources(spark, docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's table goes once the next is written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous = None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        docs = store_table(spark, stage(spark, docs, sf_dir), path)
        if previous:
            drop_scratch(spark, previous)
        previous = path
    return docs
