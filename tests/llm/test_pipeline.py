"""The corpus pipeline over the small test tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_in_order(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").cache()
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf001)
        if name != "source mix":
            assert result.schema.names == docs.schema.names
        docs = result.cache()
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0.5 * counts[0]
    assert docs.select("doc_id").distinct().count() == counts[4]


def test_run(spark, odd):
    mix = corpus_pipeline.run(spark, odd)
    assert mix.where(F.col("mix_position").isNull()).count() == 0 and mix.count() > 0
