"""Held-out accuracy of the toxicity scores, and the sentences they point at."""

import random

from pyspark.sql import functions as F

from runlens.llm.toxicity import document_toxicity, toxicity, train_sentence_model


def auc(rows):
    """Chance that a toxic document scores higher than a clean one."""
    toxic = [r.score for r in rows if r.toxic == 1]
    clean = [r.score for r in rows if r.toxic == 0]
    return sum((t > c) + 0.5 * (t == c) for t in toxic for c in clean) / (len(toxic) * len(clean))


def test_held_out_documents(spark, sf01):
    scored = document_toxicity(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("toxic", "score", "predicted").collect()
    right = [r.predicted == r.toxic for r in rows]
    print("auc", auc(rows), "accuracy", sum(right) / len(right))
    assert auc(rows) > 0.95 and sum(right) / len(right) > 0.95


def test_offending_sentence_is_found(spark):
    # The documents and the marker words are made up for the test.
    rng = random.Random(2)
    words = [f"plain{i}" for i in range(300)]
    rows = []
    for i in range(600):
        sentences = [" ".join(rng.choice(words) for _ in range(8)) for _ in range(6)]
        if i % 4 == 0:
            sentences[i % 6] += rng.choice([" grubble", " snorfle"])
        rows.append((i, ". ".join(sentences), int(i % 4 == 0), "z"))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = train_sentence_model(spark, table, table.select("doc_id", "toxic"))
    odd = [(-1, None, 0, None), (-2, "", 0, None), (-3, "İ. Grubble İ! x", 1, None), (None, "word. " * 50000, 0, None)]
    scored = table.unionByName(spark.createDataFrame(odd, table.schema)).withColumn("found", toxicity(F.col("text"), model))
    for row in scored.collect():
        assert (row.found.score >= 0.5) == (row.toxic == 1)
        if row.toxic:
            assert len(row.found.sentences) == 1
            assert any(w in row.found.sentences[0].sentence.lower() for w in ("grubble", "snorfle"))
    assert table.limit(0).select(toxicity(F.col("text"), model)).collect() == []


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = train_sentence_model(spark, docs, labels)
    assert docs.select(toxicity(F.col("text"), model).score).first()[0] < 0.5
