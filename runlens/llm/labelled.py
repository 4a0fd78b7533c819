"""A bounded sample of labelled documents to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label_column: str, per_class: int,
                    usable: Column | None = None) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``per_class`` documents for each label.

    ``usable`` is a condition on ``labels``.  The documents with the smallest
    hashes of their ids are taken, so a sample is the same in every run.  The
    sampled ids number at most twice ``per_class``, few enough to broadcast.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.select(F.col("doc_id").alias("labelled_id"), F.col(label_column).cast("int").alias("label"))
    order = F.xxhash64("labelled_id")
    chosen = [known.where(F.col("label") == value).orderBy(order, "labelled_id").limit(per_class) for value in (0, 1)]
    return (documents.select("doc_id", "text")
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), F.col("doc_id") == F.col("labelled_id"))
            .select("text", "label"))
