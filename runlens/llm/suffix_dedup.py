"""Remove passages that occur earlier, byte by byte, with a blockwise suffix array.

Sorting every suffix of a corpus is out of reach, so a cover sample of suffixes
stands for the rest: of every passage (100 bytes) one position is sampled, chosen
by the passage's own bytes, so that equal passages have it at the same place.
Suffixes are put in buckets by what their sampled position starts with; buckets
with one suffix cannot hold a repetition and are left out.  A task sorts one
bucket at a time: it ranks the sampled suffixes first, and tells other suffixes
apart by the few bytes before their sampled position and then by its rank.
Memory thus depends on the size of a bucket, not of the corpus.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import scratch_path, ship_package, store_table

PASSAGE = 100  # bytes
GRAM = 24  # bytes that a sampled position is chosen and put in buckets by
REACH = PASSAGE - GRAM  # bytes of a passage that can lie before its sampled position
BUCKET_ROWS = 50_000  # mean rows that a task sorts at once
CROWDED = 5_000  # occurrences beyond which a bucket is split by whole passages
PIECE = 1 << 24  # bytes of a text that are sampled at once

KEY = ["doc_id", "digest"]
RESULT_TYPE = "struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string>"


def sample_text(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions of a text: bucket, position, and first and last passage start that each covers."""
    found = [_sample_piece(np.frombuffer(data[at:at + PIECE + PASSAGE - 1], np.uint8), at)
             for at in range(0, max(0, len(data) - PASSAGE + 1), PIECE)]
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(map(np.concatenate, zip(*found)))


def _sample_piece(codes: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
    words = codes.astype(np.uint64)
    for width in (1, 2, 4):  # eight bytes from each position on, as one number
        words = words[:-width] | (words[width:] << np.uint64(8 * width))
    grams = words[:-16] * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(32)
    grams += words[8:-8]
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    grams += words[16:]
    grams *= np.uint64(0x94D049BB133111EB)
    grams ^= grams >> np.uint64(32)
    # The smallest hash in a passage is sampled, of equal ones the leftmost.
    place = np.uint64((1 << 25) - 1)
    keys = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    width = REACH + 1
    padded = np.append(keys, np.full(-len(keys) % width, np.uint64(0xFFFFFFFFFFFFFFFF))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - REACH
    sampled = (np.minimum(behind[:count], ahead[REACH:REACH + count]) & place).astype(np.int64)
    first = np.flatnonzero(np.append(True, sampled[1:] != sampled[:-1]))
    last = np.append(first[1:], count) - 1
    at = sampled[first]
    return grams[at].view(np.int64), at + offset, first + offset, last + offset


def earliest_passages(bucket: np.ndarray, doc: np.ndarray, start: np.ndarray, before: np.ndarray, count: np.ndarray,
                      context: list[bytes]) -> pd.DataFrame:
    """Runs of passages (``doc_id``, ``start``, ``count``; ``doc_id`` as in ``doc``) that no earlier row of the same bucket has.

    A row is a sampled position: the first of its ``count`` passages begins at
    ``start``, ``before`` bytes ahead of it, and ``context`` holds all their bytes.
    """
    order = np.lexsort((start + before, doc))
    bucket, doc, start, before, count = (x[order] for x in (bucket, doc, start, before, count))
    context = [context[i] for i in order]
    names = bucket.astype(">i8").view(np.uint8).reshape(-1, 8)

    def ranked(parts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Order of the rows by bucket and part, and how many bytes each shares with the one before it."""
        table = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in parts]), np.uint8).reshape(-1, width)
        table = np.ascontiguousarray(np.hstack([names, table]))
        rank = np.argsort(table.view(f"S{width + 8}").ravel(), kind="stable")
        differs = table[rank[1:]] != table[rank[:-1]]
        shared = np.where(differs.any(axis=1), differs.argmax(axis=1), width + 8)
        return rank, np.append(0, shared) - 8

    after, shared_after = ranked([c[b:b + PASSAGE] for c, b in zip(context, before.tolist())], PASSAGE)
    ahead, shared_ahead = ranked([c[:b][::-1] for c, b in zip(context, before.tolist())], REACH)
    class_after, class_ahead = np.empty(len(doc), np.int64), np.empty(len(doc), np.int64)
    docs, starts = [], []
    for distance in range(REACH + 1):  # bytes of the passage before the sampled position
        rows = np.flatnonzero((distance <= before) & (distance > before - count))
        if not len(rows):
            continue
        class_after[after] = np.cumsum(shared_after < PASSAGE - distance)
        class_ahead[ahead] = np.cumsum(shared_ahead < distance) if distance else np.cumsum(shared_ahead < 0)
        _, earliest = np.unique(class_after[rows] * (len(doc) + 1) + class_ahead[rows], return_index=True)
        rows = rows[earliest]
        docs.append(doc[rows])
        starts.append(start[rows] + before[rows] - distance)
    docs, starts = np.concatenate(docs), np.concatenate(starts)
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    first = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)))
    return pd.DataFrame({"doc_id": docs[first], "start": starts[first], "count": np.diff(np.append(first, len(docs)))})


def _buckets(text: Column) -> Column:
    @F.pandas_udf("array<long>")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([sample_text(t.encode())[0] for t in texts], dtype=object)

    return of_batch(text)


def _samples(text: Column, buckets: Column) -> Column:
    """The sampled positions of a text that lie in one of ``buckets``, with the bytes around them."""
    @F.pandas_udf("array<struct<bucket: long, start: long, before: int, count: int, context: binary>>")
    def of_batch(texts: pd.Series, shared: pd.Series) -> pd.Series:
        rows = []
        for value, names in zip(texts, shared):
            data = value.encode()
            found = sample_text(data)
            keep = np.isin(found[0], names)
            rows.append([{"bucket": b, "start": first, "before": at - first, "count": last - first + 1,
                          "context": data[first:last + PASSAGE]}
                         for b, at, first, last in zip(*(x[keep].tolist() for x in found))])
        return pd.Series(rows, dtype=object)

    return of_batch(text, buckets)


def remaining_text(data: bytes, shared: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text, and in how many runs the rest was removed.

    Passages in ``shared`` buckets are repeated, save those that begin in one of
    the runs given by ``starts`` and ``counts``.
    """
    bucket, _, first, last = sample_text(data)
    keep = np.isin(bucket, shared)
    change = np.zeros(len(data) + 2, np.int32)
    np.add.at(change, first[keep], 1)
    np.add.at(change, last[keep] + 1, -1)
    np.add.at(change, starts, -1)
    np.add.at(change, starts + counts, 1)
    repeated = np.flatnonzero(np.cumsum(change[:len(data)]) > 0)
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + PASSAGE, -1)
    removed = np.cumsum(change[:len(data)]) > 0
    spans = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].sum())
    return np.frombuffer(data, np.uint8)[~removed].tobytes(), spans


def _without_repeats(text: Column, buckets: Column, earliest: Column) -> Column:
    @F.pandas_udf(RESULT_TYPE)
    def of_batch(texts: pd.Series, shared: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for value, names, first in zip(texts, shared, runs):
            data = (value or "").encode()
            left, spans = data, 0
            if names is not None:
                first = [] if first is None else first
                left, spans = remaining_text(data, names, np.array([r["start"] for r in first], np.int64),
                                             np.array([r["count"] for r in first], np.int64))
            rows.append((len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return of_batch(text, buckets, earliest)


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one;
    matches end with the document.  Strings are judged in the texts as given.
    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (removed runs)
    and ``kept_sha256`` of the bytes left, one row per input row.  Null texts count
    as empty.  Ids are whole numbers; rows without an id are neither compared nor
    shortened.  Rows that repeat an id and its text count once, and change alike; texts
    that share an id are ordered by a hash of theirs.
    """
    ship_package(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).withColumn(
        "digest", F.xxhash64("text"))
    known = texts.where("doc_id IS NOT NULL AND octet_length(text) >= " + str(PASSAGE))
    sampled = known.select(*KEY, F.explode(_buckets(F.col("text"))).alias("bucket"))
    # Stored, so that Spark can split the join's partition of a very common bucket.
    sizes = store_table(spark, sampled.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"),
                        scratch_path(spark, "bucket-sizes"))
    shared = store_table(spark, sampled.join(sizes, "bucket").groupBy(*KEY).agg(
        F.collect_set("bucket").alias("buckets"),
        F.collect_set(F.when(F.col("size") > CROWDED, F.col("bucket"))).alias("crowded")),
        scratch_path(spark, "shared-buckets"))
    rows = shared.agg(F.sum(F.size("buckets"))).first()[0] or 0
    samples = (known.join(shared, KEY)
               .select(*KEY, "crowded", F.explode(_samples(F.col("text"), F.col("buckets"))).alias("sample"))
               .select(*KEY, F.array_contains("crowded", F.col("sample.bucket")).alias("is_crowded"), "sample.*"))

    def sort_bucket(batch: pd.DataFrame) -> pd.DataFrame:
        texts = batch[KEY].drop_duplicates().sort_values(KEY, ignore_index=True)
        batch = batch.merge(texts.assign(text=texts.index), on=KEY)
        runs = earliest_passages(*(batch[c].to_numpy(np.int64) for c in ("bucket", "text", "start", "before", "count")),
                                 batch["context"].tolist())
        return texts.iloc[runs["doc_id"]].reset_index(drop=True).join(runs[["start", "count"]])

    sorted_runs = (samples.where("NOT is_crowded")
                   .groupBy(F.pmod("bucket", F.lit(rows // BUCKET_ROWS + 1)).alias("block"))
                   .applyInPandas(sort_bucket, "doc_id long, digest long, start long, count long"))
    earliest = store_table(spark, sorted_runs.unionByName(_earliest_in_crowds(samples.where("is_crowded")))
                           .groupBy(*KEY).agg(F.collect_set(F.struct("start", "count")).alias("earliest")),
                           scratch_path(spark, "earliest-passages"))
    return (texts.join(shared.select(*KEY, "buckets"), KEY, "left").join(earliest, KEY, "left")
            .select("doc_id", _without_repeats(F.col("text"), F.col("buckets"), F.col("earliest")).alias("result"))
            .select("doc_id", "result.*"))


def _earliest_in_crowds(samples: DataFrame) -> DataFrame:
    """The same as sorting a bucket, for buckets too large for one task: grouped by whole passages."""
    place = F.struct(*KEY, "start")
    once = samples.groupBy("count", "context").agg(F.min(place).alias("place"))
    passages = once.select("place", F.posexplode(F.expr(
        f"transform(sequence(0, count - 1), i -> substring(context, i + 1, {PASSAGE}))")).alias("skip", "passage"))
    return (passages.groupBy("passage")
            .agg(F.min(F.struct("place.doc_id", "place.digest", (F.col("place.start") + F.col("skip")).alias("start"))).alias("place"))
            .select("place.*", F.lit(1).cast("long").alias("count")))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of the documents table that occur earlier."""
    return remove_repeated_passages(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
