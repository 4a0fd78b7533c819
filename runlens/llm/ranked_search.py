"""Rank documents for search texts by the words they share, best first.

The index is built where the documents are read: each task turns stretches of its
rows into shards, with the places of every term in compressed blocks.  A block
also says how high a term can score in it.  A search text starts with its rarest
terms.  Once the terms left can't lift a new document into the best ten, they only
score the candidates found so far, and blocks that can't lift a candidate far
enough are never unpacked.  The best of all shards are merged at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.session import scratch_path, ship_package, store_table

SHARD_TERMS = 3_000_000  # terms, with repeats, after which a shard is closed
BLOCK = 128  # documents in a block
ITEM_BLOCK = 1000  # mean search texts that a task works on
SATURATION = 8  # in tenths of the mean length's weight: how soon repeats of a term stop to count

# One row per shard and term, and one per shard without a term, which has its documents.
INDEX_TYPE = ("shard long, term string, found long, last array<int>, most array<int>, shortest array<int>, "
              "ends array<int>, postings binary, doc_ids array<long>, lengths array<int>")

# Letters and digits of ASCII, and all else beyond it, make up terms; only A-Z are lower-cased.
_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def split_terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, with repeats."""
    return (text or b"").translate(_LETTERS).split()


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers as bytes, seven bits in each, and where each number ends."""
    sizes = np.ones(len(values), np.int64)
    for bits in (7, 14, 21, 28):
        sizes += values >> bits > 0
    ends = np.cumsum(sizes)
    data = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for byte in range(int(sizes.max(initial=0))):
        rows = np.flatnonzero(sizes > byte)
        data[ends[rows] - sizes[rows] + byte] = (values[rows] >> 7 * byte & 127) | np.where(sizes[rows] > byte + 1, 128, 0)
    return data, ends


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` put into bytes."""
    last = data < 128
    starts = np.flatnonzero(np.append(True, last[:-1]))[:np.count_nonzero(last)]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts) if len(data) else np.zeros(0, np.int64)


def build_shard(shard: int, ids: list[int | None], texts: list[np.ndarray], names: list[bytes]) -> pa.RecordBatch:
    """The index of some documents that have a term each, as rows of INDEX_TYPE; texts hold numbers of ``names``."""
    lengths = np.array([len(terms) for terms in texts], np.int64)
    keys = np.concatenate(texts) * np.int64(len(ids))
    keys += np.repeat(np.arange(len(ids)), lengths)
    keys, times = np.unique(keys, return_counts=True)
    term, doc = keys // len(ids), keys % len(ids)
    first = np.flatnonzero(np.append(True, term[1:] != term[:-1]))  # of each term
    place = np.arange(len(doc)) - np.repeat(first, np.diff(np.append(first, len(doc))))
    gap = np.diff(doc, prepend=-1)
    gap[first] = doc[first] + 1
    data, ends = pack(np.stack([gap, times], axis=1).ravel())
    ends = np.append(0, ends[1::2])  # byte at which each document's entry begins
    block = np.flatnonzero(place % BLOCK == 0)
    block_end = np.append(block[1:], len(doc))
    bounds = np.append(np.searchsorted(block, first), len(block)).astype(np.int32)
    term_start = np.repeat(ends[first], np.diff(bounds))

    def per_term(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(bounds, bounds[-1])), pa.array(values.astype(np.int32)))

    byte = np.concatenate([ends[first], [len(data)] * 2]).astype(np.int64)
    no_list = [None] * len(names)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(names) + 1, shard)),
        pa.array([*map(bytes.decode, names), None], pa.string()),
        pa.array(np.append(np.diff(np.append(first, len(doc))), len(ids))),
        per_term(doc[block_end - 1]), per_term(np.maximum.reduceat(times, block)),
        per_term(np.minimum.reduceat(lengths[doc], block)), per_term(ends[block_end] - term_start),
        pa.Array.from_buffers(pa.large_binary(), len(names) + 1, [None, pa.py_buffer(byte), pa.py_buffer(data)]).cast(pa.binary()),
        pa.array([*no_list, ids], pa.list_(pa.int64())), pa.array([*no_list, lengths.tolist()], pa.list_(pa.int32())),
    ], [field.split()[0] for field in INDEX_TYPE.split(", ")])


def index_documents(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """An index of the documents that have a term, in shards; see INDEX_TYPE."""
    ship_package(spark)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        names: defaultdict[bytes, int] = defaultdict(count().__next__)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                terms = split_terms(text.as_py())
                if terms:
                    ids.append(doc_id)
                    texts.append(np.fromiter(map(names.__getitem__, terms), np.int32, len(terms)))
                    size += len(terms)
                if size >= SHARD_TERMS:
                    yield build_shard(shard, ids, texts, [*names])
                    shard, ids, texts, size = shard + 1, [], [], 0
                    names.clear()
                    names.default_factory = count().__next__
        if ids:
            yield build_shard(shard, ids, texts, [*names])

    return documents.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(build, INDEX_TYPE)


class Postings:
    """One term's documents in a shard, and how high it can score in each block of them."""

    def __init__(self, weight: int, last: np.ndarray, most: np.ndarray, shortest: np.ndarray, ends: np.ndarray,
                 data: bytes, shard: Shard):
        self.weight, self.last, self.ends, self.shard = weight, last, ends, shard
        self.data = np.frombuffer(data, np.uint8)
        self.block_bounds = shard.score(weight, most, shard.damping(shortest))
        self.bound = int(self.block_bounds.max())

    def scores(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores for this term, in all blocks or in those given."""
        if blocks is None:
            blocks = np.arange(len(self.ends))
            data = self.data
        else:
            data = np.concatenate([self.data[self.ends[b - 1] if b else 0:self.ends[b]] for b in blocks.tolist()])
        doc, times = unpack(data).reshape(-1, 2).T
        # The first gap of a block counts from the block before it, which may be left out.
        doc = doc.copy()
        before = np.append(-1, self.last)[blocks]
        doc[::BLOCK] += before - np.append(0, self.last[blocks[:-1]])
        doc = np.cumsum(doc)
        return doc, self.shard.score(self.weight, times, self.shard.damp[doc])


class Shard:
    """Documents of a shard, with what their lengths do to scores."""

    def __init__(self, ids: list[int | None], lengths: np.ndarray, documents: int, terms: int):
        self.ids = np.array([np.iinfo(np.int64).max if i is None else i for i in ids], np.int64)
        self.missing = np.array([i is None for i in ids])
        self.documents, self.terms = documents, terms
        self.damp = self.damping(lengths)

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        return 10 + (90 * lengths.astype(np.int64) * self.documents) // self.terms

    @staticmethod
    def score(weight: int, times: np.ndarray, damp: np.ndarray) -> np.ndarray:
        times = times.astype(np.int64)
        return weight * ((1_000_000_000 * times) // (1000 * times + SATURATION * damp))

    def best(self, postings: list[Postings], size: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``size`` documents with the highest scores, and more if the last ones are equal."""
        postings = sorted(postings, key=lambda p: -p.bound)
        ahead = np.cumsum([p.bound for p in postings][::-1])[::-1].tolist()[1:] + [0]  # most that later terms can add
        total = np.zeros(len(self.ids), np.int64)
        candidates, limit = None, 0
        for term, rest in zip(postings, ahead):
            if candidates is None:
                doc, score = term.scores()
                total[doc] += score
            else:
                # Where a candidate would stand in this list; most blocks need not be unpacked.
                block = np.searchsorted(term.last, candidates)
                bound = np.append(term.block_bounds, 0)[block]
                keep = total[candidates] + bound + rest >= limit
                candidates, block = candidates[keep], block[keep]
                needed = np.unique(block[block < len(term.last)])
                if len(needed):
                    doc, score = term.scores(needed)
                    total[doc] += score
            scores = total if candidates is None else total[candidates]
            if len(scores) > size:
                limit = int(np.partition(scores, len(scores) - size)[len(scores) - size])
            if candidates is None and rest < limit:
                candidates = np.flatnonzero(total + rest >= limit)
        found = np.flatnonzero(total) if candidates is None else candidates[total[candidates] > 0]
        found = found[total[found] >= limit]
        order = np.lexsort((self.missing[found], self.ids[found], -total[found]))[:size]
        return found[order], total[found[order]]


def _search_shard(lists: pa.Table, wanted: pa.Table, documents: int, terms: int, size: int) -> pa.Table:
    """The best documents of a shard for each search text."""
    names = lists.column("term").to_pylist()
    own = names.index(None)
    shard = Shard(lists.column("doc_ids")[own].as_py(), np.array(lists.column("lengths")[own].as_py()), documents, terms)
    weights = lists.column("weight").to_pylist()
    arrays = [lists.column(c).combine_chunks() for c in ("last", "most", "shortest", "ends", "postings")]
    postings = {name: Postings(weights[row], *(a[row].values.to_numpy(False) for a in arrays[:4]), arrays[4][row].as_py(), shard)
                for row, name in enumerate(names) if name is not None}
    texts = defaultdict(list)
    for item, term in zip(wanted.column("text_item_id").to_pylist(), wanted.column("text_term").to_pylist()):
        if term in postings:
            texts[item].append(postings[term])
    found = [(item, doc, score) for item, chosen in texts.items()
             for doc, score in zip(*(x.tolist() for x in shard.best(chosen, size)))]
    items, docs, scores = zip(*found) if found else ((), (), ())
    ids = [None if shard.missing[d] else int(shard.ids[d]) for d in docs]
    return pa.table([pa.array(items, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())],
                    ["item_id", "doc_id", "score"])


def _terms(text: Column) -> Column:
    @F.pandas_udf("array<string>")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([[t.decode() for t in {*split_terms(text and text.encode())}] for text in texts], dtype=object)

    return of_batch(text)


def search(spark: SparkSession, index: DataFrame, items: DataFrame, size: int = 10, id_column: str = "item_id",
           text_column: str = "text") -> DataFrame:
    """The ``size`` best documents of an index for each search text.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.  A term's weight falls
    with the documents that hold it; its repeats count less and less, the sooner the
    longer the document is.  Scores are whole numbers, and equal ones are ordered by id,
    null ids last.  Documents that share no weighted term with a text aren't returned.
    Rows that repeat an id are documents of their own; search texts with the same id are
    one text.  ``index`` is read several times, so store it first.
    """
    ship_package(spark)
    documents, terms = index.where("term IS NULL").agg(
        F.coalesce(F.sum("found"), F.lit(0)),
        F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0))).first()
    wanted = store_table(spark, items.select(F.col(id_column).cast("long").alias("item_id"),
                                             F.explode(_terms(F.col(text_column))).alias("term")).distinct(),
                         scratch_path(spark, "search-terms"))
    blocks = wanted.select("item_id").distinct().count() // ITEM_BLOCK + 1
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.sum("found") + 1))).cast("long")
    weights = index.join(wanted.select("term").distinct(), "term").groupBy("term").agg(weight.alias("weight"))
    weights = store_table(spark, weights, scratch_path(spark, "term-weights"))
    lists = (index.join(wanted.select("term", "block").distinct().join(weights, "term"), "term")
             .unionByName(index.where("term IS NULL").withColumns({
                 "weight": F.lit(0).cast("long"), "block": F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))})))
    texts = index.select("shard", "term").join(wanted, "term").select(
        *(F.col(c).alias(f"text_{c}") for c in ("shard", "block", "item_id", "term")))

    def search_shard(lists: pa.Table, wanted: pa.Table) -> pa.Table:
        return _search_shard(lists, wanted, documents, terms, size)

    found = lists.groupBy("shard", "block").cogroup(texts.groupBy("text_shard", "text_block")).applyInArrow(
        search_shard, "item_id long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that are most like each benchmark item."""
    index = store_table(spark, index_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet")),
                        scratch_path(spark, "search-index"))
    return search(spark, index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
