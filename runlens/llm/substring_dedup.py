"""Remove passages of words that occur more than once, with a full-text index per shard.

One index over a corpus would not fit a machine.  So of each window of words one
short phrase is sampled, chosen by the window's own words: equal windows have the
same phrase at the same place.  Phrases that occur once are done with.  Around the
others, the words of all windows that a phrase stands for form a passage, and all
passages of a phrase go to the same shard.  A shard holds its passages in an
FM-index and streams them through it; matching statistics tell which windows occur
at a second place.  Shards have about the same size, however large the corpus is: a
phrase with too many different passages is split by the words next to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.fm_index import FmIndex
from runlens.llm.words import split_words, window_minima, word_hashes
from runlens.session import scratch_path, ship_package, store_table

WINDOW = 35  # words
PHRASE = 8  # words that a window is put in a shard by
SHARD_PASSAGES = 20_000  # mean passages of a shard
MOST_PASSAGES = 20_000  # different passages of one phrase, beyond which it is split
PASSAGES_AT_ONCE = 10_000  # passages that a task hands over together

KEY = ["text_a", "text_b"]  # two hashes of a text; equal texts have equal results
PLACE = "text_a long, text_b long, start long"
PART_TYPE = "array<struct<phrase: long, start: long, before: int, words: binary>>"
RESULT_TYPE = "struct<n_words: long, repeated: array<struct<start: long, length: long>>, kept: string>"


def phrase_hashes(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each run of PHRASE (8) words, built by doubling."""
    for width in (1, 2, 4):
        if len(words) <= width:
            return np.zeros(0, np.uint64)
        words = (words[:-width] ^ (words[:-width] >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) + words[width:]
    return (words ^ (words >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def sample_phrases(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sampled phrases: hash, place, and first and last window that each stands for."""
    phrases = phrase_hashes(words)
    places, first, last = window_minima(phrases, window - PHRASE + 1)
    return phrases[places].view(np.int64), places, first, last


def _phrases(text: Column, window: int) -> Column:
    @F.pandas_udf("array<long>")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([sample_phrases(word_hashes(t.encode()), window)[0] for t in texts], dtype=object)

    return of_batch(text)


def _passages(texts: DataFrame, window: int) -> DataFrame:
    """For each of a text's ``phrases``, the words of the windows it stands for, as hashes."""
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple] = []
            for key_a, key_b, text, shared in batch.itertuples(index=False):
                words = word_hashes(text.encode())
                found = sample_phrases(words, window)
                keep = np.isin(found[0], shared)
                rows += [(key_a, key_b, start, phrase, place - start, words[start:last + window].tobytes(), 1)
                         for phrase, place, start, last in zip(*(x[keep].tolist() for x in found))]
                if len(rows) > PASSAGES_AT_ONCE:
                    yield pd.DataFrame(rows)
                    rows = []
            if rows:
                yield pd.DataFrame(rows)

    return texts.mapInPandas(of_batches, f"{PLACE}, phrase long, before int, words binary, times long")


def split_passage(phrase: int, start: int, before: int, data: bytes, core: int, more: int, window: int) -> list[dict]:
    """A passage in up to two parts, named by the ``more`` words after its ``core`` words, or before them.

    Of the words that a window has besides the core, half lie on one side of it, and
    that side decides.  So equal windows stay together.
    """
    words = np.frombuffer(data, np.uint64)
    windows = len(words) - window + 1
    border = min(windows, max(0, before + core + more - window))  # windows from here on have the words after it
    parts = []
    for first, end, near, core_start in ((0, border, before - more, before - more),
                                         (border, windows, before + core, before - border)):
        if first < end:
            name = np.array([phrase, near > before], np.int64).tobytes() + words[near:near + more].tobytes()
            name = int.from_bytes(blake2b(name, digest_size=8).digest(), "little", signed=True)
            parts.append({"phrase": name, "start": start + first, "before": core_start,
                          "words": words[first:end + window - 1].tobytes()})
    return parts


def _parts(passage: list[str], core: int, more: int, window: int) -> Column:
    @F.pandas_udf(PART_TYPE)
    def of_batch(phrase: pd.Series, start: pd.Series, before: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([split_passage(*row, core, more, window) for row in zip(phrase, start, before, words)],
                         dtype=object)

    return of_batch(*passage)


def _different_passages(spark: SparkSession, passages: DataFrame, window: int) -> DataFrame:
    """Equal passages once, with how often they occur; no phrase has more than MOST_PASSAGES of them."""
    done, core = [], PHRASE
    while True:
        place = F.min(F.struct(*KEY, "start")).alias("place")
        passages = store_table(spark, passages.groupBy("phrase", "before", "words").agg(
            F.sum("times").alias("times"), place), scratch_path(spark, "passages"))
        crowds = store_table(spark, passages.groupBy("phrase").count().where(F.col("count") > MOST_PASSAGES).select("phrase"),
                             scratch_path(spark, "crowded-phrases"))
        if core == window or crowds.isEmpty():
            return reduce(DataFrame.unionByName, done, passages)
        done.append(passages.join(crowds, "phrase", "left_anti"))
        more = (window - core + 1) // 2
        parts = _parts(["phrase", "place.start", "before", "words"], core, more, window)
        passages = (passages.join(crowds, "phrase", "left_semi")
                    .select("place.text_a", "place.text_b", "times", F.explode(parts).alias("part"))
                    .select(*KEY, "times", "part.*"))
        core += more


def single_windows(phrase: np.ndarray, times: np.ndarray, words: list[bytes], window: int) -> list[tuple[int, int, int]]:
    """Runs of windows in a shard that occur nowhere else: passage, first window and number of windows."""
    _, group, sizes = np.unique(phrase, return_inverse=True, return_counts=True)
    # A phrase with one passage needs no search: only its own copies can repeat its windows.
    found = [(row, 0, len(words[row]) // 8 - window + 1)
             for row in np.flatnonzero((sizes[group] == 1) & (times == 1)).tolist()]
    rows = np.flatnonzero(sizes[group] > 1)
    sequences = [np.frombuffer(words[row], np.uint64) for row in rows]
    lengths = FmIndex(sequences).repeated_lengths()
    sizes = np.array([len(s) for s in sequences], np.int64)
    starts = np.cumsum(sizes) - sizes
    windows = np.arange(len(lengths)) < np.repeat(starts + sizes - window + 1, sizes)
    single = windows & (lengths < window) & np.repeat(times[rows] == 1, sizes)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], single, [False])).view(np.int8)))
    passage = np.searchsorted(starts, edges[::2], side="right") - 1
    return found + list(zip(rows[passage].tolist(), (edges[::2] - starts[passage]).tolist(),
                            (edges[1::2] - edges[::2]).tolist()))


def remaining_words(text: str | None, phrases: np.ndarray | None, starts: list[int], counts: list[int],
                    window: int) -> tuple[int, list[dict], str]:
    """Number of words, repeated stretches, and the words left, of one text.

    Windows of the given phrases are repeated, save for the runs of windows given.
    """
    words = split_words(text)
    if phrases is None:
        return len(words), [], b" ".join(words).decode()
    name, _, first, last = sample_phrases(word_hashes(text.encode()), window)
    keep = np.isin(name, phrases)
    change = np.zeros(len(words) + 1, np.int32)
    np.add.at(change, first[keep], 1)
    np.add.at(change, last[keep] + 1, -1)
    np.add.at(change, starts, -1)
    np.add.at(change, np.add(starts, counts), 1)
    repeated = np.flatnonzero(np.cumsum(change) > 0)
    change = np.zeros(len(words) + 1, np.int32)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + window, -1)
    removed = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], removed)).view(np.int8))).tolist()
    spans = list(zip(edges[::2], edges[1::2]))
    kept, at = [], 0
    for start, end in spans:
        kept += words[at:start]
        at = end
    return len(words), [{"start": s, "length": e - s} for s, e in spans], b" ".join(kept + words[at:]).decode()


def _remaining(text: Column, phrases: Column, single: Column, window: int) -> Column:
    @F.pandas_udf(RESULT_TYPE)
    def of_batch(texts: pd.Series, shared: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for value, names, alone in zip(texts, shared, runs):
            alone = [] if alone is None else alone
            rows.append(remaining_words(value, names, np.array([r["start"] for r in alone], np.int64),
                                        np.array([r["count"] for r in alone], np.int64), window))
        return pd.DataFrame(rows, columns=["n_words", "repeated", "kept"])

    return of_batch(text, phrases, single)


def find_repeated_passages(spark: SparkSession, documents: DataFrame, text_column: str = "text",
                           window: int = WINDOW) -> DataFrame:
    """Add the passages of each document that occur elsewhere, and what is left without them.

    A window of ``window`` neighbouring words is repeated if the same words also
    start anywhere else, in this document or another; windows are judged on the texts
    as given.  Adds ``n_words``; ``repeated``, the stretches that repeated windows
    cover, as (start, length) in words from 0; and ``kept``, the other words joined by
    single spaces.  Columns of these names are replaced.  All occurrences are reported,
    the first one too.  Every row counts as a document, also if it repeats an id or a
    whole row; null texts have no words.  Words are compared by 64-bit hashes, and
    ``window`` of them in a row must agree.
    """
    if window < PHRASE:
        raise ValueError(f"a window has {PHRASE} words at least")
    ship_package(spark)
    text = F.col(f"row.`{text_column}`")
    rows = documents.select(F.struct("*").alias("row")).withColumns(
        {"text": text, "text_a": F.xxhash64(text), "text_b": F.xxhash64(F.lit(1), text)})
    known = rows.where(F.octet_length("text") >= 2 * window - 1)
    sampled = known.select(*KEY, F.explode(_phrases(F.col("text"), window)).alias("phrase"))
    # Stored, so that Spark can split the join's partition of a very common phrase.
    common = store_table(spark, sampled.groupBy("phrase").count().where("count > 1").select("phrase"),
                         scratch_path(spark, "common-phrases"))
    shared = store_table(spark, sampled.join(common, "phrase").groupBy(*KEY).agg(F.collect_set("phrase").alias("phrases")),
                         scratch_path(spark, "shared-phrases"))
    passages = _different_passages(
        spark, _passages(known.join(shared, KEY).select(*KEY, "text", "phrases"), window), window)
    shards = passages.count() // SHARD_PASSAGES + 1

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        found = single_windows(shard["phrase"].to_numpy(), shard["times"].to_numpy(), shard["words"].tolist(), window)
        row, first, count = (np.array(column, np.int64) for column in (zip(*found) if found else ((), (), ())))
        result = shard[[*KEY, "start"]].iloc[row].reset_index(drop=True)
        return result.assign(start=result["start"] + first, count=count)

    single = (passages.select("phrase", "times", "words", "place.*")
              .groupBy(F.pmod("phrase", F.lit(shards)).alias("shard")).applyInPandas(search, f"{PLACE}, count long")
              .groupBy(*KEY).agg(F.collect_list(F.struct("start", "count")).alias("single")))
    results = store_table(spark, shared.join(single, KEY, "left"), scratch_path(spark, "single-windows"))
    found = rows.join(results, KEY, "left").withColumn(
        "found", _remaining(F.col("text"), F.col("phrases"), F.col("single"), window))
    added = ["n_words", "repeated", "kept"]
    return found.select(*(F.col(f"row.`{c}`") for c in documents.columns if c not in added),
                        *(F.col(f"found.{c}") for c in added))


def documents_without_shared_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in repeated windows, and a digest of the others."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("repeated", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return find_repeated_passages(spark, documents).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
