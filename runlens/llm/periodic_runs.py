"""Find stretches of text that repeat themselves at once, such as looping generator output.

A run is a stretch of words with a period: words that far apart are equal.  Two
occurrences of the same words, one period apart, give the run away: they can't be
extended to the right (the words after them differ) nor to the left (the words
before them differ), and together they span the whole run.  Such maximal pairs are
read off the tree of common prefixes of the text's sorted suffixes, from the
longest prefixes down.  Each branch keeps its occurrences in text order, in classes
by the word on their left; where branches join, neighbours of different classes
that lie close enough are runs.  No run needs to be extended or compared again.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.words import SuffixOrder, split_words, word_codes
from runlens.session import ship_package

MIN_WORDS = 6
MIN_PERIODS = 4  # how often the period must fit into a run
WORDS_AT_ONCE = 300_000  # words of short texts that are sorted together
RESULT_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def maximal_pairs(codes: np.ndarray, min_words: int, min_periods: int) -> Iterator[tuple[int, int, int]]:
    """Runs in a sequence of codes: start, length and smallest period, in no order."""
    # Of a run's words, all but one period are common to a pair of its occurrences.
    least = max(min_periods - 1, min_words - min_words // min_periods)
    suffixes = SuffixOrder(codes)
    places = suffixes.repeated(least.bit_length() - 1)
    common = np.append(suffixes.shared(places[:-1], places[1:]), 0)[:len(places)]
    left = codes.tolist()  # the class of place i is left[i - 1]
    found = []

    def join(one: list[int], other: list[int], depth: int) -> list[int]:
        """Unite two branches whose occurrences have exactly ``depth`` words in common."""
        large, small = (one, other) if len(one) >= len(other) else (other, one)
        reach = depth // (min_periods - 1)
        before = -1  # the occurrence before this one in its own branch
        for number, place in enumerate(small):
            at = bisect_left(large, place)
            after = small[number + 1] if number + 1 < len(small) else len(left)
            neighbours = []
            if at and large[at - 1] > before:
                neighbours.append((large[at - 1], place))
            if at < len(large) and large[at] < after:
                neighbours.append((place, large[at]))
            for first, second in neighbours:
                period = second - first
                if period <= reach and period + depth >= min_words and left[first - 1] != left[second - 1]:
                    found.append((first, period + depth, period))
            before = place
        for place in small:
            insort(large, place)
        return large

    branches: list[tuple[int, list[int]]] = []
    for place, depth in zip(places.tolist(), common.tolist()):
        occurrences = [place]
        while branches and branches[-1][0] > depth:
            below, others = branches.pop()
            occurrences = join(others, occurrences, below)
        if depth < least:
            continue
        if branches and branches[-1][0] == depth:
            branches[-1] = (depth, join(branches[-1][1], occurrences, depth))
        else:
            branches.append((depth, occurrences))
    return iter(found)


def text_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS,
              min_periods: int = MIN_PERIODS) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, by start and period; places count the text's words from 0."""
    starts = np.cumsum([1, *(len(words) + 1 for words in texts)])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in maximal_pairs(word_codes(texts), min_words, min_periods):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        runs[text].append((start - int(starts[text]), length, period))
    for found in runs:
        found.sort(key=lambda run: (run[0], run[2]))
    return runs


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    kept, at = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, end)
    return b" ".join(kept + words[at:]).decode("utf-8", "surrogatepass")


def _runs_of(text: Column, min_words: int, min_periods: int) -> Column:
    @F.pandas_udf(RESULT_TYPE)
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        rows: list[tuple[list[dict], str]] = []
        waiting: list[list[bytes]] = []
        size = 0

        def finish() -> None:
            for words, runs in zip(waiting, text_runs(waiting, min_words, min_periods)):
                rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], _collapsed(words, runs)))
            waiting.clear()

        for value in texts:
            words = split_words(value)
            if size + len(words) > WORDS_AT_ONCE:
                finish()
                size = 0
            waiting.append(words)
            size += len(words)
        finish()
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return of_batch(text)


def find_periodic_runs(spark: SparkSession, documents: DataFrame, text_column: str = "text",
                       min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Add each document's periodic runs, and its text with every run cut to its first period.

    A run has at least ``min_words`` words and ``min_periods`` (2 or more) times its
    smallest period, and can't be extended on either side.  Adds ``runs``, an array of
    (start, length, period) in words from 0, sorted by start and period, and
    ``collapsed``, the words left, joined by single spaces.  Columns of these names
    are replaced.  Null and empty texts have no runs and collapse to an empty text.
    Each document is worked on by itself, whole, however long it is.
    """
    if min_periods < 2:
        raise ValueError("a run holds its period at least twice")
    ship_package(spark)
    return (documents.withColumn("_found", _runs_of(documents[text_column], min_words, min_periods))
            .withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found"))


def summarise_runs(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the one with most repetitions, and digests.

    ``exponent_milli`` is the length over the period, in thousandths.  ``runs_sha256``
    is taken over a line ``start,length,period`` for each run and ``collapsed_sha256``
    over the collapsed text.  Documents without runs have NULL for the best run.
    """
    found = find_periodic_runs(spark, documents.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    # The runs are sorted, so only a strictly higher exponent replaces the best run so far.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda top, r: F.when(
        r.length * top.period > top.length * r.period, r).otherwise(top))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
