"""Quality rules: counts over the whole text, and line labels from a conditional random field.

A linear-chain conditional random field reads a document's lines in order.
Viterbi decoding marks each line as content or boilerplate, and a document is
kept if at least half of its words stand in content lines.  The field is fitted
on documents labelled good or bad as a whole, whose lines take that label.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.labelled import labelled_sample
from runlens.session import ship_package

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 500  # of either label, at most
TRAINING_LINES = 200  # of one training document
SEQUENCE_LINES = 60  # of one training sequence; longer documents give several
TRAINING_STEPS = 150

_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_UPPER = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
#: Punctuation that prose has little of.
_ODD = bytes(set(string.punctuation.encode()) - set(b".,;:?'\"()-"))
_ENDS = (b".", b"!", b"?", b":", b'"', b"'", b")", "…".encode(), "”".encode(), "。".encode())

VERDICT_TYPE = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, "
                "n_repeat_words: long, content_share: double>")


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs at least twice."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]) * np.uint64(0xBF58476D1CE4E5B9) + codes[2:]
    _, group, count = np.unique(windows, return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    starts = np.flatnonzero(count[group] > 1)
    for offset in range(3):
        inside[starts + offset] = True
    return int(inside.sum())


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and word counts of the lines that have a word, and how many repeat an earlier line."""
    seen: set[bytes] = set()
    rows = []
    sizes = []
    repeats = 0
    for line in text.split(b"\n"):
        stripped = line.strip()
        if not stripped:
            continue
        again = line in seen
        repeats += again
        seen.add(line)
        length, words = len(stripped), len(stripped.split())
        odd = length - len(stripped.translate(None, _ODD))
        upper = length - len(stripped.translate(None, _UPPER))
        digits = length - len(stripped.translate(None, _DIGITS))
        rows.append((1.0, min(1.0, odd / words), min(1.0, odd / length * 5), upper / length, digits / length,
                     again, stripped.endswith(_ENDS), min(1.0, words / 20), min(1.0, length / words / 20)))
        sizes.append(words)
    return np.array(rows, float).reshape(-1, 9), np.array(sizes, float), repeats


@dataclass(frozen=True)
class LineField:
    """A linear-chain conditional random field over lines; state 1 is content."""
    emission: np.ndarray  # of the content state; the boilerplate state scores 0
    transition: np.ndarray

    def content(self, features: np.ndarray) -> np.ndarray:
        """True for the lines that Viterbi decoding marks as content."""
        scores = (features @ self.emission).tolist()
        (stay0, go1), (go0, stay1) = self.transition.tolist()
        boilerplate, content = 0.0, scores[0] if scores else 0.0
        came = []
        for score in scores[1:]:
            came.append((boilerplate + stay0 < content + go0, boilerplate + go1 < content + stay1))
            boilerplate, content = (max(boilerplate + stay0, content + go0),
                                    max(boilerplate + go1, content + stay1) + score)
        state = content >= boilerplate
        path = [state]
        for step in reversed(came):
            state = step[state]
            path.append(state)
        return np.array(path[::-1][:len(scores)], bool)


def labelled_sequences(lines: list[np.ndarray], labels: list[int]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Lines and their labels to train on: each document alone, and good ones between bad ones.

    Only whole documents are labelled, but pages often have boilerplate around their
    content.  The joined documents show what such changes look like.
    """
    good, bad = ([x for x, label in zip(lines, labels) if label == value] for value in (1, 0))
    parts = [[(x[at:at + SEQUENCE_LINES], label)] for x, label in zip(lines, labels) for at in range(0, len(x), SEQUENCE_LINES)]
    for number in range(max(len(good), len(bad))):
        joined = bad[number % len(bad)], good[number % len(good)], bad[(number + 1) % len(bad)]
        parts.append([(x[:SEQUENCE_LINES // 3], label) for x, label in zip(joined, (0, 1, 0))])
    return ([np.concatenate([x for x, _ in part]) for part in parts],
            [np.concatenate([np.full(len(x), label) for x, label in part]) for part in parts])


def fit_line_field(lines: list[np.ndarray], labels: list[np.ndarray]) -> LineField:
    """Maximum likelihood by gradient steps, from sequences of lines with a label for each line."""
    depth = max(len(x) for x in lines)
    features = np.zeros((len(lines), depth, lines[0].shape[1]))
    present = np.zeros((len(lines), depth), bool)
    truth = np.zeros((len(lines), depth), np.int64)
    for row, (x, label) in enumerate(zip(lines, labels)):
        features[row, :len(x)] = x
        present[row, :len(x)] = True
        truth[row, :len(x)] = label
    weights = np.zeros(features.shape[2] + 4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    steps = present[:, 1:]
    expected_moves = np.bincount((2 * truth[:, :-1] + truth[:, 1:])[steps], minlength=4).reshape(2, 2)
    for step in range(1, TRAINING_STEPS + 1):
        move = weights[-4:].reshape(2, 2)
        score = np.stack([np.zeros(present.shape), features @ weights[:-4]], axis=2)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for i in range(1, depth):
            ahead = np.logaddexp.reduce(forward[:, i - 1, :, None] + move, axis=1) + score[:, i]
            forward[:, i] = np.where(present[:, i, None], ahead, forward[:, i - 1])
            j = depth - 1 - i
            behind = np.logaddexp.reduce(move + (score[:, j + 1] + backward[:, j + 1])[:, None, :], axis=2)
            backward[:, j] = np.where(present[:, j + 1, None], behind, backward[:, j + 1])
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        content = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None])
        gap = np.where(present, truth - content, 0.0)
        moves = np.exp(forward[:, :-1, :, None] + move + (score[:, 1:] + backward[:, 1:])[:, :, None, :]
                       - total[:, None, None, None])
        gradient = np.concatenate([np.einsum("dl,dlf->f", gap, features),
                                   (expected_moves - (moves * steps[:, :, None, None]).sum(axis=(0, 1))).ravel()])
        gradient = gradient / present.sum() - 1e-4 * weights
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        weights += 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineField(weights[:-4], weights[-4:].reshape(2, 2))


def train_line_field(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> LineField | None:
    """Fit the field on a bounded sample; None unless both labels occur.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).
    """
    ship_package(spark)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines, marks = [], []
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                features = line_features((text or "").encode())[0][:TRAINING_LINES]
                if len(features):
                    lines.append(features)
                    marks.append(label)
        if len(set(marks)) == 2:
            field = fit_line_field(*labelled_sequences(lines, marks))
            yield pd.DataFrame({"emission": [field.emission], "transition": [field.transition.ravel()]})

    sample = labelled_sample(documents, labels, "quality", TRAINING_DOCUMENTS)
    row = sample.repartition(1).mapInPandas(fit, "emission array<double>, transition array<double>").first()
    return row and LineField(np.array(row.emission), np.array(row.transition).reshape(2, 2))


def text_counts(text: Column, field: LineField | None) -> Column:
    """Counts over a text and the share of its words in content lines, as one struct."""
    def measure(value: str | None) -> tuple:
        data = (value or "").encode()
        words = data.split()
        features, sizes, repeats = line_features(data)
        share = 0.0
        if words:
            share = 1.0 if field is None else float(sizes[field.content(features)].sum() / sizes.sum())
        spaces = len(data) - len(data.translate(None, _SPACE))
        return (len(words), len(value or "") - spaces, len(data) - len(data.translate(None, _SYMBOLS)), repeats,
                repeated_words(words), share)

    @F.pandas_udf(VERDICT_TYPE)
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share"])

    return of_batch(text)


def judge_quality(documents: DataFrame, field: LineField | None, text_column: str = "text") -> DataFrame:
    """Add a struct column ``quality_verdict`` to the documents.

    Its fields: ``n_words`` (runs of anything but ASCII white space), ``word_chars``
    (code points in them), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words in three-word
    windows that occur more than once), ``content_share``, ``base_failed`` (under 50
    words, or over half of them repeated) and ``kept``.  Null and empty texts fail.
    Without a fitted field all lines count as content.
    """
    counted = documents.withColumn("quality_verdict", text_counts(documents[text_column], field))
    verdict = F.col("quality_verdict")
    failed = (verdict.n_words < MIN_WORDS) | (100 * verdict.n_repeat_words > MAX_REPEATED_PERCENT * verdict.n_words)
    return counted.withColumn("quality_verdict", verdict.withField("base_failed", failed).withField(
        "kept", ~failed & (verdict.content_share >= MIN_CONTENT_SHARE)))


def drop_low_quality(documents: DataFrame, field: LineField | None, text_column: str = "text") -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    judged = judge_quality(documents.select(F.struct("*").alias("row"), F.col(text_column).alias("judged_text")),
                           field, "judged_text")
    return judged.where("quality_verdict.kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for every row of the documents table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    field = train_line_field(spark, documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    judged = judge_quality(documents.select("doc_id", "text"), field)
    return judged.select("doc_id", *(f"quality_verdict.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")))
