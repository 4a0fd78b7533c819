"""Toxic documents and the sentences that make them so, learned from document labels.

Each sentence gets a probability from its words.  A document is toxic if any
of its sentences is, so its probability combines theirs by noisy-or:
1 - (1 - p1) (1 - p2) ...  A sentence without any word that tells the labels
apart counts as 0, so length alone makes no document toxic.  Fitting the combined value to document labels teaches
the sentence scores which words matter (multiple-instance learning).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.labelled import labelled_sample
from runlens.session import ship_package

TRAINING_DOCUMENTS = 3000  # of either label, at most
FEATURES = 4000  # words and word beginnings that get a weight
PREFIXES = (5, 6, 7, 8)  # lengths of word beginnings, for words with many endings
TRAINING_STEPS = 300
THRESHOLD = 0.5
MISS_COST = 10  # clean documents flagged that weigh as much as one toxic document missed
SCORE_TYPE = "struct<score: double, sentences: array<struct<sentence: string, score: double>>>"

_TOKEN = re.compile(r"\w+|[.!?\n]")
_END = re.compile(r"[.!?\n]")


def word_features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}~" for n in PREFIXES if len(word) > n)]


class SentenceModel(dict):
    """Weight of each word, computed when first met; ends of sentences have none."""

    CACHED_WORDS = 500_000

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__({end: np.nan for end in ".!?\n"})
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        weight = sum(self.weights.get(f, 0.0) for f in word_features(word))
        if len(self) < self.CACHED_WORDS:
            self[word] = weight
        return weight

    def sentence_scores(self, text: str) -> np.ndarray:
        """A probability for every stretch between sentence ends, also empty ones."""
        tokens = _TOKEN.findall(text.lower())
        weights = np.fromiter(map(self.__getitem__, tokens), float, len(tokens))
        ends = np.isnan(weights)
        sums = np.bincount(np.cumsum(ends), np.where(ends, 0.0, weights), int(ends.sum()) + 1)
        return np.where(sums == 0, 0.0, 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30))))

    def judge(self, text: str | None) -> tuple[float, list[dict]]:
        scores = self.sentence_scores(text or "")
        offending = np.flatnonzero(scores >= THRESHOLD)
        sentences = []
        if len(offending):
            # Lower-casing can change the length of a text but not its sentence ends.
            parts = _END.split(text)
            sentences = [{"sentence": parts[i].strip(), "score": float(scores[i])} for i in offending]
        return float(-np.expm1(np.log1p(-scores).sum())), sentences


def fit_sentence_model(documents: Iterable[tuple[str | None, int]], share: float) -> tuple[dict[str, float], float]:
    """Weights and bias from (text, label) pairs; ``share`` is the share of toxic documents at large."""
    words: dict[str, int] = {}
    texts, labels = [], []
    for text, label in documents:
        tokens = _TOKEN.findall((text or "").lower())
        texts.append(np.fromiter((-1 if t in ".!?\n" else words.setdefault(t, len(words)) for t in tokens),
                                 np.int64, len(tokens)))
        labels.append(label)
    truth = np.array(labels)
    names: dict[str, int] = {}
    features = np.full((len(words) + 1, 1 + len(PREFIXES)), -1)
    for word, row in words.items():
        for column, name in enumerate(word_features(word)):
            features[row, column] = names.setdefault(name, len(names))
    # Weigh the features whose share of documents differs most between the labels.
    found = np.zeros((2, len(names) + 1))
    for tokens, label in zip(texts, truth):
        found[label, np.unique(features[np.unique(tokens)])] += 1
    found = found[:, :-1]
    rates = (found + 0.1) / (np.bincount(truth, minlength=2)[:, None] + 0.2)
    common = found.sum(axis=0) >= 3
    distance = np.where(common, (rates[1] - rates[0]) / np.sqrt(rates.mean(axis=0) + 1e-9), 0)
    chosen = np.argsort(-np.abs(distance), kind="stable")[:FEATURES]
    chosen = chosen[distance[chosen] != 0]
    slot = np.full(len(names) + 1, -1)
    slot[chosen] = np.arange(len(chosen))
    # One entry per sentence and feature met in it; sentences are numbered through.
    sentence_of, feature_of, document_of = [], [], []
    count = 0
    for number, tokens in enumerate(texts):
        sentence = count + np.cumsum(tokens < 0)
        slots = slot[features[tokens]]
        place, column = np.nonzero((slots >= 0) & (tokens >= 0)[:, None])
        sentence_of.append(sentence[place])
        feature_of.append(slots[place, column])
        last = int((tokens < 0).sum()) + 1
        document_of.append(np.full(last, number))
        count += last
    sentence_of, feature_of, document_of = map(np.concatenate, (sentence_of, feature_of, document_of))
    toxic_share = MISS_COST * share / (MISS_COST * share + 1 - share)
    prior = np.where(truth == 1, toxic_share / max(1, truth.sum()), (1 - toxic_share) / max(1, (1 - truth).sum()))
    marked = np.zeros(count, bool)
    marked[sentence_of] = True
    weights, bias = np.zeros(len(chosen)), -5.0
    mean, spread = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, TRAINING_STEPS + 1):
        sums = np.bincount(sentence_of, weights[feature_of], count) + bias
        p = np.where(marked, 1 / (1 + np.exp(-np.clip(sums, -30, 30))), 0.0)
        clean = np.bincount(document_of, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts))
        toxic = -np.expm1(clean)
        pull = np.where(truth == 1, (1 - toxic) / np.maximum(toxic, 1e-9), -1.0) * prior
        slope = pull[document_of] * p
        gradient = np.append(np.bincount(feature_of, slope[sentence_of], len(chosen)) - 2e-5 * weights, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        change = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-10)
        weights, bias = weights + change[:-1], bias + change[-1]
    every = list(names)
    return {every[i]: float(w) for i, w in zip(chosen, weights)}, float(bias)


def train_sentence_model(spark: SparkSession, documents: DataFrame, labels: DataFrame,
                         usable: Column | None = None) -> SentenceModel:
    """Fit on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); ``usable`` is a condition on
    its rows.  Unless both labels occur, every text scores 0.
    """
    ship_package(spark)
    known = labels if usable is None else labels.where(usable)
    share = known.agg(F.avg(F.when(F.col("toxic").isin(0, 1), F.col("toxic")))).first()[0]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [pair for batch in batches for pair in zip(batch["text"], batch["label"])]
        if len({label for _, label in rows}) == 2:
            weights, bias = fit_sentence_model(rows, share)
            yield pd.DataFrame({"feature": ["", *weights], "weight": [bias, *weights.values()]})

    sample = labelled_sample(documents, known, "toxic", TRAINING_DOCUMENTS)
    fitted = {r.feature: r.weight for r in sample.repartition(1).mapInPandas(
        fit, "feature string, weight double").collect()}
    return SentenceModel(fitted, fitted.pop("", -20.0))


def toxicity(text: Column, model: SentenceModel) -> Column:
    """Score of a text, and its offending sentences with theirs.

    Null and empty texts score 0 and have none.
    """
    weights, bias = model.weights, model.bias
    built: list[SentenceModel] = []

    @F.pandas_udf(SCORE_TYPE)
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(SentenceModel(weights, bias))
        return pd.DataFrame([built[0].judge(t) for t in texts], columns=["score", "sentences"])

    return of_batch(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every row of the documents table; a fifth of the ids is held out from training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = train_sentence_model(spark, documents, labels, ~held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("result"))
    return scored.select("doc_id", "held_out", "result.score",
                         F.when(F.col("result.score") >= THRESHOLD, 1).otherwise(0).alias("predicted"), "result.sentences")
