"""Toxic documents by multiple-instance learning: a document is toxic if one of its sentences is.

Labels exist for documents only. Every sentence gets a logistic score from its words, a document's
score is their noisy-or (1 minus the product of 1 - score), and the word weights are fitted to the
document labels through it. The same weights then point at the offending sentence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import corpus_table, map_batches, sized, stored

#: The classifier is fitted to at most so many labelled documents, taken by the hash of their ids.
SAMPLE_DOCUMENTS = 10_000
#: A word or stem gets a weight if it occurs in so many toxic documents of the sample, and there at
#: least so many standard deviations more often than by chance.
MIN_TOXIC, MIN_DEVIATIONS = 3, 5.5
#: Lengths of the stems that count as features besides whole words.
STEMS = (4, 5)
STEPS, RATE, DECAY = 200, 0.1, 1e-5
#: Features of less weight are left out in the end.
LEAST_WEIGHT = 0.3
#: The score of a document without any known word.
LEAK = 0.01
THRESHOLD = 0.3
SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


def features(words: list[str]) -> set[str]:
    """Words and their stems; a stem ends in ``-``."""
    return set(words).union(w[:n] + "-" for w in words for n in STEMS if len(w) >= n)


class SentenceModel:
    """Scores sentences by the weights of their words and stems."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        self.weights, self.bias = weights, bias
        self.beginnings = {f.rstrip("-")[:min(STEMS)] for f in weights}

    def score(self, text: str | None) -> tuple[float, str | None, float]:
        """The document's score, its worst sentence and that sentence's score."""
        worst, most, clean = None, 0.0, 1 - LEAK
        begin, least = self.beginnings, min(STEMS)
        if not begin.isdisjoint([w[:least] for w in WORD.findall((text or "").lower())]):
            for sentence in SENTENCE_END.split(text):
                known = [self.weights[f] for f in features(WORD.findall(sentence.lower())) if f in self.weights]
                if known:
                    score = 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + sum(known)))))
                    clean *= 1 - score
                    if score > most:
                        worst, most = sentence.strip(), score
        return 1 - clean, worst, most


def telling_features(texts: list[str | None], toxic: np.ndarray) -> dict[str, int]:
    """Numbers for the features that toxic documents hold far more often than others."""
    held = lambda text: features(WORD.findall((text or "").lower()))
    there = Counter(f for text, bad in zip(texts, toxic) if bad for f in held(text))
    there = {f: n for f, n in there.items() if n >= MIN_TOXIC}
    everywhere = Counter(f for text in texts for f in held(text) if f in there)
    share = toxic.mean()
    chosen = sorted(f for f, n in there.items() if n - share * everywhere[f]
                    >= MIN_DEVIATIONS * math.sqrt(share * (1 - share) * everywhere[f]))
    return {f: i for i, f in enumerate(chosen)}


def fit(texts: list[str | None], toxic: list[int]) -> SentenceModel:
    """Fit the weights to document labels by gradient descent through the noisy-or."""
    if len(set(toxic)) < 2:
        return SentenceModel({}, 0.0)
    y = np.array(toxic, dtype=float)
    known = telling_features(texts, y)
    sentence, feature, document = [], [], []
    for at, text in enumerate(texts):
        for part in SENTENCE_END.split((text or "").lower()):
            if found := [known[f] for f in features(WORD.findall(part)) if f in known]:
                sentence += [len(document)] * len(found)
                feature += found
                document.append(at)
    if not known:
        return SentenceModel({}, 0.0)
    sentence, feature, document = map(np.array, (sentence, feature, document))
    theta = np.zeros(len(known) + 1)             # the last is the bias
    theta[-1] = -2.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        z = theta[-1] + np.bincount(sentence, theta[feature], minlength=len(document))
        clean = (1 - LEAK) * np.exp(-np.bincount(document, np.logaddexp(0, z), minlength=len(y)))
        pull = np.where(y == 1, -clean / (1 - clean), 1.0) / len(y)
        slope = pull[document] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(feature, slope[sentence], minlength=len(known)), slope.sum())
        gradient[:-1] += DECAY * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        theta -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)
    return SentenceModel({f: float(theta[i]) for f, i in known.items()
                          if theta[i] >= LEAST_WEIGHT}, float(theta[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("long").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCUMENTS) -> SentenceModel:
    """Fit a model to at most ``size`` labelled documents that aren't held out.

    Rows of ``labels`` (``doc_id, toxic``) without an id or a label are left out; of several labels
    for an id the largest counts. Without labels of both kinds all texts score alike.
    """
    chosen = stored(labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
                    .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    sample = documents.select("doc_id", "text").join(sized(chosen), "doc_id").limit(size).toPandas()
    return fit(sample["text"].tolist(), sample["toxic"].tolist())


def score_documents(documents: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id, score, predicted, sentence, sentence_score`` for each row of ``documents``.

    ``sentence`` is the worst one, null where no word has a weight. Null and empty texts score like
    a sentence without known words. Repeated rows and null ids are scored like any others.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(t.as_py()) for t in batch.column(1)]
            score = np.array([f[0] for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score, pa.float64()), pa.array((score >= THRESHOLD).astype("i4")),
                 pa.array([f[1] for f in found], pa.string()), pa.array([f[2] for f in found], pa.float64())],
                names=["doc_id", "score", "predicted", "sentence", "sentence_score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).transform(map_batches, scores, "doc_id long, score double, predicted int, sentence string, sentence_score double")


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that score as toxic, all columns kept."""
    model, at = train(documents, labels), documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t.as_py())[0] < THRESHOLD for t in batch.column(at)],
                                        pa.bool_()))

    return documents.transform(map_batches, clean, documents.schema)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of documents that aren't held out."""
    documents = corpus_table(spark, root, "documents")
    scored = score_documents(documents, train(documents, corpus_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted",
                         "sentence", "sentence_score")
