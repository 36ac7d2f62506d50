"""The language of texts, told by a small convolutional network over their bytes.

Filters of several widths slide over a window of bytes; the greatest response of each filter in the
window (max pooling) goes into a softmax over the languages. The network is trained here, in numpy, on
excerpts of labelled texts. A text is judged by all of its windows.

A filter's response is a sum of one weight per byte, so responses to pairs of bytes are looked up in
tables made once from the weights instead of being multiplied out at every place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import corpus_table, map_batches
from tidemark.llm.toxicity import held_out

#: The network is trained on at most so many excerpts of each language, of so many characters. They are
#: drawn from so many parts of a language, each of which gives an equal number.
SAMPLE_TEXTS, EXCERPT, PARTS = 2_000, 600, 16
#: Widths of the filters in bytes, and filters of each width.
WIDTHS, FILTERS = (2, 3, 4), 16
#: Bytes of a window. The last one of a text is filled up with zeros.
WINDOW = 128
STEPS, BATCH, RATE = 900, 128, 0.01
#: Texts, and windows of them, judged at a time.
TEXTS, BLOCK = 64, 32
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights of the filters (a table of bytes by filters for each place) and of the softmax."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def tables(self) -> None:
        """Responses of the filters to every pair of bytes."""
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(65_536, -1)
        two, three, four = (self.filters[w] for w in WIDTHS)
        self.two, self.three = pair(two[0], two[1]), pair(three[0], three[1])
        self.four = pair(four[0], four[1]), pair(four[2], four[3])

    def window_scores(self, windows: np.ndarray) -> np.ndarray:
        """Logarithms of the languages' odds in each of ``windows``, rows of WINDOW bytes."""
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        pooled = np.concatenate([
            self.two.take(pairs, axis=0).max(axis=1),
            (self.three.take(pairs[:, :-1], axis=0) + self.filters[3][2].take(windows[:, 2:], axis=0)).max(axis=1),
            (self.four[0].take(pairs[:, :-2], axis=0) + self.four[1].take(pairs[:, 2:], axis=0)).max(axis=1)], axis=1)
        return np.maximum(pooled, 0) @ self.dense + self.bias

    def judge(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its probability."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        windows = np.maximum(-(-lengths // WINDOW), 1)
        first = np.cumsum(windows) - windows
        padded = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, windows.tolist())), dtype=np.uint8)
        padded = padded.reshape(-1, WINDOW)
        scores = np.concatenate([self.window_scores(padded[i:i + BLOCK]) for i in range(0, len(padded), BLOCK)])
        weights = np.full(len(padded), 1.0)      # the last window counts by what it holds
        weights[first + windows - 1] = (lengths - (windows - 1) * WINDOW) / WINDOW
        weights[first[windows == 1]] = 1.0
        summed = np.add.reduceat(log_softmax(scores) * weights[:, None], first)
        chances = np.exp(log_softmax(summed))
        return [self.languages[i] for i in chances.argmax(axis=1)], chances.max(axis=1)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def fit(texts: list[str], languages: list[str]) -> ByteNetwork | None:
    """Train a network on ``texts`` by gradient descent; None without texts.

    Each step takes a random window, long or short, of some of them.
    """
    if not texts:
        return None
    random, names = np.random.default_rng(0), sorted(set(languages))
    data = [t.encode("utf-8", "replace") for t in texts]
    label = np.array([names.index(x) for x in languages])
    theta = {w: random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    theta["dense"] = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32)
    theta["bias"] = np.zeros(len(names), dtype=np.float32)
    first, second = ({k: np.zeros_like(v) for k, v in theta.items()} for _ in range(2))
    column = np.arange(FILTERS)
    for step in range(1, STEPS + 1):
        chosen = random.integers(0, len(data), BATCH)
        windows = np.zeros((BATCH, WINDOW), dtype=np.uint8)
        for row, at in enumerate(chosen):
            length = WINDOW if random.random() < 0.6 else int(random.integers(4, WINDOW))
            begin = int(random.integers(0, max(len(data[at]) - length, 0) + 1))
            part = np.frombuffer(data[at][begin:begin + length], dtype=np.uint8)
            windows[row, :len(part)] = part
        pooled, places = [], []
        for w in WIDTHS:
            n = WINDOW - w + 1
            response = sum(theta[w][i].take(windows[:, i:i + n], axis=0) for i in range(w))
            places.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, places[-1][:, None, :], axis=1)[:, 0, :])
        pooled = np.maximum(np.concatenate(pooled, axis=1), 0)
        slope = np.exp(log_softmax(pooled @ theta["dense"] + theta["bias"]))
        slope[np.arange(BATCH), label[chosen]] -= 1
        slope /= BATCH
        gradient = {"dense": pooled.T @ slope, "bias": slope.sum(axis=0)}
        back = (slope @ theta["dense"].T) * (pooled > 0)
        for number, w in enumerate(WIDTHS):
            gradient[w] = np.zeros_like(theta[w])
            for i in range(w):                   # only the place of the greatest response counts
                seen = np.take_along_axis(windows, places[number] + i, axis=1)
                np.add.at(gradient[w][i], (seen, column), back[:, number * FILTERS:(number + 1) * FILTERS])
        for k in theta:
            first[k] = 0.9 * first[k] + 0.1 * gradient[k]
            second[k] = 0.99 * second[k] + 0.01 * gradient[k] ** 2
            rate = RATE * (1 - step / (STEPS + 1))
            theta[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return ByteNetwork(names, {w: theta[w] for w in WIDTHS}, theta["dense"], theta["bias"])


def train(documents: DataFrame, size: int = SAMPLE_TEXTS) -> ByteNetwork | None:
    """Fit a network to the labelled rows of ``documents`` (``text, lang``); None if there are none.

    At most ``size`` texts of each language are taken, and of each an excerpt of EXCERPT characters
    from a place that depends on the text.
    """
    labelled = documents.where("lang is not null and text is not null").select("lang", "text")
    order = F.xxhash64("text")
    begin = F.pmod(order, F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    excerpt = labelled.select("lang", order.alias("order"), F.substring("text", begin, F.lit(EXCERPT)).alias("text"))
    part = F.pmod("order", F.lit(PARTS))
    rank = F.row_number().over(Window.partitionBy("lang", part).orderBy("order"))
    sample = excerpt.withColumn("rank", rank).where(F.col("rank") <= size // PARTS).orderBy("lang", "order").toPandas()
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify_languages(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``documents`` (``doc_id, text``).

    The score is the probability of the language. Texts without any letter, and nulls, are ``und``
    with score 0, as are all texts without a network. Repeated rows and null ids are judged like any
    others; other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if network:
            network.tables()
        for batch in batches:
            text = batch.column(1)
            letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            languages = np.full(len(text), UNDETERMINED, dtype=object)
            scores = np.zeros(len(text))
            if network and letters.any():
                found = np.flatnonzero(letters)
                for some in np.array_split(found, 1 + len(found) // TEXTS):
                    if len(some):
                        texts = text.take(pa.array(some)).cast(pa.binary()).to_pylist()
                        languages[some], scores[some] = network.judge(texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).transform(map_batches, judge, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from those that aren't held out."""
    documents = corpus_table(spark, root, "documents")
    found = identify_languages(documents, train(documents.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
