"""Personal data in texts: known patterns, and what a skip-chain random field adds to them.

Addresses and numbers in their usual forms are found by patterns. The field then labels all words with
digits or an ``@``: neighbours are joined in a chain, and repeated or similar words, however far apart,
by further edges that favour equal labels, so that a value found once is also found where it is
written in an unusual way. Its factors are trained one by one on words that the patterns labelled;
labels are inferred by loopy message passing in each document.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import corpus_table

KINDS = ("email", "ip", "card", "phone")
#: An address is looked for from its ``@`` on, so that long runs of letters are read only once.
MAILBOX = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
NOT_DIGITS = re.compile(r"[^0-9]+")
WORD = re.compile(r"\S+")
#: Words with at least so many digits are alike if the digits are equal; fewer can be equal by chance.
LEAST_ALIKE = 7
#: The field is trained on at most so many documents that hold digits or an @, by the hash of their ids.
SAMPLE_DOCUMENTS = 5_000
#: A label counts from this probability on.
LEAST_PROBABILITY = 0.95
ROUNDS, STEPS, RATE = 10, 150, 0.5

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def email_spans(text: str) -> list[Span]:
    """Leftmost mail addresses that don't overlap."""
    found, free = [], 0                          # free: where the next address may begin
    for match in DOMAIN.finditer(text):
        before = text[max(free, text.rfind("@", free, match.start()) + 1):match.start()]
        size = len(before) - len(before.rstrip(MAILBOX))
        if size:
            found.append(("email", match.start() - size, match.end()))
            free = match.end()
    return found


def known_spans(text: str) -> list[Span]:
    """Matches of the patterns that hold valid values, as ``kind, start, end``."""
    if not TELLING.search(text):
        return []
    found = email_spans(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255
                                                                for p in m.group().split("."))]
    for match in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", match.group())
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 9 <= len(NOT_DIGITS.sub("", m.group())) <= 15]
    return found


class Node(NamedTuple):
    """A word with digits or an ``@``: its place, number among all words, features and keys.

    ``key`` is equal for repeated words; ``alike`` is the mailbox of an address or the digits of a long
    number, and equal for other spellings too.
    """

    start: int
    end: int
    number: int
    features: tuple[str, ...]
    key: str
    alike: str


def nodes(text: str) -> list[Node]:
    """The words that the field labels. Words with either key equal are joined wherever they are."""
    words, found = list(WORD.finditer(text)), []
    for i, word in enumerate(words):
        if TELLING.search(word.group()):
            body = word.group().strip(".,;:!?\"'()[]<>|")
            if not body:
                continue
            start = word.start() + word.group().index(body)
            shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]", "9", body))
            key, digits = body.lower(), NOT_DIGITS.sub("", body)
            mailbox = key.partition("@")[0] if "@" in key else ""
            alike = mailbox + "@" if mailbox else digits if len(digits) >= LEAST_ALIKE else key
            before = words[i - 1].group().lower()[-12:] if i else ""
            found.append(Node(start, start + len(body), i, (
                "all", "shape " + shape[:24], "digits %d" % min(20, shape.count("9")), "dots %d" % min(5, body.count(".")),
                "at" if "@" in body else "no at", "before " + re.sub("[0-9]", "9", before)), key, alike))
    return found


def labels(text: str, words: list[Node], spans: list[Span]) -> list[int]:
    """For each word the number of the first kind of ``KINDS`` whose span it touches; 0 if none."""
    kinds = bytearray(len(text))                 # the kind of each character
    for kind, start, end in reversed(spans):
        kinds[start:end] = bytes([KINDS.index(kind) + 1]) * (end - start)
    return [min(kinds[w.start:w.end].replace(b"\0", b""), default=0) for w in words]


def edges(words: list[Node]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of neighbours, and pairs of successive words with either key equal."""
    chain = [(i, i + 1) for i in range(len(words) - 1) if words[i + 1].number == words[i].number + 1]
    last: dict[tuple[str, str], int] = {}
    skip = []
    for i, word in enumerate(words):
        keys = ("same", word.key), ("alike", word.alike)
        skip += [(at, i) for at in sorted({last[k] for k in keys if k in last})]
        last.update(dict.fromkeys(keys, i))
    return chain, skip


class Field(NamedTuple):
    """Log-potentials: of labels given features, and of labels joined by either sort of edge."""

    weights: dict[str, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray

    def probabilities(self, words: list[Node]) -> np.ndarray:
        """Label probabilities of each word by sum-product message passing."""
        size = len(KINDS) + 1
        own = np.array([sum((self.weights[f] for f in w.features if f in self.weights), np.zeros(size)) for w in words])
        chain, skip = edges(words)
        joined = [(a, b, self.chain) for a, b in chain] + [(a, b, self.skip) for a, b in skip]
        if joined:
            ahead, back = np.array([j[0] for j in joined]), np.array([j[1] for j in joined])
            source, target = np.concatenate([ahead, back]), np.concatenate([back, ahead])
            pair = np.array([j[2] for j in joined])
            pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
            opposite = np.roll(np.arange(len(source)), len(joined))
            sent = np.zeros((len(source), size))
            for _ in range(ROUNDS):
                belief = own.copy()
                np.add.at(belief, target, sent)
                new = np.logaddexp.reduce((belief[source] - sent[opposite])[:, :, None] + pair, axis=1)
                sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
            np.add.at(own, target, sent)
        own = np.exp(own - own.max(axis=1, keepdims=True))
        return own / own.sum(axis=1, keepdims=True)


def fit(texts: list[str]) -> Field:
    """Train the factors on words that the patterns labelled.

    Other spellings share the potentials of repeated words but don't train them: the patterns miss them.
    """
    size = len(KINDS) + 1
    documents = [(w, labels(t, w, known_spans(t))) for t in texts if (w := nodes(t))]
    number: dict[str, int] = {}
    seen: dict[str, int] = defaultdict(int)
    for words, _ in documents:
        for word in words:
            for feature in word.features:
                seen[feature] += 1
    for feature, n in sorted(seen.items()):
        if n >= 3:
            number[feature] = len(number)
    row, column, truth = [], [], []
    pairs = {"chain": np.full((size, size), 0.5), "skip": np.full((size, size), 0.5) + 2 * np.eye(size)}
    for words, given in documents:
        for word, label in zip(words, given):
            known = [number[f] for f in word.features if f in number]
            row += [len(truth)] * len(known)
            column += known
            truth.append(label)
        for name, found in zip(pairs, edges(words)):
            for a, b in found:
                if name == "chain" or words[a].key == words[b].key:
                    pairs[name][given[a], given[b]] += 1
    theta = np.zeros((len(number), size))
    if truth:
        row, column, target = np.array(row), np.array(column), np.eye(size)[truth]
        for _ in range(STEPS):
            score = np.zeros_like(target)
            np.add.at(score, row, theta[column])
            guess = np.exp(score - score.max(axis=1, keepdims=True))
            slope = target - guess / guess.sum(axis=1, keepdims=True)
            gradient = np.zeros_like(theta)
            np.add.at(gradient, column, slope[row])
            theta += RATE * gradient / np.maximum(1, np.bincount(column, minlength=len(number)))[:, None]
    mutual = lambda n: np.log(n * n.sum() / (n.sum(axis=1, keepdims=True) * n.sum(axis=0, keepdims=True)))
    return Field({f: theta[i] for f, i in number.items()}, mutual(pairs["chain"]), mutual(pairs["skip"]))


def added_spans(text: str, known: list[Span], field: Field) -> list[Span]:
    """Words that the field labels and that no known span touches."""
    words = nodes(text) if TELLING.search(text) else []
    free = [not label for label in labels(text, words, known)]
    if not any(free):
        return []
    chance = field.probabilities(words)
    return [(KINDS[p.argmax() - 1], w.start, w.end) for w, p, f in zip(words, chance, free)
            if f and p.argmax() and p.max() >= LEAST_PROBABILITY]


def train(documents: DataFrame, size: int = SAMPLE_DOCUMENTS) -> Field:
    """Train on at most ``size`` of ``documents``, those with the smallest hashes of their ids.

    Hashes above what so many documents need are left out first; otherwise every task would send
    ``size`` texts to the driver.
    """
    telling = F.col("text").rlike("[0-9]{3}|@")
    share = 1.2 * size / max(1, documents.where(telling).count())
    chance = F.xxhash64("doc_id")
    if share < 1:
        documents = documents.where(chance < int(share * 2 ** 64) - 2 ** 63)
    sample = documents.where(telling).select("doc_id", "text").orderBy(chance, "doc_id").limit(size)
    return fit([r["text"] for r in sample.collect()])


def joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1])))


def find_personal_data(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """Personal data of each row of ``documents`` (``doc_id, text``).

    ``field`` comes from ``train``; without it the documents themselves are the sample. Null texts
    count as empty. Repeated rows and null ids are kept; other columns are ignored.

    Returns ``doc_id``, the number of pattern matches of each kind, ``base_sha256`` of their list,
    and ``spans``, the list with those that the field adds (``kind:start:end`` in code points).
    """
    model = field or train(documents)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, spans = [], []
            for text in batch.column(1).to_pylist():
                known.append(known_spans(text or ""))
                spans.append(joined(known[-1] + added_spans(text or "", known[-1], model)))
            counts = [pa.array([sum(s[0] == kind for s in k) for k in known], pa.int64()) for kind in KINDS]
            digests = pa.array([hashlib.sha256(joined(k).encode()).hexdigest() for k in known], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, pa.array(spans, pa.string())],
                                             names=["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(corpus_table(spark, root, "documents"))
