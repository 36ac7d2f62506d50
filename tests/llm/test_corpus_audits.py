"""The manifest, the comparison of sources and language identification, on rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from tidemark.llm import language_id, merkle, source_divergence

#: ``n`` and ``size`` are extra columns whose names also occur inside the operators.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n int, size string"
ENDINGS = {"en": ["ing", "tion", "ly", "the", "ed"], "de": ["ung", "keit", "sch", "der", "lich"],
           "fr": ["eau", "ment", "é", "que", "oux"], None: ["ing", "ung"]}


def sentence(make: random.Random, lang: str | None, n: int) -> str:
    return " ".join(make.choice("bdfgmnprst") + make.choice("aeiou") + make.choice(ENDINGS[lang]) for _ in range(n))


def corpus() -> list[tuple]:
    make, rows = random.Random(3), []
    for i in range(900):
        lang = make.choices(list(ENDINGS), [600, 150, 9, 1])[0]
        text = sentence(make, lang, make.randint(1, 30)).capitalize()
        rows.append((i, text, lang, make.choice(["a", "b", "É", None, "c"]), len(text)))
    rows += [(2000, None, "en", "a", None), (2001, "", "en", "a", 0), (2002, "12 .", "de", "a", 4), (2003, "x", "it", "a", 1),
             (2004, "中文 " * 20_000, "en", "long", 60_000)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, 7, "s") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark):
    return frame(spark, corpus()).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes``, and the siblings of each of them on every level."""
    siblings, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for node, at in enumerate(place):
            siblings[node] += [n for i, n in enumerate(nodes[at // 8 * 8:at // 8 * 8 + 8]) if i != at % 8]
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        place = [at // 8 for at in place]
    return nodes[0], siblings


def test_manifest_equals_a_tree_in_memory(documents, nothing):
    trees = collections.defaultdict(list)
    for doc_id, text, lang, source, n_chars in sorted(corpus()):
        fields = [doc_id, source, lang, n_chars, text]
        trees[lang].append((doc_id, sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])))
    order = sorted(trees, key=lambda lang: (lang is not None, lang))
    below = {lang: plain_tree([leaf for _, leaf in trees[lang]]) for lang in order}
    root, above = plain_tree([below[lang][0] for lang in order])
    expected = {doc_id: (leaf, below[lang][0], root, below[lang][1][at] + above[i])
                for i, lang in enumerate(order) for at, (doc_id, leaf) in enumerate(trees[lang])}

    manifest = merkle.build_manifest(documents)
    got = {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["path"], r["verified"]) for r in merkle.prove(manifest).collect()}
    assert {i: r[:3] for i, r in got.items()} == {i: r[:3] for i, r in expected.items()}
    assert all("".join(b["before"] + b["after"] for b in got[i][3]) == "".join(e[3]) for i, e in expected.items())
    assert all(r[4] for r in got.values()) and manifest.root() == root
    assert merkle.build_manifest(nothing).root() is None
    assert merkle.prove(merkle.build_manifest(nothing)).count() == 0


def test_manifest_finds_changed_rows_and_takes_repeated_ones(spark):
    from pyspark.sql import functions as F

    rows = [(i, f"Text {i}", "en", None, i) for i in range(70)] + [(None, "no id", None, None, None)] * 2 + [(5, "other", "en", "a", 1)]
    table, shuffled = frame(spark, rows), frame(spark, random.Random(1).sample(rows, len(rows)))
    assert merkle.build_manifest(table).root() == merkle.build_manifest(shuffled).root()
    proofs = merkle.prove(merkle.build_manifest(table, F.when(F.col("doc_id") == 9, "forged").otherwise(F.col("text")))).collect()
    assert len(proofs) == len(rows)
    assert [r["doc_id"] for r in proofs if not r["verified"]] == [9]


def plain_divergence(rows: list[tuple], least: int) -> set[tuple]:
    held, counts = collections.defaultdict(collections.Counter), collections.defaultdict(dict)
    for _, text, lang, source, _ in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        held[lang or ""].update(set(terms))
        counts[lang or ""].setdefault(source or "", collections.Counter()).update(terms)
    found, gap = set(), lambda p, q: (p - q) ** 2 // (p + q)
    for lang, sources in counts.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), collections.Counter()))
        for s in sources:
            pairs = sorted((-sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s)
            terms = sorted((-gap(p[s][t], q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t])[:10]
            found |= {(lang, s, part, item, -value, i + 1) for part, best in (("pair", pairs), ("term", terms))
                      for i, (value, item) in enumerate(best)}
    return found


@pytest.mark.parametrize("cells", [source_divergence.SHARD_CELLS, 50])
def test_source_divergence_equals_plain_sums(documents, nothing, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "SHARD_CELLS", cells)     # one shard, and many
    got = [tuple(r) for r in source_divergence.source_divergence(documents).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(corpus(), 10)
    assert source_divergence.source_divergence(nothing).count() == 0


def test_partial_counts_are_the_same_however_often_they_are_given_out(monkeypatch):
    import pyarrow as pa

    make = random.Random(5)
    texts = [sentence(make, "en", 20) for _ in range(60)]
    batch = pa.record_batch({"lang": ["en"] * 60, "source": ["a", "b"] * 30, "text": texts})

    def totals():
        sums = collections.Counter()
        for part in source_divergence.partial_counts(iter([batch, batch])):
            for row in part.to_pylist():
                sums[row["source"], row["term"]] += row["n"]
                sums[row["source"], row["term"], "documents"] += row["documents"]
        return sums

    at_once = totals()
    monkeypatch.setattr(source_divergence, "CHUNK_BYTES", 500)
    monkeypatch.setattr(source_divergence, "HELD_ROWS", 30)
    assert totals() == at_once and at_once["a", "", "documents"] == 60


def test_shares_of_very_large_counts_are_exact():
    import numpy as np

    counts, total = [2, 10 ** 12 + 7, 8 * 10 ** 15], 8 * 10 ** 15
    assert source_divergence.shares(np.array(counts), np.int64(total)).tolist() == [
        1 + 10 ** 9 * c // total for c in counts]


def test_languages_of_unseen_texts(spark, documents, nothing):
    make = random.Random(11)
    train = [(i, sentence(make, lang, make.randint(3, 60)), lang, None, None) for i in range(400) for lang in ("de", "en", "fr")]
    network = language_id.train(frame(spark, train))
    unseen = [(i, sentence(make, lang, n), lang, None, None) for i, n in enumerate([4, 10, 50, 5_000] * 25) for lang in ("de", "en", "fr")]
    found = language_id.identify_languages(frame(spark, unseen), network).collect()
    right = [r["lang_pred"] == row[2] for r, row in zip(found, unseen)]
    assert sum(right) >= 0.97 * len(right) and all(0 <= r["score"] <= 1 for r in found)

    odd = [(1, None, "en", None, 0), (None, "", "en", None, 0), (3, "12 + 3 = ²", "en", None, 0), (4, "é", None, None, 0)]
    got = [(r["doc_id"], r["lang_pred"]) for r in language_id.identify_languages(frame(spark, odd), network).collect()]
    assert got[:3] == [(1, "und"), (None, "und"), (3, "und")] and got[3][1] in ("de", "en", "fr")
    assert language_id.train(nothing) is None
    assert language_id.identify_languages(nothing, network).count() == 0
    assert {r["lang_pred"] for r in language_id.identify_languages(documents, None).collect()} == {"und"}


def test_a_windows_responses_equal_a_plain_convolution():
    import numpy as np

    network = language_id.fit(["abc def ghi"] * 3 + ["xyz uvw"] * 3, ["a"] * 3 + ["b"] * 3)
    network.tables()
    window = np.frombuffer(b"some text, \xc3\xa9".ljust(language_id.WINDOW, b"\0"), dtype=np.uint8)
    pooled = [max(sum(network.filters[w][i][window[at + i]][f] for i in range(w)) for at in range(len(window) - w + 1))
              for w in language_id.WIDTHS for f in range(language_id.FILTERS)]
    plain = np.maximum(pooled, 0) @ network.dense + network.bias
    assert np.allclose(network.window_scores(window[None, :])[0], plain, atol=1e-4)
