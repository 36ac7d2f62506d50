"""Very long texts, odd letters and ids, reports against plain patterns, and the pipeline as a chain.

All texts, numbers and credentials are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
from array import array

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import decontaminate, exact_dedup, personal_data, secret_scan, shingles, tokens, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no vocabularies")


def hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [t.encode() for t in texts]
    return shingles.word_hashes(np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([0] + [len(p) for p in parts]))


def test_words_hash_alike_however_texts_are_cut(monkeypatch):
    make = random.Random(4)
    texts = ["".join(make.choices("ab C\n\té", k=make.randint(0, 30))) for _ in range(200)] + ["x" * 90, "", "é"]
    hashes, owner = hashed(texts)
    assert owner.tolist() == [i for i, t in enumerate(texts) for _ in re.findall(r"[^\x20\x09-\x0D]+", t)]
    for size in (1, 3, 16):
        monkeypatch.setattr(shingles, "CHUNK_BYTES", size)
        assert hashed(texts)[0].tolist() == hashes.tolist()


def test_hashing_a_long_text_needs_little_memory_beyond_its_words():
    data = np.frombuffer(b"some words " * 1_800_000, dtype=np.uint8)
    tracemalloc.start()
    hashes, owner = shingles.word_hashes(data, np.array([0, len(data)]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(hashes) == 3_600_000
    assert most < 8 * 8 * len(hashes)            # a few numbers a word, nothing for each letter


@needs_tokenizers
def test_token_ids_of_letters_that_grow_in_lower_case():
    from tokenizers import Tokenizer

    file, make = os.path.join(TOKENIZERS, "word_bpe_49k.json"), random.Random(8)
    tokenizer, encode = Tokenizer.from_file(file), tokens.word_encoder(file)
    for _ in range(3_000):
        text = "".join(make.choices("aLİıßŉǰΐẞŸé,. \n'1", k=make.randint(1, 12)))
        assert encode(text) == array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes(), repr(text)


def test_contamination_by_short_items_and_texts_without_spaces(spark):
    benchmark = spark.createDataFrame(
        [(1, "quick brown foxes jump"), (2, "one two three"), (3, "水は零度で氷になります"), (4, "red green blue white black")],
        "item_id long, text string")
    rows = [(10, "see Quick, brown foxes jump!"), (11, "quick brown foxes never jump"), (12, "one two three"),
            (13, "問い:水は零度で氷になります。"), (14, "水は百度で気になる"), (15, "red green blue white"), (16, "red green blue white black")]
    found = decontaminate.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(10, 1), (13, 3), (16, 4)}


def test_contamination_is_the_same_for_a_benchmark_too_large_to_broadcast(spark, monkeypatch):
    make = random.Random(2)
    text = lambda n: " ".join("".join(make.choices("abcdefg", k=5)) for _ in range(n))
    items = [(i, text(20)) for i in range(10)]
    rows = [(i, text(30) + " " + items[i][1] + " " + text(5)) for i in range(5)] + [(9, text(50))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", 10)
    found = decontaminate.find_contamination(documents, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(5)}


def test_dropping_copies_loses_no_text_of_repeated_ids(spark):
    rows = [(5, "A", 1), (5, "B", 2), (3, "B", 3), (7, "c", 4), (7, "C", 5), (None, "B", 6), (None, None, 7), (8, None, 8), (9, "", 9)]
    left = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, `a.b` int"))
    assert left.columns == ["doc_id", "text", "a.b"]
    kept = [tuple(r) for r in left.collect()]
    assert sorted(r[2] for r in kept if r[0] != 7) == [1, 3, 6, 7, 8]
    assert len([r for r in kept if r[0] == 7]) == 1


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_personal(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, holds) in forms.items() for m in re.finditer(pattern, text) if holds(m)]


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    forms = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    found = [(m.start(), at, kind, m.end()) for at, (kind, (pattern, holds)) in enumerate(forms.items())
             for m in re.finditer(pattern, text) if holds(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


PIECES = ["é", " ", "\n", "a@b.c", "x.y@host-1.org", "10.0.0.255", "1.2.3.4.5", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
          "+49 (30) 123-4567", "+1 2", "password=", "Token: '", "hunter22", "api_key", ":", "AKIA" + "Q7" * 8, "0a" * 12, "ff", "-", "."]


@pytest.mark.parametrize("report,plain,name", [
    (personal_data.personal_data_report, plain_personal, "email ip card phone"),
    (secret_scan.secret_report, plain_secrets, "assign access hex")])
def test_reports_equal_plain_patterns(spark, scratch_dir, report, plain, name):
    make = random.Random(6)
    rows = [(i, "".join(make.choices(PIECES, k=make.randint(0, 12)))) for i in range(400)]
    rows += [(400, None), (401, "".join(make.choices(PIECES, k=3_000)))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r["doc_id"]: r for r in report(spark, scratch_dir).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        spans = plain(text or "")
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [got[i][f"n_{kind}"] for kind in name.split()] == [sum(s[0] == kind for s in spans) for kind in name.split()], text
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        assert set(listed) <= set(got[i]["spans"].split(","))


def test_secrets_beside_a_very_long_string_take_seconds(spark):
    make = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    text = "img " + "".join(make.choices(letters, k=1_000_000)) + " password=hunter22"
    begin = time.time()
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s["start"], s["end"]) for s in found["random"]] == [(4, 1_000_004)]
    assert [s["value"] for s in found["assign"]] == ["hunter22"]
    assert time.time() - begin < 60


def toxic_corpus(n: int) -> list[tuple[int, str, int]]:
    """Documents of ordinary words, one in five with a sentence of bad ones."""
    make, rows = random.Random(12), []
    for i in range(n):
        sentences = [" ".join("".join(make.choices("abcdefghijklm", k=6)) for _ in range(8)) for _ in range(5)]
        if i % 5 == 0:
            sentences[make.randrange(5)] = f"you {make.choice(['zorgish', 'vruxing'])} {make.choice(['qwarp', 'xulgar'])} person"
        rows.append((i, ". ".join(sentences) + ".", int(i % 5 == 0)))
    return rows


def test_toxicity_of_documents_kept_from_training(spark):
    rows = toxic_corpus(600)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    documents, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    model = toxicity.train(documents, labels)
    unseen = {r["doc_id"] for r in documents.where(toxicity.held_out(documents["doc_id"])).collect()}
    scored = {r["doc_id"]: r for r in toxicity.score_documents(documents, model).collect()}
    assert 100 < len(unseen) < 200
    assert all(scored[i]["predicted"] == toxic for i, _, toxic in rows if i in unseen)
    assert {r["doc_id"] for r in toxicity.drop_toxic(documents, labels).collect()} == {i for i, _, toxic in rows if not toxic}


@needs_tokenizers
def test_pipeline_drops_what_its_stages_find(spark, scratch_dir):
    rows = [(i, text, toxic) for i, text, toxic in toxic_corpus(400)]
    item = " ".join("".join(random.Random(i).choices("nopqrstuv", k=6)) for i in range(20))
    near = " ".join("".join(random.Random(100 + i).choices("nopqrstuv", k=6)) for i in range(200))
    rows += [(1_000, "Same text", 0), (1_001, "same TEXT", 0), (1_002, near, 0), (1_003, near + " end", 0), (1_004, f"a {item} b", 0),
             (1_005, "", 0), (1_006, None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    table.selectExpr("doc_id", "text", "'en' as lang", "'a' as source", "length(text) as n_chars").write.parquet(f"{scratch_dir}/documents.parquet")
    table.where("doc_id < 1000").select("doc_id", "toxic").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    clean = {i for i, _, toxic in rows if i < 1_000 and not toxic}
    assert packed == clean | {1_000, 1_002, 1_005}
