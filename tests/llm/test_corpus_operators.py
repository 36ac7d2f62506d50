"""Corpus operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib
from array import array

import numpy as np
import pytest

from tidemark.llm import (decontaminate, exact_dedup, html_text, jaccard_join, packing, personal_data,
                          secret_scan, token_counts, toxicity, warc)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no vocabularies")
SCHEMA = "doc_id long, text string, n int, hash string, count long, `group` string"


def words(seed: int, n: int) -> list[str]:
    make = random.Random(seed)
    return ["".join(make.choices("abcdefghijklm", k=make.randint(2, 8))) for _ in range(n)]


def corpus() -> list[tuple[int | None, str | None]]:
    base, rows = words(1, 120), []
    for i in range(12):                          # near copies, i words changed
        changed = list(base)
        for at in range(i):
            changed[at * 9] = f"new{i}x{at}"
        rows.append((100 + i, " ".join(changed)))
    rows += [(i, " ".join(words(i, 40 + i))) for i in range(5, 15)]
    rows += [(30, "Same text\nhere"), (31, "same TEXT\nhere"), (32, "same text here"), (33, "É a"), (34, "é a")]
    rows += [(40, None), (41, ""), (42, " \t\n"), (43, "one"), (None, "no id"), (44, "x " * 30_000)]
    return rows + [rows[0], rows[-2]]            # repeated rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*r, 1, "h", 2, "g") for r in corpus()], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def test_exact_duplicates(documents, nothing):
    groups = collections.defaultdict(list)
    for i, text in corpus():
        groups[lowered(text)].append(i)
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(documents, "largest").collect()}
    for i, text in corpus():
        group = groups[lowered(text)]
        keep = max((g for g in group if g is not None), default=None)
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, len(group), i == keep)
        assert got[i]["text_sha256"] == hashlib.sha256(lowered(text).encode()).hexdigest()
    left = exact_dedup.drop_exact_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(r["doc_id"] for r in left.where("doc_id is not null").collect()) == sorted(
        min(g) for g in groups.values() if None not in g)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_similar_documents_equal_brute_force(documents, nothing):
    sets = {}
    for i, text in corpus():
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    top = {i: i for i in sets if i is not None}
    for _ in top:
        for a in top:
            for b in top:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.join_similar(documents, 4, 85).collect()}
    assert got == {i: (len(s), top.get(i)) for i, s in sets.items()}
    assert jaccard_join.join_similar(nothing).count() == 0


def test_counts_by_range_bound_what_two_sets_share():
    random = np.random.default_rng(5)
    values = random.integers(0, 2 ** 63, 3000, dtype=np.uint64)
    for n, m, shared in [(0, 0, 0), (1, 1, 1), (1, 1, 0), (3, 5, 3), (200, 250, 200), (900, 2000, 10), (900, 1000, 10)]:
        one, two = values[:n], values[n - shared:n - shared + m]
        most, both = jaccard_join.most_common(*map(jaccard_join.counts_by_range, (one, two)))
        assert both == n + m and shared <= most <= min(n, m)
    assert most < 800                            # sets with little in common are told apart


def test_contamination_with_changed_words(spark, nothing):
    item = words(77, 30)
    changed = [w if i % 5 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(words(2, 50) + changed + words(3, 20))), (2, " ".join(words(4, 300))), (3, None),
            (4, "Well: " + ", ".join(item).upper()), (4, "Well: " + ", ".join(item).upper())]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, "short one"), (11, None), (None, "a")], "item_id long, text string")
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.find_contamination(documents, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_equal"]) for r in found) == [(1, 9, 24), (4, 9, 30)]
    assert sorted(r[0] for r in decontaminate.drop_contaminated(documents, benchmark).select("doc_id").collect()) == [2, 3]
    assert decontaminate.find_contamination(nothing, benchmark).count() == 0


def test_contamination_with_every_fourth_word_changed_or_one_added(spark):
    lengths, rows, expected = (9, 12, 13, 15, 16, 30, 38, 70), [], set()
    items = {n: words(500 + n, n) for n in lengths}
    for n, item in items.items():
        fourth = [w if i % 4 else "other" for i, w in enumerate(item)]
        added = [item[:at] + ["other"] + item[at:] for at in (n // 2, 6, n - 6)]
        dropped = [item[:n // 2] + item[n // 2 + 1:]] if n > 14 else []
        half = item[:n // 2] if n < 40 else []
        for k, passage in enumerate([half, fourth, *added, *dropped]):
            rows.append((n * 10 + k, " ".join(words(n, 40) + passage + words(n + 1, 40))))
            expected |= {(n * 10 + k, n)} if k else set()
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.find_contamination(documents, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


@needs_tokenizers
def test_packing_round_trip(documents, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack(documents, file, capacity=256).collect()
    expected = collections.Counter()
    for i, text in corpus():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for k, start in enumerate(range(0, len(ids), 256)):
            part = ids[start:start + 256]
            expected[i, k, start, len(part), zlib.crc32(array("I", part).tobytes())] += 1
    assert collections.Counter(tuple(p)[:5] for p in pieces) == expected
    filled = collections.defaultdict(list)
    for p in pieces:
        filled[p["sequence_id"]].append((p["offset"], p["length"]))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(filled) <= sum(p["length"] for p in pieces) / 256 * 1.1 + 1
    assert packing.pack(nothing, file).count() == 0


@needs_tokenizers
def test_section_tokens_add_up(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    got, text = collections.Counter(), dict(corpus())
    for r in token_counts.section_tokens(documents.dropDuplicates(["doc_id"]), os.path.join(
            TOKENIZERS, "byte_bpe_50k.tiktoken")).collect():
        got[r["doc_id"]] += r["n_tokens"]
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in text.items()}


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 300
    rows = [(1, "http://a/", long), (2, None, long), (3, "http://b/ü\n", "short"), (4, "u", "short"), (5, "v", None), (None, "w", long)]
    got = {r["page_id"]: r for r in warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 2) if i == 1 else ("response", None))
        assert i == 1 or bytes(got[i]["payload"]) == data


def test_main_text():
    page = ("<html><body><nav><ul><li>Menu</ul></nav><div class='ad'>Buy</div><article><h1>Title &amp; more</h1>"
            "<p><b>First  part<br><p>Second\n part of the text, which is longer.</p><p>No.</p>"
            "<div class='comments'><p>I disagree</p></div><script>var a='<p>';</script></article>"
            "<aside>Also read</aside><footer>&copy; us</footer>")
    assert html_text.main_text(page) == "Title & more\nFirst part\nSecond part of the text, which is longer.\nNo."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "with-nav", "post comments-open"])
def test_main_text_in_a_wrapper_named_after_its_layout(name):
    body = "<p>" + "A long line of the story. " * 9 + "</p>"
    beside = "<div class='sidebar'><p>Latest news</p></div><div id='comments'>" + "<p>I disagree, at length.</p>" * 40 + "</div>"
    text = "Title\n" + "\n".join(["A long line of the story. " * 8 + "A long line of the story."] * 3)
    for tag in ("article", "main", "div"):
        page = f"<body><div class='{name}'><{tag}><h1>Title</h1>{body * 3}</{tag}>{beside}</div><p>Imprint</p></body>"
        assert html_text.main_text(page) == text


def test_main_text_in_a_form_or_open_menu():
    text = "Title\n" + "One long paragraph of the story. " * 9 + "The end."
    title, body = "<h1>Title</h1>", f"<p>{text[6:]}</p>"
    for page in (f"<form><nav><a>Home</a></nav>{title}<div>{body}</div><footer>Imprint</footer></form>",
                 f"<form><label>Search</label><article>{title}{body}</article></form>",
                 f"<nav><a>Home</a><article>{title}{body}</article>",
                 f"<header><h1>Site</h1></header><article><header>{title}<p>By us</p></header>{body}</article>",
                 f"<article>{title}{body}<form><p>Sign up here</p></form></article>"):
        assert html_text.main_text(f"<body>{page}</body>") == text
    assert html_text.main_text("<body><form><p>Name</p><p>Password</p></form></body>") == ""


def test_main_text_keeps_all_sections_of_the_content():
    body = lambda word, n: f"<p>{' '.join([word] * 40)}</p>" * n
    text = lambda word, n: [" ".join([word] * 40)] * n
    for tag in ("article", "div"):
        page = f"<body><p>Home</p><{tag}><h1>Title</h1><div>{body('one', 6)}</div></{tag}><p>Imprint</p></body>"
        assert html_text.main_text(page).split("\n") == ["Title", *text("one", 6)]
        page = f"<body><p>Home</p><{tag}><div>{body('one', 6)}</div><div>{body('two', 2)}</div></{tag}><p>Imprint</p></body>"
        assert html_text.main_text(page).split("\n") == text("one", 6) + text("two", 2)
    page = f"<body><article>{body('one', 6)}</article><article>{body('two', 2)}</article></body>"
    assert html_text.main_text(page).split("\n") == text("one", 6) + text("two", 2)


def test_toxicity_finds_the_sentence():
    make = random.Random(5)                      # invented insults in otherwise random sentences
    plain = lambda n: ". ".join(" ".join(words(make.randint(0, 10 ** 6), 8)) for _ in range(n))
    texts = [plain(4) + (f". you zorgnaff{make.choice('aeiou')} go away" if i % 4 == 0 else "") for i in range(400)]
    model = toxicity.fit(texts, [int(i % 4 == 0) for i in range(400)])
    score, sentence, _ = model.score(plain(5) + ". Such a zorgnaffy! " + plain(3))
    assert score >= toxicity.THRESHOLD and sentence == "Such a zorgnaffy"
    assert max(model.score(t)[0] for t in (None, "", plain(50))) < toxicity.THRESHOLD


def test_personal_data():
    # Numbers and addresses invented for the test; the card number is a common test value.
    text = "é ann@example.com, 10.0.0.256 10.0.0.25 4111 1111 1111 1111; +1 (555) 555-0100"
    assert [(k, text[s:e]) for k, s, e in personal_data.known_spans(text)] == [
        ("email", "ann@example.com"), ("ip", "10.0.0.25"), ("phone", "+1 (555) 555-0100")]
    assert [text[s:e] for k, s, e in personal_data.known_spans("4111 1111 1111 1111") for text in ["4111 1111 1111 1111"]] == ["4111 1111 1111 1111"]


def test_personal_data_in_another_spelling():
    # Numbers and addresses invented for the test: those of telephones have a plus, those of orders don't.
    make = random.Random(4)
    digits = lambda: "1555" + "".join(make.choices("0123456789", k=7))
    field = personal_data.fit([text.replace("#", digits()) for text in ["call +# or +# now", "order # or # came"] * 300])
    number = digits()
    spelled = f"{number[:4]}/{number[4:7]}/{number[7:]}"
    for other, found in ((number, [("phone", spelled)]), (digits(), [])):
        text = f"call +{other} now, that is {spelled} here"
        spans = personal_data.added_spans(text, personal_data.known_spans(text), field)
        assert [(kind, text[start:end]) for kind, start, end in spans] == found
    alike = lambda text: personal_data.edges(personal_data.nodes(text))[1]
    assert alike("555-0100 is 5550100 and 5550100") == [(0, 1), (1, 2)]
    assert alike("Ann.Lee@example.com or ann.lee@mail.example.org") == [(0, 1)]
    assert alike("1-2 is not 12, bob@example.com not ann@example.com") == []


def test_addresses_equal_plain_patterns():
    make = random.Random(3)                      # texts made up of the characters that matter
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(make.choices("ab1_%@@.. -", k=24))
        assert [s[1:] for s in personal_data.email_spans(text)] == [m.span() for m in email.finditer(text)]
        text = "".join(make.choices("0123...  a", k=24))
        assert [m.span() for m in personal_data.IP.finditer(text)] == [m.span() for m in ip.finditer(text)]


def test_personal_data_of_a_very_long_text():
    # An invented text: long runs of letters and digits, and many addresses.
    text = "a" * 400_000 + " " + "1" * 400_000 + " b@c.de" * 20_000
    known = personal_data.known_spans(text)
    assert [k for k, _, _ in known] == ["email"] * 20_000
    assert set(personal_data.labels(text, personal_data.nodes(text), known)) == {0, 1}


def test_personal_data_sample(spark, nothing, monkeypatch):
    taken = []
    monkeypatch.setattr(personal_data, "fit", taken.append)
    table = spark.range(5000).selectExpr("id as doc_id", "concat('call 555 ', id) as text")
    personal_data.train(table, 500)
    personal_data.train(nothing, 500)
    expected = table.selectExpr("text", "xxhash64(doc_id) as h").orderBy("h").limit(500).collect()
    assert taken == [[r["text"] for r in expected], []]


def test_secrets(spark, nothing):
    # Credentials invented for the test.
    rows = [(1, "é password: hunter22 and token=abc"), (2, "AKIA" + "Q7" * 8 + " " + "0a" * 12), (3, None), (None, "x")]
    got = {r["doc_id"]: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["start"], s["end"], s["value"]) for s in got[1]["assign"]] == [(2, 20, "hunter22")]
    assert [(s["start"], s["end"]) for s in got[2]["access"] + got[2]["hex"]] == [(0, 20), (21, 45)]
    assert not got[3]["assign"] and not got[None]["hex"]
    assert secret_scan.find_secrets(nothing).count() == 0


def test_random_strings_without_known_forms(spark):
    # Random strings invented for the test.
    secrets = ["q7Zt0XvB9kLw3RmPx2Nd", "xK4-9vQz_Tj7WbYc2HgR8", "9f3kq0zx7w2vj5bt8m1c", "ZQ7XK2WV9JT4HB6R"]
    plain = ["customerAddressValidator", "MAX_RETRY_ATTEMPTS_ALLOWED", "monthly-report-2024-03-17", "usr/local/share/examples",
             "internationalization", "Geschwindigkeitsbegrenzung"]
    table = spark.createDataFrame([(i, f"see {v} here") for i, v in enumerate(secrets + plain)], "doc_id long, text string")
    got = {r["doc_id"]: [s["value"] for s in r["random"]] for r in secret_scan.find_secrets(table).collect()}
    assert got == {i: [v] if v in secrets else [] for i, v in enumerate(secrets + plain)}
