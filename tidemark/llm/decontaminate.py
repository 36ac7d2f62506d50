"""Benchmark passages in training documents, found by spaced seeds that tolerate changed words.

A seed is a mask over neighbouring words: the words at its ones are hashed together, those at its
zeros may be anything. Two masks are used, so that a passage in which every fourth or every fifth
word was replaced still has windows that agree. Hashes of all windows of all documents meet those of
the benchmark in a join; around each hit the two texts are laid side by side and compared word by
word. Words added or left out shift the rest of a passage, so what agrees is counted over all hits of
the same document and item. All work is done by built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import BROADCAST_ROWS, corpus_table, sized, stored, without_ids

SEEDS = ("1110111", "1111011")
#: In the benchmark, also windows without the gap, which agree where a document has one word more.
CLOSED = ("111111", "111111")
#: A document holds an item if it has this share of the item's words, rounded down to whole words,
LEAST_SHARE = 0.7
#: or if so many of them follow each other with less than a third changed.
LEAST_RUN = 20
#: Shorter items are ordinary phrases; those below the length of a seed must be there word for word.
LEAST_WORDS = 4
#: Windows are first compared with the bare hashes of the benchmark, if it has at most so many.
SEED_ROWS = 5_000_000
NOT_IN_WORDS = r"[^\p{L}\p{N}]+"
#: Scripts that put no space between words; each of their characters counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
#: A range that holds them all and is tested far faster.
FAR = r"[\u0E00-\x{3FFFF}]"


def word_hashes(text: Column) -> Column:
    """Hashes of the words of ``text``, in lower case and without punctuation."""
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.when(text.rlike(FAR), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    words = F.split(text, NOT_IN_WORDS)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seed_hits(table: DataFrame, key: str, masks: tuple[str, ...] = SEEDS, first: int = 0) -> DataFrame:
    """``key, at, seed`` for every window of ``table`` (``key, words``); short texts have none.

    Masks are numbered from ``first``; only windows of equally numbered masks have equal seeds.
    """

    def windows(words: Column, number: int, mask: str) -> Column:
        chosen = [i for i, one in enumerate(mask) if one == "1"]
        last = F.size(words) - len(mask)
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda at: F.xxhash64(
            F.lit(number), *[F.get(words, at + i) for i in chosen])))

    return reduce(DataFrame.unionByName, [
        table.select(key, F.posexplode(windows(F.col("words"), number, mask)).alias("at", "seed"))
        for number, mask in enumerate(masks, first)])


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which ``documents`` (``doc_id, text``) hold which items of ``benchmark`` (``item_id, text``).

    Rows with a null id, and items of fewer than LEAST_WORDS words, which can't be told from ordinary
    phrases, are never reported; those of up to six words are where all of them follow each other.
    Null and empty texts hold nothing. Repeated rows count once. Other columns are ignored.

    Returns ``doc_id, item_id, start_word, n_words, n_equal``, a row for each pair found;
    ``start_word`` is that of the place with most equal words, negative where a document begins
    within an item.
    """
    items = stored(benchmark.where("item_id is not null").select(
        F.col("item_id").cast("long").alias("item_id"), word_hashes(F.col("text")).alias("item")))
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), word_hashes(F.col("text")).alias("words"))
    n_words = F.size("item")
    short = n_words.between(LEAST_WORDS, len(SEEDS[0]) - 1)
    lengths = items.where(short).select(n_words.alias("n")).distinct().collect()      # three at most
    whole = tuple("1" * r["n"] for r in sorted(lengths))
    passages = items.where(n_words >= len(SEEDS[0])).withColumnRenamed("item", "words")
    seeds = seed_hits(passages, "item_id").unionByName(seed_hits(passages, "item_id", CLOSED))
    if whole:
        seeds = seeds.unionByName(seed_hits(items.where(short).withColumnRenamed("item", "words"), "item_id", whole, len(SEEDS)))
    seeds = stored(seeds.withColumnRenamed("at", "item_at"))
    windows = seed_hits(texts, "doc_id", SEEDS + whole)
    if seeds.count() > BROADCAST_ROWS:           # most windows go before the others are shuffled
        windows = windows.join(sized(stored(seeds.select("seed").distinct()), SEED_ROWS), "seed", "left_semi")
    places = stored(windows.join(sized(seeds), "seed")
                    .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start_word")).distinct())
    held = stored(places.select("doc_id").distinct())
    found = (texts.join(sized(held), "doc_id", "left_semi").join(places, "doc_id").join(sized(items), "item_id"))

    def same(at: Column, word: Column, shift: int = 0) -> Column:
        place = F.col("start_word") + shift + at
        return F.coalesce(F.when(place >= 0, F.get("words", place)) == word, F.lit(False))

    def agrees(at: Column, word: Column) -> Column:
        """Whether the word and one beside it are here, or both one place on or back."""
        before, after = F.when(at > 0, F.get("item", at - 1)), F.get("item", at + 1)
        return reduce(Column.__or__, [same(at, word, shift) & (same(at - 1, before, shift) | same(at + 1, after, shift))
                                      for shift in (0, -1, 1)])

    def longest(state: Column, same: Column) -> Column:
        run = F.greatest(state["run"] + F.when(same, 1).otherwise(-2), F.lit(0))
        return F.struct(run.alias("run"), F.greatest(state["best"], run).alias("best"))

    compared = found.select(
        "doc_id", "item_id", "start_word", F.size("item").alias("n_words"),
        F.transform("item", lambda word, at: same(at, word)).alias("equal"),
        F.filter(F.transform("item", lambda word, at: F.when(agrees(at, word), at)), F.isnotnull).alias("agreeing"))
    counted = compared.select(
        "doc_id", "item_id", "start_word", "n_words", F.size(F.filter("equal", lambda e: e)).alias("n_equal"),
        F.aggregate("equal", F.struct(F.lit(0).alias("run"), F.lit(0).alias("best")), longest,
                    lambda s: s["best"]).alias("run"), F.explode_outer("agreeing").alias("word"))
    pairs = counted.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("n_equal", "start_word", "n_words")).alias("best"), F.max("run").alias("run"),
        F.size(F.collect_set("word")).alias("n_agreeing"))  # at most the item's words
    return pairs.select(
        "doc_id", "item_id", "best.start_word", "best.n_words",
        F.when(F.col("best.n_words") < len(SEEDS[0]), F.col("best.n_equal")).otherwise(
            F.greatest("best.n_equal", "n_agreeing")).alias("n_equal"), "run").where(
        (F.col("n_equal") >= F.when(F.col("n_words") < len(SEEDS[0]), F.col("n_words")).otherwise(
            F.floor(LEAST_SHARE * F.col("n_words")))) | (F.col("run") >= LEAST_RUN)).drop("run")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold an item of ``benchmark``, all columns kept."""
    return without_ids(documents, stored(find_contamination(documents, benchmark).select("doc_id").distinct()))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return find_contamination(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
