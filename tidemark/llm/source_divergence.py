"""How far the sources of a corpus differ in their words, language by language.

Terms are cut, lower-cased and counted by Arrow's own functions inside the tasks that read the texts,
so only partial counts are shuffled. These are merged by term and dealt over shards, a table of terms
by sources each, on which divergences are added up. All numbers are integers: shares are in billionths
and rounded down, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import corpus_table, map_batches, stored

#: What separates terms: all of ASCII but its letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A language keeps the terms that so many of its documents hold.
LEAST_DOCUMENTS = 10
SHARE = 1_000_000_000
#: A term is added to counts so many times in every source, so that none has a share of nothing.
PRIOR = 2
TOP_TERMS = 10
#: Texts are cut together up to so many bytes, and counts kept in a task up to so many rows.
CHUNK_BYTES, HELD_ROWS = 4 << 20, 400_000
#: Cells of a shard's table, about: terms times sources.
SHARD_CELLS = 500_000
KEYS = ["lang", "source", "term"]


def term_counts(lang: pa.Array, source: pa.Array, text: pa.Array) -> pa.Table:
    """``lang, source, term, n, documents`` over these texts.

    Every text also begins with an empty term, whose counts are thus the documents of each source.
    """
    words = pc.split_pattern_regex(pc.binary_join_element_wise(".", pc.ascii_lower(text), ""), pattern=SEPARATORS)
    row = pc.list_parent_indices(words)
    codes = {"lang": lang.dictionary_encode(), "source": source.dictionary_encode(),
             "term": pc.list_flatten(words).dictionary_encode()}
    held = pa.table({"row": row, "term": codes["term"].indices}).group_by(["row", "term"]).aggregate([([], "count_all")])
    counts = pa.table({
        "lang": codes["lang"].indices.take(held["row"].combine_chunks()), "term": held["term"],
        "source": codes["source"].indices.take(held["row"].combine_chunks()), "n": held["count_all"]})
    counts = counts.group_by(KEYS).aggregate([("n", "sum"), ("n", "count")])
    named = {key: codes[key].dictionary.take(counts[key].combine_chunks()) for key in KEYS}
    return pa.table(named | {"n": counts["n_sum"], "documents": counts["n_count"]})


def merge_counts(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by(KEYS).aggregate([("n", "sum"), ("documents", "sum")])
    return merged.select([*KEYS, "n_sum", "documents_sum"]).rename_columns([*KEYS, "n", "documents"])


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the texts of a task, merged as often as they fill its memory."""
    held, rows = [], 0
    for batch in batches:
        lang, source, text = (column.cast(pa.string()) for column in batch.columns)
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(text):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, side="right")))
            held.append(term_counts(*(column[at:to] for column in (lang, source, text))))
            rows, at = rows + len(held[-1]), to
            if rows > HELD_ROWS:
                held = [merge_counts(held)]
                rows = len(held[0])
                if rows > HELD_ROWS // 2:
                    yield from held[0].combine_chunks().to_batches()
                    held, rows = [], 0
    if held:
        yield from merge_counts(held).combine_chunks().to_batches()


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + counts * SHARE // totals``, exactly: counts are at most totals, and those below 9 * 10 ** 15."""
    share, rest = np.zeros_like(counts), counts
    for _ in range(3):                           # three decimal places at a time
        share, rest = share * 1000 + rest * 1000 // totals, rest * 1000 % totals
    return share + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def shard_divergences(shard: pa.Table) -> pa.Table:
    """Divergences over the terms of one shard, as ``lang, source, part, item, value``.

    Rows with an empty term list the sources with their totals, and the language's with a null source.
    """
    listed = pc.equal(shard["term"], "")
    totals, counts = shard.filter(listed), shard.filter(pc.invert(listed))
    whole = totals.filter(pc.is_null(totals["source"]))["total"][0].as_py()
    totals = totals.filter(pc.is_valid(totals["source"]))
    sources = totals["source"].combine_chunks()
    terms = counts["term"].combine_chunks().dictionary_encode()
    table = np.zeros((len(terms.dictionary), len(sources)), dtype=np.int64)
    table[terms.indices.to_numpy(), pc.index_in(counts["source"], sources).to_numpy()] = counts["n"].to_numpy()
    p = shares(table + PRIOR, totals["total"].to_numpy()[None, :])
    q = shares(table.sum(axis=1) + PRIOR, np.int64(whole))[:, None]
    source, part, item, value = [], [], [], []
    ratio = np.where((table > 0) & (p > q), gap(p, q), -1)
    names, in_order = terms.dictionary, pc.rank(terms.dictionary).to_numpy()
    for at, name in enumerate(sources.to_pylist()):
        sums = gap(p, p[:, at:at + 1]).sum(axis=0)
        others = np.flatnonzero(np.arange(len(sources)) != at)
        best = np.lexsort((in_order, -ratio[:, at]))[:TOP_TERMS]
        best = best[ratio[best, at] >= 0]
        source += [name] * (len(others) + len(best))
        part += ["pair"] * len(others) + ["term"] * len(best)
        item += sources.take(pa.array(others)).to_pylist() + names.take(pa.array(best)).to_pylist()
        value += sums[others].tolist() + ratio[best, at].tolist()
    return pa.table({"lang": pa.array([shard["lang"][0].as_py()] * len(value), pa.string()), "source": pa.array(source, pa.string()),
                     "part": pa.array(part, pa.string()), "item": pa.array(item, pa.string()),
                     "value": pa.array(value, pa.int64())})


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Compare the sources of ``documents`` (``text, lang, source``) within each language.

    Nulls count as empty text. Terms are runs of letters and of characters beyond ASCII, A-Z in lower
    case; a language keeps those that ``least_documents`` of its documents hold. A source without such
    terms is compared as well, by the prior alone. Repeated rows count each time. Other columns are
    ignored, and an empty table gives an empty result.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the items are the other sources
    and values say how far apart the two are; in part ``term`` they are the terms that tell the source
    from its language best, the first ``TOP_TERMS``.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    parts = texts.transform(map_batches, partial_counts, "lang string, source string, term string, n long, documents long")
    merged = stored(parts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    kept = stored(merged.join(
        merged.groupBy("lang", "term").agg(F.sum("documents").alias("held")).where((F.col("held") >= least_documents) & (F.col("term") != "")),
        ["lang", "term"]).select("lang", "term", "source", "n"))
    sources = merged.where("term = ''").select("lang", "source").join(
        kept.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    known = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    sources = stored(sources.join(known, "lang", "left").select(
        "lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("terms", F.lit(0)).alias("terms")))
    # The language itself counts as a source without a name.
    totals = sources.unionByName(sources.groupBy("lang", "terms").agg(F.sum("n").alias("n")).select(
        "lang", F.lit(None).cast("string").alias("source"), "n", "terms")).select(
        "lang", "source", F.greatest(F.col("n") + PRIOR * F.col("terms"), F.lit(1)).alias("total"))
    cells = sources.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0]
    shards = 1 + (cells or 0) // SHARD_CELLS
    dealt = kept.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int")).withColumn(
        "total", F.lit(None).cast("long"))
    dealt = dealt.unionByName(totals.select(
        "*", F.lit("").alias("term"), F.lit(0).cast("long").alias("n"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1).cast("int"))).alias("shard")))
    found = dealt.groupBy("lang", "shard").applyInArrow(
        shard_divergences, "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def compared_sources(spark: SparkSession, root: str) -> DataFrame:
    """Divergences between all sources of each language, and the terms that mark each source."""
    return source_divergence(corpus_table(spark, root, "documents"))
