"""Exact deduplication: 128-bit content hashes, with the texts themselves compared in groups.

Hashes of all documents are grouped first. Only texts whose hash occurs more than once are read
again and grouped by hash *and* text, so a collision of hashes never merges two texts. Both
groupings combine rows before the shuffle: a text that makes up a third of the corpus reaches its
task as one row per input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import ascii_lower, corpus_table, sized, stored


def exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """For each row of ``documents``, the row that stays for its text.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. ``keep`` says
    whether the ``smallest`` or the ``largest`` ``doc_id`` of a group stays. Other columns are
    ignored. Rows that repeat a ``doc_id`` with the same text count in ``group_size`` and share
    one verdict; a null id stays only where its whole group has null ids. An empty table gives
    an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    texts = documents.select("doc_id", ascii_lower(F.col("text")).alias("text")).select(
        "doc_id", "text", F.unhex(F.md5("text")).alias("hash"))
    hashes = stored(texts.select("doc_id", "hash", F.unhex(F.sha2("text", 256)).alias("sha")))
    repeated = stored(hashes.groupBy("hash").count().where("count > 1").select("hash"))
    groups = stored(
        texts.join(sized(repeated), "hash", "left_semi")
        .groupBy("hash", "text").agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.unhex(F.sha2("text", 256)).alias("sha"), "keep_id", "group_size"))
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return hashes.join(sized(groups), ["hash", "sha"], "left").select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """``documents`` with one row left of each text, all columns kept.

    Rows with a null id stay. Where rows repeat both id and text, one of them stays; where an id has
    several texts, each is judged on its own.
    """
    verdicts = stored(exact_duplicates(documents, keep).where("doc_id is not null"))
    sha = F.unhex(F.sha2(ascii_lower(documents["text"]), 256))

    def rows_of(some: DataFrame, how: str) -> DataFrame:
        some = sized(stored(some.select(F.col("doc_id").alias("one"), F.unhex("text_sha256").alias("sha"))))
        return documents.join(some, (documents["doc_id"] == some["one"]) & (sha == some["sha"]), how)

    twice = verdicts.where("kept and group_size > 1").groupBy("doc_id", "text_sha256").count().where("count > 1")
    if twice.isEmpty():
        return rows_of(verdicts.where("not kept"), "left_anti")
    left = rows_of(verdicts.where("not kept").select("doc_id", "text_sha256").unionByName(twice.drop("count")), "left_anti")
    lowered = next(name for i in range(len(documents.columns) + 1) if (name := f"text_{i}") not in documents.columns)
    once = rows_of(twice, "left_semi").withColumn(lowered, ascii_lower(F.col("text"))).dropDuplicates(["doc_id", lowered])
    return left.unionByName(once.drop(lowered))


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays for its text: the one with the largest id."""
    return exact_duplicates(corpus_table(spark, root, "documents"), keep="largest")
