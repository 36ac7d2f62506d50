"""Documents joined by the Jaccard similarity of their word shingles, exactly.

Shingles have one order for all documents, rare ones first; two similar documents share a shingle
among the first few of each, their prefixes. Documents with the same prefix and number of shingles
form a group, and only groups are matched:

1. A sketch of fixed size counts the shingles of the whole corpus. It only orders them, so its errors
   cost time but no results.
2. Every group that shares a prefix shingle with others is compared with one of them, the group that
   has this shingle earliest, and every member of a group with the group's first. This links nearly
   all copies of a text, however many there are, by one comparison each.
3. Groups that still lie in different components are matched through all shared prefix shingles,
   filtered by size and position, expanded to their members and compared.

Comparisons use the whole sets of shingles. Texts are only fetched for pairs that can still be similar
by the number of shingles that each has in every range of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import corpus_table, map_batches, sized, stored, stored_links, without_ids
from tidemark.llm.components import connected_components
from tidemark.llm.shingles import mix, shingled

#: Counters of the sketch, in blocks.
BLOCKS, BLOCK = 32, 65_536
LEVEL_SHIFT = np.uint64(58)


def shingle_levels(documents: DataFrame, width: int) -> np.ndarray:
    """How often shingles of each hash bucket occur, as a power of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BLOCKS * BLOCK, dtype=np.int64)
        for batch in batches:
            for _, hashes, _ in shingled(batch.column(0), width):
                counts += np.bincount((hashes % np.uint64(len(counts))).astype(np.int64), minlength=len(counts))
        yield as_rows({i: counts[i * BLOCK:(i + 1) * BLOCK] for i in range(BLOCKS)}, np.random.randint(1 << 30))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(2)):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), dtype="<u4").astype(np.int64)
        yield as_rows(sums, 0)

    def as_rows(blocks: dict[int, np.ndarray], salt: int) -> pa.RecordBatch:
        data = [np.minimum(c, 2 ** 32 - 1).astype("<u4").tobytes() for c in blocks.values()]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(blocks), pa.int32()), pa.array([salt % 64] * len(blocks), pa.int32()), pa.array(data, pa.binary())],
            names=["block", "salt", "counts"])

    form = "block int, salt int, counts binary"
    parts = documents.select("text").transform(map_batches, count, form)
    sums = parts.repartition("block", "salt").transform(map_batches, add, form).repartition("block").transform(map_batches, add, form)
    levels = np.zeros(BLOCKS * BLOCK, dtype=np.uint8)
    for row in sums.collect():                   # BLOCKS rows of fixed size
        counts = np.frombuffer(row["counts"], dtype="<u4")
        levels[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.ceil(np.log2(counts + 1.0))
    return levels


def ordered_sets(texts: pa.Array, width: int, levels: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending in the common order."""
    for _, hashes, at in shingled(texts, width):
        level = levels[(hashes % np.uint64(len(levels))).astype(np.int64)].astype(np.uint64)
        keys = (level << LEVEL_SHIFT) | (hashes >> np.uint64(6))
        for start, end in zip(at[:-1], at[1:]):
            yield np.unique(keys[start:end])


def as_lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def counts_by_range(shingles: np.ndarray) -> bytes:
    """How many ``shingles`` fall in each of 2^k ranges of hashes, two to four on average."""
    ranges = 1 << max(0, len(shingles).bit_length() - 2)
    return np.bincount((shingles % np.uint64(ranges)).astype(np.int64), minlength=ranges).astype(np.uint8).tobytes()


def most_common(one: bytes, two: bytes) -> tuple[int, int]:
    """How many shingles two sets with these counts can share at most, and how many both have in all."""
    a, b = sorted((np.frombuffer(c, dtype=np.uint8).astype(np.int64) for c in (one, two)), key=len)
    b = b.reshape(-1, len(a)).sum(axis=0)
    return int(np.minimum(a, b).sum()), int(a.sum() + b.sum())


def prefixes(documents: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``doc_id, n``, the set's and prefix's hashes, the prefix and the counts by range of each document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, one, two, key, prefix, ranges = [], [], [], [], [], []
            for shingles in ordered_sets(batch.column(1), width, levels):
                size = len(shingles)
                n.append(size)
                one.append(mix(shingles).sum(dtype=np.uint64))
                two.append(mix(shingles, BASE_OF_SECOND).sum(dtype=np.uint64))
                prefix.append(shingles[:size + size * -percent // 100 + 1 if size else 0])
                key.append(mix(prefix[-1]).sum(dtype=np.uint64))
                ranges.append(counts_by_range(shingles))
            hashes = [pa.array(np.array(c, dtype=np.uint64).view(np.int64)) for c in (one, two, key)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), *hashes, as_lists(prefix), pa.array(ranges, pa.binary())],
                names=["doc_id", "n", "set_1", "set_2", "prefix_key", "prefix", "ranges"])

    return documents.select(F.col("doc_id").cast("long"), "text").transform(
        map_batches, cut, "doc_id long, n long, set_1 long, set_2 long, prefix_key long, prefix array<long>, ranges binary")


BASE_OF_SECOND = 0x2545F4914F6CDD1D


def shared_only(postings: DataFrame) -> DataFrame:
    """Rows of ``postings`` whose ``shingle`` occurs more than once."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None                              # the last row seen, and whether it was kept
        for batch in batches:
            if not batch.num_rows:
                continue
            shingle = batch.column(0).to_numpy()
            same = shingle[1:] == shingle[:-1]
            before = held is not None and held[0].column(0)[0].as_py() == shingle[0]
            kept = np.concatenate([[before], same]) | np.concatenate([same, [False]])
            if before and not held[1]:
                yield held[0]
            yield batch.filter(pa.array(kept))
            held = batch.slice(batch.num_rows - 1), bool(kept[-1])

    return postings.repartition("shingle").sortWithinPartitions("shingle").transform(map_batches, keep, postings.schema)


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets that share a shingle may be similar, by sizes ``n`` and positions ``at``."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    common = F.least(n - F.col(f"{a}.at"), m - F.col(f"{b}.at"))
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & (common * (100 + percent) >= percent * (n + m)))


def ids_of(pairs: DataFrame) -> DataFrame:
    """``doc_id`` of all documents in the stored ``pairs``."""
    return sized(stored_links(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))


def possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The stored ``pairs`` without those that can't be similar by their counts in ``sets``.

    Two documents share at most the smaller of their counts in each range, so no similar pair is lost.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, two in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                common, both = most_common(one, two)
                kept.append(100 * common >= percent * (both - common))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    counts = sets.select("doc_id", "ranges").join(ids_of(pairs), "doc_id", "left_semi")
    side = lambda key, name: counts.select(F.col("doc_id").alias(key), F.col("ranges").alias(name))
    return stored_links(pairs.join(side("a", "one"), "a").join(side("b", "two"), "b").select("a", "b", "one", "two")
                        .transform(map_batches, keep, "a long, b long").distinct())


def similar(pairs: DataFrame, sets: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``, ids of documents) whose whole sets are similar enough."""
    pairs = possible(stored_links(pairs), sets, percent)
    flat = np.zeros(1, dtype=np.uint8)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, two in zip(ordered_sets(batch.column(2), width, flat), ordered_sets(batch.column(3), width, flat)):
                common = len(np.intersect1d(one, two, assume_unique=True))
                kept.append(100 * common >= percent * (len(one) + len(two) - common))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    texts = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .join(ids_of(pairs), "doc_id", "left_semi"))
    side = lambda key, text: texts.select(F.col("doc_id").alias(key), F.col("text").alias(text))
    return stored(pairs.join(side("a", "one"), "a").join(side("b", "two"), "b").select("a", "b", "one", "two")
                  .transform(map_batches, compare, "a long, b long"))


def join_similar(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link ``documents`` (``doc_id, text``) whose shingles have a Jaccard similarity of ``percent``.

    A set holds the distinct shingles of ``width`` words (between ASCII white space, A-Z in lower
    case); fewer words are one shingle. Null and empty texts have no shingles and no links.
    Repeated rows are linked like copies; rows with a null id get no component. Other columns are
    ignored and an empty table gives an empty result.

    Returns per row ``doc_id, n_shingles, component_id``, the smallest id reachable by links.
    """
    levels = shingle_levels(documents, width)
    sets = stored(prefixes(documents, width, percent, levels))
    filled = sets.where("n > 0 and doc_id is not null")
    distinct = stored_links(filled.groupBy("n", "set_1", "set_2").agg(
        F.min("doc_id").alias("id"), F.first("prefix_key").alias("prefix_key"), F.count("*").alias("copies")))
    groups = filled.groupBy("n", "prefix_key").agg(F.min("doc_id").alias("group"), F.first("prefix").alias("prefix"))
    postings = stored(shared_only(groups.select(
        F.posexplode("prefix").alias("at", "shingle"), "group", "n").select("shingle", "at", "group", "n")))
    members = stored_links(distinct.join(
        distinct.groupBy("n", "prefix_key").agg(F.min("id").alias("group")), ["n", "prefix_key"]).select("id", "group"))

    earliest = stored_links(postings.groupBy("shingle").agg(F.min(F.struct("at", "n", "group")).alias("e")).select("shingle", "e.*"))
    near = (postings.alias("p").join(earliest.alias("e"), "shingle").where("p.group <> e.group")
            .where(may_link("p", "e", percent)).groupBy(F.col("p.group").alias("a"), F.col("e.group").alias("b")).count()
            .groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b")))
    links = similar(near.unionByName(members.where("id <> group").select(
        F.col("id").alias("a"), F.col("group").alias("b"))), sets, documents, width, percent)

    parts = stored_links(connected_components(links))
    placed = stored_links(members.join(sized(parts.withColumnRenamed("node", "id")), "id", "left").select(
        "id", "group", F.coalesce("component", "id").alias("part")))
    units = postings.join(placed.select("group", "part").distinct(), "group").groupBy(
        "shingle", "part", "n", "at").agg(F.collect_set("group").alias("groups"))
    units = stored_links(units)
    apart = (units.alias("x").join(units.alias("y"), "shingle").where("x.part < y.part").where(may_link("x", "y", percent))
             .select(F.col("x.part").alias("part_a"), F.col("y.part").alias("part_b"), F.explode("x.groups").alias("group_a"),
                     F.col("y.groups").alias("groups_b"))
             .select("part_a", "part_b", "group_a", F.explode("groups_b").alias("group_b")))
    within = placed.select("group", "part").distinct()
    within = within.alias("x").join(within.alias("y"), "group").where("x.part < y.part").select(
        F.col("x.part").alias("part_a"), F.col("y.part").alias("part_b"), F.col("group").alias("group_a"), F.col("group").alias("group_b"))
    side = lambda s: placed.select(F.col("id").alias(s), F.col("group").alias(f"group_{s}"), F.col("part").alias(f"part_{s}"))
    pairs = (apart.unionByName(within).distinct().join(side("a"), ["group_a", "part_a"])
             .join(side("b"), ["group_b", "part_b"]).select("a", "b"))
    parts = stored_links(connected_components(links.unionByName(similar(pairs, sets, documents, width, percent))))

    copies = stored_links(distinct.where("copies > 1").select("n", "set_1", "set_2", "id"))
    named = sets.join(sized(copies), ["n", "set_1", "set_2"], "left").select(
        "doc_id", "n", F.coalesce("id", "doc_id").alias("node"))
    return named.join(sized(parts), "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))


def drop_similar(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document left of each component, all columns kept."""
    linked = join_similar(documents, width, percent)
    return without_ids(documents, stored(linked.where("doc_id <> component_id").select("doc_id")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 85 % of their shingles of four words."""
    return join_similar(corpus_table(spark, root, "documents"), width=4, percent=85)
