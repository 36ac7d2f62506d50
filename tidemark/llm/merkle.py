"""A Merkle manifest of a corpus: one digest for all rows, and proofs that a row belongs to it.

Rows are the leaves of one tree per language, the roots of those trees the leaves of another. Eight
neighbours have one parent. Only every third level is stored, so each stored node stands for an
aligned subtree of up to 512 nodes of the stored level below. Proofs go down from the root: each
subtree is gathered from its stored nodes, the levels between are computed again, and every node gets
its siblings on the way up. What was computed for it is then forgotten.

A subtree is the largest group that meets in one task, whatever the size of a language.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import corpus_table, sized, stored
from tidemark.sources.files import with_places

#: Nodes with one parent, and levels from one stored level to the next.
FANOUT, STRIDE = 8, 3
SUBTREE = FANOUT ** STRIDE
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass
class Manifest:
    """Stored levels of the trees, lowest first; ``tops`` are those of the tree over all trees.

    A level has ``tree, place, size, digest``: a node's tree, its place there from 0, and how many
    nodes that tree has on the level. The lowest level also has the columns of ``leaves``.
    """

    levels: list[DataFrame]
    tops: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the whole corpus; None if it has no rows."""
        top = self.tops[-1].first()
        return top["digest"] if top else None


def leaf_digest(row: dict[str, Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [row[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def leaves(documents: DataFrame, found: Column | None = None) -> DataFrame:
    """``tree, doc_id, digest, found`` of each row; ``found`` is the digest with that text instead."""
    row = {name: F.col(name) for name in FIELDS}
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))   # null before all others
    changed = row if found is None else row | {"text": found}
    return documents.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                            leaf_digest(row).alias("digest"), leaf_digest(changed).alias("found"))


def lowest_level(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` in the ``order`` within their tree, and the tree's ``size``."""
    ordered = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")))
    placed = with_places(ordered, ["tree", "_part"], ["tree"], "place").withColumn("place", F.col("place") - 1)
    sizes = stored(ordered.groupBy("tree").agg(F.count("*").alias("size")))
    return stored(placed.join(sized(sizes), "tree").select("size", "place", *nodes.columns))


def joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def parents(digests: Column) -> Column:
    """The digests one level up."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: F.sha2(joined(F.slice(digests, run * FANOUT + 1, FANOUT)), 256))


def rising(level: DataFrame, *columns: str) -> DataFrame:
    """Each subtree of a stored level: ``nodes`` in order and the digests ``at_0`` ... ``at_3`` of its levels.

    A tree ends where one node is left, so the topmost subtree may have fewer levels; ``at_N`` then
    repeats the one below.
    """
    tree = level.groupBy("tree", "size", F.floor(F.col("place") / SUBTREE).alias("parent")).agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", *columns))).alias("nodes"))   # SUBTREE at most
    tree = tree.withColumn("at_0", F.col("nodes.digest"))
    for step in range(STRIDE):
        below = F.col(f"at_{step}")
        tree = tree.withColumn(f"at_{step + 1}", F.when(F.col("size") > FANOUT ** step, parents(below)).otherwise(below))
    return tree


def stored_levels(lowest: DataFrame) -> list[DataFrame]:
    """All stored levels of the trees, from the ``lowest`` up to where each has one node left."""
    levels = [lowest]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(stored(rising(levels[-1]).select(
            "tree", F.ceil(F.col("size") / SUBTREE).alias("size"), F.col("parent").alias("place"),
            F.get(f"at_{STRIDE}", F.lit(0)).alias("digest"))))
    return levels


def build_manifest(documents: DataFrame, found: Column | None = None) -> Manifest:
    """The manifest of ``documents`` (``doc_id, source, lang, n_chars, text``).

    Rows of a language are in the order of ``doc_id``, null first; rows that share one follow by
    digest, so that repeated rows give the same manifest in any order. Null languages have a tree of
    their own, the first. ``found`` is the text of each row as it is now, for ``prove``. Other columns
    are ignored. An empty table has no root.
    """
    levels = stored_levels(lowest_level(leaves(documents, found), "doc_id", "digest"))
    roots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    return Manifest(levels, stored_levels(lowest_level(roots, "of")))


def with_siblings(level: DataFrame, above: DataFrame | None, *columns: str) -> DataFrame:
    """``tree, place, digest, columns, path`` of each node of a stored level.

    ``path`` holds for each level up to the root what stands ``before`` and ``after`` the node among
    its siblings. ``above`` has the paths of the stored level over this one.
    """
    def beside(step: int, at: Column) -> Column:
        here, digests = F.floor(at / FANOUT ** step).cast("int"), F.col(f"at_{step}")
        place = here % FANOUT
        return F.when(F.col("size") > FANOUT ** step, F.struct(
            joined(F.slice(digests, here - place + 1, place)).alias("before"),
            joined(F.slice(digests, here + 2, FANOUT - 1 - place)).alias("after")))

    trees = rising(level, *columns)
    own = F.transform("nodes", lambda node, at: F.struct(
        node.alias("node"), F.array_compact(F.array(*[beside(step, at) for step in range(STRIDE)])).alias("path")))
    if above is None:
        trees = trees.select("tree", F.explode(own).alias("n"), F.array().cast(PATH).alias("rest"))
    else:
        rest = above.select("tree", F.col("place").alias("parent"), F.col("path").alias("rest"))
        trees = trees.join(rest, ["tree", "parent"]).select("tree", F.explode(own).alias("n"), "rest")
    return trees.select("tree", "n.node.*", F.concat("n.path", "rest").alias("path"))


PATH = "array<struct<before:string,after:string>>"


def root_from(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its ``path``."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(
        F.concat(beside["before"], digest, beside["after"]), 256))


def prove(manifest: Manifest) -> DataFrame:
    """``doc_id, leaf, found, subroot, root, path, folded_root, verified`` of each row.

    ``folded_root`` follows from the row as it was ``found`` and the siblings in ``path``; the row is
    ``verified`` if that is the root.
    """
    above = None
    for level in reversed(manifest.tops[1:-1]):
        above = stored(with_siblings(level, above))
    trees = with_siblings(manifest.tops[0], above, "of")
    above = stored(trees.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "path",
                                F.col("digest").alias("subroot")))
    subroots = above.select("tree", "subroot")
    for level in reversed(manifest.levels[1:-1]):   # the topmost level are the roots themselves
        above = stored(with_siblings(level, above))
    rows = with_siblings(manifest.levels[0], above, "doc_id", "found").join(sized(subroots), "tree")
    return rows.select(
        "doc_id", F.col("digest").alias("leaf"), "found", "subroot", F.lit(manifest.root()).alias("root"), "path",
        root_from(F.col("found"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def audited_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus checked against its manifest after a third of its texts were lower-cased."""
    text = F.col("text")
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found = F.when(picked, F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(text)
    proofs = prove(build_manifest(corpus_table(spark, root, "documents"), found))
    siblings = F.array_join(F.transform("path", lambda beside: F.concat(beside["before"], beside["after"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", "verified")
