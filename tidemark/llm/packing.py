"""Best-fit packing of tokenised documents into sequences of bounded length.

Documents of equal length are interchangeable, so documents and the gaps of open sequences are
sorted into classes by size and matched a class at a time, longest documents first: one step sends
all documents of a length to the smallest gaps that hold them (the successor of that length among
the gaps), gives each document the gap of its own rank, and puts the smaller gaps back. A step is
one row of a plan whose size depends on the sequence length alone, not on the number of documents.
Ranks and places of the documents are then found in parallel.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import corpus_table, map_batches, stored
from tidemark.llm.tokens import word_encoder

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut it into pieces of ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_file), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(data) // 4, capacity)):
                    part = data[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(),
                                                          pa.int32(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").transform(map_batches, cut, PIECES)


def match_classes(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, on the number of pieces of each length.

    Returns runs ``(length, first_rank, n, first_sequence, offset)``: the pieces of ``length``
    with ranks from ``first_rank`` on go to as many sequences from ``first_sequence`` on, each at
    ``offset``.
    """
    runs, opened = [], 0
    sizes: list[int] = []                       # sizes of gaps, ascending
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences (first, n)

    def put_back(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in gaps:
                bisect.insort(sizes, size)
            gaps.setdefault(size, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, n = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:                                # no gap holds them: open as many as they fill
                size, first = capacity, opened
                n = -(-left // (capacity // length))
                opened += n
            taken = min(n, left)
            runs.append((length, rank, taken, first, capacity - size))
            put_back(size, first + taken, n - taken)
            put_back(size - length, first, taken)
            rank, left = rank + taken, left - taken
    return runs


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with their rank (from 0) among pieces of equal length.

    Pieces of a length are numbered within each ``part``, the task that stored them; a part's
    numbers start after those of the parts before it. No length is gathered in one task. The part
    is a stored column, as Spark may split the same files otherwise once executors come or go.
    """
    tally = stored(pieces.groupBy("length", "part").count())
    before = tally.select("length", "part", (F.sum("count").over(
        Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("_before"))
    within = F.row_number().over(
        Window.partitionBy("part", "length").orderBy("doc_id", "piece", "ids_crc32")) - 1
    return pieces.withColumn("_within", within).join(before, ["length", "part"]).withColumn(
        "rank", F.col("_before") + F.col("_within")).drop("part", "_within", "_before")


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack ``documents`` (``doc_id, text``) into sequences of at most ``capacity`` tokens.

    Null and empty texts are a single end token. Only documents longer than a sequence are cut.
    Repeated rows and null ids are packed like any others; other columns are ignored; an empty
    table gives an empty result.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    spark = documents.sparkSession
    pieces = stored(token_pieces(documents, tokenizer_file, capacity, end_id)
                    .withColumn("part", F.spark_partition_id()))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(
        match_classes(counts, capacity),
        "length int, first_rank long, n long, first_sequence long, offset long")
    # The runs of a length follow each other without a gap, so a piece finds its run by position.
    table = runs.groupBy("length").agg(F.array_sort(F.collect_list(
        F.struct("first_rank", "n", "first_sequence", "offset"))).alias("runs"))
    run = F.get(F.filter("runs", lambda r: (r["first_rank"] <= F.col("rank"))
                         & (F.col("rank") < r["first_rank"] + r["n"])), F.lit(0))
    return (ranked_by_length(pieces).join(F.broadcast(table), "length")
            .withColumn("run", run)
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                    "ids_crc32",
                    (F.col("run.first_sequence") + F.col("rank") - F.col("run.first_rank")).alias("sequence_id"),
                    F.col("run.offset").alias("offset")))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(corpus_table(spark, root, "documents"),
                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
