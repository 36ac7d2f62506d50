"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections on their own would count other tokens than a model sees. Each document is encoded
once, the bytes that every token covers follow from the tokens' lengths, and a sorted merge of token
starts and section starts tells where each token belongs. A token that crosses a boundary counts
for the section in which it begins.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import corpus_table

#: How the vocabulary's texts are cut before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Output rows sent to Spark at once.
ROWS = 50_000


def section_tokens(documents: DataFrame, rank_file: str, separator: str = "\n") -> DataFrame:
    """Tokens of each section of ``documents`` (``doc_id, text``); ``separator`` ends a section.

    ``rank_file`` holds a byte-level vocabulary, one base64 token and its rank a line. A section
    includes its separator. The counts of a document's sections add up to the tokens of the whole
    document. A null or empty text is one section without tokens. Repeated rows and null ids are
    counted like any others; other columns are ignored.

    Returns ``doc_id, section, start_byte, n_bytes, n_tokens, n_crossing``, where ``n_crossing``
    (0 or 1) tells whether the section's last token reaches into the next ones.
    """
    mark = separator.encode()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        with open(rank_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        encoder = tiktoken.Encoding("sections", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)

        def sections(doc_id: int | None, text: str) -> tuple[np.ndarray, ...]:
            data = text.encode()
            ends = sizes[np.asarray(encoder.encode_ordinary(text), dtype=np.int64)].cumsum()
            begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            starts, at = [0], data.find(mark) + len(mark)
            while at >= len(mark) and at < len(data):
                starts.append(at)
                at = data.find(mark, at) + len(mark)
            first = np.searchsorted(begins, np.array(starts + [len(data)]))
            limits = np.array(starts[1:] + [len(data)])
            last = ends[np.maximum(first[1:] - 1, 0)] if len(ends) else np.zeros(len(starts), int)
            tokens = np.diff(first)
            return (np.full(len(starts), -1 if doc_id is None else doc_id), np.arange(len(starts)),
                    np.array(starts), limits - starts, tokens, ((last > limits) & (tokens > 0)).astype(int),
                    np.full(len(starts), doc_id is None))

        def as_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            *columns, unknown = map(np.concatenate, zip(*parts))
            arrays = [pa.array(columns[0], pa.int64(), mask=unknown)] + [pa.array(c, pa.int64()) for c in columns[1:]]
            return pa.RecordBatch.from_arrays(
                arrays, names=["doc_id", "section", "start_byte", "n_bytes", "n_tokens", "n_crossing"])

        for batch in batches:
            parts, rows = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                parts.append(sections(doc_id.as_py(), text.as_py() or ""))
                rows += len(parts[-1][0])
                if rows >= ROWS:
                    yield as_batch(parts)
                    parts, rows = [], 0
            if parts:
                yield as_batch(parts)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, section long, start_byte long, n_bytes long, n_tokens long, n_crossing long")


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(corpus_table(spark, root, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
