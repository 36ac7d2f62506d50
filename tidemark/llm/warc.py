"""WARC archives in Zstandard frames, written and read through Spark.

Each archive begins with a skippable frame that holds the compression dictionary; every record is a
frame of its own, so a reader can start at any record. Archives are written by Spark's text writer
with an empty skippable frame as its line separator: the files are valid archives on any storage
that Spark reaches.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import corpus_table, sized, stored
from tidemark.session import checkpoint_root

#: Magic numbers: an ordinary frame, the frame of the dictionary, and an empty skippable frame.
FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
SEPARATOR = b"\x50\x2a\x4d\x18\0\0\0\0"
#: Revisit records point to a record with an identical payload.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:%s>"
#: The dictionary is trained on at most so many payloads of at most so many bytes each.
DICTIONARY_SAMPLE, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 20_000, 65_536
#: What stands before the page in a record of a response.
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Archives are decompressed by steps of so many bytes.
READ_BYTES = 32_768
RECORD_FIELDS = ("page_id long, url string, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long, payload binary")


def with_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``: repeats of a payload refer to its last page.

    Payloads shorter than ``min_bytes`` never become revisits.
    """
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8").alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    repeated = stored(records.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
                      .agg(F.max("page_id").alias("last_page"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"))
    return records.join(sized(repeated), "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("page_id") < F.col("last_page"), F.col("last_page")).alias("refers_to"))


def train_dictionary(payloads: list[bytes]) -> bytes:
    """A compression dictionary for ``payloads``; empty where they are too few to train one."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except zstandard.ZstdError:
        return b""


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit has no payload of its own but says how long it was."""
    revisit = refers_to is not None
    body = HTTP_HEAD + (b"" if revisit else payload)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", RECORD_ID % ("" if page_id is None else page_id)),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", None if url is None else "".join(c if c.isprintable() else "%%%02X" % ord(c) for c in url)),
        ("WARC-Payload-Digest", "sha1:" + digest),
        ("X-Payload-Length", len(payload)),
        ("WARC-Refers-To", RECORD_ID % refers_to if revisit else None),
        ("WARC-Profile", PROFILE if revisit else None),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(body))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of a record; raises ``ValueError`` if headers, lengths or digest don't agree."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not found or lines[0] != "WARC/1.1":
        raise ValueError("not a WARC/1.1 record")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['WARC-Record-ID']}: {len(rest) - 4} bytes instead of {length}")
    revisit, body = fields["WARC-Type"] == "revisit", rest[:length].partition(b"\r\n\r\n")[2]
    size, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (size != len(body) or hashlib.sha1(body).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']}: the payload was changed")
    number = lambda name: int(fields[name][len("<urn:page:"):-1] or -1) if name in fields else None
    page = fields["WARC-Record-ID"][len("<urn:page:"):-1]
    return (int(page) if page else None, fields.get("WARC-Target-URI"), size, digest,
            fields["WARC-Type"], number("WARC-Refers-To"), None if revisit else body)


def write_archives(records: DataFrame, path: str) -> None:
    """Write ``records`` (see ``with_revisits``) as archives under the new folder ``path``."""
    sample = [bytes(r[0]) for r in records.where("refers_to is null").select(
        F.substring("payload", 1, SAMPLE_BYTES)).limit(DICTIONARY_SAMPLE).collect()]
    dictionary = train_dictionary(sample)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=3, dict_data=known)
        lead = [DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary]
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lead + [pack.compress(record_bytes(*row)) for row in zip(*columns)], pa.binary())],
                names=["frame"])
            lead = []

    (records.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(frames, "frame binary")
     .select(F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR.decode()).text(path))


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The decompressed records of an archive, one after another."""
    import zstandard

    unpack, at = zstandard.ZstdDecompressor(), 0
    view = memoryview(archive)
    while at < len(view):
        magic = bytes(view[at:at + 4])
        if magic == FRAME:
            frame, parts = unpack.decompressobj(), []
            while not frame.eof:
                if at >= len(view):
                    raise ValueError("the last frame is incomplete")
                parts.append(frame.decompress(view[at:at + READ_BYTES]))
                at = min(at + READ_BYTES, len(view))
            at -= len(frame.unused_data)
            yield b"".join(parts)
        elif magic[1:] == DICTIONARY_FRAME[1:] and 0x50 <= magic[0] <= 0x5f:
            size = struct.unpack("<I", view[at + 4:at + 8])[0]
            if at == 0 and magic == DICTIONARY_FRAME and size:
                unpack = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(bytes(view[8:8 + size])))
            at += 8 + size
        else:
            raise ValueError(f"no frame begins at byte {at}")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, each checked against its headers."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        names = [f.split()[0] for f in RECORD_FIELDS.split(", ")]
        as_batch = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for data in read_frames(archive.as_buffer()):
                    rows.append(parse_record(data))
                    if len(rows) == 500:
                        yield as_batch(rows)
                        rows = []
                if rows:
                    yield as_batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD_FIELDS)


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives and return what is read back.

    A null page is an empty payload and null urls are left out. Of equal payloads of 1000 bytes or
    more, the page with the largest id is stored and the others refer to it; a null id never
    becomes a revisit. Other columns are ignored and an empty table gives an empty result.
    ``path`` is a new folder; by default it lies in the shared checkpoint folder.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload``.
    """
    spark = pages.sparkSession
    path = path or f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(with_revisits(pages), path)
    return read_archives(spark, path)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages archived and read back, without their payloads."""
    return archive_pages(corpus_table(spark, root, "pages")).drop("payload")
