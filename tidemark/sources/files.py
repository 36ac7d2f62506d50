"""Raw files as delivered: text lines, CSV sheets and JSON documents, with each row's place in them.

Places are found without sorting: rows are stored once with the piece of a file they came from, and
a piece's rows follow those of the pieces before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import materialize


class UnreadableFiles(ValueError):
    """Delivered files lack what their job needs."""


def with_places(rows: DataFrame, piece: Sequence[str], within: Sequence[str], name: str) -> DataFrame:
    """Number stored ``rows`` from 1 within each ``within``, in the order of ``piece`` and ``_id``.

    ``_id`` must grow by one from row to row of a piece.
    """
    before = Window.partitionBy(*within).orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1)
    pieces = materialize(
        rows.groupBy(*piece).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    place = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return rows.join(pieces, list(piece)).withColumn(name, place.cast("long"))


def numbered_lines(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """``file, line_no, line`` of the text files under ``path``, and the value of ``folder`` if given.

    Lines end with a line feed and are otherwise kept exactly; blank lines count. Large files are split
    and read by several tasks: what a task read is numbered within its piece, and the lines of the
    pieces before it are added.
    """
    kept = [folder] if folder else []
    lines = (spark.read.schema(", ".join(["value string", *[f"`{f}` string" for f in kept]])).option("lineSep", "\n").text(path)
             .select(*kept, F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id")))
    return with_places(materialize(lines), ["file", "_block"], ["file"], "line_no").select(*kept, "file", "line_no", "line")


def read_lines(spark: SparkSession, path: str, folder: str = "log_file") -> DataFrame:
    """``log_file, line_no, line`` for every line of the text files under ``path``.

    The files of one log lie in a folder ``log_file=NAME``. Lines end with a line feed and are
    otherwise kept exactly; blank lines count. Large files are split and read in parallel.
    """
    return numbered_lines(spark, path, folder).select(folder, "line_no", "line")


def quoted_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of the CSV files under ``path`` in which a line may be something else than one whole record.

    That is so where a field in quotes doesn't end on its line. Lines of white space count too, since
    Spark skips them only where it reads line by line. Doubled quotes stand for a quote, so they neither
    open nor close a field.
    """
    rest = F.regexp_replace(F.replace("value", F.lit('""'), F.lit("")), r'(^|,)"[^"]*"(?=,|\z)', "$1")
    unclear = rest.rlike('(^|,)"') | ((F.length("value") > 0) & (F.trim("value") == ""))
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    return [r["file"] for r in lines.where(unclear).select("file").distinct().collect()]


def read_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    """``cells, _file, _block, _id`` of every record of the CSV files under ``path``, heads included.

    Files are split and read by several tasks. Only those with fields that hold line breaks are read
    whole, by one task each.
    """
    cells = [f"c{i}" for i in range(width)]
    whole = quoted_files(spark, path)

    def records(multi_line: bool, chosen: Column) -> DataFrame:
        return (spark.read.schema(", ".join(f"{c} string" for c in cells))
                .options(header=False, multiLine=multi_line, escape='"', mode="PERMISSIVE").csv(path).where(chosen)
                .select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id")))

    if not whole:
        return records(False, F.lit(True))
    is_whole = F.col("_metadata.file_path").isin(whole)
    return records(False, ~is_whole).unionAll(records(True, is_whole))


def read_sheets(spark: SparkSession, path: str, columns: Sequence[str], width: int = 64) -> DataFrame:
    """``row_no`` and ``columns``, as text, of every record of the CSV files under ``path``.

    Each file names its columns in its first record, in any order and at most ``width``; others than
    ``columns`` are ignored. Rows are numbered over all files in the order of their paths. An empty
    field is null. Raises ``UnreadableFiles`` if a file lacks one of ``columns``.
    """
    records = materialize(read_records(spark, path, width))
    position = F.struct("_block", "_id")
    heads = materialize(records.groupBy("_file").agg(F.min_by("cells", position).alias("head"), F.min(position).alias("_head")))
    place = {c: F.array_position("head", c).cast("int") for c in columns}
    lacking = heads.select("_file", F.array_compact(F.array(*[
        F.when(F.coalesce(at, F.lit(0)) == 0, c) for c, at in place.items()])).alias("lacks")).where(F.size("lacks") > 0)
    if first := lacking.orderBy("_file").first():
        raise UnreadableFiles(f"{first['_file']} lacks {', '.join(first['lacks'])}")
    rows = records.join(heads, "_file").where(position > F.col("_head")).select("_file", "_block", "_id", *[
        F.nullif(F.get("cells", at - 1), F.lit("")).alias(c) for c, at in place.items()])
    return with_places(rows, ["_file", "_block"], [], "row_no").select("row_no", *columns)


def read_documents(spark: SparkSession, path: str, array: str) -> DataFrame:
    """``row_no, element`` for each element of ``array`` in the JSON files under ``path``.

    Each file is one object. Elements are numbered over all files in the order of their paths.
    Raises ``UnreadableFiles`` if a file isn't valid JSON or has no such array.
    """
    from tidemark.sources.json_docs import is_single_value

    parsed = F.when(is_single_value(F.col("value")), F.try_parse_json("value"))
    files = materialize(spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("_file"),
        F.try_variant_get(parsed, f"$.{array}", "array<variant>").alias("elements")))
    if bad := files.where("elements is null").orderBy("_file").select("_file").first():
        raise UnreadableFiles(f"{bad['_file']} is not a JSON object with an array '{array}'")
    rows = files.select("_file", F.posexplode("elements").alias("_id", "element"))
    return with_places(rows, ["_file"], [], "row_no").select("row_no", "element")
