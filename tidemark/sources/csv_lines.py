"""CSV records held as text lines: classify lines and parse records with ``from_csv``.

Request files arrive as lines (file_name, line_no, line). Line 1 of each file is its header,
blank lines are skipped, every other line is a record. Parsing stays in the JVM: ``from_csv``
honours double quotes around fields that hold commas, pads missing trailing fields with null and
drops extra ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import UNICODE_SPACE_CLASS

# Keep empty fields as '' (only a field that is missing altogether becomes null).
_NO_NULL_TOKEN = "\u0000\u0001none"


def line_kind(line_no: Column, line: Column) -> Column:
    """'header' for line 1, 'blank' for empty or white-space lines, else 'record'."""
    return (F.when(line_no == 1, F.lit("header"))
            .when(line.isNull() | line.rlike(f"^{UNICODE_SPACE_CLASS}*$"), F.lit("blank"))
            .otherwise(F.lit("record")))


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counting."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def parse_records(lines: DataFrame, fields: Sequence[str], line: str = "line") -> DataFrame:
    """Record lines with one string column per field (text as written, quotes removed).

    A field that is present but empty is ''; only fields missing from a short line are null.
    """
    schema = ", ".join(f"`{f}` STRING" for f in fields)
    parsed = F.from_csv(F.col(line), schema, {
        "nullValue": _NO_NULL_TOKEN, "emptyValue": "", "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    present = field_count(F.col(line))

    def text(i: int, name: str) -> Column:
        value = F.col(f"_rec.`{name}`")
        return F.when(value.isNull() & (present > i), F.lit("")).otherwise(value).alias(name)

    return lines.withColumn("_rec", parsed).select(
        *lines.columns, *[text(i, f) for i, f in enumerate(fields)])
