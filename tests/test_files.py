"""Raw files keep each row's place, however they are split; files that lack something are refused."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans.server_logs import import_log_files
from tidemark.sources.files import UnreadableFiles, quoted_files, read_documents, read_lines, read_records, read_sheets
from tidemark.sources.json_docs import parse_order_docs


def write(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_lines_of_a_split_file_keep_their_numbers(spark, scratch_dir):
    lines = [f"line {i} \u3000" if i % 7 else "" for i in range(2000)]
    write(scratch_dir, "log_file=007/a.log", "\n".join(lines) + "\n")
    write(scratch_dir, "log_file=web one/a.log", "only\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines(spark, scratch_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, rows)) == sorted(
        [("007", i + 1, line) for i, line in enumerate(lines)] + [("web one", 1, "only")])


def test_log_files_become_reports(spark, scratch_dir):
    line = "2026-02-01 00:00:00 [INFO] server=web01 endpoint=/a method=GET status=500 response_time=5ms"
    write(scratch_dir, "in/log_file=a/a.log", line + "\n\n")
    assert import_log_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").count() == 2
    report = spark.read.option("header", True).csv(f"{scratch_dir}/out/server_metrics").collect()
    assert [(r["server"], r["error_count"]) for r in report] == [("web01", "1")]


def test_sheets_are_read_by_column_name(spark, scratch_dir):
    write(scratch_dir, "1.csv", 'a,b,more\n 1 ,"x, ""y""\nz",9\n,NaN,9\n')
    write(scratch_dir, "2.csv", "b,a\n,2\n")
    rows = read_sheets(spark, scratch_dir, ["a", "b"]).orderBy("row_no").collect()
    assert list(map(tuple, rows)) == [(1, " 1 ", 'x, "y"\nz'), (2, None, "NaN"), (3, "2", None)]
    write(scratch_dir, "3.csv", "a,c\n1,2\n")
    with pytest.raises(UnreadableFiles, match="3.csv lacks b"):
        read_sheets(spark, scratch_dir, ["a", "b"])


def test_one_large_sheet_is_read_by_several_tasks(spark, scratch_dir):
    """Only the file whose fields hold line breaks is read whole; rows keep their places in all of them."""
    plain = [(f"{i}", ['5" pipe', "a, b", 'say ""hi""', "", '""'][i % 5]) for i in range(3000)]
    quoted = [f'"{b}"' if "," in b or '""' in b[1:] else b for _, b in plain]
    write(scratch_dir, "1.csv", "a,b\n" + "".join(f"{a},{b}\n" for (a, _), b in zip(plain, quoted)))
    write(scratch_dir, "2.csv", 'b,a\n"two\n\nlines",x\n5" pipe,"y\n5"" pipe"\n')
    write(scratch_dir, "3.csv", "a,b\r\n1,2\r\n\r\n3,4\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert [os.path.basename(f) for f in quoted_files(spark, scratch_dir)] == ["2.csv"]
        blocks = read_records(spark, scratch_dir, 2).groupBy("_file").agg(F.count_distinct("_block")).collect()
        rows = read_sheets(spark, scratch_dir, ["a", "b"]).orderBy("row_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {os.path.basename(f): n > 1 for f, n in blocks} == {"1.csv": True, "2.csv": False, "3.csv": False}
    with open(f"{scratch_dir}/1.csv", encoding="utf-8", newline="") as file:
        first = [(a, b or None) for a, b in list(csv.reader(file))[1:]]
    assert list(map(tuple, rows)) == [(i, *row) for i, row in enumerate(
        [*first, ("x", "two\n\nlines"), ('y\n5" pipe', '5" pipe'), ("1", "2"), ("3", "4")], 1)]


def test_documents_are_numbered_and_bad_files_named(spark, scratch_dir):
    write(scratch_dir, "1.json", '{"orders": [\n{"n": 1},\n{"n": 2}]}\n')
    write(scratch_dir, "2.json", '{"orders": []}')
    write(scratch_dir, "3.json", '{"orders": [{"n": 3}]}')
    rows = read_documents(spark, scratch_dir, "orders").selectExpr("row_no", "to_json(element)").collect()
    assert sorted(map(tuple, rows)) == [(1, '{"n":1}'), (2, '{"n":2}'), (3, '{"n":3}')]
    write(scratch_dir, "4.json", '{"orders": []} {}')
    with pytest.raises(UnreadableFiles, match="4.json"):
        read_documents(spark, scratch_dir, "orders")


def test_text_after_a_document_is_refused(spark):
    order = '{"order_id": "A"}'
    bodies = [order, f" {order}\n", order + order, order + " x", order + "]", order + "}", f"{order},{order}", "null", ""]
    docs = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)],
                                 "doc_id long, received_at timestamp_ntz, body string")
    reasons = [r["reason"] for r in parse_order_docs(docs).orderBy("doc_id").collect()]
    assert reasons == [None, None, *["not_json"] * 5, "not_object", "not_json"]
