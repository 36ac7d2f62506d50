"""Exports in several files, missing columns, trailing line breaks and session time zones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import numeric_or_null
from tidemark.functions.times import strict_date
from tidemark.plans import orders, server_logs, shop_sales
from tidemark.sources.tables import MissingColumns, read_table
from tidemark.streaming import orders as stream

from conftest import tables


def test_stream_reads_an_export_of_several_files(spark, scratch_dir):
    root = tables("sf0.001")
    spark.read.parquet(f"{root}/order_log.parquet").repartition(4).write.parquet(f"{scratch_dir}/order_log.parquet")
    lines = lambda df: sorted(r[0] for r in df.select("line_no").collect())
    assert lines(stream.stream_dedup(spark, scratch_dir)) == lines(orders.orders_cleaned(spark, root))


def test_stream_of_an_empty_export_is_empty(spark, scratch_dir):
    read_table(spark, tables("sf0.001"), "order_log").limit(0).write.parquet(f"{scratch_dir}/order_log.parquet")
    assert stream.stream_dedup(spark, scratch_dir).count() == 0
    assert stream.stream_orders_by_region(spark, scratch_dir).count() == 0


def test_stream_refuses_files_out_of_line_order(spark, scratch_dir):
    log = read_table(spark, tables("sf0.001"), "order_log")
    middle = log.approxQuantile("line_no", [0.5], 0.0)[0]
    source, work = f"{scratch_dir}/source", f"{scratch_dir}/work"
    log.where(F.col("line_no") > middle).coalesce(1).write.parquet(source)
    stream.drain_order_stream(spark, source, work)
    assert os.path.isdir(stream.StreamLayout(work).report)
    log.where(F.col("line_no") <= middle).coalesce(1).write.mode("append").parquet(source)
    with pytest.raises(Exception, match="in line order"):
        stream.drain_order_stream(spark, source, work)


def test_a_missing_column_is_named(spark, scratch_dir):
    read_table(spark, tables("sf0.001"), "shop_orders").drop("category").write.parquet(f"{scratch_dir}/shop_orders.parquet")
    found = shop_sales.contract_violations(spark, scratch_dir).collect()
    assert [(r["rule"], r["value"]) for r in found] == [("missing_column", "category")]
    with pytest.raises(MissingColumns, match="category"):
        shop_sales.sales_cleaned(spark, scratch_dir)


def test_a_trailing_line_break_is_no_part_of_a_value(spark):
    row = spark.createDataFrame([("2026-02-01\n", "12\n")], "day string, number string").select(
        strict_date(F.col("day")), numeric_or_null(F.col("number"))).first()
    assert tuple(row) == (None, None)


def test_minutes_do_not_depend_on_the_time_zone(spark):
    rows = spark.sql("select timestamp_ntz'2026-03-08 02:30:10' as timestamp, 500L as status")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert server_logs.anomaly_minutes_of(rows).first()["minute"] == "02:30"
        assert str(server_logs.anomaly_minutes_dated_of(rows).first()["minute_start"]) == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
