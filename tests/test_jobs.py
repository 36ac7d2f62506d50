"""Jobs that write outputs: contract strict mode, idempotent reruns, partial refreshes, workforce."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import duck_over, tables
from tidemark.plans import catalogue, orders, shop_sales, workforce
from tidemark.plans.workforce_sql import INTEGRITY_ISSUE_KEYS
from tidemark.sources import sinks
from tidemark.sources.tables import SCHEMAS


def _csv_text(path):
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))


def test_strict_contract_load_fails_and_writes_nothing(spark, scratch_dir):
    out = os.path.join(scratch_dir, "daily")
    with pytest.raises(shop_sales.ContractViolation):
        shop_sales.run_contract_load(spark, tables("sf0.001"), out, strict=True)
    assert not os.path.exists(out)


def test_quarantine_load_is_repeatable(spark, scratch_dir):
    out = os.path.join(scratch_dir, "daily")
    quarantine = os.path.join(scratch_dir, "quarantine")
    shop_sales.run_contract_load(spark, tables("sf0.001"), out, strict=False,
                                 quarantine_path=quarantine)
    first = _csv_text(out)
    shop_sales.run_contract_load(spark, tables("sf0.001"), out, strict=False,
                                 quarantine_path=quarantine)
    assert _csv_text(out) == first and first.startswith("category,order_date,")
    assert spark.read.parquet(quarantine).count() == shop_sales.contract_violations(
        spark, tables("sf0.001")).select("line_no").distinct().count()


def test_missing_column_is_reported_before_rows_are_read(spark):
    sheet = spark.createDataFrame([("ORD-00000001", 1)], "order_id string, line_no bigint")
    found = {(r.rule, r.value) for r in shop_sales.violations_of(sheet).collect()}
    assert ("missing_column", "category") in found and len(found) == 6
    with pytest.raises(shop_sales.ContractViolation):
        shop_sales.require_contract(sheet)


def test_contract_dedupe_precedes_value_checks(spark):
    rows = [("ORD-00000001", "P1", "Mug", "Food", "0", "10", "2026-02-01", "C1", 2),
            ("ORD-00000001", "P1", "Mug", "Food", "2.7", "10", "2026-02-01", "C1", 3),
            ("ORD-00000002", "P1", "Mug", "Food", "2.7", "10", "2026-02-01", "C1", 4)]
    sheet = spark.createDataFrame(rows, SCHEMAS["shop_orders"])
    got = [(r.order_id, r.quantity) for r in shop_sales.clean_contract(sheet).collect()]
    assert got == [("ORD-00000002", 2)]


def test_empty_report_still_writes_a_header(spark, scratch_dir):
    out = os.path.join(scratch_dir, "empty")
    empty = spark.createDataFrame([], "region string, total bigint")
    sinks.write_csv(empty, out)
    assert _csv_text(out).strip() == "region,total"


def test_order_job_writes_everything_and_reruns_identically(spark, scratch_dir):
    out = os.path.join(scratch_dir, "orders")
    counts = orders.run_order_job(spark, tables("sf0.001"), out)
    assert counts["input_rows"] == counts["invalid_rows"] + counts["duplicate_rows"] + counts["kept_rows"]
    assert counts == orders.order_log_accounting(spark, tables("sf0.001")).first().asDict()
    region_csv = _csv_text(f"{out}/orders_by_region")
    orders.run_order_job(spark, tables("sf0.001"), out)
    assert _csv_text(f"{out}/orders_by_region") == region_csv
    assert spark.read.parquet(f"{out}/orders_cleaned").count() == counts["kept_rows"]
    assert spark.read.parquet(f"{out}/order_rejects").count() == (
        counts["invalid_rows"] + counts["duplicate_rows"])


def test_partials_refresh_only_the_days_present(spark, scratch_dir):
    path = os.path.join(scratch_dir, "partials")
    schema = "order_day date, n bigint"
    sinks.replace_partitions(spark.createDataFrame(
        [(dt.date(2026, 2, 1), 1), (dt.date(2026, 2, 2), 2)], schema), path, ["order_day"])
    sinks.replace_partitions(spark.createDataFrame([(dt.date(2026, 2, 2), 5)], schema), path,
                             ["order_day"])
    got = sorted((r.order_day, r.n) for r in spark.read.parquet(path).collect())
    assert got == [(dt.date(2026, 2, 1), 1), (dt.date(2026, 2, 2), 5)]


def test_apply_job_writes_a_new_version_each_run(spark, scratch_dir):
    target = os.path.join(scratch_dir, "products")
    first = catalogue.run_apply_job(spark, tables("sf0.001"), target)
    second = catalogue.run_apply_job(spark, tables("sf0.001"), target)
    assert first != second and first.endswith("v000001") and second.endswith("v000002")
    assert spark.read.parquet(first).count() == spark.read.parquet(second).count()


def test_a_version_whose_write_failed_is_passed_over(spark, scratch_dir):
    good = sinks.write_next_version(spark, spark.range(3), scratch_dir)
    boom = spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        sinks.write_next_version(spark, boom, scratch_dir)
    os.makedirs(f"{scratch_dir}/v000007/_temporary")
    assert sinks.latest_version(spark, scratch_dir) == good
    assert sinks.write_next_version(spark, spark.range(4), scratch_dir).endswith("/v000008")
    assert spark.read.parquet(sinks.latest_version(spark, scratch_dir)).count() == 4


def test_incremental_extract_advances_its_mark(spark, scratch_dir):
    state = os.path.join(scratch_dir, "mark")
    mark = catalogue.run_incremental_extract(spark, tables("sf0.001"),
                                             os.path.join(scratch_dir, "x1"), state)
    again = catalogue.run_incremental_extract(spark, tables("sf0.001"),
                                              os.path.join(scratch_dir, "x2"), state)
    assert mark >= catalogue.DEFAULT_MARK and again == mark
    assert spark.read.parquet(os.path.join(scratch_dir, "x2")).count() == 0


def test_integrity_issue_rows_match_reference_keys(spark):
    root = tables("odd")
    got = [(r.issue_type, r.record_id) for r in workforce.integrity_issues(spark, root).collect()]
    expected = duck_over(root).execute(INTEGRITY_ISSUE_KEYS).fetchall()
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert workforce.integrity_issues(spark, root).where(F.col("detail").isNull()).count() == 0


def test_overnight_shift_hours(spark):
    df = spark.createDataFrame([("22:00", "6:30"), ("9:00", "18:15"), ("9:00", None)],
                               "clock_in string, clock_out string")
    got = [tuple(r) for r in df.select(workforce.worked_hours(), workforce.wrapped_hours()).collect()]
    assert got == [(-15.5, 8.5), (9.2, 9.25), (None, None)]
