"""Jobs that keep state between runs: the same result however their input is cut, repeated or delayed.

All rows are either the shop's order export or made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, tables
from tidemark.plans import catalogue, catalogue_ranges, order_docs, order_loads, orders, product_log, service_levels
from tidemark.sources.tables import SCHEMAS, read_table
from tidemark.streaming import ledger
from tidemark.streaming import orders as stream

START = dt.datetime(2026, 2, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def order(line, order_id, hours, quantity=1):
    arrived = START + dt.timedelta(hours=hours)
    return (order_id, "C1", "2026-02-01T10:00:00", "P1", "food", quantity, 2.0, "east", "card", "completed", line, arrived)


def export(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["order_log"])


# ---------------------------------------------------------------------------------------------- streams


def publish(spark, rows, folder, name):
    path = f"{folder}-parts/{name}"
    export(spark, rows).coalesce(1).write.parquet(path)
    os.makedirs(folder, exist_ok=True)
    for part in os.listdir(path):
        if part.endswith(".parquet"):
            os.link(f"{path}/{part}", f"{folder}/{name}.parquet")


def test_an_order_with_a_line_below_earlier_ones_is_never_lost(spark, scratch_dir):
    source, work = f"{scratch_dir}/in", f"{scratch_dir}/work"
    publish(spark, [order(200, "a", 1)], source, "1")
    stream.drain_order_stream(spark, source, work)
    publish(spark, [order(5, "x", 2), order(250, "x", 3)], source, "2")
    with pytest.raises(Exception, match="line 5 arrived after line 200"):
        stream.drain_order_stream(spark, source, work)


def test_stream_counts_its_rows_across_restarts(spark, scratch_dir):
    source, work = f"{scratch_dir}/in", f"{scratch_dir}/work"
    publish(spark, [order(1, "a", 1), order(2, None, 1), order(3, "a", 1), order(4, "b", 1, -1)], source, "1")
    stream.drain_order_stream(spark, source, work)
    assert rows_of(stream.accounting(spark, work)) == [(4, 1, 1, 2)]
    publish(spark, [order(5, None, 2), order(6, "b", 2), order(7, "c", 2), order(8, "a", 2)], source, "2")
    stream.drain_order_stream(spark, source, work)
    assert rows_of(stream.accounting(spark, work)) == [(8, 1, 3, 4)]
    assert sorted(r.line_no for r in stream.emitted_orders(spark, work).collect()) == [1, 2, 6, 7]


def plain_ledger(rows, remember_hours):
    """The ledger, row by row."""
    hours, last = collections.defaultdict(lambda: [0, 0, 0, 0, 0]), {}
    for row in sorted(rows, key=lambda r: (r[11], r[10])):
        counts, at = hours[row[11].replace(minute=0)], row[11]
        counts[0] += 1
        if row[5] <= 0:
            counts[1] += 1
        elif row[0] in last and at - last[row[0]] <= dt.timedelta(hours=remember_hours):
            counts[2] += 1
        else:
            counts[3] += 1
            counts[4] += row[0] in last
            last[row[0]] = at
    return sorted(((hour, *counts) for hour, counts in hours.items()), key=repr)


@pytest.mark.parametrize("files", [1, 4])
def test_ledger_equals_a_row_by_row_count(spark, scratch_dir, files):
    make = random.Random(1)
    times = sorted(make.choice([make.uniform(0, 40), make.randint(0, 40)]) for _ in range(300))
    rows = [order(i, make.choice([None, "a", "b", *[f"o{k}" for k in range(60)]]), round(t * 60) / 60, make.choice([1, 1, 1, 0]))
            for i, t in enumerate(times)]
    for part in range(files):
        publish(spark, rows[part * 300 // files:(part + 1) * 300 // files], f"{scratch_dir}/in", str(part))
        result = ledger.run_ledger(spark, f"{scratch_dir}/in", f"{scratch_dir}/work", 5)   # a restart for each file
    assert rows_of(result) == plain_ledger(rows, 5)
    remembered = spark.read.parquet(f"{scratch_dir}/work/remembered").where(F.col("batch_id") == files - 1)
    assert remembered.agg(F.min("emitted_at")).first()[0] >= rows[-1][11] - dt.timedelta(hours=5)


# ---------------------------------------------------------------------------------------------- loads


def test_daily_loads_equal_one_full_run(spark, scratch_dir):
    root, store = tables("sf0.001"), f"{scratch_dir}/store"
    last = read_table(spark, root, "order_log").agg(F.max("ingested_at")).first()[0].date()
    cut = last - dt.timedelta(days=2)
    order_loads.load_arrivals(spark, root, store, last_day=cut, days_at_once=40)
    log = rows_of(order_loads.load_arrivals(spark, root, store, first_day=cut + dt.timedelta(days=1)))
    cleaned = orders.orders_cleaned(spark, root)
    stored = spark.read.parquet(f"{store}/orders")
    assert rows_of(stored.select("order_id")) == rows_of(cleaned.select("order_id"))
    assert all(r[1] == sum(r[2:6]) for r in log) and sum(r[5] for r in log) == cleaned.count()
    assert_same_rows(rows_of(order_loads.stored_partials(spark, store)), rows_of(orders.partials_of(stored)), "partials")
    again = order_loads.load_arrivals(spark, root, store, first_day=cut, last_day=cut)      # nothing changes
    assert_same_rows(rows_of(again), log, "log")
    assert spark.read.parquet(f"{store}/orders").count() == cleaned.count()


# ---------------------------------------------------------------------------------------------- catalogue


def entry(sequence, product, price, kind="UPDATE"):
    day = dt.date(2026, 2, 1) + dt.timedelta(days=sequence)
    return (product, f"name {price}", "food", price, 5, None, day, kind, day, sequence)


ENTRIES = [entry(1, "p", 10, "INSERT"), entry(2, "p", 11), entry(3, "p", 12, "DELETE"), entry(1, "q", 20, "INSERT"), entry(4, "q", None),
           entry(2, "r", 30, "INSERT"), entry(3, "r", 0, "DELETE"), entry(5, "r", 31, "INSERT")]
ENTRY = ("product_id string, product_name string, category string, price long, stock long, status string, updated_at date, "
         "change_type string, changed_on date, sequence long")


@pytest.mark.parametrize("seed", [0, 1])
def test_late_and_repeated_changes_give_the_same_products(spark, scratch_dir, seed):
    dealt = random.Random(seed).sample(ENTRIES * 2, len(ENTRIES) * 2)
    for i in range(0, len(dealt), 6):
        product_log.apply_change_batch(spark, spark.createDataFrame(dealt[i:i + 6], ENTRY), f"{scratch_dir}/products")
    got = {r["product_id"]: r for r in product_log.products(spark, f"{scratch_dir}/products").collect()}
    assert {p: (r["price"], r["is_deleted"], r["changed_on"].day) for p, r in got.items()} == {
        "p": (None, True, 4), "q": (None, False, 5), "r": (31, False, 6)}
    assert got["p"]["product_name"] is None and got["q"]["product_name"] == "name None"


def test_only_differing_ranges_are_compared_and_no_change_is_missed(spark, scratch_dir):
    root = tables("sf0.01")
    ranges = catalogue_ranges.run_range_check_job(spark, root, scratch_dir)
    again = catalogue_ranges.run_range_check_job(spark, root, scratch_dir)                 # from stored summaries
    assert rows_of(ranges) == rows_of(again)
    changed = spark.read.option("header", True).csv(f"{scratch_dir}/changed_products")
    report = catalogue.cdc_report(spark, root).where("change_type <> 'UNCHANGED'")
    assert rows_of(changed) == rows_of(report) and changed.count() > 0
    check = catalogue_ranges.catalogue_range_check(spark, root)
    days = catalogue.latest_dates(read_table(spark, root, "product_snapshots"), 2)
    swapped = catalogue_ranges.catalogue_range_check(spark, root, days[1], days[0])
    assert rows_of(check) == rows_of(swapped.select("key_range", F.col("curr_rows"), F.col("prev_rows"), "only_curr", "only_prev"))
    equal = ranges.where("not differs").join(check, "key_range")
    assert equal.where("only_prev + only_curr > 0").count() == 0


# ---------------------------------------------------------------------------------------------- summaries and files


def test_service_levels_are_within_their_error(spark, scratch_dir):
    make = random.Random(3)
    rows = []
    for i in range(30_000):
        day = make.randint(1, 9)
        rows.append(("/a" if i % 3 else "/b", f"2026-02-{day:02} 10:00:{i % 60:02}", make.choice(["", None, f"u{make.randint(1, 9_000)}"]),
                     make.choice([None, int(make.expovariate(0.01))])))
    rows += [("/c", "2026-02-30 10:00:00", "u", 1), (None, "2026-02-01 10:00:00", "u", 1), ("/d", "2026-02-01 10:00:00", None, None)]
    records = spark.createDataFrame(rows, "endpoint string, timestamp string, user_id string, response_time_ms long")
    found = {(r["endpoint"], r["day"].day): r for r in service_levels.trend_of(service_levels.daily_summaries(records)).collect()}
    assert set(found) == {(e, d) for e in ("/a", "/b") for d in range(1, 10)} | {("/d", 1)}
    for (endpoint, day), r in found.items():
        window = [x for x in rows if x[0] == endpoint and day - 7 < int(x[1][8:10]) <= day]
        users, times = len({x[2] for x in window if x[2]}), sorted(x[3] for x in window if x[3] is not None)
        assert r["request_count"] == len(window) and abs(r["active_users"] - users) <= -(-users // 50)
        for share, value in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"])):
            if times:
                ranks = [i + 1 for i, t in enumerate(times) if t == value]
                assert ranks and min(abs(i - share * len(times)) for i in ranks) <= -(-len(times) // 100)
            else:
                assert value is None


def test_one_large_file_of_json_lines_is_read_by_several_tasks(spark, scratch_dir):
    body = '{"order_id": "o%d", "items": [{"quantity": 1}], "status": "x", "status": "done"}'
    lines = [("", "{broken", "[]", '{"order_id": 5}')[i // 7 % 4] if i % 7 == 0 else body % i for i in range(4_000)]
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/orders.jsonl", "w") as file:
        file.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(f"{scratch_dir}/in").rdd.getNumPartitions() > 5
        got = order_docs.import_order_lines(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    reasons = {"": "not_json", "{broken": "not_json", "[]": "not_object", '{"order_id": 5}': "no_order_id"}
    assert [(r["line_no"], r["reason"], r["order_id"], r["status"], r["item_count"]) for r in got] == [
        (i + 1, reasons[line], None, None, None) if line in reasons else (i + 1, None, f"o{i}", "done", 1) for i, line in enumerate(lines)]
    broken = spark.read.parquet(f"{scratch_dir}/out/broken_lines")
    assert rows_of(broken.select("line_no", "line")) == sorted(
        ((i + 1, line) for i, line in enumerate(lines) if line in reasons), key=repr)
