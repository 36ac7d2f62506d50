"""Visit boundaries, the upserted customer versions, and the realised rates of injected defects."""

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import tables
from tidemark.plans import access, order_docs, orders
from tidemark.sources.tables import SCHEMAS


def test_a_visit_ends_after_more_than_the_gap(spark):
    start = dt.datetime(2026, 2, 1, 23, 45)
    seconds = [0, 1800, 1800, 3601, 3601 + 1800]   # the fourth comes 1801 seconds after the third
    actions = ["view", "add_to_cart", None, "add_to_cart", "purchase"]
    rows = spark.createDataFrame([("U", start + dt.timedelta(seconds=s), a, None if s else 2.0)
                                  for s, a in zip(seconds, actions)],
                                 "user_id string, timestamp timestamp_ntz, action string, duration_sec double")
    got = sorted(tuple(r)[1:] for r in access.sessions_of(rows).collect())
    at = lambda s: start + dt.timedelta(seconds=s)
    assert got == [(at(0), at(1800), 3, 2.0, False, True), (at(3601), at(5401), 2, 0.0, True, False)]


def test_upserted_customers_are_written_as_new_versions(spark, scratch_dir):
    target = os.path.join(scratch_dir, "customers")
    first = order_docs.run_customer_upsert(spark, tables("sf0.001"), target)
    second = order_docs.run_customer_upsert(spark, tables("sf0.001"), target)
    assert first.endswith("v000001") and second.endswith("v000002")
    one, two = spark.read.parquet(first), spark.read.parquet(second)
    assert one.count() > 0 and one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def test_defects_come_at_their_rates(spark):
    n = 200_000
    good = {"order_id": F.col("id").cast("string"), "customer_id": F.lit("C1"), "order_date": F.lit("2026-02-01"),
            "product_id": F.lit("P1"), "quantity": F.lit(1), "unit_price": F.lit(5.0), "line_no": F.col("id")}
    rows = spark.range(n).select(*[good.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                   for f in SCHEMAS["order_log"].fields])
    spoilt = orders.inject_order_defects(rows, single_rate=0.04, all_rate=0.01, dup_rate=0.02, above=n)
    bad = F.array(F.col("quantity") == -1, F.col("unit_price") < 0, F.col("order_date") == "INVALID",
                  (F.col("customer_id") == "") | (F.col("product_id") == ""))
    defects = F.size(F.filter(bad, lambda b: b))
    one, every, copies = spoilt.agg(
        F.count_if((defects == 1) & (F.col("line_no") < n)), F.count_if((defects == 4) & (F.col("line_no") < n)),
        F.count_if(F.col("line_no") >= n)).first()
    assert abs(one / n - 0.04) < 0.003 and abs(every / n - 0.01) < 0.002 and abs(copies / n - 0.02) < 0.003
