"""A customer with a third of all orders is joined by several tasks, with the same result."""

import collections
import datetime as dt

import pytest

from tidemark.plans import orders
from tidemark.sources.tables import SCHEMAS

SMALL_PARTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rows = [(f"O{i}", "guest" if i % 3 == 0 else f"C{i % 4000}", "2026-02-01 10:00:00", "P1", "books", 1 + i % 3, 2.0, "north",
             "card", "completed" if i % 2 else "cancelled", i, dt.datetime(2026, 2, 2)) for i in range(30_000)]
    folder = str(tmp_path_factory.mktemp("hot"))
    spark.createDataFrame(rows, SCHEMAS["order_log"]).repartition(8).write.parquet(f"{folder}/order_log.parquet")
    return folder


@pytest.fixture(scope="module")
def cleaned(spark, root):
    return orders.orders_cleaned(spark, root).collect()


def run_with_small_parts(spark, query, root):
    before = {k: spark.conf.get(k, None) for k in SMALL_PARTS}
    for key, value in SMALL_PARTS.items():
        spark.conf.set(key, value)
    try:
        result = query(spark, root)
        return result.collect(), result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_totals_of_a_hot_customer(spark, root, cleaned):
    rows, plan = run_with_small_parts(spark, orders.orders_with_customer_totals, root)
    count, revenue = collections.Counter(), collections.Counter()
    for r in cleaned:
        count[r.customer_id] += 1
        revenue[r.customer_id] += r.revenue if r.status == "completed" else 0.0
    assert "skew=true" in plan
    assert sorted((r.line_no, r.customer_orders, r.customer_revenue) for r in rows) == sorted(
        (r.line_no, count[r.customer_id], revenue[r.customer_id]) for r in cleaned)


def test_orders_of_hot_repeat_customers(spark, root, cleaned):
    rows, plan = run_with_small_parts(spark, orders.repeat_customer_orders, root)
    done = collections.Counter(r.customer_id for r in cleaned if r.status == "completed")
    assert "skew=true" in plan
    assert sorted(r.line_no for r in rows) == sorted(r.line_no for r in cleaned if done[r.customer_id] >= 3)
