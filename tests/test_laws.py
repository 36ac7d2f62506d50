"""Laws that hold whatever the data: error bounds, cutoffs, partition counts."""

import math

from pyspark.sql import functions as F

from conftest import assert_same_rows, tables
from tidemark.plans import access, order_docs, orders
from tidemark.sources.tables import read_table


def test_approximate_median_is_a_value_ranked_near_the_middle(spark):
    root = tables("sf0.01")
    raw = read_table(spark, root, "web_access")
    approx = access.access_median_approx(spark, root)
    assert approx.count() == access.access_cleaned(spark, root).count()
    bounded = access._timed_and_bounded(raw)
    keys = ["user_id", "timestamp", "page", "action", "status_code"]
    missing = bounded.where(F.col("duration_sec").isNull() & F.col("action").isNotNull()).select(*keys)
    cond = [approx[k].eqNullSafe(missing[k]) for k in keys]
    filled = approx.join(missing, cond, "left_semi").select("action", "duration_sec").distinct()
    fills = {}
    for r in filled.collect():
        fills.setdefault(r.action, set()).add(r.duration_sec)
    values = {}
    for r in bounded.where(F.col("action").isNotNull() & F.col("duration_sec").isNotNull()).collect():
        values.setdefault(r.action, []).append(r.duration_sec)
    assert fills
    for action, chosen in fills.items():
        assert len(chosen) == 1, action
        data = sorted(values[action])
        n, value = len(data), next(iter(chosen))
        ranks = [i + 1 for i, v in enumerate(data) if v == value]
        assert ranks and min(abs(rank - n / 2) for rank in ranks) <= math.ceil(0.01 * n), action


def test_customer_upsert_equals_full_rebuild_for_any_cutoff(spark):
    import datetime as dt

    root = tables("sf0.01")
    full = order_docs.customer_upsert(spark, root, dt.datetime(2000, 1, 1))
    for cutoff in [dt.datetime(2026, 2, 10), dt.datetime(2026, 2, 15), dt.datetime(2026, 2, 27)]:
        got = order_docs.customer_upsert(spark, root, cutoff)
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in full.collect()],
                         str(cutoff))
    names = order_docs.normalized_customers(spark, root)
    assert_same_rows([tuple(r)[:3] for r in full.collect()], [tuple(r) for r in names.collect()])


def test_reports_do_not_depend_on_the_number_of_partitions(spark):
    root = tables("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [tuple(r) for r in orders.orders_by_region(spark, root).collect()]
        ranked_few = [tuple(r) for r in orders.customer_revenue_ranking(spark, root).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [tuple(r) for r in orders.orders_by_region(spark, root).collect()]
        ranked_many = [tuple(r) for r in orders.customer_revenue_ranking(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many, "region report")
    assert_same_rows(ranked_few, ranked_many, "ranking")
