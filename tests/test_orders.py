"""Order cleaning and reports on small hand-built exports with the awkward cases spelled out."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import orders
from tidemark.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 2, 1, 9, 0, 0)


def order(line_no, order_id="o1", customer="C000000002", date="2026-02-01T09:00:00",
          product="P00000001", category="toys", quantity=1, price=100.0, region="north",
          status="completed"):
    return (order_id, customer, date, product, category, quantity, price, region, "cash", status,
            line_no, T0 + dt.timedelta(minutes=line_no))


def export(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["order_log"])


def test_validation_runs_before_deduplication(spark):
    rows = [order(1, "o1", quantity=-1), order(2, "o1", quantity=3), order(3, "o1", quantity=5)]
    cleaned = orders.clean_orders(export(spark, rows)).collect()
    assert [(r.line_no, r.quantity) for r in cleaned] == [(2, 3)]


def test_rule_details(spark):
    rows = [
        order(1, "a", price=None),                     # null price passes, adds no revenue
        order(2, "b", price=float("nan")),             # NaN price passes and becomes null
        order(3, "c", price=0.0),                      # zero price passes
        order(4, "d", price=-99.9),                    # negative price fails
        order(5, "e", date="2026-02-01 09:00:00"),     # space layout passes
        order(6, "f", date="2026-02-01"),              # date only fails
        order(7, "g", date="2026-02-30T09:00:00"),     # impossible day fails
        order(8, "h", customer="\t　"),                 # white space only fails
        order(9, "i", product=""),                     # empty fails
        order(10, "j", quantity=0),                    # zero quantity fails
        order(11, "k", quantity=None),                 # null quantity fails
        order(12, None), order(13, None),              # null ids are one key
    ]
    marked = orders.mark_kept(orders.tag_orders(export(spark, rows)))
    kept = {r.line_no for r in marked.where("is_kept").collect()}
    assert kept == {1, 2, 3, 5, 12}
    rejects = {r.line_no: r.reasons for r in orders.rejects_of(marked).collect()}
    assert rejects == {4: ["negative_price"], 6: ["bad_order_date"], 7: ["bad_order_date"],
                       8: ["blank_customer_id"], 9: ["blank_product_id"], 10: ["bad_quantity"],
                       11: ["bad_quantity"], 13: ["duplicate"]}
    counts = orders.accounting_of(marked).first()
    assert (counts.input_rows, counts.invalid_rows, counts.duplicate_rows, counts.kept_rows) == (
        13, 7, 1, 5)
    direct = orders.accounting_of_tagged(orders.tag_orders(export(spark, rows))).first()
    assert tuple(direct) == tuple(counts)
    cleaned = {r.line_no: r for r in orders.finish_cleaned(marked.where("is_kept")).collect()}
    assert cleaned[1].revenue is None and cleaned[2].unit_price is None
    assert cleaned[5].order_date == dt.datetime(2026, 2, 1, 9) and cleaned[5].hour == 9


def test_several_failures_are_listed_in_rule_order(spark):
    rows = [order(1, quantity=-1, price=-1.0, date="x", customer=None, product=" ")]
    reasons = orders.rejects_of(orders.mark_kept(orders.tag_orders(export(spark, rows)))).first()
    assert reasons.reasons == orders.REASON_CODES


def test_empty_export_gives_zero_accounting(spark):
    counts = orders.accounting_of(orders.mark_kept(orders.tag_orders(export(spark, [])))).first()
    assert tuple(counts) == (0, 0, 0, 0)
    assert tuple(orders.accounting_of_tagged(orders.tag_orders(export(spark, []))).first()) == (
        0, 0, 0, 0)


def test_region_report_rows_ties_and_all_cancelled_regions(spark):
    rows = [
        order(1, "a", region="north", category="toys", price=50.0),
        order(2, "b", region="north", category="food", price=50.0),
        order(3, "c", region="north", category="home", status="cancelled", price=500.0),
        order(4, "d", region="south", status="cancelled"),
        order(5, "e", region="south", status=None),
        order(6, "f", region=None),
        order(7, "g", region="west", category=None, price=10.0),
    ]
    cleaned = orders.clean_orders(export(spark, rows))
    report = {r.region: r for r in orders.region_report(orders.partials_of(cleaned)).collect()}
    assert set(report) == {"north", "south", "west"}
    north = report["north"]
    assert (north.total_orders, north.total_revenue, north.top_category, north.total_all,
            north.cancelled, north.cancelled_rate) == (2, 100.0, "food", 3, 1, 0.3333)
    south = report["south"]
    assert (south.total_orders, south.total_revenue, south.top_category, south.total_all,
            south.cancelled, south.cancelled_rate) == (0, 0.0, None, 2, 1, 0.5)
    assert report["west"].top_category is None and report["west"].total_revenue == 10.0


def test_hour_report_flags_every_peak(spark):
    rows = [order(i, f"o{i}", date=f"2026-02-0{d}T{h:02d}:00:00")
            for i, (d, h) in enumerate([(1, 9), (2, 9), (1, 10), (3, 10), (1, 11)], start=1)]
    got = {r.hour: (r.total_orders, r.peak_flag)
           for r in orders.hour_report(orders.partials_of(orders.clean_orders(export(spark, rows)))).collect()}
    assert got == {9: (2, 1), 10: (2, 1), 11: (1, 0)}


def test_partials_roll_up_to_the_same_report_over_a_day_range(spark):
    rows = [order(i, f"o{i}", date=f"2026-02-{d:02d}T10:00:00", region=r, price=float(i))
            for i, (d, r) in enumerate([(1, "n"), (2, "n"), (2, "s"), (3, "s"), (3, "n")], start=1)]
    cleaned = orders.clean_orders(export(spark, rows))
    partials = orders.partials_of(cleaned)
    ranged = orders.region_report_from_partials(partials, "2026-02-02", "2026-02-03")
    direct = orders.region_report(orders.partials_of(
        cleaned.where(F.to_date("order_date").between("2026-02-02", "2026-02-03"))))
    assert sorted(map(tuple, ranged.collect())) == sorted(map(tuple, direct.collect()))


def test_injected_defects_are_deterministic_and_cleanable(spark):
    rows = [order(i, f"o{i}") for i in range(1, 401)]
    clean_rows = orders.as_order_log(orders.clean_orders(export(spark, rows)))
    spoiled = orders.inject_order_defects(clean_rows, 0.2, 0.1, 0.2, seed=11)
    again = orders.inject_order_defects(clean_rows, 0.2, 0.1, 0.2, seed=11)
    assert sorted(map(tuple, spoiled.collect())) == sorted(map(tuple, again.collect()))
    touched = spoiled.join(clean_rows, list(clean_rows.columns), "left_anti").select("line_no")
    untouched = clean_rows.join(touched, "line_no", "left_anti").select("line_no")
    recleaned = orders.clean_orders(spoiled).select("line_no")
    assert untouched.join(recleaned, "line_no", "left_anti").count() == 0
    assert spoiled.count() > clean_rows.count()
    assert spoiled.select("line_no").distinct().count() == spoiled.count()


def test_daily_trend_sums_trailing_calendar_days_across_gaps(spark):
    d = dt.date(2026, 2, 1)
    # (order_day, status, row_count, revenue_sum) partial rows; day 3-8 has no orders.
    rows = [(d, "completed", 2, 10.0), (d, "completed", 1, 5.0), (d, "cancelled", 4, 99.0),
            (d + dt.timedelta(days=1), "completed", 3, 30.0),
            (d + dt.timedelta(days=9), "completed", 1, 1.5),
            (d + dt.timedelta(days=12), "completed", 2, 2.5),
            (None, "completed", 7, 70.0)]
    partials = spark.createDataFrame(
        rows, "order_day date, status string, row_count bigint, revenue_sum double")
    got = sorted(tuple(r) for r in orders.daily_trend_of(partials).collect())
    per_day = {}
    for day, status, n, revenue in rows:
        if status == "completed" and day is not None:
            o, r = per_day.get(day, (0, 0.0))
            per_day[day] = (o + n, r + revenue)
    expected = []
    for day, (o, r) in sorted(per_day.items()):
        window = [v for k, v in per_day.items() if 0 <= (day - k).days <= 6]
        expected.append((day, o, r, sum(v[0] for v in window), sum(v[1] for v in window)))
    assert got == expected
    assert got[2][3:] == (1, 1.5)
