"""Order export jobs: validation, deduplication, quarantine, accounting and the order reports.

The cleaning is one scan and two well-spread shuffles: row rules are plain column expressions,
and the first valid copy of each order is found with a grouped ``min(line_no)`` (partial
aggregation absorbs hot order ids) matched back on the unique ``line_no``.

All order reports come from one small aggregate of the cleaned rows per
(order day, region, category, hour, status), the *partials*. The category, region and hour
reports, the pivots and the stored daily partials are thin projections of it, so one cleaning
pass feeds them all and the report work no longer grows with the number of orders.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import (
    hour_of,
    is_blank,
    nan_to_null,
    ratio,
    round_half_even,
    strict_timestamp,
)
from tidemark.operators.dedup import (
    distinct_with_copies,
    flag_kept_per_key,
    keep_per_key,
    keep_unique_keys,
)
from tidemark.operators.defects import inject_defects as spoil_rows
from tidemark.operators.profile import profile_columns
from tidemark.operators.relational import flag_max, global_positions, pivot_sum
from tidemark.operators.stats import exact_median
from tidemark.session import at_once, materialize
from tidemark.sources import sinks
from tidemark.sources.tables import read_table

log = logging.getLogger(__name__)

ORDER_LOG_COLUMNS = [
    "order_id", "customer_id", "order_date", "product_id", "category", "quantity", "unit_price",
    "region", "payment_method", "status", "line_no", "ingested_at",
]
CLEANED_COLUMNS = ORDER_LOG_COLUMNS + ["revenue", "hour"]

# Rule codes of the order validation, in the order they are reported.
REASON_CODES = ["bad_quantity", "negative_price", "bad_order_date", "blank_customer_id",
                "blank_product_id"]

# Category values spread into columns by the region pivot, in column order.
PIVOT_CATEGORIES = ["electronics", "clothing", "food", "books", "home", "toys", "garden"]

# Status values given their own columns in the region/status reports.
STATUS_VALUES = ["completed", "cancelled", "returned"]


def order_rule_failures(ts: Column | None = None) -> list[tuple[str, Column]]:
    """(code, failed?) for each validation rule; every predicate is non-null.

    ``ts`` is the parsed order time when it has already been computed.
    """
    ts = strict_timestamp(F.col("order_date")) if ts is None else ts
    return [
        ("bad_quantity", F.coalesce(F.col("quantity") <= 0, F.lit(True))),
        ("negative_price", F.coalesce(F.col("unit_price") < 0, F.lit(False))),
        ("bad_order_date", ts.isNull()),
        ("blank_customer_id", is_blank(F.col("customer_id"))),
        ("blank_product_id", is_blank(F.col("product_id"))),
    ]


def tag_orders(order_log: DataFrame) -> DataFrame:
    """order_log rows with ``reasons`` (failed rule codes, in rule order) and ``is_valid``.

    A NaN or null price passes the price rule: it only fails when it is below zero.
    """
    with_ts = order_log.withColumn("order_ts", strict_timestamp(F.col("order_date")))
    rules = order_rule_failures(F.col("order_ts"))
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(code)) for code, failed in rules]))
    any_failed = F.lit(False)
    for _, failed in rules:
        any_failed = any_failed | failed
    return (with_ts.withColumn("reasons", reasons)
            .withColumn("is_valid", ~any_failed))


def mark_kept(tagged: DataFrame) -> DataFrame:
    """Add ``is_kept``: the valid row with the lowest line_no of its order_id (null ids as one)."""
    return flag_kept_per_key(tagged, ["order_id"], "line_no", flag="is_kept",
                             where=F.col("is_valid"))


def finish_cleaned(kept: DataFrame) -> DataFrame:
    """Typed, derived columns of kept rows: timestamp order_date, NaN price as null, revenue, hour."""
    ts = F.col("order_ts") if "order_ts" in kept.columns else strict_timestamp(F.col("order_date"))
    price = nan_to_null(F.col("unit_price"))
    return kept.select(
        "order_id", "customer_id", ts.alias("order_date"), "product_id", "category", "quantity",
        price.alias("unit_price"), "region", "payment_method", "status", "line_no", "ingested_at",
        (F.col("quantity") * price).alias("revenue"), hour_of(ts).alias("hour"))


def clean_orders(order_log: DataFrame) -> DataFrame:
    """The cleaned order table: validation first, then the first valid copy of each order."""
    valid = tag_orders(order_log).where(F.col("is_valid")).select(*ORDER_LOG_COLUMNS, "order_ts")
    return finish_cleaned(keep_per_key(valid, ["order_id"], "line_no", keep="first"))


def orders_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order export: every valid order once, with revenue and hour of day."""
    return clean_orders(read_table(spark, root, "order_log"))


def order_log_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, blank and distinct values of every column of the raw export, and the most frequent one."""
    return profile_columns(read_table(spark, root, "order_log"))


# ---------------------------------------------------------------------------------------------
# Quarantine and accounting


def rejects_of(marked: DataFrame) -> DataFrame:
    """Rows the cleaning drops, with the rule codes, or ``['duplicate']`` for later copies."""
    reasons = F.when(F.col("is_valid"), F.array(F.lit("duplicate"))).otherwise(F.col("reasons"))
    return marked.where(~F.col("is_kept")).select(
        "line_no", "order_id", "order_date", reasons.alias("reasons"))


def order_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: every order_log row not in the cleaned table, with why it was dropped."""
    return rejects_of(mark_kept(tag_orders(read_table(spark, root, "order_log"))))


def _counts(marked: DataFrame) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~F.col("is_valid")).alias("invalid_rows"),
        F.count_if(F.col("is_valid") & ~F.col("is_kept")).alias("duplicate_rows"),
        F.count_if(F.col("is_kept")).alias("kept_rows"),
    ]


def accounting_of(marked: DataFrame) -> DataFrame:
    """One row: input, invalid, duplicate and kept rows (input = invalid + duplicate + kept)."""
    return marked.agg(*_counts(marked))


def accounting_of_tagged(tagged: DataFrame) -> DataFrame:
    """Row accounting straight from validation tags, in one aggregate.

    Exactly one row is kept per distinct order_id among valid rows (null ids count as one), so
    kept rows are a distinct count, which Spark computes with partial aggregation; duplicates
    are the remaining valid rows.
    """
    valid = F.col("is_valid")
    distinct_ids = F.count_distinct(F.when(valid, F.col("order_id")))
    null_id = F.coalesce(F.max(F.when(valid & F.col("order_id").isNull(), 1)), F.lit(0))
    counts = tagged.agg(F.count(F.lit(1)).alias("input_rows"),
                        F.count_if(~valid).alias("invalid_rows"),
                        F.count_if(valid).alias("_valid"),
                        (distinct_ids + null_id).alias("kept_rows"))
    return counts.select("input_rows", "invalid_rows",
                         (F.col("_valid") - F.col("kept_rows")).alias("duplicate_rows"),
                         F.col("kept_rows").cast("long").alias("kept_rows"))


def order_log_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Row accounting of one cleaning run of the order export."""
    return accounting_of_tagged(tag_orders(read_table(spark, root, "order_log")))


def quality_gate_of(marked: DataFrame, abort_above: float = 0.10, warn_above: float = 0.05,
                    drop_warn_at: float = -0.30) -> DataFrame:
    """Per arrival day: rejects by reason, kept rows, change against the previous day, a verdict."""
    per_reason = [F.count_if(F.array_contains("reasons", code)).alias(code) for code in REASON_CODES]
    counts = _counts(marked)
    daily = (marked.withColumn("ingest_day", F.to_date("ingested_at"))
             .groupBy("ingest_day")
             .agg(counts[0], counts[1], *per_reason, counts[2], counts[3]))
    # One row per day: a window over the whole (tiny) table finds the previous calendar day.
    by_day = Window.orderBy("ingest_day")
    prev_day = F.lag("ingest_day").over(by_day)
    prev_kept = F.lag("kept_rows").over(by_day)
    kept_change = F.when((prev_day == F.date_sub("ingest_day", 1)) & (prev_kept != 0),
                         F.col("kept_rows") / prev_kept - 1)
    share = ratio(F.col("invalid_rows"), F.col("input_rows"))
    daily = daily.withColumn("invalid_share", share).withColumn("kept_change", kept_change)
    level = (F.when(F.col("invalid_share") > abort_above, "abort")
             .when((F.col("invalid_share") > warn_above)
                   | F.coalesce(F.col("kept_change") <= drop_warn_at, F.lit(False)), "warn")
             .otherwise("ok"))
    return daily.withColumn("level", level)


def daily_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day reject counts by reason and a pass / warn / abort verdict."""
    return quality_gate_of(mark_kept(tag_orders(read_table(spark, root, "order_log"))))


# ---------------------------------------------------------------------------------------------
# Partials and the reports built on them

PARTIAL_KEYS = ["order_day", "region", "category", "hour", "status"]


def partials_of(cleaned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sums per (order_day, region, category, hour, status); null keys are groups of their own."""
    keys = keys or PARTIAL_KEYS
    return (cleaned.withColumn("order_day", F.to_date("order_date"))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("quantity").alias("quantity_sum"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue_sum"),
                 F.count_if(F.col("status") == "cancelled").alias("cancelled_count")))


def daily_order_partials(spark: SparkSession, root: str) -> DataFrame:
    """Per-day partial sums of the cleaned orders, to be stored and rolled up later."""
    return partials_of(orders_cleaned(spark, root))


def category_report(partials: DataFrame) -> DataFrame:
    """Completed totals per category (unrounded)."""
    done = partials.where((F.col("status") == "completed") & F.col("category").isNotNull())
    return (done.groupBy("category")
            .agg(F.sum("row_count").alias("total_orders"),
                 F.sum("quantity_sum").alias("total_quantity"),
                 F.sum("revenue_sum").alias("total_revenue"))
            .withColumn("avg_order_value", F.col("total_revenue") / F.col("total_orders")))


def hour_report(partials: DataFrame) -> DataFrame:
    """Completed orders and revenue per hour of day, with the busiest hours flagged."""
    per_hour = (partials.where(F.col("status") == "completed")
                .groupBy("hour")
                .agg(F.sum("row_count").alias("total_orders"),
                     F.sum("revenue_sum").alias("total_revenue")))
    return flag_max(per_hour, "total_orders", "peak_flag")


def region_report(partials: DataFrame) -> DataFrame:
    """Completed revenue, best category and cancellation rate per region (any input of partials).

    ``partials`` needs region, category, status, row_count and revenue_sum columns; it may be
    at any grain at or below (region, category, status). The report is one lineage: sums per
    (region, category), then one aggregate per region that also picks the best category.
    """
    completed = F.col("status") == "completed"
    per_category = (partials.where(F.col("region").isNotNull())
                    .groupBy("region", "category")
                    .agg(F.sum(F.when(completed, F.col("row_count"))).alias("_done"),
                         F.sum(F.when(completed, F.col("revenue_sum"))).alias("_done_revenue"),
                         F.sum("row_count").alias("_rows"),
                         F.sum(F.when(F.col("status") == "cancelled", F.col("row_count")))
                         .alias("_cancelled")))
    candidate = F.col("category").isNotNull() & F.col("_done").isNotNull()
    best = F.min_by(F.when(candidate, F.col("category")),
                    F.when(candidate, F.struct(-F.col("_done_revenue"), F.col("category"))))
    return (per_category.groupBy("region").agg(
        F.coalesce(F.sum("_done"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum("_done_revenue"), F.lit(0.0)).alias("total_revenue"),
        best.alias("top_category"),
        F.sum("_rows").cast("long").alias("total_all"),
        F.coalesce(F.sum("_cancelled"), F.lit(0)).cast("long").alias("cancelled"))
        .withColumn("cancelled_rate", round_half_even(F.col("cancelled") / F.col("total_all"), 4)))


def orders_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Completed order totals per category from the cleaned order export."""
    return category_report(partials_of(orders_cleaned(spark, root)))


def orders_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders and revenue per hour of day with the peak hours flagged."""
    return hour_report(partials_of(orders_cleaned(spark, root)))


def orders_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per-region completed revenue, best category and cancellation rate."""
    return region_report(partials_of(orders_cleaned(spark, root)))


def daily_trend_of(partials: DataFrame, days: int = 7) -> DataFrame:
    """Completed orders and revenue per order day, with sums over the trailing ``days`` days.

    The trailing window covers calendar days (a day without orders adds nothing), so the sums
    are right across gaps. Its input is one row per order day, a table bounded by the calendar
    rather than by the number of orders, so it is ranked as a whole.
    """
    per_day = (partials.where((F.col("status") == "completed") & F.col("order_day").isNotNull())
               .groupBy("order_day")
               .agg(F.sum("row_count").alias("total_orders"),
                    F.sum("revenue_sum").alias("total_revenue")))
    day_number = F.datediff(F.col("order_day"), F.lit("1970-01-01").cast("date"))
    trailing = Window.orderBy(day_number).rangeBetween(-(days - 1), 0)
    return per_day.select("order_day", "total_orders", "total_revenue",
                          F.sum("total_orders").over(trailing).alias(f"orders_{days}d"),
                          F.sum("total_revenue").over(trailing).alias(f"revenue_{days}d"))


def daily_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders and revenue per order day with trailing seven-day sums."""
    return daily_trend_of(partials_of(orders_cleaned(spark, root)))


def region_report_from_partials(partials: DataFrame, first_day: dt.date | str | None = None,
                                last_day: dt.date | str | None = None) -> DataFrame:
    """Roll stored partials for order days in [first_day, last_day] up into the region report."""
    chosen = partials
    if first_day is not None:
        chosen = chosen.where(F.col("order_day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        chosen = chosen.where(F.col("order_day") <= F.lit(last_day).cast("date"))
    return region_report(chosen)


def orders_by_region_from_partials(spark: SparkSession, root: str,
                                   first_day: dt.date | str | None = None,
                                   last_day: dt.date | str | None = None) -> DataFrame:
    """The region report rolled up from daily partials over a range of order days."""
    return region_report_from_partials(daily_order_partials(spark, root), first_day, last_day)


def region_category_revenue_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue by region, one column per category; empty cells are null."""
    partials = partials_of(orders_cleaned(spark, root), ["region", "category", "status"])
    done = partials.where((F.col("status") == "completed") & F.col("region").isNotNull())
    return pivot_sum(done, "region", "category", PIVOT_CATEGORIES, F.col("revenue_sum"))


def region_status_pivot_table(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per region and status, one wide row per region, empty cells zero."""
    partials = partials_of(orders_cleaned(spark, root), ["region", "status"])
    cells = []
    for s in STATUS_VALUES:
        hit = F.col("status") == s
        cells.append(F.coalesce(F.sum(F.when(hit, F.col("row_count"))), F.lit(0)).cast("long")
                     .alias(f"{s}_orders"))
        cells.append(F.coalesce(F.sum(F.when(hit, F.col("revenue_sum"))), F.lit(0.0))
                     .alias(f"{s}_revenue"))
    return partials.where(F.col("region").isNotNull()).groupBy("region").agg(*cells)


def region_status_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Region by status counts with an 'All' row of column totals and each region's share.

    One ``rollup`` gives the region rows and the total row in the same aggregate.
    """
    partials = partials_of(orders_cleaned(spark, root), ["region", "status"])
    rows = partials.where(F.col("region").isNotNull() & F.col("status").isNotNull())
    count_of = [F.coalesce(F.sum(F.when(F.col("status") == s, F.col("row_count"))), F.lit(0))
                .cast("long").alias(s) for s in STATUS_VALUES]
    other = F.coalesce(F.sum(F.when(~F.col("status").isin(STATUS_VALUES), F.col("row_count"))),
                       F.lit(0)).cast("long").alias("other")
    table = rows.rollup("region").agg(
        *count_of, other, F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("total"),
        F.grouping_id().alias("_level"))
    table = table.withColumn("region", F.when(F.col("_level") == 1, F.lit("All"))
                             .otherwise(F.col("region")))
    # The table holds one row per region plus the total row: a window over all of it is small.
    grand = F.max(F.when(F.col("_level") == 1, F.col("total"))).over(Window.partitionBy())
    return (table.withColumn("table_share", F.col("total").cast("double") / grand)
            .drop("_level"))


# ---------------------------------------------------------------------------------------------
# Row-level views of the export


def orders_unique_only(spark: SparkSession, root: str) -> DataFrame:
    """order_log rows whose order_id occurs exactly once (null ids count as one value)."""
    return keep_unique_keys(read_table(spark, root, "order_log"), ["order_id"])


def order_log_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order records, ignoring export position and arrival time, with copy counts."""
    cols = [c for c in ORDER_LOG_COLUMNS if c not in ("line_no", "ingested_at")]
    return distinct_with_copies(read_table(spark, root, "order_log"), cols)


def latest_order_version(spark: SparkSession, root: str) -> DataFrame:
    """The last row (highest line_no) of each non-null order_id."""
    log_rows = read_table(spark, root, "order_log").where(F.col("order_id").isNotNull())
    return keep_per_key(log_rows, ["order_id"], "line_no", keep="last").select(*ORDER_LOG_COLUMNS)


def id_columns_projection(spark: SparkSession, root: str) -> DataFrame:
    """The export's identifier columns (names ending in _id), then its double columns."""
    df = read_table(spark, root, "order_log")
    ids = [f.name for f in df.schema.fields if f.name.endswith("_id")]
    doubles = [f.name for f in df.schema.fields
               if f.dataType.typeName() == "double" and f.name not in ids]
    return df.select(*ids, *doubles)


# ---------------------------------------------------------------------------------------------
# Customer views


def customer_totals_of(cleaned: DataFrame) -> DataFrame:
    """Per customer: all cleaned rows and completed revenue (null revenue as 0)."""
    return cleaned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("customer_orders"),
        F.coalesce(F.sum(F.when(F.col("status") == "completed", F.coalesce("revenue", F.lit(0.0)))),
                   F.lit(0.0)).alias("customer_revenue"))


def orders_with_customer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned order row with its customer's order count and completed revenue.

    The per-customer totals are stored first. Both sides of the join then come straight from
    a shuffle, or the totals are small enough to broadcast, so adaptive execution can split the
    rows of a guest account that holds a large share of the orders.
    """
    cleaned = orders_cleaned(spark, root)
    totals = materialize(customer_totals_of(cleaned))
    return (cleaned.join(totals, "customer_id", "left")
            .select("line_no", "order_id", "customer_id", "revenue", "customer_orders",
                    "customer_revenue"))


def repeat_customer_orders(spark: SparkSession, root: str, min_completed: int = 3) -> DataFrame:
    """All cleaned orders of customers with at least ``min_completed`` completed orders."""
    cleaned = orders_cleaned(spark, root)
    repeaters = materialize(cleaned.where(F.col("status") == "completed").groupBy("customer_id")
                            .agg(F.count(F.lit(1)).alias("_done"))
                            .where(F.col("_done") >= min_completed).select("customer_id"))
    return (cleaned.join(repeaters, "customer_id", "left_semi")
            .select("line_no", "order_id", "customer_id", "status", "revenue"))


def customer_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked by completed revenue, then completed orders, then id; positions distinct."""
    done = orders_cleaned(spark, root).where(F.col("status") == "completed")
    per_customer = done.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.coalesce(F.sum(F.coalesce("revenue", F.lit(0.0))), F.lit(0.0)).alias("total_revenue"))
    order = [F.desc("total_revenue"), F.desc("completed_orders"), F.asc("customer_id")]
    return global_positions(per_customer, order, "position").select(
        "customer_id", "completed_orders", "total_revenue", "position")


def retention_of(cleaned: DataFrame) -> DataFrame:
    """Per week of first completed order and week after it: customers who ordered again."""
    week = F.trunc(F.to_date("order_date"), "week")
    weeks = (cleaned.where(F.col("status") == "completed").select("customer_id", week.alias("_week")).distinct()
             .withColumn("cohort_week", F.min("_week").over(Window.partitionBy("customer_id"))))
    active = weeks.groupBy(
        "cohort_week", (F.datediff("_week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max("active_customers").over(Window.partitionBy("cohort_week"))  # all are active in week 0
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_later", "cohort_size", "active_customers",
        round_half_even(ratio(F.col("active_customers"), F.col("cohort_size")), 4).alias("retention_rate"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-order week come back in the weeks after."""
    return retention_of(orders_cleaned(spark, root))


# ---------------------------------------------------------------------------------------------
# Row expressions and statistics


def order_value_labels(spark: SparkSession, root: str, high_from: float = 100000,
                       medium_from: float = 10000) -> DataFrame:
    """Value band and a one-line summary for each cleaned order."""
    cleaned = orders_cleaned(spark, root)
    band = (F.when(F.col("revenue").isNull(), "unknown")
            .when(F.col("revenue") >= high_from, "high")
            .when(F.col("revenue") >= medium_from, "medium")
            .otherwise("low"))
    # Two decimals, half up, no grouping separators: decimal rounding of the exact value.
    price_text = F.coalesce(
        F.col("unit_price").cast("decimal(38,10)").cast("decimal(38,2)").cast("string"),
        F.lit("n/a"))
    summary = F.concat(F.coalesce(F.col("order_id"), F.lit("n/a")), F.lit(": "),
                       F.col("quantity").cast("string"), F.lit(" x "), price_text)
    return cleaned.select("line_no", "revenue", band.alias("value_band"), summary.alias("summary"))


def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per category: rows, exact median, sample deviation, first and last non-null price."""
    cleaned = materialize(orders_cleaned(spark, root).where(F.col("category").isNotNull())
                          .select("category", "unit_price", "line_no"))
    priced = F.col("unit_price").isNotNull()
    basic = cleaned.groupBy("category").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.stddev_samp("unit_price").alias("stddev_price"),
        F.min_by(F.when(priced, F.col("unit_price")), F.when(priced, F.col("line_no")))
        .alias("first_price"),
        F.max_by(F.when(priced, F.col("unit_price")), F.when(priced, F.col("line_no")))
        .alias("last_price"))
    medians = exact_median(cleaned, ["category"], "unit_price", name="median_price")
    return (basic.join(medians, "category", "left")
            .select("category", "row_count", "median_price", "stddev_price", "first_price",
                    "last_price"))


# ---------------------------------------------------------------------------------------------
# Orders against the catalogue


def order_snapshot_match(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders matched to their own day's catalogue rows on product and date."""
    cleaned = orders_cleaned(spark, root).withColumn("order_day", F.to_date("order_date"))
    snaps = read_table(spark, root, "product_snapshots").select(
        "product_id", F.col("snapshot_date").alias("order_day"),
        F.col("price").alias("price_snapshot"), F.col("category").alias("category_snapshot"),
        "stock")
    return (cleaned.join(snaps, ["product_id", "order_day"], "inner")
            .select("line_no", "product_id", "order_day", "unit_price", "price_snapshot",
                    F.col("category").alias("category_order"), "category_snapshot", "stock"))


def order_products_without_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ordered product ids that no catalogue export lists."""
    ordered = orders_cleaned(spark, root).where(F.col("product_id").isNotNull()).select("product_id")
    listed = read_table(spark, root, "product_snapshots").select("product_id")
    return ordered.distinct().join(listed, "product_id", "left_anti")


def price_drift_of(cleaned: DataFrame, snapshots: DataFrame, warn_share: float = 0.05) -> DataFrame:
    """Per order day and category: gaps between unit prices and that day's catalogue prices.

    A product listed at several prices on a day has no catalogue price. The listed prices are
    stored, so that the join can split the orders of a product that sells more than others.
    """
    listed = materialize(
        snapshots.groupBy("product_id", F.col("snapshot_date").alias("order_day"))
        .agg(F.min("price").alias("_price"), F.max("price").alias("_highest"))
        .where(F.col("_price") == F.col("_highest")).drop("_highest"))
    lines = cleaned.select(F.to_date("order_date").alias("order_day"), "category", "product_id", "unit_price")
    gap = F.col("unit_price") - F.col("_price")
    per_day = (lines.join(listed, ["product_id", "order_day"], "left").withColumn("_gap", gap)
               .groupBy("order_day", "category").agg(
        F.count(F.lit(1)).alias("line_count"), F.count("_gap").alias("compared_count"),
        F.count_if(F.col("_gap") != 0).alias("off_count"),
        F.avg("_gap").alias("mean_gap"), F.avg(F.abs("_gap")).alias("mean_abs_gap")))
    return per_day.withColumn("is_flagged", ratio(F.col("off_count"), F.col("compared_count")) > warn_share)


def order_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far order prices lie from the catalogue, flagging days priced off it."""
    return price_drift_of(orders_cleaned(spark, root), read_table(spark, root, "product_snapshots"))


def arrival_lag_of(cleaned: DataFrame) -> DataFrame:
    """Per arrival day and whole days of lag (arrival date - order date): cleaned orders."""
    lag = F.datediff(F.to_date("ingested_at"), F.to_date("order_date")).cast("int")
    return (cleaned.groupBy(F.to_date("ingested_at").alias("ingest_day"), lag.alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("orders")))


def order_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """How many cleaned orders arrived 0, 1, 2, ... days after their order date, per arrival day.

    Sizes the late-data allowance of the order stream and of the daily partial refresh.
    """
    return arrival_lag_of(orders_cleaned(spark, root))


# ---------------------------------------------------------------------------------------------
# Defect injection for load tests


def as_order_log(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows back in order_log's columns, order_date as yyyy-MM-ddTHH:mm:ss text."""
    return cleaned.withColumn("order_date",
                              F.date_format("order_date", "yyyy-MM-dd'T'HH:mm:ss")).select(
        *ORDER_LOG_COLUMNS)


# The four single defects, in equal shares, and the all-defects change, as values written.
SINGLE_DEFECTS = [
    lambda pick: {"quantity": F.lit(-1).cast("long")},
    lambda pick: {"unit_price": F.lit(-99.9)},
    lambda pick: {"order_date": F.lit("INVALID")},
    lambda pick: {"customer_id": F.when(pick < 0.5, F.lit("")),
                  "product_id": F.when(pick >= 0.5, F.lit(""))},
]
def all_defects() -> dict[str, Column]:
    return {"quantity": F.lit(-1).cast("long"), "unit_price": F.lit(-99.9),
            "order_date": F.lit("INVALID"), "customer_id": F.lit(""), "product_id": F.lit("")}


def inject_order_defects(cleaned_rows: DataFrame, single_rate: float = 0.02,
                         all_rate: float = 0.01, dup_rate: float = 0.02, seed: int = 42,
                         above: int | None = None) -> DataFrame:
    """A defective copy of order rows (order_log columns) at the given rates."""
    return spoil_rows(cleaned_rows, "line_no", SINGLE_DEFECTS, all_defects(), single_rate,
                      all_rate, dup_rate, seed, above)


def inject_defects(spark: SparkSession, root: str, single_rate: float = 0.02,
                   all_rate: float = 0.01, dup_rate: float = 0.02, seed: int = 42) -> DataFrame:
    """Spoil the cleaned orders at set rates and append re-sent copies, for load tests."""
    log_rows = read_table(spark, root, "order_log")
    top = log_rows.agg(F.max("line_no")).first()[0] or 0
    return inject_order_defects(as_order_log(clean_orders(log_rows)), single_rate, all_rate,
                                dup_rate, seed, above=top)


# ---------------------------------------------------------------------------------------------
# The batch job


def run_order_job(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Clean the export once and write the cleaned table, quarantine, partials and reports.

    Outputs under ``out``: ``orders_cleaned`` and ``order_rejects`` (Parquet, replaced),
    ``daily_partials`` (Parquet by order_day, only the days present are replaced), and the CSV
    reports ``orders_by_category``, ``orders_by_region`` and ``orders_by_hour``. Returns the row
    accounting, which is also logged.
    """
    marked = materialize(mark_kept(tag_orders(read_table(spark, root, "order_log"))))
    cleaned = finish_cleaned(marked.where(F.col("is_kept")))
    counts, partials, *_ = at_once(
        spark,
        lambda: accounting_of(marked).first().asDict(),
        lambda: materialize(partials_of(cleaned)),
        lambda: sinks.replace_table(cleaned, f"{out}/orders_cleaned"),
        lambda: sinks.replace_table(rejects_of(marked), f"{out}/order_rejects"))
    log.info("order cleaning: %s", counts)
    at_once(
        spark,
        lambda: sinks.replace_partitions(partials, f"{out}/daily_partials", ["order_day"]),
        lambda: sinks.write_csv(category_report(partials), f"{out}/orders_by_category", ["category"]),
        lambda: sinks.write_csv(region_report(partials), f"{out}/orders_by_region", ["region"]),
        lambda: sinks.write_csv(hour_report(partials), f"{out}/orders_by_hour", ["hour"]))
    return counts
