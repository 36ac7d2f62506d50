"""Product catalogue jobs over the daily full exports: change reports, history, alerts, apply.

Two-export reports filter the snapshot table on the two chosen dates with literal predicates, so
a date-partitioned catalogue is pruned at the scan. The history reports compare all consecutive
days in one join (see ``diff_snapshot_series``).
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import ratio
from tidemark.operators.cdc import (
    apply_changes,
    change_details,
    change_type_order,
    changed_columns,
    diff_snapshot_series,
    diff_snapshots,
    differs,
    reduce_to_one_per_key,
)
from tidemark.plans.orders import orders_cleaned
from tidemark.session import materialize
from tidemark.sources import sinks
from tidemark.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

KEY = "product_id"
# Columns compared between two exports, in reporting order.
COMPARED = ["product_name", "category", "price", "stock", "status", "updated_at"]
PRODUCT_COLUMNS = [KEY, *COMPARED]
# Which of several rows of one product in an export wins when a single row is needed.
PREFERENCE = ["stock", "price", "product_name", "category", "status", "updated_at"]
TYPES = {f.name: f.dataType for f in SCHEMAS["product_snapshots"].fields}
DEFAULT_MARK = dt.date(2026, 2, 25)


def latest_dates(snapshots: DataFrame, n: int = 2) -> list[dt.date]:
    """The ``n`` most recent snapshot dates, newest last (a tiny metadata lookup)."""
    rows = (snapshots.select("snapshot_date").distinct()
            .orderBy(F.desc("snapshot_date")).limit(n).collect())
    return sorted(r[0] for r in rows)


def choose_pair(snapshots: DataFrame, prev_date=None, curr_date=None) -> tuple[dt.date, dt.date]:
    if prev_date is None or curr_date is None:
        found = latest_dates(snapshots, 2)
        if len(found) < 2:
            raise ValueError("the catalogue holds fewer than two snapshot dates")
        prev_date = prev_date or found[0]
        curr_date = curr_date or found[1]
    return _as_date(prev_date), _as_date(curr_date)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def export_of(snapshots: DataFrame, day: dt.date) -> DataFrame:
    """One day's export (the literal date reaches the scan as a pushed filter)."""
    return snapshots.where(F.col("snapshot_date") == F.lit(day))


def compare_exports(spark: SparkSession, root: str, prev_date=None, curr_date=None) -> DataFrame:
    """Pairs of the two chosen exports with change_type and old/new values."""
    snaps = read_table(spark, root, "product_snapshots")
    prev_day, curr_day = choose_pair(snaps, prev_date, curr_date)
    return diff_snapshots(export_of(snaps, prev_day), export_of(snaps, curr_day), [KEY], COMPARED)


def report_of(pairs: DataFrame) -> DataFrame:
    """product_id, change_type, changed_columns and details of each pair."""
    return pairs.select(KEY, "change_type", changed_columns(COMPARED).alias("changed_columns"),
                        change_details(COMPARED, TYPES).alias("details"))


def cdc_report(spark: SparkSession, root: str, prev_date=None, curr_date=None) -> DataFrame:
    """Every product classified INSERT / DELETE / UPDATE / UNCHANGED with what changed."""
    return report_of(compare_exports(spark, root, prev_date, curr_date))


def summary_of(snaps: DataFrame, pairs: DataFrame, prev_day: dt.date, curr_day: dt.date) -> DataFrame:
    sizes = snaps.where(F.col("snapshot_date").isin(prev_day, curr_day)).agg(
        F.count_if(F.col("snapshot_date") == F.lit(prev_day)).alias("prev_rows"),
        F.count_if(F.col("snapshot_date") == F.lit(curr_day)).alias("curr_rows"))
    kinds = pairs.agg(*[F.count_if(F.col("change_type") == t).alias(name) for t, name in
                        [("INSERT", "inserts"), ("DELETE", "deletes"), ("UPDATE", "updates"),
                         ("UNCHANGED", "unchanged")]])
    # Both sides are single-row aggregates.
    return sizes.join(kinds, how="inner")


def cdc_summary(spark: SparkSession, root: str, prev_date=None, curr_date=None) -> DataFrame:
    """Row counts of the two exports and of each change type."""
    snaps = read_table(spark, root, "product_snapshots")
    prev_day, curr_day = choose_pair(snaps, prev_date, curr_date)
    pairs = diff_snapshots(export_of(snaps, prev_day), export_of(snaps, curr_day), [KEY], COMPARED)
    return summary_of(snaps, pairs, prev_day, curr_day)


def cdc_by_category(spark: SparkSession, root: str, prev_date=None, curr_date=None) -> DataFrame:
    """Change counts per category (the newer export's category, else the older one's)."""
    pairs = compare_exports(spark, root, prev_date, curr_date)
    category = F.when(F.col("_in_curr").isNotNull(), F.col("category_new")).otherwise(
        F.col("category_old"))
    return (pairs.withColumn("category", category).groupBy("category").agg(
        *[F.count_if(F.col("change_type") == t).alias(name) for t, name in
          [("DELETE", "deletes"), ("INSERT", "inserts"), ("UNCHANGED", "unchanged"),
           ("UPDATE", "updates")]]))


def cdc_column_counts(spark: SparkSession, root: str, prev_date=None, curr_date=None) -> DataFrame:
    """Number of UPDATE pairs touching each compared column (columns never changed are absent)."""
    updates = compare_exports(spark, root, prev_date, curr_date).where(
        F.col("change_type") == "UPDATE")
    wide = updates.agg(*[F.count_if(differs(c)).alias(c) for c in COMPARED])
    return (wide.unpivot([], COMPARED, "column_name", "update_rows")
            .where(F.col("update_rows") > 0))


def snapshot_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """(snapshot_date, product_id) listed more than once, with row and distinct-row counts."""
    snaps = read_table(spark, root, "product_snapshots")
    cols = snaps.columns
    per_row = snaps.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("snapshot_date", KEY)
            .agg(F.sum("_copies").cast("long").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") > 1))


def snapshot_changed_keys(spark: SparkSession, root: str, prev_date=None, curr_date=None) -> DataFrame:
    """Products in both exports whose records differ, found by comparing whole-record hashes.

    Only (product_id, hash) travels through the shuffle. The hash is SHA-256 over a JSON
    rendering of the compared columns that keeps nulls, so equal hashes mean equal records.
    """
    snaps = read_table(spark, root, "product_snapshots")
    prev_day, curr_day = choose_pair(snaps, prev_date, curr_date)

    def hashed(day: dt.date, name: str) -> DataFrame:
        record = F.to_json(F.struct(*COMPARED), {"ignoreNullFields": "false"})
        return export_of(snaps, day).select(KEY, F.sha2(record, 256).alias(name))

    pairs = hashed(prev_day, "_h_old").join(hashed(curr_day, "_h_new"), KEY)
    return pairs.where(F.col("_h_old") != F.col("_h_new")).select(KEY).distinct()


def changed_since(snapshots: DataFrame, day: dt.date, mark: dt.date) -> DataFrame:
    """Rows of one export with updated_at after ``mark`` (deleted products cannot appear)."""
    return (export_of(snapshots, day).where(F.col("updated_at") > F.lit(mark))
            .select(*PRODUCT_COLUMNS))


def products_changed_since(spark: SparkSession, root: str, snapshot=None,
                           mark: dt.date | str = DEFAULT_MARK) -> DataFrame:
    """Incremental extract: catalogue rows updated after the extraction mark."""
    snaps = read_table(spark, root, "product_snapshots")
    day = _as_date(snapshot) if snapshot else latest_dates(snaps, 1)[0]
    return changed_since(snaps, day, _as_date(mark))


def run_incremental_extract(spark: SparkSession, root: str, out: str, state_file: str,
                            snapshot=None, first_mark: dt.date = DEFAULT_MARK) -> dt.date:
    """Extract rows changed since the stored mark, then store the largest updated_at extracted.

    The mark lives in a one-row JSON table at ``state_file``; the next run starts from it. A mark
    that can't be read is an error, since starting over would extract rows twice.
    """
    mark = _as_date(spark.read.json(state_file).first()["mark"]) if sinks.exists(spark, state_file) else first_mark
    rows = products_changed_since(spark, root, snapshot, mark)
    sinks.replace_table(rows, out)
    newest = spark.read.parquet(out).agg(F.max("updated_at")).first()[0]
    next_mark = newest or mark
    spark.createDataFrame([(json.dumps({"mark": next_mark.isoformat()}),)], "v string") \
        .coalesce(1).write.mode("overwrite").text(state_file)
    log.info("extracted rows changed after %s; next mark %s", mark, next_mark)
    return next_mark


def apply_product_changes(spark: SparkSession, root: str, prev_date=None, curr_date=None) -> DataFrame:
    """The older export with the changes to the newer one applied, one row per product."""
    pairs = compare_exports(spark, root, prev_date, curr_date)
    changes = materialize(pairs.select(KEY, "change_type", *[F.col(f"{c}_new").alias(c) for c in COMPARED]))
    snaps = read_table(spark, root, "product_snapshots")
    prev_day, _ = choose_pair(snaps, prev_date, curr_date)
    target = export_of(snaps, prev_day).select(*PRODUCT_COLUMNS)
    applied = apply_changes(target, changes, [KEY], COMPARED)
    return reduce_to_one_per_key(applied, [KEY], PREFERENCE, COMPARED).select(*PRODUCT_COLUMNS)


def history_pairs(spark: SparkSession, root: str) -> DataFrame:
    snaps = read_table(spark, root, "product_snapshots")
    return diff_snapshot_series(snaps, "snapshot_date", [KEY], COMPARED)


def product_change_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per inserted, deleted or updated product per day, across all exports."""
    pairs = history_pairs(spark, root).where(F.col("change_type") != "UNCHANGED")
    return pairs.select("snapshot_date", KEY, "change_type",
                        changed_columns(COMPARED).alias("changed_columns"))


def price_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every price change between consecutive exports."""
    pairs = history_pairs(spark, root)
    return (pairs.where((F.col("change_type") == "UPDATE") & differs("price"))
            .select("snapshot_date", KEY, F.col("price_old").alias("old_price"),
                    F.col("price_new").alias("new_price")))


def stock_alerts(spark: SparkSession, root: str, low_below: int = 10) -> DataFrame:
    """Stock-change alerts for updated products and low-stock alerts for current products."""
    pairs = history_pairs(spark, root)
    changed = (F.col("change_type") == "UPDATE") & differs("stock")
    low = F.col("change_type").isin("INSERT", "UPDATE", "UNCHANGED") & (F.col("stock_new") < low_below)
    alerts = F.array_compact(F.array(F.when(changed, F.lit("stock_change")), F.when(low, F.lit("low_stock"))))
    return pairs.select("snapshot_date", KEY, F.explode(alerts).alias("alert_type"),
                        F.col("stock_old").alias("old_stock"), F.col("stock_new").alias("new_stock"))


def versions_of(snapshots: DataFrame) -> DataFrame:
    """Every distinct record of a product with the exports between which it was listed unchanged."""
    days = snapshots.select("snapshot_date").distinct()
    by_day = Window.orderBy("snapshot_date")     # one row per export date
    days = days.select("snapshot_date", F.row_number().over(by_day).alias("_number"),
                       F.lead("snapshot_date").over(by_day).alias("_next"))
    records = snapshots.select("snapshot_date", *PRODUCT_COLUMNS).distinct().join(
        F.broadcast(days), "snapshot_date")
    run = F.col("_number") - F.row_number().over(Window.partitionBy(*PRODUCT_COLUMNS).orderBy("_number"))
    return (records.withColumn("_run", run).groupBy(*PRODUCT_COLUMNS, "_run")
            .agg(F.min("snapshot_date").alias("valid_from"), F.max_by("_next", "_number").alias("valid_to"))
            .drop("_run").withColumn("is_current", F.col("valid_to").isNull()))


def product_versions(spark: SparkSession, root: str) -> DataFrame:
    """Product history: each version of each product and the dates it was valid."""
    return versions_of(read_table(spark, root, "product_snapshots"))


def run_versions_job(spark: SparkSession, root: str, out: str) -> None:
    """Write the product history as a Parquet table, replacing the earlier one."""
    sinks.replace_table(product_versions(spark, root), out)


def stock_cover(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """Days that each product's stock lasts at its sales of the latest ``window_days``."""
    last_day = choose_pair(read_table(spark, root, "product_snapshots"))[1]
    day = F.to_date("order_date")
    sold = (orders_cleaned(spark, root).where(F.col("status") == "completed")
            .where(day.between(F.lit(last_day - dt.timedelta(days=window_days - 1)), F.lit(last_day)))
            .groupBy(KEY).agg(F.sum("quantity").alias("units_sold")))
    products = apply_product_changes(spark, root).select(KEY, "stock").join(sold, KEY, "left")
    return products.select(KEY, "stock", F.coalesce("units_sold", F.lit(0)).alias("units_sold")).withColumn(
        "days_of_cover", ratio(F.col("stock") * window_days, F.col("units_sold")))


def run_cdc_job(spark: SparkSession, root: str, out: str, prev_date=None, curr_date=None) -> dict:
    """Write the change report as CSV (INSERT, DELETE, UPDATE, UNCHANGED order) and log counts."""
    snaps = read_table(spark, root, "product_snapshots")
    prev_day, curr_day = choose_pair(snaps, prev_date, curr_date)
    pairs = diff_snapshots(export_of(snaps, prev_day), export_of(snaps, curr_day), [KEY], COMPARED)
    pairs = pairs.persist()
    try:
        report = report_of(pairs).withColumn("_order", change_type_order())
        sinks.write_csv(report.orderBy("_order", KEY, "changed_columns", "details").drop("_order"),
                        out, single_file=False)
        counts = summary_of(snaps, pairs, prev_day, curr_day).first().asDict()
    finally:
        pairs.unpersist()
    log.info("catalogue changes %s -> %s: %s", prev_day, curr_day, counts)
    return counts


def run_apply_job(spark: SparkSession, root: str, table_root: str, prev_date=None,
                  curr_date=None) -> str:
    """Write the applied product table as a new version beside earlier ones; return its path."""
    return sinks.write_next_version(spark, apply_product_changes(spark, root, prev_date, curr_date), table_root)
