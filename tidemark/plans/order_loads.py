"""The order export loaded by arrival day, against what earlier days stored.

A load reads only its own rows and, of all orders stored before, their ids. Everything it writes lies in
folders of its own days, so a load that failed or runs again replaces its own output and counts nothing
twice. Stored under one folder: ``orders`` (cleaned rows by load day), ``partials`` (sums by order day
and load day) and ``log`` (one row per load).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import nan_to_null
from tidemark.operators.dedup import known_keys
from tidemark.plans.orders import PARTIAL_KEYS, finish_cleaned, partials_of, tag_orders
from tidemark.session import checkpoint_root, materialize
from tidemark.sources import sinks
from tidemark.sources.tables import read_table


def loads_before(spark: SparkSession, store: str, day: dt.date) -> DataFrame | None:
    """Ids of the orders that loads of earlier days stored, None if there are none."""
    if not sinks.exists(spark, f"{store}/orders"):
        return None
    return spark.read.schema("order_id string, load_day date").parquet(f"{store}/orders").where(F.col("load_day") < F.lit(day))


def load_orders(spark: SparkSession, rows: DataFrame, store: str) -> None:
    """Load ``rows`` of the order export, which hold all arrivals of one or several days.

    Several days give what loading them one by one gives: an order belongs to the first day on which it
    has a valid row, and there to the row with the lowest line.
    """
    tagged = tag_orders(rows).drop("reasons").withColumn("load_day", F.to_date("ingested_at"))
    valid, first_day = tagged.where("is_valid"), rows.agg(F.min("ingested_at")).first()[0]
    if first_day is None:
        return
    placed = valid.groupBy("order_id").agg(F.min(F.struct("load_day", "line_no")).alias("_first"))
    before = loads_before(spark, store, first_day.date())
    if before is None:
        placed = placed.withColumn("_stored", F.lit(False))
    else:
        known = known_keys(valid, "order_id", before).select(F.col("order_id").alias("_known"), F.lit(True).alias("_stored"))
        placed = placed.join(known, placed["order_id"].eqNullSafe(known["_known"]), "left")
    placed = placed.select(F.col("order_id").alias("_id"), "_first", F.coalesce("_stored", F.lit(False)).alias("_stored"))
    marked = materialize(tagged.join(placed, tagged["order_id"].eqNullSafe(placed["_id"]), "left").select(
        *tagged.columns,
        (F.col("is_valid") & (F.col("_stored") | (F.col("load_day") > F.col("_first.load_day")))).alias("is_known"),
        (F.col("is_valid") & ~F.col("_stored") & (F.col("line_no") == F.col("_first.line_no"))).alias("is_new")))

    orders = finish_cleaned(marked.where("is_new")).withColumn("load_day", F.to_date("ingested_at"))
    sinks.replace_partitions(orders, f"{store}/orders", ["load_day"])
    sums = partials_of(orders, [*PARTIAL_KEYS, "load_day"]).repartition("order_day")
    sinks.replace_partitions(sums, f"{store}/partials", ["order_day", "load_day"])
    revenue = F.when(F.col("is_new") & (F.col("status") == "completed"), F.col("quantity") * nan_to_null(F.col("unit_price")))
    sinks.replace_partitions(marked.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("input_rows"), F.count_if(~F.col("is_valid")).alias("invalid_rows"),
        F.count_if("is_known").alias("known_rows"),
        F.count_if(F.col("is_valid") & ~F.col("is_known") & ~F.col("is_new")).alias("repeated_rows"),
        F.count_if("is_new").alias("new_orders"),
        F.count_distinct(F.when(F.col("is_new"), F.to_date("order_ts"))).alias("changed_days"),
        F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue_added")), f"{store}/log", ["load_day"])


def load_arrivals(spark: SparkSession, root: str, store: str, first_day: dt.date | None = None,
                  last_day: dt.date | None = None, days_at_once: int = 1) -> DataFrame:
    """Load the export's arrival days, oldest first, and return the log of all loads.

    To catch up with many days, ``days_at_once`` may be raised; results are the same.
    """
    export = read_table(spark, root, "order_log")
    ends = export.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    if ends[0] is not None:
        day, last_day = first_day or ends[0].date(), last_day or ends[1].date()
        while day <= last_day:
            end = min(day + dt.timedelta(days=days_at_once), last_day + dt.timedelta(days=1))
            arrived = F.col("ingested_at")
            load_orders(spark, export.where((arrived >= F.lit(day).cast("timestamp_ntz")) & (arrived < F.lit(end).cast("timestamp_ntz"))), store)
            day = end
    return load_log(spark, store)


LOG = "load_day date, input_rows long, invalid_rows long, known_rows long, repeated_rows long, new_orders long, " \
      "changed_days long, revenue_added double"


def load_log(spark: SparkSession, store: str) -> DataFrame:
    """One row per load so far."""
    if not sinks.exists(spark, f"{store}/log"):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(f"{store}/log").select(*[part.split()[0] for part in LOG.split(", ")])


def stored_partials(spark: SparkSession, store: str) -> DataFrame:
    """The daily partial sums over all loads, as the order reports take them."""
    return spark.read.parquet(f"{store}/partials").groupBy(*PARTIAL_KEYS).agg(*[
        F.sum(c).alias(c) for c in ("row_count", "quantity_sum", "revenue_sum", "cancelled_count")])


def daily_order_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole export into a new store, a week of arrivals at once, and return the log of all days."""
    return load_arrivals(spark, root, f"{checkpoint_root(spark)}/order-loads-{uuid.uuid4().hex}", days_at_once=7)
