"""Order document jobs: normalise JSON orders into customer, order and item tables.

Documents are parsed once; unusable ones go to a quarantine with a reason. The latest version
of each customer and order wins by doc_id (arrival order). Items of every usable document are
kept, so a re-sent order keeps both item sets, and get dense ids ordered by document and
position without a global window (see ``dense_ids``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import keep_per_key
from tidemark.operators.relational import dense_ids, global_positions
from tidemark.sources import sinks
from tidemark.session import materialize
from tidemark.sources.files import numbered_lines, read_documents
from tidemark.sources.json_docs import explode_items, parse_order_docs, typed_items
from tidemark.sources.tables import read_table

DEFAULT_UPSERT_CUTOFF = dt.datetime(2026, 2, 15)


def parsed_docs(spark: SparkSession, root: str) -> DataFrame:
    """Documents parsed once, items typed, stored in the checkpoint folder for reuse."""
    parsed = parse_order_docs(read_table(spark, root, "order_docs"))
    return materialize(parsed.withColumn("items", typed_items(F.col("items"))))


def usable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def customers_of(parsed: DataFrame) -> DataFrame:
    """Latest customer row per customer id (a later document replaces the whole row)."""
    rows = usable(parsed).where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("customer_name").alias("name"), F.col("customer_email").alias("email"),
        "doc_id")
    return keep_per_key(rows, ["customer_id"], "doc_id", keep="last")


def orders_of(parsed: DataFrame) -> DataFrame:
    """Latest version of each order."""
    rows = usable(parsed).select("order_id", "customer_id", "order_date", "status", "doc_id")
    return keep_per_key(rows, ["order_id"], "doc_id", keep="last")


def items_of(parsed: DataFrame) -> DataFrame:
    """Items of every usable document with dense ids by (doc_id, position)."""
    items = explode_items(usable(parsed))
    return dense_ids(items, "doc_id", "position", "id").select(
        "id", "order_id", "product_id", "product_name", "quantity", "price")


def normalized_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer table: the latest name and email of each customer id."""
    return customers_of(parsed_docs(spark, root)).select("customer_id", "name", "email")


def normalized_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order table: the latest version of each order."""
    return orders_of(parsed_docs(spark, root)).select("order_id", "customer_id", "order_date",
                                                      "status")


def normalized_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Item table: every item of every usable document, with dense ids."""
    return items_of(parsed_docs(spark, root))


def order_items_surviving_version(spark: SparkSession, root: str) -> DataFrame:
    """Items of the latest version of each order only."""
    parsed = parsed_docs(spark, root)
    latest = orders_of(parsed).select("doc_id")
    items = explode_items(usable(parsed).join(latest, "doc_id", "left_semi"))
    return items.select("order_id", "position", "product_id", "product_name", "quantity", "price")


def order_doc_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Documents that cannot be loaded, with the reason."""
    return parsed_docs(spark, root).where(F.col("reason").isNotNull()).select("doc_id", "reason")


def completed_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    done = orders.where(F.col("status") == "completed").select("order_id", "customer_id")
    return items.join(done, "order_id", "inner")


def customer_spend_of(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    lines = completed_items(items, orders).join(
        customers.select("customer_id", "name"), "customer_id", "left")
    return lines.groupBy("customer_id", "name").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("total_amount"))


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Completed order amount per customer from the normalised tables."""
    parsed = parsed_docs(spark, root)
    return customer_spend_of(explode_items(usable(parsed)), orders_of(parsed), customers_of(parsed))


def product_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Quantities sold per product over completed orders, largest first, with positions."""
    parsed = parsed_docs(spark, root)
    per_product = completed_items(explode_items(usable(parsed)), orders_of(parsed)).groupBy(
        "product_id", "product_name").agg(F.sum("quantity").alias("total_quantity"))
    order = [F.desc_nulls_last("total_quantity"), F.asc_nulls_last("product_id"),
             F.asc_nulls_last("product_name")]
    return global_positions(per_product, order, "rank").select(
        "product_id", "product_name", "total_quantity", "rank")


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Replace or add whole rows of ``target`` by key from ``updates`` (one row per key)."""
    return target.join(updates.select(*keys), keys, "left_anti").unionByName(updates)


def customer_upsert(spark: SparkSession, root: str,
                    cutoff: dt.datetime = DEFAULT_UPSERT_CUTOFF) -> DataFrame:
    """Customers built from documents before ``cutoff``, upserted with those received since."""
    parsed = parsed_docs(spark, root)
    before = customers_of(parsed.where(F.col("received_at") < F.lit(cutoff)))
    since = customers_of(parsed.where(F.col("received_at") >= F.lit(cutoff)))
    cols = ["customer_id", "name", "email", F.col("doc_id").alias("source_doc_id")]
    return upsert(before.select(*cols), since.select(*cols), ["customer_id"])


def customer_source_membership(spark: SparkSession, root: str) -> DataFrame:
    """Every customer id of the cleaned order export or the order documents, flagged by source."""
    from tidemark.plans.orders import orders_cleaned

    in_log = (orders_cleaned(spark, root).select("customer_id").where(F.col("customer_id").isNotNull())
              .distinct().withColumn("in_order_log", F.lit(True)))
    parsed = parsed_docs(spark, root)
    objects = parsed.where(F.col("reason").isNull() | (F.col("reason") == "no_order_id"))
    in_docs = (objects.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
               .withColumn("in_order_docs", F.lit(True)))
    both = in_log.join(in_docs, "customer_id", "full_outer")
    return both.select("customer_id",
                       F.coalesce("in_order_log", F.lit(False)).alias("in_order_log"),
                       F.coalesce("in_order_docs", F.lit(False)).alias("in_order_docs"))


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share ``baskets`` (``products``, a sorted array of distinct ids).

    ``lift`` tells how much more often than by chance. Pairs are made within one order at a time.
    """
    n = baskets.count()
    each = materialize(baskets.select(F.explode("products").alias("product")).groupBy("product").count())
    later = F.posexplode("products").alias("_at", "product_a")
    pairs = (baskets.select("products", later)
             .select("product_a", F.explode(F.slice("products", F.col("_at") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count")))
    side = lambda s: each.select(F.col("product").alias(f"product_{s}"), F.col("count").alias(f"orders_{s}"))
    return pairs.join(side("a"), "product_a").join(side("b"), "product_b").select(
        "product_a", "product_b", "order_count", "orders_a", "orders_b",
        (F.col("order_count").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products in the same completed order, each order in its latest version."""
    parsed = parsed_docs(spark, root)
    done = orders_of(parsed).where(F.col("status") == "completed").select("doc_id")
    products = F.array_sort(F.array_distinct(F.array_compact(F.transform("items", lambda i: i["product_id"]))))
    return bought_together(materialize(
        usable(parsed).join(done, "doc_id", "left_semi").select(products.alias("products"))
        .where(F.size("products") > 0)))


def run_customer_upsert(spark: SparkSession, root: str, table_root: str,
                        cutoff: dt.datetime = DEFAULT_UPSERT_CUTOFF) -> str:
    """Write the upserted customer table as a new version beside earlier ones; return its path."""
    return sinks.write_next_version(spark, customer_upsert(spark, root, cutoff), table_root)


def run_order_docs_job(spark: SparkSession, root: str, out: str) -> None:
    """Write customers, orders and items as typed Parquet tables and quarantine bad documents.

    Each table is replaced as a whole. Rejected documents are written unchanged (with their
    reason) to ``order_doc_rejects``.
    """
    write_order_tables(read_table(spark, root, "order_docs"), out)


def import_order_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load JSON files that hold an array ``orders`` each, and write the order tables under ``out``.

    Returns one row per order in file order; a field that is missing or null is null.
    """
    rows = materialize(read_documents(spark, path, "orders"))
    write_order_tables(rows.select(F.col("row_no").alias("doc_id"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
                                   F.to_json("element").alias("body")), out)
    text = lambda at, name: F.try_variant_get("element", f"$.{at}", "string").alias(name)
    return rows.select(
        F.col("row_no").alias("order_no"), text("order_id", "order_id"), text("order_date", "order_date"),
        text("status", "status"), text("customer.id", "customer_id"), text("customer.name", "customer_name"),
        text("customer.email", "customer_email"),
        F.size(F.try_variant_get("element", "$.items", "array<variant>")).alias("item_count")).withColumn(
        "item_count", F.when(F.col("item_count") >= 0, F.col("item_count")))


def import_order_lines(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load the JSON Lines file at ``path``, one order a line, and set its broken lines aside.

    Returns one row per line in file order; lines that can't be used have a ``reason`` and nothing
    else. These are also written under ``out``, unchanged. The file is read by several tasks.
    """
    lines = materialize(numbered_lines(spark, path).select(
        F.col("line_no").alias("doc_id"), F.lit(None).cast("timestamp_ntz").alias("received_at"), F.col("line").alias("body")))
    parsed = materialize(parse_order_docs(lines).withColumn("item_count", F.size("items")).drop("items"))
    bad = parsed.where(F.col("reason").isNotNull()).select("doc_id", "reason")
    sinks.replace_table(lines.join(bad, "doc_id").select(
        F.col("doc_id").alias("line_no"), "reason", F.col("body").alias("line")), f"{out}/broken_lines")
    good = F.col("reason").isNull()
    return parsed.select(
        F.col("doc_id").alias("line_no"), "reason",
        *[F.when(good, F.col(c)).alias(c) for c in ("order_id", "customer_id", "order_date", "status")],
        F.when(good & (F.col("item_count") >= 0), F.col("item_count")).alias("item_count"))


def write_order_tables(docs: DataFrame, out: str) -> None:
    """Write customers, orders, items and rejected documents of ``docs`` under ``out``."""
    parsed = parse_order_docs(docs).persist()
    try:
        sinks.replace_table(customers_of(parsed).select("customer_id", "name", "email"),
                            f"{out}/customers")
        sinks.replace_table(orders_of(parsed).select("order_id", "customer_id", "order_date",
                                                     "status"), f"{out}/orders")
        sinks.replace_table(items_of(parsed), f"{out}/order_items")
        bad = parsed.where(F.col("reason").isNotNull()).select("doc_id", "reason")
        sinks.replace_table(docs.join(bad, "doc_id"), f"{out}/order_doc_rejects")
    finally:
        parsed.unpersist()
