"""The catalogue's products classed by their share of revenue, with the stock value tied up in each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import round_half_even
from tidemark.operators.positions import with_total_before
from tidemark.operators.relational import global_positions
from tidemark.plans.catalogue import apply_product_changes
from tidemark.plans.catalogue_sql import APPLY_PRODUCT_CHANGES
from tidemark.plans.orders import orders_cleaned
from tidemark.plans.orders_sql import TAGGED_ORDERS

#: Products before which less than this share of revenue was made are in class A, and in class B.
CLASS_A, CLASS_B = 0.80, 0.95


def classes_of(products: DataFrame, completed: DataFrame) -> DataFrame:
    """Classes of ``products`` (``product_id, stock, price``) by the revenue of ``completed`` orders."""
    sold = completed.groupBy("product_id").agg(F.sum("revenue").alias("_sum"))
    earned = products.join(sold, "product_id", "left").select(
        "product_id", round_half_even(F.coalesce("_sum", F.lit(0.0)), 2).alias("revenue"), (F.col("stock") * F.col("price")).alias("stock_value"))
    placed = with_total_before(global_positions(earned, [F.desc("revenue"), F.col("product_id")]), "position", "revenue", "_before")
    total = placed.agg(F.sum("revenue")).first()[0] or 0.0
    share = F.col("_before") / F.lit(total) if total else F.lit(0.0)
    sells = F.col("revenue") != 0
    return placed.withColumn("share_before", share).select(
        "product_id", "revenue", "position", "share_before",
        F.when(sells & (F.col("share_before") < CLASS_A), "A").when(sells & (F.col("share_before") < CLASS_B), "B")
        .otherwise("C").alias("abc_class"), "stock_value")


def inventory_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every product of the current catalogue with its class."""
    completed = orders_cleaned(spark, root).where(F.col("status") == "completed")
    return classes_of(apply_product_changes(spark, root).select("product_id", "stock", "price"), completed)


INVENTORY_ABC_CLASSES = f"""WITH {TAGGED_ORDERS},
sold AS (SELECT product_id, sum(revenue) AS total FROM cleaned WHERE status = 'completed' GROUP BY product_id),
earned AS (
  SELECT product_id, round_even(coalesce(total, 0) * 100, 0) / 100 AS revenue, stock * price AS stock_value
  FROM ({APPLY_PRODUCT_CHANGES}) LEFT JOIN sold USING (product_id)),
placed AS (
  SELECT *, row_number() OVER by_revenue AS position,
         coalesce(coalesce(sum(revenue) OVER (by_revenue ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  / nullif(sum(revenue) OVER (), 0), 0) AS share_before
  FROM earned WINDOW by_revenue AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue, position, share_before,
       CASE WHEN revenue = 0 THEN 'C' WHEN share_before < 0.80 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class,
       stock_value
FROM placed"""

REFERENCE_SQL = {"inventory_abc_classes": INVENTORY_ABC_CLASSES}
